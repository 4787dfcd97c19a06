"""Compound keys carried as single struct columns.

A session is (datekey, udid, sessionid) and a search adds (query, ts).  Any of
udid, sessionid and query may be null, and a null is an ordinary key value.
Packing the parts into one non-null struct makes grouping, window partitioning
and equi-joins treat nulls as equal without null-safe join rewrites, and lets
Spark reuse one hash partitioning across operators.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SESSION = "_session"
SEARCH = "_search"
SESSION_PARTS = ("datekey", "udid", "sessionid")
SEARCH_PARTS = ("query", "ts")


def session_key() -> Column:
    return F.struct(*[F.col(c) for c in SESSION_PARTS]).alias(SESSION)


def search_key() -> Column:
    return F.struct(*[F.col(c) for c in SEARCH_PARTS]).alias(SEARCH)


def unpack_session() -> list[Column]:
    return [F.col(f"{SESSION}.{c}").alias(c) for c in SESSION_PARTS]


def unpack_search() -> list[Column]:
    return [F.col(f"{SEARCH}.{c}").alias(c) for c in SEARCH_PARTS]


def newest_first() -> list[Column]:
    return [F.col(f"{SEARCH}.ts").desc(), F.col(f"{SEARCH}.query").asc_nulls_first()]
