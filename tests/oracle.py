"""Running the DuckDB statements and comparing their rows with Spark's."""

import math

import duckdb

TABLES = ("search_impressions", "search_impressions_late", "ctr_counts", "ctr_store", "ctr_store_log")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return f"{v:.10g}"
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def same_rows(left: list[tuple], right: list[tuple]) -> tuple[bool, str]:
    a = sorted((_norm(r) for r in left), key=repr)
    b = sorted((_norm(r) for r in right), key=repr)
    if a == b:
        return True, ""
    only_a = [r for r in a if r not in set(b)][:5]
    only_b = [r for r in b if r not in set(a)][:5]
    return False, f"{len(a)} vs {len(b)} rows; only spark {only_a}; only duckdb {only_b}"
