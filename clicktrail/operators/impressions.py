"""Typing, validating and de-duplicating raw impression rows.

A raw row is one game shown for one search.  `normalize_impressions` types the
rows, `quarantine_bad_impressions` sets aside the ones attribution cannot use,
`dedupe_impressions` keeps one row per game per search and `search_table` gives
one row per search with its clicked flag.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.timestamps import is_valid_timestamp, parse_timestamp
from clicktrail.operators.keys import SEARCH, SESSION, newest_first, search_key, session_key

NORMALIZED_COLUMNS = ["udid", "sessionid", "query", "ts", "gameid", "click", "remain", "numshow", "datekey"]
DEDUPED_COLUMNS = ["datekey", "udid", "sessionid", "query", "ts", "gameid", "click", "remain", "any_click"]
BAD_TIMESTAMP = "bad_timestamp"
# Sessions with more rows than this are spread over tasks; others are handled whole in one.
LARGE_SESSION = 10_000
ROWS_PER_TASK = 100_000


def _flag(c):
    return F.when(c.isNotNull() & (c != 0), F.lit(1)).otherwise(F.lit(0))


def normalize_impressions(raw: DataFrame) -> DataFrame:
    """Typed rows with a valid time: ts as bigint, 0/1 flags, game 0 when missing, one show.

    Text columns pass through untouched (no trimming or case folding) and
    repeated rows are kept; rows with an invalid time are left out.
    """
    ts = parse_timestamp(F.col("timestamp"))
    return raw.where(ts.isNotNull()).select(
        "udid",
        "sessionid",
        "query",
        ts.alias("ts"),
        F.coalesce(F.col("gameid"), F.lit(0)).alias("gameid"),
        _flag(F.col("isclick")).alias("click"),
        _flag(F.col("isremain")).alias("remain"),
        F.lit(1).alias("numshow"),
        "datekey",
    )


def quarantine_bad_impressions(raw: DataFrame) -> DataFrame:
    """Rows with an invalid time, unchanged, with reason 'bad_timestamp'."""
    return raw.where(~is_valid_timestamp(F.col("timestamp"))).select(
        *raw.columns, F.lit(BAD_TIMESTAMP).alias("reason")
    )


def keyed(normalized: DataFrame) -> DataFrame:
    """Normalized rows with their session and search keys packed as structs."""
    return normalized.select(session_key(), search_key(), "gameid", "click", "remain")


def dedupe_keyed(rows: DataFrame) -> DataFrame:
    """One row per (session, search, game): the strongest click, then the strongest remain.

    Aggregated with a map-side combine, so repeated rows collapse before the shuffle.
    """
    best = F.max(F.col("click") * 2 + F.col("remain"))
    return rows.groupBy(SESSION, SEARCH, "gameid").agg(best.alias("_flags")).select(
        SESSION,
        SEARCH,
        "gameid",
        (F.col("_flags") >= 2).cast("int").alias("click"),
        (F.col("_flags") % 2).alias("remain"),
    )


def search_table(deduped: DataFrame) -> DataFrame:
    """One row per search: clicked when a kept row is, since kept rows have the strongest click."""
    return deduped.groupBy(SESSION, SEARCH).agg((F.max("click") == 1).alias("clicked"))


def gather_sessions(
    rows: DataFrame, limit: int = LARGE_SESSION, by_day: bool = False
) -> tuple[DataFrame, DataFrame | None]:
    """Rows with each session whole in one task, and apart the rows of sessions of over `limit` rows.

    Needs the session key as a column.  Rows move once, by session; what is derived per
    session from them needs no further shuffle, and the rows of a session, being side by
    side, compress well in this one.  The number of tasks follows the number of rows, so a
    task's memory doesn't grow with the log.  The second frame, None without any large
    session, is as it was, for operators that spread a session over tasks.

    With `by_day`, sessions are dealt in their order, which begins with the day.  A task then
    has rows of one day or a few, and can write them by day without another shuffle.

    Rows are counted per hash of the session, so a shared hash may take a small session
    to the large ones, where its results are the same.  The list of hashes holds at most
    one for every `limit` rows.
    """
    session = F.xxhash64(SESSION)
    counts = rows.groupBy(session.alias("_hash")).agg(F.count(F.lit(1)).alias("_n"))
    total, large = counts.agg(
        F.coalesce(F.sum("_n"), F.lit(0)), F.collect_list(F.when(F.col("_n") > limit, F.col("_hash")))
    ).first()
    tasks = total // ROWS_PER_TASK + 1
    others = rows.where(~session.isin(large)) if large else rows
    gathered = others.repartitionByRange(tasks, SESSION) if by_day else others.repartition(tasks, SESSION)
    return gathered, rows.where(session.isin(large)) if large else None


def kept_rows(rows: DataFrame) -> DataFrame:
    """The rows of dedupe_keyed for gathered sessions; `new_search` marks one row of each search."""
    strongest = (F.col("click") * 2 + F.col("remain")).desc()
    listed = Window.partitionBy(SESSION).orderBy(*newest_first(), "gameid", strongest)
    before = rows.select(
        "*", F.lag(SEARCH).over(listed).alias("_search_before"), F.lag("gameid").over(listed).alias("_game_before")
    )
    marked = before.withColumn("new_search", ~F.col("_search_before").eqNullSafe(F.col(SEARCH)))
    return marked.where(F.col("new_search") | (F.col("_game_before") != F.col("gameid"))).drop(
        "_search_before", "_game_before"
    )


def dedupe_impressions(normalized: DataFrame, large_session: int = LARGE_SESSION) -> DataFrame:
    """Flat form of the de-duplicated rows, with the search's any_click flag."""
    rows, large = gather_sessions(keyed(normalized), large_session)
    same_search = Window.partitionBy(SESSION).orderBy(*newest_first()).rangeBetween(Window.currentRow, Window.currentRow)
    kept = kept_rows(rows).drop("new_search").withColumn("any_click", F.max("click").over(same_search))
    if large is not None:
        search = Window.partitionBy(SESSION, SEARCH)
        kept = kept.unionByName(dedupe_keyed(large).withColumn("any_click", F.max("click").over(search)))
    return kept.select(
        F.col(f"{SESSION}.datekey").alias("datekey"),
        F.col(f"{SESSION}.udid").alias("udid"),
        F.col(f"{SESSION}.sessionid").alias("sessionid"),
        F.col(f"{SEARCH}.query").alias("query"),
        F.col(f"{SEARCH}.ts").alias("ts"),
        "gameid",
        "click",
        "remain",
        "any_click",
    )
