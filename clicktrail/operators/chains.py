"""Ordering searches within sessions and linking them into chains.

A session is (datekey, udid, sessionid).  Its searches are numbered newest first
(`pos` 1, 2, ...): by time descending as numbers, then by term ascending in code
point order with a null term first, so among equal times the smaller term counts
as newer.  A chain starts at pos 1 and at every clicked search; every other
search joins the chain of the search just newer than it.  `chain` is the pos of
the chain's newest search and `chain_end` the pos of its oldest.

Numbering is a running count and chains are a running maximum over the session's
order, so a session is a sequential scan.  To keep one very large session (a
placeholder id, a bot) from landing in a single task, the scan runs in two
levels: searches are split into buckets of search time, each bucket is numbered
on its own, and a small per-bucket summary (row count, first and last clicked
position) is scanned per session to give every bucket its offset and the nearest
clicks before and after it.  Only the summaries meet per session.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.operators.keys import SEARCH, SESSION, newest_first

# Width of the time buckets that split a session's scan, in seconds of search time.
DEFAULT_BUCKET_SECONDS = 600
# Bucket bands: seconds-based times sit below, millisecond times above, keeping order.
_MS_LIMIT = 100_000_000_000
_BAND = 10_000_000_000

POSITION_COLUMNS = [SESSION, SEARCH, "clicked", "pos", "chain", "chain_end", "head_clicked", "n_searches"]


def time_bucket(ts: Column, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    """A bucket number that never decreases as ts grows, about `bucket_seconds` wide."""
    seconds = F.floor(ts / F.lit(bucket_seconds))
    millis = F.floor(ts / F.lit(bucket_seconds * 1000))
    return (
        F.when(ts >= _MS_LIMIT, millis + F.lit(_BAND))
        .when(ts <= -_MS_LIMIT, millis - F.lit(_BAND))
        .otherwise(seconds)
    )


def oldest_first() -> list[Column]:
    """The exact reverse of newest_first (search keys are unique within a session)."""
    return [F.col(f"{SEARCH}.ts").asc(), F.col(f"{SEARCH}.query").desc_nulls_last()]


def place_kept_rows(kept: DataFrame) -> DataFrame:
    """The position columns of search_positions for rows of kept_rows, within their tasks."""
    newest = Window.partitionBy(SESSION).orderBy(*newest_first())
    whole = newest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = kept.withColumn("pos", F.dense_rank().over(newest).cast("bigint"))
    # The frame ends with the last row of the same search, so a search's own clicks count.
    placed = placed.select(
        "*",
        F.max(F.when(F.col("click") == 1, F.col("pos"))).over(newest).alias("_click"),
        F.max("pos").over(whole).alias("n_searches"),
    )
    placed = placed.select(
        *kept.columns,
        "pos",
        "n_searches",
        F.col("_click").eqNullSafe(F.col("pos")).alias("clicked"),
        F.coalesce("_click", F.lit(1).cast("bigint")).alias("chain"),
        F.col("_click").isNotNull().alias("head_clicked"),
    )
    # Sorted as crediting needs it, which then sorts no more.
    chain = Window.partitionBy(SESSION, "chain").orderBy("gameid", "pos")
    return placed.withColumn(
        "chain_end", F.max("pos").over(chain.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    )


def search_positions(searches: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Number each session's searches and assign chains.

    Input: one row per search with `_session`, `_search` (query, ts) and `clicked`.
    Output adds pos, chain, chain_end, head_clicked (whether the chain's newest
    search is clicked) and n_searches of the session, all as bigint.
    """
    unbounded, current = Window.unboundedPreceding, Window.currentRow
    following = Window.unboundedFollowing
    in_bucket = Window.partitionBy(SESSION, "_bucket").orderBy(*newest_first())
    # "Nearest click after me" is a running minimum over the reversed order: a growing
    # frame, which Spark evaluates incrementally, unlike a frame that shrinks to the end.
    in_bucket_reversed = Window.partitionBy(SESSION, "_bucket").orderBy(*oldest_first())
    whole_bucket = in_bucket.rowsBetween(unbounded, following)
    local = searches.withColumn("_bucket", time_bucket(F.col(f"{SEARCH}.ts"), bucket_seconds))
    local = local.withColumn("_lr", F.row_number().over(in_bucket).cast("bigint"))
    clicked_lr = F.when(F.col("clicked"), F.col("_lr"))
    # Per-search and per-bucket figures share one sort of the bucket's searches.
    local = local.select(
        "*",
        F.max(clicked_lr).over(in_bucket.rowsBetween(unbounded, current)).alias("_click_before"),
        F.min(clicked_lr).over(in_bucket_reversed.rowsBetween(unbounded, -1)).alias("_click_after"),
        F.count(F.lit(1)).over(whole_bucket).alias("_count"),
        F.min(clicked_lr).over(whole_bucket).alias("_first_click"),
        F.max(clicked_lr).over(whole_bucket).alias("_last_click"),
    )

    buckets = local.where(F.col("_lr") == 1).select(SESSION, "_bucket", "_count", "_first_click", "_last_click")
    across = Window.partitionBy(SESSION).orderBy(F.col("_bucket").desc())
    across_reversed = Window.partitionBy(SESSION).orderBy(F.col("_bucket").asc())
    buckets = buckets.withColumn(
        "_offset", F.coalesce(F.sum("_count").over(across.rowsBetween(unbounded, -1)), F.lit(0)).cast("bigint")
    )
    buckets = buckets.select(
        SESSION,
        "_bucket",
        "_offset",
        F.max(F.col("_offset") + F.col("_last_click")).over(across.rowsBetween(unbounded, -1)).alias("_prev_click"),
        F.min(F.col("_offset") + F.col("_first_click")).over(across_reversed.rowsBetween(unbounded, -1))
        .alias("_next_click"),
        F.sum("_count").over(across.rowsBetween(unbounded, following)).alias("n_searches"),
    )

    local = local.drop("_count", "_first_click", "_last_click")
    joined = local.join(buckets, [SESSION, "_bucket"])
    before = F.coalesce(F.col("_offset") + F.col("_click_before"), F.col("_prev_click"))
    after = F.coalesce(F.col("_offset") + F.col("_click_after"), F.col("_next_click"))
    return joined.select(
        SESSION,
        SEARCH,
        "clicked",
        (F.col("_offset") + F.col("_lr")).alias("pos"),
        F.coalesce(before, F.lit(1).cast("bigint")).alias("chain"),
        F.coalesce(after - 1, F.col("n_searches")).alias("chain_end"),
        before.isNotNull().alias("head_clicked"),
        F.col("n_searches").cast("bigint").alias("n_searches"),
    )


def link_searches(positions: DataFrame) -> DataFrame:
    """Flat chain assignment: one row per search with pos, chain and clicked."""
    return positions.select(
        F.col(f"{SESSION}.datekey").alias("datekey"),
        F.col(f"{SESSION}.udid").alias("udid"),
        F.col(f"{SESSION}.sessionid").alias("sessionid"),
        F.col(f"{SEARCH}.query").alias("query"),
        F.col(f"{SEARCH}.ts").alias("ts"),
        F.col("pos").cast("int").alias("pos"),
        F.col("chain").cast("int").alias("chain"),
        "clicked",
    )


def build_searches(deduped: DataFrame) -> DataFrame:
    """One row per search with its results sorted by gameid and its clicked flag.

    The kept copy of a game carries the strongest click of its repeats, so a
    search is clicked exactly when one of its kept results is.
    """
    result = F.struct(
        F.col("gameid"), F.lit(1).alias("numshow"), F.col("click"), F.col("remain")
    )
    nested = deduped.groupBy(SESSION, SEARCH).agg(
        F.sort_array(F.collect_list(result)).alias("results"),
        (F.max("click") == 1).alias("clicked"),
    )
    return nested.select(
        F.col(f"{SESSION}.datekey").alias("datekey"),
        F.col(f"{SESSION}.udid").alias("udid"),
        F.col(f"{SESSION}.sessionid").alias("sessionid"),
        F.col(f"{SEARCH}.query").alias("query"),
        F.col(f"{SEARCH}.ts").alias("ts"),
        "results",
        "clicked",
    )


def build_sessions(positions: DataFrame) -> DataFrame:
    """One row per session with its searches newest first."""
    entry = F.struct(
        F.col("pos").cast("int").alias("pos"),
        F.col(f"{SEARCH}.query").alias("query"),
        F.col(f"{SEARCH}.ts").alias("ts"),
        F.col("clicked"),
    )
    nested = positions.groupBy(SESSION).agg(F.sort_array(F.collect_list(entry)).alias("searches"))
    return nested.select(
        F.col(f"{SESSION}.datekey").alias("datekey"),
        F.col(f"{SESSION}.udid").alias("udid"),
        F.col(f"{SESSION}.sessionid").alias("sessionid"),
        "searches",
        F.size("searches").alias("n_searches"),
    )


def flatten_sessions(sessions: DataFrame, searches: DataFrame) -> DataFrame:
    """Nested sessions and per-search results back to one row per (search, game)."""
    listed = sessions.select(
        F.struct("datekey", "udid", "sessionid").alias(SESSION), F.inline("searches")
    ).select(SESSION, F.struct("query", "ts").alias(SEARCH))
    results = searches.select(
        F.struct("datekey", "udid", "sessionid").alias(SESSION),
        F.struct("query", "ts").alias(SEARCH),
        "results",
    )
    flat = listed.join(results, [SESSION, SEARCH]).select(SESSION, SEARCH, F.inline("results"))
    return flat.select(
        F.col(f"{SESSION}.udid").alias("udid"),
        F.col(f"{SESSION}.sessionid").alias("sessionid"),
        F.col(f"{SEARCH}.query").alias("searchterm"),
        F.col(f"{SEARCH}.ts").cast("string").alias("querytimestamp"),
        "gameid",
        "numshow",
        F.col("click").alias("numclick"),
        F.col("remain").alias("numremain"),
        F.col(f"{SESSION}.datekey").alias("datekey"),
    )
