"""Approximate counts and repeatable samples.

Distinct devices use mergeable HyperLogLog sketches, which stay small for
rare terms (sparse mode) and bounded for hot ones; session-length quantiles use
Spark's Greenwald-Khanna summaries.  Both combine map-side, so no group's rows
are ever gathered in one place.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.operators.attribution import Attribution
from clicktrail.operators.keys import SEARCH, SESSION

# log2 of the HyperLogLog register count: relative standard error about 1.04 / 2^(13/2) = 1.1%.
HLL_LG_K = 13
# Rank accuracy of the quantile summaries: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_devices_per_term(raw: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct devices per exact term."""
    rows = raw.where(F.col("query").isNotNull() & F.col("udid").isNotNull())
    sketches = rows.groupBy("query").agg(F.hll_sketch_agg("udid", lg_k).alias("_sketch"))
    return sketches.select("query", F.hll_sketch_estimate("_sketch").cast("bigint").alias("devices_est"))


def approx_session_length_quantiles(attr: Attribution, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per day, the 0.5, 0.9 and 0.99 quantiles of searches per session."""
    lengths = attr.searches.groupBy(SESSION).agg(F.count(F.lit(1)).alias("searches"))
    q = F.percentile_approx("searches", [0.5, 0.9, 0.99], accuracy)
    per_day = lengths.groupBy(F.col(f"{SESSION}.datekey").alias("datekey")).agg(q.alias("_q"))
    return per_day.select(
        "datekey",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def heavy_hitter_terms(attr: Attribution, share: float = 0.01) -> DataFrame:
    """Per day, terms with more than `share` of the day's searches.

    Term counts are a combinable sum, so they are counted exactly: one shuffle
    of (day, term) partial counts, then a join with the per-day totals, which
    hold one row per day.
    """
    per_term = attr.searches.groupBy(
        F.col(f"{SESSION}.datekey").alias("datekey"), F.col(f"{SEARCH}.query").alias("query")
    ).agg(F.count(F.lit(1)).alias("searches_est"))
    totals = per_term.groupBy("datekey").agg(F.sum("searches_est").alias("_n"))
    return per_term.join(totals, "datekey").where(F.col("searches_est") > F.col("_n") * share).select(
        "datekey", "query", "searches_est"
    )


def session_draw(seed: int) -> Column:
    """A number in [0, 1) fixed by the session key and the seed alone."""
    h = F.xxhash64(
        F.col("datekey"), F.col("udid"), F.col("sessionid"),
        F.col("udid").isNull(), F.col("sessionid").isNull(), F.lit(seed),
    )
    return F.abs(h % F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def sample_sessions(raw: DataFrame, rate: float = 0.01, seed: int = 42) -> DataFrame:
    """Every row of a repeatable sample of sessions, each kept with probability `rate`.

    The draw hashes the session key with the seed, so it needs no shuffle and
    gives the same sample in any run or partitioning.
    """
    return raw.where(session_draw(seed) < F.lit(rate))
