"""Counts per (search term, game): daily sums, running totals, the cap and rates.

A snapshot holds the running totals of shows, clicks and retentions up to a
day.  Each day's counts are added to the previous snapshot and the result is
capped: a pair with more than T shows keeps T shows and clicks rescaled to the
same rate, which weighs old history down by volume.  The cap is applied after
every day, so the fold is order-dependent.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.rates import click_through_rate, float_rate, float_text, is_servable, six_decimals
from clicktrail.functions.text import folded_term

# Show count above which a pair's totals are rescaled.
SHOW_CAP = 10000.0
PAIR = ["searchterm", "gameid"]
COUNT_COLUMNS = ["searchterm", "gameid", "numshow", "numclick", "numremain", "datekey"]


def daily_counts(attributed: DataFrame) -> DataFrame:
    """Sums of shows, clicks and retentions per (datekey, term, game), as doubles."""
    return attributed.groupBy("datekey", *PAIR).agg(
        F.sum("numshow").cast("double").alias("numshow"),
        F.sum("numclick").cast("double").alias("numclick"),
        F.sum("numremain").cast("double").alias("numremain"),
    ).select(*COUNT_COLUMNS)


def merge_counts(snapshot: DataFrame, day: DataFrame | None, datekey: str) -> DataFrame:
    """UNION ALL of a snapshot and a day's counts, summed per pair (nulls skipped).

    Pairs on one side only survive; a sum is null only when every value is.  Without `day`,
    `snapshot` holds the rows of both: partitions of one table that are read together keep
    its buckets, which a union doesn't.
    """
    cols = ["searchterm", "gameid", "numshow", "numclick", "numremain"]
    both = snapshot.select(*cols) if day is None else snapshot.select(*cols).unionByName(day.select(*cols))
    return both.groupBy(*PAIR).agg(
        F.sum("numshow").alias("numshow"),
        F.sum("numclick").alias("numclick"),
        F.sum("numremain").alias("numremain"),
    ).select(*PAIR, "numshow", "numclick", "numremain", F.lit(datekey).alias("datekey"))


def cap_exposure(counts: DataFrame, cap: float = SHOW_CAP, remain_mode: str = "rate") -> DataFrame:
    """Cap shows at `cap`, rescaling clicks; drop rows with no show count.

    Over the cap, clicks become clicks / shows * cap (divided first, then
    multiplied).  Retentions become retentions / shows, a rate, in the default
    "rate" mode; "scaled" mode rescales them like clicks instead.
    """
    if remain_mode not in ("rate", "scaled"):
        raise ValueError(f"remain_mode must be 'rate' or 'scaled', not {remain_mode!r}")
    over = F.col("numshow") > F.lit(cap)
    remain_over = F.col("numremain") / F.col("numshow")
    if remain_mode == "scaled":
        remain_over = remain_over * F.lit(cap)
    return counts.where(F.col("numshow").isNotNull()).select(
        *PAIR,
        F.when(over, F.lit(cap)).otherwise(F.col("numshow")).alias("numshow"),
        F.when(over, F.col("numclick") / F.col("numshow") * F.lit(cap)).otherwise(F.col("numclick")).alias("numclick"),
        F.when(over, remain_over).otherwise(F.col("numremain")).alias("numremain"),
        "datekey",
    )


def sum_or_null(a: Column, b: Column) -> Column:
    """a + b skipping nulls; null only when both are null (SQL sum of two values)."""
    return F.when(a.isNull() & b.isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(a, F.lit(0.0)) + F.coalesce(b, F.lit(0.0))
    )


def capped_values(shows: Column, clicks: Column, remains: Column, cap: float, remain_mode: str = "rate") -> Column:
    """The cap of cap_exposure on one pair's values, as a struct; null without a show count."""
    over = shows > F.lit(cap)
    remain_over = remains / shows * F.lit(cap) if remain_mode == "scaled" else remains / shows
    capped = F.struct(
        F.when(over, F.lit(cap)).otherwise(shows).alias("numshow"),
        F.when(over, clicks / shows * F.lit(cap)).otherwise(clicks).alias("numclick"),
        F.when(over, remain_over).otherwise(remains).alias("numremain"),
    )
    return F.when(shows.isNull(), F.lit(None)).otherwise(capped)


def with_click_through_rate(counts: DataFrame) -> DataFrame:
    """Add ctr = numclick / numshow, with no smoothing or minimum support."""
    return counts.select(
        *PAIR, "numshow", "numclick", click_through_rate(F.col("numclick"), F.col("numshow")).alias("ctr")
    )


def serving_entries(snapshot: DataFrame) -> DataFrame:
    """Key-value entries: term, game id text, rate as 32-bit float text.

    A pair gives no entry when its term, shows or clicks are null or its rate
    as a 32-bit float is 0, NaN or infinite.
    """
    rate32 = float_rate(F.col("numclick"), F.col("numshow"))
    usable = F.col("searchterm").isNotNull() & F.col("numshow").isNotNull() & F.col("numclick").isNotNull()
    return snapshot.where(usable).select(
        F.col("searchterm").alias("key"), F.col("gameid").cast("string").alias("field"), rate32.alias("_rate")
    ).where(is_servable(F.col("_rate"))).select("key", "field", float_text(F.col("_rate")).alias("value"))


def merged_term_counts(snapshot: DataFrame, prefix: str = "", per: tuple[str, ...] = ()) -> DataFrame:
    """Counts summed over all spellings of a term: searchterm is `prefix` and the folded term.

    They are summed within each value of the columns `per`.
    """
    usable = snapshot.where("searchterm IS NOT NULL AND numshow IS NOT NULL AND numclick IS NOT NULL")
    # The fold runs in Python, so once for each distinct term.
    terms = usable.select("searchterm").distinct().withColumn("folded", folded_term(F.col("searchterm")))
    return usable.join(terms, "searchterm").groupBy(*per, F.concat(F.lit(prefix), "folded").alias("searchterm"), "gameid").agg(
        F.sum("numshow").alias("numshow"), F.sum("numclick").alias("numclick")
    )


def format_ctr(snapshot: DataFrame) -> DataFrame:
    """The six-decimal text of each pair's rate, as the publishing job prints it."""
    usable = F.col("numshow").isNotNull() & F.col("numclick").isNotNull() & (F.col("numshow") != 0)
    return snapshot.where(usable).select(
        *PAIR, six_decimals(F.col("numclick") / F.col("numshow")).alias("ctr_text")
    )


def top_games_per_term(snapshot: DataFrame, k: int = 10) -> DataFrame:
    """The k games with the highest rate per term: ctr desc, shows desc, gameid asc.

    Spark plans the rank filter as a per-partition group limit ahead of the
    shuffle, so only k rows per term and partition move.
    """
    rated = snapshot.where(
        F.col("searchterm").isNotNull() & F.col("numclick").isNotNull() & (F.col("numshow") > 0)
    ).select(*PAIR, "numshow", (F.col("numclick") / F.col("numshow")).alias("ctr"))
    order = Window.partitionBy("searchterm").orderBy(F.col("ctr").desc(), F.col("numshow").desc(), F.col("gameid").asc())
    ranked = rated.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("searchterm", "rank", "gameid", "ctr")


def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Pair-by-pair comparison of two snapshots: added, removed, changed or same."""
    def side(df, tag):
        return df.select(
            F.struct("searchterm", "gameid").alias("_pair"),
            F.struct(F.col("numshow"), F.col("numclick"), F.col("numremain")).alias(tag),
        )
    joined = side(old, "_old").join(side(new, "_new"), "_pair", "full_outer")
    same = (
        F.col("_old.numshow").eqNullSafe(F.col("_new.numshow"))
        & F.col("_old.numclick").eqNullSafe(F.col("_new.numclick"))
        & F.col("_old.numremain").eqNullSafe(F.col("_new.numremain"))
    )
    status = (
        F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
        .when(same, "same").otherwise("changed")
    )
    return joined.select(
        F.col("_pair.searchterm").alias("searchterm"),
        F.col("_pair.gameid").alias("gameid"),
        F.col("_old.numshow").alias("old_numshow"),
        F.col("_new.numshow").alias("new_numshow"),
        F.col("_old.numclick").alias("old_numclick"),
        F.col("_new.numclick").alias("new_numclick"),
        status.alias("status"),
    )


def snapshot_validation(counts: DataFrame, cap: float = SHOW_CAP) -> DataFrame:
    """Per datekey, rows that break a snapshot's invariants."""
    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")
    per_pair = counts.groupBy("datekey", *PAIR).agg(F.count(F.lit(1)).alias("_n"))
    dupes = per_pair.groupBy("datekey").agg(F.sum(F.col("_n") - 1).cast("bigint").alias("duplicate_pairs"))
    checks = counts.groupBy("datekey").agg(
        F.count(F.lit(1)).alias("rows"),
        n(F.col("numshow").isNull()).alias("null_show"),
        n(F.col("numclick").isNull()).alias("null_click"),
        n(F.col("numremain").isNull()).alias("null_remain"),
        n(F.col("searchterm").isNull()).alias("null_term"),
        n(F.col("numshow") > cap).alias("over_cap"),
        n(F.col("numclick") > F.col("numshow")).alias("clicks_above_shows"),
    )
    return checks.join(dupes, "datekey").select(
        "datekey", "rows", "null_show", "null_click", "null_remain", "null_term", "over_cap",
        "clicks_above_shows", "duplicate_pairs",
    )


def fit_beta_prior(snapshot: DataFrame) -> DataFrame:
    """Method-of-moments Beta prior over the pairs' rates, and each pair's smoothed rate.

    The moments are one global aggregate (combined map-side); the prior's two
    numbers are then attached to every row as literals.
    """
    usable = snapshot.where(
        F.col("searchterm").isNotNull() & F.col("numclick").isNotNull() & (F.col("numshow") > 0)
    ).select(*PAIR, "numshow", "numclick", (F.col("numclick") / F.col("numshow")).alias("_r"))
    moments = usable.agg(F.avg("_r").alias("m"), F.var_pop("_r").alias("v")).first()
    m, v = moments["m"], moments["v"]
    if m is None or v is None or v == 0:
        alpha = beta = None
    else:
        k = m * (1 - m) / v - 1
        alpha, beta = m * k, (1 - m) * k
    a = F.lit(alpha).cast("double")
    b = F.lit(beta).cast("double")
    return usable.select(
        *PAIR, "numshow", "numclick", a.alias("alpha"), b.alias("beta"),
        ((F.col("numclick") + a) / (F.col("numshow") + a + b)).alias("smoothed"),
    )


def uncapped_vs_capped(capped: DataFrame, plain: DataFrame) -> DataFrame:
    """Per pair of the capped totals, its rate against the rate of plain uncapped sums."""
    c = capped.select(F.struct(*PAIR).alias("_pair"),
                      click_through_rate(F.col("numclick"), F.col("numshow")).alias("capped_ctr"))
    p = plain.select(F.struct(*PAIR).alias("_pair"),
                     click_through_rate(F.col("numclick"), F.col("numshow")).alias("plain_ctr"),
                     F.col("numshow").alias("plain_shows"))
    joined = c.join(p, "_pair", "left")
    return joined.select(F.col("_pair.searchterm").alias("searchterm"), F.col("_pair.gameid").alias("gameid"),
                         "capped_ctr", "plain_ctr", "plain_shows")
