"""Reports over impressions, searches, chains and attributed rows.

Every report is an aggregation that Spark combines map-side before its shuffle,
so a hot term, game or session id only adds partial counts.  Reports that need
two different groupings aggregate each side first and join the small results.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.datekeys import previous_day, snapshot_key
from clicktrail.functions.rates import click_through_rate
from clicktrail.functions.text import folded_term
from clicktrail.functions.timestamps import (
    datekey_epoch_day,
    is_valid_timestamp,
    local_day_key,
    local_epoch_day,
    local_hour,
    parse_timestamp,
)
from clicktrail.operators.attribution import Attribution
from clicktrail.operators.impressions import LARGE_SESSION, gather_sessions
from clicktrail.operators.keys import SEARCH, SESSION, session_key


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def _distinct_with_null(c: str) -> Column:
    """Distinct values of a column, counting null as one value."""
    return (F.countDistinct(c) + F.max(F.col(c).isNull().cast("int"))).cast("bigint")


# --- rates per pair ---------------------------------------------------------------

def attributed_ctr_by_pair(attributed: DataFrame) -> DataFrame:
    """Attributed shows, clicks, retentions and rate per (term, game), uncapped."""
    sums = attributed.groupBy("searchterm", "gameid").agg(
        F.sum("numshow").cast("bigint").alias("shows"),
        F.sum("numclick").cast("bigint").alias("clicks"),
        F.sum("numremain").cast("bigint").alias("remains"),
    )
    return sums.withColumn("ctr", click_through_rate(F.col("clicks"), F.col("shows")))


def raw_ctr_by_pair(attr: Attribution) -> DataFrame:
    """Plain rate per (term, game) from the kept rows, with no credit between searches."""
    sums = attr.deduped.groupBy(F.col(f"{SEARCH}.query").alias("searchterm"), "gameid").agg(
        F.count(F.lit(1)).alias("shows"),
        F.sum("click").cast("bigint").alias("clicks"),
        F.sum("remain").cast("bigint").alias("remains"),
    )
    return sums.withColumn("ctr", click_through_rate(F.col("clicks"), F.col("shows")))


def attribution_lift(raw: DataFrame, attributed: DataFrame) -> DataFrame:
    """Raw against attributed shows and clicks per pair; 0 where a side lacks the pair."""
    left = raw.select(F.struct("searchterm", "gameid").alias("_pair"), F.col("shows").alias("raw_shows"),
                      F.col("clicks").alias("raw_clicks"))
    right = attributed.select(F.struct("searchterm", "gameid").alias("_pair"),
                              F.col("shows").alias("attributed_shows"), F.col("clicks").alias("attributed_clicks"))
    joined = left.join(right, "_pair", "full_outer")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        F.col("_pair.searchterm").alias("searchterm"),
        F.col("_pair.gameid").alias("gameid"),
        *[F.coalesce(F.col(c), zero).alias(c) for c in
          ("raw_shows", "raw_clicks", "attributed_shows", "attributed_clicks")],
    )


def ctr_by_day_and_pair(daily: DataFrame) -> DataFrame:
    """Daily rate per pair, with the pair's first day (at most one row per day per pair)."""
    pair = Window.partitionBy("searchterm", "gameid")
    return daily.select(
        "datekey", "searchterm", "gameid", "numshow", "numclick",
        click_through_rate(F.col("numclick"), F.col("numshow")).alias("ctr"),
        F.min("datekey").over(pair).alias("first_day"),
    )


def game_ctr_rollup(attributed: DataFrame) -> DataFrame:
    sums = attributed.groupBy("gameid").agg(
        F.sum("numshow").cast("bigint").alias("shows"),
        F.sum("numclick").cast("bigint").alias("clicks"),
        F.sum("numremain").cast("bigint").alias("remains"),
        _distinct_with_null("searchterm").alias("terms"),
    )
    return sums.withColumn("ctr", click_through_rate(F.col("clicks"), F.col("shows")))


def term_ctr_rollup(attributed: DataFrame) -> DataFrame:
    sums = attributed.groupBy("searchterm").agg(
        F.sum("numshow").cast("bigint").alias("shows"),
        F.sum("numclick").cast("bigint").alias("clicks"),
        F.sum("numremain").cast("bigint").alias("remains"),
        F.countDistinct("gameid").cast("bigint").alias("games"),
    )
    return sums.withColumn("ctr", click_through_rate(F.col("clicks"), F.col("shows")))


def inherited_clicks_by_game(attr: Attribution) -> DataFrame:
    """Clicks a search received only from a later search, against its own clicks.

    A credited click is inherited when the receiving search is not the one
    that showed the copy; only a chain's newest search can hold a clicked copy,
    and every other search of the chain is unclicked.
    """
    clicks = attr.received.where(F.col("numclick") == 1)
    sums = clicks.groupBy(F.col(f"{SEARCH}.query").alias("searchterm"), "gameid").agg(
        _count_if(F.col("pos") != F.col("src_pos")).alias("inherited_clicks"),
        _count_if(F.col("pos") == F.col("src_pos")).alias("own_clicks"),
    )
    return sums.where(F.col("inherited_clicks") > 0)


# --- searches, chains and sessions ------------------------------------------------

def term_daily_stats(attr: Attribution) -> DataFrame:
    searches = attr.searches.groupBy(
        F.col(f"{SESSION}.datekey").alias("datekey"), F.col(f"{SEARCH}.query").alias("query")
    ).agg(
        F.count(F.lit(1)).alias("searches"),
        _count_if(F.col("clicked")).alias("clicked_searches"),
        F.countDistinct(F.col(f"{SESSION}.udid")).cast("bigint").alias("devices"),
    )
    results = attr.deduped.groupBy(
        F.col(f"{SESSION}.datekey").alias("datekey"), F.col(f"{SEARCH}.query").alias("query")
    ).agg(F.count(F.lit(1)).alias("results"))
    key = F.struct("datekey", "query").alias("_k")
    joined = searches.select(key, "searches", "clicked_searches", "devices").join(
        results.select(key, "results"), "_k"
    )
    return joined.select(F.col("_k.datekey").alias("datekey"), F.col("_k.query").alias("query"),
                         "searches", "clicked_searches", "devices", "results")


def device_daily_activity(attr: Attribution) -> DataFrame:
    s = attr.searches.select(
        F.col(f"{SESSION}.datekey").alias("datekey"), F.col(f"{SESSION}.udid").alias("udid"),
        F.col(f"{SESSION}.sessionid").alias("sessionid"), "clicked",
    )
    return s.groupBy("datekey", "udid").agg(
        _distinct_with_null("sessionid").alias("sessions"),
        F.count(F.lit(1)).alias("searches"),
        _count_if(F.col("clicked")).alias("clicked_searches"),
    )


def hourly_search_volume(attr: Attribution) -> DataFrame:
    """Searches, kept results and clicks per UTC+8 (day, hour) of search time."""
    ts = F.col(f"{SEARCH}.ts")
    day = local_day_key(ts)
    slot = [day.alias("day"), F.when(day.isNotNull(), local_hour(ts)).alias("hour")]
    searches = attr.searches.groupBy(*slot).agg(F.count(F.lit(1)).alias("searches"))
    results = attr.deduped.groupBy(*slot).agg(
        F.count(F.lit(1)).alias("results"), F.sum("click").cast("bigint").alias("clicks")
    )
    # Times beyond the calendar share a slot of nulls, which a struct key matches.
    slotted = [t.select(F.struct("day", "hour").alias("slot"), "*").drop("day", "hour") for t in (searches, results)]
    return slotted[0].join(slotted[1], "slot").select("slot.*", "searches", "results", "clicks")


def reformulation_links(attr: Attribution) -> DataFrame:
    """Each unclicked non-head search with the search just newer in its chain."""
    older = attr.positions.where(F.col("pos") > F.col("chain")).select(
        SESSION, (F.col("pos") - 1).alias("pos"), F.col(f"{SEARCH}.query").alias("from_query"), "head_clicked"
    )
    newer = attr.positions.select(SESSION, "pos", F.col(f"{SEARCH}.query").alias("to_query"))
    return older.join(newer, [SESSION, "pos"]).select(
        F.col(f"{SESSION}.udid").alias("udid"), "from_query", "to_query", "head_clicked"
    )


def reformulation_pairs(attr: Attribution) -> DataFrame:
    return reformulation_links(attr).groupBy("from_query", "to_query").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("udid").cast("bigint").alias("devices"),
        _count_if(F.col("head_clicked")).alias("led_to_click"),
    )


def _attributed_rows() -> Column:
    """How many attributed rows a group of ranges stands for, without making them."""
    return F.sum(F.col("last_pos") - F.col("src_pos") + 1).alias("attributed_rows")


def chain_length_histogram(attr: Attribution) -> DataFrame:
    length = (F.col("chain_end") - F.col("chain") + 1).cast("int").alias("length")
    datekey = F.col(f"{SESSION}.datekey").alias("datekey")
    chains = attr.positions.where(F.col("pos") == F.col("chain")).groupBy(datekey, length).agg(
        F.count(F.lit(1)).alias("chains"), _count_if(F.col("head_clicked")).alias("clicked_chains")
    )
    rows = attr.ranges.groupBy(datekey, length).agg(_attributed_rows())
    joined = chains.join(rows, ["datekey", "length"], "left")
    return joined.select("datekey", "length", "chains", "clicked_chains",
                         F.coalesce(F.col("attributed_rows"), F.lit(0).cast("bigint")).alias("attributed_rows"))


def failed_search_terms(attr: Attribution) -> DataFrame:
    p = attr.positions
    sums = p.groupBy(F.col(f"{SEARCH}.query").alias("query")).agg(
        F.count(F.lit(1)).alias("searches"),
        _count_if(F.col("clicked")).alias("clicked"),
        _count_if(~F.col("clicked") & F.col("head_clicked")).alias("rescued"),
        _count_if(~F.col("head_clicked")).alias("failed"),
    )
    return sums.withColumn("failed_share", F.col("failed") / F.col("searches"))


def session_summary(attr: Attribution) -> DataFrame:
    """Per session: searches, clicks, chains, kept results, attributed rows and time span."""
    ts = F.col(f"{SEARCH}.ts")
    searches = attr.positions.groupBy(SESSION).agg(
        F.count(F.lit(1)).alias("searches"),
        _count_if(F.col("clicked")).alias("clicked_searches"),
        _count_if(F.col("pos") == F.col("chain")).alias("chains"),
        F.max(F.col("chain_end") - F.col("chain") + 1).cast("int").alias("longest_chain"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
    )
    results = attr.deduped.groupBy(SESSION).agg(F.count(F.lit(1)).alias("results"))
    attributed = attr.ranges.groupBy(SESSION).agg(_attributed_rows())
    joined = searches.join(results, SESSION).join(attributed, SESSION)
    return joined.select(
        F.col(f"{SESSION}.datekey").alias("datekey"),
        F.col(f"{SESSION}.udid").alias("udid"),
        F.col(f"{SESSION}.sessionid").alias("sessionid"),
        "searches", "clicked_searches", "chains", "results", "attributed_rows", "first_ts", "last_ts",
        "longest_chain",
    )


SESSION_SUMMARY_COLUMNS = [
    "datekey", "udid", "sessionid", "searches", "clicked_searches", "chains", "results", "attributed_rows",
    "first_ts", "last_ts",
]


def long_chain_sessions(attr: Attribution, min_length: int = 20) -> DataFrame:
    """Sessions whose longest chain has at least `min_length` searches."""
    return session_summary(attr).where(F.col("longest_chain") >= min_length).select(
        "datekey", "udid", "sessionid", "longest_chain", "searches", "results", "attributed_rows"
    )


# --- raw impression reports -----------------------------------------------------

def _per_group(rows: tuple[DataFrame, DataFrame | None], columns: list[str], *figures: Column) -> DataFrame:
    """Figures per group of equal `columns`, which include the session's, from gathered sessions."""
    parts = [part.groupBy(SESSION, *columns).agg(*figures) for part in rows if part is not None]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def _odd_flag(c: str) -> Column:
    return F.col(c).isNull() | ~F.col(c).isin(0, 1)


def impression_validation_report(raw: DataFrame, large_session: int = LARGE_SESSION) -> DataFrame:
    ts = parse_timestamp(F.col("timestamp"))
    late = ts.isNotNull() & (local_epoch_day(ts) < datekey_epoch_day(F.col("datekey")))
    counts = raw.groupBy("datekey").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(~is_valid_timestamp(F.col("timestamp"))).alias("bad_timestamp"),
        _count_if(F.col("udid").isNull()).alias("null_udid"),
        _count_if(F.col("sessionid").isNull()).alias("null_sessionid"),
        _count_if(F.col("query").isNull()).alias("null_query"),
        _count_if(F.col("query").rlike(r"^[ \t]*\z")).alias("blank_query"),
        _count_if(F.col("gameid").isNull()).alias("null_gameid"),
        _count_if(_odd_flag("isclick")).alias("odd_isclick"),
        _count_if(_odd_flag("isremain")).alias("odd_isremain"),
        _count_if(late).alias("late_rows"),
    )
    rows = gather_sessions(raw.select("*", session_key()), large_session)
    repeats = _per_group(rows, raw.columns, F.count(F.lit(1)).alias("_n")).groupBy("datekey").agg(
        F.sum(F.col("_n") - 1).cast("bigint").alias("exact_repeats")
    )
    return counts.join(repeats, "datekey").select(
        "datekey", "rows", "bad_timestamp", "null_udid", "null_sessionid", "null_query", "blank_query",
        "null_gameid", "odd_isclick", "odd_isremain", "exact_repeats", "late_rows",
    )


def late_row_report(raw: DataFrame) -> DataFrame:
    """Rows per (filed day, UTC+8 day of search time), with the lag in days."""
    ts = parse_timestamp(F.col("timestamp"))
    valid = raw.where(ts.isNotNull()).select("datekey", local_day_key(ts).alias("event_day"))
    counts = valid.groupBy("datekey", "event_day").agg(F.count(F.lit(1)).alias("rows"))
    lag = F.datediff(F.to_date("datekey", "yyyyMMdd"), F.to_date("event_day", "yyyyMMdd"))
    return counts.select("datekey", "event_day", "rows", lag.alias("lag_days"))


def repeat_impressions_report(normalized: DataFrame, large_session: int = LARGE_SESSION) -> DataFrame:
    rows = gather_sessions(normalized.select("*", session_key()), large_session)
    exact = _per_group(rows, normalized.columns, F.count(F.lit(1)).alias("_n")).groupBy("datekey").agg(
        F.sum(F.col("_n")).cast("bigint").alias("rows"),
        F.sum(F.col("_n") - 1).cast("bigint").alias("exact_repeats"),
    )
    games = _per_group(
        rows,
        ["datekey", "udid", "sessionid", "query", "ts", "gameid"],
        F.count(F.lit(1)).alias("_n"),
        ((F.min("click") != F.max("click")) | (F.min("remain") != F.max("remain"))).alias("_conflict"),
    ).groupBy("datekey").agg(
        _count_if(F.col("_n") > 1).alias("repeated_games"),
        _count_if(F.col("_conflict")).alias("conflicting_games"),
    )
    return exact.join(games, "datekey").select("datekey", "rows", "exact_repeats", "repeated_games",
                                               "conflicting_games")


def largest_sessions(raw: DataFrame, k: int = 20) -> DataFrame:
    """The k sessions with the most raw rows (a top-k: each task keeps its k best)."""
    counts = raw.groupBy("datekey", "udid", "sessionid").agg(F.count(F.lit(1)).alias("rows"))
    order = [F.col("rows").desc(), F.col("datekey").asc_nulls_first(), F.col("udid").asc_nulls_first(),
             F.col("sessionid").asc_nulls_first()]
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "datekey", "udid", "sessionid", "rows")


def cross_midnight_sessions(raw: DataFrame) -> DataFrame:
    keyed = raw.where(F.col("udid").isNotNull() & F.col("sessionid").isNotNull())
    per = keyed.groupBy("udid", "sessionid").agg(
        F.countDistinct("datekey").cast("bigint").alias("days"),
        F.min("datekey").alias("first_day"),
        F.max("datekey").alias("last_day"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per.where(F.col("days") >= 2)


def shared_session_ids(raw: DataFrame) -> DataFrame:
    per = raw.where(F.col("sessionid").isNotNull()).groupBy("sessionid").agg(
        F.countDistinct("udid").cast("bigint").alias("devices"),
        F.countDistinct("datekey").cast("bigint").alias("days"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per.where(F.col("devices") >= 2)


def term_variant_groups(raw: DataFrame) -> DataFrame:
    """Terms equal after NFKC, lower case and trimming, counted apart by the jobs.

    Rows are counted per exact term first, so the fold runs once per distinct term.
    """
    per_term = raw.where(F.col("query").isNotNull()).groupBy("query").agg(F.count(F.lit(1)).alias("_rows"))
    folded = per_term.withColumn("norm", folded_term(F.col("query")))
    groups = folded.groupBy("norm").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("_rows").cast("bigint").alias("rows"),
        F.max("_rows").alias("_top"),
    )
    return groups.where(F.col("variants") >= 2).select(
        "norm", "variants", "rows", (F.col("_top") / F.col("rows")).alias("top_share")
    )


def date_keys(raw: DataFrame) -> DataFrame:
    days = raw.select("datekey").distinct()
    prev = previous_day(F.col("datekey"))
    return days.select("datekey", prev.alias("prev_datekey"), snapshot_key(F.col("datekey")).alias("snapshot_key"),
                       snapshot_key(prev).alias("prev_snapshot_key"))


REFORMULATION_TYPES = ("same", "variant", "refinement", "unrelated", "missing")


def reformulation_types(attr: Attribution) -> DataFrame:
    """How each rewording inside a chain relates the two terms, and how often it led to a click.

    A link is 'same' when the terms are equal, 'variant' when they are equal
    after folding (NFKC, lower case, trim), 'refinement' when one folded term
    starts with the other, 'unrelated' otherwise and 'missing' when a term is
    null.  Credit passed along unrelated links is attribution that no likeness
    of terms supports.  Terms are folded once per distinct term.
    """
    links = reformulation_links(attr).groupBy("from_query", "to_query").agg(
        F.count("*").alias("links"), _count_if(F.col("head_clicked")).alias("clicked"))
    terms = links.select(F.col("from_query").alias("_t")).union(links.select(F.col("to_query").alias("_t"))) \
        .where(F.col("_t").isNotNull()).distinct().select("_t", folded_term(F.col("_t")).alias("_fold"))
    from_fold = terms.select(F.col("_t").alias("from_query"), F.col("_fold").alias("_from"))
    to_fold = terms.select(F.col("_t").alias("to_query"), F.col("_fold").alias("_to"))
    folded = links.join(from_fold, "from_query", "left").join(to_fold, "to_query", "left")
    kind = (
        F.when(F.col("from_query").isNull() | F.col("to_query").isNull(), "missing")
        .when(F.col("from_query") == F.col("to_query"), "same")
        .when(F.col("_from") == F.col("_to"), "variant")
        .when(F.col("_from").startswith(F.col("_to")) | F.col("_to").startswith(F.col("_from")), "refinement")
        .otherwise("unrelated")
    )
    return folded.groupBy(kind.alias("kind")).agg(
        F.sum("links").alias("links"),
        F.sum("clicked").alias("led_to_click"),
    ).select("kind", "links", "led_to_click", (F.col("led_to_click") / F.col("links")).alias("click_share"))
