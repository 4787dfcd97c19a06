"""Crediting unclicked searches with what the user found next.

Within a chain (see `chains`), each game's copies are its kept rows in the
chain's searches.  If the chain's newest search holds the game with a click,
every search of the chain receives that copy: one click, the newest copy's
retention flag, and two shows when the game was shown in more than one search
of the chain, else one.  Otherwise each copy, shown at pos p, is received by the
searches from p up to (not including) the next older search that shows the
game, or to the chain's end, with one show and its own flags.

All of it is flat relational work: one window per (session, chain, game) finds
the newest copy's click, the copy count and the next older copy; each copy then
expands to the range of positions it covers, and an equi-join on
(session, pos) names the receiving search.  No step groups a whole session.

That holds for sessions of very many rows.  All others are handled whole, each in one
task: their rows are shuffled once, by session, and the receiving searches come from a
list of the chain's searches instead of a join.
"""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.operators.chains import (
    DEFAULT_BUCKET_SECONDS,
    POSITION_COLUMNS,
    place_kept_rows,
    search_positions,
)
from clicktrail.operators.impressions import (
    LARGE_SESSION,
    dedupe_keyed,
    gather_sessions,
    kept_rows,
    keyed,
    search_table,
)
from clicktrail.operators.keys import SEARCH, SESSION
from clicktrail.sources.workspace import shared_root

ATTRIBUTED_COLUMNS = [
    "udid", "sessionid", "searchterm", "querytimestamp", "gameid", "numshow", "numclick", "numremain", "datekey",
]


def chain_copies(deduped: DataFrame, positions: DataFrame) -> DataFrame:
    """Kept rows with their search's position columns (pos, chain, chain_end, ...)."""
    return deduped.join(positions, [SESSION, SEARCH])


def credited_ranges(copies: DataFrame, *keep: str) -> DataFrame:
    """The run of positions that receives each copy, as one row.

    Output: `_session`, chain, chain_end, gameid, src_pos (where the copy was
    shown, and the first to receive it), last_pos (the last one) and numshow,
    numclick, numremain.  Reports that only count attributed rows add up the
    runs' lengths, which stay few where a long chain has very many rows.  Columns
    of the copies named in `keep` stay.
    """
    ordered = Window.partitionBy(SESSION, "chain", "gameid").orderBy("pos")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    is_head = F.col("pos") == F.col("chain")
    marked = copies.select(
        "*",
        F.max(F.when(is_head, F.col("click"))).over(whole).alias("_head_click"),
        F.count(F.lit(1)).over(whole).alias("_copies"),
        F.lead("pos").over(ordered).alias("_next_copy"),
    )
    hit = F.coalesce(F.col("_head_click"), F.lit(0)) == 1
    last = F.when(hit, F.col("chain_end")).otherwise(F.coalesce(F.col("_next_copy") - 1, F.col("chain_end")))
    return marked.where(~hit | is_head).select(
        SESSION,
        "chain",
        "chain_end",
        "gameid",
        F.col("pos").alias("src_pos"),
        last.alias("last_pos"),
        F.when(hit & (F.col("_copies") > 1), F.lit(2)).otherwise(F.lit(1)).alias("numshow"),
        F.when(hit, F.lit(1)).otherwise(F.col("click")).alias("numclick"),
        F.col("remain").alias("numremain"),
        *keep,
    )


def credit_chains(ranges: DataFrame) -> DataFrame:
    """One row for each position (pos) of each copy's run; the other columns stay."""
    pos = F.explode(F.sequence("src_pos", "last_pos")).alias("pos")
    return ranges.select(
        SESSION, "chain", "chain_end", "gameid", "src_pos", pos, "numshow", "numclick", "numremain"
    )


def receive(credited: DataFrame, copies: DataFrame) -> DataFrame:
    """Name the receiving search of each credited row by joining on (session, pos).

    Every search has at least one copy, so the searches by position come from
    the copies themselves: they are already clustered by search, which makes
    the distinct free of a shuffle and spares a second pass over the positions.
    """
    targets = copies.select(SESSION, "pos", SEARCH).distinct()
    return credited.join(targets, [SESSION, "pos"])


def receive_within_chains(copies: DataFrame) -> DataFrame:
    """The rows of `receive` for copies whose chains lie whole in one task each."""
    chain = Window.partitionBy(SESSION, "chain").orderBy("gameid", "pos")
    whole = chain.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    listed = F.collect_list(F.when(F.col("new_search"), F.struct("pos", SEARCH))).over(whole)
    ranges = credited_ranges(copies.withColumn("_searches", listed), "_searches")
    receiving = F.filter("_searches", lambda s: s["pos"].between(F.col("src_pos"), F.col("last_pos")))
    return ranges.select(
        SESSION, "chain", "chain_end", "gameid", "src_pos", "numshow", "numclick", "numremain", F.inline(receiving)
    )


def flat_attributed(received: DataFrame) -> DataFrame:
    """The stored layout: one row per (search, game) with string time."""
    return received.select(
        F.col(f"{SESSION}.udid").alias("udid"),
        F.col(f"{SESSION}.sessionid").alias("sessionid"),
        F.col(f"{SEARCH}.query").alias("searchterm"),
        F.col(f"{SEARCH}.ts").cast("string").alias("querytimestamp"),
        "gameid",
        F.col("numshow").cast("int").alias("numshow"),
        F.col("numclick").cast("int").alias("numclick"),
        F.col("numremain").cast("int").alias("numremain"),
        F.col(f"{SESSION}.datekey").alias("datekey"),
    )


@dataclass
class Attribution:
    """The stages of attribution over normalized rows, as lazy DataFrames.

    Reports reuse the intermediate stages; nothing is computed until an action.
    """

    deduped: DataFrame
    searches: DataFrame
    positions: DataFrame
    ranges: DataFrame
    received: DataFrame

    @classmethod
    def of(
        cls,
        normalized: DataFrame,
        bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
        materialize: bool = False,
        large_session: int = LARGE_SESSION,
        by_day: bool = False,
    ) -> "Attribution":
        """Plan attribution of normalized rows.

        Sessions of more than `large_session` rows, which are found first, are spread
        over tasks (see `across_tasks` for `bucket_seconds` and `materialize`).  `by_day` is for
        rows that are written by day (see gather_sessions).
        """
        rows, large = gather_sessions(keyed(normalized), large_session, by_day)
        stages = cls.within_tasks(rows)
        if large is None:
            return stages
        spread = cls.across_tasks(large, bucket_seconds, materialize)
        return cls(*(getattr(stages, f.name).unionByName(getattr(spread, f.name)) for f in fields(cls)))

    @classmethod
    def within_tasks(cls, rows: DataFrame) -> "Attribution":
        """Plan attribution of gathered sessions, each whole in one task.

        All stages start from the same shuffle, which Spark runs once.
        """
        copies = place_kept_rows(kept_rows(rows))
        positions = copies.where("new_search").select(*POSITION_COLUMNS)
        return cls(
            deduped=copies.select(SESSION, SEARCH, "gameid", "click", "remain"),
            searches=positions.select(SESSION, SEARCH, "clicked"),
            positions=positions,
            ranges=credited_ranges(copies),
            received=receive_within_chains(copies),
        )

    @classmethod
    def across_tasks(cls, rows: DataFrame, bucket_seconds: int, materialize: bool) -> "Attribution":
        """Plan attribution with each session spread over tasks.

        The plan is a DAG: search positions feed both the copies and the
        lookup of receiving searches, and reports read several stages.  With
        `materialize`, the copies (kept rows with their positions) are written
        once to the session's reliable checkpoint folder, and the positions,
        kept rows and lookups are all read from there, so no stage above them
        runs twice and the lineage is cut for fault tolerance.
        """
        deduped = dedupe_keyed(rows)
        searches = search_table(deduped)
        positions = search_positions(searches, bucket_seconds)
        copies = chain_copies(deduped, positions)
        if materialize:
            shared_root(rows.sparkSession)
            copies = copies.checkpoint(eager=True)
            positions = copies.select(*POSITION_COLUMNS).distinct()
            deduped = copies.select(SESSION, SEARCH, "gameid", "click", "remain")
            searches = positions.select(SESSION, SEARCH, "clicked")
        ranges = credited_ranges(copies)
        return cls(deduped, searches, positions, ranges, receive(credit_chains(ranges), copies))

    @property
    def attributed(self) -> DataFrame:
        return flat_attributed(self.received)


def attribute_results(
    normalized: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS, materialize: bool = False
) -> DataFrame:
    """Attributed rows of normalized impressions, in the stored layout."""
    return Attribution.of(normalized, bucket_seconds, materialize).attributed
