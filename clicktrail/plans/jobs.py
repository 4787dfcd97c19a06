"""The daily, cumulative and publishing jobs over a warehouse folder.

Warehouse layout (all Parquet, partitioned by `datekey`):

- `attributed/datekey=D`  attributed rows of day D
- `counts/datekey=D`      daily counts of day D, never capped
- `counts/datekey=sum_D`  running totals up to and including D, capped
- `quarantine/datekey=D`  impression rows of day D that were set aside

Each step reads what it needs back from storage instead of recomputing it,
which cuts the lineage between steps and lets a rerun or a restart begin at any
complete partition.  A run over several days does each step once for all of
them: one attribution job (sessions never span days), one daily-count job and
one fold that carries every (term, game) through the days in order.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.functions.datekeys import day_range, shift_day, snapshot_of
from clicktrail.functions.timestamps import is_valid_timestamp, local_day_key, parse_timestamp
from clicktrail.operators.attribution import Attribution
from clicktrail.operators.counts import PAIR, SHOW_CAP, capped_values, daily_counts, serving_entries, sum_or_null
from clicktrail.operators.impressions import BAD_TIMESTAMP, normalize_impressions, quarantine_bad_impressions
from clicktrail.schemas import ATTRIBUTED, COUNTS, QUARANTINE, REFILED
from clicktrail.sources.export import export_serving, read_serving
from clicktrail.sources.kvstore import StoreTable
from clicktrail.sources.partitions import (
    empty,
    is_complete,
    list_partitions,
    mark_outdated,
    overwrite_partitions,
    scan_partition,
    scan_table,
    store_partitions,
)
from clicktrail.sources.workspace import shared_root


class MissingSnapshotError(RuntimeError):
    """The previous day's snapshot is missing or unfinished while history exists."""


@dataclass(frozen=True)
class Warehouse:
    root: str

    @property
    def attributed(self) -> str:
        return f"{self.root}/attributed"

    @property
    def counts(self) -> str:
        return f"{self.root}/counts"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


@dataclass(frozen=True)
class DailyOptions:
    """File bounds of the daily outputs, per partition (None lets adaptive execution size them)."""

    max_attributed_files: int | None = None
    max_count_files: int | None = None


def seed_counts(spark: SparkSession, counts: DataFrame, wh: Warehouse) -> list[str]:
    """Store counts kept by earlier runs (daily and snapshot partitions) in the warehouse."""
    return store_partitions(spark, counts, wh.counts, COUNTS)


def _day_profile(impressions: DataFrame, days: list[str]) -> tuple[list[str], list[str]]:
    """Days having valid rows and days having rejected rows (one small aggregate)."""
    valid = is_valid_timestamp(F.col("timestamp"))
    rows = impressions.where(F.col("datekey").isin(days)).groupBy("datekey").agg(
        F.max(valid.cast("int")).alias("good"), F.min(valid.cast("int")).alias("all_good")
    ).collect()
    good = sorted(r["datekey"] for r in rows if r["good"] == 1)
    bad = sorted(r["datekey"] for r in rows if r["all_good"] == 0)
    return good, bad


def run_days(
    spark: SparkSession,
    impressions: DataFrame,
    days: list[str],
    wh: Warehouse,
    options: DailyOptions = DailyOptions(),
) -> None:
    """Attribute the given days and store their rows, daily counts and rejects.

    Only rows filed under one of `days` count, each under its own day.  Every
    partition of those days is replaced, emptied when the day has no rows.
    """
    if not days:
        return
    raw = impressions.where(F.col("datekey").isin(days))
    good, bad = _day_profile(raw, days)
    overwrite_partitions(spark, quarantine_bad_impressions(raw), wh.quarantine, QUARANTINE, days, bad)
    attributed = Attribution.of(normalize_impressions(raw), materialize=True, by_day=True).attributed
    overwrite_partitions(
        spark, attributed, wh.attributed, ATTRIBUTED, days, good, options.max_attributed_files, rebalance=False
    )
    stored = scan_table(spark, wh.attributed, ATTRIBUTED).where(F.col("datekey").isin(days))
    counts = daily_counts(stored)
    overwrite_partitions(spark, counts, wh.counts, COUNTS, days, good, options.max_count_files, rebalance=False)


def daily_ctr_job(
    spark: SparkSession,
    impressions: DataFrame,
    day: str,
    wh: Warehouse,
    options: DailyOptions = DailyOptions(),
) -> DataFrame:
    """Attribute one day of impressions; return its stored daily counts."""
    run_days(spark, impressions, [day], wh, options)
    return scan_partition(spark, wh.counts, COUNTS, day)


def previous_snapshot(spark: SparkSession, day: str, wh: Warehouse) -> DataFrame:
    """The complete snapshot of the day before `day`, or no rows on a first run.

    Raises MissingSnapshotError when it is missing or unfinished but it or an older
    one was begun, since starting history from zero would silently drop it.
    """
    prev = snapshot_of(shift_day(day, -1))
    if is_complete(spark, wh.counts, prev):
        return scan_partition(spark, wh.counts, COUNTS, prev)
    begun = [k for k in _snapshots(spark, wh) if k <= prev]
    if begun:
        raise MissingSnapshotError(f"snapshot {prev} is not complete but {begun[-1]} exists")
    return empty(spark, COUNTS)


def _snapshots(spark: SparkSession, wh: Warehouse) -> list[str]:
    """Keys of all stored snapshots, unfinished ones too."""
    return [k for k in list_partitions(spark, wh.counts, complete_only=False) if k.startswith("sum_")]


def begin_snapshots(spark: SparkSession, first: str, wh: Warehouse) -> None:
    """Prepare to redo day `first`: check its history, and outdate the snapshots that hold it.

    Until they are written again, a restart can't take an earlier run's snapshots of
    these days for its own.
    """
    previous_snapshot(spark, first, wh)
    outdate_snapshots(spark, first, wh)


def outdate_snapshots(spark: SparkSession, first: str, wh: Warehouse) -> None:
    """Make the snapshots of day `first` and later count as unfinished."""
    for key in _snapshots(spark, wh):
        if key >= snapshot_of(first):
            mark_outdated(spark, wh.counts, key)


_STATE = "struct<numshow:double,numclick:double,numremain:double>"


def fold_range(
    seed: DataFrame, daily: DataFrame, first: str, last: str, cap: float = SHOW_CAP, remain_mode: str = "rate"
) -> DataFrame:
    """Every snapshot from `first` to `last`: snapshot(D) = cap(snapshot(D - 1) + daily(D)).

    Per pair, the seed and the pair's daily counts (at most one per day, so a
    list bounded by the number of days) are folded in date order with the same
    null-skipping sums and cap as a single day's job.  A state only changes on
    the first day (where the seed is capped) and on days with counts, because
    capping a capped state changes nothing; so the fold visits those days only
    and each state is then repeated up to the pair's next change.  A pair whose
    summed shows are null drops out; pairs never expire otherwise.
    Output: one row per (pair, day) present, datekey 'sum_D'.
    """
    if remain_mode not in ("rate", "scaled"):
        raise ValueError(f"remain_mode must be 'rate' or 'scaled', not {remain_mode!r}")
    n = len(day_range(first, last))
    start = F.to_date(F.lit(first), "yyyyMMdd")
    values = ["numshow", "numclick", "numremain"]
    seed_pairs = seed.groupBy(*PAIR).agg(*[F.sum(v).alias(v) for v in values])
    seed_items = seed_pairs.select(*PAIR, F.lit(0).alias("i"), F.struct(*values).alias("v"))
    first_day = seed_pairs.select(*PAIR, F.lit(1).alias("i"), F.lit(None).cast(_STATE).alias("v"))
    day_items = daily.where(F.col("datekey").between(first, last)).select(
        *PAIR, (F.datediff(F.to_date("datekey", "yyyyMMdd"), start) + 1).alias("i"), F.struct(*values).alias("v")
    )
    items = seed_items.unionByName(first_day).unionByName(day_items).select(
        F.struct(*PAIR).alias("_pair"), F.struct("i", "v").alias("_item")
    )
    per_pair = items.groupBy("_pair").agg(F.array_sort(F.collect_list("_item")).alias("_items"))
    # The first-day marker (no counts) only matters when the pair has no counts on the first day.
    has_first = F.exists("_items", lambda x: (x["i"] == 1) & x["v"].isNotNull())
    per_pair = per_pair.select(
        "_pair", F.filter("_items", lambda x: ~((x["i"] == 1) & x["v"].isNull() & has_first)).alias("_items")
    )

    def step(acc, item):
        prev, x = acc["state"], item["v"]
        merged = [sum_or_null(prev[v], x[v]) for v in values]
        state = F.when(item["i"] == 0, x).otherwise(capped_values(*merged, cap, remain_mode))
        changed = F.struct(item["i"].alias("i"), state.alias("v"))
        out = F.when(item["i"] == 0, acc["out"]).otherwise(F.array_append(acc["out"], changed))
        return F.struct(state.alias("state"), out.alias("out"))

    zero = F.struct(
        F.lit(None).cast(_STATE).alias("state"),
        F.array().cast(f"array<struct<i:int,v:{_STATE}>>").alias("out"),
    )
    changes = per_pair.select("_pair", F.aggregate("_items", zero, step)["out"].alias("_out"))
    changes = changes.select("_pair", F.posexplode("_out").alias("_k", "_c"), F.size("_out").alias("_m"), "_out")
    until = F.when(F.col("_k") + 1 < F.col("_m"), F.element_at("_out", F.col("_k") + 2)["i"] - 1).otherwise(F.lit(n))
    rows = changes.where(F.col("_c.v").isNotNull()).select(
        "_pair", F.col("_c.v").alias("v"), F.explode(F.sequence(F.col("_c.i"), until)).alias("i")
    )
    day = F.date_format(F.date_add(start, F.col("i") - 1), "yyyyMMdd")
    return rows.select(
        F.col("_pair.searchterm").alias("searchterm"),
        F.col("_pair.gameid").alias("gameid"),
        F.col("v.numshow").alias("numshow"),
        F.col("v.numclick").alias("numclick"),
        F.col("v.numremain").alias("numremain"),
        F.concat(F.lit("sum_"), day).alias("datekey"),
    )


def fold_snapshots(
    spark: SparkSession, first: str, last: str, wh: Warehouse, cap: float = SHOW_CAP, remain_mode: str = "rate"
) -> DataFrame:
    """Recompute and store snapshots sum_first .. sum_last from stored daily counts.

    Seeded by the complete snapshot of the day before `first` (see
    previous_snapshot).  Returns the stored snapshot of `last`.
    """
    days = day_range(first, last)
    seed = previous_snapshot(spark, first, wh)
    daily = scan_table(spark, wh.counts, COUNTS).where(F.col("datekey").isin(days))
    snapshots = fold_range(seed, daily, first, last, cap, remain_mode)
    keys = [snapshot_of(d) for d in days]
    # A snapshot has rows once the seed has a pair with shows or any day up to it has counts
    # (daily shows are never null, and a pair with shows never drops out).
    seed_has_shows = seed.where(F.col("numshow").isNotNull()).limit(1).count() > 0
    counted = [r[0] for r in daily.groupBy("datekey").agg(F.count(F.lit(1))).collect()]
    earliest = min(counted) if counted else None
    present = [snapshot_of(d) for d in days if seed_has_shows or (earliest is not None and d >= earliest)]
    overwrite_partitions(spark, snapshots, wh.counts, COUNTS, keys, present, rebalance=False)
    return scan_partition(spark, wh.counts, COUNTS, snapshot_of(last))


def cumulative_ctr_job(
    spark: SparkSession,
    impressions: DataFrame,
    day: str,
    wh: Warehouse,
    cap: float = SHOW_CAP,
    remain_mode: str = "rate",
    options: DailyOptions = DailyOptions(),
) -> DataFrame:
    """Run the daily job for `day`, then fold its stored counts into the running totals."""
    begin_snapshots(spark, day, wh)
    run_days(spark, impressions, [day], wh, options)
    return fold_snapshots(spark, day, day, wh, cap, remain_mode)


def resume_point(spark: SparkSession, days: list[str], wh: Warehouse) -> int:
    """Index of the first day of `days` without a complete snapshot."""
    done = (is_complete(spark, wh.counts, snapshot_of(day)) for day in days)
    return next((i for i, complete in enumerate(done) if not complete), len(days))


def cumulative_ctr_range(
    spark: SparkSession,
    impressions: DataFrame,
    first: str,
    last: str,
    wh: Warehouse,
    cap: float = SHOW_CAP,
    remain_mode: str = "rate",
    resume: bool = False,
    max_days: int | None = None,
    options: DailyOptions = DailyOptions(),
) -> DataFrame:
    """Fold every day from `first` to `last` in date order; return the last snapshot.

    Equal to running cumulative_ctr_job for each day in turn.  With `resume`,
    the days whose snapshots are complete are skipped, so a
    stopped run continues where it stopped and partly written partitions of
    later days are written again.  `max_days` stops after that many days.
    """
    days = day_range(first, last)
    start = resume_point(spark, days, wh) if resume else 0
    todo = days[start:] if max_days is None else days[start:start + max_days]
    if todo:
        begin_snapshots(spark, todo[0], wh)
        run_days(spark, impressions, todo, wh, options)
        fold_snapshots(spark, todo[0], todo[-1], wh, cap, remain_mode)
    return scan_partition(spark, wh.counts, COUNTS, snapshot_of(last))


def late_days(late: DataFrame, first: str, last: str) -> list[str]:
    """Days in [first, last] that received late rows (a list as long as the days)."""
    rows = late.where(F.col("datekey").between(first, last)).select("datekey").distinct().collect()
    return sorted(r[0] for r in rows)


def backfill_late_deliveries(
    spark: SparkSession,
    impressions: DataFrame,
    late: DataFrame,
    first: str,
    last: str,
    wh: Warehouse,
    cap: float = SHOW_CAP,
    remain_mode: str = "rate",
) -> DataFrame:
    """Redo the days that received late rows and every snapshot from the earliest on.

    A day with late rows is attributed again from the union of its regular and
    late rows, so the late rows join their sessions and searches.  Days without
    late rows keep their stored partitions; only their snapshots are refolded.
    Earlier days are left as stored.
    """
    redo = late_days(late, first, last)
    if redo:
        begin_snapshots(spark, redo[0], wh)
        run_days(spark, impressions.unionByName(late), redo, wh)
        fold_snapshots(spark, redo[0], last, wh, cap, remain_mode)
    return scan_partition(spark, wh.counts, COUNTS, snapshot_of(last))


def rebuild_without_devices(
    spark: SparkSession, devices: DataFrame, first: str, last: str, wh: Warehouse
) -> DataFrame:
    """Take devices (rows of `udid`) out of stored days, as if they had never searched.

    Attribution never crosses devices, so their attributed rows are removed and no other
    row changes.  Daily counts are redone for the days they appear on, and snapshots from
    the first of those days on; everything earlier stays.  Returns the last snapshot.
    """
    stored = scan_table(spark, wh.attributed, ATTRIBUTED).where(F.col("datekey").between(first, last))
    chosen = devices.select("udid").where("udid IS NOT NULL").distinct()
    days = sorted(r[0] for r in stored.join(chosen, "udid", "left_semi").select("datekey").distinct().collect())
    if days:
        begin_snapshots(spark, days[0], wh)
        shared_root(spark)
        # Read in full before its partitions are replaced.
        kept = stored.where(F.col("datekey").isin(days)).join(chosen, "udid", "left_anti").checkpoint()
        present = sorted(r[0] for r in kept.select("datekey").distinct().collect())
        overwrite_partitions(spark, daily_counts(kept), wh.counts, COUNTS, days, present)
        overwrite_partitions(spark, kept, wh.attributed, ATTRIBUTED, days, present)
        fold_snapshots(spark, days[0], last, wh)
    return scan_partition(spark, wh.counts, COUNTS, snapshot_of(last))


def refile_impressions(spark: SparkSession, impressions: DataFrame, root: str) -> DataFrame:
    """File impressions under the UTC+8 day of their search time, in `root/log`.

    `filed_under` keeps the day they were filed under before.  Rows whose time is invalid
    or outside the years 1 to 9999 go to `root/quarantine` with a reason.  A rerun
    replaces both.
    """
    ts = parse_timestamp(F.col("timestamp"))
    placed = impressions.withColumns({"filed_under": F.col("datekey"), "datekey": local_day_key(ts)})
    reason = F.when(ts.isNull(), BAD_TIMESTAMP).otherwise("time_out_of_range").alias("reason")
    away = placed.where("datekey IS NULL").select(*impressions.drop("datekey").columns, F.col("filed_under").alias("datekey"), reason)
    away.write.mode("overwrite").parquet(f"{root}/quarantine")
    days = placed.where("datekey IS NOT NULL").hint("rebalance", "datekey")
    days.write.mode("overwrite").partitionBy("datekey").parquet(f"{root}/log")
    return spark.read.schema(REFILED).parquet(f"{root}/log").select(*REFILED.names)


def publish_ctr_job(
    spark: SparkSession,
    snapshot: DataFrame,
    store: StoreTable,
) -> DataFrame:
    """Upsert a snapshot's non-zero rates into the store; return the store's contents."""
    store.publish(serving_entries(snapshot))
    return store.read()


def export_serving_files(spark: SparkSession, snapshot: DataFrame, folder: str) -> DataFrame:
    """Write a snapshot's serving entries as gzip JSON lines and read them back."""
    export_serving(serving_entries(snapshot), folder)
    return read_serving(spark, folder)
