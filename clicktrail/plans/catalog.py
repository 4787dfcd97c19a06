"""The cumulative job on named catalog tables instead of a warehouse folder.

All three tables are partitioned by `datekey` and found by their names alone, in
whatever database these say.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from clicktrail.functions.datekeys import shift_day, snapshot_of
from clicktrail.operators.attribution import attribute_results
from clicktrail.operators.counts import cap_exposure, daily_counts, merge_counts
from clicktrail.operators.impressions import normalize_impressions
from clicktrail.plans.jobs import MissingSnapshotError
from clicktrail.schemas import ATTRIBUTED, COUNTS, IMPRESSIONS
from clicktrail.sources.named_tables import (
    create_table,
    deal_to_buckets,
    drop_partitions,
    list_partition,
    partition_keys,
    put_partition,
)


@dataclass(frozen=True)
class CtrTables:
    impressions: str
    attributed: str
    counts: str

    @classmethod
    def within(cls, database: str) -> "CtrTables":
        return cls(*(f"{database}.{name}" for name in ("search_impressions", "search_attributed", "ctr_counts")))

    def create(self, spark: SparkSession) -> None:
        """Create the tables that don't exist, with their fixed schemas.

        Counts are kept in buckets by term, so that a day's counts are added to the snapshot
        of the day before where they lie.
        """
        create_table(spark, self.impressions, IMPRESSIONS, "datekey")
        create_table(spark, self.attributed, ATTRIBUTED, "datekey")
        create_table(spark, self.counts, COUNTS, "datekey", bucketed_by="searchterm")


def _check_history(spark: SparkSession, day: str, tables: CtrTables) -> None:
    """Raise if an earlier day was begun but the snapshot of the day before is missing."""
    keys, previous = partition_keys(spark, tables.counts), snapshot_of(shift_day(day, -1))
    begun = [k for k in keys if k.removeprefix("sum_") < day]
    if begun and previous not in keys:
        raise MissingSnapshotError(f"snapshot {previous} is missing but {begun[-1]} exists")


def cumulative_ctr_job(spark: SparkSession, day: str, tables: CtrTables, store_attributed: bool = True) -> None:
    """Count one day's impressions and fold them into the running totals, by table names.

    Replaces partition `day` of the counts, its snapshot and, if wanted, its attributed rows;
    later snapshots stay as they are.  While the job runs, the day is listed but has no
    snapshot.  So if it stops, the next day's job fails instead of losing history, until this
    day has been run again.
    """
    _check_history(spark, day, tables)
    snapshot = snapshot_of(day)
    list_partition(spark, tables.counts, "datekey", day)
    drop_partitions(spark, tables.counts, "datekey", [snapshot])
    impressions = spark.table(tables.impressions).where(F.col("datekey") == day)
    attributed = attribute_results(normalize_impressions(impressions), materialize=True)
    if store_attributed:
        put_partition(attributed, tables.attributed, ATTRIBUTED, "datekey", day)
        attributed = spark.table(tables.attributed).where(F.col("datekey") == day)
    put_partition(deal_to_buckets(daily_counts(attributed), tables.counts), tables.counts, COUNTS, "datekey", day)
    both = spark.table(tables.counts).where(F.col("datekey").isin(snapshot_of(shift_day(day, -1)), day))
    put_partition(cap_exposure(merge_counts(both, None, snapshot)), tables.counts, COUNTS, "datekey", snapshot)
