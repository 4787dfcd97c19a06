import os
import tempfile

import pytest
from pyspark.sql import functions as F
from clicktrail.plans import jobs as J
from clicktrail.schemas import COUNTS, SERVING
from clicktrail.sources import partitions as P
from clicktrail.sources.export import export_serving, read_serving
from clicktrail.sources.tables import read_table


LOG = "seq long, snapshot string, key string, field string, value string"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_overwrite_keeps_other_partitions_and_is_repeatable(spark, sf001):
    root = tempfile.mkdtemp(prefix="counts-")
    counts = read_table(spark, sf001, "ctr_counts")
    P.store_partitions(spark, counts, root, COUNTS)
    new = P.scan_partition(spark, root, COUNTS, "sum_20250530")
    once = None
    for _ in range(2):
        P.overwrite_partition(new, root, COUNTS, "sum_20250531")
        table = _rows(P.scan_table(spark, root, COUNTS))
        once = once or table
        assert table == once
    other = counts.where(F.col("datekey") != "sum_20250531")
    relabelled = counts.where(F.col("datekey") == "sum_20250530").withColumn("datekey", F.lit("sum_20250531"))
    assert once == _rows(other.unionByName(relabelled))
    P.overwrite_partition(P.empty(spark, COUNTS), root, COUNTS, "sum_20250531")
    assert P.scan_partition(spark, root, COUNTS, "sum_20250531").count() == 0
    assert P.scan_partition(spark, root, COUNTS, "20250531").count() == counts.where("datekey = '20250531'").count()
    assert P.scan_partition(spark, root, COUNTS, "no-such-day").count() == 0


def test_bounded_files(spark, sf001):
    wh = J.Warehouse(tempfile.mkdtemp(prefix="wh-"))
    imp = read_table(spark, sf001, "search_impressions")
    J.daily_ctr_job(spark, imp, "20250607", wh, J.DailyOptions(max_attributed_files=5, max_count_files=3))

    def files(root):
        d = P.partition_path(root, "20250607").removeprefix("file:")
        return [f for f in os.listdir(d) if f.endswith(".parquet")]
    assert 1 <= len(files(wh.attributed)) <= 5
    assert 1 <= len(files(wh.counts)) <= 3


def test_missing_previous_snapshot_fails(spark, sf001):
    wh = J.Warehouse(tempfile.mkdtemp(prefix="wh-"))
    counts = read_table(spark, sf001, "ctr_counts").where(F.col("datekey") == "sum_20250530")
    J.seed_counts(spark, counts, wh)
    with pytest.raises(J.MissingSnapshotError):
        J.cumulative_ctr_job(spark, read_table(spark, sf001, "search_impressions"), "20250601", wh)


class _FailingClient:
    def upsert(self, entries):
        raise OSError("store unavailable")

    def close(self):
        pass


def test_export_round_trip(spark):
    # Made-up keys with blanks, non-Latin text and control characters.
    rows = [(" 喵星 ", "1", "0.5"), ("a\tb", "2", "1.0E-4"), ("line\nbreak", "3", "1.0"), ("é", "4", "0.33333334")]
    folder = tempfile.mkdtemp(prefix="export-") + "/out"
    for _ in range(2):
        export_serving(spark.createDataFrame(rows, SERVING), folder)
        assert _rows(read_serving(spark, folder)) == sorted(rows, key=repr)
    assert any(f.endswith(".gz") for f in os.listdir(folder))


def test_partition_keys_with_path_characters(spark):
    root = tempfile.mkdtemp(prefix="keys-")
    rows = spark.createDataFrame([("t", 1, 1.0, 1.0, 0.0, "x")], COUNTS)
    odd_key = "a/b=c d%"
    P.overwrite_partition(rows, root, COUNTS, odd_key)
    assert P.scan_partition(spark, root, COUNTS, odd_key).count() == 1
    assert P.list_partitions(spark, root) == [odd_key]
    assert P.is_complete(spark, root, odd_key)


class _RecordingClient:
    """Writes the size of each batch it gets to a file of its own."""

    def __init__(self, folder):
        self.folder = folder

    def upsert(self, entries):
        with tempfile.NamedTemporaryFile("w", dir=self.folder, delete=False) as file:
            file.write(str(len(entries)))

    def close(self):
        pass


def test_sums_are_written_by_the_tasks_that_made_them(spark, tmp_path):
    rows = spark.range(0, 9, 1, 3).selectExpr(
        "'t' AS searchterm", "int(id) AS gameid", "1D AS numshow", "0D AS numclick", "0D AS numremain", "'20240101' AS datekey"
    )
    P.overwrite_partitions(spark, rows, str(tmp_path), COUNTS, ["20240101"], ["20240101"], rebalance=False)
    assert len(list(tmp_path.glob("datekey=20240101/*.parquet"))) == 3
    assert sorted(r.gameid for r in P.scan_table(spark, str(tmp_path), COUNTS).collect()) == list(range(9))
