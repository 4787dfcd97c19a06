"""Properties of the physical plans that matter at scale."""

from pyspark.sql import functions as F

from clicktrail.operators import impressions
from clicktrail.operators.attribution import Attribution
from clicktrail.operators.counts import merge_counts
from clicktrail.operators.impressions import normalize_impressions
from clicktrail.operators.reports import chain_length_histogram, late_row_report, long_chain_sessions, session_summary
from clicktrail.plans import queries
from clicktrail.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(queries.partition_scan(spark, sf001))
    assert "EqualTo(datekey,20250603)" in plan
    day = read_table(spark, sf001, "search_impressions").where(F.col("datekey") == "20250607")
    plan = _plan(late_row_report(day))
    assert "EqualTo(datekey,20250607)" in plan
    assert "ReadSchema: struct<timestamp:string,datekey:string>" in plan


def test_attribution_has_no_cross_or_nested_loop_joins(spark, sf001):
    attr = Attribution.of(normalize_impressions(read_table(spark, sf001, "search_impressions")))
    for df in (attr.attributed, session_summary(attr)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan
        assert "BroadcastNestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_reports_count_attributed_rows_without_making_them(spark, sf001):
    attr = Attribution.of(normalize_impressions(read_table(spark, sf001, "search_impressions")))
    assert "Generate" in _plan(attr.attributed)
    for report in (session_summary, long_chain_sessions, chain_length_histogram):
        assert "Generate" not in _plan(report(attr))


def test_impressions_are_shuffled_once(spark, sf001):
    for query in (queries.attribute_results, queries.dedupe_impressions, queries.build_searches, queries.build_sessions):
        assert _plan(query(spark, sf001)).count("Exchange ") == 1


def test_jobs_write_attributed_rows_by_day_without_another_shuffle(spark, monkeypatch):
    monkeypatch.setattr(impressions, "ROWS_PER_TASK", 100)
    days = [f"2024010{d}" for d in range(1, 6)]
    rows = spark.range(1000).select(
        F.element_at(F.lit(days), (F.col("id") % 5 + 1).cast("int")).alias("datekey"), F.col("id").cast("string").alias("udid"),
        F.lit("s").alias("sessionid"), F.lit("t").alias("query"), F.lit(1).cast("bigint").alias("ts"),
        F.lit(1).alias("gameid"), F.lit(0).alias("click"), F.lit(0).alias("remain"),
    )
    attributed = Attribution.of(rows, by_day=True).attributed
    assert _plan(attributed).count("Exchange ") == 1
    placed = attributed.select(F.spark_partition_id().alias("task"), "datekey").distinct().groupBy("task").count().collect()
    assert len(placed) > 5 and sum(r["count"] for r in placed) < len(placed) + len(days)
    assert attributed.count() == 1000
