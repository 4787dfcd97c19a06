"""Runnable queries over a folder of input tables, each a function of (spark, folder).

The folder holds `search_impressions`, `search_impressions_late`, `ctr_counts`
and `ctr_store` as Parquet.  Analyses run over every row of the log.  Job
queries create a fresh warehouse under the session's shared checkpoint folder,
run the job there with the example parameters below and return what the job
stored, read back.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from clicktrail.functions.rates import click_through_rate as rate
from clicktrail.functions.timestamps import is_valid_timestamp
from clicktrail.operators import counts as C
from clicktrail.operators import reports as R
from clicktrail.operators import sketches as S
from clicktrail.operators.attribution import Attribution
from clicktrail.operators.chains import build_searches as nest_searches
from clicktrail.operators.chains import build_sessions as nest_sessions
from clicktrail.operators.chains import flatten_sessions as unnest_sessions
from clicktrail.operators.chains import link_searches as flat_links
from clicktrail.operators.impressions import dedupe_impressions as flat_deduped
from clicktrail.operators.impressions import normalize_impressions as typed_rows
from clicktrail.operators.impressions import quarantine_bad_impressions as rejected_rows
from clicktrail.plans import jobs as J
from clicktrail.plans.catalog import CtrTables
from clicktrail.plans.catalog import cumulative_ctr_job as run_on_tables
from clicktrail.schemas import COUNTS, IMPRESSIONS, QUARANTINE
from clicktrail.sources import partitions as P
from clicktrail.sources.tables import read_table, table_path
from clicktrail.sources.workspace import new_work_dir

# Example parameters: the log's first and last day, the day before it holds the seed snapshot.
FIRST_DAY = "20250601"
LAST_DAY = "20250614"
SEED_SNAPSHOT = "sum_20250531"
OLDER_SNAPSHOT = "sum_20250530"
SEED_DAY = "20250531"
EXAMPLE_DAY = "20250607"
SCAN_DAY = "20250603"
SCAN_COLUMNS = ["udid", "sessionid", "query", "timestamp", "gameid", "isclick", "isremain"]


def _impressions(spark, folder):
    return read_table(spark, folder, "search_impressions")


def _attribution(spark, folder) -> Attribution:
    """Attribution for queries that read its results, with the shared stages stored."""
    return Attribution.of(typed_rows(_impressions(spark, folder)), materialize=True)


def _stages(spark, folder) -> Attribution:
    """Attribution's stages for queries that need kept rows, searches or positions alone."""
    return Attribution.of(typed_rows(_impressions(spark, folder)))


def _snapshot(spark, folder, key):
    return read_table(spark, folder, "ctr_counts").where(F.col("datekey") == key)


def _seeded_warehouse(spark, name) -> J.Warehouse:
    return J.Warehouse(new_work_dir(spark, name))


def _seed(spark, folder, wh):
    J.seed_counts(spark, read_table(spark, folder, "ctr_counts"), wh)


# --- impressions, searches and sessions -----------------------------------------------

def normalize_impressions(spark: SparkSession, folder: str) -> DataFrame:
    return typed_rows(_impressions(spark, folder))


def quarantine_bad_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with an invalid time, stored apart from the valid ones and read back."""
    root = new_work_dir(spark, "quarantine")
    impressions = _impressions(spark, folder)
    impressions.where(is_valid_timestamp(F.col("timestamp"))).write.parquet(f"{root}/valid")
    rejected_rows(impressions).write.parquet(f"{root}/rejected")
    return spark.read.schema(QUARANTINE).parquet(f"{root}/rejected")


def dedupe_impressions(spark: SparkSession, folder: str) -> DataFrame:
    return flat_deduped(typed_rows(_impressions(spark, folder)))


def build_searches(spark: SparkSession, folder: str) -> DataFrame:
    return nest_searches(_stages(spark, folder).deduped)


def build_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return nest_sessions(_stages(spark, folder).positions)


def link_searches(spark: SparkSession, folder: str) -> DataFrame:
    return flat_links(_stages(spark, folder).positions)


def attribute_results(spark: SparkSession, folder: str) -> DataFrame:
    return _attribution(spark, folder).attributed


def flatten_sessions(spark: SparkSession, folder: str) -> DataFrame:
    attr = _attribution(spark, folder)
    return unnest_sessions(nest_sessions(attr.positions), nest_searches(attr.deduped))


def daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    return C.daily_counts(_attribution(spark, folder).attributed)


# --- rates and reports over the whole log -------------------------------------------

def attributed_ctr_by_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Attributed click-through rate of every (term, game) over the whole log."""
    return R.attributed_ctr_by_pair(_attribution(spark, folder).attributed)


def raw_ctr_by_pair(spark: SparkSession, folder: str) -> DataFrame:
    return R.raw_ctr_by_pair(_stages(spark, folder))


def attribution_lift(spark: SparkSession, folder: str) -> DataFrame:
    attr = _attribution(spark, folder)
    return R.attribution_lift(R.raw_ctr_by_pair(attr), R.attributed_ctr_by_pair(attr.attributed))


def ctr_by_day_and_pair(spark: SparkSession, folder: str) -> DataFrame:
    return R.ctr_by_day_and_pair(C.daily_counts(_attribution(spark, folder).attributed))


def game_ctr_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return R.game_ctr_rollup(_attribution(spark, folder).attributed)


def term_ctr_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return R.term_ctr_rollup(_attribution(spark, folder).attributed)


def inherited_clicks_by_game(spark: SparkSession, folder: str) -> DataFrame:
    return R.inherited_clicks_by_game(_attribution(spark, folder))


def term_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    return R.term_daily_stats(_stages(spark, folder))


def device_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    return R.device_daily_activity(_stages(spark, folder))


def hourly_search_volume(spark: SparkSession, folder: str) -> DataFrame:
    return R.hourly_search_volume(_stages(spark, folder))


def reformulation_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return R.reformulation_pairs(_stages(spark, folder))


def chain_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return R.chain_length_histogram(_attribution(spark, folder))


def failed_search_terms(spark: SparkSession, folder: str) -> DataFrame:
    return R.failed_search_terms(_stages(spark, folder))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.session_summary(_attribution(spark, folder)).select(*R.SESSION_SUMMARY_COLUMNS)


def long_chain_sessions(spark: SparkSession, folder: str, min_length: int = 20) -> DataFrame:
    return R.long_chain_sessions(_attribution(spark, folder), min_length)


def impression_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    return R.impression_validation_report(_impressions(spark, folder))


def late_row_report(spark: SparkSession, folder: str) -> DataFrame:
    return R.late_row_report(_impressions(spark, folder))


def repeat_impressions_report(spark: SparkSession, folder: str) -> DataFrame:
    return R.repeat_impressions_report(typed_rows(_impressions(spark, folder)))


def largest_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return R.largest_sessions(_impressions(spark, folder))


def cross_midnight_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return R.cross_midnight_sessions(_impressions(spark, folder))


def shared_session_ids(spark: SparkSession, folder: str) -> DataFrame:
    return R.shared_session_ids(_impressions(spark, folder))


def term_variant_groups(spark: SparkSession, folder: str) -> DataFrame:
    return R.term_variant_groups(_impressions(spark, folder))


def date_keys(spark: SparkSession, folder: str) -> DataFrame:
    return R.date_keys(_impressions(spark, folder))


def approx_devices_per_term(spark: SparkSession, folder: str) -> DataFrame:
    return S.approx_devices_per_term(_impressions(spark, folder))


def approx_session_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return S.approx_session_length_quantiles(_stages(spark, folder))


def heavy_hitter_terms(spark: SparkSession, folder: str) -> DataFrame:
    return S.heavy_hitter_terms(_stages(spark, folder))


def sample_sessions(spark: SparkSession, folder: str, rate: float = 0.01, seed: int = 42) -> DataFrame:
    return S.sample_sessions(_impressions(spark, folder), rate, seed)


# --- snapshots and serving ----------------------------------------------------------

def merge_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The day 20250531 added to snapshot sum_20250530, uncapped."""
    return C.merge_counts(_snapshot(spark, folder, OLDER_SNAPSHOT), _snapshot(spark, folder, SEED_DAY),
                          SEED_SNAPSHOT)


def cap_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return C.cap_exposure(merge_counts(spark, folder))


def click_through_rate(spark: SparkSession, folder: str) -> DataFrame:
    return C.with_click_through_rate(_snapshot(spark, folder, SEED_SNAPSHOT))


def serving_entries(spark: SparkSession, folder: str) -> DataFrame:
    return C.serving_entries(_snapshot(spark, folder, SEED_SNAPSHOT))


def format_ctr(spark: SparkSession, folder: str) -> DataFrame:
    return C.format_ctr(_snapshot(spark, folder, SEED_SNAPSHOT))


def top_games_per_term(spark: SparkSession, folder: str) -> DataFrame:
    return C.top_games_per_term(_snapshot(spark, folder, SEED_SNAPSHOT))


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    return C.snapshot_diff(_snapshot(spark, folder, OLDER_SNAPSHOT), _snapshot(spark, folder, SEED_SNAPSHOT))


def snapshot_validation(spark: SparkSession, folder: str) -> DataFrame:
    return C.snapshot_validation(read_table(spark, folder, "ctr_counts"))


def ctr_prior_fit(spark: SparkSession, folder: str) -> DataFrame:
    return C.fit_beta_prior(_snapshot(spark, folder, SEED_SNAPSHOT))


# --- storage and jobs -----------------------------------------------------------------

def partition_scan(spark: SparkSession, folder: str, key: str = SCAN_DAY,
                   columns: tuple[str, ...] = tuple(SCAN_COLUMNS)) -> DataFrame:
    return P.scan_partition(spark, table_path(folder, "search_impressions"), IMPRESSIONS, key, list(columns))


def partition_overwrite(spark: SparkSession, folder: str, key: str = SEED_SNAPSHOT) -> DataFrame:
    """Store ctr_counts by datekey, replace partition `key` with the rows of sum_20250530."""
    wh = _seeded_warehouse(spark, "overwrite")
    _seed(spark, folder, wh)
    replacement = P.scan_partition(spark, wh.counts, COUNTS, OLDER_SNAPSHOT)
    P.overwrite_partition(replacement, wh.counts, COUNTS, key)
    return P.scan_table(spark, wh.counts, COUNTS)


def daily_ctr_job(spark: SparkSession, folder: str, day: str = EXAMPLE_DAY) -> DataFrame:
    wh = _seeded_warehouse(spark, "daily")
    return J.daily_ctr_job(spark, _impressions(spark, folder), day, wh)


def bounded_output_files(spark: SparkSession, folder: str, day: str = EXAMPLE_DAY) -> DataFrame:
    wh = _seeded_warehouse(spark, "bounded")
    options = J.DailyOptions(max_attributed_files=5, max_count_files=3)
    return J.daily_ctr_job(spark, _impressions(spark, folder), day, wh, options)


def cumulative_ctr_job(spark: SparkSession, folder: str, day: str = FIRST_DAY) -> DataFrame:
    wh = _seeded_warehouse(spark, "cumulative")
    _seed(spark, folder, wh)
    return J.cumulative_ctr_job(spark, _impressions(spark, folder), day, wh)


def cumulative_ctr_range(spark: SparkSession, folder: str) -> DataFrame:
    wh = _seeded_warehouse(spark, "range")
    _seed(spark, folder, wh)
    return J.cumulative_ctr_range(spark, _impressions(spark, folder), FIRST_DAY, LAST_DAY, wh)


def resume_after_stop(spark: SparkSession, folder: str, stop_after_days: int = 5) -> DataFrame:
    """A range run stopped after some days, then restarted to the end."""
    wh = _seeded_warehouse(spark, "resume")
    _seed(spark, folder, wh)
    impressions = _impressions(spark, folder)
    J.cumulative_ctr_range(spark, impressions, FIRST_DAY, LAST_DAY, wh, max_days=stop_after_days)
    return J.cumulative_ctr_range(spark, impressions, FIRST_DAY, LAST_DAY, wh, resume=True)


def backfill_late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    wh = _seeded_warehouse(spark, "backfill")
    _seed(spark, folder, wh)
    impressions = _impressions(spark, folder)
    J.cumulative_ctr_range(spark, impressions, FIRST_DAY, LAST_DAY, wh)
    late = read_table(spark, folder, "search_impressions_late")
    return J.backfill_late_deliveries(spark, impressions, late, FIRST_DAY, LAST_DAY, wh)


def uncapped_vs_capped_ctr(spark: SparkSession, folder: str) -> DataFrame:
    wh = _seeded_warehouse(spark, "capped")
    _seed(spark, folder, wh)
    capped = J.cumulative_ctr_range(spark, _impressions(spark, folder), FIRST_DAY, LAST_DAY, wh)
    daily = P.scan_table(spark, wh.counts, COUNTS).where(F.col("datekey").between(FIRST_DAY, LAST_DAY))
    seed = P.scan_partition(spark, wh.counts, COUNTS, SEED_SNAPSHOT)
    return C.uncapped_vs_capped(capped, C.merge_counts(seed, daily, "plain"))


def export_serving_files(spark: SparkSession, folder: str, snapshot: str = SEED_SNAPSHOT) -> DataFrame:
    return J.export_serving_files(spark, _snapshot(spark, folder, snapshot), new_work_dir(spark, "export"))


def refile_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """File regular and late impressions under the day of their search time."""
    rows = _impressions(spark, folder).unionByName(read_table(spark, folder, "search_impressions_late"))
    return J.refile_impressions(spark, rows, new_work_dir(spark, "refiled"))


def rebuild_without_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Redo stored counts without the devices that have a session of long chains."""
    wh = _seeded_warehouse(spark, "devices")
    _seed(spark, folder, wh)
    J.cumulative_ctr_range(spark, _impressions(spark, folder), FIRST_DAY, LAST_DAY, wh)
    return J.rebuild_without_devices(spark, long_chain_sessions(spark, folder), FIRST_DAY, LAST_DAY, wh)


# --- streams ----------------------------------------------------------------------------


# --- click model -------------------------------------------------------------------------


def reformulation_types(spark: SparkSession, folder: str) -> DataFrame:
    return R.reformulation_types(_attribution(spark, folder))
