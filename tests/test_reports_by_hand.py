"""Reports over a made-up log of ten rows, with every result worked out by hand.

Device u1 searches four times in one session: x, a missing term, y (clicked) and z.  So
the first three are one chain that ends in a click, and z is a chain of its own.
"""

import tempfile

import pytest

from clicktrail.plans import queries
from clicktrail.schemas import IMPRESSIONS

NOON = 1748836800  # 2025-06-02 12:00 in UTC+8
D2, D3 = "20250602", "20250603"
LOG = [
    ("u1", "s1", "x", str(NOON), 1, 0, 0, D2),
    ("u1", "s1", "x", str(NOON), 1, 0, 0, D2),
    ("u1", "s1", "x", str(NOON), 2, 0, 0, D2),
    ("u1", "s1", None, str(NOON + 10), 1, 0, 0, D2),
    ("u1", "s1", "y", str(NOON + 20), 1, 1, 0, D2),
    ("u1", "s1", "y", str(NOON + 20), 1, 0, 0, D2),
    ("u1", "s1", "z", str(NOON + 30), 3, 0, 0, D2),
    (None, "s1", "x", str(NOON), 1, 0, 0, D2),
    ("u1", "s1", "x", str(NOON + 40), 2, 2, None, D3),
    ("u2", "s1", " ", "noon", None, 0, 0, D3),
]
EXPECTED = {
    "term_daily_stats": [
        (D2, "x", 2, 0, 1, 3), (D2, None, 1, 0, 1, 1), (D2, "y", 1, 1, 1, 1), (D2, "z", 1, 0, 1, 1), (D3, "x", 1, 1, 1, 1)],
    "device_daily_activity": [(D2, "u1", 1, 4, 1), (D2, None, 1, 1, 0), (D3, "u1", 1, 1, 1)],
    "reformulation_pairs": [(None, "y", 1, 1, 1), ("x", None, 1, 1, 1)],
    "chain_length_histogram": [(D2, 1, 2, 0, 2), (D2, 3, 1, 1, 4), (D3, 1, 1, 1, 1)],
    "failed_search_terms": [
        ("x", 3, 1, 1, 1, 1 / 3), (None, 1, 0, 1, 0, 0.0), ("y", 1, 1, 0, 0, 0.0), ("z", 1, 0, 0, 1, 1.0)],
    "session_summary": [
        (D2, "u1", "s1", 4, 1, 2, 5, 5, NOON, NOON + 30), (D2, None, "s1", 1, 0, 1, 1, 1, NOON, NOON),
        (D3, "u1", "s1", 1, 1, 1, 1, 1, NOON + 40, NOON + 40)],
    "inherited_clicks_by_game": [("x", 1, 1, 0), (None, 1, 1, 0)],
    "raw_ctr_by_pair": [
        ("x", 1, 2, 0, 0, 0.0), ("x", 2, 2, 1, 0, 0.5), (None, 1, 1, 0, 0, 0.0), ("y", 1, 1, 1, 0, 1.0), ("z", 3, 1, 0, 0, 0.0)],
    "repeat_impressions_report": [(D2, 8, 1, 2, 1), (D3, 1, 0, 0, 0)],
    "largest_sessions": [
        (1, D2, "u1", "s1", 7), (2, D2, None, "s1", 1), (3, D3, "u1", "s1", 1), (4, D3, "u2", "s1", 1)],
    "cross_midnight_sessions": [("u1", "s1", 2, D2, D3, 8)],
    "shared_session_ids": [("s1", 2, 2, 10)],
    "late_row_report": [(D2, D2, 8, 0), (D3, D2, 1, 1)],
    "impression_validation_report": [(D2, 8, 0, 1, 0, 1, 0, 0, 0, 0, 1, 0), (D3, 2, 1, 0, 0, 0, 1, 1, 1, 1, 0, 1)],
    "hourly_search_volume": [(D2, 12, 6, 7, 2)],
    "heavy_hitter_terms": [(D2, "x", 2), (D2, None, 1), (D2, "y", 1), (D2, "z", 1), (D3, "x", 1)],
    "attribute_results": [
        ("u1", "s1", "y", str(NOON + 20), 1, 2, 1, 0, D2), ("u1", "s1", None, str(NOON + 10), 1, 2, 1, 0, D2),
        ("u1", "s1", "x", str(NOON), 1, 2, 1, 0, D2), ("u1", "s1", "x", str(NOON), 2, 1, 0, 0, D2),
        ("u1", "s1", "z", str(NOON + 30), 3, 1, 0, 0, D2), (None, "s1", "x", str(NOON), 1, 1, 0, 0, D2),
        ("u1", "s1", "x", str(NOON + 40), 2, 1, 1, 0, D3)],
}


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="by-hand-")
    spark.createDataFrame(LOG, IMPRESSIONS).repartition(2).write.parquet(f"{path}/search_impressions.parquet")
    return path


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report(spark, folder, name):
    found = [tuple(r) for r in getattr(queries, name)(spark, folder).collect()]
    assert sorted(found, key=repr) == sorted(EXPECTED[name], key=repr)
