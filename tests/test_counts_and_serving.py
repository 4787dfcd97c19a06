import random

import pytest
from pyspark.sql import functions as F

from clicktrail.operators.counts import cap_exposure, format_ctr, merge_counts, serving_entries
from clicktrail.operators.impressions import normalize_impressions
from clicktrail.operators.reports import date_keys
from clicktrail.plans.jobs import fold_range
from clicktrail.schemas import COUNTS, IMPRESSIONS


def _counts(spark, rows, datekey):
    return spark.createDataFrame([(t, g, s, c, r, datekey) for t, g, s, c, r in rows], COUNTS)


MERGE_CASES = {
    "under the cap": ([("a", 1, 100.0, 10.0, 4.0)], [("a", 1, 50.0, 5.0, 1.0)], (150.0, 15.0, 5.0)),
    "exactly at the cap": ([("a", 1, 9000.0, 900.0, 450.0)], [("a", 1, 1000.0, 100.0, 50.0)], (10000.0, 1000.0, 500.0)),
    "over the cap": ([("a", 1, 10000.0, 1500.0, 300.0)], [("a", 1, 10000.0, 500.0, 200.0)], (10000.0, 1000.0, 0.025)),
    "new pair over the cap": ([], [("a", 1, 16000.0, 4000.0, 2000.0)], (10000.0, 2500.0, 0.125)),
    "an idle pair survives": ([("a", 1, 100.0, 10.0, 4.0)], [], (100.0, 10.0, 4.0)),
    "null shows drop the pair": ([("a", 1, None, 1.0, 1.0)], [], None),
}


@pytest.mark.parametrize("name", sorted(MERGE_CASES))
def test_merge_and_cap(spark, name):
    before, day, expected = MERGE_CASES[name]
    out = cap_exposure(merge_counts(_counts(spark, before, "sum_1"), _counts(spark, day, "2"), "sum_2")).collect()
    if expected is None:
        assert out == []
    else:
        assert [(r.numshow, r.numclick, r.numremain) for r in out] == [pytest.approx(expected)]


def test_scaled_remains(spark):
    out = cap_exposure(merge_counts(_counts(spark, [], "sum_1"), _counts(spark, [("a", 1, 16000.0, 4000.0, 2000.0)], "2"),
                                    "sum_2"), remain_mode="scaled").first()
    assert out.numremain == pytest.approx(1250.0)


def test_cap_applies_after_every_day(spark):
    seed = _counts(spark, [], "sum_20240100")
    daily = _counts(spark, [("a", 1, 20000.0, 10000.0, 0.0)], "20240101").union(
        _counts(spark, [("a", 1, 10000.0, 0.0, 0.0)], "20240102"))
    last = fold_range(seed, daily, "20240101", "20240102").where(F.col("datekey") == "sum_20240102").first()
    assert (last.numshow, last.numclick) == (10000.0, 2500.0)


def _day_by_day(seed, daily, days, datekey_of):
    snap = seed
    out = {}
    for d in days:
        snap = cap_exposure(merge_counts(snap, daily.where(F.col("datekey") == d), datekey_of(d)), cap=300.0)
        out[d] = sorted((tuple(r) for r in snap.collect()), key=repr)
    return out


def test_fold_equals_day_by_day(spark):
    # Made-up counts with nulls, gaps, null terms and values crossing a small cap.
    rnd = random.Random(3)
    days = ["20240101", "20240102", "20240103", "20240104"]

    def pick():
        return rnd.choice([None, float(rnd.randint(0, 200))])

    seed = _counts(spark, [(rnd.choice(["a", "b", None]), g, pick(), pick(), pick()) for g in range(12)], "sum_20231231")
    seed = seed.dropDuplicates(["searchterm", "gameid"])
    daily_rows = []
    for d in days:
        for g in rnd.sample(range(16), 8):
            for t in ["a", None]:
                daily_rows.append((t, g, float(rnd.randint(1, 250)), float(rnd.randint(0, 40)), float(rnd.randint(0, 5)), d))
    daily = spark.createDataFrame(daily_rows, COUNTS)
    expected = _day_by_day(seed, daily, days, lambda d: "sum_" + d)
    folded = fold_range(seed, daily, days[0], days[-1], cap=300.0)
    for d in days:
        got = sorted((tuple(r) for r in folded.where(F.col("datekey") == "sum_" + d).collect()), key=repr)
        assert len(got) == len(expected[d])
        assert got == expected[d]


def test_serving_text(spark):
    rows = [("a", 1, 3.0, 1.0, 0.0), ("b", 2, 1.0, 1.0, 0.0), ("c", 3, 10000.0, 1.0, 0.0),
            ("d", 4, 5.0, 0.0, 0.0), ("e", 5, 0.0, 1.0, 0.0), ("f", 6, 1.0, 1e-46, 0.0), (None, 7, 2.0, 1.0, 0.0),
            ("g", 8, 1024.0, 1.0, 0.0)]
    out = {r.key: r.value for r in serving_entries(_counts(spark, rows, "sum_1")).collect()}
    assert out == {"a": "0.33333334", "b": "1.0", "c": "1.0E-4", "g": "9.765625E-4"}


def test_six_decimals(spark):
    rows = [("a", 1, 3.0, 1.0, 0.0), ("b", 2, 128.0, 1.0, 0.0), ("c", 3, 1.0, 1.0, 0.0), ("d", 4, 0.0, 1.0, 0.0)]
    out = {r.searchterm: r.ctr_text for r in format_ctr(_counts(spark, rows, "sum_1")).collect()}
    assert out == {"a": ".333333", "b": ".007812", "c": "1.000000"}


def test_date_keys(spark):
    raw = spark.createDataFrame([(None, None, None, "1", 1, 0, 0, d) for d in ["20240301", "20240101"]], IMPRESSIONS)
    out = {r.datekey: tuple(r)[1:] for r in date_keys(raw).collect()}
    assert out == {"20240301": ("20240229", "sum_20240301", "sum_20240229"),
                   "20240101": ("20231231", "sum_20240101", "sum_20231231")}


def test_normalized_flags_and_times(spark):
    rows = [("u", "s", "q", t, None, c, None, "20240101") for t, c in
            [("1", 0), ("2", 1), ("3", 2), ("4", -1), ("5", None), (None, 1), ("1.5", 1), (" 12 ", 1), ("+7", 1),
             ("9223372036854775808", 1), ("12\n", 1), ("007", 0)]]
    out = {r.ts: (r.click, r.gameid, r.remain) for r in normalize_impressions(spark.createDataFrame(rows, IMPRESSIONS)).collect()}
    assert sorted(out) == [1, 2, 3, 4, 5, 7]
    assert {k: v[0] for k, v in out.items() if k <= 5} == {1: 0, 2: 1, 3: 1, 4: 1, 5: 0}
    assert all(v[1] == 0 for v in out.values())


def test_rate_text_is_shortest_round_trip(spark):
    import numpy as np

    # Made-up click and show counts across the range the store sees.
    rnd = random.Random(1)
    rows = []
    for _ in range(5000):
        s = rnd.randint(1, 10000)
        rows.append(("t", len(rows), float(s), float(rnd.randint(1, s)), 0.0))
    out = serving_entries(_counts(spark, rows, "sum_1")).collect()
    assert len(out) == len(rows)
    for r in out:
        shows, clicks = rows[int(r.field)][2], rows[int(r.field)][3]
        v = np.float32(clicks / shows)
        assert np.float32(float(r.value)) == v
        shortest = np.format_float_scientific(v, unique=True, trim="-").split("e")[0]
        digits = r.value.split("E")[0].replace(".", "").lstrip("0").rstrip("0") or "0"
        assert len(digits) <= len(shortest.replace(".", "").lstrip("0").rstrip("0") or "0")
