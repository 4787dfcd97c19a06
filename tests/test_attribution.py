import random

import pytest
from pyspark.sql import functions as F

from clicktrail.operators.attribution import Attribution, attribute_results
from clicktrail.operators.chains import link_searches
from clicktrail.operators.impressions import dedupe_impressions, normalize_impressions
from clicktrail.operators.reports import impression_validation_report, repeat_impressions_report, session_summary
from clicktrail.schemas import IMPRESSIONS
from clicktrail.sources.tables import read_table
from tests import model


def _raw(spark, searches, datekey="20240101", udid="u", sessionid="s"):
    rows = []
    for term, ts, games in searches:
        for gameid, click, remain in games:
            rows.append((udid, sessionid, term, str(ts), gameid, click, remain, datekey))
    return spark.createDataFrame(rows, IMPRESSIONS)


def _result(df):
    got = {}
    for r in df.collect():
        got.setdefault(f"{r.searchterm}@{r.querytimestamp}", {})[r.gameid] = (r.numshow, r.numclick, r.numremain)
    return got


CASES = {
    "lone search": ([("a", 1, [(1, 0, 0), (2, 1, 1)])], {"a@1": {1: (1, 0, 0), 2: (1, 1, 1)}}),
    "missing games are inherited": (
        [("a", 1, [(1, 0, 0)]), ("b", 2, [(2, 1, 1), (3, 0, 0)])],
        {"a@1": {1: (1, 0, 0), 2: (1, 1, 1), 3: (1, 0, 0)}, "b@2": {2: (1, 1, 1), 3: (1, 0, 0)}},
    ),
    "shown then clicked": (
        [("a", 1, [(1, 0, 0)]), ("b", 2, [(1, 1, 1)])],
        {"a@1": {1: (2, 1, 1)}, "b@2": {1: (2, 1, 1)}},
    ),
    "two shows reach a search in between": (
        [("a", 1, [(1, 0, 0)]), ("b", 2, [(2, 0, 0)]), ("c", 3, [(1, 1, 0)])],
        {"a@1": {1: (2, 1, 0), 2: (1, 0, 0)}, "b@2": {1: (2, 1, 0), 2: (1, 0, 0)}, "c@3": {1: (2, 1, 0)}},
    ),
    "shows never reach three": (
        [("a", 1, [(1, 0, 0)]), ("b", 2, [(1, 0, 0)]), ("c", 3, [(1, 1, 0)])],
        {"a@1": {1: (2, 1, 0)}, "b@2": {1: (2, 1, 0)}, "c@3": {1: (2, 1, 0)}},
    ),
    "a clicked search gives but does not take": (
        [("a", 1, [(1, 0, 0)]), ("b", 2, [(2, 1, 0)]), ("c", 3, [(3, 1, 0)])],
        {"a@1": {1: (1, 0, 0), 2: (1, 1, 0)}, "b@2": {2: (1, 1, 0)}, "c@3": {3: (1, 1, 0)}},
    ),
    "a chain needs no click": (
        [("a", 1, [(1, 1, 0)]), ("b", 2, [(2, 0, 0)]), ("c", 3, [(3, 0, 0)])],
        {"a@1": {1: (1, 1, 0)}, "b@2": {2: (1, 0, 0), 3: (1, 0, 0)}, "c@3": {3: (1, 0, 0)}},
    ),
    "the nearest unclicked copy wins": (
        [("a", 1, [(2, 0, 0)]), ("b", 2, [(1, 0, 0)]), ("c", 3, [(1, 0, 1)])],
        {"a@1": {1: (1, 0, 0), 2: (1, 0, 0)}, "b@2": {1: (1, 0, 0)}, "c@3": {1: (1, 0, 1)}},
    ),
    "a repeat with a click marks the kept copy": (
        [("a", 1, [(1, 0, 0), (1, 1, 1)]), ("b", 2, [(2, 1, 0)])],
        {"a@1": {1: (1, 1, 1)}, "b@2": {2: (1, 1, 0)}},
    ),
    "a replaced copy loses its remain flag": (
        [("a", 1, [(1, 0, 1)]), ("b", 2, [(1, 1, 0)])],
        {"a@1": {1: (2, 1, 0)}, "b@2": {1: (2, 1, 0)}},
    ),
    "on a tie the smaller term is newer": (
        [("a", 1, [(1, 1, 0)]), ("b", 1, [(2, 0, 0)])],
        {"a@1": {1: (1, 1, 0)}, "b@1": {1: (1, 1, 0), 2: (1, 0, 0)}},
    ),
    "one term at two times is two searches": (
        [("a", 1, [(1, 0, 0)]), ("a", 2, [(1, 1, 0)])],
        {"a@1": {1: (2, 1, 0)}, "a@2": {1: (2, 1, 0)}},
    ),
    "times sort as numbers": (
        [("a", 9, [(1, 0, 0)]), ("b", 10, [(2, 1, 0)])],
        {"a@9": {1: (1, 0, 0), 2: (1, 1, 0)}, "b@10": {2: (1, 1, 0)}},
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_hand_cases(spark, name):
    searches, expected = CASES[name]
    got = _result(attribute_results(normalize_impressions(_raw(spark, searches))))
    assert got == expected


def test_sessions_are_kept_apart(spark):
    a = _raw(spark, [("a", 1, [(1, 0, 0)])], udid="u1")
    b = _raw(spark, [("b", 2, [(2, 1, 0)])], udid="u2")
    c = _raw(spark, [("c", 3, [(3, 1, 0)])], udid="u1", datekey="20240102")
    out = attribute_results(normalize_impressions(a.union(b).union(c))).collect()
    assert sorted((r.udid, r.searchterm, r.gameid) for r in out) == [("u1", "a", 1), ("u1", "c", 3), ("u2", "b", 2)]


def test_null_keys_and_empty_input(spark):
    raw = spark.createDataFrame(
        [(None, None, None, "5", None, 1, None, "20240101"), (None, None, "x", "4", 7, 0, 1, "20240101")],
        IMPRESSIONS,
    )
    out = sorted((tuple(r) for r in attribute_results(normalize_impressions(raw)).collect()), key=repr)
    assert out == sorted([
        (None, None, None, "5", 0, 1, 1, 0, "20240101"),
        (None, None, "x", "4", 0, 1, 1, 0, "20240101"),
        (None, None, "x", "4", 7, 1, 0, 1, "20240101"),
    ], key=repr)
    empty = spark.createDataFrame([], IMPRESSIONS)
    assert attribute_results(normalize_impressions(empty)).count() == 0


def _model_rows(normalized):
    return [
        (r.datekey, r.udid, r.sessionid, r.query, r.ts, r.gameid, r.click, r.remain)
        for r in normalized.collect()
    ]


def _random_sessions(spark, seed, n_rows=3000):
    # Made-up sessions with ties, repeats, null keys and a long bot-like chain.
    rnd = random.Random(seed)
    rows = []
    for _ in range(n_rows):
        udid = rnd.choice(["d1", "d2", None])
        session = rnd.choice(["s1", "s2", None])
        day = rnd.choice(["20240101", "20240102"])
        term = rnd.choice(["a", "b", "B", " a", None, "喵"])
        ts = str(rnd.randint(1_700_000_000_000, 1_700_000_900_000) // 50_000 * 50_000)
        rows.append((udid, session, term, ts, rnd.randint(0, 6), rnd.choice([0, 0, 0, 1, 2, None]),
                     rnd.choice([0, 1, None]), day))
    for i in range(150):
        rows.append(("bot", "b", f"q{i % 7}", str(1_700_000_000_000 + i * 7_000), i % 5, 0, 0, "20240101"))
    return spark.createDataFrame(rows, IMPRESSIONS)


@pytest.mark.parametrize("bucket_seconds", [1, 600, 10**9])
def test_random_sessions_match_model(spark, bucket_seconds):
    normalized = normalize_impressions(_random_sessions(spark, 7))
    expected = sorted(model.attribute(_model_rows(normalized)), key=repr)
    got = sorted((tuple(r) for r in attribute_results(normalized, bucket_seconds).collect()), key=repr)
    assert got == expected


@pytest.mark.parametrize("large_session", [0, 200])
@pytest.mark.parametrize("bucket_seconds", [1, 600, 10**9])
def test_large_sessions_match_model(spark, bucket_seconds, large_session):
    normalized = normalize_impressions(_random_sessions(spark, 7))
    rows = _model_rows(normalized)
    attr = Attribution.of(normalized, bucket_seconds, large_session=large_session)
    assert sorted((tuple(r) for r in attr.attributed.collect()), key=repr) == sorted(model.attribute(rows), key=repr)
    got = {(r.datekey, r.udid, r.sessionid, r.query, r.ts): (r.pos, r.chain, r.clicked)
           for r in link_searches(attr.positions).collect()}
    assert got == model.positions(rows)


def test_reports_are_the_same_for_large_sessions(spark):
    raw = _random_sessions(spark, 5)
    normalized = normalize_impressions(raw)
    for report, rows in (
        (dedupe_impressions, normalized), (repeat_impressions_report, normalized), (impression_validation_report, raw),
    ):
        whole, *spread = [sorted(map(repr, report(rows, large_session=n).collect())) for n in (10**9, 0, 200)]
        assert whole and spread == [whole, whole]
    whole, *spread = [
        sorted(map(repr, session_summary(Attribution.of(normalized, large_session=n)).collect())) for n in (10**9, 0, 200)
    ]
    assert whole and spread == [whole, whole]


def test_link_searches_match_model(spark):
    normalized = normalize_impressions(_random_sessions(spark, 11))
    expected = model.positions(_model_rows(normalized))
    linked = link_searches(Attribution.of(normalized, bucket_seconds=1).positions).collect()
    got = {(r.datekey, r.udid, r.sessionid, r.query, r.ts): (r.pos, r.chain, r.clicked) for r in linked}
    assert got == expected


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_log_matches_model(spark, which, sf001, odd):
    folder = sf001 if which == "sf0.01" else odd
    normalized = normalize_impressions(read_table(spark, folder, "search_impressions"))
    expected = sorted(model.attribute(_model_rows(normalized)), key=repr)
    got = sorted((tuple(r) for r in attribute_results(normalized, materialize=True).collect()), key=repr)
    assert len(got) == len(expected)
    assert got == expected


def test_laws(spark, sf001):
    out = attribute_results(normalize_impressions(read_table(spark, sf001, "search_impressions")))
    bad = out.where(~F.col("numshow").isin(1, 2) | ((F.col("numshow") == 2) & (F.col("numclick") != 1)))
    assert bad.count() == 0
    keys = ["datekey", "udid", "sessionid", "searchterm", "querytimestamp", "gameid"]
    assert out.count() == out.select(*keys).distinct().count()


def test_hot_session_in_one_bucket(spark):
    # Made-up bot session: 3000 searches within one minute, a click every 100th search.
    rows = []
    for i in range(3000):
        rows.append(("bot", "0", f"t{i % 13}", str(1_700_000_000_000 + i * 10), i % 7, int(i % 100 == 0), 0, "20240101"))
    normalized = normalize_impressions(spark.createDataFrame(rows, IMPRESSIONS))
    expected = sorted(model.attribute(_model_rows(normalized)), key=repr)
    got = sorted((tuple(r) for r in attribute_results(normalized, materialize=True).collect()), key=repr)
    assert got == expected
