from collections import Counter
from fractions import Fraction

import duckdb
import pytest

from clicktrail.llm import mixing, queries
from clicktrail.llm.mixing import cycle_parts, cycle_slots, mix_sources, quality_weights


def test_every_source_stays_within_a_block_of_its_share(spark):
    weights = {"a": 0.34, "b": 0.33, "c": 0.2, "d": 0.05, "e": 0.0301, "f": 0.04, "g": 0.0, None: 0.01}
    parts = cycle_parts(spark.createDataFrame(list(weights.items()), "source string, weight double"))
    counts = {r.source: r.parts for r in parts.collect()}
    cycle = sum(counts.values())
    assert cycle == mixing.CYCLE and min(counts.values()) == counts["g"] == 1
    assert all(abs(counts[s] / cycle - w) < 0.002 for s, w in weights.items())
    slots = sorted(cycle_slots(parts).collect(), key=lambda r: r.slot)
    assert [r.slot for r in slots] == list(range(cycle))
    placed = Counter()
    for row in slots:
        assert row.turn == placed[row.source]
        placed[row.source] += 1
        for source, share in counts.items():
            assert abs(placed[source] - Fraction(share, cycle) * (row.slot + 1)) < 1
    assert placed == counts


def test_weights_of_whole_slots_are_kept_exactly(spark):
    def parts(weights):
        return {r.source: (r.parts, r.cycle) for r in cycle_parts(spark.createDataFrame(weights, "source string, weight double")).collect()}

    six = parts([("half", 0.5), *((f"s{i}", 0.1) for i in range(5))])
    assert six["half"] == (2000, 4000) and six["s1"] == (400, 4000)
    many = parts([("half", 0.5), *((f"s{i}", 0.5 / 999) for i in range(999))])
    assert many["half"] == (2000, 4000) and {p for s, (p, _) in many.items() if s != "half"} == {2, 3}


def test_mix_keeps_all_rows_at_their_weights(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 100)
    rows = [(i, "big" if i % 3 else "small", "kept", i) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, block string, kind int")
    weights = spark.createDataFrame([("big", 1.0), ("small", 3.0), ("absent", 9.0)], "source string, weight double")
    found = sorted(mix_sources(docs, weights, block_rows=4).collect(), key=lambda r: r.mix_order)
    assert sorted((r.doc_id, r.source, r.kind) for r in found) == [(i, s, k) for i, s, _, k in rows]
    assert len({r.mix_order for r in found}) == 3000
    assert set(Counter((r.source, r.block) for r in found).values()) == {4}
    start = Counter(r.source for r in found[:1000])
    assert abs(start["small"] - 750) <= 8
    assert {r.source for r in found[-500:]} == {"big"}


def test_odd_rows(spark):
    rows = [(None, None), (None, None), (1, "a"), (1, "a"), (2, ""), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    for weights in (None, spark.createDataFrame([("a", None), (None, -1.0)], "source string, weight double")):
        found = mix_sources(docs, weights, block_rows=1).collect()
        assert sorted((str(r.doc_id), str(r.source)) for r in found) == sorted((str(i), str(s)) for i, s in rows)
        assert len({r.mix_order for r in found}) == 6
    assert mix_sources(docs.limit(0)).count() == 0


def test_quality_weights_equal_their_statement(spark, odd):
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{odd}/{name}.parquet')")
    expected = {r[0]: r[1:] for r in con.execute(queries.SOURCE_WEIGHTS_SQL).fetchall()}
    found = {r.source: r[1:] for r in queries.weight_sources_by_quality(spark, odd).collect()}
    assert found.keys() == expected.keys()
    assert all(found[s] == pytest.approx(expected[s]) for s in found)
    assert sum(r[-1] for r in found.values()) == pytest.approx(1)


def test_quality_weights_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "a", "four"), (3, "b", "four")], "doc_id long, source string, text string")
    labels = spark.createDataFrame([(2, 1), (3, 0), (9, 1), (1, None), (2, 7)], "doc_id long, quality int")
    found = {r.source: r[1:] for r in quality_weights(docs, labels).collect()}
    assert found == {None: (1, 0, 0, 0, 0.5, 0.0), "a": (1, 4, 1, 1, 0.75, 0.75), "b": (1, 4, 1, 0, 0.25, 0.25)}
    assert {r.weight for r in quality_weights(docs.where("text IS NULL"), labels.limit(0)).collect()} == {None}
