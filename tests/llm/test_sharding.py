import random

from clicktrail.llm.sharding import contiguous_shards


def cut(spark, rows, shards):
    frame = spark.createDataFrame(rows, "id long, size long, part string").repartition(5)
    return contiguous_shards(frame, ["id"], "size", shards).collect()


def test_shards_are_contiguous_gapless_and_balanced(spark):
    pick = random.Random(1)
    rows = [(i, int(pick.paretovariate(1.2) * 10), "kept") for i in range(3000)]
    found = sorted(cut(spark, rows, 7), key=lambda r: r.id)
    assert [(r.id, r.size, r.part) for r in found] == rows
    assert [r.shard for r in found] == sorted(r.shard for r in found)
    total, largest = sum(r[1] for r in rows), max(r[1] for r in rows)
    for shard in range(7):
        mine = [r for r in found if r.shard == shard]
        assert [r.slot for r in mine] == list(range(len(mine)))
        assert abs(sum(r.size for r in mine) - total / 7) <= largest


def test_odd_rows(spark):
    rows = [(None, 5, None), (None, 5, None), (1, None, "a"), (2, 0, "b"), (3, 1000, "c"), (3, 1000, "c")]
    found = cut(spark, rows, 4)
    assert len(found) == 6 and {r.shard for r in found} <= {0, 1, 2, 3}
    assert len({(r.shard, r.slot) for r in found}) == 6
    assert cut(spark, [], 4) == []
    assert [(r.shard, r.slot) for r in cut(spark, [(1, 0, "all empty")], 3)] == [(0, 0)]
