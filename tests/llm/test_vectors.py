import numpy as np
from tests.llm.test_simhash import plain_groups

from clicktrail.llm import vectors
from clicktrail.llm.vectors import near_duplicate_vectors


def clustered(count, size, seed):
    """Random vectors, most of them alone, some near each other at many cosines."""
    random = np.random.default_rng(seed)
    rows = random.standard_normal((count, size))
    for i in range(0, count // 2):
        rows[i] = rows[i % 12] + random.standard_normal(size) * random.uniform(0, 0.5)
    return rows.astype(np.float32)


def brute(rows, least):
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= least
    return [(i, j) for i, j in zip(*np.nonzero(near)) if i < j]


def compare(spark, rows):
    pairs = brute(rows, 0.95)
    frame = spark.createDataFrame([(i, r.tolist(), "x") for i, r in enumerate(rows)], "vec_id long, embedding array<float>, vector string")
    found = {r.vec_id: r for r in near_duplicate_vectors(frame).collect()}
    degree = np.zeros(len(rows), int)
    for i, j in pairs:
        degree[i] += 1
        degree[j] += 1
    assert {i: r.n_links for i, r in found.items()} == dict(enumerate(degree.tolist()))
    groups = plain_groups(range(len(rows)), pairs)
    assert {i: r.component_id for i, r in found.items()} == groups
    assert {i for i, r in found.items() if r.kept} == set(groups.values())


def test_links_equal_brute_force(spark):
    rows = clustered(600, 16, 1)
    rows[100:140] = rows[3]  # many equal vectors
    compare(spark, rows)


def test_crowded_filters_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 40)
    compare(spark, clustered(400, 8, 2))


def test_top_filters_are_the_closest_directions():
    rows = clustered(20, 10, 3)
    few = vectors.best_filters(rows, 9, passed=5)
    all_sorted = vectors.best_filters(rows, 9, passed=81)
    assert (few == all_sorted[:, :5]).all() and all(len(set(r)) == 81 for r in all_sorted.tolist())


def test_odd_vectors_link_with_nothing(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(0, [1.0, 2.0]), (1, [2.0, 4.0]), (2, None), (3, []), (4, [0.0, 0.0]), (5, [1.0, None]),
            (6, [nan, 1.0]), (7, [inf, 1.0]), (8, [1.0, 2.0, 0.0]), (9, [1.0]), (10, [1.0, 2.0]), (None, [1.0, 2.0])]
    frame = spark.createDataFrame(rows, "vec_id int, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(frame).collect()}
    assert len(found) == 12
    assert found[0] == (3, 0, True) and found[1] == found[10] == found[None] == (3, 0, False)
    assert all(found[i] == (0, i, True) for i in (2, 3, 4, 5, 6, 7, 8, 9))
    assert near_duplicate_vectors(frame.limit(0)).count() == 0
