import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktrail.llm.whitening import (
    Spectrum,
    complete_vectors,
    deviation,
    fit_whitening,
    identity_error,
    rank_one_update,
    whiten,
)


@pytest.mark.parametrize("kind", ["plain", "equal values", "sparse", "tiny", "zeros"])
def test_rank_one_updates_equal_a_full_decomposition(kind):
    random = np.random.default_rng(3)
    for size in (1, 2, 5, 40):
        values, vectors = np.sort(random.exponential(5, size)), np.linalg.qr(random.standard_normal((size, size)))[0]
        if kind == "equal values":
            values = np.sort(random.integers(0, 3, size)).astype(float)
        if kind == "zeros":
            values[:] = 0
        whole = vectors * values @ vectors.T
        for step in range(30):
            update = random.standard_normal(size) * (1e-9 if kind == "tiny" else 1)
            if kind == "sparse":
                update = vectors[:, step % size] * 2 + (step % 2) * vectors[:, 0]
            whole += np.outer(update, update)
            values, vectors = rank_one_update(values, vectors, update)
        scale = max(1e-300, np.abs(whole).max())
        assert np.abs(vectors * values @ vectors.T - whole).max() < 1e-12 * scale
        assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-12
        assert np.abs(np.sort(values) - np.linalg.eigvalsh(whole)).max() < 1e-12 * scale * size


def test_spectra_add_up():
    rows = np.random.default_rng(4).integers(999_000, 1_001_000, (300, 7))
    parts = []
    for start, stop in ((0, 3), (3, 120), (120, 300)):
        parts.append(Spectrum.empty(7))
        parts[-1].add_rows(rows[start:stop])
    for other in parts[1:]:
        parts[0].add_spectrum(other)
    centred = rows - rows.mean(axis=0)
    assert parts[0].count == 300 and (parts[0].sums == rows.sum(axis=0)).all()
    found = parts[0].vectors * parts[0].values @ parts[0].vectors.T
    assert np.abs(found / (centred.T @ centred) - 1).max() < 1e-8


def test_whitening_equals_a_plain_one(spark):
    random = np.random.default_rng(5)
    plain = np.floor(random.standard_normal((900, 6)) @ random.standard_normal((6, 6)) * 300).astype(int) + 1_000_000
    rows = spark.createDataFrame(list(enumerate(plain.tolist())), "id int, vector array<long>").repartition(40)
    fit = fit_whitening(rows, components=4)
    found = {r.id: r for r in rows.select("id", deviation(F.col("vector"), fit).alias("far"), whiten(F.col("vector"), fit).alias("white")).collect()}
    centred = plain - plain.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 900)
    expected = (centred @ vectors / np.sqrt(values))[:, ::-1][:, :4]
    white = np.array([found[i].white for i in range(900)])
    signs = np.sign((white * expected).sum(axis=0))
    assert np.abs(white * signs - expected).max() < 1e-9
    assert np.abs(fit.explained - values[::-1][:4] / values.sum()).max() < 1e-12
    assert 0 <= identity_error(rows, fit) < 1e-9
    sums = plain.sum(axis=0)
    assert all(found[i].far == sum((900 * int(x) - int(s)) ** 2 for x, s in zip(plain[i], sums)) for i in range(900))


def test_odd_vectors(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(0, None), (1, []), (2, [1.0, None]), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [1.0]), (6, [3.0, 1.0]), (6, [3.0, 1.0]), (None, [5.0, 1.0])]
    frame = spark.createDataFrame(rows, "id int, vector array<double>")
    complete = complete_vectors(frame, "vector")
    assert sorted(str(r.id) for r in complete.collect()) == ["6", "6", "None"]
    whole = complete.select("id", F.col("vector").cast("array<long>").alias("vector"))
    fit = fit_whitening(whole)
    # Only the first entry varies.
    assert len(fit.variances) == 1 and fit.explained[0] == 1
    assert sorted(round(abs(r[0][0]), 9) for r in whole.select(whiten(F.col("vector"), fit)).collect()) == [0.707106781, 0.707106781, 1.414213562]
    same = whole.where("id = 6")
    assert len(fit_whitening(same).variances) == 0
    assert {len(r[0]) for r in same.select(whiten(F.col("vector"), fit_whitening(same))).collect()} == {0}
    assert complete_vectors(frame.limit(0), "vector").count() == 0
    assert fit_whitening(whole.limit(0)) is None
