import hashlib
import random

import numpy as np
import pytest

from clicktrail.llm.repeats import remove_repeats, run_hashes


def brute(rows, span):
    """Each row's words, removed words and kept digest, from a table of all runs."""
    words = [(i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, w in words:
        for at in range(len(w) - span + 1):
            run = tuple(w[at : at + span])
            if i is not None:
                first[run] = min(i, first.get(run, i))
    found = []
    for i, w in words:
        cut = set()
        for at in range(len(w) - span + 1):
            if i is not None and first[tuple(w[at : at + span])] < i:
                cut.update(range(at, at + span))
        kept = b" ".join(x for n, x in enumerate(w) if n not in cut)
        found.append((i, len(w), len(cut), hashlib.sha256(kept).hexdigest()))
    return found


@pytest.mark.parametrize("span", [15, 50])
def test_removal_equals_brute_force(spark, span):
    pick = random.Random(span)
    common = [f"w{i}" for i in range(30)]
    passages = [pick.choices(common, k=pick.choice([span - 1, span, span + 30])) for _ in range(5)]
    rows = [(None, " ".join(passages[1])), (None, " ".join(passages[1])), (900, None), (901, ""), (902, " \t\n")]
    for i in range(60):
        parts = [pick.choice(passages) if pick.random() < 0.5 else pick.choices(common, k=pick.randrange(40)) for _ in range(4)]
        rows.append((i, pick.choice([" ", "\n", "  "]).join(w for p in parts for w in p)))
    rows += [(100 + i, rows[7][1]) for i in range(5)] + [(3, rows[8][1])] + [(200, "again " * 300), (201, "again " * 80)]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, mark string, n_words int")
    found = [tuple(r) for r in remove_repeats(docs, span).collect()]
    assert sorted(found, key=str) == sorted(brute(rows, span), key=str)


def test_no_rows(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_run_hashes_tell_order_apart():
    values = np.array([5, 9, 9, 5, 5, 9, 9], np.uint64)
    for length in range(1, 8):
        with np.errstate(over="ignore"):
            found = run_hashes(values, length, 0x9E3779B97F4A7C15).tolist()
        runs = [tuple(values[i : i + length]) for i in range(8 - length)]
        assert len(found) == len(runs)
        assert [found.index(f) for f in found] == [runs.index(r) for r in runs]
