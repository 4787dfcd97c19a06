import random
import re

import numpy as np

from clicktrail.llm import quality
from clicktrail.llm.quality import count_text, judge_quality, robust_distances


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    repeated = sum(line in lines[:i] for i, line in enumerate(lines))
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (len(words), sum(map(len, words)), symbols, len(lines), repeated, len(covered))


def test_counts_equal_a_plain_version():
    pick = random.Random(2)
    parts = ["a", "b", "ä#", "\n", "\n\n", " ", "\t", " ", "|", "\x85", "<$>", "𝒳"]
    texts = [None, "", " \n ", "a b c d e", "a a a a a a", "one\none\n one\n\n\n"]
    texts += [" ".join(pick.choices(parts, k=pick.randrange(60))) for _ in range(400)]
    for text in texts:
        assert count_text(text) == plain_counts(text), repr(text)


def test_distances_see_past_a_fifth_of_outliers(spark):
    random_numbers = np.random.default_rng(1)
    usual = random_numbers.multivariate_normal([5, 1], [[1, 0.8], [0.8, 1]], 800)
    odd = random_numbers.normal([5, 9], 0.1, (200, 2))
    rows = [(i, ["one"], m.tolist()) for i, m in enumerate(np.concatenate([usual, odd]))]
    rows += [(i + 3000, ["clean"], m.tolist()) for i, m in enumerate(usual)]
    rows += [(2000, ["few"], [0.0, 0.0]), (2001, None, [0.0, 0.0])]
    frame = spark.createDataFrame(rows, "id int, cells array<string>, measures array<double>")
    found = {r.id: r.distance for r in robust_distances(frame, [0.01, 0.01], [1.0, 1.0], "id").collect()}
    assert found[2000] == 0 and found[2001] is None
    exact = np.einsum("ij,jk,ik->i", usual - [5, 1], np.linalg.inv([[1, 0.8], [0.8, 1]]), usual - [5, 1])
    assert 0.85 < np.median([found[i + 3000] / exact[i] for i in range(800)]) < 1.15
    # The core holds three quarters of all rows, so more of the usual ones if others are odd.
    assert 0.5 < np.median([found[i] / exact[i] for i in range(800)]) < 1
    assert min(found[i] for i in range(800, 1000)) > 50


def test_verdicts_over_odd_rows(spark):
    pick = random.Random(3)
    usual = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("am", "est", "ol", "unter", "irk")]
    rows = [(i, " ".join(pick.choices(usual, k=pick.randint(30, 300))), "en", "web" if i % 3 else None) for i in range(900)]
    odd = [
        (1000, " ".join(w + "***" for w in pick.choices(usual, k=200)), "en", "web"),
        (1001, "short text", "en", "web"),
        (1002, None, None, None),
        (1003, "again and again and " * 50, "en", "web"),
        (1003, "again and again and " * 50, "en", "web"),
        (1004, rows[0][1], "qq", "rare"),
        (None, rows[1][1], "en", "web"),
    ]
    schema = "doc_id long, text string, lang string, source string"
    found = judge_quality(spark.createDataFrame(rows + odd, schema)).collect()
    assert len(found) == len(rows) + len(odd)
    assert {r.doc_id for r in found if r.base_failed} == {1001, 1002, 1003}
    assert {r.doc_id for r in found if not r.kept} == {1000, 1001, 1002, 1003}
    few = judge_quality(spark.createDataFrame(rows[:5], schema)).collect()
    assert len(few) == 5 and all(r.kept and r.distance < 5 for r in few)
    assert judge_quality(spark.createDataFrame([], schema)).count() == 0


def test_repetition_and_rare_kinds_are_judged(spark):
    """All texts are made up."""
    pick = random.Random(5)
    usual = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("am", "est", "ol", "unter", "irk")]

    def lines(count):
        return [" ".join(pick.choices(usual, k=12)) for _ in range(count)]

    rows = [(i, "\n".join(lines(pick.randint(5, 25))), "en", "web") for i in range(600)]
    repeated = "\n".join(f"{line}\n{usual[0]} {usual[1]}" for line in lines(20))
    symbols = " ".join(w + "***" for w in pick.choices(usual, k=200))
    odd = [(1000, repeated, "en", "web"), (1001, symbols, "qq", "rare"), (1002, symbols, "en", "rare"), (1003, symbols, None, None)]
    rare = [(1004, rows[0][1], "qq", "rare"), (1005, rows[1][1], "en", "rare"), (1006, rows[2][1], None, None)]
    found = judge_quality(spark.createDataFrame(rows + odd + rare, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in found.collect() if not r.kept} == {1000, 1001, 1002, 1003}
    assert found.where("base_failed OR distance IS NULL").count() == 0


def test_core_widening_of_a_line_is_known():
    # The middle three quarters of a standard normal variable have a variance of 0.3684.
    assert abs(quality._core_widening(1) - 1 / 0.3684) < 0.02


def test_groups_count_more_for_themselves_the_more_rows_they_have(spark):
    """Each group of n rows lies 3 from the rest; its middle row's distance falls without a jump."""
    usual = np.random.default_rng(7).normal(0, 0.5, 40_000).tolist()
    rows = [(None, ["rest", "all"], [m]) for m in usual]
    sizes = [1, 11, 51, 151, 199, 201, 301, 1001, 3001]
    for n in sizes:
        spread = np.linspace(-0.1, 0.1, n) if n > 1 else [0.0]
        rows += [(n if i == n // 2 else None, [f"group {n}", "all"], [3 + float(m)]) for i, m in enumerate(spread)]
    frame = spark.createDataFrame(rows, "id long, cells array<string>, measures array<double>")
    distances = {r.id: r.distance for r in robust_distances(frame, [0.01], [1.0], "id").where("id IS NOT NULL").collect()}
    found = [distances[n] for n in sizes]
    assert found == sorted(found, reverse=True)
    assert found[0] > 20 and found[-1] < 0.1
    assert distances[199] < 1.05 * distances[201]


def test_pooling_equals_a_joint_estimate():
    random_numbers = np.random.default_rng(9)
    wider = random_numbers.normal(1, 2, (quality.WIDER_ROWS, 3))
    own = random_numbers.normal(3, 1, (70, 3))

    def level(rows):
        return len(rows), rows.mean(axis=0), np.cov(rows.T, bias=True)

    first = (10**12, *level(wider)[1:])
    centre, scatter = quality.pooled([first, level(own)], [1.0] * 3)
    together = level(np.concatenate([wider, own]))
    assert np.allclose(centre, together[1]) and np.allclose(scatter, together[2])
