"""All secrets in these tests are made up."""

import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktrail.llm import secret_scan
from clicktrail.llm.secret_scan import Words, best_path, find_secrets, marginals, mask_secrets, pattern_spans


def plain_spans(text):
    assign = r"""(?a)(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [("assign", *m.span()) for m in re.finditer(assign, text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if m.end() - m.start() >= 20]
    return found + [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if m.end() - m.start() >= 24]


def invented(pick, count):
    """Prose with an assigned hex token, a phone number or nothing of the kind."""
    words = "the river ran over old stones and she walked home with bread under her arm".split()
    for i in range(count):
        text = pick.choices(words, k=40)
        if i % 3 == 0:
            text[20:20] = ["token", "=", '"' + "".join(pick.choices("0123456789abcdef", k=40)) + '"']
        if i % 3 == 1:
            text[20] = f"555-{pick.randrange(1000, 9999)}"
        yield " ".join(text)


@pytest.fixture(scope="module")
def tagger(spark):
    docs = spark.createDataFrame([(t,) for t in invented(random.Random(1), 600)], "text string")
    return secret_scan.train_tagger(docs)


def test_patterns_equal_a_plain_version():
    pick = random.Random(2)
    parts = ["token", "API_key", "apikey", "PassWord", "secret: token:abcdefgh", "=", ":", " ", '"', "'", "abc123", "x" * 6,
             "AKIA" + "Z9" * 8, "AKIA", "é", "0123456789abcdef" * 2, "f" * 23, "\n", "ſecret"]
    for _ in range(4000):
        text = "".join(pick.choices(parts, k=pick.randrange(9)))
        words = Words(text)
        assert pattern_spans(text, words.raw, words.words) == plain_spans(text), repr(text)


def test_tagger_adds_what_no_pattern_describes(tagger):
    text = 'the old stones credential = "' + "9A4F" * 10 + '" and she walked home'
    (kind, start, end), = secret_scan.secrets_in(text, tagger)
    assert kind == "tagged" and "9A4F" * 10 in text[start:end] and end - start < 60
    for usual in invented(random.Random(3), 60):
        spans = secret_scan.secrets_in(usual, tagger)
        assert [s for s in spans if s[0] != "tagged"] == spans == sorted(plain_spans(usual), key=lambda s: s[1])


def test_copies_are_drawn_once(spark):
    texts = [f"text {i}" for i in range(2000)] + ["text 7"] * 3000
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert sorted(r.text for r in secret_scan._drawn_texts(docs, 10_000).collect()) == sorted(set(texts))
    assert 350 < secret_scan._drawn_texts(docs, 500).count() < 650


def test_a_secret_is_masked_beyond_its_pattern(spark, tagger):
    secret = "token = " + "9a4f" * 8 + "&" + "3b7c" * 4
    text = f"the old stones {secret} and she walked home"
    spans = secret_scan.secrets_in(text, tagger)
    assert [s for s in spans if s[0] != "tagged"] == sorted(plain_spans(text), key=lambda s: s[1])
    assert max(end for _, _, end in spans) == text.index(" and she")
    masked = spark.createDataFrame([(text,)], "text string").select(mask_secrets(F.col("text"), tagger)).first()[0]
    assert masked == "the old stones <secret> and she walked home"


def test_paths_and_marginals_equal_enumeration():
    numbers = np.random.default_rng(4)
    turns = numbers.normal(size=(3, 3))
    for _ in range(30):
        scores = numbers.normal(size=(4, 3)) * 3
        paths = {p: sum(scores[i, t] for i, t in enumerate(p)) + sum(turns[a, b] for a, b in zip(p, p[1:])) for p in product(range(3), repeat=4)}
        weights = {p: np.exp(s) for p, s in paths.items()}
        share, _ = marginals(scores[None], turns)
        whole = sum(weights.values())
        for i, t in product(range(4), range(3)):
            assert np.isclose(share[0, i, t], sum(w for p, w in weights.items() if p[i] == t) / whole)
        between = max(paths, key=lambda p: paths[p] + turns[0, p[0]] + turns[p[-1], 0])
        assert best_path(scores, turns) == list(between)
        model = secret_scan.Tagger(np.zeros((5, 18, 3)), np.zeros((3, 3)), turns)
        long = numbers.normal(size=(60, 3)) * 3 + [4, 0, 0]
        assert model.tag(long).tolist() == best_path(long, turns)


def test_columns_over_odd_rows(spark, tagger):
    secret = "é token=abcdef123456 AKIA" + "Q" * 16 + " ü"
    rows = [(None, 1), ("", 2), (secret, 3), (secret, 3), ("word " * 100_000, 4), (" \n", 5)]
    frame = spark.createDataFrame(rows, "text string, spans int")
    found = frame.select("text", find_secrets(F.col("text"), tagger).alias("found"))
    masked = found.select("text", "found", mask_secrets(F.col("text"), tagger).alias("masked")).collect()
    assert len(masked) == 6
    for row in masked:
        assert [tuple(s) for s in row.found if s.kind != "tagged"] == plain_spans(row.text or "")
        assert row.masked == ("é <secret> <secret> ü" if row.text == secret else row.text)
    nothing = secret_scan.train_tagger(frame.limit(0))
    assert secret_scan.secrets_in("credential = 9A4F9A4F9A4F", nothing) == []
