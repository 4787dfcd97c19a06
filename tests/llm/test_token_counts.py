import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from clicktrail.llm import token_counts
from clicktrail.llm.token_counts import CountTree, count_trees, read_ranks, recount

RANKS = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def encoding():
    return token_counts._encoding(RANKS)


def test_counts_after_any_edits_equal_counting_anew(encoding, monkeypatch):
    monkeypatch.setattr(token_counts, "LEAF", 12)
    pick = random.Random(7)
    parts = ["the", " the", " ", "  ", "\n", "'s", "don't", "é", " 漢字", "12", " 345", "...", " !", "\x1c", "\xa0", "🎉"]
    for _ in range(400):
        text = "".join(pick.choices(parts, k=pick.randrange(60)))
        tree = CountTree.of(text, encoding)
        assert (tree.chars[1], tree.tokens[1]) == (len(text), len(encoding.encode_ordinary(text)))
        for _ in range(6):
            start = pick.randrange(len(text) + 1)
            end = min(len(text), start + pick.choice([0, 0, 1, 3, 20]))
            text, _ = tree.edit(text, start, end, "".join(pick.choices(parts, k=pick.randrange(4))), encoding)
            assert (tree.chars[1], tree.tokens[1]) == (len(text), len(encoding.encode_ordinary(text)))


def test_texts_are_encoded_by_the_whole_pattern_without_looking_ahead(encoding):
    ranks = {token: encoding.encode_single_token(token) for token in encoding.token_byte_values()}
    whole = tiktoken.Encoding("whole", pat_str=token_counts.PATTERN, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(3)
    parts = ["a", "the", " ", "  ", "\n", "\r\n", "\t", "'s", "12", "!", "é", "漢", "\x1c", "\x85", "\xa0", "\u2003", "\u200b", "\u3000"]
    for _ in range(5000):
        text = "".join(pick.choices(parts, k=pick.randrange(12)))
        assert encoding.encode_ordinary(text) == whole.encode_ordinary(text), repr(text)
    assert "(?!" not in encoding._pat_str


def test_only_the_edited_leaf_is_encoded_again(encoding):
    text = "some quite ordinary words " * 2000
    tree = CountTree.of(text, encoding)
    _, encoded = tree.edit(text, 20_000, 20_004, "changed", encoding)
    assert encoded < 1.1 * token_counts.LEAF


def test_columns_over_odd_rows(spark, encoding):
    edits = [(2, 4, "new"), (0, 1, None), (90, 99, " end"), None]
    rows = [(None, edits), ("", None), ("short text", edits), ("short text", edits), ("word " * 50_000, [(-5, 3, "x")])]
    frame = spark.createDataFrame(rows, "text string, edits array<struct<start:int,end:int,text:string>>")
    trees = frame.select("*", count_trees(F.col("text"), RANKS).alias("tree"))
    found = trees.select("*", recount(F.col("text"), F.col("tree"), F.col("edits"), RANKS).alias("after")).collect()
    texts = {None: "new end", "": "", "short text": "hnewt text end", rows[4][0]: "x" + rows[4][0][3:]}
    for row in found:
        assert row.tree.tokens[1] == len(encoding.encode_ordinary(row.text or ""))
        assert row.after.n_tokens == len(encoding.encode_ordinary(texts[row.text])) == row.after.tree.tokens[1]
    assert trees.limit(0).count() == 0
