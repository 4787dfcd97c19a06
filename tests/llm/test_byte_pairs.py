import os
import random

import numpy as np
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from clicktrail.llm import byte_pairs
from clicktrail.llm.token_counts import PATTERN, read_ranks

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def codec():
    return byte_pairs.PairCodec(read_ranks(PATH), table_size=500)


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=codec.ids, special_tokens={})


def listed(ids):
    return np.frombuffer(ids, np.int32).tolist()


def test_ids_equal_the_library(codec, library):
    pick = random.Random(4)
    parts = ["a", "the", "ing", "un", "zz", " ", "  ", "\n", "\t", "'s", "é", "漢字", "\x00", "x" * 70, "🎉", ".", "!!", "12", "<|endoftext|>"]
    texts = ["", " ", *("".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(5000))]
    texts += ["".join(map(chr, (pick.choice([pick.randrange(1, 0x500), pick.randrange(0x4E00, 0x9000)]) for _ in range(60)))) for _ in range(300)]
    for text, ids in zip(texts, codec.encode(texts)):
        assert listed(ids) == library.encode_ordinary(text), repr(text)
        assert byte_pairs.decode(np.frombuffer(ids, np.int32), codec.tokens) == text.encode()


def test_long_words_and_long_texts(codec, library, monkeypatch):
    pick = random.Random(5)
    letters = "".join(pick.choices("abcdeinorst", k=5000))
    assert listed(codec.encode([letters])[0]) == library.encode_ordinary(letters)
    monkeypatch.setattr(byte_pairs, "CHUNK", 100)
    monkeypatch.setattr(byte_pairs, "CELLS", 2048)
    text = " ".join("".join(pick.choices("abé \n", k=pick.randint(1, 9))) for _ in range(3000))
    assert listed(codec.encode([text, "", letters])[0]) == library.encode_ordinary(text)
    assert max(map(len, codec.table)) <= byte_pairs.LONGEST_KEPT


def test_long_and_short_words_merge_alike(codec):
    pick = random.Random(6)
    for _ in range(200):
        word = "".join(pick.choices("abcdeinorst", k=pick.randint(2, 90))).encode()
        rows = codec.bytes[np.frombuffer(word, np.uint8)][None]
        merged = codec._merge_rows(rows)
        assert merged[merged != codec.padding].tobytes() == codec._merge_long(word)


def test_texts_are_cut_alike_with_and_without_characters_of_higher_planes():
    cut = regex.compile(PATTERN).findall
    points = [*range(0xD800), *range(0xE000, 0x10000)]
    for text in ("".join(f"a{c}1 {c}{c}\n{c}b" for c in map(chr, points[i : i + 256])) for i in range(0, len(points), 256)):
        assert byte_pairs.pre_tokens(text) == cut(text)
        assert byte_pairs.pre_tokens(text + "𝒳") == cut(text + "𝒳")


def test_columns_over_odd_rows(spark, library):
    texts = [None, "", "a b", "a b", " leading  and trailing ", "long " * 40_000, "z" * 50_000]
    rows = spark.createDataFrame([(t, "kept") for t in texts], "text string, ids string")
    ranks = read_ranks(PATH)
    coded = rows.select("text", "ids", byte_pairs.encode_byte_pairs(F.col("text"), ranks).alias("coded"))
    back = coded.select("*", byte_pairs.decode_byte_pairs(F.col("coded"), ranks).alias("back")).collect()
    assert sorted(str(r.text) for r in back) == sorted(map(str, texts))
    for row in back:
        assert row.coded == library.encode_ordinary(row.text or "")
        assert bytes(row.back).decode() == (row.text or "")
    assert coded.limit(0).count() == 0
