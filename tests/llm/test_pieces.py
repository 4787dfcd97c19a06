import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from clicktrail.llm import pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=PATH)


def test_ids_and_texts_equal_the_library(library):
    codec = pieces.PieceCodec(pieces.read_model(PATH), table_words=50)
    parts = ["a", "the", " ", "  ", "▁", "\n", "\t", "é", "漢", "\x00", "x" * 70, "🎉", ".", "</s>"]
    pick = random.Random(5)
    for _ in range(3000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 9)))
        ids = np.frombuffer(codec.encode(text), dtype=np.int32)
        assert ids.tolist() == library.encode(text), repr(text)
        assert codec.decode(ids).decode() == library.decode(ids.tolist()), repr(text)


def test_any_ids_decode_as_in_the_library(library):
    codec = pieces.PieceCodec(pieces.read_model(PATH))
    pick = random.Random(6)
    for _ in range(2000):
        ids = [pick.choice([0, 1, 2, pick.randrange(260), pick.randrange(32000)]) for _ in range(5)]
        assert codec.decode(np.array(ids)).decode() == library.decode(ids)


def test_columns_over_odd_rows(spark, library):
    texts = [None, "", "a b", "a b", " leading  and trailing ", "long " * 40_000, "z" * 50_000]
    rows = spark.createDataFrame([(t, "kept") for t in texts], "text string, ids string")
    model = pieces.read_model(PATH)
    coded = rows.select("text", "ids", pieces.encode_pieces(F.col("text"), model).alias("coded"))
    back = coded.select("*", pieces.decode_pieces(F.col("coded"), model).alias("back")).collect()
    assert sorted(map(str, (r.text for r in back))) == sorted(map(str, texts))
    for row in back:
        assert row.coded == library.encode(row.text or "")
        assert row.back == (row.text or "")
    assert coded.limit(0).count() == 0
