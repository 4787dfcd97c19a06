import random

import numpy as np
from pyspark.sql import functions as F

from clicktrail.llm import languages

# Made-up sentences are drawn from these common words.
WORDS = {
    "en": "the of and to in is that it was for with as his on be at by this had not are but from or have",
    "de": "der die und in den von zu das mit sich des auf nicht ein dem eine im auch es an werden aus er hat",
    "es": "de la que el en y a los del se las por un para con no una su al lo como pero sus le ya",
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il sont",
    "xx": "ka kaka miki toko zuzu wawa poko liki nunu tata",
}


def rows(count, seed):
    pick = random.Random(seed)
    return [
        (i, " ".join(pick.choices(WORDS[lang].split(), k=pick.randint(20, 60))), lang)
        for i in range(count)
        for lang in [list(WORDS)[i % 5]]
    ]


def predictions(frame, model):
    found = frame.select("doc_id", "text", languages.predict_language(F.col("text"), model).alias("found"))
    return [(r.doc_id, r.text, r.found.lang, r.found.score) for r in found.collect()]


def test_held_out_accuracy_and_odd_texts(spark):
    schema = "doc_id long, text string, lang string"
    odd = [(None, "the the", None), (1, None, "en"), (2, "123 !!", "de"), (2, "123 !!", "de")]
    model = languages.train(spark.createDataFrame(rows(500, 1) + odd, schema), texts_per_language=60)
    assert model.families == {"germanic": ["de", "en"], "romance": ["es", "fr"], "xx": ["xx"]}
    asked = rows(300, 2)
    found = predictions(spark.createDataFrame(asked, schema), model)
    right = sum(lang == expected for (_, _, lang, _), (_, _, expected) in zip(sorted(found), asked))
    assert right >= 290 and all(0 <= score <= 1 for *_, score in found)
    unknown = [(1, None), (2, ""), (3, " 42 ?! ²"), (4, "日本 the"), (5, "é " * 600_000)]
    found = predictions(spark.createDataFrame(unknown, "doc_id long, text string"), model)
    assert [lang == "und" for _, _, lang, _ in sorted(found)] == [True, True, True, False, False]


def test_nothing_or_one_language_to_learn(spark):
    frame = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    assert predictions(frame, languages.train(frame)) == [(1, "some words", "und", 0.0)]
    one = frame.withColumn("lang", F.lit("qq"))
    assert predictions(one, languages.train(one)) == [(1, "some words", "qq", 1.0)]


def test_features_do_not_depend_on_where_long_texts_are_cut(monkeypatch):
    text = "The Quick brown-fox, jumps over 12 lazy dogs. " * 3
    whole = languages.letter_features(text)
    monkeypatch.setattr(languages, "_CHUNK", 7)
    assert np.allclose(whole, languages.letter_features(text))
