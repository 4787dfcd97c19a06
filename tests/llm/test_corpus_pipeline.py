import os

import corpus_pipeline as P
from clicktrail.llm import mixing


def test_stages_on_odd_rows(spark):
    """The secret and the documents are made up."""
    text = "the quick brown fox jumps over the lazy dog while the band plays on and the rain keeps falling"
    rows = [(i, f"{w} went on to say {text} {w}", "en", f"s{i % 3}", 0, "x") for i, w in enumerate(["he", "she", "they", "who"])]
    rows += [(10, text, "en", None, 0, "x"), (11, text.upper(), "en", "s1", 0, "x"), (12, None, None, None, 0, None),
             (13, "123 !", "en", "s1", 0, "x"), (14, "token = abcdef123456 und so weiter", "de", "s2", 0, "x"), (None, "der die das und", None, "s2", 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, ids string")
    kept = P.keep_known_languages(spark, docs, "")
    told = {r.doc_id: r.lang for r in kept.collect()}
    assert told == {**dict.fromkeys([0, 1, 2, 3, 10, 11], "en"), 14: "de", None: told[None]} and told[None] in ("de", "en")
    single = P.keep_one_of_near_duplicates(spark, kept, "")
    assert {10, 14, None} <= {r.doc_id for r in single.collect()} <= {0, 1, 2, 3, 10, 14, None}
    masked = P.mask_secrets(spark, single, "")
    (secret,) = [r for r in masked.collect() if r.doc_id == 14]
    assert secret.text == "<secret> und so weiter" and secret.n_chars == len(secret.text)
    mixed = P.mix_by_source(spark, masked, "")
    assert mixed.schema == docs.schema and mixed.count() == single.count()
    assert P.encode(spark, mixed, "").where("n_tokens = size(ids) AND n_tokens > 0").count() == single.count()
    for _, stage in P.STAGES[1:]:
        assert stage(spark, docs.limit(0), "").count() == 0


def test_one_row_stays_of_each_group_of_near_duplicates(spark, tmp_path):
    """The documents are made up."""
    river, market, harbour, winter = (
        f"{w} " + " ".join(f"{w}{i * i}" for i in range(40)) for w in ("river", "market", "harbour", "winter")
    )
    rows = [(1, river), (1, river), (2, river), (2, market), (None, harbour), (None, harbour), (None, winter), (3, winter)]
    rows = [(*row, "own") for row in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row string").repartition(3)
    docs.write.parquet(f"{tmp_path}/docs")
    for given in (docs, spark.read.parquet(f"{tmp_path}/docs")):
        kept = P.keep_one_of_near_duplicates(spark, given, "")
        assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, river), (2, market), (None, harbour), (3, winter)}
        assert kept.count() == 4 and kept.columns == ["doc_id", "text", "_row"]
        assert {r._row for r in kept.collect()} == {"own"}


def test_whole_run(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")  # so that the mix is written to several files
    try:
        coded = P.run(spark, folder)
    finally:
        spark.conf.unset(setting)
    total = spark.read.parquet(f"{folder}/documents.parquet").count()
    assert 0.8 * total < coded.count() <= total
    places = {r.doc_id: r.mix_place for r in coded.collect()}
    assert len({p >> 33 for p in places.values()}) > 1
    mixed = mixing.mix_sources(coded.select("doc_id", "source")).orderBy("mix_order").collect()
    assert sorted(places, key=places.get) == [r.doc_id for r in mixed]
