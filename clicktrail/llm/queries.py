"""Runnable queries over a folder of text and embedding tables, each of (spark, folder)."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm import (
    byte_pairs,
    languages,
    manifest,
    mixing,
    pieces,
    quality,
    repeats,
    secret_scan,
    sharding,
    simhash,
    vectors,
    whitening,
)
from clicktrail.llm.batches import bound_batches
from clicktrail.llm.token_counts import read_ranks
from clicktrail.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _piece_model() -> bytes:
    return pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to SentencePiece ids and decode them again.

    Returns doc_id, n_tokens and SHA-256 digests of the ids (decimal, joined by commas)
    and of the decoded text.
    """
    model = _piece_model()
    coded = _table(spark, folder, "documents").select(
        "doc_id", pieces.encode_pieces(F.col("text"), model).alias("ids")
    )
    decoded = coded.select("doc_id", "ids", pieces.decode_pieces(F.col("ids"), model).alias("decoded"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash over three-word shingles differs in at most three bits.

    Returns doc_id, the fingerprint as 16 hex digits and the group's smallest doc_id.
    """
    groups = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return groups.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Cut all documents, in the order of their ids, into 24 shards of nearly equal bytes.

    A document weighs its text's UTF-8 bytes plus 8.  Returns doc_id, size, the text's
    CRC-32, the law the cut follows, the shard, and the row's place in it.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    weighed = _table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    cut = sharding.contiguous_shards(weighed, ["doc_id", "text_crc32", "size"], "size", shards=24)
    return cut.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Link all embeddings with a cosine of 0.95 or more and keep one of each linked group."""
    return vectors.near_duplicate_vectors(_table(spark, folder, "embeddings"), min_cosine=0.95)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove words in runs of 50 that a document with a smaller id has too.

    Returns doc_id, the number of words and of removed words, and the kept words' SHA-256.
    """
    return repeats.remove_repeats(_table(spark, folder, "documents"), span=50)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, learned from four fifths of the documents.

    Returns doc_id, held_out (true for the fifth that teaches nothing), lang_pred and score.
    """
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = languages.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), languages.predict_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by fixed rules and against the documents of its language and source."""
    judged = quality.judge_quality(_table(spark, folder, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find secrets in every document, by fixed patterns and by a tagger trained on their matches.

    Returns doc_id, the number of matches of each pattern, a SHA-256 of the matches as
    kind:start:end joined by commas, and all spans in the same form.
    """
    docs = _table(spark, folder, "documents")
    tagger = secret_scan.train_tagger(docs)
    found = docs.select("doc_id", secret_scan.find_secrets(F.col("text"), tagger).alias("spans"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(of_kind, secret_scan.PATTERNS),
        F.sha2(listed(F.filter("spans", lambda s: s.kind != secret_scan.TAGGED)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Give every document its place in a mix of all sources at tempered weights.

    Returns doc_id, source, the document's block within its source, the block's slot in
    the mix, and the document's place in the whole order.
    """
    return mixing.mix_sources(_table(spark, folder, "documents").select("doc_id", "source"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to byte-level BPE ids and decode them again.

    Returns doc_id, n_tokens and SHA-256 digests of the ids (decimal, joined by commas)
    and of the decoded bytes.
    """
    bound_batches(spark)
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    coded = _table(spark, folder, "documents").select(
        "doc_id", byte_pairs.encode_byte_pairs(F.col("text"), ranks).alias("ids")
    )
    decoded = coded.select("doc_id", "ids", byte_pairs.decode_byte_pairs(F.col("ids"), ranks).alias("decoded"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Digest every document into a Merkle tree, and check texts against it that lost their line breaks.

    The trees go by source and doc_id.  Half of the documents, by a hash of their ids, are
    checked without the line breaks of their texts.  Returns doc_id, leaf, subroot, root, the
    digest of the proof, the root that the checked text leads to, and whether it is the right one.
    """
    docs = _table(spark, folder, "documents")

    def leaf(text: Column) -> Column:
        return manifest.leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    text = F.when(tampered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", leaf(F.col("text")).alias("leaf"), leaf(text).alias("checked"))
    found = manifest.merkle_manifest(leaves, "leaf", "source", "doc_id")
    folded = found.withColumn("folded_root", manifest.fold_proof(F.col("checked"), F.col("proof")))
    return folded.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        manifest.digest(manifest.siblings(F.col("proof"))).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten all complete embeddings, rounded down to 64ths, to at most 32 components.

    One row is returned for each vector and component, numbered from 1 by falling variance.
    """
    rows = whitening.complete_vectors(_table(spark, folder, "embeddings"), "embedding")
    whole = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    rows = rows.select("vec_id", whole.alias("vector"))
    fit = whitening.fit_whitening(rows)
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fit is None:
        return spark.createDataFrame([], columns)
    error = whitening.identity_error(rows, fit)
    # Apart from the explode, after which it would be computed for every component.
    far = rows.select("vec_id", "vector", whitening.deviation(F.col("vector"), fit).alias("deviation"))
    found = far.select(
        "vec_id", "deviation", F.posexplode(whitening.whiten(F.col("vector"), fit)).alias("place", "whitened")
    )
    return found.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fit.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.lit(fit.explained.tolist())[F.col("place")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def weight_sources_by_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Mixing weights of all sources from the lengths and quality labels of their documents."""
    return mixing.quality_weights(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


# The same in DuckDB.
SOURCE_WEIGHTS_SQL = """
WITH sources AS (
    SELECT source, count(*) AS documents, CAST(coalesce(sum(length(text)), 0) AS BIGINT) AS chars,
           count(quality) AS labelled, CAST(coalesce(sum(quality), 0) AS BIGINT) AS good
    FROM documents LEFT JOIN (SELECT doc_id, quality FROM labels WHERE quality IN (0, 1)) USING (doc_id)
    GROUP BY source
), scored AS (
    SELECT *, (good + coalesce((SELECT sum(good) / nullif(sum(labelled), 0) FROM sources), 1.0)) / (labelled + 1) AS quality
    FROM sources
)
SELECT *, chars * quality / nullif(sum(chars * quality) OVER (), 0) AS weight FROM scored"""
