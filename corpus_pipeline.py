"""From raw documents to token ids for training a language model, in five stages.

Each stage is a function of (spark, docs, folder) and returns the documents it keeps, in
the columns it got them in; the last returns token ids and each document's place in
the mix, as files are not read again in the order they were written in.  `run` writes every stage's
result as Parquet before the next one reads it, so a lost executor never costs more
than the stage it worked on.
"""

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm import languages, mixing, pieces, secret_scan, simhash
from clicktrail.llm.batches import bound_batches
from clicktrail.llm.stored import stored
from clicktrail.sources.tables import table_path
from clicktrail.sources.workspace import new_work_dir

SHINGLE_WORDS = 3
MAX_BITS = 3


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language, and name the language of those without a label.

    Documents without a letter are in no language, null texts among them.  The classifier
    learns from the documents' own labels, which stay as they are.  Without any label
    there is nothing to tell languages by, and all documents stay.
    """
    bound_batches(spark)
    model = languages.train(docs)
    if not model.families:
        return docs
    found = _free_name(docs, "found")
    told = docs.withColumn(found, languages.predict_language(F.col("text"), model)["lang"])
    return told.where(F.col(found) != languages.UNKNOWN).withColumn("lang", F.coalesce("lang", found)).drop(found)


def _free_name(docs: DataFrame, name: str) -> str:
    """`name`, or a longer one that no column has."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _numbered(docs: DataFrame, name: str) -> DataFrame:
    """The documents with a number of their own, which grows in the order they were written in.

    Spark packs files anew whenever it reads them, so the numbers of rows that a stage wrote
    come from the file's part and the row's place in it.  Other rows are stored first.
    """
    parts = [re.search(r"/part-(\d+)-[^/]*$", f) for f in docs.inputFiles()]
    if parts and all(parts) and len({p[1] for p in parts}) == len(parts):
        part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)-", 1).cast("long")
        return docs.withColumn(name, F.shiftleft(part, 33) + F.col("_metadata.row_index"))
    return stored(docs.withColumn(name, F.monotonically_increasing_id()))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates, the first with the group's smallest id.

    Rows are told apart by their places and not by their ids, which may be null or repeated.
    """
    bound_batches(spark)
    row = _free_name(docs, "_row")
    rows = _numbered(docs, row)
    groups = simhash.near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), SHINGLE_WORDS, MAX_BITS)
    grouped = stored(groups.select(F.col("doc_id").alias(row), "component_id").join(rows.select(row, "doc_id"), row))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    first = grouped.groupBy("component_id").agg(F.min(order)[row].alias(row))
    surplus = grouped.select(row).join(first, row, "left_anti")
    return rows.join(surplus, row, "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mask, and count the characters anew.

    All rows stay, repeated ones too; null and empty texts stay as they are.
    """
    bound_batches(spark)
    tagger = secret_scan.train_tagger(docs)
    masked = docs.withColumn("text", secret_scan.mask_secrets(F.col("text"), tagger))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in an order that holds all sources at tempered weights throughout.

    All rows stay.  Those without a source are a source of their own; rows with equal ids may
    come in any order.
    """
    return mixing.mix_sources(docs).orderBy("mix_order").select(*(F.col(f"`{c}`") for c in docs.columns))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' SentencePiece ids: (doc_id, source, n_tokens, ids, mix_place).

    Sorting by `mix_place` gives the order in which the documents were written.  Null and
    empty texts have no ids; repeated rows stay.
    """
    bound_batches(spark)
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    placed = _numbered(docs, "mix_place")
    coded = placed.select("doc_id", "source", pieces.encode_pieces(F.col("text"), model).alias("ids"), "mix_place")
    return coded.select("doc_id", "source", F.size("ids").alias("n_tokens"), "ids", "mix_place")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("secrets", mask_secrets),
    ("mix", mix_by_source),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return what the last one wrote."""
    work = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        # One file for each task, so that files and rows can be numbered in the order written.
        stage(spark, docs, folder).write.option("maxRecordsPerFile", 0).parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
