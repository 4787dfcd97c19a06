"""Removal of long passages that an earlier document already has.

Every run of `span` consecutive words is an edge of a De Bruijn graph.  Paths without branches
are compacted before they are compared:

1. Each document is cut into stretches where the smallest hash of its short word runs (the
   anchor) changes.  Equal edges have equal anchors, so only stretches whose anchor occurs
   in two documents can hold a repeated edge.  That is about one row for 20 words.
2. A stretch is a path of edges, and equal stretches are joined as wholes: all but the first
   document's are repeats.  Where a passage begins, ends or was changed, stretches with the same anchor
   differ.  The edges of each kind of these are listed once and joined to their first
   source.  Neighbouring edges whose source coordinates advance with them form a path and are
   compacted to one span.  Two independent 64-bit hashes must agree for a match.
3. The words that the spans cover are removed from the documents.

Documents with equal words are compared once.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.stored import stored, written

ANCHOR_WORDS = 12
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def run_hashes(values: np.ndarray, length: int, base: int = _BASES[0]) -> np.ndarray:
    """A polynomial hash of every `length` consecutive values, built by doubling."""
    count = len(values) - length + 1
    if count <= 0:
        return values[:0]
    power = np.uint64(base)  # base to the number of values that `block` covers
    block, covered = values, 1
    result, done = None, 0
    while True:
        if length & covered:
            part = block[done : done + count]
            result = part if result is None else result * power + part
            done += covered
        if done == length:
            return result
        block = block[:-covered] * power + block[covered:]
        power, covered = power * power, covered * 2


def _smallest(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest of every `length` consecutive values."""
    covered = 1
    while covered * 2 <= length:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    rest = length - covered
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def stretches(words: list[bytes], span: int) -> list[np.ndarray]:
    """The stretches of a document: anchor, first edge, last edge and two hashes of their words."""
    anchor_words = min(ANCHOR_WORDS, span)
    if len(words) < span:
        return [np.empty(0, np.int64)] * 5
    values = word_hashes(words)
    with np.errstate(over="ignore"):
        short = run_hashes(values, anchor_words)
        short = (short ^ (short >> np.uint64(31))) * np.uint64(_BASES[1])
        least = _smallest(short, span - anchor_words + 1)
        starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        if np.diff(starts, append=len(least)).max() > span:  # then its ends don't cover all its words
            starts = np.union1d(starts, np.arange(0, len(least), span))
        lasts = np.append(starts[1:], len(least)) - 1
        # The first and the last edge hold all words between them.
        ends = [(run_hashes(values, span, base)[[starts, lasts]], np.uint64(base)) for base in _BASES]
        hashes = [((e[0] * base + e[1]) * base + (lasts - starts).astype(np.uint64)).view(np.int64) for e, base in ends]
    return [least[starts].view(np.int64), starts, lasts, *hashes]


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts), kind))


def _sha(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


_STRETCH = ["anchor", "first", "last", "key", "check"]


def _summaries(span: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, shas, found = [], [], []
            for text in batch["text"]:
                words = (text.as_py() or "").encode().split()
                counts.append(len(words))
                shas.append(_sha(words))
                found.append(stretches(words, span))
            if counts:
                kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
                lists = [_lists(parts, kind) for parts, kind in zip(zip(*found), kinds)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["mark"], pa.array(counts, pa.int64()), pa.array(shas), *lists],
                    ["doc_id", "mark", "n_words", "sha", *_STRETCH],
                )

    return run


def _edges(span: int):
    """The edges of each document's stretches from `firsts` to `lasts`, with both hashes and their position."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, firsts, lasts in zip(*(batch[c] for c in ("doc_id", "text", "firsts", "lasts"))):
                values = word_hashes(text.as_py().encode().split())
                at = np.concatenate([np.arange(a, b + 1) for a, b in zip(firsts.values.to_numpy(), lasts.values.to_numpy())])
                with np.errstate(over="ignore"):
                    keys = [run_hashes(values, span, b)[at].view(np.int64) for b in _BASES]
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, keys), pa.array(np.full(len(at), doc.as_py())), pa.array(at.astype(np.int32))],
                    ["key", "check", "doc_id", "at"],
                )

    return run


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, shas = [], []
        for text, begins, ends in zip(*(batch[c] for c in ("text", "begins", "ends"))):
            words = text.as_py().encode().split()
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, begins.values.to_numpy(), 1)
            np.add.at(change, ends.values.to_numpy(), -1)
            kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
            removed.append(len(words) - len(kept))
            shas.append(_sha([words[i] for i in kept]))
        if removed:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["mark"], pa.array(removed, pa.int64()), pa.array(shas)],
                ["doc_id", "mark", "cut", "cut_sha"],
            )


def repeated_spans(edges: DataFrame, span: int) -> DataFrame:
    """Spans of words that an earlier document has too: (doc_id, begin, end, source, source_begin).

    `edges` has a row for each edge: key, check, doc_id and its position `at`.
    """
    first = edges.groupBy("key", "check").agg(
        F.min(F.struct("doc_id", "at")).alias("first"), F.max("doc_id").alias("last_doc")
    )
    again = (
        edges.join(first.where("first.doc_id < last_doc"), ["key", "check"])
        .where("first.doc_id < doc_id")
        .select("doc_id", "at", F.col("first.doc_id").alias("source"), (F.col("first.at") - F.col("at")).alias("shift"))
    )
    path = Window.partitionBy("doc_id", "source", "shift").orderBy("at")
    return (
        again.withColumn("path", F.col("at") - F.row_number().over(path))
        .groupBy("doc_id", "source", "shift", "path")
        .agg(F.min("at").alias("begin"), (F.max("at") + span).alias("end"))
        .select("doc_id", "begin", "end", "source", (F.col("begin") + F.col("shift")).alias("source_begin"))
    )


def _shared_stretches(stretched: DataFrame) -> DataFrame:
    """Stretches (doc_id, mark, first, last) that an earlier document has as a whole, if `repeated`, or might have in part.

    `stretched` has a struct `s` for each stretch of a document.
    """
    runs = stretched.select("doc_id", "mark", "s.*")
    shared = runs.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    shared = stored(runs.join(shared.select("anchor"), "anchor"))
    kinds = stored(shared.groupBy("anchor", "key", "check").agg(F.min("doc_id").alias("source")))
    varied = kinds.groupBy("anchor").agg((F.count("*") > 1).alias("varied"))
    return (
        shared.join(kinds.join(varied, "anchor"), ["anchor", "key", "check"])
        .where("source < doc_id OR varied")
        .select("doc_id", "mark", "first", "last", (F.col("source") < F.col("doc_id")).alias("repeated"))
    )


def remove_repeats(docs: DataFrame, span: int = 50) -> DataFrame:
    """Count and remove words that lie in a `span`-word run which an earlier document has too.

    `docs` needs `doc_id` (whole numbers) and `text`.  Words end at ASCII white space.
    One row is returned for each input row: doc_id, n_words, n_removed and kept_sha256,
    the digest of the kept words joined by one space.  Runs are judged on the texts as given.  A null text has no
    words; a document without an id is neither cut nor a source for others.
    """
    marked = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("mark"), "text")
    arrays = "anchor array<long>, first array<int>, last array<int>, key array<long>, check array<long>"
    summaries = stored(
        marked.mapInArrow(_summaries(span), f"doc_id long, mark long, n_words long, sha string, {arrays}")
    )
    originals = summaries.where("doc_id IS NOT NULL").groupBy("sha").agg(F.min("doc_id").alias("first_doc"))
    # Of documents with equal words only the first is searched; the others are its copies.
    searched = summaries.join(originals, "sha").where(f"doc_id = first_doc AND n_words >= {span}")
    found = _shared_stretches(searched.select("doc_id", "mark", F.explode(F.arrays_zip(*_STRETCH)).alias("s")))
    places = found.groupBy("doc_id", "mark").agg(
        *(F.collect_list(F.when(kind, F.col(end))).alias(f"{name}_{end}")
          for name, kind in (("known", F.col("repeated")), ("open", ~F.col("repeated"))) for end in ("first", "last"))
    )
    # The texts that share anything are kept for the last step.
    suspects = written(marked.join(places, ["doc_id", "mark"]))
    listed = suspects.where(F.size("open_first") > 0).select(
        "doc_id", "text", F.col("open_first").alias("firsts"), F.col("open_last").alias("lasts")
    )
    edges = listed.mapInArrow(_edges(span), "key long, check long, doc_id long, at int")
    spans = (
        repeated_spans(stored(edges), span)
        .groupBy("doc_id")
        .agg(F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends"))
    )
    known_ends = F.transform("known_last", lambda last: last + span)
    cut = (
        suspects.join(spans, "doc_id", "left")
        .where(F.col("begins").isNotNull() | (F.size("known_first") > 0))
        .select(
            "doc_id", "mark", "text",
            F.concat("known_first", F.coalesce("begins", F.array())).alias("begins"),
            F.concat(known_ends, F.coalesce("ends", F.array())).alias("ends"),
        )
        .mapInArrow(_without_spans, "doc_id long, mark long, cut long, cut_sha string")
        .distinct()
    )
    copy = F.expr(f"doc_id > first_doc AND n_words >= {span}")
    return (
        summaries.drop(*_STRETCH)
        .join(originals, "sha", "left")
        .join(cut, ["doc_id", "mark"], "left")
        .select(
            "doc_id",
            "n_words",
            F.when(copy, F.col("n_words")).otherwise(F.coalesce("cut", F.lit(0))).alias("n_removed"),
            F.when(copy, F.lit(_sha([]))).otherwise(F.coalesce("cut_sha", "sha")).alias("kept_sha256"),
        )
    )
