"""Near-duplicate texts by SimHash, found through deletion variants.

Two 64-bit fingerprints that differ in at most three bits agree in one half but for at
most one bit.  Each distinct fingerprint is therefore listed under 64 keys, one for every
bit left out of its half, and fingerprints that share a key are compared in full.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from clicktrail.llm.components import components
from clicktrail.llm.stored import stored

HASH_SEED = 42
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
_BYTE = np.arange(8) * 256


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """The text's SimHash over lower-cased word shingles, as an unsigned number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words)))
    shingles = map(b" ".join, runs) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8")
    seen = np.zeros(2048, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        seen += np.bincount((part + _BYTE).ravel(), minlength=2048)
    ones = (seen.reshape(8, 256) @ _BITS).ravel()
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(text: Column, shingle_words: int) -> Column:
    """SimHash fingerprints as signed 64-bit numbers.

    ASCII capitals are lower-cased; words end at ASCII white space; every shingle counts
    as often as it occurs.  A shorter text is one shingle, a null or blank one gives zero.
    """

    @F.arrow_udf(LongType())
    def compute(texts: pa.Array) -> pa.Array:
        values = [fingerprint_of(t.as_py(), shingle_words) for t in texts]
        return pa.array(np.array(values, dtype=np.uint64).view(np.int64))

    return compute(text)


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) of `node` whose `fingerprint`s differ in at most `max_bits` bits, each once.

    `distinct` holds every fingerprint once.  `max_bits` is at most 3, so that one half
    differs in at most one bit.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two segments find up to three differing bits")
    halves = F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit")
    listed = distinct.select("node", "fingerprint", halves).select(
        "node",
        "fingerprint",
        "bit",
        F.expr(
            "if(bit < 32, fingerprint & 4294967295L, shiftrightunsigned(fingerprint, 32))"
            " & ~shiftleft(1L, bit % 32)"
        ).alias("rest"),
    )
    # A pair may share several keys and is reported under one: the lower half if it
    # differs in one bit at most, and there the bit that differs, or else the first.
    found = f"""
        l.bit = r.bit AND l.rest = r.rest AND l.fingerprint < r.fingerprint
        AND bit_count(l.fingerprint ^ r.fingerprint) <= {max_bits}
        AND CASE WHEN bit_count((l.fingerprint ^ r.fingerprint) & 4294967295L) <= 1
            THEN l.bit < 32 AND ((l.fingerprint ^ r.fingerprint) & 4294967295L = shiftleft(1L, l.bit)
                OR ((l.fingerprint ^ r.fingerprint) & 4294967295L = 0 AND l.bit = 0))
            ELSE l.bit >= 32 AND (shiftrightunsigned(l.fingerprint ^ r.fingerprint, 32) = shiftleft(1L, l.bit - 32)
                OR (shiftrightunsigned(l.fingerprint ^ r.fingerprint, 32) = 0 AND l.bit = 32))
        END"""
    return listed.alias("l").join(listed.alias("r"), F.expr(found)).selectExpr("l.node AS a", "r.node AS b")


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Group documents whose fingerprints are linked: (doc_id, fingerprint, component_id).

    `docs` needs `doc_id` and `text`.  `component_id` is the smallest doc_id reachable
    over links; equal fingerprints are always linked.  Rows are returned as often as
    they occur; a null doc_id takes part but never names a group that has another id.
    """
    marked = stored(docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("fingerprint")))
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    groups = components(linked_fingerprints(distinct.where("node IS NOT NULL"), max_bits))
    named = distinct.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
