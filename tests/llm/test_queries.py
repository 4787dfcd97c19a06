"""What the registered text queries return, against plain Python over a small table with odd rows."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from tests.llm.test_manifest import tree
from tests.llm.test_quality import plain_counts
from tests.llm.test_repeats import brute as without_repeats
from tests.llm.test_simhash import plain_groups
from tests.llm.test_vectors import brute as near_pairs

from clicktrail.llm import queries
from clicktrail.llm.batches import BATCH_BYTES
from clicktrail.llm.byte_pairs import PairCodec
from clicktrail.llm.token_counts import PATTERN, read_ranks


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def joined(ids):
    return sha(",".join(map(str, ids)))


@pytest.fixture(scope="module")
def docs(odd):
    return pq.read_table(f"{odd}/documents.parquet").to_pylist()


def rows_of(frame, key="doc_id"):
    rows = frame.collect()
    found = {getattr(r, key): r for r in rows}
    assert len(found) == len(rows)
    return found


def test_piece_round_trip(spark, odd, docs):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = rows_of(queries.piece_round_trip(spark, odd))
    for d in docs:
        ids = library.encode(d["text"] or "")
        assert tuple(found.pop(d["doc_id"])) == (d["doc_id"], len(ids), joined(ids), sha(library.decode(ids)))
    assert not found


def test_byte_pair_round_trip(spark, odd, docs):
    ranks = PairCodec(read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))).ids
    library = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = rows_of(queries.byte_pair_round_trip(spark, odd))
    for d in docs:
        ids = library.encode_ordinary(d["text"] or "")
        assert tuple(found.pop(d["doc_id"])) == (d["doc_id"], len(ids), joined(ids), sha(library.decode_bytes(ids)))
    assert not found


def test_byte_pair_batches_are_bounded_by_bytes(spark, odd):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    queries.byte_pair_round_trip(spark, odd)
    size = F.arrow_udf(lambda texts: pa.array([texts.nbytes] * len(texts), pa.int64()), "long")
    texts = spark.range(0, 1000, 1, 1).select(F.repeat(F.lit("word "), 4000).alias("text"))  # 20 MB
    assert texts.select(F.max(size("text"))).first()[0] < 2 * BATCH_BYTES


def test_document_manifest(spark, odd, docs):
    def leaf(d, text):
        values = [d["doc_id"], d["source"], d["lang"], d["n_chars"], text]
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    kinds = defaultdict(list)
    for d in sorted(docs, key=lambda d: d["doc_id"]):
        kinds[d["source"]].append(d)
    names = sorted(kinds, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf(d, d["text"]) for d in kinds[s]]) for s in names}
    root, above = tree([trees[s][0] for s in names])
    found = rows_of(queries.document_manifest(spark, odd))
    for name, rest in zip(names, above):
        for d, proof in zip(kinds[name], trees[name][1]):
            row = found.pop(d["doc_id"])
            cut = d["text"] and zlib.crc32(str(d["doc_id"]).encode()) % 2 == 0 and "\n" in d["text"]
            assert row[:5] == (d["doc_id"], leaf(d, d["text"]), trees[name][0], root, sha("".join(proof + rest)))
            assert row.verified == (row.folded_root == root) == (not cut)
    assert not found


def test_whitened_embeddings(spark, odd):
    table = [r for r in pq.read_table(f"{odd}/embeddings.parquet").to_pylist() if r["embedding"] is not None]
    plain = np.floor(64 * np.array([r["embedding"] for r in table])).astype(int) + 1_000_000
    count, sums = len(plain), plain.sum(axis=0)
    centred = plain - sums / count
    values, vectors = np.linalg.eigh(centred.T @ centred / count)
    expected = (centred @ vectors / np.sqrt(values))[:, ::-1]
    far = ((count * plain - sums) ** 2).sum(axis=1)
    rows = queries.whitened_embeddings(spark, odd).toPandas().set_index(["vec_id", "component"]).sort_index()
    assert len(rows) == 32 * count and set(rows["n"]) == {count} and rows["identity_error"].nunique() == 1
    white = np.array([rows.loc[r["vec_id"]]["whitened"] for r in table])
    assert np.abs(white * np.sign((white * expected[:, :32]).sum(axis=0)) - expected[:, :32]).max() < 1e-8
    assert (rows["deviation"].groupby("vec_id").first()[[r["vec_id"] for r in table]].to_numpy() == far).all()
    assert np.allclose(rows["explained"].groupby("component").first(), values[::-1][:32] / values.sum())


def test_simhash_groups(spark, odd, docs):
    found = rows_of(queries.simhash_groups(spark, odd))
    prints = {i: int(r.fingerprint, 16) for i, r in found.items()}
    ids = sorted(prints)
    close = [(a, b) for n, a in enumerate(ids) for b in ids[n + 1 :] if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {i: r.component_id for i, r in found.items()} == plain_groups(ids, close)
    assert all(prints[d["doc_id"]] == 0 for d in docs if not (d["text"] or "").strip(" \t\n\r\v\f"))


def test_byte_shards(spark, odd, docs):
    found = rows_of(queries.byte_shards(spark, odd))
    totals, slots = Counter(), defaultdict(list)
    for d in docs:
        row, raw = found.pop(d["doc_id"]), (d["text"] or "").encode()
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (len(raw) + 8, zlib.crc32(raw), "bytes", None)
        totals[row.shard] += row.size
        slots[row.shard].append(row.slot)
    assert not found and set(totals) <= set(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(len((d["text"] or "").encode()) + 8 for d in docs)
    assert max(totals.values()) - min(totals[s] for s in range(24)) <= 2 * largest


def test_near_duplicate_embeddings(spark, odd):
    table = [r for r in pq.read_table(f"{odd}/embeddings.parquet").to_pylist() if r["embedding"] is not None]
    ids = [r["vec_id"] for r in table]
    pairs = [(ids[i], ids[j]) for i, j in near_pairs(np.array([r["embedding"] for r in table]), 0.95)]
    groups, links = plain_groups(ids, pairs), Counter(i for p in pairs for i in p)
    for i, row in rows_of(queries.near_duplicate_embeddings(spark, odd), "vec_id").items():
        assert tuple(row) == (i, links[i], groups.get(i, i), groups.get(i, i) == i)


def test_repeated_passages(spark, odd, docs):
    found = {tuple(r) for r in queries.repeated_passages(spark, odd).collect()}
    assert found == set(without_repeats([(d["doc_id"], d["text"]) for d in docs], 50))


def test_document_quality(spark, odd, docs):
    found = rows_of(queries.document_quality(spark, odd))
    for d in docs:
        row = found.pop(d["doc_id"])
        words, chars, symbols, _, lines, repeated = plain_counts(d["text"])
        assert row[1:6] == (words, chars, symbols, lines, repeated)
        assert row.base_failed == (words < 10 or 100 * repeated > 20 * words)
        assert not (row.base_failed and row.kept)
    assert not found


def test_document_secrets(spark, odd, docs):
    assign = r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    kinds = {"assign": (assign, 2, 6), "access": ("AKIA[A-Z0-9]+", 0, 20), "hex": ("[0-9a-f]+", 0, 24)}
    found = rows_of(queries.document_secrets(spark, odd))
    for d in docs:
        spans = [
            (m.start(), i, f"{kind}:{m.start()}:{m.end()}")
            for i, (kind, (pattern, group, least)) in enumerate(kinds.items())
            for m in re.finditer(pattern, d["text"] or "")
            if len(m[group]) >= least
        ]
        base = [s for _, _, s in sorted(spans)]
        row = found.pop(d["doc_id"])
        assert row[1:5] == (*(sum(s.startswith(k) for s in base) for k in kinds), sha(",".join(base)))
        assert set(base) <= set(row.spans.split(",")) or not base
    assert not found


def test_document_languages(spark, odd, docs):
    found = rows_of(queries.document_languages(spark, odd))
    known = {d["lang"] for d in docs} - {None}
    right = Counter()
    for d in docs:
        row = found.pop(d["doc_id"])
        assert row.held_out == (zlib.crc32(str(d["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row.score <= 1
        letters = any(c.isalpha() for c in d["text"] or "")
        assert row.lang_pred in known if letters else row.lang_pred == "und"
        if row.held_out and letters and d["lang"]:
            right[row.lang_pred == d["lang"]] += 1
    assert not found and right[True] > 0.9 * right.total()
