import hashlib
import random

import pytest
from pyspark.sql import functions as F

from clicktrail.llm.manifest import fold_proof, leaf_digest, merkle_manifest, siblings


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(digests):
    """The root over a list of digests, and each one's siblings on the way up."""
    proofs, at, level = [[] for _ in digests], list(range(len(digests))), digests
    while len(level) > 1:
        runs = [level[i : i + 3] for i in range(0, len(level), 3)]
        for proof, i in zip(proofs, at):
            proof += [d for k, d in enumerate(runs[i // 3]) if k != i % 3]
        level, at = [sha("".join(r)) for r in runs], [i // 3 for i in at]
    return level[0], proofs


@pytest.mark.parametrize("height", [1, 2, 6])
def test_manifest_equals_a_plain_tree(spark, height):
    pick = random.Random(height)
    sources = {None: 1, "": 4, "a": 160, "b": 3, "ä": 28, "z": 1, "𝒳": 2, "￿": 10}
    rows = [(pick.randrange(10**6) * 10 + i % 10, s) for s, n in sources.items() for i in range(n)]
    pick.shuffle(rows)
    docs = spark.createDataFrame([(i, s, sha(str(i)), "x") for i, s in rows], "doc_id long, source string, leaf string, root string")
    found = merkle_manifest(docs, "leaf", "source", "doc_id", height).withColumn("folded", fold_proof(F.col("leaf"), F.col("proof")))
    found = {r.doc_id: r for r in found.withColumn("siblings", siblings(F.col("proof"))).collect()}
    assert len(found) == len(rows)

    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: sorted(i for i, own in rows if own == s) for s in names}
    trees = {s: tree([sha(str(i)) for i in ids]) for s, ids in leaves.items()}
    root, above = tree([trees[s][0] for s in names])
    for s, rest in zip(names, above):
        for i, proof in zip(leaves[s], trees[s][1]):
            row = found[i]
            assert (row.subroot, row.root, row.folded) == (trees[s][0], root, root)
            assert row.siblings == "".join(proof + rest)


def test_tampered_leaves_miss_the_root(spark):
    docs = spark.range(50).select("id", F.lit(1).alias("kind"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    found = merkle_manifest(docs, "leaf", "kind", "id")
    wrong = fold_proof(F.sha2(F.lit("other"), 256), F.col("proof"))
    assert found.where(wrong == F.col("root")).count() == 0
    assert found.where(fold_proof(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0


def test_odd_rows(spark):
    rows = [(None, None), (None, None), (1, None), (1, None), (2, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, source string").withColumn("leaf", leaf_digest(F.col("doc_id"), F.col("source")))
    found = merkle_manifest(docs, "leaf", "source", "doc_id").where(fold_proof(F.col("leaf"), F.col("proof")) == F.col("root"))
    assert sorted((str(r.doc_id), str(r.source)) for r in found.collect()) == sorted((str(i), str(s)) for i, s in rows)
    assert merkle_manifest(docs.limit(0), "leaf", "source", "doc_id").count() == 0
    one = merkle_manifest(docs.where("doc_id = 2"), "leaf", "source", "doc_id").first()
    assert one.leaf == one.subroot == one.root and one.proof == []


def test_leaf_digests_hold_sizes_and_nulls(spark):
    row = spark.sql("SELECT 12L AS a, 'né' AS b, CAST(NULL AS STRING) AS c, '' AS d")
    found = row.select(leaf_digest(*map(F.col, "abcd")).alias("leaf")).first().leaf
    assert found == sha("2:123:né-0:")
