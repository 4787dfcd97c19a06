"""A Merkle tree over the rows of a dataset, with a proof for every row.

Each group's rows are the leaves of a tree in which every node is the digest of up to three
nodes below it; the groups' roots are the leaves of the tree that gives the dataset's root.

Digests travel up and proofs down by time-forward processing: a node is visited once all
messages to it have arrived, in the order of node labels (level, place).  Spark keeps
the queue of messages between blocks of 3 ** HEIGHT neighbouring nodes, as tables that are
shuffled by the label of the block they go to.  Within a block, a task keeps it in a heap.
The way up leaves a list of the nodes visited; read backwards, it delivers to every node
its part of the proof.  So a group of any size is spread over tasks, and none holds more than
a block's digests.
"""

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from clicktrail.llm.stored import stored

FAN = 3
# Levels that a task climbs at a time.
HEIGHT = 6
STEP = pa.struct([("before", pa.string()), ("after", pa.string())])
STEPS = ArrayType(StructType().add("before", StringType()).add("after", StringType()))


def digest(*inputs: Column) -> Column:
    """Lowercase hex SHA-256 of texts set one after the other."""
    return F.sha2(F.concat(*inputs).cast("binary"), 256)


def leaf_digest(*values: Column) -> Column:
    """A row's digest: each value as its UTF-8 byte count, a colon and itself; null is a dash.

    Numbers are written in decimal.
    """
    texts = (value.cast("string") for value in values)
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; the right one only if both are untampered."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step.before, node, step.after))


def siblings(proof: Column) -> Column:
    """All digests of a proof in one text, level by level from the leaf, left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), "")


def _levels(size: int, height: int) -> int:
    """Levels from a block's nodes to its top, at most `height`, where `size` nodes are on the tree's level."""
    levels = 0
    while levels < height and size > 1:
        size, levels = -(-size // FAN), levels + 1
    return levels


def climb(nodes: list[str], levels: int) -> tuple[str, list[tuple[int, int, list[str]]]]:
    """The digest `levels` above neighbouring nodes, and the nodes visited: (level, place, children)."""
    queue = [(1, place // FAN, place, node) for place, node in enumerate(nodes)]  # in order, so a heap
    visited = []
    top = nodes[0]
    while queue and queue[0][0] <= levels:
        level, place = queue[0][:2]
        children = []
        while queue and queue[0][:2] == (level, place):
            children.append(heappop(queue)[3])
        top = hashlib.sha256("".join(children).encode()).hexdigest()
        visited.append((level, place, children))
        heappush(queue, (level + 1, place // FAN, place, top))
    return top, visited


def descend(count: int, visited: list[tuple[int, int, list[str]]], above: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """The proof of each of `count` nodes, from the proof `above` of the node over them all."""
    levels = visited[-1][0] if visited else 0
    proofs = {(levels, 0): above}
    for level, place, children in reversed(visited):
        rest = proofs.pop((level, place))
        for i in range(len(children)):
            step = "".join(children[:i]), "".join(children[i + 1 :])
            proofs[level - 1, FAN * place + i] = [step, *rest]
    return [proofs[0, i] for i in range(count)]


def _tops(height: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tops = [climb(d.as_py(), _levels(s.as_py(), height))[0] for d, s in zip(batch["digests"], batch["size"])]
            columns = [batch["tree"], batch["size"], batch["block"], pa.array(tops, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["tree", "size", "block", "top"])

    return run


def _proofs(height: int):
    """A row for each node of a block, with its proof."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                nodes, above = batch["digests"][row].as_py(), batch["proof"][row].as_py()
                _, visited = climb(nodes, _levels(batch["size"][row].as_py(), height))
                proofs = descend(len(nodes), visited, [(s["before"], s["after"]) for s in above])
                steps = [step for proof in proofs for step in proof]
                sides = [pa.array([s[i] for s in steps], pa.string()) for i in (0, 1)]
                ends = pa.array(np.cumsum([0, *map(len, proofs)]).astype(np.int32))
                listed = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(sides, fields=list(STEP)))
                again = pa.array(np.full(len(nodes), row))
                yield pa.RecordBatch.from_arrays(
                    [batch["tree"].take(again), batch["nodes"][row].values, listed, batch["roots"].take(again)],
                    ["tree", "node", "proof", "roots"],
                )

    return run


def _placed(rows: DataFrame) -> DataFrame:
    """Rows of `tree`, `order`, `digest` and `row` with their place in the tree and its size.

    The rows are dealt to tasks by ranges of their order, so that a large tree is counted by many.
    """
    # Stored, as the task a row lies in must never change between the two passes.
    dealt = stored(rows.repartitionByRange("tree", "order", "digest").withColumn("part", F.spark_partition_id()))
    counts = dealt.groupBy("tree", "part").agg(F.count("*").alias("rows"))
    parts = Window.partitionBy("tree").orderBy("part")
    offsets = counts.select(
        "tree", "part", (F.sum("rows").over(parts) - F.col("rows")).alias("before"),
        F.sum("rows").over(Window.partitionBy("tree")).alias("size"),
    )
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy("order", "digest"))
    return dealt.withColumn("within", within).join(offsets, ["tree", "part"]).select(
        "tree", "size", (F.col("before") + F.col("within") - 1).alias("place"), "digest", "row"
    )


def _grow(rows: DataFrame, height: int) -> tuple[list[DataFrame], DataFrame]:
    """Blocks of every height, the lowest first, and each tree's root as (tree, top)."""
    nodes, floors, width = _placed(rows), [], FAN**height
    while True:
        listed = F.array_sort(F.collect_list(F.struct("place", "digest", "row")))
        blocks = stored(
            nodes.groupBy("tree", "size", F.floor(F.col("place") / width).alias("block"))
            .agg(listed.alias("nodes"))
            .select("tree", "size", "block", F.col("nodes.digest").alias("digests"), F.col("nodes.row").alias("nodes"))
        )
        floors.append(blocks)
        kinds = StructType([blocks.schema["tree"]]).add("size", LongType()).add("block", LongType()).add("top", StringType())
        tops = stored(blocks.select("tree", "size", "block", "digests").mapInArrow(_tops(height), kinds))
        if not tops.where(F.col("size") > width).head(1):
            return floors, tops.select("tree", "top")
        nodes = tops.select(
            "tree", F.ceil(F.col("size") / width).alias("size"), F.col("block").alias("place"),
            F.col("top").alias("digest"), F.col("block").alias("row"),
        )


def _prove(floors: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """Each leaf as (tree, node, proof, roots); `above` has a tree's `proof` and `roots`."""
    given = above.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(floors):
        kinds = StructType([blocks.schema["tree"]]).add("node", blocks.schema["nodes"].dataType.elementType)
        kinds = kinds.add("proof", STEPS).add("roots", above.schema["roots"].dataType)
        found = blocks.join(given, ["tree", "block"]).mapInArrow(_proofs(height), kinds)
        given = found.withColumnRenamed("node", "block")
    return found


def merkle_manifest(rows: DataFrame, leaf: str, group: str, order_by: str, height: int = HEIGHT) -> DataFrame:
    """The rows with `subroot`, `root` and `proof`, which lead from their digest `leaf` to the root.

    Rows are ordered by `order_by` within their `group`, and groups by their value, nulls
    first; rows of equal order go by their digests.  A null group is one like the others.
    A proof is an array of steps (before, after): the digests on both sides, from the
    leaf's level up.  A group's only row is its own subroot, and an only group's subroot
    the root.  Columns already named like the new ones are replaced.  Give only the columns that are
    needed, as they travel with the digests.  A task climbs `height` levels at a time.
    """
    own = rows.drop("subroot", "root", "proof")
    leaves = own.select(
        F.struct(F.col(group).alias("name")).alias("tree"), F.col(order_by).alias("order"),
        F.col(leaf).alias("digest"), F.struct("*").alias("row"),
    )
    floors, tops = _grow(leaves, height)
    groups, root = _grow(
        tops.select(F.lit(0).alias("tree"), F.col("tree").alias("order"), F.col("top").alias("digest"), F.struct("tree", "top").alias("row")),
        height,
    )
    start = root.select("tree", F.array().cast(STEPS).alias("proof"), F.struct(F.col("top").alias("root")).alias("roots"))
    subroots = _prove(groups, start, height).select(
        "node.tree", "proof", F.struct(F.col("node.top").alias("subroot"), "roots.root").alias("roots")
    )
    return _prove(floors, subroots, height).select("node.*", "roots.subroot", "roots.root", "proof")
