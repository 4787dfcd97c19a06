"""Near-duplicate vectors by cosine, found with spherical-cap filters.

A filter is a direction; a vector passes the directions it lies closest to.  Directions
are products of two small random codes, one for each half of the (randomly rotated)
space, so that a vector's best directions are read off its few best codes on either
half instead of being searched among all of them.  Vectors that passed the same
filter are compared in double precision.  Pairs that share no filter are missed; the number of
filters each vector passes sets how rare that is.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from clicktrail.llm.components import components
from clicktrail.llm.stored import stored

SEED = 17
# Filters a vector passes.  At a cosine of 0.95 over 99 % of the pairs then share one.
PASSED = 24
# There is a filter for this many vectors, so that a filter's vectors stay few as tables grow.
VECTORS_PER_FILTER = 16
# Vectors of one filter compared in one task; more are dealt into blocks, pair by pair of blocks.
BLOCK = 1500


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares can't overflow
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def best_filters(vectors: np.ndarray, codes: int, passed: int = PASSED) -> np.ndarray:
    """The `passed` directions closest to each vector, among codes * codes of them."""
    size = vectors.shape[1]
    random = np.random.default_rng([SEED, size, codes])
    turned = _unit(vectors) @ np.linalg.qr(random.standard_normal((size, size)))[0]
    half = (size + 1) // 2
    near, names = [], []
    for part in (turned[:, :half], turned[:, half:]):
        book = random.standard_normal((part.shape[1], codes))
        book /= np.maximum(np.linalg.norm(book, axis=0), 1e-12)
        score = part @ book
        order = np.argsort(-score, axis=1, kind="stable")[:, :passed]
        near.append(np.take_along_axis(score, order, axis=1))
        names.append(order)
    # The i-th best code with the j-th best is beaten by all pairs of better codes, so it
    # can be among the best `passed` only if i * j is no larger, counted from 1.
    i, j = np.array([(i, j) for i in range(passed) for j in range(passed) if (i + 1) * (j + 1) <= passed]).T
    keep = (i < near[0].shape[1]) & (j < near[1].shape[1])
    i, j = i[keep], j[keep]
    best = np.argsort(-(near[0][:, i] + near[1][:, j]), axis=1, kind="stable")[:, :passed]
    return np.take_along_axis(names[0][:, i].astype(np.int64) * codes + names[1][:, j], best, axis=1)


def _comparable(vector: Column) -> Column:
    """No null or non-finite component, and not all zero."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def _filtered(codes: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for _, same in rows.groupby(rows["vector"].map(len)):
                found = best_filters(np.stack(same["vector"].to_numpy()).astype(float), codes)
                yield same.assign(filters=list(found))

    return run


def _links(min_cosine: float):
    """For each vector of a cell: copies it links to here first, and a linked vector's id."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, mark, low, high = key
        sides = [rows[rows["block"] == b] for b in ((low, high) if low != high else (low,))]
        unit = [_unit(np.stack(s["vector"].to_numpy()).astype(float)) if len(s) else None for s in sides]
        if any(u is None for u in unit):
            return pd.DataFrame({"node": [], "links": [], "group": []})
        left, right = sides[0], sides[-1]
        a, b = np.nonzero(unit[0] @ unit[-1].T >= min_cosine)
        if low == high:
            a, b = a[a < b], b[a < b]
        nodes = [s["node"].to_numpy() for s in (left, right)]
        weights = [s["copies"].to_numpy() for s in (left, right)]
        listed = [np.stack(s["filters"].to_numpy()) for s in (left, right)]
        links = {0: np.zeros(len(left), np.int64), 1: np.zeros(len(right), np.int64)}
        for start in range(0, len(a), 10_000):
            p, q = a[start : start + 10_000], b[start : start + 10_000]
            shared = listed[0][p][:, :, None] == listed[1][q][:, None, :]
            first = ~(shared & (listed[0][p] < mark)[:, :, None]).any(axis=(1, 2))
            np.add.at(links[0], p[first], weights[1][q[first]])
            np.add.at(links[1], q[first], weights[0][p[first]])
        if low == high:
            nodes, links = nodes[:1], {0: links[0] + links[1]}
            groups = [_smallest_reached(nodes[0], a, b)]
        else:
            both = _smallest_reached(np.concatenate(nodes), a, b + len(left))
            groups = [both[: len(left)], both[len(left) :]]
        out = pd.DataFrame(
            {"node": np.concatenate(nodes), "links": np.concatenate(list(links.values())), "group": np.concatenate(groups)}
        )
        return out[(out["links"] > 0) | (out["node"] != out["group"])]

    return run


def _smallest_reached(nodes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that each one reaches over the links (a, b) between positions."""
    group = nodes.copy()
    while True:
        before = group.copy()
        np.minimum.at(group, a, before[b])
        np.minimum.at(group, b, group[a])
        if (group == before).all():
            return group


def near_duplicate_vectors(
    rows: DataFrame, min_cosine: float = 0.95, id_column: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Link vectors with a cosine of at least `min_cosine`: (vec_id, n_links, component_id, kept).

    One row is returned for each input row.  `n_links` counts the other vectors linked
    directly, `component_id` is the smallest id reachable over links, and `kept` marks
    the one row to stay of each component.  Equal vectors are compared once and counted
    as often as they occur.  Vectors that are null, empty, all zero or hold null or
    non-finite components link with nothing, nor do vectors of different length.
    """
    own = rows.select(F.col(id_column).alias("vec_id"), F.col(vector).alias("vector"))
    usable = own.where(_comparable(F.col("vector")))
    distinct = stored(
        usable.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    codes = int(np.ceil(np.sqrt(max(1024, distinct.count() / VECTORS_PER_FILTER))))
    fields = ArrayType(distinct.schema["vector"].dataType.elementType).simpleString()
    listed = stored(
        distinct.where("node IS NOT NULL").mapInPandas(
            _filtered(codes), f"vector {fields}, node long, copies long, filters array<long>"
        )
    )
    marked = listed.select("node", F.size("vector").alias("length"), F.explode("filters").alias("mark"))
    crowded = marked.groupBy("length", "mark").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK)
    cells = (
        listed.select("*", F.size("vector").alias("length"), F.explode("filters").alias("mark"))
        .join(crowded, ["length", "mark"], "left")
        .withColumn("blocks", F.ceil(F.coalesce("n", F.lit(1)) / BLOCK).cast("int"))
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .select("length", "mark", "low", "high", "block", "node", "copies", "vector", "filters")
    )
    found = stored(
        cells.groupBy("length", "mark", "low", "high").applyInPandas(
            _links(min_cosine), "node long, links long, group long"
        )
    )
    groups = components(found.select(F.col("node").alias("a"), F.col("group").alias("b")))
    totals = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = (
        distinct.join(totals, "node", "left")
        .join(groups, "node", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    alone = own.where(~_comparable(F.col("vector"))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    linked = usable.join(named, "vector").select("vec_id", "n_links", "component_id")
    return linked.unionAll(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
