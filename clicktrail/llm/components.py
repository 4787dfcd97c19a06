"""Connected components of a graph held as a table of links.

Large-star and small-star steps take turns: each node passes the smallest number it
sees on to its larger, then to its smaller neighbours, until every component is a star
around its smallest member.  The number of rounds grows with the logarithm of the
longest path.  Minima are combined before the shuffle, and the links of a node with
very many neighbours need not meet in one task, since they are joined and not gathered.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest member of each linked node's component: (node, component).

    `links` has the columns `a` and `b`, whole numbers in any order; links with a null
    and links of a node to itself say nothing.  Nodes that are their component's
    smallest member, and those without links, have no row.
    """
    ends = links.where("a <> b")
    edges = stored(ends.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
        edges = stored(_small_star(_large_star(edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node among it and its neighbours."""
    smallest = (
        edges.select(F.col("u").alias("node"), F.col("v").alias("seen"))
        .unionAll(edges.select(F.col("v").alias("node"), F.col("v").alias("seen")))
        .groupBy("node")
        .agg(F.min("seen").alias("least"))
    )
    return edges.join(smallest, edges.v == smallest.node).select("u", F.col("least").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("least"))
    passed = edges.join(smallest, edges.u == smallest.node).where("v <> least")
    return (
        smallest.select(F.col("node").alias("u"), F.col("least").alias("v"))
        .unionAll(passed.select(F.col("v").alias("u"), F.col("least").alias("v")))
        .distinct()
    )
