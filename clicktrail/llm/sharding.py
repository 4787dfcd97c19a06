"""Contiguous shards of nearly equal size, cut by global prefix sums.

Rows are spread over tasks by ranges of their order.  Each task's total is summed up
over the earlier tasks, so a row's global offset is its task's offset plus the sum in
front of it within the task, and no task ever sees all rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.stored import stored


def contiguous_shards(rows: DataFrame, order_by: list[str], size: str, shards: int) -> DataFrame:
    """The rows with `shard` (0 to shards - 1) and `slot`, the gapless place in the shard.

    A row belongs to the shard that holds the middle of its stretch of the summed sizes,
    so each cut lies within half a row of its target, and a row that is larger than a
    shard leaves shards empty.  `size` is a whole number of at least 0; null counts as
    0.  Rows that are equal in all of `order_by` are in one task and keep any order.
    Columns already named shard or slot are replaced.
    """
    own = [F.col(f"row.{c}") for c in order_by]
    packed = rows.drop("shard", "slot").select(
        F.struct("*").alias("row"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("weight")
    )
    # Stored, as the task a row lies in must never change between the two passes.
    spread = stored(packed.repartitionByRange(*own).withColumn("part", F.spark_partition_id()))

    totals = spread.groupBy("part").agg(F.sum("weight").alias("bytes"), F.count("*").alias("rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each task
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    within = Window.partitionBy("part").orderBy(*own)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.expr("2 * (bytes_before + bytes_within) - weight")
    placed = (
        spread.withColumn("bytes_within", F.sum("weight").over(running))
        .withColumn("row_within", F.row_number().over(within))
        .join(offsets, "part")
        .select(
            "row",
            (F.col("rows_before") + F.col("row_within") - 1).alias("place"),
            F.least(
                F.lit(shards - 1), F.floor(middle / (2 * F.greatest("all_bytes", F.lit(1))) * shards)
            ).cast("int").alias("shard"),
        )
    )
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(firsts, "shard").select("row.*", "shard", (F.col("place") - F.col("first")).alias("slot"))
