"""How many texts travel to and from Python at a time."""

from pyspark.sql import SparkSession

# Bytes of texts in one batch.
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Make the session's Arrow batches small: by default they hold 10,000 rows, however long these are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
