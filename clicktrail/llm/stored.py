"""Intermediate tables that survive the loss of executors."""

from pyspark.sql import DataFrame

from clicktrail.sources.workspace import new_work_dir, shared_root


def stored(rows: DataFrame) -> DataFrame:
    """The rows written to the session's shared checkpoint folder, and read from there."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """As `stored`, but compressed: for rows that hold texts."""
    path = new_work_dir(rows.sparkSession, "texts")
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
