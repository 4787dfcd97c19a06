"""Serving entries as gzip-compressed JSON-lines files.

An export folder holds one JSON record per entry with key, field and value.
JSON keeps blanks, non-Latin text and control characters intact, and the
reader uses an explicit schema.  Writing replaces the folder's contents.
"""

from pyspark.sql import DataFrame, SparkSession

from clicktrail.schemas import SERVING


def export_serving(entries: DataFrame, folder: str) -> None:
    entries.select("key", "field", "value").write.mode("overwrite").option("compression", "gzip").json(folder)


def read_serving(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SERVING).json(folder)
