"""Day-partitioned Parquet tables: scan one partition, replace one partition.

A table is a folder with one sub-folder per partition, `datekey=KEY`.  A
partition is replaced by overwriting its folder alone, which keeps every other
partition, does not duplicate on rerun and leaves the partition empty when the
new rows are empty.  A partition counts as complete once its write has
committed and written an empty `_SUCCESS` marker; readers of running totals
check the marker before trusting a snapshot.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION_COLUMN = "datekey"
SUCCESS_MARKER = "_SUCCESS"


def _catalog_utils():
    from pyspark import SparkContext

    return SparkContext._active_spark_context._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils


def partition_path(table_root: str, key: str) -> str:
    """Folder of partition `key`, escaped the way Spark's partitioned writes escape values."""
    return f"{table_root.rstrip('/')}/{PARTITION_COLUMN}={_catalog_utils().escapePathName(key)}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def is_complete(spark: SparkSession, table_root: str, key: str) -> bool:
    """True when partition `key` exists, its write finished and it isn't outdated."""
    fs, marker = _fs(spark, f"{partition_path(table_root, key)}/{SUCCESS_MARKER}")
    return bool(fs.exists(marker) and fs.getFileStatus(marker).getLen() == 0)


def list_partitions(spark: SparkSession, table_root: str, complete_only: bool = True) -> list[str]:
    """Partition keys of a table (one directory listing; bounded by the partition count)."""
    if not path_exists(spark, table_root):
        return []
    fs, jpath = _fs(spark, table_root)
    prefix = f"{PARTITION_COLUMN}="
    keys = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            key = _catalog_utils().unescapePathName(name[len(prefix):])
            if not complete_only or is_complete(spark, table_root, key):
                keys.append(key)
    return sorted(keys)


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def scan_table(spark: SparkSession, table_root: str, schema: T.StructType) -> DataFrame:
    """The whole table read with an explicit schema; no table means no rows."""
    if not path_exists(spark, table_root):
        return empty(spark, schema)
    return spark.read.schema(schema).parquet(table_root)


def scan_partition(
    spark: SparkSession,
    table_root: str,
    schema: T.StructType,
    key: str,
    columns: list[str] | None = None,
) -> DataFrame:
    """Rows of partition `key` (compared as text), with the chosen columns in order.

    The filter on the partition column prunes folders of a partitioned table and
    is pushed into the Parquet reader for a single-file table.
    """
    df = scan_table(spark, table_root, schema).where(F.col(PARTITION_COLUMN) == F.lit(key))
    return df.select(*columns) if columns else df


def overwrite_partition(
    df: DataFrame,
    table_root: str,
    schema: T.StructType,
    key: str,
    max_files: int | None = None,
) -> str:
    """Replace partition `key` with `df`, cast to the table's column types.

    `max_files` bounds the number of data files with a round-robin
    repartition; otherwise adaptive execution sizes the files.
    """
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name != PARTITION_COLUMN]
    out = df.select(*cols)
    if max_files is not None:
        out = out.repartition(max_files)
    path = partition_path(table_root, key)
    out.write.mode("overwrite").parquet(path)
    return path


def store_partitions(spark: SparkSession, df: DataFrame, table_root: str, schema: T.StructType) -> list[str]:
    """Store every datekey of `df` as its own complete partition of the table.

    The keys are found with one distinct over the partition column, a list as
    long as the number of partitions.
    """
    keys = sorted(r[0] for r in df.select(PARTITION_COLUMN).distinct().collect())
    for key in keys:
        overwrite_partition(df.where(F.col(PARTITION_COLUMN) == key), table_root, schema, key)
    return keys


def mark_complete(spark: SparkSession, table_root: str, key: str) -> None:
    """Write the completion marker of a partition whose rows are fully written."""
    fs, jpath = _fs(spark, f"{partition_path(table_root, key)}/{SUCCESS_MARKER}")
    fs.create(jpath, True).close()


def mark_outdated(spark: SparkSession, table_root: str, key: str) -> None:
    """Make a complete partition count as unfinished until it is written again.

    A marker with contents says that the partition's rows no longer follow from the
    tables they were made of.
    """
    if is_complete(spark, table_root, key):
        fs, jpath = _fs(spark, f"{partition_path(table_root, key)}/{SUCCESS_MARKER}")
        out = fs.create(jpath, True)
        out.write(bytearray(b"outdated"))
        out.close()


def overwrite_partitions(
    spark: SparkSession,
    df: DataFrame,
    table_root: str,
    schema: T.StructType,
    keys: list[str],
    present: list[str],
    max_files: int | None = None,
    rebalance: bool = True,
) -> None:
    """Replace partitions `keys` of a table in one write.

    `df` holds rows for the keys in `present` only.  They are written with
    dynamic partition overwrite, which replaces exactly the partitions that
    receive rows; the other keys are overwritten with no rows so that no stale
    rows survive.  Each partition is marked complete after the write.  Without
    `max_files`, rows are rebalanced by partition so that adaptive execution
    splits a large day into evenly sized files instead of one file per task.
    Without `rebalance`, each task writes its own rows: sums come from a shuffle
    that adaptive execution has sized already, and need no second one.
    """
    if set(present) - set(keys):
        raise ValueError("present keys must be among the keys being replaced")
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    out = df.where(F.col(PARTITION_COLUMN).isin(present)).select(*cols)
    if max_files is not None:
        out = out.repartition(max_files)
    elif rebalance:
        out = out.hint("rebalance", PARTITION_COLUMN)
    if present:
        (out.write.option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION_COLUMN)
         .mode("overwrite").parquet(table_root))
    for key in present:
        mark_complete(spark, table_root, key)
    for key in keys:
        if key not in present:
            overwrite_partition(empty(spark, schema), table_root, schema, key)
