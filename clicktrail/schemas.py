"""Column layouts of the tables the jobs read and write."""

from pyspark.sql import types as T

IMPRESSIONS = T.StructType([
    T.StructField("udid", T.StringType()),
    T.StructField("sessionid", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("gameid", T.IntegerType()),
    T.StructField("isclick", T.IntegerType()),
    T.StructField("isremain", T.IntegerType()),
    T.StructField("datekey", T.StringType()),
])

QUARANTINE = T.StructType(IMPRESSIONS.fields + [T.StructField("reason", T.StringType())])

ATTRIBUTED = T.StructType([
    T.StructField("udid", T.StringType()),
    T.StructField("sessionid", T.StringType()),
    T.StructField("searchterm", T.StringType()),
    T.StructField("querytimestamp", T.StringType()),
    T.StructField("gameid", T.IntegerType()),
    T.StructField("numshow", T.IntegerType()),
    T.StructField("numclick", T.IntegerType()),
    T.StructField("numremain", T.IntegerType()),
    T.StructField("datekey", T.StringType()),
])

COUNTS = T.StructType([
    T.StructField("searchterm", T.StringType()),
    T.StructField("gameid", T.IntegerType()),
    T.StructField("numshow", T.DoubleType()),
    T.StructField("numclick", T.DoubleType()),
    T.StructField("numremain", T.DoubleType()),
    T.StructField("datekey", T.StringType()),
])

SERVING = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("value", T.StringType()),
])

STORE_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("snapshot", T.StringType()),
    *SERVING.fields,
])

# The log as the store keeps it, in batches.
UPSERTS = T.StructType([*STORE_LOG.fields, T.StructField("batch", T.StringType())])

REFILED = T.StructType([*IMPRESSIONS.fields, T.StructField("filed_under", T.StringType())])

TABLES = {
    "search_impressions": IMPRESSIONS,
    "search_impressions_late": IMPRESSIONS,
    "ctr_counts": COUNTS,
    "ctr_store": SERVING,
    "ctr_store_log": STORE_LOG,
}


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
