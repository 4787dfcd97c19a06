"""Where jobs keep their tables: under the cluster's shared checkpoint folder.

The folder named by `spark.checkpoint.dir` is shared by every executor, so the
jobs store their partitions there.  Only a local session without that setting
gets a private temporary folder.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if base is None:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if base is not None:
            sc.setCheckpointDir(base)
    if base is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="clicktrail-")
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/clicktrail/{name}-{uuid.uuid4().hex[:12]}"
