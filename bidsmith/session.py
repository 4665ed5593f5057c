"""Session helpers: where jobs may write intermediate and output tables."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`, the same for every application.

    Jobs write lineage-cutting tables and their outputs below it.  When the
    setting is absent and Spark runs in local mode (tests, a laptop), a private
    folder is created and registered; on a cluster the setting is required,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    # The context's own checkpoint folder is a new one in each application.
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="bidsmith-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def job_dir(spark: SparkSession, name: str, unique: bool = False, tables: str | None = None) -> str:
    """A folder for one job's tables under the shared folder.

    `unique` adds a fresh suffix.  `tables`, the folder of the input tables, keeps the
    outputs of different inputs apart.
    """
    if tables is not None:
        name = f"{hashlib.sha256(tables.rstrip('/').encode()).hexdigest()[:16]}/{name}"
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    suffix = f"-{uuid.uuid4().hex[:12]}" if unique else ""
    path = f"{base}/bidsmith/{name}{suffix}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written as a new Parquet table under the shared folder and read again.

    Like a checkpoint it cuts the lineage, but wide rows take a fraction of the room, and later
    steps read only the columns that they use.
    """
    path = f"{job_dir(df.sparkSession, name, unique=True)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches a path pattern, in any store that Spark reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return found is not None and len(found) > 0
