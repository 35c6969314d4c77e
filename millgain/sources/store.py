"""Folders on shared storage: new ones for each run, and small tables that a plan reads several times."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, as named by ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared work folder for one run of a job."""
    return f"{shared_dir(spark)}/millgain/{purpose}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a fresh folder in the shared work folder and read it back.

    Used for small intermediate tables that several branches of a plan read:
    the table is computed once, later stages read the files, and the lineage
    is cut, so a lost executor never triggers a recomputation of what came
    before. Unlike an eager ``checkpoint()``, which runs the plan once to count
    and again to write, this computes the table in a single job.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder, on whatever storage it names."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(folder) and fs.getFileStatus(folder).isDirectory()
