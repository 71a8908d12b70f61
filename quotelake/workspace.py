"""Where jobs put the folders they create.

Every written table of a job run lives under the shared folder the cluster
names in ``spark.checkpoint.dir``, in a new sub-folder per run, so concurrent
runs never share files and executors on any host can read them back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; an error when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder all executors share"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder name for one run of ``job``; nothing is created yet."""
    return f"{shared_root(spark)}/quotelake/{job}/{uuid.uuid4().hex}"


def kept(df: DataFrame, job: str) -> DataFrame:
    """The same rows, written once to a fresh folder of ``job`` and read from there."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (staging, superseded versions)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
