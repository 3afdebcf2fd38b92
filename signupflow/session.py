"""Session settings every job relies on, and the shared folder for checkpoints and stores."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Event times carry no zone and are read as UTC; days and hours are cut in UTC too."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in `spark.checkpoint.dir`.

    Stream checkpoints, stores written by drills and DataFrame checkpoints all live
    below it, so they survive the loss of any executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder for checkpoints and stores")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/signupflow/{job}/{uuid.uuid4().hex}"


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job needs and return the session: UTC, and JSON objects may repeat a key."""
    use_utc(spark)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark
