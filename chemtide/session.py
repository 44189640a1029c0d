"""Session helpers: a tuned local session and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, driver_memory: str = "8g") -> SparkSession:
    """A session with adaptive execution and skew-join splitting on.

    On a cluster, ``spark.checkpoint.dir`` comes from the cluster's own
    settings; ``checkpoint_dir`` only fills it in where it is unset.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName("chemtide")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.conf.get(CHECKPOINT_CONF, None):
        ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Return the session's checkpoint folder, setting ``default`` only if none is set."""
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    spark.conf.set(CHECKPOINT_CONF, default)
    spark.sparkContext.setCheckpointDir(default)
    return default


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, else one in the warehouse.

    Jobs write their intermediate and output tables below it, never to a
    machine-local temporary folder.
    """
    root = (spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
            or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/chemtide/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, asked through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))
