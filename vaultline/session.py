"""Session helpers: building a session, UTC time and a shared work folder."""

from __future__ import annotations

import gc
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "vaultline") -> SparkSession:
    """A session tuned for the jobs in this package.

    AQE stays on so that small shuffles coalesce and skewed joins split at
    runtime; the session time zone is UTC because every date in the marts is a
    UTC date.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone; dates and hours in every job are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only on a local master.

    On a cluster the folder must come from ``spark.checkpoint.dir`` (a shared
    file system); a machine-local temporary folder would be lost with its
    executor, so the jobs refuse to run without it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running these jobs")
        configured = tempfile.mkdtemp(prefix="vaultline-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def work_root(spark: SparkSession) -> str:
    """Folder under which jobs write the tables they build."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, so reruns never collide."""
    return f"{work_root(spark)}/vaultline-{name}-{uuid.uuid4().hex[:12]}"


def free_shuffle_files(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps, which it does once their plans are collected as garbage.

    Long jobs whose steps each end in a checkpoint or a written table call it between
    steps, so that the disk holds the files of one step and not of all.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
