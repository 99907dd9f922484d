"""Spark session and shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def get_session(app_name: str = "touchline", master: str | None = None,
                shuffle_partitions: int | None = None) -> SparkSession:
    """Return the active session, or build one with settings that suit the jobs.

    On a cluster the session is normally built by the platform; this helper only
    fills in what is unset. Adaptive execution stays on so that shuffle sizes,
    join strategies and skewed partitions are re-planned at run time.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Only a
    local session without that setting gets a fresh folder of its own, which
    then also becomes the session's checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-"))
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder, for a job's stores and models."""
    return "/".join([checkpoint_root(spark).rstrip("/"), "touchline", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, not yet existing path under the shared folder (one per call)."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def local_path(path: str) -> str | None:
    """The local file-system path of ``path``, or None for a remote one."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path if os.path.isabs(path) else None


TRAINING_ROWS = 250_000


def training_frame(df, rows_per_partition: int = TRAINING_ROWS):
    """A model's training rows in the checkpoint folder, in partitions of bounded size.

    Fitting scans the rows many times. They are written once, counted, and dealt
    evenly: over all cores at least, and over more partitions as the data grows.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    rows = df.checkpoint()
    parts = max(spark.sparkContext.defaultParallelism, -(-rows.count() // rows_per_partition))
    return rows.repartition(parts).checkpoint()
