"""Session helpers: a local session for development and the shared work folder.

Jobs that persist intermediate or final tables (result tables, quarantine tables,
stream checkpoints, changelogs) write them below the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared storage on a cluster, so executors
lost mid-job can be replaced and streams can restart from their checkpoints.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(app_name: str = "learnlytics", cores: int | str = "*",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI).

    On a cluster, build the session with your deployment's settings instead; the jobs
    only need ``spark.checkpoint.dir`` to point at shared storage.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of this session, or None when none is set."""
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    if found:
        return found
    try:
        return spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        return None


def ensure_checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, setting one only where none is set.

    The fallback lies below ``spark.sql.warehouse.dir`` and is for local sessions only: on a
    cluster that folder may be the driver's own, so the setting must be there.
    """
    root = checkpoint_root(spark)
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    spark.sparkContext.setCheckpointDir(warehouse.rstrip("/") + "/_checkpoints")
    return checkpoint_root(spark)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder, for tables a job writes."""
    root = ensure_checkpoint_root(spark)
    return "/".join([root.rstrip("/"), "learnlytics", *parts])


def new_run_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    return work_path(spark, job, f"run-{uuid.uuid4().hex[:12]}")
