"""Spark session and shared-storage helpers."""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "jobsift",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the jobs in this package.

    AQE is on so shuffle partition counts and join strategies are re-planned at run time,
    the session time zone is UTC so that no expression depends on the host's zone, and the
    web UI is off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.driver.memory", os.environ.get("JOBSIFT_DRIVER_MEMORY", "8g"))
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written layers and streaming checkpoints.

    It is the cluster's ``spark.checkpoint.dir``. When that is unset and Spark runs in
    local mode (tests, a laptop), a fresh private folder is created and registered as the
    checkpoint folder. On a cluster without the setting this raises, because a
    machine-local folder would not be visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs "
                           "that write layers or checkpoints")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="jobsift-"))
    return spark.sparkContext.getCheckpointDir()


def new_run_id() -> str:
    """A sortable, unique id for one run: UTC time then a random suffix."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def run_folder(spark: SparkSession, *parts: str) -> str:
    """A new folder path under the shared root, unique to this run."""
    return "/".join([shared_root(spark), "jobsift", *parts, new_run_id()])
