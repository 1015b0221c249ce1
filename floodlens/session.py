"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, adaptive execution with
# skew-join splitting, and Arrow for the few pandas-backed steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.retainedExecutions": "50",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Local runs keep executors inside the driver JVM, so it needs the heap a
# cluster would give its executors.
LOCAL_CONF = {"spark.driver.memory": "12g"}


def build_session(master: str = "local[*]", app: str = "floodlens", shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults. The number of
    shuffle partitions is the cluster's own unless given."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF, **(LOCAL_CONF if master.startswith("local") else {}))
    for key, value in conf.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def output_dir(spark: SparkSession, name: str, given: str | None = None) -> str:
    """Where a job writes its tables: the folder `given`, else a new one of that name in
    the checkpoint folder."""
    return given or f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid4().hex}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, saved models and staged output.

    A cluster names it in spark.checkpoint.dir, where every executor can reach
    it. Local runs may leave the setting out and get a fresh scratch folder.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not configured and not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(configured or tempfile.mkdtemp(prefix="floodlens-ckpt-"))
    return configured or context.getCheckpointDir()
