"""Spark session and scratch locations.

Jobs that write (bronze batches, silver snapshots, gold tables, stream
checkpoints) put their files under the shared folder the cluster names in
``spark.checkpoint.dir``; lineage is cut there as well. Only when that setting is
missing, as on a laptop or in tests, is a private folder created and set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "changeflow") -> SparkSession:
    """A local session with the settings the jobs are tuned for; its catalog
    warehouse lives in a private scratch folder, not the working directory."""
    scratch = tempfile.mkdtemp(prefix="changeflow-warehouse-")
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .config("spark.sql.warehouse.dir", scratch)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, set up locally when it is missing."""
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="changeflow-")
    spark.conf.set(CHECKPOINT_CONF, local)
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run under the shared scratch folder."""
    return f"{shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
