"""Intermediate tables in the cluster's shared folder.

A table written there cuts the plan's lineage: when an executor is lost, later
steps read the files again instead of repeating the work that made them, and
values that depend on the order of rows (such as generated keys) stay fixed.
The shuffle files behind it are no longer needed then, and Spark removes them at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from changeflow.session import new_work_dir
from changeflow.sources.fs import delete_tree

#: Whether Spark removes a query's shuffle files when the query ends, not when the driver next collects garbage.
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(table: DataFrame, purpose: str) -> DataFrame:
    """Write ``table`` to a fresh shared folder and read it back."""
    return staged_at(table, purpose)[0]


def staged_at(table: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """Like :func:`staged`, with the folder, for :func:`discard`."""
    spark = table.sparkSession
    folder = new_work_dir(spark, purpose)
    with shuffles_released(spark):
        table.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(table.schema).parquet(folder), folder


def discard(table: DataFrame, folder: str) -> None:
    """Remove a folder that :func:`staged_at` made in this run."""
    delete_tree(table.sparkSession, folder)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query that runs inside as soon as it ends."""
    before = spark.conf.get(CLEANUP_CONF, None)
    spark.conf.set(CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEANUP_CONF)
        else:
            spark.conf.set(CLEANUP_CONF, before)
