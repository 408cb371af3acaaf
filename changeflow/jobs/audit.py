"""Data-quality and reconciliation reports over bronze, silver and sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.jobs.tables import BRONZE_TABLES, STORE_FOLDS, bronze, control_table, current, history, table
from changeflow.operators import audit, compare
from changeflow.operators.scd import BATCH_COLUMN, END_AT, START_AT, exclusion_counts
from changeflow.session import new_work_dir
from changeflow.sources import control as ctl


def _per_table(frames: dict[str, DataFrame]) -> DataFrame:
    parts = [df.select(F.lit(name).alias("table_name"), *df.columns) for name, df in frames.items()]
    return reduce(DataFrame.unionByName, parts)


def bronze_batch_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, null keys, distinct keys and rows without a stamp per landed batch."""
    frames = {}
    for name in BRONZE_TABLES:
        spec = STORE_FOLDS[name]
        frames[f"bronze_{name}"] = audit.batch_profile(bronze(spark, root, name), spec.keys, spec.sequence_by)
    return _per_table(frames).select(
        "table_name", F.col(BATCH_COLUMN).cast("int").alias(BATCH_COLUMN),
        "row_count", "null_key_rows", "distinct_keys", "null_sequence_rows",
    )


def duplicate_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Replayed and repeated rows in each bronze table."""
    return _per_table({f"bronze_{n}": audit.duplicate_profile(bronze(spark, root, n)) for n in BRONZE_TABLES})


def late_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Bronze order rows landed after a newer version of the order."""
    return audit.late_rows(bronze(spark, root, "orders"), ["OrderId"], "ModifiedDate")


def approx_distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct keys and exact rows of each bronze table."""
    return _per_table(
        {f"bronze_{n}": audit.approx_distinct_keys(bronze(spark, root, n), STORE_FOLDS[n].keys) for n in BRONZE_TABLES}
    )


def null_key_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows of each enabled table kept out of silver by a null key or stamp."""
    parts = []
    for row in ctl.enabled_settings(control_table(spark, root)):
        counts = exclusion_counts(bronze(spark, root, row.destination_table), row.primary_keys, row.driving_column)
        parts.append(counts.select(F.lit(row.destination_table).alias("destination_table"), *counts.columns))
    return reduce(DataFrame.unionByName, parts)


def scd2_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Interval checks on the customer history; fails on any violation."""
    stored = new_work_dir(spark, "customer-history")
    history(spark, root, "customers").select("CustomerId", START_AT, END_AT).write.parquet(stored)
    report = audit.history_integrity(spark.read.parquet(stored), ["CustomerId"])
    return audit.require_zero(report, "violations", "customer history breaks interval rules")


def type1_type2_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Current customers equal the open versions of the history; fails otherwise."""
    report = audit.fold_consistency(
        current(spark, root, "customers"),
        history(spark, root, "customers"),
        ["CustomerId"],
        ["CustomerName", "Email", "ModifiedDate"],
    )
    return audit.require_zero(report, "mismatched_keys", "type 1 and type 2 customer folds disagree")


def source_silver_diff_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders on which the live source and current silver disagree."""
    return compare.diff_by_key(
        table(spark, root, "src_orders"),
        current(spark, root, "orders"),
        ["OrderId"],
        ["CustomerId", "OrderDate", "TotalAmount", "ModifiedDate"],
    )


def deleted_customers(spark: SparkSession, root: str) -> DataFrame:
    """Current customers whose key no longer exists at the source."""
    gone = compare.deleted_at_source(current(spark, root, "customers"), table(spark, root, "src_customers"), ["CustomerId"])
    return gone.select("CustomerId", "CustomerName", "Email", "ModifiedDate")


def batchwise_replay_customers(spark: SparkSession, root: str) -> DataFrame:
    """Size of the customer history after each landed batch, in batch order.

    Folding batch after batch adds one version per (customer, date) pair not
    seen in an earlier batch, and every customer keeps one open version, so
    the sizes are running counts of first appearances. They are computed in
    one pass instead of one fold per batch.
    """
    landed = bronze(spark, root, "customers")
    spec = STORE_FOLDS["customers"]
    return audit.replay_sizes(landed, list(spec.keys), spec.sequence_by)
