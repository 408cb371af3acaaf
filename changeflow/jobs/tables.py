"""The store's tables and how each one is folded."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from changeflow.operators import scd
from changeflow.session import new_work_dir
from changeflow.sources.control import conform
from changeflow.sources import fs
from changeflow.sources.lake import Lake


@dataclass(frozen=True)
class FoldSpec:
    """Keys and driving column of a landed table."""

    keys: tuple[str, ...]
    sequence_by: str = "ModifiedDate"


# Keys of the store's bronze tables, by destination table.
STORE_FOLDS = {
    "customers": FoldSpec(("CustomerId",)),
    "orders": FoldSpec(("OrderId",)),
    "products": FoldSpec(("ProductId",)),
    "product_prices": FoldSpec(("ProductId", "CurrencyCode")),
}

BRONZE_TABLES = ["customers", "orders", "products", "product_prices"]

# Report date of the store's quarter-end reports, and their trailing window.
REPORT_DATE = dt.date(2026, 6, 30)
REPORT_DAYS = 90

# Point in time of the store's year-end customer and price views.
YEAR_END_DATE = dt.date(2025, 12, 31)
YEAR_END_INSTANT = dt.datetime(2026, 1, 1, 0, 0, 0)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def bronze(spark: SparkSession, root: str, destination_table: str) -> DataFrame:
    """The landed ``bronze_<destination_table>`` table under ``root``."""
    return table(spark, root, f"bronze_{destination_table}")


def current(spark: SparkSession, root: str, destination_table: str) -> DataFrame:
    """Type 1 fold of a store bronze table."""
    spec = STORE_FOLDS[destination_table]
    return scd.scd1(bronze(spark, root, destination_table), spec.keys, spec.sequence_by)


def history(spark: SparkSession, root: str, destination_table: str) -> DataFrame:
    """Type 2 fold of a store bronze table."""
    spec = STORE_FOLDS[destination_table]
    return scd.scd2(bronze(spark, root, destination_table), spec.keys, spec.sequence_by)


def new_lake(
    spark: SparkSession,
    purpose: str,
    attach_bronze_from: str | None = None,
    destinations: Sequence[str] = (),
) -> Lake:
    """A fresh lake in the session's shared scratch folder.

    With ``attach_bronze_from``, the landed ``bronze_<T>`` tables there for the
    given destinations are read in place as the lake's first batches.
    """
    attached = {}
    if attach_bronze_from is not None:
        paths = {d: f"{attach_bronze_from.rstrip('/')}/bronze_{d}.parquet" for d in destinations}
        attached = {d: p for d, p in paths.items() if fs.exists(spark, p)}
    return Lake(spark, new_work_dir(spark, purpose), attached)


def control_table(spark: SparkSession, root: str) -> DataFrame:
    """The control table, in its declared column order and types."""
    return conform(table(spark, root, "ingest_control"))
