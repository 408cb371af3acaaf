"""Streaming silver jobs: a bronze table folded by a checkpointed stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeflow.jobs.tables import STORE_FOLDS, new_lake
from changeflow.streaming.raw import raw_stream
from changeflow.streaming.silver import FlowSettings, SilverFlow


def stream_fold(spark: SparkSession, root: str, destination_table: str, scd_type: int) -> DataFrame:
    """Fold ``bronze_<destination_table>`` under ``root`` with a triggered stream."""
    spec = STORE_FOLDS[destination_table]
    lake = new_lake(spark, f"stream-{destination_table}", attach_bronze_from=root, destinations=[destination_table])
    flow = SilverFlow(lake, FlowSettings(destination_table, spec.keys, spec.sequence_by, scd_type))
    flow.run(raw_stream(lake, destination_table))
    return flow.read()


def silver_orders_stream(spark: SparkSession, root: str) -> DataFrame:
    """Current orders (type 1), kept by a resumable stream over bronze."""
    return stream_fold(spark, root, "orders", 1)


def silver_customers_stream(spark: SparkSession, root: str) -> DataFrame:
    """Customer history (type 2), kept by a resumable stream over bronze."""
    return stream_fold(spark, root, "customers", 2)


def silver_product_prices_stream(spark: SparkSession, root: str) -> DataFrame:
    """Price history per product and currency (type 2), kept by a stream."""
    return stream_fold(spark, root, "product_prices", 2)
