"""Refresh jobs: silver per control row, the transform and the daily refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeflow.jobs.tables import REPORT_DATE, REPORT_DAYS, STORE_FOLDS, control_table, current, new_lake, table
from changeflow.operators import gold
from changeflow.plans import refresh
from changeflow.sources import catalog
from changeflow.sources import control as ctl
from changeflow.sources.ingest import source_table_name


def _lake_over(spark: SparkSession, root: str, purpose: str, control_df: DataFrame):
    destinations = [r.destination_table for r in ctl.enabled_settings(control_df)]
    return new_lake(spark, purpose, attach_bronze_from=root, destinations=destinations)


def silver_from_control(spark: SparkSession, root: str) -> DataFrame:
    """One silver table per enabled control row; keys and rows per table."""
    control_df = control_table(spark, root).persist()
    ctl.require_valid(control_df)
    lake = _lake_over(spark, root, "silver", control_df)
    refresh.silver_step(lake, control_df, refresh.RefreshResult())
    return refresh.silver_report(lake, control_df)


def transform_refresh(spark: SparkSession, root: str, as_of=REPORT_DATE, days: int = REPORT_DAYS) -> DataFrame:
    """Fold every enabled bronze table into silver, then rebuild gold; rows per table."""
    control_df = control_table(spark, root).persist()
    lake = _lake_over(spark, root, "transform", control_df)
    result = refresh.transform(lake, control_df, as_of, days)
    return refresh.written_tables(lake, result)


def daily_refresh(spark: SparkSession, root: str, as_of=REPORT_DATE, days: int = REPORT_DAYS) -> DataFrame:
    """Reconcile, poll every enabled source, fold silver, rebuild gold.

    Returns the customer order summary written by the refresh.
    """
    control_df = control_table(spark, root).persist()
    ctl.require_valid(control_df)
    ctl.require_enabled(control_df)
    lake = _lake_over(spark, root, "daily", control_df)
    lake.ingestion_objects().write(table(spark, root, "ingestion_objects"), {"change": "adopt"})

    def source(source_table: str) -> DataFrame:
        return table(spark, root, f"src_{source_table_name(source_table)}")

    refresh.daily_refresh(lake, control_df, source, as_of, days)
    return lake.gold(refresh.SUMMARY_TABLE).read()


def refresh_with_source_deletes(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    """Refresh orders (current rows) and customers (history) so that what was deleted at the source leaves the customer summary."""
    folds = {"Orders": 1, "Customers": 2}
    rows = [
        {
            "source_database": "store", "source_schema": "dbo", "source_table": name,
            "destination_catalog": "lake", "destination_schema": "bronze", "destination_table": name.lower(),
            "driving_column": STORE_FOLDS[name.lower()].sequence_by, "primary_keys": list(STORE_FOLDS[name.lower()].keys),
            "scd_type": scd_type, "enabled": True,
        }
        for name, scd_type in folds.items()
    ]
    control_df = ctl.new_rows(spark, rows)
    lake = _lake_over(spark, root, "deletes", control_df)
    sources = {name: table(spark, root, f"src_{name.lower()}") for name in folds}
    refresh.daily_refresh(lake, control_df, sources, as_of, end_deleted=True)
    return lake.gold(refresh.SUMMARY_TABLE).read()


def gold_materialize(spark: SparkSession, root: str, as_of=REPORT_DATE, days: int = REPORT_DAYS) -> DataFrame:
    """Write both gold tables with their names and comments; read them back."""
    lake = new_lake(spark, "gold")
    orders = current(spark, root, "orders")
    customers = current(spark, root, "customers")
    catalog.materialize(
        lake, refresh.SUMMARY_TABLE, gold.customer_order_summary(orders, customers), gold.CUSTOMER_SUMMARY_COMMENT
    )
    catalog.materialize(lake, refresh.DAILY_TABLE, gold.daily_order_volume(orders, as_of, days), gold.DAILY_VOLUME_COMMENT)
    return catalog.summary(lake, [refresh.SUMMARY_TABLE, refresh.DAILY_TABLE])
