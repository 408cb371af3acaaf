"""Jobs over the control table and the applied ingestion list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.jobs.tables import control_table, new_lake, table
from changeflow.plans import reconcile
from changeflow.sources import control as ctl

# Stamp used by the store's scheduled control changes.
CHANGE_TIME = "2026-07-01T06:00:00Z"


def control_validate(spark: SparkSession, root: str) -> DataFrame:
    """Every control row and rule it breaks; a refresh refuses enabled ones."""
    return ctl.violations(control_table(spark, root))


def control_enabled_tables(spark: SparkSession, root: str) -> DataFrame:
    """Enabled rows' nine settings, sorted by source schema and table."""
    return ctl.enabled_tables(control_table(spark, root))


def control_enabled_destinations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct destination names of the enabled rows."""
    return ctl.enabled_destinations(control_table(spark, root))


def ingestion_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The seven-field ingestion list; fails when no row is enabled."""
    control_df = control_table(spark, root)
    ctl.require_enabled(control_df)
    return ctl.manifest(control_df)


def silver_flow_specs(spark: SparkSession, root: str) -> DataFrame:
    """Target, source stream, keys, sequence column and type of each flow."""
    return ctl.flow_specs(control_table(spark, root))


def _adopted_control(spark: SparkSession, root: str, purpose: str):
    lake = new_lake(spark, purpose)
    stored = lake.control()
    ctl.create_if_absent(stored)
    ctl.save(stored, control_table(spark, root), "adopt")
    return stored


def control_disable_table(
    spark: SparkSession,
    root: str,
    source_table: str = "Orders",
    user: str = "ops-admin",
    at: str = CHANGE_TIME,
) -> DataFrame:
    """Disable a source table, keeping its row, and store the new version."""
    stored = _adopted_control(spark, root, "control-disable")
    ctl.save(stored, ctl.disable(ctl.read(stored), source_table, user, at), f"disable {source_table}")
    return ctl.read(stored)


def control_update_settings(
    spark: SparkSession,
    root: str,
    destination_table: str = "products",
    scd_type: int = 2,
    user: str = "data.eng.7",
    at: str = CHANGE_TIME,
) -> DataFrame:
    """Change the SCD type of a destination; refused if it breaks the rules."""
    stored = _adopted_control(spark, root, "control-update")
    changed = ctl.update(
        ctl.read(stored), F.col("destination_table") == F.lit(destination_table), {"scd_type": scd_type}, user, at
    )
    ctl.save(stored, changed, f"set scd_type {scd_type} on {destination_table}")
    return ctl.read(stored)


def reconcile_ingestion_list(spark: SparkSession, root: str) -> DataFrame:
    """Replace the applied ingestion list with the enabled control rows."""
    control_df = control_table(spark, root)
    ctl.require_enabled(control_df)
    lake = new_lake(spark, "reconcile")
    applied = lake.ingestion_objects()
    applied.write(table(spark, root, "ingestion_objects"), {"change": "adopt"})
    return reconcile.apply(control_df, applied)


def reconcile_preview(spark: SparkSession, root: str) -> DataFrame:
    """Dry run: label each destination add, remove, change or keep."""
    return reconcile.preview(control_table(spark, root), table(spark, root, "ingestion_objects"))
