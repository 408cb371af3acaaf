"""The control table: which source tables are polled and how they are folded.

One row per source table: where it lives, where it lands, its driving
(watermark) column, its key columns, its SCD type and whether it is enabled.
Every consumer reads the same enabled rows; rows are never deleted, only
disabled, and every change restamps ``updated_by`` and ``updated_at``.

The control table is tiny, but it is handled as a DataFrame like any other
table; only the enabled rows a refresh loops over are collected.

Text compares exactly by code points: names are never trimmed or recased.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from changeflow.sources.lake import ConflictError, SnapshotTable, TableName

REQUIRED_COLUMNS = [
    "source_database",
    "source_schema",
    "source_table",
    "destination_catalog",
    "destination_schema",
    "destination_table",
    "driving_column",
    "primary_keys",
    "scd_type",
    "enabled",
]

CONTROL_SCHEMA = StructType(
    [
        StructField("source_database", StringType(), False),
        StructField("source_schema", StringType(), False),
        StructField("source_table", StringType(), False),
        StructField("destination_catalog", StringType(), False),
        StructField("destination_schema", StringType(), False),
        StructField("destination_table", StringType(), False),
        StructField("driving_column", StringType(), False),
        StructField("primary_keys", ArrayType(StringType()), False),
        StructField("scd_type", IntegerType(), False),
        StructField("enabled", BooleanType(), False),
        StructField("updated_by", StringType(), True),
        StructField("updated_at", TimestampType(), True),
    ]
)

# The nine settings every consumer reads from an enabled row.
SETTINGS_COLUMNS = REQUIRED_COLUMNS[:9]

# The seven fields of an ingestion list entry, in order.
MANIFEST_COLUMNS = [
    "source_catalog",
    "source_schema",
    "source_table",
    "destination_catalog",
    "destination_schema",
    "destination_table",
    "driving_column",
]

VALID_SCD_TYPES = (1, 2)


class ControlError(ValueError):
    """The control table, or a change to it, breaks the control rules."""


# --- reading ------------------------------------------------------------------


def conform(control: DataFrame) -> DataFrame:
    """The control columns in their order and types."""
    missing = [f.name for f in CONTROL_SCHEMA.fields if f.name not in control.columns]
    if missing:
        raise ControlError(f"control table lacks columns {missing}")
    return control.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CONTROL_SCHEMA.fields])


def enabled_rows(control: DataFrame) -> DataFrame:
    """Rows with ``enabled`` true (a null flag counts as not enabled)."""
    return control.where(F.col("enabled") == F.lit(True))


def enabled_tables(control: DataFrame) -> DataFrame:
    """Enabled rows with their nine settings, sorted by source schema and table."""
    return enabled_rows(control).select(*SETTINGS_COLUMNS).orderBy("source_schema", "source_table")


def enabled_destinations(control: DataFrame) -> DataFrame:
    """Distinct destination table names of the enabled rows."""
    return enabled_rows(control).select("destination_table").distinct()


def manifest(control: DataFrame) -> DataFrame:
    """The ingestion list: enabled rows projected to seven fields.

    ``source_database`` becomes ``source_catalog``; keys, SCD type and audit
    columns are dropped. Values are copied verbatim.
    """
    return enabled_rows(control).select(
        F.col("source_database").alias("source_catalog"), *MANIFEST_COLUMNS[1:]
    )


def require_enabled(control: DataFrame) -> None:
    """Refuse a control table without enabled rows (an empty ingestion list)."""
    if enabled_rows(control).isEmpty():
        raise ControlError("no control row is enabled; refusing to produce an empty ingestion list")


def flow_specs(control: DataFrame) -> DataFrame:
    """The silver flows the enabled rows ask for."""
    return enabled_rows(control).select(
        F.concat(F.lit("silver_"), F.col("destination_table")).alias("silver_table"),
        F.concat(F.lit("raw_"), F.col("destination_table")).alias("source_view"),
        F.col("primary_keys").alias("keys"),
        F.col("driving_column").alias("sequence_by"),
        F.col("scd_type"),
    )


def enabled_settings(control: DataFrame) -> list[Row]:
    """The enabled rows' settings on the driver, for a refresh to loop over."""
    return enabled_tables(control).collect()


def destination(row: Row) -> TableName:
    """The bronze table that a control row names."""
    return TableName(row.destination_catalog, row.destination_schema, row.destination_table)


# --- validation ---------------------------------------------------------------


def violations(control: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per control row and broken rule.

    Rules: ``null_required`` (a required column is null), ``bad_scd_type``
    (``scd_type`` is neither 1 nor 2), ``empty_keys`` (``primary_keys`` has no
    elements) and, for enabled rows only, ``duplicate_destination`` (another
    enabled row has the same ``destination_table``). ``carry`` names extra
    columns to keep on each output row.
    """
    any_null = F.lit(False)
    for c in REQUIRED_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    is_enabled = F.col("enabled") == F.lit(True)
    # Count enabled rows per destination; the control table is small, so a
    # self-join on the name is cheap and keeps null names apart.
    per_destination = (
        enabled_rows(control)
        .where(F.col("destination_table").isNotNull())
        .groupBy("destination_table")
        .agg(F.count(F.lit(1)).alias("_enabled_uses"))
    )
    checked = control.join(per_destination, on="destination_table", how="left")
    rules = [
        F.when(any_null, F.lit("null_required")),
        F.when(~F.col("scd_type").isin(*VALID_SCD_TYPES), F.lit("bad_scd_type")),
        F.when(F.size(F.col("primary_keys")) == 0, F.lit("empty_keys")),
        F.when(is_enabled & (F.col("_enabled_uses") > 1), F.lit("duplicate_destination")),
    ]
    return (
        checked.select(
            "source_database",
            "source_schema",
            "source_table",
            "destination_table",
            "enabled",
            F.explode(F.filter(F.array(*rules), lambda v: v.isNotNull())).alias("violation"),
            *carry,
        )
    )


def enabled_violations(control: DataFrame) -> DataFrame:
    """Violations of enabled rows only; any of them stops a refresh."""
    return violations(control).where(F.col("enabled") == F.lit(True))


def require_valid(control: DataFrame) -> None:
    """Fail before any write when an enabled row breaks a rule."""
    bad = enabled_violations(control).limit(20).collect()
    if bad:
        detail = "; ".join(f"{r.source_table} -> {r.destination_table}: {r.violation}" for r in bad)
        raise ControlError(f"enabled control rows break the rules: {detail}")


# --- changes ------------------------------------------------------------------


def _timestamp(at: dt.datetime | str | None) -> Column:
    if at is None:
        return F.current_timestamp()
    if isinstance(at, dt.datetime):
        if at.tzinfo is None:
            at = at.replace(tzinfo=dt.timezone.utc)
        at = at.isoformat()
    return F.lit(at).cast(TimestampType())


def _user(user: str | None) -> Column:
    return F.current_user() if user is None else F.lit(user)


def new_rows(spark: SparkSession, rows: Sequence[Mapping], user: str | None = None, at=None) -> DataFrame:
    """Control rows from plain mappings, stamped with ``user`` and ``at``."""
    names = [f.name for f in CONTROL_SCHEMA.fields]
    data = [tuple(r.get(n) for n in names[:10]) + (None, None) for r in rows]
    schema = StructType([StructField(f.name, f.dataType, True) for f in CONTROL_SCHEMA.fields])
    df = spark.createDataFrame(data, schema)
    return df.withColumn("updated_by", _user(user)).withColumn("updated_at", _timestamp(at))


def register(control: DataFrame, additions: DataFrame) -> DataFrame:
    """The control table with ``additions`` appended, after checking them.

    A new row with a null required value, an SCD type other than 1 or 2,
    empty keys, or an enabled destination already used by an enabled row is
    refused (:class:`ControlError`) and nothing changes.
    """
    control = conform(control)
    additions = conform(additions)
    combined = control.unionByName(additions)
    tagged = control.withColumn("_new", F.lit(False)).unionByName(additions.withColumn("_new", F.lit(True)))
    problems = violations(tagged, carry=["_new"]).where(F.col("_new")).drop("_new").limit(20).collect()
    if problems:
        raise ControlError(f"refusing to register: {[r.asDict() for r in problems]}")
    return combined


def update(
    control: DataFrame,
    match: Column,
    changes: Mapping[str, object],
    user: str | None = None,
    at=None,
) -> DataFrame:
    """Rows matching ``match`` get ``changes`` and a new stamp; others stay. A list may be given as text with commas.

    The update is refused (:class:`ControlError`) when it would make an
    enabled row break the rules.
    """
    control = conform(control)
    hit = F.coalesce(match, F.lit(False))
    types = dict(control.dtypes)
    given = {c: [x.strip() for x in v.split(",") if x.strip()] if types[c].startswith("array") and isinstance(v, str) else v for c, v in changes.items()}
    assigned = {c: F.when(hit, F.lit(v).cast(types[c])).otherwise(F.col(c)) for c, v in given.items()}
    assigned["updated_by"] = F.when(hit, _user(user)).otherwise(F.col("updated_by"))
    assigned["updated_at"] = F.when(hit, _timestamp(at)).otherwise(F.col("updated_at"))
    changed = control.withColumns(assigned)
    tagged = changed.withColumn("_changed", hit)
    problems = violations(tagged, carry=["_changed"]).where(F.col("_changed")).drop("_changed").limit(20).collect()
    if problems:
        raise ControlError(f"refusing the update: {[r.asDict() for r in problems]}")
    return changed


def disable(control: DataFrame, source_table: str, user: str | None = None, at=None) -> DataFrame:
    """Disable every row whose ``source_table`` equals ``source_table`` exactly.

    The rows stay, restamped; disabling a disabled row only restamps it.
    """
    control = conform(control)
    hit = F.col("source_table") == F.lit(source_table)
    return control.withColumns(
        {
            "enabled": F.when(hit, F.lit(False)).otherwise(F.col("enabled")),
            "updated_by": F.when(hit, _user(user)).otherwise(F.col("updated_by")),
            "updated_at": F.when(hit, _timestamp(at)).otherwise(F.col("updated_at")),
        }
    )


# --- storage ------------------------------------------------------------------


def create_if_absent(table: SnapshotTable) -> None:
    """Create an empty control table with its twelve columns if it is absent."""
    if not table.exists():
        try:
            table.write(table.spark.createDataFrame([], CONTROL_SCHEMA), {"change": "create"}, after=0)
        except ConflictError:
            pass  # another command created it


def read(table: SnapshotTable) -> DataFrame:
    """The stored control table in its declared columns and types."""
    return conform(table.read())


def save(table: SnapshotTable, control: DataFrame, change: str) -> int:
    """Write the changed control table as a whole new version."""
    return table.write(conform(control), {"change": change})


def change(table: SnapshotTable, edit: Callable[[DataFrame], DataFrame], note: str) -> DataFrame:
    """Apply ``edit`` to the stored control table, save it and return it.

    If another command saves a change in the meantime, ``edit`` is applied again to the table as it then stands, so both
    changes take effect.
    """
    while True:
        version = table.latest()["version"]
        try:
            table.write(conform(edit(conform(table.read(version)))), {"change": note}, after=version)
            return read(table)
        except ConflictError:
            continue
