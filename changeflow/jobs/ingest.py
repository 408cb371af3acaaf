"""Polling jobs: watermarks, incremental extraction and landing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from changeflow.functions.values import from_string, value_as_string
from changeflow.jobs.tables import bronze, control_table, new_lake, table
from changeflow.operators import compare
from changeflow.operators.scd import BATCH_COLUMN
from changeflow.sources import control as ctl
from changeflow.sources import ingest
from changeflow.sources.ingest import Watermark

WATERMARK_SCHEMA = StructType(
    [
        StructField("destination_table", StringType()),
        StructField("watermark", TimestampNTZType()),
        StructField("last_batch", IntegerType()),
    ]
)
LANDED_SCHEMA = StructType([StructField("destination_table", StringType()), StructField("rows_landed", LongType())])


def _bronze_watermark(landed: DataFrame, driving_column: str) -> Watermark:
    dtype = landed.schema[driving_column].dataType
    row = landed.agg(
        value_as_string(F.max(driving_column), dtype).alias("w"), F.max(BATCH_COLUMN).alias("b")
    ).first()
    return Watermark(driving_column, row.w, dtype, row.b)


def high_watermarks(spark: SparkSession, root: str) -> DataFrame:
    """Greatest landed driving value and last batch of every enabled table."""
    parts = []
    for row in ctl.enabled_settings(control_table(spark, root)):
        landed = bronze(spark, root, row.destination_table)
        parts.append(
            landed.agg(
                F.max(F.col(row.driving_column).cast("timestamp_ntz")).alias("watermark"),
                F.max(F.col(BATCH_COLUMN)).cast("int").alias("last_batch"),
            ).select(F.lit(row.destination_table).alias("destination_table"), "watermark", "last_batch")
        )
    if not parts:
        return spark.createDataFrame([], WATERMARK_SCHEMA)
    return reduce(DataFrame.unionByName, parts)


def extract_changed_products(spark: SparkSession, root: str) -> DataFrame:
    """Source products new or changed since the bronze watermark."""
    mark = _bronze_watermark(bronze(spark, root, "products"), "ModifiedDate")
    return ingest.changed_rows(table(spark, root, "src_products"), "ModifiedDate", mark)


def missed_order_changes(spark: SparkSession, root: str) -> DataFrame:
    """Source orders stamped at or below the watermark that never landed."""
    landed = bronze(spark, root, "orders")
    mark = _bronze_watermark(landed, "ModifiedDate")
    return compare.missed_changes(table(spark, root, "src_orders"), landed, "ModifiedDate", mark.text)


def ingest_enabled_tables(spark: SparkSession, root: str) -> DataFrame:
    """Poll every enabled source once and land the new rows as one batch each."""
    control_df = control_table(spark, root)
    settings = ctl.enabled_settings(control_df)
    lake = new_lake(spark, "ingest", attach_bronze_from=root, destinations=[r.destination_table for r in settings])
    results = []
    for row in settings:
        source = table(spark, root, f"src_{ingest.source_table_name(row.source_table)}")
        result = ingest.poll(lake, row.destination_table, source, row.driving_column)
        results.append((row.destination_table, result.rows_landed))
    return spark.createDataFrame(results, LANDED_SCHEMA)


def ingest_orders_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Poll the Orders source since the bronze watermark; return the batch."""
    lake = new_lake(spark, "ingest-orders", attach_bronze_from=root, destinations=["orders"])
    source = table(spark, root, "src_orders")
    result = ingest.poll(lake, "orders", source, "ModifiedDate")
    if result.batch_id is None:
        return spark.createDataFrame([], source.schema)
    return ingest.landed_batch(lake, "orders", result.batch_id).select(*source.columns)


def ingest_product_prices_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Poll the composite-key price source since the bronze watermark; return the batch."""
    lake = new_lake(spark, "ingest-prices", attach_bronze_from=root, destinations=["product_prices"])
    source = table(spark, root, "src_product_prices")
    result = ingest.poll(lake, "product_prices", source, "ModifiedDate")
    if result.batch_id is None:
        return spark.createDataFrame([], source.schema)
    return ingest.landed_batch(lake, "product_prices", result.batch_id).select(*source.columns)


def first_full_load(spark: SparkSession, root: str) -> DataFrame:
    """Land the whole Customers source as the first batch of a new bronze."""
    lake = new_lake(spark, "first-load")
    source = table(spark, root, "src_customers")
    result = ingest.poll(lake, "customers", source, "ModifiedDate")
    if result.batch_id is None:
        return spark.createDataFrame([], source.schema)
    return ingest.landed_batch(lake, "customers", result.batch_id).select(*source.columns)


WATERMARK_HISTORY_SCHEMA = StructType(
    [
        StructField("destination_table", StringType()),
        StructField("_batch_id", IntegerType()),
        StructField("row_count", LongType()),
        StructField("watermark", TimestampNTZType()),
    ]
)


def bronze_watermark_history(spark: SparkSession, root: str) -> DataFrame:
    """How each enabled table's watermark advanced, batch by batch.

    Per enabled table and landed batch: the rows it holds and the greatest
    driving value landed up to and including it, from the poll ledger (each
    batch is measured once by an aggregate). A late batch holding only older
    rows leaves the watermark where it was.
    """
    control_df = control_table(spark, root)
    settings = ctl.enabled_settings(control_df)
    lake = new_lake(spark, "watermarks", attach_bronze_from=root, destinations=[r.destination_table for r in settings])
    parts = []
    for row in settings:
        ingest.watermark(lake, row.destination_table, row.driving_column)
        ledger = [r for r in ingest.read_ledger(lake, row.destination_table) if r["driving_column"] == row.driving_column]
        dtype = lake.read_bronze(row.destination_table).schema[row.driving_column].dataType
        records = spark.createDataFrame(ledger, ingest.LEDGER_SCHEMA)
        upto = Window.partitionBy("driving_column").orderBy(BATCH_COLUMN).rowsBetween(Window.unboundedPreceding, 0)
        parts.append(
            records.select(
                F.lit(row.destination_table).alias("destination_table"),
                F.col(BATCH_COLUMN).cast("int").alias(BATCH_COLUMN),
                "row_count",
                F.max(from_string(F.col("max_driving"), dtype)).over(upto).cast("timestamp_ntz").alias("watermark"),
            )
        )
    if not parts:
        return spark.createDataFrame([], WATERMARK_HISTORY_SCHEMA)
    return reduce(DataFrame.unionByName, parts)
