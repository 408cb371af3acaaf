"""Silver folds of the store's bronze tables and of other change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.jobs.tables import STORE_FOLDS, bronze, current, history, table
from changeflow.operators import scd
from changeflow.operators.scd import BATCH_COLUMN


def silver_orders_scd1(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every order (type 1 over ``bronze_orders``)."""
    return current(spark, root, "orders")


def silver_orders_scd2_history(spark: SparkSession, root: str) -> DataFrame:
    """Full revision history of every order, for auditing (type 2)."""
    return history(spark, root, "orders")


def dedup_versions_orders(spark: SparkSession, root: str) -> DataFrame:
    """One row per order and modification time; replays collapse."""
    versions = scd.dedup_versions(bronze(spark, root, "orders"), ["OrderId"], "ModifiedDate")
    return versions.select("OrderId", "ModifiedDate", "CustomerId", "OrderDate", "TotalAmount")


def silver_customers_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Full history of every customer with validity intervals (type 2)."""
    return history(spark, root, "customers")


def silver_customers_current(spark: SparkSession, root: str) -> DataFrame:
    """Open versions of the customer history, one per customer.

    The open version is the type 1 winner, so it is computed by the cheaper
    top-1 fold and given its interval columns directly.
    """
    latest = current(spark, root, "customers")
    seq_type = latest.schema["ModifiedDate"].dataType
    return latest.withColumn(scd.START_AT, F.col("ModifiedDate")).withColumn(
        scd.END_AT, F.lit(None).cast(seq_type)
    )


def silver_products_scd1(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every product; list and struct columns pass through."""
    return current(spark, root, "products")


def silver_products_scd2_history(spark: SparkSession, root: str) -> DataFrame:
    """Full history of every product (type 2)."""
    return history(spark, root, "products")


def silver_product_prices_scd1(spark: SparkSession, root: str) -> DataFrame:
    """Current price per product and currency (composite key, type 1)."""
    return current(spark, root, "product_prices")


def silver_product_prices_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Full price history per product and currency (composite key, type 2)."""
    return history(spark, root, "product_prices")


def events_latest_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Latest event per user, treating ``events`` as a change feed (type 1)."""
    return scd.scd1(table(spark, root, "events"), ["user_id"], "ts")


def events_history_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Every event version per user with validity intervals (type 2)."""
    return scd.scd2(table(spark, root, "events"), ["user_id"], "ts")


def events_latest_per_user_type(spark: SparkSession, root: str) -> DataFrame:
    """Latest event per user and event type (composite key, type 1)."""
    return scd.scd1(table(spark, root, "events"), ["user_id", "event_type"], "ts")


def lineitem_latest_composite(spark: SparkSession, root: str) -> DataFrame:
    """Latest version per order line of ``lineitem`` (composite key, type 1)."""
    return scd.scd1(table(spark, root, "lineitem"), ["l_orderkey", "l_linenumber"], "l_shipdate")


def lineitem_history_composite(spark: SparkSession, root: str) -> DataFrame:
    """Full history per order line of ``lineitem`` (composite key, type 2)."""
    return scd.scd2(table(spark, root, "lineitem"), ["l_orderkey", "l_linenumber"], "l_shipdate")


def order_changes(spark: SparkSession, root: str, after_batch: int) -> DataFrame:
    """Current orders that the polls after ``after_batch`` inserted or changed, with their old values."""
    spec = STORE_FOLDS["orders"]
    landed = bronze(spark, root, "orders")
    fresh = landed.where(F.col(BATCH_COLUMN) > after_batch)
    earlier = landed.where(F.col(BATCH_COLUMN) <= after_batch).join(fresh.select(*spec.keys), on=list(spec.keys), how="left_semi")
    return scd.change_feed(scd.scd1(earlier, spec.keys, spec.sequence_by), fresh, spec.keys, spec.sequence_by)


def silver_orders_change_feed(spark: SparkSession, root: str, after_batch: int = 532) -> DataFrame:
    """Orders that the last week's polls inserted or changed, as they are now."""
    return order_changes(spark, root, after_batch).drop("before")


def hot_key_history(spark: SparkSession, root: str) -> DataFrame:
    """Full history of collective orders (type 2), whose busiest order is split over many tasks."""
    return scd.scd2(bronze(spark, root, "order_revisions"), ["OrderId"], "ModifiedDate")
