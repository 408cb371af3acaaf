"""Gold reports over the store's current orders and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.jobs.silver import order_changes
from changeflow.jobs.tables import REPORT_DATE, REPORT_DAYS, STORE_FOLDS, bronze, current, new_lake
from changeflow.operators import gold, scd
from changeflow.sources import catalog
from changeflow.sources.lake import batch_range


def gold_customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer order count and lifetime value over current orders, with
    each customer's current name."""
    return gold.customer_order_summary(current(spark, root, "orders"), current(spark, root, "customers"))


def gold_daily_order_volume(spark: SparkSession, root: str, as_of=REPORT_DATE, days: int = REPORT_DAYS) -> DataFrame:
    """Order count and revenue per order date, from ``days`` before ``as_of`` on."""
    return gold.daily_order_volume(current(spark, root, "orders"), as_of, days)


def gold_daily_volume_default_date(spark: SparkSession, root: str) -> DataFrame:
    """Daily order volume with the as-of date left at today's date."""
    return gold.daily_order_volume(current(spark, root, "orders"), None, REPORT_DAYS)


def recent_orders_window(spark: SparkSession, root: str, as_of=REPORT_DATE, days: int = REPORT_DAYS) -> DataFrame:
    """Current orders dated on or after ``days`` before ``as_of``, no upper bound."""
    orders = current(spark, root, "orders").where(F.col("OrderDate").isNotNull())
    return gold.recent_orders(orders, as_of, days)


def approx_daily_order_value_quantiles(
    spark: SparkSession, root: str, as_of=REPORT_DATE, days: int = REPORT_DAYS
) -> DataFrame:
    """Approximate median and 90th percentile of order amounts per order date."""
    return gold.daily_order_value_quantiles(current(spark, root, "orders"), as_of, days)


def daily_volume_restated(spark: SparkSession, root: str, after_batch: int = 509) -> DataFrame:
    """Days whose order count or revenue changed since the poll ``after_batch``, before and after."""
    spec = STORE_FOLDS["orders"]
    earlier = scd.scd1(batch_range(bronze(spark, root, "orders"), 0, after_batch), spec.keys, spec.sequence_by)
    return gold.restated_daily_totals(gold.daily_totals(earlier), order_changes(spark, root, after_batch))


def gold_price_list(spark: SparkSession, root: str) -> DataFrame:
    """The current price list, written as a named gold table and read back."""
    listed = gold.price_list(current(spark, root, "product_prices"), current(spark, root, "products"))
    return catalog.materialize(new_lake(spark, "price-list"), "gold_price_list", listed, gold.PRICE_LIST_COMMENT)
