"""Point-in-time views over the store's histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.jobs.tables import STORE_FOLDS, YEAR_END_DATE, YEAR_END_INSTANT, bronze, current, history
from changeflow.operators import history as hist
from changeflow.operators.scd import END_AT, START_AT, scd1


def orders_with_customer_at_order_time(spark: SparkSession, root: str) -> DataFrame:
    """Every current order with the customer name valid on its order date."""
    orders = current(spark, root, "orders").select("OrderId", "CustomerId", "OrderDate")
    return hist.point_in_time_join(
        orders, history(spark, root, "customers"), "CustomerId", "OrderDate", ["CustomerName"], counted_in=bronze(spark, root, "orders")
    )


def customers_as_of(spark: SparkSession, root: str, as_of=YEAR_END_DATE) -> DataFrame:
    """The version of each customer valid on ``as_of``."""
    valid = hist.valid_at(history(spark, root, "customers"), F.lit(str(as_of)).cast("date"))
    return valid.select("CustomerId", "CustomerName", "Email", START_AT, END_AT)


def prices_as_of(spark: SparkSession, root: str, instant=YEAR_END_INSTANT) -> DataFrame:
    """Price per product and currency valid at ``instant`` (no time zone)."""
    known = bronze(spark, root, "product_prices").where(F.col("ModifiedDate") <= F.lit(str(instant)).cast("timestamp_ntz"))
    spec = STORE_FOLDS["product_prices"]
    return scd1(known, spec.keys, spec.sequence_by).select("ProductId", "CurrencyCode", "UnitPrice", F.col("ModifiedDate").alias("valid_from"))


def customer_name_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a customer's name between consecutive versions."""
    landed = bronze(spark, root, "customers")
    log = hist.change_log(history(spark, root, "customers"), "CustomerId", "ModifiedDate", "CustomerName", counted_in=landed)
    return log.select("CustomerId", "changed_on", F.col("old_value").alias("old_name"), F.col("new_value").alias("new_name"))
