"""Gold aggregates over silver tables.

Both aggregates start from current orders (a type 1 fold). Aggregation comes
before the join, so the join sees one row per customer on each side; with the
customers also folded by ``CustomerId``, both sides arrive hash-partitioned on
the join key and the sort-merge join adds no exchange. A hot customer (a guest
account holding a large share of orders) is absorbed by the partial aggregate
before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.dates import trailing_days_cutoff

CUSTOMER_SUMMARY_COMMENT = "Per-customer order totals, joined to the current customer record."
DAILY_VOLUME_COMMENT = "Order counts and revenue by day, trailing 90 days."
PRICE_LIST_COMMENT = "Current price per product and currency, with the product's current name, category and list price."
DEFAULT_DAYS = 90


def customer_order_summary(orders: DataFrame, current_customers: DataFrame) -> DataFrame:
    """Order count and lifetime value per customer, with the current name.

    ``orders`` holds current orders; ``current_customers`` one row per customer
    (the open versions of the history). Customers without orders are absent; an
    unknown customer keeps its row with a null name; null ``CustomerId`` values
    form one group. A group whose amounts are all null sums to null.
    """
    totals = orders.groupBy("CustomerId").agg(
        F.count("OrderId").alias("order_count"),
        F.sum("TotalAmount").alias("lifetime_value"),
    )
    names = current_customers.select("CustomerId", "CustomerName")
    return totals.join(names, on="CustomerId", how="left").select(
        "CustomerId", "CustomerName", "order_count", "lifetime_value"
    )


def recent_orders(
    orders: DataFrame, as_of: dt.date | str | None = None, days: int = DEFAULT_DAYS, date_column: str = "OrderDate"
) -> DataFrame:
    """Orders dated on or after ``as_of`` minus ``days``, with no upper bound.

    ``as_of`` defaults to the current date. Null dates are dropped. The cutoff
    folds to a literal, so it is pushed to the Parquet scan.
    """
    return orders.where(F.col(date_column).cast("date") >= trailing_days_cutoff(as_of, days))


def daily_order_volume(
    orders: DataFrame, as_of: dt.date | str | None = None, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Order count and revenue per order date over the trailing window.

    One row per date with at least one order; ``revenue`` is null when all of
    the day's amounts are null.
    """
    recent = recent_orders(orders, as_of, days).withColumn("OrderDate", F.col("OrderDate").cast("date"))
    return recent.groupBy("OrderDate").agg(
        F.count("OrderId").alias("order_count"),
        F.sum("TotalAmount").alias("revenue"),
    )


def daily_order_value_quantiles(
    orders: DataFrame,
    as_of: dt.date | str | None = None,
    days: int = DEFAULT_DAYS,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate median and 90th percentile of order amounts per order date.

    ``percentile_approx`` keeps a mergeable sketch per group, so it aggregates
    partially before the shuffle; with ``accuracy`` 10,000 the rank error is at
    most 1/10,000 of the day's amounts. ``order_count`` is exact.
    """
    recent = recent_orders(orders, as_of, days).withColumn("OrderDate", F.col("OrderDate").cast("date"))
    amount_type = dict(recent.dtypes)["TotalAmount"]
    quantiles = F.percentile_approx("TotalAmount", [0.5, 0.9], accuracy)
    return (
        recent.groupBy("OrderDate")
        .agg(F.count("OrderId").alias("order_count"), quantiles.alias("_q"))
        .select(
            "OrderDate",
            "order_count",
            F.col("_q")[0].cast(amount_type).alias("median_amount"),
            F.col("_q")[1].cast(amount_type).alias("p90_amount"),
        )
    )


def daily_totals(orders: DataFrame) -> DataFrame:
    """Per order date: ``order_count``, ``revenue`` (null without amounts) and ``amounts``, how many orders have one."""
    dated = orders.where(F.col("OrderDate").isNotNull())
    return dated.groupBy("OrderDate").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("TotalAmount").alias("revenue"), F.count("TotalAmount").alias("amounts")
    )


def restated_daily_totals(published: DataFrame, feed: DataFrame) -> DataFrame:
    """Days whose order count or revenue the changes in ``feed`` alter, before and after.

    ``published`` has the :func:`daily_totals` before the changes, ``feed`` the changed orders with their old values
    (see :func:`changeflow.operators.scd.change_feed`). Each changed order's old values are taken off its
    old day and the new ones added to its new day, so unchanged orders are not read again.
    """
    side = lambda sign, prefix: F.struct(
        F.col(f"{prefix}OrderDate").alias("OrderDate"),
        F.lit(sign).alias("orders"),
        (F.col(f"{prefix}TotalAmount") * sign).alias("revenue"),
        F.when(F.col(f"{prefix}TotalAmount").isNotNull(), sign).otherwise(0).alias("amounts"),
    )
    sides = F.when(F.col("before").isNull(), F.array(side(1, ""))).otherwise(F.array(side(1, ""), side(-1, "before.")))
    moved = feed.select(F.explode(sides).alias("side")).select("side.*").where(F.col("OrderDate").isNotNull())
    moved = moved.groupBy("OrderDate").agg(*(F.sum(c).alias(f"_{c}") for c in ("orders", "revenue", "amounts")))
    money = published.schema["revenue"].dataType
    none = F.lit(0)
    after = F.coalesce("revenue", none) + F.coalesce("_revenue", none)
    days = moved.join(published, "OrderDate", "left").select(
        "OrderDate",
        F.coalesce("order_count", none).alias("orders_before"),
        F.col("revenue").alias("revenue_before"),
        (F.coalesce("order_count", none) + F.col("_orders")).alias("orders_after"),
        F.when(F.coalesce("amounts", none) + F.col("_amounts") > 0, after).cast(money).alias("revenue_after"),
    )
    same = (F.col("orders_before") == F.col("orders_after")) & F.col("revenue_before").eqNullSafe(F.col("revenue_after"))
    return days.where(~same)


def price_list(current_prices: DataFrame, current_products: DataFrame) -> DataFrame:
    """Every current price with its product's current name, category and list price, null for an unknown product."""
    products = current_products.select("ProductId", "ProductName", "Category", "ListPrice")
    prices = current_prices.select("ProductId", "CurrencyCode", "UnitPrice", F.col("ModifiedDate").alias("price_since"))
    return prices.join(products, on="ProductId", how="left")
