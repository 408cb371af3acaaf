"""What is used where no date, user or time is given. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from changeflow.functions.dates import today_utc
from changeflow.operators.gold import daily_order_volume
from changeflow.sources import control


def test_daily_volume_counts_back_from_today(spark):
    today = today_utc()
    days = {k: today - dt.timedelta(days=k) for k in (-1, 0, 88, 90, 93)}
    orders = spark.createDataFrame([(k + 10, 1, day, 5) for k, day in days.items()], "OrderId long, CustomerId long, OrderDate date, TotalAmount int")
    found = {r[0] for r in daily_order_volume(orders.withColumn("TotalAmount", F.col("TotalAmount").cast("decimal(18,2)"))).collect()}
    # midnight may pass while the test runs, which moves the first day by one
    assert {days[-1], days[0], days[88]} <= found and days[93] not in found


def test_new_control_rows_name_the_user_and_time(spark):
    row = dict(
        source_database="shop", source_schema="dbo", source_table="Carts", destination_catalog="main", destination_schema="store",
        destination_table="carts", driving_column="ModifiedDate", primary_keys=["CartId"], scd_type=1, enabled=True,
    )
    before = dt.datetime.now(dt.timezone.utc).timestamp()
    stamped = control.new_rows(spark, [row]).select("updated_by", F.col("updated_at").cast("double").alias("at"), F.current_user().alias("user")).first()
    assert stamped.updated_by == stamped.user and before - 1 <= stamped.at <= dt.datetime.now(dt.timezone.utc).timestamp() + 1
