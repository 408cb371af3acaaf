"""Watermark values survive the trip to the driver and back exactly."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from changeflow.functions.values import typed_literal, value_as_string
from changeflow.sources.ingest import greatest_text, source_table_name

CASES = [
    ("bigint", [9, -3, 2**62]),
    ("decimal(18,4)", [Decimal("12.3400"), Decimal("-0.0001"), Decimal("99999999999999.9999")]),
    ("date", [dt.date(2024, 2, 29), dt.date(1969, 12, 31), dt.date(2026, 6, 24)]),
    ("timestamp_ntz", [dt.datetime(2024, 3, 10, 2, 30, 0, 1), dt.datetime(2026, 6, 24, 5, 58, 27, 523124)]),
    ("timestamp", [dt.datetime(2024, 3, 10, 10, 30, 0, 123456, tzinfo=dt.timezone.utc)]),
    ("string", ["b", "a", "é", "é"]),
    ("binary", [bytearray(b"\x00\xff"), bytearray(b"\x01"), bytearray(b"\x00\xff\x00")]),
]


@pytest.mark.parametrize("ddl,values", CASES, ids=[c[0] for c in CASES])
def test_round_trip_and_greatest(spark, ddl, values):
    df = spark.createDataFrame([(v,) for v in values], f"v {ddl}")
    dtype = df.schema["v"].dataType
    texts = [r.t for r in df.select(value_as_string(F.col("v"), dtype).alias("t")).collect()]
    back = df.select(
        F.col("v"), F.array(*[typed_literal(t, dtype) for t in texts]).alias("lits")
    ).first()
    assert [v == back.lits[i] for i, v in enumerate(r.v for r in df.collect())] == [True] * len(values)
    # The greatest text, compared on the driver, is the text of Spark's maximum.
    spark_max = df.agg(value_as_string(F.max("v"), dtype).alias("m")).first().m
    assert greatest_text(spark, texts, dtype) == spark_max


def test_source_table_names():
    assert source_table_name("Customers") == "customers"
    assert source_table_name("ProductPrices") == "product_prices"
    assert source_table_name("InvoiceLines") == "invoice_lines"
    assert source_table_name("Orders") == "orders"
