"""The small hand-built fixture: replays, late rows, ties, nulls, orphans and
the date bound, with expected silver and gold results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from changeflow.operators import gold, scd

D = dt.date


@pytest.fixture(scope="module")
def customers(spark):
    # Made-up customers for the test.
    rows = [
        (0, 1, "Ada", D(2024, 1, 1)),
        (0, 2, "Bo", D(2024, 1, 1)),
        (0, 3, "Cy", D(2024, 1, 2)),
        (1, 1, "Ada C", D(2024, 1, 10)),
        (1, 2, "Bo", D(2024, 1, 1)),
        (1, None, "Nobody", D(2024, 1, 5)),
        (2, 1, "Ada B", D(2024, 1, 5)),
        (2, 3, "Cy", D(2024, 1, 8)),
        (2, 4, "Di", D(2024, 1, 3)),
        (2, 4, "Dee", D(2024, 1, 3)),
        (2, 5, "Ed", None),
    ]
    return spark.createDataFrame(rows, "_batch_id int, CustomerId bigint, CustomerName string, ModifiedDate date")


@pytest.fixture(scope="module")
def orders(spark):
    # Made-up orders for the test.
    rows = [
        (0, 10, 1, D(2024, 1, 1), Decimal("100.00"), D(2024, 1, 1)),
        (0, 11, 1, D(2023, 12, 31), Decimal("50.00"), D(2024, 1, 1)),
        (0, 12, 2, D(2024, 2, 1), None, D(2024, 2, 1)),
        (1, 10, 1, D(2024, 1, 1), Decimal("120.00"), D(2024, 1, 9)),
        (1, 13, 99, D(2024, 2, 1), Decimal("30.00"), D(2024, 2, 2)),
        (1, 14, None, D(2024, 4, 2), Decimal("5.00"), D(2024, 2, 3)),
        (2, 10, 1, D(2024, 1, 1), Decimal("110.00"), D(2024, 1, 4)),
        (2, 15, 1, None, Decimal("7.00"), D(2024, 2, 5)),
    ]
    return spark.createDataFrame(
        rows,
        "_batch_id int, OrderId bigint, CustomerId bigint, OrderDate date, TotalAmount decimal(18,2), ModifiedDate date",
    )


def test_type2_history(customers):
    got = sorted(
        tuple(r) for r in scd.scd2(customers, ["CustomerId"], "ModifiedDate")
        .select("CustomerId", "CustomerName", "__START_AT", "__END_AT").collect()
    )
    assert got == [
        (1, "Ada", D(2024, 1, 1), D(2024, 1, 5)),
        (1, "Ada B", D(2024, 1, 5), D(2024, 1, 10)),
        (1, "Ada C", D(2024, 1, 10), None),
        (2, "Bo", D(2024, 1, 1), None),
        (3, "Cy", D(2024, 1, 2), D(2024, 1, 8)),
        (3, "Cy", D(2024, 1, 8), None),
        (4, "Di", D(2024, 1, 3), None),
    ]


def test_type1_orders(orders):
    got = {r.OrderId: r.TotalAmount for r in scd.scd1(orders, ["OrderId"], "ModifiedDate").collect()}
    assert got == {10: Decimal("120.00"), 11: Decimal("50.00"), 12: None, 13: Decimal("30.00"),
                   14: Decimal("5.00"), 15: Decimal("7.00")}


def test_gold_summary(orders, customers):
    current_orders = scd.scd1(orders, ["OrderId"], "ModifiedDate")
    current_customers = scd.current_rows(scd.scd2(customers, ["CustomerId"], "ModifiedDate"))
    got = sorted(
        (tuple(r) for r in gold.customer_order_summary(current_orders, current_customers).collect()),
        key=lambda t: (t[0] is None, t[0]),
    )
    assert got == [
        (1, "Ada C", 3, Decimal("177.00")),
        (2, "Bo", 1, None),
        (99, None, 1, Decimal("30.00")),
        (None, None, 1, Decimal("5.00")),
    ]


def test_daily_volume_bound(orders):
    current_orders = scd.scd1(orders, ["OrderId"], "ModifiedDate")
    got = sorted(tuple(r) for r in gold.daily_order_volume(current_orders, D(2024, 3, 31), 90).collect())
    assert got == [
        (D(2024, 1, 1), 1, Decimal("120.00")),
        (D(2024, 2, 1), 2, Decimal("30.00")),
        (D(2024, 4, 2), 1, Decimal("5.00")),
    ]


def test_exclusions_counted(customers):
    counts = scd.exclusion_counts(customers, ["CustomerId"], "ModifiedDate").first()
    assert (counts.excluded_rows, counts.null_key_rows, counts.null_sequence_rows) == (2, 1, 1)


def test_reserved_columns_refused(spark):
    df = spark.createDataFrame([(1, D(2024, 1, 1), D(2024, 1, 1))], "k bigint, d date, __END_AT date")
    with pytest.raises(scd.SchemaDriftError):
        scd.scd2(df, ["k"], "d")


def test_type_change_refused(spark):
    target = spark.createDataFrame([(1, "a", D(2024, 1, 1))], "k bigint, v string, d date")
    changes = spark.createDataFrame([(1, 5, D(2024, 1, 2))], "k bigint, v int, d date")
    with pytest.raises(scd.SchemaDriftError):
        scd.apply_changes(target, changes, ["k"], "d", 1)


def test_added_column_accepted(spark):
    target = spark.createDataFrame([(1, "a", D(2024, 1, 1))], "k bigint, v string, d date")
    changes = spark.createDataFrame([(1, "b", D(2024, 1, 2), "x@y")], "k bigint, v string, d date, email string")
    out = scd.apply_changes(scd.scd2(target, ["k"], "d"), changes, ["k"], "d", 2)
    got = sorted((r.v, r.email, r["__END_AT"]) for r in out.collect())
    assert got == [("a", None, D(2024, 1, 2)), ("b", "x@y", None)]


def test_nested_ties(spark):
    # Ties at one sequence value differ only in nested columns.
    rows = [
        (1, D(2024, 1, 1), ["a"], (1.0, None)),
        (1, D(2024, 1, 1), ["a", "b"], (1.0, None)),
        (2, D(2024, 1, 1), None, (1.0, 2.0)),
        (2, D(2024, 1, 1), [], (1.0, None)),
    ]
    df = spark.createDataFrame(rows, "k bigint, d date, tags array<string>, dims struct<x:double,y:double>")
    got = {r.k: (r.tags, tuple(r.dims)) for r in scd.scd1(df, ["k"], "d").collect()}
    assert got == {1: (["a", "b"], (1.0, None)), 2: ([], (1.0, None))}


def test_map_payload_orders_by_json(spark):
    rows = [(1, D(2024, 1, 1), {"a": 1}), (1, D(2024, 1, 1), {"b": 1})]
    df = spark.createDataFrame(rows, "k bigint, d date, m map<string,int>")
    assert scd.scd1(df, ["k"], "d").first().m == {"b": 1}
