"""Approximate reports stay within their stated error against exact answers."""

from __future__ import annotations

import math
from collections import defaultdict

from changeflow.jobs import audit, gold
from changeflow.jobs.tables import BRONZE_TABLES, STORE_FOLDS, bronze, current


def test_distinct_key_estimates_within_five_percent(spark, sf001):
    got = {r.table_name: r for r in audit.approx_distinct_keys(spark, sf001).collect()}
    for name in BRONZE_TABLES:
        keys = list(STORE_FOLDS[name].keys)
        landed = bronze(spark, sf001, name)
        exact = landed.dropna(subset=keys).select(*keys).distinct().count()
        row = got[f"bronze_{name}"]
        assert abs(row.approx_keys - exact) <= 0.05 * exact
        assert row.row_count == landed.count()


def test_daily_quantiles_within_rank_error(spark, sf001):
    report = {r.OrderDate: r for r in gold.approx_daily_order_value_quantiles(spark, sf001).collect()}
    amounts = defaultdict(list)
    counts = defaultdict(int)
    for r in current(spark, sf001, "orders").select("OrderDate", "TotalAmount").collect():
        if r.OrderDate is not None and str(r.OrderDate) >= "2026-04-01":
            counts[r.OrderDate] += 1
            if r.TotalAmount is not None:
                amounts[r.OrderDate].append(r.TotalAmount)
    assert set(report) == set(counts)
    for day, row in report.items():
        assert row.order_count == counts[day]
        values = sorted(amounts[day])
        if not values:
            assert row.median_amount is None and row.p90_amount is None
            continue
        n = len(values)
        for q, got in ((0.5, row.median_amount), (0.9, row.p90_amount)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, f"{got} is not one of the day's amounts"
            assert min(abs(r - target) for r in ranks) <= math.ceil(0.01 * n)
