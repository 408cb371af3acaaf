"""Point-in-time joins against a brute-force version, with hot keys salted."""

from __future__ import annotations

import datetime as dt
import random

from changeflow.operators import history, scd

D = dt.date


def brute_force(facts, versions):
    out = []
    for oid, key, day in facts:
        name = None
        if key is not None and day is not None:
            valid = [(s, n) for k, s, e, n in versions if k == key and s <= day and (e is None or day < e)]
            name = valid[0][1] if valid else None
        out.append((oid, key, day, name))
    return sorted(out, key=repr)


def test_as_of_join_matches_brute_force_with_salting(spark):
    rng = random.Random(7)
    # Made-up customer versions and orders.
    changes = [(k, f"name-{k}-{i}", D(2024, 1, 1) + dt.timedelta(days=rng.randrange(60))) for k in range(1, 6) for i in range(4)]
    changes.append((1, None, D(2024, 1, 20)))  # a version whose name is null
    hist_df = scd.scd2(spark.createDataFrame(changes, "CustomerId bigint, CustomerName string, ModifiedDate date"),
                       ["CustomerId"], "ModifiedDate")
    versions = [(r.CustomerId, r["__START_AT"], r["__END_AT"], r.CustomerName) for r in hist_df.collect()]
    facts = [(i, 1 if i % 2 else rng.choice([2, 3, 4, 5, 9, None]),
              None if i % 17 == 0 else D(2023, 12, 20) + dt.timedelta(days=rng.randrange(90))) for i in range(400)]
    facts_df = spark.createDataFrame(facts, "OrderId bigint, CustomerId bigint, OrderDate date")
    for hot_rows in (3, 1_000_000):
        joined = history.point_in_time_join(facts_df, hist_df, "CustomerId", "OrderDate", ["CustomerName"],
                                            hot_key_rows=hot_rows)
        got = sorted((tuple(r) for r in joined.collect()), key=repr)
        assert got == brute_force(facts, versions)


def test_valid_at_and_change_log(spark):
    rows = [(1, "Ann", D(2024, 1, 1)), (1, "ann", D(2024, 2, 1)), (1, "ann", D(2024, 3, 1)), (2, None, D(2024, 1, 5)),
            (2, "Bo", D(2024, 2, 5))]
    h = scd.scd2(spark.createDataFrame(rows, "CustomerId bigint, CustomerName string, ModifiedDate date"),
                 ["CustomerId"], "ModifiedDate")
    at = {r.CustomerId: r.CustomerName for r in history.valid_at(h, history.F.lit("2024-02-01").cast("date")).collect()}
    assert at == {1: "ann", 2: None}
    log = sorted(tuple(r) for r in history.change_log(h, "CustomerId", "ModifiedDate", "CustomerName").collect())
    assert log == [(1, D(2024, 2, 1), "Ann", "ann"), (2, D(2024, 2, 5), None, "Bo")]
