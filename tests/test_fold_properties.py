"""Fold invariants: any split, order or replay of change batches gives the
same silver table; type 1 equals the open versions of type 2; intervals are
contiguous with one open version per key."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from changeflow.jobs.tables import bronze
from changeflow.operators import audit, scd


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def orders(spark, data_dir):
    return bronze(spark, f"{data_dir}/odd", "orders").persist()


@pytest.fixture(scope="module")
def customers(spark, data_dir):
    return bronze(spark, f"{data_dir}/odd", "customers").persist()


@pytest.mark.parametrize("scd_type", [1, 2])
@pytest.mark.parametrize("seed", [1, 2])
def test_split_order_replay_invariance(spark, orders, scd_type, seed):
    full = rows_of(scd.fold(orders, ["OrderId"], "ModifiedDate", scd_type))
    batches = [r[0] for r in orders.select("_batch_id").distinct().collect()]
    rng = random.Random(seed)
    rng.shuffle(batches)
    cuts = sorted(rng.sample(range(1, len(batches)), 3))
    groups = [batches[a:b] for a, b in zip([0, *cuts], [*cuts, len(batches)])]
    # Replay one group a second time.
    groups.append(groups[1])
    silver = scd.fold(orders.where(F.col("_batch_id").isin(groups[0])), ["OrderId"], "ModifiedDate", scd_type)
    silver = spark.createDataFrame(silver.collect(), silver.schema)
    for group in groups[1:]:
        step = scd.apply_changes(silver, orders.where(F.col("_batch_id").isin(group)), ["OrderId"], "ModifiedDate", scd_type)
        silver = spark.createDataFrame(step.collect(), step.schema)
    assert rows_of(silver) == full


def test_large_change_set_refolds_union(spark, orders):
    half = orders.where(F.col("_batch_id") < 100)
    rest = orders.where(F.col("_batch_id") >= 100)
    silver = scd.scd1(half, ["OrderId"], "ModifiedDate")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small_limit = scd.apply_changes(silver, rest, ["OrderId"], "ModifiedDate", 1)
        small_limit.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert rows_of(small_limit) == rows_of(scd.scd1(orders, ["OrderId"], "ModifiedDate"))


def test_type1_equals_open_type2(customers):
    t1 = scd.scd1(customers, ["CustomerId"], "ModifiedDate")
    t2 = scd.scd2(customers, ["CustomerId"], "ModifiedDate")
    open_rows = scd.current_rows(t2).drop("__START_AT", "__END_AT")
    assert rows_of(t1) == rows_of(open_rows)
    report = audit.fold_consistency(t1, t2, ["CustomerId"], ["CustomerName", "Email", "ModifiedDate"]).first()
    assert report.mismatched_keys == 0 and report.type1_rows == report.open_rows


def test_intervals_contiguous(customers):
    report = {r.check: r.violations for r in audit.history_integrity(
        scd.scd2(customers, ["CustomerId"], "ModifiedDate"), ["CustomerId"]).collect()}
    assert report == {"open_rows": 0, "gaps": 0, "empty_intervals": 0, "duplicate_versions": 0}


def test_integrity_flags_broken_history(spark):
    import datetime as dt

    d = dt.date
    broken = spark.createDataFrame(
        [
            (1, d(2024, 1, 1), d(2024, 1, 5)),
            (1, d(2024, 1, 3), None),
            (2, d(2024, 1, 1), None),
            (2, d(2024, 1, 2), None),
            (3, d(2024, 1, 4), d(2024, 1, 4)),
            (4, d(2024, 1, 1), None),
            (4, d(2024, 1, 1), None),
        ],
        "CustomerId bigint, __START_AT date, __END_AT date",
    )
    report = {r.check: r.violations for r in audit.history_integrity(broken, ["CustomerId"]).collect()}
    assert report["open_rows"] == 3
    assert report["gaps"] == 2
    assert report["empty_intervals"] == 1
    assert report["duplicate_versions"] == 1
    with pytest.raises(audit.IntegrityError):
        audit.require_zero(audit.history_integrity(broken, ["CustomerId"]), "violations", "broken")


def test_replay_sizes_match_real_folds(spark, customers):
    sizes = {r._batch_id: r for r in audit.replay_sizes(customers, ["CustomerId"], "ModifiedDate").collect()}
    for batch in sorted(sizes)[:6] + sorted(sizes)[-2:]:
        history = scd.scd2(customers.where(F.col("_batch_id") <= batch), ["CustomerId"], "ModifiedDate")
        r = sizes[batch]
        assert history.count() == r.version_count
        assert scd.current_rows(history).count() == r.open_count == r.customer_count


@pytest.mark.parametrize("hot_rows", [2, 20])
def test_hot_key_split_history_equals_single_task(orders, hot_rows):
    single = rows_of(scd.scd2(orders, ["OrderId"], "ModifiedDate", hot_key_rows=None))
    split = rows_of(scd.scd2(orders, ["OrderId"], "ModifiedDate", hot_key_rows=hot_rows))
    assert split == single


def test_hot_key_split_for_dates_and_composite_keys(spark, data_dir):
    prices = bronze(spark, f"{data_dir}/odd", "product_prices")
    keys = ["ProductId", "CurrencyCode"]
    assert rows_of(scd.scd2(prices, keys, "ModifiedDate", hot_key_rows=3)) == rows_of(
        scd.scd2(prices, keys, "ModifiedDate", hot_key_rows=None)
    )
    customers = bronze(spark, f"{data_dir}/odd", "customers")
    assert rows_of(scd.scd2(customers, ["CustomerId"], "ModifiedDate", hot_key_rows=2)) == rows_of(
        scd.scd2(customers, ["CustomerId"], "ModifiedDate", hot_key_rows=None)
    )


def test_hot_key_split_for_change_log_and_integrity(spark, customers):
    from changeflow.operators import history

    h = scd.scd2(customers, ["CustomerId"], "ModifiedDate", hot_key_rows=None)
    plain = rows_of(history.change_log(h, "CustomerId", "ModifiedDate", "CustomerName", hot_key_rows=None))
    split = rows_of(history.change_log(h, "CustomerId", "ModifiedDate", "CustomerName", hot_key_rows=2))
    assert plain == split and plain
    report = {r.check: r.violations for r in audit.history_integrity(h, ["CustomerId"]).collect()}
    assert set(report.values()) == {0}


def test_hot_key_split_for_text_and_binary_sequences(spark):
    # Made-up versions: one key with many text and binary stamps.
    rows = [(1 if i % 3 else 2, f"v{i:05d}", bytearray(i.to_bytes(2 + i % 2, "big")), i) for i in range(300)]
    df = spark.createDataFrame(rows, "k bigint, s string, b binary, n bigint")
    for seq in ("s", "b"):
        other = [c for c in ("s", "b") if c != seq]
        data = df.drop(*other)
        assert rows_of(scd.scd2(data, ["k"], seq, hot_key_rows=10)) == rows_of(
            scd.scd2(data, ["k"], seq, hot_key_rows=None)
        )
