"""Plan shape: one exchange per fold, filters reach the scan, no Python UDFs."""

from __future__ import annotations

from changeflow.jobs import gold, silver


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_type1_one_exchange_with_partial_limit(spark, sf001):
    text = plan(silver.silver_orders_scd1(spark, sf001))
    assert text.count("Exchange") == 1
    assert "WindowGroupLimit" in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text


def test_type2_one_exchange_one_sort(spark, sf001):
    text = plan(silver.silver_customers_scd2(spark, sf001))
    assert text.count("Exchange") == 1
    assert text.count("Sort [") == 1


def test_cutoff_pushed_to_scan(spark, sf001):
    text = plan(gold.recent_orders_window(spark, sf001))
    assert "PushedFilters" in text and "IsNotNull(OrderId)" in text


def test_summary_join_adds_no_exchange(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(gold.gold_customer_order_summary(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Orders by OrderId, customers by CustomerId, totals by CustomerId: three shuffles.
    assert text.count("Exchange hashpartitioning") == 3


def test_small_apply_shuffles_only_touched_keys(spark, sf001):
    from changeflow.jobs.tables import bronze
    from changeflow.operators import scd
    from changeflow.session import new_work_dir

    landed = bronze(spark, sf001, "orders")
    path = new_work_dir(spark, "plan-apply")
    scd.scd1(landed.where("_batch_id < 530"), ["OrderId"], "ModifiedDate").write.parquet(path)
    out = scd.apply_changes(spark.read.parquet(path), landed.where("_batch_id >= 530"), ["OrderId"], "ModifiedDate", 1)
    text = plan(out)
    assert text.count("Exchange hashpartitioning") == 1
    assert "LeftAnti" in text and "BroadcastExchange" in text


def test_as_of_join_forms_no_pairs(spark, sf001):
    from changeflow.jobs import history

    text = plan(history.orders_with_customer_at_order_time(spark, sf001))
    assert "CartesianProduct" not in text and "NestedLoopJoin" not in text
    assert "Window" in text


def test_duplicate_report_handles_maps(spark):
    from changeflow.operators import audit

    # Made-up rows with a map column, one exact repeat in the same batch.
    rows = [(0, 1, {"a": 1}), (0, 1, {"a": 1}), (1, 1, {"a": 1}), (1, 2, {"b": 2})]
    df = spark.createDataFrame(rows, "_batch_id int, k bigint, m map<string,int>")
    r = audit.duplicate_profile(df).first()
    assert (r.row_count, r.distinct_rows, r.repeated_rows, r.same_batch_repeats) == (4, 2, 2, 1)


def test_change_log_uses_the_folds_own_order(spark, sf001):
    from changeflow.jobs import history

    text = plan(history.customer_name_change_log(spark, sf001))
    assert text.count("Exchange") == 1 and "Join" not in text


def test_prices_as_of_filters_at_the_scan(spark, sf001):
    from changeflow.jobs import history

    text = plan(history.prices_as_of(spark, sf001))
    assert "LessThanOrEqual(ModifiedDate" in text and text.count("Exchange") == 1


def test_alike_rows_meet_in_tasks_of_bounded_size(spark, monkeypatch):
    from changeflow.operators import audit

    monkeypatch.setattr(audit, "TASK_ROWS", 100)
    # Every row lands twice, in two batches; the first ten once more in the first of them.
    rows = spark.range(500).selectExpr("id AS k", "explode(if(id < 10, array(1, 1, 2), array(1, 2))) AS _batch_id")
    report = audit.duplicate_profile(rows)
    assert plan(report).count("Exchange hashpartitioning") == 1 and ", 11), REPARTITION_BY_NUM" in plan(report)
    assert report.first().asDict() == {"row_count": 1010, "distinct_rows": 500, "repeated_rows": 510, "same_batch_repeats": 10}
