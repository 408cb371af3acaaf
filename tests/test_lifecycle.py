"""Lake lifecycle: landing, watermarks, stream resume, restart after a stop,
settings changes, disabled tables and refusals."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from changeflow.operators import scd
from changeflow.plans import refresh
from changeflow.sources import fs
from changeflow.sources import control as ctl
from changeflow.sources import ingest
from changeflow.sources.lake import Lake
from changeflow.streaming.raw import raw_stream
from changeflow.streaming.silver import FlowSettings, SilverFlow
from changeflow.session import new_work_dir

TS = "k bigint, v string, ts timestamp_ntz"


def lake_for(spark):
    return Lake(spark, new_work_dir(spark, f"test-{uuid.uuid4().hex[:6]}"))


def ts(text):
    return dt.datetime.fromisoformat(text)


def test_first_load_then_incremental(spark):
    lake = lake_for(spark)
    source = spark.createDataFrame(
        [(1, "a", ts("2024-01-01 00:00:00.000001")), (2, "b", None), (3, "c", ts("2024-01-02 10:00:00"))], TS
    )
    first = ingest.poll(lake, "t", source, "ts")
    assert (first.batch_id, first.rows_landed) == (0, 3)
    again = ingest.poll(lake, "t", source, "ts")
    assert (again.batch_id, again.rows_landed) == (None, 0)
    assert lake.bronze_batches("t") == [0]
    grown = source.unionByName(
        spark.createDataFrame([(1, "a2", ts("2024-01-02 10:00:00.000001")), (4, "d", ts("2024-01-02 09:00:00"))], TS)
    )
    second = ingest.poll(lake, "t", grown, "ts")
    # The row stamped below the watermark is missed by design.
    assert (second.batch_id, second.rows_landed) == (1, 1)
    mark = ingest.watermark(lake, "t", "ts")
    assert mark.text == "2024-01-02 10:00:00.000001"


def test_watermark_keeps_precision_in_other_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        lake = lake_for(spark)
        source = spark.createDataFrame([(1, "a", ts("2024-03-10 02:30:00.123456"))], TS)
        ingest.poll(lake, "t", source, "ts")
        later = source.unionByName(spark.createDataFrame([(2, "b", ts("2024-03-10 02:30:00.123457"))], TS))
        assert ingest.poll(lake, "t", later, "ts").rows_landed == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_date_and_integer_watermarks(spark):
    lake = lake_for(spark)
    dates = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 3))], "k bigint, d date")
    ingest.poll(lake, "d", dates, "d")
    assert ingest.watermark(lake, "d", "d").text == "2024-01-03"
    versions = spark.createDataFrame([(1, 9), (2, 10)], "k bigint, rv bigint")
    ingest.poll(lake, "r", versions, "rv")
    more = versions.unionByName(spark.createDataFrame([(3, 11)], "k bigint, rv bigint"))
    assert ingest.poll(lake, "r", more, "rv").rows_landed == 1


def test_stream_resume_and_restart(spark):
    lake = lake_for(spark)
    batch1 = spark.createDataFrame([(1, "a", ts("2024-01-01 00:00:00")), (1, "a", ts("2024-01-01 00:00:00"))], TS)
    lake.land_batch("t", batch1)
    flow = SilverFlow(lake, FlowSettings("t", ("k",), "ts", 2))
    schema = lake.read_bronze("t").schema
    flow.run(raw_stream(lake, "t", schema))
    assert flow.read().count() == 1
    versions_before = len(flow.table.commits())
    flow.run(raw_stream(lake, "t", schema))
    assert len(flow.table.commits()) == versions_before, "no batch without new data"

    lake.land_batch("t", spark.createDataFrame([(1, "late", ts("2023-12-31 00:00:00")), (None, "x", None)], TS))
    stopped = []

    def stop_once(batch, epoch_id):
        flow.process_batch(batch, epoch_id)
        if not stopped:
            stopped.append(epoch_id)
            raise RuntimeError("made-up stop after writing silver")

    with pytest.raises(Exception):
        flow.run(raw_stream(lake, "t", schema), on_batch=stop_once)
    committed = len(flow.table.commits())
    flow.run(raw_stream(lake, "t", schema), on_batch=stop_once)
    assert len(flow.table.commits()) == committed, "the replayed batch is recognised"
    got = sorted((r.v, r["__START_AT"], r["__END_AT"]) for r in flow.read().collect())
    assert got == [("a", ts("2024-01-01 00:00:00"), None), ("late", ts("2023-12-31 00:00:00"), ts("2024-01-01 00:00:00"))]
    assert flow.excluded()["null_key_rows"] == 1


def test_settings_change_rebuilds(spark):
    lake = lake_for(spark)
    rows = spark.createDataFrame(
        [(1, "a", ts("2024-01-01 00:00:00")), (1, "b", ts("2024-01-02 00:00:00"))], TS
    )
    lake.land_batch("t", rows)
    schema = lake.read_bronze("t").schema
    SilverFlow(lake, FlowSettings("t", ("k",), "ts", 1)).run(raw_stream(lake, "t", schema))
    assert lake.silver("t").read().count() == 1
    SilverFlow(lake, FlowSettings("t", ("k",), "ts", 2)).run(raw_stream(lake, "t", schema))
    rebuilt = lake.silver("t").read()
    assert rebuilt.count() == 2 and "__END_AT" in rebuilt.columns


def test_snapshot_versions_stay_readable(spark):
    lake = lake_for(spark)
    table = lake.silver("x")
    table.write(spark.range(3))
    table.write(spark.range(5))
    assert table.read().count() == 5
    assert table.read(version=1).count() == 3


def test_gold_refuses_table_without_state(spark):
    lake = lake_for(spark)
    with pytest.raises(refresh.FrozenTableError):
        refresh.gold_step(lake, refresh.RefreshResult())


def test_refresh_refuses_bad_control_before_writing(spark):
    lake = lake_for(spark)
    bad = ctl.new_rows(
        spark,
        [
            {"source_database": "db", "source_schema": "dbo", "source_table": "A", "destination_catalog": "c",
             "destination_schema": "s", "destination_table": "a", "driving_column": "ts", "primary_keys": ["k"],
             "scd_type": 3, "enabled": True}
        ],
        "tester",
        "2026-07-01T06:00:00Z",
    )
    with pytest.raises(ctl.ControlError):
        refresh.daily_refresh(lake, bad, {})
    assert not lake.ingestion_objects().exists()


def test_attached_bronze_then_new_batch(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    lake = Lake(spark, new_work_dir(spark, "attach"), {"orders": f"{root}/bronze_orders.parquet"})
    before = lake.bronze_batches("orders")
    src = spark.read.parquet(f"{root}/src_orders.parquet")
    polled = ingest.poll(lake, "orders", src, "ModifiedDate")
    assert polled.batch_id == before[-1] + 1
    landed = lake.read_bronze("orders")
    assert landed.where(F.col("_batch_id") == polled.batch_id).count() == polled.rows_landed
    assert scd.scd1(landed, ["OrderId"], "ModifiedDate").count() > 0


def test_zoned_watermark_survives_time_zone_change(spark):
    lake = lake_for(spark)
    source = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, 12, 0, 0, 5))], "k bigint, t timestamp")
    ingest.poll(lake, "z", source, "t")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert ingest.poll(lake, "z", source, "t").rows_landed == 0
        later = source.unionByName(spark.createDataFrame([(2, dt.datetime(2024, 1, 1, 12, 0, 0, 6))], "k bigint, t timestamp"))
        assert ingest.poll(lake, "z", later, "t").rows_landed == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _store_control(spark, rows):
    base = {"source_database": "StoreOps", "source_schema": "dbo", "destination_catalog": "lake",
            "destination_schema": "ops_bronze", "driving_column": "ModifiedDate", "enabled": True}
    return ctl.new_rows(spark, [{**base, **r} for r in rows], "tester", "2026-07-01T06:00:00Z")


CUSTOMERS = {"source_table": "Customers", "destination_table": "customers", "primary_keys": ["CustomerId"], "scd_type": 2}
ORDERS = {"source_table": "Orders", "destination_table": "orders", "primary_keys": ["OrderId"], "scd_type": 1}
PRODUCTS = {"source_table": "Products", "destination_table": "products", "primary_keys": ["ProductId"], "scd_type": 1}


@pytest.fixture()
def store_sources(spark):
    # Made-up source tables for the test.
    d = dt.date
    customers = spark.createDataFrame(
        [(1, "Ada", d(2024, 1, 1)), (2, "Bo", d(2024, 1, 2))], "CustomerId bigint, CustomerName string, ModifiedDate date"
    )
    orders = spark.createDataFrame(
        [(10, 1, d(2024, 1, 1), 5.0, ts("2024-01-01 00:00:00")), (11, 2, d(2024, 1, 2), 7.0, ts("2024-01-02 00:00:00"))],
        "OrderId bigint, CustomerId bigint, OrderDate date, TotalAmount double, ModifiedDate timestamp_ntz",
    )
    products = spark.createDataFrame(
        [(100, "Pen", ts("2024-01-01 00:00:00")), (101, "Ink", None)], "ProductId bigint, ProductName string, ModifiedDate timestamp_ntz"
    )
    return {"Customers": customers, "Orders": orders, "Products": products}


def test_table_enabled_between_refreshes(spark, store_sources):
    lake = lake_for(spark)
    refresh.daily_refresh(lake, _store_control(spark, [CUSTOMERS, ORDERS]), store_sources, "2024-03-01")
    assert not lake.has_bronze("products")
    result = refresh.daily_refresh(lake, _store_control(spark, [CUSTOMERS, ORDERS, PRODUCTS]), store_sources, "2024-03-01")
    assert result.landed == {"customers": 0, "orders": 0, "products": 2}
    assert lake.silver("products").read().count() == 1
    assert {r.destination_table for r in lake.ingestion_objects().read().collect()} == {"customers", "orders", "products"}


def test_gold_reads_open_versions_after_type_change(spark, store_sources):
    lake = lake_for(spark)
    refresh.daily_refresh(lake, _store_control(spark, [CUSTOMERS, ORDERS]), store_sources, "2024-03-01")
    more = store_sources["Orders"].unionByName(
        spark.createDataFrame([(10, 1, dt.date(2024, 1, 1), 9.0, ts("2024-01-05 00:00:00"))], store_sources["Orders"].schema)
    )
    sources = {**store_sources, "Orders": more}
    refresh.daily_refresh(lake, _store_control(spark, [CUSTOMERS, {**ORDERS, "scd_type": 2}]), sources, "2024-03-01")
    assert lake.silver("orders").read().count() == 3
    summary = {r.CustomerId: (r.order_count, r.lifetime_value) for r in lake.gold(refresh.SUMMARY_TABLE).read().collect()}
    assert summary == {1: (1, 9.0), 2: (1, 7.0)}


def test_binary_row_version_watermark(spark):
    lake = lake_for(spark)
    source = spark.createDataFrame([(1, bytearray(b"\x00\x01")), (2, bytearray(b"\x00\xff"))], "k bigint, rv binary")
    ingest.poll(lake, "b", source, "rv")
    assert ingest.watermark(lake, "b", "rv").text == "00FF"
    later = source.unionByName(spark.createDataFrame([(3, bytearray(b"\x01\x00"))], "k bigint, rv binary"))
    assert ingest.poll(lake, "b", later, "rv").rows_landed == 1


def test_disable_and_reenable(spark, store_sources):
    lake = lake_for(spark)
    both = _store_control(spark, [CUSTOMERS, ORDERS])
    refresh.daily_refresh(lake, both, store_sources, "2024-03-01")
    frozen_version = lake.silver("customers").latest()["version"]
    renamed = store_sources["Customers"].unionByName(
        spark.createDataFrame([(1, "Ada Lovelace", dt.date(2024, 2, 1))], store_sources["Customers"].schema)
    )
    sources = {**store_sources, "Customers": renamed}
    disabled = ctl.disable(both, "Customers", "ops-admin", "2026-07-01T06:00:00Z")
    with pytest.raises(refresh.FrozenTableError):
        # Gold needs customers, and a lake that never folded them has no state.
        refresh.daily_refresh(lake_for(spark), disabled, sources, "2024-03-01")
    result = refresh.daily_refresh(lake, disabled, sources, "2024-03-01")
    assert "customers" not in result.landed
    assert lake.silver("customers").latest()["version"] == frozen_version
    result = refresh.daily_refresh(lake, both, sources, "2024-03-01")
    assert result.landed["customers"] == 1
    names = {r.CustomerId: r.CustomerName for r in lake.gold(refresh.SUMMARY_TABLE).read().collect()}
    assert names[1] == "Ada Lovelace"


def test_failed_poll_leaves_silver_and_gold(spark, store_sources):
    lake = lake_for(spark)
    control = _store_control(spark, [CUSTOMERS, ORDERS])
    refresh.daily_refresh(lake, control, store_sources, "2024-03-01")
    before = {name: lake.gold(name).latest()["version"] for name in (refresh.SUMMARY_TABLE, refresh.DAILY_TABLE)}
    silver_before = lake.silver("orders").latest()["version"]

    def broken(name):
        if name == "Orders":
            raise ConnectionError("made-up unreachable source")
        return store_sources[name]

    with pytest.raises(ConnectionError):
        refresh.daily_refresh(lake, control, broken, "2024-03-01")
    assert lake.silver("orders").latest()["version"] == silver_before
    assert {name: lake.gold(name).latest()["version"] for name in before} == before


def test_silver_keeps_two_versions_per_run(spark):
    lake = lake_for(spark)
    table = lake.silver("x")
    for n in range(1, 5):
        table.write(spark.range(n))
    assert table.read().count() == 4
    assert table.read(version=3).count() == 3
    with pytest.raises(Exception):
        table.read(version=1)
    other = lake_for(spark).gold("g")
    other.write(spark.range(1))
    other.write(spark.range(2))
    assert other.read(version=1).count() == 1


def test_transform_skips_tables_with_nothing_landed(spark, store_sources):
    lake = lake_for(spark)
    refresh.daily_refresh(lake, _store_control(spark, [CUSTOMERS, ORDERS]), store_sources, "2024-03-01")
    result = refresh.transform(lake, _store_control(spark, [CUSTOMERS, ORDERS, PRODUCTS]), "2024-03-01")
    assert result.skipped == ["products"]
    assert not lake.silver("products").exists()


def test_type_change_in_later_batch_fails_without_writing(spark):
    lake = lake_for(spark)
    lake.land_batch("t", spark.createDataFrame([(1, "a", ts("2024-01-01 00:00:00"))], TS))
    flow = SilverFlow(lake, FlowSettings("t", ("k",), "ts", 2))
    flow.run(raw_stream(lake, "t"))
    version = flow.table.latest()["version"]
    # A later batch where column v changed from string to int, and one with a reserved column.
    changed = spark.createDataFrame([(1, 5, ts("2024-01-02 00:00:00"))], "k bigint, v int, ts timestamp_ntz")
    reserved = spark.createDataFrame([(1, "b", ts("2024-01-02 00:00:00"), 1)], f"{TS}, __END_AT int")
    for bad in (changed, reserved):
        with pytest.raises(scd.SchemaDriftError):
            lake.land_batch("t", bad)
        with pytest.raises(scd.SchemaDriftError):
            ingest.poll(lake, "t", bad, "ts")
    assert lake.bronze_batches("t") == [0]
    flow.run(raw_stream(lake, "t"))
    assert flow.table.latest()["version"] == version
    # The source is put right: polling and folding go on, with a new column.
    good = spark.createDataFrame([(1, "b", ts("2024-01-02 00:00:00"), 7)], f"{TS}, extra int")
    assert ingest.poll(lake, "t", good, "ts").batch_id == 1
    flow.run(raw_stream(lake, "t"))
    assert sorted((r.v, r.extra) for r in flow.read().collect()) == [("a", None), ("b", 7)]
    assert flow.read().columns == ["k", "v", "ts", "extra", "__START_AT", "__END_AT"]


def test_attached_bronze_refuses_a_changed_type(spark):
    folder = new_work_dir(spark, "attached")
    spark.createDataFrame([(1, "a", ts("2024-01-01 00:00:00"), 0)], f"{TS}, _batch_id int").write.parquet(folder)
    lake = Lake(spark, new_work_dir(spark, "attached-lake"), {"t": folder})
    with pytest.raises(scd.SchemaDriftError):
        lake.land_batch("t", spark.createDataFrame([(1, 5)], "k bigint, v int"))
    assert lake.own_batches("t") == []


def _rebuilt(spark, lake, scd_type):
    fresh = scd.fold(lake.read_bronze("t"), ["k"], "ts", scd_type)
    return sorted(map(repr, fresh.select(sorted(fresh.columns)).collect()))


def _stored(lake):
    silver = lake.silver("t").read()
    return sorted(map(repr, silver.select(sorted(silver.columns)).collect()))


def test_settings_changed_back_rebuild_the_table(spark):
    lake = lake_for(spark)
    rows = [(1, "a", ts("2024-01-01 00:00:00")), (1, "b", ts("2024-01-02 00:00:00")), (2, "c", ts("2024-01-02 00:00:00"))]
    lake.land_batch("t", spark.createDataFrame(rows, TS))
    for scd_type in (1, 2, 1):
        SilverFlow(lake, FlowSettings("t", ("k",), "ts", scd_type)).run(raw_stream(lake, "t"))
        assert _stored(lake) == _rebuilt(spark, lake, scd_type)
    lake.land_batch("t", spark.createDataFrame([(3, "d", ts("2024-01-03 00:00:00"))], TS))
    SilverFlow(lake, FlowSettings("t", ("k",), "ts", 1)).run(raw_stream(lake, "t"))
    assert _stored(lake) == _rebuilt(spark, lake, 1)
    assert lake.silver("t").read().count() == 3


def test_lost_checkpoint_rebuilds_the_table(spark):
    lake = lake_for(spark)
    settings = FlowSettings("t", ("k",), "ts", 2)
    for n in range(3):
        lake.land_batch("t", spark.createDataFrame([(1, f"v{n}", ts(f"2024-01-0{n + 1} 00:00:00"))], TS))
        flow = SilverFlow(lake, settings)
        flow.run(raw_stream(lake, "t"))
    fs.delete_tree(spark, flow.checkpoint)
    lake.land_batch("t", spark.createDataFrame([(2, "new", ts("2024-01-01 00:00:00"))], TS))
    SilverFlow(lake, settings).run(raw_stream(lake, "t"))
    assert _stored(lake) == _rebuilt(spark, lake, 2)
    assert lake.silver("t").read().count() == 4
