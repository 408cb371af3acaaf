"""Control changes at the same time, key ranges, rebuilds in steps and polls that meet late rows. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from changeflow.operators import scd
from changeflow.session import new_work_dir
from changeflow.sources import control as ctl
from changeflow.sources import ingest
from changeflow.sources import lake as lakes
from changeflow.sources.lake import ConflictError, Lake, TableName, folders_of
from changeflow.streaming.raw import raw_stream
from changeflow.streaming.silver import FlowSettings, SilverFlow

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
VERSIONS = "k bigint, v string, ts timestamp_ntz"


def lake_for(spark):
    return Lake(spark, new_work_dir(spark, f"test-{uuid.uuid4().hex[:6]}"))


def row_of(name, **settings):
    base = {"source_database": "db", "source_schema": "dbo", "destination_catalog": "lake", "destination_schema": "bronze",
            "driving_column": "ts", "primary_keys": ["k"], "scd_type": 1, "enabled": True}
    return {**base, "source_table": name, "destination_table": name.lower(), **settings}


def test_overlapping_control_commands_both_take_effect(spark):
    stored = lake_for(spark).control()
    ctl.create_if_absent(stored)
    ctl.create_if_absent(stored)
    ctl.change(stored, lambda now: ctl.register(now, ctl.new_rows(spark, [row_of("Orders")])), "register Orders")
    tries = []

    def register_late(now):
        tries.append(1)
        if len(tries) == 1:  # another command is faster
            ctl.change(stored, lambda other: ctl.disable(other, "Orders"), "disable Orders")
        return ctl.register(now, ctl.new_rows(spark, [row_of("Carts")]))

    enabled = {r.source_table: r.enabled for r in ctl.change(stored, register_late, "register Carts").collect()}
    assert enabled == {"Orders": False, "Carts": True} and len(tries) == 2
    with pytest.raises(ConflictError):
        stored.write(spark.range(1), after=1)
    keys = ctl.update(ctl.read(stored), F.col("source_table") == "Carts", {"primary_keys": "CartId, Line"}).where("enabled").first().primary_keys
    assert keys == ["CartId", "Line"]


def test_a_small_batch_rewrites_only_its_key_ranges(spark, monkeypatch):
    monkeypatch.setattr(lakes, "RANGE_ROWS", 200)
    lake, day = lake_for(spark), dt.datetime(2024, 1, 1)
    land = lambda keys, text, when: lake.land_batch("t", spark.createDataFrame([(k, f"{text}{k}", when) for k in keys], VERSIONS))
    flow = SilverFlow(lake, FlowSettings("t", ("k",), "ts", 1))
    land(range(2000), "a", day)
    flow.run(raw_stream(lake, "t"))
    before = folders_of(flow.table.latest())
    assert 5 <= len(before) <= 20
    land([3, 4, 5], "b", day + dt.timedelta(days=1))
    flow.run(raw_stream(lake, "t"))
    after = folders_of(flow.table.latest())
    assert len(after) == len(before) and len(set(after) - set(before)) == 1
    land(range(5000, 6000), "new", day)  # keys beyond the last range, which is cut again
    flow.run(raw_stream(lake, "t"))
    assert len(folders_of(flow.table.latest())) > len(before) and set(after[:-1]) <= set(folders_of(flow.table.latest()))
    fresh = scd.scd1(lake.read_bronze("t"), ["k"], "ts")
    assert sorted(map(tuple, flow.read().collect())) == sorted(map(tuple, fresh.collect()))
    assert max(r["rows"] for r in flow.table.ranges()) <= 600


def test_text_and_binary_keys_are_cut_too(spark, monkeypatch):
    monkeypatch.setattr(lakes, "RANGE_ROWS", 100)
    rows = spark.range(1000).select(F.concat(F.lit("o'Key "), "id").alias("name"), F.unhex(F.lpad(F.hex("id"), 4, "0")).alias("code"), "id")
    for column in ("name", "code"):
        table = lake_for(spark).silver("x")
        table.write_ranges(rows, column, 1000, {})
        assert len(table.ranges()) > 3 and table.read().count() == 1000
        few = rows.where("id in (7, 8)")
        touched = table.touched(few, column)
        assert table.read_ranges(touched).where("id in (7, 8)").count() == 2 and len(touched) <= 2


def test_a_stopped_rebuild_goes_on_and_stays_hidden(spark):
    lake, settings = lake_for(spark), FlowSettings("t", ("k",), "ts", 1)
    for n in range(6):
        lake.land_batch("t", spark.createDataFrame([(1, f"v{n}", dt.datetime(2024, 1, n + 1))], VERSIONS).coalesce(1))
    SilverFlow(lake, settings).run(raw_stream(lake, "t"))
    assert lake.silver("t").read().count() == 1
    changed, epochs = FlowSettings("t", ("k",), "ts", 2), []

    def run(last):
        flow = SilverFlow(lake, changed)

        def fold(batch, epoch_id):
            if epoch_id == last:
                raise RuntimeError("made-up stop")
            epochs.append(epoch_id)
            flow.process_batch(batch, epoch_id)

        flow.run(raw_stream(lake, "t", step_bytes=1), on_batch=fold)

    with pytest.raises(Exception):
        run(3)
    assert lake.silver("t").read().count() == 1  # readers still see the old table
    run(None)
    assert lake.silver("t").read().count() == 6 and epochs == sorted(set(epochs)) and len(epochs) == 6


@pytest.mark.parametrize("scd_type", [1, 2])
def test_steps_of_a_rebuild_keep_only_their_own_rows(spark, scd_type):
    lake, day = lake_for(spark), lambda n: dt.datetime(2024, 1, n)
    for rows in ([(1, "a", day(5)), (2, "b", day(1))], [(1, "late", day(2)), (1, "a", day(5))], [(2, "c", day(1)), (3, None, day(3)), (None, "x", day(4))], [(1, "d", day(9))]):
        lake.land_batch("t", spark.createDataFrame(rows, VERSIONS).coalesce(1))
    flow, kept = SilverFlow(lake, FlowSettings("t", ("k",), "ts", scd_type)), []

    def fold(batch, epoch_id):
        flow.process_batch(batch, epoch_id)
        kept.append([r["rows"] for r in flow.hidden.ranges()])

    flow.run(raw_stream(lake, "t", step_bytes=1), on_batch=fold)
    own = [2, 1, 2, 1] if scd_type == 1 else [2, 2, 2, 1]
    assert kept == [own[:n] for n in range(1, 5)]
    fresh = scd.fold(lake.read_bronze("t"), ["k"], "ts", scd_type)
    assert sorted(map(tuple, flow.read().select(*fresh.columns).collect())) == sorted(map(tuple, fresh.collect()))
    assert flow.excluded()["null_key_rows"] == 1 and len(flow.table.ranges()) == 1


def test_late_commits_land_once(spark):
    lake, day = lake_for(spark), lambda n: dt.datetime(2024, 1, n)
    poll = lambda rows: ingest.poll(lake, "t", spark.createDataFrame(rows, VERSIONS), "ts", reread=dt.timedelta(days=5)).rows_landed
    rows = [(1, "a", day(1)), (2, None, day(10)), (3, "c", None)]
    assert poll(rows) == 3
    rows += [(4, "late", day(6)), (5, "too late", day(4)), (2, "b", day(10))]
    assert poll(rows) == 2 and poll(rows) == 0
    assert sorted(r.k for r in lake.read_bronze("t").where("_batch_id = 1").collect()) == [2, 4]
    for kind, value, span in (("date", dt.date(2024, 1, 9), dt.timedelta(days=2)), ("bigint", 9, 2)):
        source = spark.createDataFrame([(1, value)], f"k int, d {kind}")
        ingest.poll(lake, kind, source, "d")
        older = source.union(spark.createDataFrame([(2, value - (dt.timedelta(days=1) if kind == "date" else 1))], source.schema))
        assert ingest.poll(lake, kind, older, "d", reread=span).rows_landed == 1


def test_bronze_tables_are_known_by_three_names(spark):
    lake = lake_for(spark)
    old, new = TableName("main", "ops.v1", "orders"), TableName("main", " sales", "orders")
    lake.land_batch(old, spark.range(3))
    assert lake.read_bronze("orders").count() == 3
    lake.land_batch(new, spark.range(5))
    assert (lake.read_bronze(old).count(), lake.read_bronze(new).count()) == (3, 5)
    assert set(lake.bronze_tables()) == {old, new}
    with pytest.raises(LookupError):
        lake.read_bronze("orders")


def test_busiest_key_is_spread_over_pieces_of_similar_size(spark):
    rows = spark.range(24_000).select(F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id")).alias("k"), F.col("id").alias("seq"))
    assert scd.hot_threshold(rows, scd.FAIR_SHARE) == 3000  # of eight tasks
    hot = rows.where("k = 1").join(scd.cut_points(rows.where("k = 1"), ["k"], "seq", 3000), "k")
    sizes = [r["count"] for r in hot.groupBy(scd.piece_of(F.col("seq"))).count().collect()]
    assert len(sizes) >= 2 and max(sizes) <= 4500
    assert scd.scd2(rows, ["k"], "seq").where("k = 1 and __END_AT is null").count() == 1


def test_change_feed_turns_the_old_table_into_the_new_one(spark):
    row = lambda k, v, n, m: (k, v, n, m)
    schema = "k int, v string, seq int, m map<string,int>"
    old = scd.scd1(spark.createDataFrame([row(1, "a", 1, {"x": 1}), row(2, "b", 5, None), row(3, None, 1, None)], schema), "k", "seq")
    changes = spark.createDataFrame([row(1, "a", 1, {"x": 1}), row(2, "older", 4, None), row(3, "c", 2, {}), row(4, "d", 1, None), row(None, "e", 1, None)], schema)
    feed = scd.change_feed(old, changes, "k", "seq")
    assert sorted((r.k, r.v, r.change, r.before and r.before.seq) for r in feed.collect()) == [(3, "c", "update", 1), (4, "d", "insert", None)]
    applied = old.join(feed.select("k"), "k", "left_anti").union(feed.select(old.columns))
    rebuilt = scd.apply_changes(old, changes, "k", "seq", 1)
    assert sorted(map(repr, applied.collect())) == sorted(map(repr, rebuilt.collect()))
