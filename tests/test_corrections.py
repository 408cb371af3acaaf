"""Withdrawn polls and rows deleted at the source. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from changeflow.operators import scd
from changeflow.plans import refresh
from changeflow.session import new_work_dir
from changeflow.sources import ingest
from changeflow.sources import lake as lakes
from changeflow.sources.lake import Lake
from changeflow.streaming.raw import raw_stream
from changeflow.streaming.silver import FlowSettings, SilverFlow

ROWS = "k bigint, v string, d date"


def lake_for(spark):
    return Lake(spark, new_work_dir(spark, f"test-{uuid.uuid4().hex[:6]}"))


def day(n):
    return dt.date(2024, 1, n)


def in_order(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("scd_type", [1, 2])
def test_withdrawn_polls_leave_no_trace(spark, scd_type, monkeypatch):
    monkeypatch.setattr(lakes, "RANGE_ROWS", 3)
    lake = lake_for(spark)
    good = [(k, "good", day(2)) for k in range(8)] + [(None, "no key", day(2))]
    lake.land_batch("t", spark.createDataFrame(good, ROWS))
    faulty = lake.land_batch("t", spark.createDataFrame([(1, "faulty", day(5)), (2, "faulty", day(1)), (99, "faulty", day(5)), (None, "faulty", None)], ROWS))
    flow = SilverFlow(lake, FlowSettings("t", ("k",), "d", scd_type))
    flow.run(raw_stream(lake, "t"))
    assert flow.excluded()["excluded_rows"] == 2

    refresh.withdraw_polls(flow, [faulty])
    expected = scd.fold(spark.createDataFrame(good, ROWS), ["k"], "d", scd_type)
    assert in_order(flow.read().select(*expected.columns)) == in_order(expected)
    assert flow.excluded()["excluded_rows"] == 1
    assert lake.read_withdrawn("t", [faulty]).count() == 4, "the rows stay stored"
    versions = len(flow.table.commits())
    refresh.withdraw_polls(flow, [faulty])
    assert len(flow.table.commits()) == versions, "a repeated call changes nothing"

    # Polling goes on from the remaining rows, under a new batch number.
    again = ingest.poll(lake, "t", spark.createDataFrame([(1, "right", day(3)), (2, "old", day(2))], ROWS), "d")
    assert (again.batch_id, again.rows_landed) == (faulty + 1, 1)
    flow.run(raw_stream(lake, "t"))
    assert flow.read().where("k = 1 and v = 'right'").count() == 1
    rebuilt = SilverFlow(lake, FlowSettings("t", ("k",), "d", 3 - scd_type))
    rebuilt.run(raw_stream(lake, "t"))
    assert rebuilt.read().where("v = 'faulty'").count() == 0


def test_all_polls_withdrawn_and_unknown_ones_refused(spark):
    lake = lake_for(spark)
    only = lake.land_batch("t", spark.createDataFrame([(1, "a", day(1))], ROWS))
    flow = SilverFlow(lake, FlowSettings("t", ("k",), "d", 2))
    with pytest.raises(LookupError):
        refresh.withdraw_polls(flow, [only + 1])
    refresh.withdraw_polls(flow, [only])
    assert flow.read().count() == 0 and not lake.has_bronze("t")


def test_deleted_keys_leave_current_rows_and_may_come_back(spark):
    lake = lake_for(spark)
    lake.land_batch("t", spark.createDataFrame([(1, "a", day(1)), (1, "b", day(3)), (2, "c", day(2)), (3, "d", day(9))], ROWS))
    flow = SilverFlow(lake, FlowSettings("t", ("k",), "d", 2))
    flow.run(raw_stream(lake, "t"))
    source = spark.createDataFrame([(2, "c", None), (None, "x", day(4))], ROWS)
    assert flow.end_deleted(source, F.lit(day(6))) == 2
    ends = {r.v: r["__END_AT"] for r in flow.read().collect()}
    assert ends == {"a": day(3), "b": day(6), "c": None, "d": day(9)}
    versions = len(flow.table.commits())
    assert flow.end_deleted(source, F.lit(day(8))) == 0
    assert len(flow.table.commits()) == versions

    lake.land_batch("t", spark.createDataFrame([(1, "back", day(10))], ROWS))
    flow.run(raw_stream(lake, "t"))
    assert sorted(r.v for r in scd.current_rows(flow.read()).collect()) == ["back", "c"]
