"""Control table operations and their refusals."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from changeflow.jobs.tables import control_table
from changeflow.sources import control as ctl

# A made-up table to register.
ROW = {
    "source_database": "StoreOps", "source_schema": "dbo", "source_table": "Carts",
    "destination_catalog": "lake", "destination_schema": "ops_bronze", "destination_table": "carts",
    "driving_column": "ModifiedDate", "primary_keys": ["CartId"], "scd_type": 1, "enabled": True,
}


@pytest.fixture(scope="module")
def control(spark, sf0001):
    return control_table(spark, sf0001).persist()


def test_register_appends_once(spark, control):
    added = ctl.register(control, ctl.new_rows(spark, [ROW], "tester", "2026-07-01T06:00:00Z"))
    assert added.count() == control.count() + 1
    assert added.where(F.col("source_table") == "Carts").first().updated_by == "tester"


@pytest.mark.parametrize(
    "change",
    [{"scd_type": 3}, {"primary_keys": []}, {"driving_column": None}, {"destination_table": "orders"}],
    ids=["bad_type", "empty_keys", "null_required", "duplicate_destination"],
)
def test_register_refuses_bad_rows(spark, control, change):
    with pytest.raises(ctl.ControlError):
        ctl.register(control, ctl.new_rows(spark, [{**ROW, **change}], "tester", "2026-07-01T06:00:00Z"))


def test_disable_restamps_and_keeps_rows(control):
    out = ctl.disable(control, "Orders", "ops-admin", "2026-07-01T06:00:00Z")
    assert out.count() == control.count()
    orders = out.where(F.col("source_table") == "Orders").collect()
    assert orders and all(not r.enabled and r.updated_by == "ops-admin" for r in orders)
    assert ctl.enabled_destinations(out).where(F.col("destination_table") == "orders").count() == 0


def test_update_refuses_bad_type(control):
    with pytest.raises(ctl.ControlError):
        ctl.update(control, F.col("destination_table") == "products", {"scd_type": 5}, "x", None)


def test_empty_list_refused(spark, control):
    nothing = control.withColumn("enabled", F.lit(False))
    with pytest.raises(ctl.ControlError):
        ctl.require_enabled(nothing)


def test_enabled_tables_sorted(control):
    rows = [(r.source_schema, r.source_table) for r in ctl.enabled_tables(control).collect()]
    assert rows == sorted(rows)


def test_register_into_absent_table(spark):
    from changeflow.session import new_work_dir
    from changeflow.sources.lake import Lake

    stored = Lake(spark, new_work_dir(spark, "control")).control()
    assert not stored.exists()
    ctl.create_if_absent(stored)
    assert ctl.read(stored).count() == 0
    assert [f.name for f in ctl.read(stored).schema.fields] == [f.name for f in ctl.CONTROL_SCHEMA.fields]
    added = ctl.register(ctl.read(stored), ctl.new_rows(spark, [ROW], "tester", "2026-07-01T06:00:00Z"))
    ctl.save(stored, added, "register")
    assert ctl.read(stored).count() == 1


def test_existing_bad_row_does_not_block_a_valid_twin(spark, control):
    # A made-up disabled draft with a bad type, sharing the new row's identity.
    draft = ctl.new_rows(spark, [{**ROW, "scd_type": 3, "enabled": False}], "tester", "2026-07-01T06:00:00Z")
    with_draft = control.unionByName(draft)
    added = ctl.register(with_draft, ctl.new_rows(spark, [ROW], "tester", "2026-07-01T06:00:00Z"))
    assert added.count() == with_draft.count() + 1
