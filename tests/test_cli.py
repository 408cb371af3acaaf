"""The command line runs a reconcile preview, an apply and a refresh."""

from __future__ import annotations

from changeflow.__main__ import main
from changeflow.session import new_work_dir
from changeflow.sources.lake import Lake


def test_reconcile_and_refresh(spark, sf0001, capsys):
    lake_root = new_work_dir(spark, "cli")
    assert main(["reconcile", "--store", sf0001, "--lake", lake_root]) == 0
    assert "add" in capsys.readouterr().out
    assert main(["reconcile", "--store", sf0001, "--lake", lake_root, "--apply"]) == 0
    assert main(["refresh", "--store", sf0001, "--lake", lake_root, "--as-of", "2026-06-30"]) == 0
    out = capsys.readouterr().out
    assert "gold_customer_order_summary" in out
    # A table disabled by command is skipped by the next refresh.
    assert main(["disable", "--lake", lake_root, "--table", "Products"]) == 0
    capsys.readouterr()
    assert main(["refresh", "--store", sf0001, "--lake", lake_root, "--as-of", "2026-06-30"]) == 0
    out = capsys.readouterr().out
    assert "silver_orders" in out and "silver_products'" not in out
    assert main(["update", "--lake", lake_root, "--table", "Products", "--set", "enabled=true", "--set", "scd_type=2"]) == 0
    lake = Lake(spark, lake_root)
    row = lake.control().read().where("source_table = 'Products' and enabled").first()
    assert row.scd_type == 2 and row.updated_by and row.updated_at
    assert lake.gold("gold_customer_order_summary").read().count() > 0
    assert lake.ingestion_objects().read().count() == 3
    assert main(["withdraw", "--lake", lake_root, "--table", "Orders", "--batches", "0"]) == 0
    assert lake.silver("orders").read().count() == 0 and lake.withdrawn_batches("orders") == [0]
