"""Control, polling, audit and point-in-time jobs agree with their reference SQL."""

from __future__ import annotations

import pytest

from changeflow.jobs import audit, control, gold, history, ingest, refresh, silver, streams
from changeflow.jobs.sql import text
from tests.compare import assert_same_rows

CASES = [
    (control.control_validate, "control_violations"),
    (control.control_enabled_tables, "enabled_tables"),
    (control.control_enabled_destinations, "enabled_destinations"),
    (control.ingestion_manifest, "ingestion_list"),
    (control.silver_flow_specs, "flow_specs"),
    (control.control_disable_table, "control_after_disable"),
    (control.control_update_settings, "control_after_update"),
    (control.reconcile_ingestion_list, "ingestion_list"),
    (control.reconcile_preview, "reconcile_actions"),
    (ingest.high_watermarks, "watermarks"),
    (ingest.extract_changed_products, "changed_products"),
    (ingest.missed_order_changes, "missed_orders"),
    (ingest.ingest_enabled_tables, "landed_counts"),
    (ingest.ingest_orders_incremental, "changed_orders"),
    (ingest.first_full_load, "full_customer_load"),
    (ingest.ingest_product_prices_incremental, "changed_prices"),
    (ingest.bronze_watermark_history, "watermark_history"),
    (audit.bronze_batch_profile, "batch_profile"),
    (audit.duplicate_row_report, "duplicate_profile"),
    (audit.late_row_report, "late_orders"),
    (audit.null_key_quarantine, "excluded_rows"),
    (audit.scd2_integrity_check, "history_checks"),
    (audit.type1_type2_consistency, "fold_consistency"),
    (audit.source_silver_diff_orders, "source_diff"),
    (audit.deleted_customers, "deleted_customers"),
    (audit.batchwise_replay_customers, "replay_sizes"),
    (history.orders_with_customer_at_order_time, "customer_at_order_date"),
    (history.customers_as_of, "customers_at_year_end"),
    (history.prices_as_of, "prices_at_year_start"),
    (history.customer_name_change_log, "name_changes"),
    (gold.gold_daily_volume_default_date, "daily_order_volume_today"),
    (silver.silver_orders_change_feed, "order_changes"),
    (silver.hot_key_history, "collective_order_history"),
    (gold.daily_volume_restated, "restated_days"),
    (gold.gold_price_list, "price_list"),
    (refresh.gold_materialize, "gold_tables"),
    (refresh.silver_from_control, "silver_tables"),
    (refresh.transform_refresh, "written_tables"),
    (refresh.daily_refresh, "refreshed_summary"),
    (refresh.refresh_with_source_deletes, "summary_without_deleted"),
    (streams.silver_orders_stream, "current_orders"),
    (streams.silver_customers_stream, "customer_history"),
    (streams.silver_product_prices_stream, "price_history"),
]


ODD_CASES = [
    case
    for case in CASES
    if case[0].__module__.rsplit(".", 1)[-1] in {"control", "audit", "history"}
    or case[0].__name__ in {
        "extract_changed_products", "missed_order_changes", "high_watermarks",
        "silver_orders_change_feed", "hot_key_history", "daily_volume_restated", "gold_price_list",
        "refresh_with_source_deletes",
    }
]


@pytest.mark.parametrize("job,sql_name", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_matches_reference_sql_on_odd_tables(spark, data_dir, job, sql_name):
    folder = f"{data_dir}/odd"
    assert_same_rows(job(spark, folder), folder, text(sql_name))
