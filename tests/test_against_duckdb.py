"""Every job with a SQL statement of its result, compared row for row with DuckDB.

Runs over the sf0.01 tables and over the small tables with NULLs, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from refinery.plans import customers, expiry, history, layers, profiles, recall, releases, sales, steps, stored_sales, web
from refinery.plans import reference_sql as sql
from tests.helpers import assert_same_rows

JOBS = {
    "daily_sales_flagship": (layers.daily_sales_flagship, sql.DAILY_SALES_PER_COUNTRY_SQL),
    "gold_daily_sales_build": (layers.gold_daily_sales_build, sql.DAILY_SALES_PER_COUNTRY_SQL),
    "medallion_refresh": (layers.medallion_refresh, sql.DAILY_SALES_PER_COUNTRY_SQL),
    "silver_orders_refine": (layers.silver_orders_refine, sql.SILVER_ORDERS_SQL),
    "bronze_orders_load": (layers.bronze_orders_load, sql.RAW_ORDERS_WITH_LINEAGE_SQL),
    "layer_reconciliation": (layers.layer_reconciliation, sql.LAYER_RECONCILIATION_SQL),
    "write_audit_rows": (layers.write_audit_rows, sql.LAYER_WRITE_AUDIT_SQL),
    "silver_partitioned_store": (layers.silver_partitioned_store, sql.SILVER_WITH_ORDER_DATE_SQL),
    "web_declared_refresh": (web.web_declared_refresh, sql.WEB_PUBLISHED_DATASETS_SQL),
    "publish_described_dataset": (web.publish_described_dataset, sql.PUBLISHED_CLEAN_WEB_ORDERS_SQL),
    "refresh_rerun_stability": (layers.refresh_rerun_stability, sql.RERUN_DIFFERENCES_SQL),
    "silver_quality_gate": (layers.silver_quality_gate, sql.SILVER_CHECKS_SQL),
    "count_rule_violations": (stored_sales.count_rule_violations, sql.DAILY_SALES_RULE_VIOLATIONS_SQL),
    "check_table_not_empty": (stored_sales.check_table_not_empty, sql.DAILY_SALES_NOT_EMPTY_SQL),
    "check_no_bad_revenue": (stored_sales.check_no_bad_revenue, sql.DAILY_SALES_NO_BAD_REVENUE_SQL),
    "check_control_totals": (stored_sales.check_control_totals, sql.DAILY_SALES_CONTROL_TOTALS_SQL),
    "gold_quality_gate": (stored_sales.gold_quality_gate, sql.DAILY_SALES_GATE_SQL),
    "whole_table_metrics": (stored_sales.whole_table_metrics, sql.DAILY_SALES_METRICS_SQL),
    "sort_by_revenue": (stored_sales.sort_by_revenue, sql.DAILY_SALES_IN_REPORT_ORDER_SQL),
    "top_n_by_revenue": (stored_sales.top_n_by_revenue, sql.DAILY_SALES_TOP_10_BY_ORDERS_SQL),
    "gold_sales_report": (stored_sales.gold_sales_report, sql.DAILY_SALES_TOP_100_BY_REVENUE_SQL),
    "stamp_calculation_time": (stored_sales.stamp_calculation_time, sql.DAILY_SALES_RESTAMPED_SQL),
    "scan_named_table": (stored_sales.scan_named_table, sql.DAILY_SALES_STORED_SQL),
    "overwrite_named_table": (stored_sales.overwrite_named_table, sql.WEB_ORDERS_STORED_SQL),
    "web_orders_clean": (web.web_orders_clean, sql.WEB_ORDERS_CLEAN_SQL),
    "web_country_summary": (web.web_country_summary, sql.WEB_COUNTRY_SUMMARY_SQL),
    "expectation_drop_counts": (web.expectation_drop_counts, sql.WEB_EXPECTATION_FAILURES_SQL),
    "ingest_typed_orders": (steps.ingest_typed_orders, sql.RAW_ORDERS_TYPED_SQL),
    "stamp_ingestion_lineage": (steps.stamp_ingestion_lineage, sql.RAW_ORDERS_WITH_LINEAGE_SQL),
    "parse_order_times": (steps.parse_order_times, sql.PARSED_ORDER_TIMES_SQL),
    "normalize_code_columns": (steps.normalize_code_columns, sql.NORMALIZED_CODES_SQL),
    "derive_order_date": (steps.derive_order_date, sql.UTC_ORDER_DATES_SQL),
    "project_silver_columns": (steps.project_silver_columns, sql.SILVER_COLUMNS_PROJECTED_SQL),
    "require_not_null_fields": (steps.require_not_null_fields, sql.ORDERS_WITH_TIME_AND_CUSTOMER_SQL),
    "require_positive_amount": (steps.require_positive_amount, sql.ORDERS_WITH_POSITIVE_AMOUNT_SQL),
    "require_allowed_status": (steps.require_allowed_status, sql.ORDERS_WITH_ALLOWED_STATUS_SQL),
    "expect_or_drop_rules": (steps.expect_or_drop_rules, sql.ORDERS_MEETING_ALL_RULES_SQL),
    "dedup_latest_by_key": (steps.dedup_latest_by_key, sql.LATEST_ROW_PER_ORDER_ID_SQL),
    "distinct_orders_per_group": (steps.distinct_orders_per_group, sql.DISTINCT_ORDERS_PER_COUNTRY_STATUS_SQL),
    "revenue_total_per_group": (steps.revenue_total_per_group, sql.REVENUE_PER_COUNTRY_SQL),
    "average_order_value_per_group": (steps.average_order_value_per_group, sql.AVERAGE_ORDER_VALUE_PER_COUNTRY_SQL),
    "country_code_variants": (steps.country_code_variants, sql.COUNTRY_CODE_VARIANTS_SQL),
    "bronze_defect_profile": (profiles.bronze_defect_profile, sql.BRONZE_DEFECT_PROFILE_SQL),
    "silver_rejects_quarantine": (profiles.silver_rejects_quarantine, sql.REJECTED_ORDERS_SQL),
    "duplicate_delivery_report": (profiles.duplicate_delivery_report, sql.DUPLICATE_DELIVERIES_SQL),
    "landing_file_audit": (profiles.landing_file_audit, sql.LANDING_FILE_AUDIT_SQL),
    "late_arrival_profile": (profiles.late_arrival_profile, sql.LATE_ARRIVAL_PROFILE_SQL),
    "status_mix_by_day": (profiles.status_mix_by_day, sql.STATUS_MIX_PER_DAY_SQL),
    "monthly_sales_by_country": (profiles.monthly_sales_by_country, sql.MONTHLY_SALES_PER_COUNTRY_SQL),
    "country_revenue_by_status": (profiles.country_revenue_by_status, sql.COUNTRY_STATUS_REVENUE_SQL),
    "customer_revenue_ranking": (profiles.customer_revenue_ranking, sql.CUSTOMER_REVENUE_TOP_100_SQL),
    "stored_gold_drift": (stored_sales.stored_gold_drift, sql.GOLD_DRIFT_SQL),
    "recall_faulty_delivery": (recall.recall_faulty_delivery, sql.GOLD_AFTER_RECALL_SQL),
    "restore_earlier_release": (releases.restore_earlier_release, sql.GOLD_OF_2023_SQL),
    "expire_customer_ids": (expiry.expire_customer_ids, sql.SILVER_WITHOUT_INACTIVE_IDS_SQL),
    "order_state_history": (history.order_state_history, sql.ORDER_STATES_SQL),
    "month_close_restatement": (history.month_close_restatement, sql.RESTATED_MONTHS_SQL),
    "silver_change_feed": (history.silver_change_feed, sql.SILVER_CHANGES_SQL),
    "customer_retention_cohorts": (customers.customer_retention_cohorts, sql.RETENTION_COHORTS_SQL),
    "active_customers_28_days": (customers.active_customers_28_days, sql.ACTIVE_CUSTOMERS_SQL),
    "all_channel_daily_sales": (sales.all_channel_daily_sales, sql.CHANNEL_SALES_SQL),
    "later_cancelled_sales": (sales.later_cancelled_sales, sql.CANCELLED_SALES_SQL),
    "web_conflicting_orders": (web.web_conflicting_orders, sql.WEB_CONFLICTING_ORDERS_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_duckdb(spark, data_root, name, tables):
    job, statement = JOBS[name]
    tables_dir = f"{data_root}/{tables}"
    assert_same_rows(job(spark, tables_dir), statement, tables_dir)
