"""Fact, KPI and serving-row queries against their DuckDB restatements, on the
regular tables and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from tests.oracle import assert_same_rows
from topwatch.operators import diagnostics_sql, kpis_sql, offsets_sql, records_sql, store_sql, trends_sql, wordcount_sql
from topwatch.plans import batch, runs
from topwatch.streaming import jobs_sql

CASES = [
    ("recharge_facts", records_sql.RECHARGE_FACTS_SQL),
    ("recharge_rejects", records_sql.RECHARGE_REJECTS_SQL),
    ("json_decode", records_sql.JSON_DECODE_SQL),
    ("service_filter", records_sql.SERVICE_FILTER_SQL),
    ("fee_cast", records_sql.FEE_CAST_SQL),
    ("time_buckets", records_sql.TIME_BUCKETS_SQL),
    ("latency_ms", records_sql.LATENCY_MS_SQL),
    ("success_measures", records_sql.SUCCESS_MEASURES_SQL),
    ("province_dimension", kpis_sql.PROVINCE_DIMENSION_SQL),
    ("province_lookup", kpis_sql.PROVINCE_LOOKUP_SQL),
    ("kpi_daily", kpis_sql.KPI_DAILY_SQL),
    ("kpi_hourly", kpis_sql.KPI_HOURLY_SQL),
    ("kpi_province", kpis_sql.KPI_PROVINCE_SQL),
    ("kpi_minute", kpis_sql.KPI_MINUTE_SQL),
    ("daily_success_count", kpis_sql.DAILY_SUCCESS_COUNT_SQL),
    ("daily_success_money", kpis_sql.DAILY_SUCCESS_MONEY_SQL),
    ("daily_success_latency", kpis_sql.DAILY_SUCCESS_LATENCY_SQL),
    ("order_count", kpis_sql.ORDER_COUNT_SQL),
    ("kv_daily", kpis_sql.KV_DAILY_SQL),
    ("kv_hourly", kpis_sql.KV_HOURLY_SQL),
    ("kv_province", kpis_sql.KV_PROVINCE_SQL),
    ("kv_minute", kpis_sql.KV_MINUTE_SQL),
    ("kv_day_counter", kpis_sql.KV_DAY_COUNTER_SQL),
    ("kv_serving_rows", kpis_sql.KV_SERVING_ROWS_SQL),
    ("kpi_families", kpis_sql.KPI_FAMILIES_SQL),
    ("batch_offset_ranges", offsets_sql.BATCH_OFFSET_RANGES_SQL),
    ("offset_ledger_scan", offsets_sql.OFFSET_LEDGER_SCAN_SQL),
    ("resume_from_offsets", offsets_sql.RESUME_FROM_OFFSETS_SQL),
    ("offset_ledger_upsert", offsets_sql.OFFSET_LEDGER_UPSERT_SQL),
    ("wordcount_scan", wordcount_sql.WORDCOUNT_SCAN_SQL),
    ("wordcount_append", wordcount_sql.WORDCOUNT_APPEND_SQL),
    ("wordcount_delete", wordcount_sql.WORDCOUNT_DELETE_SQL),
    ("wordcount_maintenance_job", wordcount_sql.WORDCOUNT_MAINTENANCE_SQL),
    ("realtime_kpi_monitor", store_sql.REALTIME_KPI_MONITOR_SQL),
    ("running_totals", store_sql.RUNNING_TOTALS_SQL),
    ("serving_upsert", store_sql.SERVING_UPSERT_SQL),
    ("idle_expiry", store_sql.IDLE_EXPIRY_SQL),
    ("incremental_kpi_run", store_sql.INCREMENTAL_KPI_RUN_SQL),
    ("daily_success_counter_job", store_sql.DAILY_SUCCESS_COUNTER_JOB_SQL),
    ("log_ingest", jobs_sql.LOG_INGEST_SQL),
    ("facts_stream_write", jobs_sql.FACTS_STREAM_WRITE_SQL),
    ("stream_kpis", jobs_sql.STREAM_KPIS_SQL),
    ("late_rows", jobs_sql.LATE_ROWS_SQL),
    ("consumer_lag", diagnostics_sql.CONSUMER_LAG_SQL),
    ("resent_orders", diagnostics_sql.RESENT_ORDERS_SQL),
    ("failure_codes", diagnostics_sql.FAILURE_CODES_SQL),
    ("failure_streaks", diagnostics_sql.FAILURE_STREAKS_SQL),
    ("kpi_store_audit", diagnostics_sql.KPI_STORE_AUDIT_SQL),
    ("kpi_store_publish", diagnostics_sql.KPI_STORE_PUBLISH_SQL),
    ("offset_gaps", offsets_sql.OFFSET_GAPS_SQL),
    ("log_field_profile", trends_sql.LOG_FIELD_PROFILE_SQL),
    ("volume_anomalies", trends_sql.VOLUME_ANOMALIES_SQL),
    ("kpi_daily_versions", trends_sql.KPI_DAILY_VERSIONS_SQL),
    ("outage_alerts", trends_sql.OUTAGE_ALERTS_SQL),
]


def run(spark, name, tables_dir):
    job = getattr(batch, name, None) or getattr(runs, name)
    return job(spark, tables_dir)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd_dir, name, sql):
    assert_same_rows(run(spark, name, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_small_tables(spark, sf_small, name, sql):
    assert_same_rows(run(spark, name, sf_small), sf_small, sql)
