"""Each job against its reference SQL, run by DuckDB over the same tables."""

import pytest

from strata.plans import feed_jobs, feed_reports, layer_jobs, quality_jobs, raw_reports, reports, runs
from tests.conftest import duck, rows_equal

CASES = [
    (reports.revenue_by_day, reports.REVENUE_BY_DAY_SQL),
    (reports.revenue_by_vendor, reports.REVENUE_BY_VENDOR_SQL),
    (reports.hourly_trips, reports.HOURLY_TRIPS_SQL),
    (reports.sorted_marts, reports.SORTED_MARTS_SQL),
    (reports.daily_vendor_revenue, reports.DAILY_VENDOR_REVENUE_SQL),
    (reports.hourly_trips_by_date, reports.HOURLY_TRIPS_BY_DATE_SQL),
    (reports.revenue_calendar, reports.REVENUE_CALENDAR_SQL),
    (reports.month_to_date_revenue, reports.MONTH_TO_DATE_REVENUE_SQL),
    (reports.payment_mix_by_day, reports.PAYMENT_MIX_BY_DAY_SQL),
    (reports.tip_rate_by_hour, reports.TIP_RATE_BY_HOUR_SQL),
    (reports.trip_duration_by_hour, reports.TRIP_DURATION_BY_HOUR_SQL),
    (reports.silver_rejects_by_rule, reports.SILVER_REJECTS_BY_RULE_SQL),
    (reports.mart_drift_vs_stored, reports.MART_DRIFT_VS_STORED_SQL),
    (raw_reports.dedup_trip_key, raw_reports.DEDUP_TRIP_KEY_SQL),
    (raw_reports.derive_year_month_job, raw_reports.DERIVE_YEAR_MONTH_SQL),
    (raw_reports.scalar_date_parts, raw_reports.SCALAR_DATE_PARTS_SQL),
    (raw_reports.duplicate_key_count, raw_reports.DUPLICATE_KEY_COUNT_SQL),
    (raw_reports.duplicate_key_report, raw_reports.DUPLICATE_KEY_REPORT_SQL),
    (raw_reports.net_revenue_by_day, raw_reports.NET_REVENUE_BY_DAY_SQL),
    (raw_reports.extreme_value_trips, raw_reports.EXTREME_VALUE_TRIPS_SQL),
    (raw_reports.revenue_by_pickup_zone, raw_reports.REVENUE_BY_PICKUP_ZONE_SQL),
    (raw_reports.top_pickup_zones, raw_reports.TOP_PICKUP_ZONES_SQL),
    (raw_reports.zone_pair_trip_counts, raw_reports.ZONE_PAIR_TRIP_COUNTS_SQL),
    (raw_reports.layer_row_counts, raw_reports.LAYER_ROW_COUNTS_SQL),
    (raw_reports.raw_read_declared_schema, raw_reports.RAW_READ_DECLARED_SCHEMA_SQL),
    (quality_jobs.bronze_report, quality_jobs.BRONZE_REPORT_SQL),
    (quality_jobs.silver_report, quality_jobs.SILVER_REPORT_SQL),
    (quality_jobs.gold_report, quality_jobs.GOLD_REPORT_SQL),
    (layer_jobs.bronze_ingest, layer_jobs.BRONZE_INGEST_SQL),
    (layer_jobs.bronze_merge, layer_jobs.BRONZE_MERGE_SQL),
    (layer_jobs.bronze_merge_null_safe, layer_jobs.BRONZE_MERGE_NULL_SAFE_SQL),
    (layer_jobs.silver_clean, layer_jobs.SILVER_CLEAN_SQL),
    (layer_jobs.silver_quarantine, layer_jobs.SILVER_QUARANTINE_SQL),
    (layer_jobs.gold_marts, layer_jobs.GOLD_MARTS_SQL),
    (layer_jobs.gold_publish_serving, layer_jobs.GOLD_PUBLISH_SERVING_SQL),
    (layer_jobs.gold_upsert_revenue_by_day, layer_jobs.GOLD_UPSERT_REVENUE_BY_DAY_SQL),
    (layer_jobs.silver_merge, layer_jobs.SILVER_MERGE_SQL),
    (layer_jobs.upsert_or_create_job, layer_jobs.UPSERT_OR_CREATE_SQL),
    (layer_jobs.write_partitioned_layer, layer_jobs.WRITE_PARTITIONED_LAYER_SQL),
    (layer_jobs.overwrite_table, layer_jobs.OVERWRITE_TABLE_SQL),
    (layer_jobs.scan_layer_table, layer_jobs.SCAN_LAYER_TABLE_SQL),
    (layer_jobs.incremental_revenue_by_day, layer_jobs.INCREMENTAL_REVENUE_BY_DAY_SQL),
    (runs.layered_batch_run, runs.LAYERED_BATCH_RUN_SQL),
    (runs.full_rebuild, runs.FULL_REBUILD_SQL),
    (feed_jobs.trip_version_history, feed_jobs.TRIP_VERSION_HISTORY_SQL),
    (feed_jobs.revenue_restatement, feed_jobs.REVENUE_RESTATEMENT_SQL),
    (feed_jobs.delivery_withdrawal, feed_jobs.DELIVERY_WITHDRAWAL_SQL),
    (feed_reports.revenue_as_known_on, feed_reports.REVENUE_AS_KNOWN_ON_SQL),
    (feed_reports.feed_outages, feed_reports.FEED_OUTAGES_SQL),
    (raw_reports.trips_under_way, raw_reports.TRIPS_UNDER_WAY_SQL),
    (reports.revenue_cube, reports.REVENUE_CUBE_SQL),
    (reports.layer_difference, reports.LAYER_DIFFERENCE_SQL),
    (reports.mart_reconciliation, reports.MART_RECONCILIATION_SQL),
    (raw_reports.batch_partition_footprint, raw_reports.BATCH_PARTITION_FOOTPRINT_SQL),
    (raw_reports.merge_change_summary, raw_reports.MERGE_CHANGE_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, small_dir, job, sql):
    got = job(spark, small_dir).collect()
    expected = duck(small_dir).execute(sql).fetchall()
    assert rows_equal(got, expected)


@pytest.mark.parametrize("job,sql", [
    (reports.revenue_by_day, reports.REVENUE_BY_DAY_SQL),
    (raw_reports.dedup_trip_key, raw_reports.DEDUP_TRIP_KEY_SQL),
    (raw_reports.duplicate_key_report, raw_reports.DUPLICATE_KEY_REPORT_SQL),
    (layer_jobs.bronze_merge_null_safe, layer_jobs.BRONZE_MERGE_NULL_SAFE_SQL),
    (layer_jobs.silver_quarantine, layer_jobs.SILVER_QUARANTINE_SQL),
    (runs.layered_batch_run, runs.LAYERED_BATCH_RUN_SQL),
    (feed_jobs.trip_version_history, feed_jobs.TRIP_VERSION_HISTORY_SQL),
    (feed_jobs.revenue_restatement, feed_jobs.REVENUE_RESTATEMENT_SQL),
    (feed_jobs.delivery_withdrawal, feed_jobs.DELIVERY_WITHDRAWAL_SQL),
    (feed_reports.revenue_as_known_on, feed_reports.REVENUE_AS_KNOWN_ON_SQL),
    (feed_reports.feed_outages, feed_reports.FEED_OUTAGES_SQL),
    (raw_reports.trips_under_way, raw_reports.TRIPS_UNDER_WAY_SQL),
    (reports.revenue_cube, reports.REVENUE_CUBE_SQL),
    (reports.layer_difference, reports.LAYER_DIFFERENCE_SQL),
    (reports.mart_reconciliation, reports.MART_RECONCILIATION_SQL),
    (raw_reports.batch_partition_footprint, raw_reports.BATCH_PARTITION_FOOTPRINT_SQL),
    (raw_reports.merge_change_summary, raw_reports.MERGE_CHANGE_SUMMARY_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_odd_tables(spark, odd_dir, job, sql):
    """The copy of the tables with extra NULLs, repeats and repeated keys."""
    got = job(spark, odd_dir).collect()
    expected = duck(odd_dir).execute(sql).fetchall()
    assert rows_equal(got, expected)
