"""Streaming jobs equal their batch counterparts; approximations meet their bounds."""

import math
import os

from strata.config import work_dir
from strata.plans import approx_jobs, raw_reports, reports
from strata.plans.sql_fragments import SILVER_OF_BRONZE_SQL
from strata.sources.raw import stream_delivery
from strata.streaming import jobs as streaming
from strata.streaming.bronze import start_bronze_ingest
from strata.streaming.quality import RunningMetrics, start_quality_metrics
from tests.conftest import data_root, duck, rows_equal


def test_stream_hourly_equals_batch(spark, small_dir):
    assert rows_equal(streaming.stream_hourly_trips(spark, small_dir).collect(),
                      reports.hourly_trips(spark, small_dir).collect())


def test_stream_bronze_has_one_row_per_key(spark, small_dir):
    got = streaming.stream_bronze_ingest(spark, small_dir)
    keys = got.select("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime").distinct().count()
    assert got.count() == keys == raw_reports.dedup_trip_key(spark, small_dir).count()


def test_stream_state_stores_what_each_micro_batch_changed(spark, odd_dir):
    root = work_dir(spark, "t-state")
    spark.read.parquet(f"{odd_dir}/trip_records.parquet").repartition(2).write.parquet(f"{root}/raw")
    start_bronze_ingest(spark, f"{root}/raw", f"{root}/bronze", f"{root}/_checkpoint", max_files_per_trigger=1).awaitTermination()
    kept = [name for _, _, names in os.walk(f"{root}/_checkpoint/state".removeprefix("file:")) for name in names]
    assert any(name.endswith(".changelog") for name in kept)


def test_stream_quality_metrics_equal_batch_profile(spark, small_dir):
    got = {(r.metric, r.columns): r.value for r in streaming.stream_quality_metrics(spark, small_dir).collect()}
    dup = raw_reports.duplicate_key_count(spark, small_dir).where("table_name = 'trip_records'").first()
    assert got[("row_count", "")] == dup.row_count
    assert got[("duplicate_count", "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime")] == dup.repeated_keys


def test_stream_quality_metrics_do_not_depend_on_the_micro_batches(spark, odd_dir):
    root = work_dir(spark, "t-metrics")
    spark.read.parquet(f"{odd_dir}/trip_records.parquet").repartition(3).write.parquet(f"{root}/raw")
    metrics = RunningMetrics(spark, f"{root}/metrics", f"{root}/alerts")
    raw = stream_delivery(spark, f"{root}/raw", optional=(), max_files_per_trigger=1)
    for query in start_quality_metrics(raw, metrics, f"{root}/_checkpoint"):
        query.awaitTermination()
        assert len(query.recentProgress) >= 3
    key = "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime"
    con = duck(odd_dir)
    rows, *missing = con.execute("SELECT count(*), count(*) - count(VendorID), count(*) - count(tpep_pickup_datetime), "
                                 "count(*) - count(tpep_dropoff_datetime) FROM trip_records").fetchone()
    repeated = con.execute(f"SELECT count(*) FROM (SELECT {key} FROM trip_records WHERE VendorID IS NOT NULL AND "
                           "tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL "
                           f"GROUP BY {key} HAVING count(*) > 1)").fetchone()[0]
    expected = {("row_count", ""): rows, ("duplicate_count", key.replace(" ", "")): repeated,
                **{("missing_count", k): n for k, n in zip(key.split(", "), missing)}}
    assert {(r["metric"], r["columns"]): r["value"] for r in metrics.read().collect()} == expected
    alerts = [(r["metric"], r["columns"]) for r in spark.read.parquet(f"{root}/alerts").collect()]
    assert sorted(alerts) == sorted(k for k, v in expected.items() if k[0] != "row_count" and v)


def test_quantiles_are_exact_for_small_groups(spark, small_dir):
    got = {r.VendorID: r for r in approx_jobs.approx_fare_quantiles_by_vendor(spark, small_dir).collect()}
    con = duck(small_dir)
    fares = {}
    for vendor, fare in con.execute(f"SELECT VendorID, fare_amount FROM ({SILVER_OF_BRONZE_SQL})").fetchall():
        fares.setdefault(vendor, []).append(fare)
    for vendor, values in fares.items():
        values.sort()
        row = got[vendor]
        assert row.trip_count == len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * len(values))
            lo, hi = values[max(0, target - 1 - len(values) // 100)], values[min(len(values) - 1,
                                                                                 target - 1 + len(values) // 100)]
            assert lo <= getattr(row, name) <= hi


def test_distinct_key_estimates_within_bounds(spark, small_dir):
    got = {r.pickup_date: r.approx_keys for r in approx_jobs.approx_distinct_keys_by_day(spark, small_dir).collect()}
    exact = {r[0]: r[1] for r in duck(small_dir).execute(
        "SELECT CAST(tpep_pickup_datetime AS DATE), count(DISTINCT CASE WHEN VendorID IS NOT NULL AND "
        "tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL THEN "
        "(VendorID, tpep_pickup_datetime, tpep_dropoff_datetime) END) FROM trip_records GROUP BY 1").fetchall()}
    for d, n in exact.items():
        assert abs(got[d] - n) <= (1 if n < 100 else 0.05 * n)


def test_heavy_hitters_cover_every_zone_over_one_percent(spark, small_dir):
    got = {r.PULocationID: r for r in approx_jobs.approx_top_pickup_zones(spark, small_dir).collect()}
    rows = duck(small_dir).execute("SELECT PULocationID, count(*) FROM trip_records GROUP BY 1").fetchall()
    total = sum(n for _, n in rows)
    for zone, n in rows:
        if n >= 0.01 * total:
            assert zone in got and abs(got[zone].approx_count - n) <= 0.001 * total
        if n < 0.009 * total:
            assert zone not in got


def test_sample_estimates_daily_revenue(spark):
    """A few trips of extreme amounts decide how far a 10 % sample may be off, so each day has its own standard error."""
    folder = os.path.join(data_root(), "sf0.1")
    got = {r.date: r.est_revenue for r in approx_jobs.sampled_revenue_by_day(spark, folder, seed=11).collect()}
    exact = duck(folder).execute(f"SELECT CAST(tpep_pickup_datetime AS DATE), sum(total_amount), sqrt(9 * sum(total_amount ** 2)) "
                                 f"FROM ({SILVER_OF_BRONZE_SQL}) GROUP BY 1").fetchall()
    near = [abs(got[day] - revenue) <= 4 * error for day, revenue, error in exact]
    assert len(near) > 30 and sum(near) >= 0.99 * len(near)
