"""Streaming jobs over the trip tables, each drained to completion.

Every job streams the given files, runs until all available input is
processed (``availableNow``), and returns what its sink holds, read as a
batch table. Checkpoints live below the session's checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import work_dir
from strata.operators.cleaning import clean
from strata.plans.layers import _align, stored_marts_long
from strata.plans.runs import marts_long_over
from strata.plans.sql_fragments import SILVER_WHERE, TRIP_KEY_SQL
from strata.plans.store import TripStore
from strata.schema import HOURLY_TRIPS_SCHEMA
from strata.sources.layers import VersionedTable
from strata.sources.raw import stream_delivery, stream_files
from strata.sources.tables import TripTables
from strata.streaming.bronze import read_stream_bronze, start_bronze_ingest, use_rocksdb_state
from strata.streaming.live_marts import LiveMarts, start_live_marts
from strata.streaming.marts import start_daily_revenue_windows, start_hourly_trips
from strata.streaming.quality import RunningMetrics, start_quality_metrics
from strata.streaming.silver import start_silver_upsert
from strata.streaming.stuck_meters import read_alerts, start_stuck_meter_alerts


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw delivery into bronze, first arrival of each key kept."""
    tables = TripTables(spark, data_dir)
    root = work_dir(spark, "stream-bronze")
    q = start_bronze_ingest(spark, tables.path("trip_records"), f"{root}/bronze", f"{root}/_checkpoint")
    q.awaitTermination()
    return read_stream_bronze(spark, f"{root}/bronze")


def stream_hourly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the hourly mart from streamed bronze rows."""
    tables = TripTables(spark, data_dir)
    root = work_dir(spark, "stream-hourly")
    mart = VersionedTable(spark, f"{root}/hourly_trips", HOURLY_TRIPS_SCHEMA, ("hour",))
    start_hourly_trips(spark, tables.path("bronze_trips"), mart, f"{root}/_checkpoint").awaitTermination()
    return mart.read()


def stream_daily_revenue_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalised daily revenue windows over streamed valid trips."""
    tables = TripTables(spark, data_dir)
    root = work_dir(spark, "stream-daily-windows")
    start_daily_revenue_windows(spark, tables.path("bronze_trips"), f"{root}/daily",
                                f"{root}/_checkpoint").awaitTermination()
    return spark.read.schema("date date, trip_count bigint, total_revenue double").parquet(f"{root}/daily")


def stream_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running bronze-contract metrics over the raw stream."""
    tables = TripTables(spark, data_dir)
    root = work_dir(spark, "stream-quality")
    use_rocksdb_state(spark)
    metrics = RunningMetrics(spark, f"{root}/metrics", f"{root}/alerts")
    raw = stream_delivery(spark, tables.path("trip_records"), optional=())
    for query in start_quality_metrics(raw, metrics, f"{root}/_checkpoint"):
        query.awaitTermination()
    return metrics.read()


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a late delivery into stored silver, cleaning and merging each micro-batch."""
    tables = TripTables(spark, data_dir)
    store = TripStore(spark, work_dir(spark, "stream-silver"), with_optional=True)
    store.silver.overwrite(_align(clean(tables.bronze_trips()), store.trip_schema))
    raw = stream_delivery(spark, tables.path("trip_redelivery"))
    start_silver_upsert(raw, store, f"{store.root}/_checkpoint").awaitTermination()
    return store.silver.read()


def _feed_stream(tables: TripTables) -> DataFrame:
    return stream_files(tables.spark, tables.path("trip_feed"), tables.trip_feed().schema)


def live_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the three marts current with the live feed, whose messages correct earlier ones."""
    store = TripStore(spark, work_dir(spark, "live-marts"))
    start_live_marts(_feed_stream(TripTables(spark, data_dir)), LiveMarts(store), f"{store.root}/_checkpoint").awaitTermination()
    return stored_marts_long(store)


LIVE_MARTS_SQL = marts_long_over(f"""
SELECT * FROM (
  SELECT *, year(tpep_pickup_datetime) AS year, month(tpep_pickup_datetime) AS month FROM trip_feed
  QUALIFY row_number() OVER (PARTITION BY {TRIP_KEY_SQL} ORDER BY received_at DESC, message_id DESC) = 1)
WHERE {SILVER_WHERE}
""")


def stream_stuck_meter_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meters that flood the live feed with one trip, and when they fell silent."""
    root = work_dir(spark, "stuck-meters")
    feed = _feed_stream(TripTables(spark, data_dir))
    start_stuck_meter_alerts(feed, f"{root}/alerts", f"{root}/_checkpoint").awaitTermination()
    return read_alerts(spark, f"{root}/alerts")


STREAM_STUCK_METER_ALERTS_SQL = f"""
WITH marked AS (
  SELECT *, CASE WHEN received_at - lag(received_at) OVER w < INTERVAL 1 HOUR THEN 0 ELSE 1 END AS starts FROM trip_feed
  WINDOW w AS (PARTITION BY {TRIP_KEY_SQL} ORDER BY received_at, message_id)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY {TRIP_KEY_SQL} ORDER BY received_at, message_id) AS burst FROM marked),
bursts AS (
  SELECT {TRIP_KEY_SQL}, list(received_at ORDER BY received_at)[3] AS raised_at,
         max(received_at) + INTERVAL 1 HOUR AS silent_at, count(*) AS message_count
  FROM numbered GROUP BY {TRIP_KEY_SQL}, burst HAVING count(*) >= 3)
SELECT {TRIP_KEY_SQL}, raised_at,
       CASE WHEN silent_at <= (SELECT max(received_at) FROM trip_feed) THEN silent_at END AS cleared_at, message_count
FROM bursts
"""
