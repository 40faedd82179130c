"""Streaming marts: a running hourly mart and event-time daily revenue windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.dates import hour_of, wall_event_time
from strata.operators.cleaning import clean
from strata.schema import BRONZE_SCHEMA, PICKUP
from strata.sources.layers import VersionedTable
from strata.sources.raw import stream_files


def stream_layer(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a stored bronze layer (folder or single file) with its declared schema."""
    return stream_files(spark, path, BRONZE_SCHEMA, max_files_per_trigger)


def start_hourly_trips(spark: SparkSession, bronze_path: str, mart: VersionedTable, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running trip count per pickup hour of valid rows, stored after every micro-batch.

    The aggregation state holds one row per hour. Update mode hands each
    micro-batch the hours whose running totals changed; they are merged into
    the stored mart on ``hour``. Totals replace rather than add, so replaying
    a micro-batch after a restart leaves the mart unchanged.
    """
    counts = (clean(stream_layer(spark, bronze_path, max_files_per_trigger))
              .groupBy(hour_of(PICKUP).alias("hour")).agg(F.count(F.lit(1)).alias("trip_count")))

    def store(batch: DataFrame, batch_id: int) -> None:
        mart.upsert(batch.select("hour", F.col("trip_count").cast("bigint")), check_keys=False)

    return (counts.writeStream.outputMode("update").foreachBatch(store)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def daily_revenue_windows(silver_stream: DataFrame, lateness: str = "6 hours") -> DataFrame:
    """Daily revenue as one-day event-time windows with a watermark.

    A day is final, and emitted once, when the watermark (latest pickup seen
    minus ``lateness``) passes its end; trips arriving after that are
    dropped. State holds only the open days.
    """
    events = silver_stream.withColumn("__event_time", wall_event_time(PICKUP))
    return (events.withWatermark("__event_time", lateness)
            .groupBy(F.window("__event_time", "1 day").alias("w"))
            .agg(F.count(F.lit(1)).alias("trip_count"), F.sum("total_amount").alias("total_revenue"))
            .select(F.date_from_unix_date(F.floor(F.unix_seconds(F.col("w.start")) / 86400).cast("int")).alias("date"),
                    "trip_count", "total_revenue"))


def start_daily_revenue_windows(spark: SparkSession, bronze_path: str, sink: str, checkpoint: str,
                                lateness: str = "6 hours", max_files_per_trigger: int | None = None) -> StreamingQuery:
    stream = clean(stream_layer(spark, bronze_path, max_files_per_trigger))
    return (daily_revenue_windows(stream, lateness).writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink))
