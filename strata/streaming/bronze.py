"""Continuous bronze ingest: year and month, first arrival of each trip key wins.

Deduplication keeps every key ever emitted in the state store (no watermark:
a key may be resent at any time), so it uses the RocksDB state store, which
keeps state on local disk and in the checkpoint instead of in executor
memory. The sink is Spark's file sink, whose metadata log makes each
micro-batch land exactly once, also across restarts from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strata.operators.dedup import derive_year_month
from strata.schema import BRONZE_SCHEMA, PARTITION_COLUMNS, TRIP_KEY
from strata.sources.raw import stream_delivery

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state in RocksDB (must be set before a query first starts).

    Each micro-batch then stores only what it changed, and no key is looked up
    a second time just to count the rows of the state.
    """
    spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")


def bronze_stream(raw: DataFrame, keys=TRIP_KEY) -> DataFrame:
    """Streaming bronze rows: derived year and month, each key's first arrival only."""
    return derive_year_month(raw).dropDuplicates(list(keys))


def start_bronze_ingest(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the ingest from raw files under ``source`` into a bronze table at ``sink``."""
    use_rocksdb_state(spark)
    raw = stream_delivery(spark, source, optional=(), max_files_per_trigger=max_files_per_trigger)
    writer = (bronze_stream(raw).writeStream.format("parquet").partitionBy(*PARTITION_COLUMNS)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(sink)


def read_stream_bronze(spark: SparkSession, sink: str) -> DataFrame:
    """The committed rows of a streamed bronze table, with the declared schema."""
    return spark.read.schema(BRONZE_SCHEMA).parquet(sink).select(*BRONZE_SCHEMA.fieldNames())
