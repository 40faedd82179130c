"""Alerts for meters that send one trip again and again, while the feed streams in.

Messages of one trip belong to a burst while each follows the one before
within ``SILENCE``. The burst's third message raises an alert, which silence
clears. Each micro-batch joins its messages to the bursts that the one before
left open, so what is carried along never exceeds an hour of the feed.

A stuck meter may send a third of all messages. They are summed up per trip
and hour before the shuffle, as messages of one hour are always one burst.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.functions.dates import wall_seconds
from strata.schema import RAW_TRIP_SCHEMA, TRIP_KEY

#: A gap this long (microseconds) ends a burst.
SILENCE = 3_600_000_000
#: The message of a burst that raises the alert.
ALERT_AT = 3

#: ``earliest`` holds a burst's first messages, as many as an alert takes; ``cleared`` is null while it is open.
BURST_SCHEMA = T.StructType([*(RAW_TRIP_SCHEMA[k] for k in TRIP_KEY),
                            T.StructField("earliest", T.ArrayType(T.LongType())),
                            *(T.StructField(name, T.LongType()) for name in ("last", "messages", "cleared"))])


def _runs(feed: DataFrame) -> DataFrame:
    """The feed's messages summed up to runs of at most an hour, and the first ones of each run."""
    at = F.round(wall_seconds("received_at") * 1_000_000).cast("long")
    messages = feed.where(F.col("received_at").isNotNull()).select(*TRIP_KEY, at.alias("at"))
    hour = [*TRIP_KEY, F.floor(F.col("at") / SILENCE)]
    first = Window.partitionBy(*hour).orderBy("at")
    earliest = (messages.withColumn("_nth", F.row_number().over(first)).where(F.col("_nth") <= ALERT_AT)
                .select(*TRIP_KEY, F.array("at").alias("earliest"), F.col("at").alias("first"), F.col("at").alias("last"),
                        F.lit(0).cast("long").alias("messages")))
    summed = messages.groupBy(*hour).agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("messages"))
    return earliest.unionByName(summed.select(*TRIP_KEY, F.array().cast("array<bigint>").alias("earliest"), "first", "last", "messages"))


def _bursts(runs: DataFrame) -> DataFrame:
    """Join the runs of each trip that no silence separates (NULL key parts are equal)."""
    in_order = Window.partitionBy(*TRIP_KEY).orderBy("first")
    heard = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (runs.withColumn("_starts", F.coalesce(F.col("first") - heard >= SILENCE, F.lit(True)).cast("int"))
            .withColumn("_burst", F.sum("_starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*TRIP_KEY, "_burst")
            .agg(F.slice(F.array_sort(F.flatten(F.collect_list("earliest"))), 1, ALERT_AT).alias("earliest"),
                 F.max("last").alias("last"), F.sum("messages").alias("messages")))


def _batches(spark: SparkSession, path: str, batch: str = "*") -> DataFrame:
    return spark.read.schema(BURST_SCHEMA).parquet(f"{path}/batch_id={batch}")


def start_stuck_meter_alerts(feed: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Follow the bursts of a message stream below ``path`` until all that is there is read.

    The stream must come in order of ``received_at``. A repeated micro-batch
    starts from the same open bursts again and replaces what it wrote.
    """
    def follow(batch: DataFrame, batch_id: int) -> None:
        runs = _runs(batch)
        if batch_id:
            still_open = _batches(batch.sparkSession, path, str(batch_id - 1)).where("cleared IS NULL")
            runs = runs.unionByName(still_open.withColumn("first", F.col("earliest")[0]).drop("cleared"))
        now = runs.agg(F.max("last")).first()[0]
        silent = F.col("last") + SILENCE
        bursts = _bursts(runs).withColumn("cleared", F.when(silent <= F.lit(now), silent))
        (bursts.where(F.col("cleared").isNull() | (F.col("messages") >= ALERT_AT)).select(*BURST_SCHEMA.names)
         .write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}"))

    return (feed.writeStream.foreachBatch(follow).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _wall_time(micros: str) -> Column:
    seconds = (F.col(micros).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds)


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """One row per alert raised so far; ``cleared_at`` is NULL while the meter may go on."""
    alerts = (_batches(spark, path).where(F.col("messages") >= ALERT_AT)
              .groupBy(*TRIP_KEY, F.col("earliest")[ALERT_AT - 1].alias("raised"), F.col("earliest")[0])
              .agg(F.max("cleared").alias("cleared"), F.max("messages").alias("message_count")))
    return alerts.select(*TRIP_KEY, _wall_time("raised").alias("raised_at"), _wall_time("cleared").alias("cleared_at"),
                         "message_count")
