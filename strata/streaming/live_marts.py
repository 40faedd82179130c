"""Marts that stay current while meter messages stream in and correct each other.

A trip's key holds its pickup time and vendor, so whatever a message corrects
lies in the same day. Messages are logged by pickup day, and each micro-batch
computes the days it touches anew from the log. Nothing is subtracted: sums
carry no rounding from earlier states, and a repeated micro-batch changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.functions.dates import date_of
from strata.functions.rules import DEFAULT_RULES
from strata.operators.cleaning import clean
from strata.operators.dedup import derive_year_month
from strata.operators.marts import gold_marts, mart_grain
from strata.plans.store import TripStore
from strata.schema import PICKUP, TRIP_KEY
from strata.sources.layers import VersionedTable

ARRIVAL = ("received_at", "message_id")
GRAIN_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("VendorID", T.IntegerType()), T.StructField("hour", T.IntegerType()),
    T.StructField("trip_count", T.LongType()), T.StructField("total_revenue", T.DoubleType())])
#: What of a message decides whether its trip counts, and for how much.
COUNTED = (*dict.fromkeys((*DEFAULT_RULES.required, *DEFAULT_RULES.positive, "total_amount")),)


def latest_messages(messages: DataFrame) -> DataFrame:
    """The last message of every trip key (NULL parts are equal), combined before the shuffle."""
    stated = [c for c in messages.columns if c not in TRIP_KEY]
    last = messages.groupBy(*TRIP_KEY).agg(F.max_by(F.struct(*stated), F.struct(*ARRIVAL)).alias("_last"))
    return last.select(*TRIP_KEY, "_last.*")


class LiveMarts:
    """The three marts of a store, fed by micro-batches of messages."""

    def __init__(self, store: TripStore):
        self.store = store
        self.log_path = f"{store.root}/messages"
        self.grain = VersionedTable(store.spark, f"{store.root}/live_grain", GRAIN_SCHEMA)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Log a micro-batch and bring the marts up to date.

        Messages without a pickup time can never count and are not logged.
        """
        messages = (batch.select(*dict.fromkeys((*TRIP_KEY, *COUNTED, *ARRIVAL))).where(F.col(PICKUP).isNotNull())
                    .withColumns({"pickup_day": date_of(PICKUP), "batch_id": F.lit(batch_id).cast("long")}))
        (latest_messages(messages).select(messages.columns).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("pickup_day", "batch_id").parquet(self.log_path))
        logged = self.store.spark.read.schema(messages.schema).parquet(self.log_path)
        days = [row.pickup_day for row in logged.where(F.col("batch_id") == batch_id).select("pickup_day").distinct().collect()]
        if days:
            latest = latest_messages(logged.where(F.col("pickup_day").isin(days)))
            grain = mart_grain(clean(derive_year_month(latest)))
            if self.grain.exists():
                grain = grain.unionByName(self.grain.read().where(~F.col("date").isin(days)))
            self.grain.overwrite(grain)
        elif not self.grain.exists():
            self.grain.overwrite(self.store.spark.createDataFrame([], GRAIN_SCHEMA))
        for name, mart in gold_marts(self.grain.read()).items():
            self.store.marts[name].overwrite(mart)


def start_live_marts(feed: DataFrame, marts: LiveMarts, checkpoint: str) -> StreamingQuery:
    """Keep ``marts`` current with a stream of messages until all that is there is read."""
    return (feed.writeStream.foreachBatch(marts.update).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
