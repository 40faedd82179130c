"""Running bronze-contract metrics over a raw trip stream, with alerts.

Row and missing counts are one streaming total. ``duplicate_count`` needs to
know which trip keys came more than once: a streaming count per key, combined
before the shuffle, reports them, and each is stored once. Both are built-in
aggregates, and both write what holds after a micro-batch, so a replayed
micro-batch is not counted twice.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.schema import RAW_TRIP_SCHEMA, TRIP_KEY
from strata.sources.layers import VersionedTable, path_exists

log = logging.getLogger(__name__)

METRICS_SCHEMA = T.StructType([T.StructField("metric", T.StringType()), T.StructField("columns", T.StringType()),
                               T.StructField("value", T.LongType())])


def running_totals(raw: DataFrame) -> DataFrame:
    """One row: how many rows came, and how many lack each key column."""
    return raw.agg(F.count(F.lit(1)).alias("rows"), *(F.count_if(F.col(k).isNull()).alias(k) for k in TRIP_KEY))


def repeated_keys(raw: DataFrame) -> DataFrame:
    """Keys without NULL parts that came in more than one row."""
    return raw.select(*TRIP_KEY).dropna().groupBy(*TRIP_KEY).count().where("count > 1").select(*TRIP_KEY)


class RunningMetrics:
    """The stored metrics of a stream, and an alert for each check that turned failing."""

    def __init__(self, spark: SparkSession, path: str, alerts_path: str):
        self.spark = spark
        self.totals = VersionedTable(spark, f"{path}/totals", METRICS_SCHEMA, ("metric", "columns"))
        self.repeated_path = f"{path}/repeated_keys"
        self.alerts_path = alerts_path

    def _repeated(self) -> DataFrame:
        schema = T.StructType([*(RAW_TRIP_SCHEMA[k] for k in TRIP_KEY), T.StructField("batch_id", T.LongType())])
        if not path_exists(self.spark, self.repeated_path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.repeated_path)

    def read(self) -> DataFrame:
        """One row per metric, as of the last micro-batch."""
        duplicates = self._repeated().agg(F.count("*").alias("value")).select(
            F.lit("duplicate_count").alias("metric"), F.lit(",".join(TRIP_KEY)).alias("columns"), "value")
        return self.totals.read().unionByName(duplicates)

    def keep_totals(self, totals: DataFrame, batch_id: int) -> None:
        row = totals.first()
        before = {r["columns"]: r["value"] for r in self.totals.read().collect()} if self.totals.exists() else {}
        self._alert("missing_count", {k: row[k] for k in TRIP_KEY if row[k] and not before.get(k)}, batch_id)
        rows = [("row_count", "", row["rows"]), *(("missing_count", k, row[k]) for k in TRIP_KEY)]
        self.totals.overwrite(self.spark.createDataFrame(rows, METRICS_SCHEMA))

    def keep_repeated(self, keys: DataFrame, batch_id: int) -> None:
        """Store the keys that no earlier micro-batch has reported."""
        earlier = self._repeated().where(F.col("batch_id") < batch_id)
        first = not earlier.limit(1).collect()
        path = f"{self.repeated_path}/batch_id={batch_id}"
        keys.join(earlier, list(TRIP_KEY), "left_anti").write.mode("overwrite").parquet(path)
        new = self.spark.read.parquet(path).count() if first else 0
        self._alert("duplicate_count", {",".join(TRIP_KEY): new} if new else {}, batch_id)

    def _alert(self, metric: str, failing: dict[str, int], batch_id: int) -> None:
        """Missing and duplicate counts must stay 0; log and store those that no longer are."""
        for columns, value in failing.items():
            log.warning("quality check failing on stream: %s(%s) = %s at micro-batch %s", metric, columns, value, batch_id)
        if failing:
            (self.spark.createDataFrame([(c, v) for c, v in failing.items()], "columns string, value long")
             .write.mode("overwrite").parquet(f"{self.alerts_path}/metric={metric}/batch_id={batch_id}"))


def start_quality_metrics(raw: DataFrame, metrics: RunningMetrics, checkpoint: str) -> list[StreamingQuery]:
    """Start the two queries that keep ``metrics`` up to date."""
    def start(table: DataFrame, mode: str, keep, name: str) -> StreamingQuery:
        return (table.writeStream.outputMode(mode).foreachBatch(keep).option("checkpointLocation", f"{checkpoint}/{name}")
                .trigger(availableNow=True).start())

    return [start(running_totals(raw), "complete", metrics.keep_totals, "totals"),
            start(repeated_keys(raw), "update", metrics.keep_repeated, "repeated")]
