"""Access to the trip tables kept in one folder, one Parquet file or folder each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.schema import BRONZE_SCHEMA, OPTIONAL_TRIP_FIELDS, RAW_TRIP_SCHEMA, REVENUE_BY_DAY_SCHEMA
from strata.sources.raw import read_deliveries, read_delivery


class TripTables:
    """Reads ``<folder>/<name>.parquet`` with declared schemas.

    ``trip_records`` and ``trip_redelivery`` are raw deliveries;
    ``bronze_trips`` and ``gold_revenue_by_day`` are stored layers from earlier
    runs; ``quality_checks`` is a contract table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def raw(self, name: str = "trip_records", optional: bool = False) -> DataFrame:
        """One raw delivery under the declared schema (optional columns on request)."""
        return read_delivery(self.spark, self.path(name), optional=OPTIONAL_TRIP_FIELDS if optional else ())

    def trip_records(self) -> DataFrame:
        return self.spark.read.schema(RAW_TRIP_SCHEMA).parquet(self.path("trip_records"))

    def all_deliveries(self) -> DataFrame:
        """trip_records and trip_redelivery together, with the optional surcharge column."""
        return read_deliveries(self.spark, [self.path("trip_records"), self.path("trip_redelivery")])

    def redelivery(self) -> DataFrame:
        return read_delivery(self.spark, self.path("trip_redelivery"))

    def trip_feed(self) -> DataFrame:
        return self.spark.read.parquet(self.path("trip_feed"))

    def bronze_trips(self) -> DataFrame:
        return self.spark.read.schema(BRONZE_SCHEMA).parquet(self.path("bronze_trips"))

    def gold_revenue_by_day(self) -> DataFrame:
        return self.spark.read.schema(REVENUE_BY_DAY_SCHEMA).parquet(self.path("gold_revenue_by_day"))

    def quality_checks(self) -> DataFrame:
        return self.spark.read.parquet(self.path("quality_checks"))
