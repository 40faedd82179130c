"""The stored tables of one deployment, kept below one root folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

from strata.schema import (
    BRONZE_SCHEMA,
    BRONZE_SCHEMA_WITH_OPTIONAL,
    HOURLY_TRIPS_SCHEMA,
    REVENUE_BY_DAY_SCHEMA,
    REVENUE_BY_VENDOR_SCHEMA,
    TRIP_KEY,
)
from strata.sources.layers import PartitionedLayer, RunLog, VersionedTable
from strata.sources.serving import CatalogServing

MART_SCHEMAS = {
    "revenue_by_day": (REVENUE_BY_DAY_SCHEMA, ("date",)),
    "revenue_by_vendor": (REVENUE_BY_VENDOR_SCHEMA, ("VendorID",)),
    "hourly_trips": (HOURLY_TRIPS_SCHEMA, ("hour",)),
}


class TripStore:
    """Bronze and silver layers, the three marts and the bookkeeping of runs.

    ``with_optional`` adds the optional surcharge column that newer deliveries
    carry; stores fed by such deliveries declare it from the first write.
    """

    def __init__(self, spark: SparkSession, root: str, with_optional: bool = False, serving=None):
        self.spark = spark
        self.root = root.rstrip("/")
        schema = BRONZE_SCHEMA_WITH_OPTIONAL if with_optional else BRONZE_SCHEMA
        self.trip_schema = schema
        self.bronze = PartitionedLayer(spark, f"{self.root}/bronze/trips", schema, TRIP_KEY)
        self.silver = PartitionedLayer(spark, f"{self.root}/silver/trips", schema, TRIP_KEY)
        self.marts = {name: VersionedTable(spark, f"{self.root}/gold/{name}", s, k)
                      for name, (s, k) in MART_SCHEMAS.items()}
        self._serving = serving

    @property
    def serving(self):
        if self._serving is None:
            name = "serving_" + self.root.rsplit("/", 1)[-1].replace("-", "_")
            self._serving = CatalogServing(self.spark, name, f"{self.root}/serving")
        return self._serving

    def run_log(self, run_id: str) -> RunLog:
        return RunLog(self.spark, f"{self.root}/_runs", run_id)

    def stage_path(self, name: str) -> str:
        return f"{self.root}/_staging/{name}"
