"""Serving copies of the marts: empty and reload a table, never drop it.

Dashboards keep reading serving tables by name and depend on their
definitions and indexes, so publishing truncates and reloads instead of
dropping and recreating. Truncate and reload are separate steps: readers can
briefly see an empty or partial table.

``JdbcServing`` writes to a database through Spark's JDBC source; the caller
supplies URL and credentials, with no defaults. ``CatalogServing`` keeps the
serving tables in the Spark catalog with the same truncate-and-reload
contract, for deployments that serve from the lakehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class JdbcServing:
    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str]):
        self.spark = spark
        self.url = url
        self.properties = dict(properties)

    def publish(self, df: DataFrame, table: str) -> None:
        """Create the table if missing, else truncate it and reload its rows."""
        (df.write.mode("overwrite").option("truncate", "true")
         .jdbc(self.url, table, properties=self.properties))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, table, properties=self.properties)


class CatalogServing:
    """Serving tables in a Spark catalog database whose data lives at ``location``."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.location}'")

    def _name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def publish(self, df: DataFrame, table: str) -> None:
        """Create the table if missing, else empty it and reload, keeping its definition."""
        name = self._name(table)
        if not self.spark.catalog.tableExists(f"{self.database}.{table}"):
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
            self.spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet LOCATION '{self.location}/{table}'")
        target_cols = self.spark.table(name).columns
        df.select(*target_cols).write.insertInto(name, overwrite=True)

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self._name(table))
