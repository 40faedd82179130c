"""A daily run that ends despite bad rows, and shows readers only audited revenue.

Rows that cannot be identified are set aside before bronze is built, so that
they cannot stop the run. Every layer is then held against its contract, and
the new daily revenue replaces the published one only when all checks pass:
until then readers see the mart as it was.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from strata.config import work_dir
from strata.functions.rules import all_present
from strata.operators.marts import mart_grain, revenue_by_day
from strata.operators.quality import CONTRACTS, QualityGateError, evaluate, gate
from strata.plans.layers import bronze_step, silver_step
from strata.plans.quality_jobs import BRONZE_REPORT_SQL, GOLD_REPORT_SQL, SILVER_REPORT_SQL
from strata.plans.sql_fragments import SILVER_WHERE, bronze_of_sql
from strata.plans.store import TripStore
from strata.schema import TRIP_KEY
from strata.sources.tables import TripTables

log = logging.getLogger(__name__)


class AuditedRun:
    """One audited run over a raw delivery; it may be repeated after a stop at any point.

    ``quarantine`` holds the rows set aside and ``reports`` one folder of check
    results for each dataset that was checked. The published mart is
    ``revenue_by_day`` of the store.
    """

    def __init__(self, store: TripStore, run_id: str):
        self.store = store
        self.quarantine = f"{store.root}/quarantine/{run_id}"
        self.reports = f"{store.root}/audits/{run_id}"

    def _audit(self, df: DataFrame, dataset: str) -> None:
        """Store the report of the dataset's contract, then raise if a check failed."""
        path = f"{self.reports}/{dataset}"
        report = evaluate(df, CONTRACTS[dataset], dataset)
        report.write.mode("overwrite").parquet(path)
        gate(self.store.spark.read.schema(report.schema).parquet(path), dataset)

    def report(self) -> DataFrame:
        """Every check evaluated so far."""
        return self.store.spark.read.parquet(f"{self.reports}/*")

    def run(self, raw: DataFrame) -> None:
        """Rebuild bronze and silver from ``raw``, then publish its days of revenue.

        Raises ``QualityGateError`` naming the failed checks of the first
        dataset that fails. Nothing is published then.
        """
        identified = all_present(raw.schema, TRIP_KEY)
        raw.where(~identified).write.mode("overwrite").parquet(self.quarantine)
        self._audit(bronze_step(self.store, raw.where(identified), mode="overwrite"), "bronze_trips")
        silver = silver_step(self.store, mode="overwrite")
        self._audit(silver, "silver_trips")

        mart = self.store.marts["revenue_by_day"]
        fresh = revenue_by_day(mart_grain(silver)).checkpoint()
        candidate = fresh
        if mart.exists():
            candidate = mart.read().join(fresh, "date", "left_anti").unionByName(fresh)
        candidate = candidate.checkpoint()
        self._audit(candidate, "revenue_by_day")
        mart.overwrite(candidate)


def audited_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue as readers see it after an audited run over the raw delivery."""
    tables = TripTables(spark, data_dir)
    store = TripStore(spark, work_dir(spark, "audited-run"))
    mart = store.marts["revenue_by_day"]
    mart.overwrite(tables.gold_revenue_by_day())
    try:
        AuditedRun(store, "run-1").run(tables.trip_records())
    except QualityGateError as failure:
        log.warning("daily revenue was not published: %s", failure)
    return mart.read()


AUDITED_DAILY_RUN_SQL = f"""
WITH identified AS (
  SELECT * FROM trip_records
  WHERE VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL),
rebuilt AS ({bronze_of_sql("identified")}),
fresh AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS date, sum(total_amount) AS total_revenue
  FROM rebuilt WHERE {SILVER_WHERE} GROUP BY 1),
candidate AS (
  SELECT date, total_revenue FROM fresh
  UNION ALL SELECT date, total_revenue FROM gold_revenue_by_day g
            WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.date = g.date)),
checks AS (
  SELECT passed FROM ({BRONZE_REPORT_SQL.replace("FROM bronze_trips", "FROM rebuilt")})
  UNION ALL SELECT passed FROM ({SILVER_REPORT_SQL.replace("FROM bronze_trips", "FROM rebuilt")})
  UNION ALL SELECT passed FROM ({GOLD_REPORT_SQL.replace("FROM gold_revenue_by_day", "FROM candidate")}))
SELECT date, total_revenue FROM candidate WHERE (SELECT bool_and(passed) FROM checks)
UNION ALL
SELECT date, total_revenue FROM gold_revenue_by_day WHERE NOT (SELECT bool_and(passed) FROM checks)
"""
