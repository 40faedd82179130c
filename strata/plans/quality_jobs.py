"""Quality gates of the stored layers and contracts kept as a table.

A gate evaluates a dataset's contract and raises ``QualityGateError`` naming
the failed checks; the report jobs below return the report itself, which is
what a monitoring table or a dashboard stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.cleaning import clean
from strata.operators.quality import QualityGateError, checks_from_rows, evaluate, verify_quality
from strata.plans.sql_fragments import SILVER_WHERE
from strata.sources.tables import TripTables


def bronze_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate the stored bronze table on its seven checks."""
    return verify_quality(TripTables(spark, data_dir).bronze_trips(), "bronze_trips")


def silver_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate the valid rows of stored bronze on the silver contract's eight checks."""
    return verify_quality(clean(TripTables(spark, data_dir).bronze_trips()), "silver_trips")


def gold_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate the stored daily revenue mart on its four checks."""
    return verify_quality(TripTables(spark, data_dir).gold_revenue_by_day(), "revenue_by_day")


def _report_of(gate, spark: SparkSession, data_dir: str) -> DataFrame:
    """What a gate found, whether it opened or raised."""
    try:
        return gate(spark, data_dir)
    except QualityGateError as stopped:
        return stopped.report


def bronze_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report of the bronze gate, also when it stops the run."""
    return _report_of(bronze_gate, spark, data_dir)


def silver_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report of the silver gate, also when it stops the run."""
    return _report_of(silver_gate, spark, data_dir)


def gold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report of the gold gate, also when it stops the run."""
    return _report_of(gold_gate, spark, data_dir)


BRONZE_REPORT_SQL = """
WITH m AS (
  SELECT count(*) AS rc,
         count(*) FILTER (WHERE VendorID IS NULL) AS mv,
         count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS mp,
         count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS md,
         count(*) FILTER (WHERE year IS NULL) AS my,
         count(*) FILTER (WHERE month IS NULL) AS mm,
         (SELECT count(*) FROM (SELECT 1 FROM bronze_trips
                                WHERE VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
                                  AND tpep_dropoff_datetime IS NOT NULL
                                GROUP BY tpep_pickup_datetime, VendorID, tpep_dropoff_datetime
                                HAVING count(*) > 1)) AS dup
  FROM bronze_trips)
SELECT 'bronze_trips' AS dataset, metric, columns, op, threshold, value,
       coalesce(CASE op WHEN '>' THEN value > threshold ELSE value = threshold END, false) AS passed
FROM (
  SELECT 'row_count' AS metric, '' AS columns, '>' AS op, 0.0 AS threshold, CAST(rc AS DOUBLE) AS value FROM m
  UNION ALL SELECT 'missing_count', 'VendorID', '=', 0.0, CAST(mv AS DOUBLE) FROM m
  UNION ALL SELECT 'missing_count', 'tpep_pickup_datetime', '=', 0.0, CAST(mp AS DOUBLE) FROM m
  UNION ALL SELECT 'missing_count', 'tpep_dropoff_datetime', '=', 0.0, CAST(md AS DOUBLE) FROM m
  UNION ALL SELECT 'missing_count', 'year', '=', 0.0, CAST(my AS DOUBLE) FROM m
  UNION ALL SELECT 'missing_count', 'month', '=', 0.0, CAST(mm AS DOUBLE) FROM m
  UNION ALL SELECT 'duplicate_count', 'tpep_pickup_datetime,VendorID,tpep_dropoff_datetime', '=', 0.0,
                   CAST(dup AS DOUBLE) FROM m)
"""

SILVER_REPORT_SQL = f"""
WITH s AS (SELECT * FROM bronze_trips WHERE {SILVER_WHERE}),
m AS (SELECT count(*) AS rc, count(*) FILTER (WHERE VendorID IS NULL) AS mv,
             count(*) FILTER (WHERE trip_distance IS NULL) AS md, count(*) FILTER (WHERE fare_amount IS NULL) AS mf,
             count(*) FILTER (WHERE passenger_count IS NULL) AS mp, min(trip_distance) AS nd, min(fare_amount) AS nf,
             min(passenger_count) AS np FROM s)
SELECT 'silver_trips' AS dataset, metric, columns, op, threshold, value,
       coalesce(CASE op WHEN '>' THEN value > threshold WHEN '>=' THEN value >= threshold
                ELSE value = threshold END, false) AS passed
FROM (
  SELECT 'row_count' AS metric, '' AS columns, '>' AS op, 0.0 AS threshold, CAST(rc AS DOUBLE) AS value FROM m
  UNION ALL SELECT 'missing_count', 'VendorID', '=', 0.0, CAST(mv AS DOUBLE) FROM m
  UNION ALL SELECT 'missing_count', 'trip_distance', '=', 0.0, CAST(md AS DOUBLE) FROM m
  UNION ALL SELECT 'missing_count', 'fare_amount', '=', 0.0, CAST(mf AS DOUBLE) FROM m
  UNION ALL SELECT 'missing_count', 'passenger_count', '=', 0.0, CAST(mp AS DOUBLE) FROM m
  UNION ALL SELECT 'min', 'trip_distance', '>', 0.0, CAST(nd AS DOUBLE) FROM m
  UNION ALL SELECT 'min', 'fare_amount', '>', 0.0, CAST(nf AS DOUBLE) FROM m
  UNION ALL SELECT 'min', 'passenger_count', '>=', 1.0, CAST(np AS DOUBLE) FROM m)
"""

GOLD_REPORT_SQL = """
WITH m AS (SELECT count(*) AS rc, count(*) FILTER (WHERE date IS NULL) AS md,
                  count(*) FILTER (WHERE total_revenue IS NULL) AS mr, min(total_revenue) AS nr
           FROM gold_revenue_by_day)
SELECT 'revenue_by_day' AS dataset, metric, columns, op, threshold, value,
       coalesce(CASE op WHEN '>' THEN value > threshold WHEN '>=' THEN value >= threshold
                ELSE value = threshold END, false) AS passed
FROM (
  SELECT 'row_count' AS metric, '' AS columns, '>' AS op, 0.0 AS threshold, CAST(rc AS DOUBLE) AS value FROM m
  UNION ALL SELECT 'missing_count', 'date', '=', 0.0, CAST(md AS DOUBLE) FROM m
  UNION ALL SELECT 'missing_count', 'total_revenue', '=', 0.0, CAST(mr AS DOUBLE) FROM m
  UNION ALL SELECT 'min', 'total_revenue', '>=', 0.0, CAST(nr AS DOUBLE) FROM m)
"""


def datasets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The datasets contracts may name, built from the given tables."""
    tables = TripTables(spark, data_dir)
    bronze = tables.bronze_trips()
    return {"bronze_trips": bronze, "silver_trips": clean(bronze), "revenue_by_day": tables.gold_revenue_by_day()}


def contract_checks_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every row of the check table against its dataset.

    The check table is configuration (a few dozen rows), so it is read to the
    driver to build the aggregates; each dataset is then evaluated once for
    all of its checks.
    """
    rows = TripTables(spark, data_dir).quality_checks().collect()
    by_dataset = checks_from_rows(rows)
    available = datasets(spark, data_dir)
    unknown = sorted(set(by_dataset) - set(available))
    if unknown:
        raise ValueError(f"unknown dataset(s) in check table: {unknown}")
    reports = [evaluate(available[name], checks, name) for name, checks in by_dataset.items()]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out.select("check_id", "dataset", "metric", "columns", "op", "threshold", "value",
                      F.col("passed"))
