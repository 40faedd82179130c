"""Reference SQL building blocks (DuckDB dialect) for checking the jobs.

Tables are registered as views under their names. Each job module composes
its reference query from these pieces, so the cleaning rules and the
survivor order are written once.
"""

# Silver rules over a table with stored year and month; NaN is excluded
# explicitly because NaN > 0 holds in both engines.
SILVER_WHERE = """
  tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND trip_distance IS NOT NULL AND NOT isnan(trip_distance)
  AND fare_amount IS NOT NULL AND NOT isnan(fare_amount)
  AND passenger_count IS NOT NULL
  AND trip_distance > 0 AND fare_amount > 0 AND passenger_count >= 1
  AND tpep_dropoff_datetime > tpep_pickup_datetime
  AND year = 2024 AND month IN (1, 2, 3)
"""

SILVER_OF_BRONZE_SQL = f"SELECT * FROM bronze_trips WHERE {SILVER_WHERE}"

# Survivor order of deduplication: amounts largest first, NULLs last, then
# the remaining columns ascending in table order.
SURVIVOR_ORDER = """
  total_amount DESC NULLS LAST, fare_amount DESC NULLS LAST, trip_distance DESC NULLS LAST,
  passenger_count DESC NULLS LAST, RatecodeID ASC NULLS LAST, store_and_fwd_flag ASC NULLS LAST,
  PULocationID ASC NULLS LAST, DOLocationID ASC NULLS LAST, payment_type ASC NULLS LAST,
  extra ASC NULLS LAST, mta_tax ASC NULLS LAST, tip_amount ASC NULLS LAST, tolls_amount ASC NULLS LAST,
  improvement_surcharge ASC NULLS LAST, congestion_surcharge ASC NULLS LAST, Airport_fee ASC NULLS LAST
"""

TRIP_KEY_SQL = "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime"


def dedup_sql(source: str) -> str:
    """One row per trip key of ``source`` (a table or a parenthesised query)."""
    return f"""
SELECT * EXCLUDE (__rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {TRIP_KEY_SQL} ORDER BY {SURVIVOR_ORDER}) AS __rn
  FROM {source}
) WHERE __rn = 1
"""


def bronze_of_sql(source: str) -> str:
    """Deduplicated rows of a raw source with pickup year and month."""
    return f"""
SELECT *, CAST(year(tpep_pickup_datetime) AS INTEGER) AS year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS month
FROM ({dedup_sql(source)})
"""


def silver_of_raw_sql(source: str) -> str:
    """Silver rows of a raw delivery: deduplicated, year and month derived, cleaned."""
    return f"SELECT * FROM ({bronze_of_sql(source)}) WHERE {SILVER_WHERE}"
