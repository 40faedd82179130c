"""Jobs over the live trip feed, whose later messages correct earlier ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.config import work_dir
from strata.functions.rules import passes_all
from strata.operators.cleaning import clean
from strata.operators.dedup import derive_year_month
from strata.plans.sql_fragments import SILVER_OF_BRONZE_SQL, SILVER_WHERE, TRIP_KEY_SQL
from strata.plans.store import TripStore
from strata.schema import PICKUP, RAW_TRIP_SCHEMA, TRIP_KEY
from strata.sources.layers import PartitionedLayer, partition_match
from strata.sources.tables import TripTables

ARRIVAL = ("received_at", "message_id")


def trip_versions(feed: DataFrame) -> DataFrame:
    """Every distinct statement of each trip, with the time from which and until which it held.

    A message that repeats the one before it continues that version. NULL key
    parts are equal, and so are NULLs, NaNs and zeros of either sign in the
    comparison. All windows share one shuffle and one sort on the trip key.
    """
    trip = RAW_TRIP_SCHEMA.fieldNames()
    in_order = Window.partitionBy(*TRIP_KEY).orderBy(*ARRIVAL)
    stated = F.struct(*trip)
    messages = feed.select(
        *trip, *ARRIVAL, F.row_number().over(in_order).alias("_nth"),
        F.count("*").over(Window.partitionBy(*TRIP_KEY)).alias("_messages"),
        F.lag(stated).over(in_order).eqNullSafe(stated).alias("_repeats"))
    return messages.where(~F.col("_repeats")).select(
        *trip, F.row_number().over(in_order).alias("version"), F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(in_order).alias("valid_to"),
        (F.coalesce(F.lead("_nth").over(in_order), F.col("_messages") + 1) - F.col("_nth")).alias("message_count"))


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of each trip of the feed, so that past revenue can be reproduced."""
    path = f"{work_dir(spark, 'trip-versions')}/history"
    versions = trip_versions(TripTables(spark, data_dir).trip_feed())
    versions.write.parquet(path)
    return spark.read.schema(versions.schema).parquet(path)


_FIRST = "lag(message_id) OVER w IS NULL"
_CHANGED = " OR ".join(f"lag({c}) OVER w IS DISTINCT FROM {c}" for c in RAW_TRIP_SCHEMA.fieldNames())

TRIP_VERSION_HISTORY_SQL = f"""
WITH marked AS (
  SELECT *, CAST({_FIRST} OR {_CHANGED} AS INTEGER) AS starts FROM trip_feed
  WINDOW w AS (PARTITION BY {TRIP_KEY_SQL} ORDER BY received_at, message_id)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY {TRIP_KEY_SQL} ORDER BY received_at, message_id) AS version FROM marked),
counted AS (
  SELECT *, count(*) OVER (PARTITION BY {TRIP_KEY_SQL}, version) AS message_count FROM numbered)
SELECT {", ".join(RAW_TRIP_SCHEMA.fieldNames())}, CAST(version AS INTEGER) AS version, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY {TRIP_KEY_SQL} ORDER BY version) AS valid_to, message_count
FROM counted WHERE starts = 1
"""


def last_statements(feed: DataFrame, silver: PartitionedLayer) -> DataFrame:
    """The last message of each trip with the columns of silver, and whether it is ``_valid``."""
    latest_first = Window.partitionBy(*TRIP_KEY).orderBy(*(F.desc(c) for c in ARRIVAL))
    last = derive_year_month(feed).withColumn("_nth", F.row_number().over(latest_first)).where("_nth = 1")
    return last.select(*silver.schema.fieldNames(), F.coalesce(passes_all(last.schema), F.lit(False)).alias("_valid"))


def _same_trip(left: str, right: str) -> list:
    return [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in TRIP_KEY]


def _touched(silver: PartitionedLayer, trips: DataFrame) -> list[tuple]:
    """The partitions that may hold any of the trips."""
    months = derive_year_month(trips.select(PICKUP)).where(F.col(PICKUP).isNotNull())
    return list({*silver.touched_partitions(months), *silver.strays()})


def _replace_trips(silver: PartitionedLayer, trips: DataFrame, rows: DataFrame, touched: list[tuple], stage_path: str) -> None:
    """Put ``rows`` in place of all stored rows of ``trips``; only partitions that may hold them are read and written."""
    others = silver.read().where(partition_match(touched, silver.partition_by)).alias("s").join(
        trips.alias("t"), _same_trip("s", "t"), "left_anti")
    silver.replace(others.unionByName(rows), touched, stage_path)


def revenue_of_days(silver: DataFrame, trips: str, revenue: str) -> DataFrame:
    return silver.groupBy(F.to_date(PICKUP).alias("date")).agg(F.count("*").alias(trips), F.sum("total_amount").alias(revenue))


def _figures(spark: SparkSession, stage_path: str, figures: DataFrame | None = None) -> DataFrame:
    """Figures kept beside a stage, so that a repeat after a stop reports the same ones."""
    path = f"{stage_path}-figures"
    if figures is not None:
        figures.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def apply_corrections(silver: PartitionedLayer, feed: DataFrame, stage_path: str) -> DataFrame:
    """Let the last message of each trip replace, add or withdraw it in silver; the change of each day's revenue.

    NULL key parts are equal. All stored rows of a trip go when it is
    replaced or withdrawn. Applying the same feed again changes nothing. Only
    partitions that the feed's trips can lie in are rewritten. They are stored
    at ``stage_path`` first: a call that repeats a stopped one with the same
    path finishes it and returns the same report.
    """
    if not silver.finish(stage_path):
        last = last_statements(feed, silver).checkpoint(eager=True)
        touched = _touched(silver, last)
        known = (silver.read().where(partition_match(touched, silver.partition_by))
                 .select(*TRIP_KEY).distinct().withColumn("_stored", F.lit(True)))
        counts = (last.alias("l").join(known.alias("k"), _same_trip("l", "k"), "left")
                  .select(F.to_date(f"l.{PICKUP}").alias("date"), "_valid", F.col("_stored").isNotNull().alias("_stored"))
                  .groupBy("date").agg(F.count_if(F.expr("_valid AND NOT _stored")).alias("added"),
                                       F.count_if(F.expr("_valid AND _stored")).alias("replaced"),
                                       F.count_if(F.expr("NOT _valid AND _stored")).alias("withdrawn")))
        before = revenue_of_days(silver.read(), "trips_before", "revenue_before")
        _figures(silver.spark, stage_path, before.join(counts, "date", "full_outer"))
        _replace_trips(silver, last, last.where("_valid").drop("_valid"), touched, stage_path)

    after = revenue_of_days(silver.read(), "trips_after", "revenue_after")
    return (_figures(silver.spark, stage_path).join(after, "date", "full_outer").where("trips_before > 0 OR trips_after > 0")
            .select("date", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("added", "replaced", "withdrawn")),
                    "revenue_before", "revenue_after"))


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed's corrections to stored silver and report how each day's revenue is restated."""
    tables = TripTables(spark, data_dir)
    store = TripStore(spark, work_dir(spark, "restatement"))
    store.silver.overwrite(clean(tables.bronze_trips()))
    return apply_corrections(store.silver, tables.trip_feed(), store.stage_path("corrections"))


_SAME_TRIP = " AND ".join(f"s.{k} IS NOT DISTINCT FROM l.{k}" for k in TRIP_KEY)

REVENUE_RESTATEMENT_SQL = f"""
WITH s AS ({SILVER_OF_BRONZE_SQL}),
l AS (SELECT *, coalesce({SILVER_WHERE}, false) AS valid FROM (
        SELECT *, year(tpep_pickup_datetime) AS year, month(tpep_pickup_datetime) AS month FROM trip_feed
        QUALIFY row_number() OVER (PARTITION BY {TRIP_KEY_SQL} ORDER BY received_at DESC, message_id DESC) = 1)),
changes AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS date, valid, EXISTS (SELECT 1 FROM s WHERE {_SAME_TRIP}) AS known FROM l),
counts AS (SELECT date, count(*) FILTER (valid AND NOT known) AS added, count(*) FILTER (valid AND known) AS replaced,
                  count(*) FILTER (NOT valid AND known) AS withdrawn FROM changes GROUP BY date),
before AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS date, sum(total_amount) AS revenue FROM s GROUP BY 1),
after AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS date, sum(total_amount) AS revenue FROM (
            SELECT tpep_pickup_datetime, total_amount FROM s WHERE NOT EXISTS (SELECT 1 FROM l WHERE {_SAME_TRIP})
            UNION ALL SELECT tpep_pickup_datetime, total_amount FROM l WHERE valid) GROUP BY 1)
SELECT date, coalesce(added, 0), coalesce(replaced, 0), coalesce(withdrawn, 0), before.revenue, after.revenue
FROM before FULL JOIN after USING (date) LEFT JOIN counts USING (date)
"""


def withdraw_delivery(silver: PartitionedLayer, base: DataFrame, feed: DataFrame, withdrawn: Column, stage_path: str) -> DataFrame:
    """Take the messages that ``withdrawn`` selects back out of silver; trips and revenue of each day before and after.

    ``silver`` holds ``base`` with the whole ``feed`` applied. Only trips that
    the withdrawn messages state can change: each returns to its last other
    message, or to its rows in ``base`` if there is none. Withdrawing twice
    changes nothing more, and a repeat after a stop finishes the step.
    """
    if not silver.finish(stage_path):
        _figures(silver.spark, stage_path, revenue_of_days(silver.read(), "trips_before", "revenue_before"))
        trips = feed.where(withdrawn).select(*TRIP_KEY).distinct().checkpoint(eager=True)
        others = feed.where(~withdrawn).alias("f").join(trips.alias("t"), _same_trip("f", "t"), "left_semi")
        last = last_statements(others, silver).checkpoint(eager=True)
        unstated = trips.alias("t").join(last.alias("l"), _same_trip("t", "l"), "left_anti")
        original = base.alias("b").join(unstated.alias("u"), _same_trip("b", "u"), "left_semi").select(*silver.schema.fieldNames())
        # The original rows may lie in other partitions than their pickup gives.
        original = original.checkpoint(eager=True)
        touched = list({*_touched(silver, trips), *silver.touched_partitions(original)})
        _replace_trips(silver, trips, last.where("_valid").drop("_valid").unionByName(original), touched, stage_path)
    after = revenue_of_days(silver.read(), "trips_after", "revenue_after")
    return (_figures(silver.spark, stage_path).join(after, "date", "full_outer")
            .select("date", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("trips_before", "trips_after")), "revenue_before", "revenue_after"))


def delivery_withdrawal(spark: SparkSession, data_dir: str, received_on: str = "2024-02-01") -> DataFrame:
    """Take back what the feed delivered on one date after it was merged, as if it had never come."""
    tables = TripTables(spark, data_dir)
    store, base, feed = TripStore(spark, work_dir(spark, "withdrawal")), clean(tables.bronze_trips()), tables.trip_feed()
    store.silver.overwrite(base)
    apply_corrections(store.silver, feed, store.stage_path("corrections"))
    return withdraw_delivery(store.silver, base, feed, F.to_date("received_at") == F.lit(received_on).cast("date"), store.stage_path("withdrawal"))


def _silver_after_sql(messages: str) -> str:
    """Silver of the stored bronze table with some messages of the feed applied."""
    last = f"""SELECT *, year(tpep_pickup_datetime) AS year, month(tpep_pickup_datetime) AS month FROM trip_feed WHERE {messages}
               QUALIFY row_number() OVER (PARTITION BY {TRIP_KEY_SQL} ORDER BY received_at DESC, message_id DESC) = 1"""
    return f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS date, count(*) AS trips, sum(total_amount) AS revenue FROM (
  SELECT tpep_pickup_datetime, total_amount FROM ({SILVER_OF_BRONZE_SQL}) s WHERE NOT EXISTS (SELECT 1 FROM ({last}) l WHERE {_SAME_TRIP})
  UNION ALL SELECT tpep_pickup_datetime, total_amount FROM ({last}) WHERE {SILVER_WHERE}) GROUP BY 1"""


DELIVERY_WITHDRAWAL_SQL = f"""
WITH before AS ({_silver_after_sql("true")}), after AS ({_silver_after_sql("CAST(received_at AS DATE) <> DATE '2024-02-01'")})
SELECT date, coalesce(before.trips, 0), coalesce(after.trips, 0), before.revenue, after.revenue FROM before FULL JOIN after USING (date)
"""
