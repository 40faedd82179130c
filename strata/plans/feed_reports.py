"""Reports over the live trip feed: past states of revenue, silences and distinct trips.

All of them first reduce the messages, before any shuffle, to what one day or
hour needs. What follows grows with the calendar and not with the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.config import work_dir
from strata.functions.dates import date_of, wall_seconds
from strata.functions.rules import passes_all
from strata.operators.dedup import derive_year_month
from strata.plans.sql_fragments import SILVER_WHERE, TRIP_KEY_SQL
from strata.schema import PICKUP, TRIP_KEY
from strata.sources.tables import TripTables

#: A feed is silent if nothing arrives for this many seconds.
SILENCE = 3600
#: Binary logarithm of a sketch's size; estimates are off by 0.8 % typically.
SKETCH_SIZE = 14


def known_revenue(feed: DataFrame) -> DataFrame:
    """Trips and revenue per pickup date as known at the end of each day with messages.

    Only a trip's last message of a day can hold beyond that day. It holds
    until the next day on which the trip is stated again, so each trip counts
    once for every stretch of days, not once for every day.
    """
    feed = derive_year_month(feed)
    arrival = date_of("received_at")
    stated = F.struct(F.coalesce(passes_all(feed.schema), F.lit(False)).alias("valid"), F.col("total_amount"))
    last = feed.groupBy(*TRIP_KEY, arrival.alias("_from")).agg(F.max_by(stated, F.struct("received_at", "message_id")).alias("_last"))
    until = F.lead("_from").over(Window.partitionBy(*TRIP_KEY).orderBy("_from"))
    stretches = (last.select(date_of(PICKUP).alias("date"), "_from", until.alias("_until"), "_last.*").where("valid")
                 .groupBy("date", "_from", "_until").agg(F.count("*").alias("_trips"), F.sum("total_amount").alias("_revenue")))
    days = feed.agg(F.collect_set(arrival).alias("days")).scalar()
    return (stretches.withColumn("_days", days)
            .withColumn("known_on", F.explode(F.filter("_days", lambda d: (d >= F.col("_from")) & F.coalesce(d < F.col("_until"), F.lit(True)))))
            .groupBy("known_on", "date").agg(F.sum("_trips").alias("trip_count"), F.sum("_revenue").alias("total_revenue")))


def revenue_as_known_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue as it stood at the end of any past date, to reproduce and explain an old report."""
    return known_revenue(TripTables(spark, data_dir).trip_feed())


REVENUE_AS_KNOWN_ON_SQL = f"""
WITH days AS (SELECT DISTINCT CAST(received_at AS DATE) AS known_on FROM trip_feed),
state AS (
  SELECT known_on, f.*, year(tpep_pickup_datetime) AS year, month(tpep_pickup_datetime) AS month
  FROM days JOIN trip_feed f ON CAST(f.received_at AS DATE) <= known_on
  QUALIFY row_number() OVER (PARTITION BY known_on, {TRIP_KEY_SQL} ORDER BY received_at DESC, message_id DESC) = 1)
SELECT known_on, CAST(tpep_pickup_datetime AS DATE) AS date, count(*) AS trip_count, sum(total_amount) AS total_revenue
FROM state WHERE {SILVER_WHERE} GROUP BY 1, 2
"""


def silences(feed: DataFrame, source: str, seconds: int = SILENCE) -> DataFrame:
    """Periods of at least ``seconds`` in which a source sent nothing, up to the end of the whole feed.

    Messages within one slice of that length are closer together, so only the
    first and last of each slice are compared. Rows without a source count for
    the end of the feed alone.
    """
    slices = (feed.groupBy(source, F.floor(wall_seconds("received_at") / seconds).alias("_slice"))
              .agg(F.min("received_at").alias("_first"), F.max("received_at").alias("silent_from")))
    end = slices.agg(F.max("silent_from").alias("end")).scalar()
    following = F.lead("_first").over(Window.partitionBy(source).orderBy("_slice"))
    length = wall_seconds(F.coalesce("silent_until", "_end")) - wall_seconds("silent_from")
    return (slices.where(F.col(source).isNotNull()).select(source, "silent_from", following.alias("silent_until"))
            .withColumn("_end", end).withColumn("silent_seconds", length.cast("long"))
            .where(F.col("silent_seconds") >= seconds).drop("_end"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """When a vendor's feed was silent, so that missing revenue is noticed before a day is closed."""
    return silences(TripTables(spark, data_dir).trip_feed(), "VendorID")


FEED_OUTAGES_SQL = """
WITH gaps AS (SELECT VendorID, received_at AS silent_from, lead(received_at) OVER (PARTITION BY VendorID ORDER BY received_at, message_id) AS silent_until
              FROM trip_feed WHERE VendorID IS NOT NULL),
measured AS (SELECT *, date_diff('second', silent_from, coalesce(silent_until, (SELECT max(received_at) FROM trip_feed))) AS silent_seconds FROM gaps)
SELECT * FROM measured WHERE silent_seconds >= 3600
"""


def _trip_hash() -> Column:
    return F.xxhash64(*TRIP_KEY, *(F.col(k).isNull() for k in TRIP_KEY))  # hashing skips NULLs, which would mix keys up


def summarise_days(feed: DataFrame) -> DataFrame:
    """Per day of arrival, the number of messages and a sketch of the trips among them; summaries of days can be merged."""
    return feed.groupBy(date_of("received_at").alias("day")).agg(
        F.count("*").alias("messages"), F.hll_sketch_agg(_trip_hash(), SKETCH_SIZE).alias("trips"))


def trips_of_periods(days: DataFrame) -> DataFrame:
    """Messages and estimated distinct trips of every period, from the summaries of its days alone."""
    so_far = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    starts = days.agg(F.collect_set("day").alias("starts")).scalar()
    return (days.withColumn("_starts", starts).withColumn("first_day", F.explode(F.filter("_starts", lambda d: d <= F.col("day"))))
            .select("first_day", F.col("day").alias("last_day"), F.sum("messages").over(so_far).alias("messages"),
                    F.hll_sketch_estimate(F.hll_union_agg("trips").over(so_far)).cast("double").alias("approx_trips")))


def distinct_trips_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one summary per day of the feed, then estimate the distinct trips of every period from them."""
    path = f"{work_dir(spark, 'distinct-trips')}/days"
    summaries = summarise_days(TripTables(spark, data_dir).trip_feed())
    summaries.write.parquet(path)
    return trips_of_periods(spark.read.schema(summaries.schema).parquet(path))
