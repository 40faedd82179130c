"""Model jobs: fare and duration regression, demand clusters, anomalies, forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import work_dir
from strata.functions.dates import minutes_between
from strata.operators import marts as M
from strata.operators import models
from strata.operators.cleaning import clean
from strata.operators.dedup import derive_year_month
from strata.plans.reports import REPORTING_END
from strata.schema import DROPOFF, PICKUP, TRIP_KEY
from strata.sources.tables import TripTables


def fare_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fare model on stored silver trips, store it, score a later delivery's valid trips."""
    tables = TripTables(spark, data_dir)
    model = models.train_fare_model(clean(tables.bronze_trips()))
    path = f"{work_dir(spark, 'fare-model')}/model"
    model.write().save(path)
    scoring = clean(derive_year_month(tables.raw("trip_redelivery")))
    scored = models.predict(type(model).load(path), scoring, "predicted_fare")
    return scored.select(*TRIP_KEY, "fare_amount", "predicted_fare")


def trip_duration_model(spark: SparkSession, data_dir: str, held_out_month: int = 3) -> DataFrame:
    """Predict trip duration (minutes) of every valid trip from zones, hour and distance.

    Fitted on silver rows of pickups before ``held_out_month``; ``fitted_on``
    tells these from the later trips, whose predictions are out of time.
    """
    silver = clean(TripTables(spark, data_dir).bronze_trips())
    earlier = F.col("month") < held_out_month
    model = models.train_duration_model(silver.where(earlier))
    scored = models.predict(model, silver, "predicted_duration_min")
    return scored.select(*TRIP_KEY, "PULocationID", "DOLocationID", "trip_distance",
                         F.col("duration_min"), "predicted_duration_min", earlier.alias("fitted_on"))


def pickup_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickup zones by the hourly profile of their valid trips."""
    from strata.plans.raw_reports import silver_of_raw
    silver = silver_of_raw(TripTables(spark, data_dir).trip_records())
    profiles = models.hourly_profiles(silver)
    clustered = models.cluster_profiles(profiles)
    peak = F.array_position(F.array(*[F.col(f"h{h}") for h in range(24)]),
                            F.array_max(F.array(*[F.col(f"h{h}") for h in range(24)]))) - 1
    return clustered.select("PULocationID", "trips", F.col("cluster").cast("int"), peak.cast("int").alias("peak_hour"))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust z-scores of fare, distance and duration against trips of the same zone pair."""
    raw = TripTables(spark, data_dir).trip_records()
    # Rows with a missing time keep a NULL duration and are scored on the rest.
    base = raw.withColumn("duration_min", minutes_between(PICKUP, DROPOFF))
    measures = ("fare_amount", "trip_distance", "duration_min")
    scored = models.robust_scores(base, ("PULocationID", "DOLocationID"), measures)
    score = F.greatest(*[F.coalesce(F.col(f"{m}_score"), F.lit(0.0)) for m in measures])
    return scored.select(*TRIP_KEY, "PULocationID", "DOLocationID", *measures,
                         *[f"{m}_score" for m in measures], score.alias("anomaly_score"))


def daily_revenue_forecast(spark: SparkSession, data_dir: str, horizon_days: int = 14) -> DataFrame:
    """Forecast daily revenue for the days after the reporting period.

    The fresh daily mart from stored bronze, completed with stored mart days
    it lacks, feeds a same-weekday mean of the last four weeks.
    """
    tables = TripTables(spark, data_dir)
    fresh = M.revenue_by_day(M.mart_grain(clean(tables.bronze_trips())))
    stored = tables.gold_revenue_by_day()
    daily = fresh.unionByName(stored.join(fresh.select("date"), "date", "left_anti")) \
        .where(F.col("total_revenue").isNotNull() & ~F.isnan("total_revenue"))
    start = F.date_add(F.to_date(F.lit(REPORTING_END)), 1)
    return models.weekday_forecast(daily, spark.range(1).select(start).first()[0].isoformat(), horizon_days)
