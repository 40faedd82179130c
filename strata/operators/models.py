"""Learned models over trips, trained and applied with Spark ML.

Feature engineering is built-in column expressions; training and scoring
are Spark ML estimators and transformers, distributed like any other plan.
Trip features are limited to what is known when a trip ends: distance,
duration, pickup hour, rate code and the two zones.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.dates import hour_of, minutes_between
from strata.schema import DROPOFF, PICKUP

FARE_FEATURES = ("trip_distance", "duration_min", "pickup_hour", "rate_code", "PULocationID", "DOLocationID")
DURATION_FEATURES = ("trip_distance", "pickup_hour", "PULocationID", "DOLocationID")


def trip_features(df: DataFrame) -> DataFrame:
    """Adds duration in minutes, pickup hour and a rate code with unknown as -1."""
    return df.withColumns({
        "duration_min": minutes_between(PICKUP, DROPOFF),
        "pickup_hour": hour_of(PICKUP).cast("double"),
        "rate_code": F.coalesce(F.col("RatecodeID"), F.lit(-1)).cast("double"),
    })


def gbt_pipeline(features, label: str, max_iter: int = 40, max_depth: int = 6, seed: int = 7) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(featuresCol="features", labelCol=label, predictionCol="prediction", maxIter=max_iter,
                       maxDepth=max_depth, maxBins=64, seed=seed)
    return Pipeline(stages=[assembler, gbt])


def train_fare_model(silver: DataFrame) -> PipelineModel:
    return gbt_pipeline(FARE_FEATURES, "fare_amount").fit(trip_features(silver))


def train_duration_model(silver: DataFrame) -> PipelineModel:
    return gbt_pipeline(DURATION_FEATURES, "duration_min").fit(trip_features(silver))


def predict(model: PipelineModel, df: DataFrame, output: str) -> DataFrame:
    return model.transform(trip_features(df)).withColumnRenamed("prediction", output)


def hourly_profiles(silver: DataFrame, zone: str = "PULocationID") -> DataFrame:
    """Per zone, the share of its trips in each pickup hour (a 24-long profile)."""
    counts = (silver.withColumn("__hour", hour_of(PICKUP)).groupBy(zone)
              .pivot("__hour", list(range(24))).agg(F.count(F.lit(1))))
    hours = [str(h) for h in range(24)]
    total = sum((F.coalesce(F.col(h), F.lit(0)) for h in hours), F.lit(0))
    return counts.select(zone, total.alias("trips"),
                         *[(F.coalesce(F.col(h), F.lit(0)) / total).alias(f"h{h}") for h in hours])


def cluster_profiles(profiles: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """K-means clusters of hourly profiles; returns zone, trips, cluster."""
    cols = [f"h{h}" for h in range(24)]
    assembler = VectorAssembler(inputCols=cols, outputCol="features")
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(assembler.transform(profiles))
    return model.transform(assembler.transform(profiles))


def robust_scores(df: DataFrame, group, measures, accuracy: int = 1000, min_group: int = 30,
                  least_share: float = 0.1) -> DataFrame:
    """Robust z-scores of each measure against the median and MAD of its group.

    A group with fewer than ``min_group`` rows is held against all rows
    instead. The spread is at least ``least_share`` of the median (or 0.1), so
    a group of equal values does not blow up small differences. Missing and
    NaN values get a NULL score; every row stays.

    Medians and deviations come from ``percentile_approx`` (a mergeable
    summary, partially aggregated before the shuffle, so a hot group does
    not land whole in one task); the per-group statistics are joined back
    on the group key.
    """
    group = list(group)
    df = df.withColumns({f"{m}__value": F.when(~F.isnan(m), F.col(m)) for m in measures})

    def medians(what: str) -> list:
        return [F.percentile_approx(f"{m}__{what}", 0.5, accuracy).alias(f"{m}__mid_{what}") for m in measures]

    def with_statistics(rows: DataFrame, what: str) -> DataFrame:
        overall = rows.agg(*medians(what)).first()
        own = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("__rows"), *medians(what))
        chosen = own.select(*(F.col(g).alias(f"__{g}") for g in group), *(
            F.when(F.col("__rows") >= min_group, F.col(c)).otherwise(F.lit(overall[c])).alias(c)
            for c in (f"{m}__mid_{what}" for m in measures)))
        same = [F.col(g).eqNullSafe(F.col(f"__{g}")) for g in group]
        return rows.join(chosen, same, "left").drop(*(f"__{g}" for g in group))

    scored = with_statistics(df, "value")
    scored = scored.withColumns({f"{m}__off": F.abs(F.col(f"{m}__value") - F.col(f"{m}__mid_value")) for m in measures})
    scored = with_statistics(scored, "off")
    for m in measures:
        spread = F.greatest(F.col(f"{m}__mid_off") * 1.4826, least_share * F.abs(F.col(f"{m}__mid_value")), F.lit(0.1))
        scored = scored.withColumn(f"{m}_score", F.col(f"{m}__off") / spread)
    return scored.drop(*[c for c in scored.columns if "__" in c])


def weekday_forecast(daily: DataFrame, start: str, days: int, weeks: int = 4) -> DataFrame:
    """Forecast by weekday: mean of the same weekday over the last ``weeks`` weeks.

    ``daily`` has one row per date (date, total_revenue), a small table.
    """
    recent = (daily.withColumn("__last", F.max("date").over(Window.partitionBy()))
              .where(F.col("date") > F.date_sub(F.col("__last"), 7 * weeks)))
    by_dow = recent.groupBy(F.dayofweek("date").alias("dow")).agg(F.avg("total_revenue").alias("forecast"),
                                                                   F.count(F.lit(1)).alias("basis_days"))
    spine = daily.sparkSession.range(1).select(F.explode(F.sequence(
        F.to_date(F.lit(start)), F.date_add(F.to_date(F.lit(start)), days - 1))).alias("date"))
    return spine.withColumn("dow", F.dayofweek("date")).join(by_dow, "dow", "left") \
        .select("date", "forecast", "basis_days")
