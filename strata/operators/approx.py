"""Approximate and sampled aggregates for previews and monitoring at scale.

All are single-pass aggregates whose per-group state is a fixed-size sketch
(HyperLogLog++ for distinct counts, a Greenwald-Khanna summary for
quantiles) merged across tasks, so memory does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.schema import TRIP_KEY


def complete_key(keys=TRIP_KEY) -> Column:
    """The key as a struct, NULL when any part is NULL (so it is not counted)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return F.when(cond, F.struct(*keys))


def approx_distinct_keys(df: DataFrame, by: Column, keys=TRIP_KEY, rsd: float = 0.01) -> DataFrame:
    """Rows and estimated distinct complete keys per group (HyperLogLog++)."""
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("raw_rows"),
                              F.approx_count_distinct(complete_key(keys), rsd).cast("double").alias("approx_keys"))


def approx_quantiles(df: DataFrame, by: str, value: str, quantiles=(0.5, 0.9, 0.99),
                     accuracy: int = 10_000) -> DataFrame:
    """Exact row count and approximate quantiles of ``value`` per group.

    The result is always a value of the group; its rank error is at most
    ``1 / accuracy`` of the group size, and groups smaller than ``accuracy``
    are answered exactly.
    """
    q = F.percentile_approx(value, list(quantiles), accuracy)
    agg = df.groupBy(by).agg(F.count(F.lit(1)).alias("trip_count"), q.alias("__q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return agg.select(by, "trip_count", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.0095) -> DataFrame:
    """Values holding at least ``min_share`` of all rows, with counts and shares.

    Counting runs as a hash aggregate with map-side combining, whose state
    is one counter per distinct value per task: bounded for a bounded
    domain such as zone ids. The total comes from the same pass, as a window
    over the (small) per-value result.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).cast("double").alias("approx_count"))
    total = F.sum("approx_count").over(Window.partitionBy())
    shares = counts.withColumn("share", F.col("approx_count") / total)
    return shares.where(F.col("share") >= min_share)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int | None = None) -> DataFrame:
    """Each row kept independently with probability ``fraction``."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
