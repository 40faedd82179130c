"""Deduplication of trips on their key.

Trip deliveries resend rows: exact repeats, voids with negated amounts and
stuck meters that send many rows under one key. ``dedup_by_key`` keeps one
row per key, chosen by a deterministic survivor order, so reruns and
different input splits give the same layer.

Plan: ``row_number() == 1`` over a window partitioned by the key. Spark
turns the filter into a partial ``WindowGroupLimit`` before the shuffle, so
each map task sends at most one row per key: a key holding a third of all
rows is reduced map-side instead of landing whole in one reducer.

``dedup_in_order`` deals rows out by ranges of the pickup instead, so that the
result can be written by pickup month without moving it a second time. Only
the few keys with very many rows go the way above.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.dates import month_of, year_of
from strata.functions.ordering import survivor_order
from strata.schema import PICKUP, SURVIVOR_PRIORITY, TRIP_KEY

_RANK = "__survivor_rank"

# A key seen this often in such a share of the rows has about 100,000 rows.
_LOOKED_AT = 0.001
_OFTEN = 100

# A task sorts all its rows, so that its memory grows with them.
_ROWS_A_TASK = 1_000_000


def dedup_by_key(df: DataFrame, keys=TRIP_KEY, priority=SURVIVOR_PRIORITY) -> DataFrame:
    """One row per distinct key (NULL key parts group together)."""
    keys = list(keys)
    window = Window.partitionBy(*keys).orderBy(*survivor_order(df.schema, keys, priority))
    return df.withColumn(_RANK, F.row_number().over(window)).where(F.col(_RANK) == 1).drop(_RANK)


def frequent_keys(df: DataFrame, keys) -> DataFrame | None:
    """Keys with very many rows, as estimated from a sample; None if there are none. At most one for 100,000 rows."""
    found = df.select(*keys).sample(_LOOKED_AT, seed=1).groupBy(*keys).count().where(F.col("count") >= _OFTEN).select(*keys)
    rows = found.collect()
    return df.sparkSession.createDataFrame(rows, found.schema) if rows else None


def enough_tasks(df: DataFrame) -> list[int]:
    """How many tasks to deal the rows out to, if the session's shuffles have too few; else nothing."""
    needed = df.count() // _ROWS_A_TASK + 1
    return [needed] if needed > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []


def dedup_in_order(df: DataFrame, keys=TRIP_KEY, priority=SURVIVOR_PRIORITY) -> DataFrame:
    """The rows of ``dedup_by_key``, with near pickups in the same task."""
    ranges = [*enough_tasks(df), *sorted(keys, key=lambda k: k != PICKUP)]
    frequent = frequent_keys(df, keys)
    if frequent is None:
        return dedup_by_key(df.repartitionByRange(*ranges), keys, priority)
    same = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
    rare, often = (df.alias("a").join(F.broadcast(frequent).alias("b"), same, how) for how in ("left_anti", "left_semi"))
    return dedup_by_key(rare.repartitionByRange(*ranges), keys, priority).unionByName(dedup_by_key(often, keys, priority))


def derive_year_month(df: DataFrame, ts: str = PICKUP) -> DataFrame:
    """Add ``year`` and ``month`` of ``ts``, keeping every row and column."""
    return df.withColumns({"year": year_of(ts), "month": month_of(ts)})


def bronze_batch(raw: DataFrame, keys=TRIP_KEY, in_order: bool = False) -> DataFrame:
    """The bronze transform: pickup year and month, then one row per trip key, on request with near pickups in the same task."""
    return derive_year_month((dedup_in_order if in_order else dedup_by_key)(raw, keys))
