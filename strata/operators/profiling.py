"""Profiles of raw deliveries: column health and key duplication.

Every profile is a fixed number of aggregate passes whose partial
aggregation happens before any shuffle, so the cost is one scan per pass
and the shuffled data is bounded by the number of groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schema import TRIP_KEY

_FLOATING = (T.DoubleType, T.FloatType)


def _as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        # Not date_format, which would shift wall-clock times that the session's zone skips.
        return F.substring(c.cast("string"), 1, 19)
    return c.cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: null_count, nan_count, min_value, max_value (as text).

    One aggregate pass computes all four for every column; the single result
    row is then turned into one row per column. Values compare as their own
    type (NaN larger than every number) and are rendered afterwards.
    """
    aggs, entries = [], []
    for i, fld in enumerate(df.schema.fields):
        c = F.col(fld.name)
        floating = isinstance(fld.dataType, _FLOATING)
        aggs += [
            F.count_if(c.isNull()).alias(f"n{i}"),
            (F.count_if(F.isnan(c)) if floating else F.lit(0).cast("bigint")).alias(f"x{i}"),
            _as_text(F.min(c), fld.dataType).alias(f"lo{i}"),
            _as_text(F.max(c), fld.dataType).alias(f"hi{i}"),
        ]
        entries.append(F.struct(F.lit(fld.name).alias("column_name"), F.col(f"n{i}").alias("null_count"),
                                F.col(f"x{i}").alias("nan_count"), F.col(f"lo{i}").alias("min_value"),
                                F.col(f"hi{i}").alias("max_value")))
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def _complete(keys) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def duplicate_key_stats(df: DataFrame, keys=TRIP_KEY) -> DataFrame:
    """One row: row_count, distinct_keys, repeated_keys, surplus_rows, null_key_rows.

    ``distinct_keys`` groups NULL key parts together; ``repeated_keys`` counts
    keys without NULL parts that occur more than once.
    """
    keys = list(keys)
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    complete = _complete(keys)
    agg = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
        F.count_if(complete & (F.col("n") > 1)).cast("bigint").alias("repeated_keys"),
        F.coalesce(F.sum(F.when(~complete, F.col("n"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
    )
    return agg.select("row_count", "distinct_keys", "repeated_keys",
                      (F.col("row_count") - F.col("distinct_keys")).alias("surplus_rows"), "null_key_rows")


def duplicate_key_report(df: DataFrame, keys=TRIP_KEY, amount: str = "total_amount") -> DataFrame:
    """Every key (without NULL parts) sent more than once, and how its copies differ.

    Columns: the key, row_count, distinct_rows (whole rows, NULLs equal),
    min_total, max_total, has_void (some amount is the exact negation of
    another row's non-zero amount).

    Three aggregations, each partially aggregated map-side: whole rows, then
    (key, |amount|) to find charge/reversal pairs without comparing rows
    pairwise, then the key. A stuck meter's key is reduced before each
    shuffle instead of being gathered into one task.
    """
    keys = list(keys)
    rows = df.where(_complete(keys)).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    amt = F.col(amount)
    magnitude = F.abs(amt).alias("__abs")
    by_magnitude = rows.groupBy(*keys, magnitude).agg(
        F.sum("__n").alias("__rows"), F.count(F.lit(1)).alias("__distinct"),
        F.min(amount).alias("__min"), F.max(amount).alias("__max"),
    )
    pair = (F.col("__abs").isNotNull() & ~F.isnan("__abs") & (F.col("__abs") != 0)
            & (F.col("__min") < 0) & (F.col("__max") > 0))
    per_key = by_magnitude.groupBy(*keys).agg(
        F.sum("__rows").cast("bigint").alias("row_count"),
        F.sum("__distinct").cast("bigint").alias("distinct_rows"),
        F.min("__min").alias("min_total"),
        F.max("__max").alias("max_total"),
        F.bool_or(F.coalesce(pair, F.lit(False))).alias("has_void"),
    )
    return per_key.where(F.col("row_count") > 1)
