"""Differences between two copies of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.merge import few_keys


def differing_keys(stored: DataFrame, rebuilt: DataFrame, keys) -> DataFrame:
    """Keys whose rows are not the same, equally often, in both copies, and the columns that differ.

    NULLs are equal, and so are NaNs and zeros of either sign. Sums of row
    hashes, which do not depend on the order of rows and combine before the
    shuffle, first find the keys that differ. Only rows of those that both
    copies hold are compared column by column. ``changed_columns`` is NULL
    where a copy lacks the key.
    """
    columns = stored.columns
    keys = list(keys)

    def marked(copy: DataFrame, sign: int) -> DataFrame:
        # Adding zero turns -0.0 into 0.0.
        same = {f.name: F.col(f.name) + 0.0 for f in copy.schema.fields if f.dataType.typeName() in ("double", "float")}
        return copy.select(*columns).withColumns(same).withColumn("_sign", F.lit(sign))

    both = marked(stored, 1).unionByName(marked(rebuilt, -1))
    # Hashes skip NULLs, so these are hashed by their places.
    row = [F.xxhash64(*columns, *(F.col(c).isNull() for c in columns)), F.hash(*columns, *(F.col(c).isNull() for c in columns))]
    sums = [F.sum(F.col("_sign") * h.cast("decimal(20,0)")) for h in row]
    counts = [F.count_if(F.col("_sign") == 1).alias("stored_rows"), F.count_if(F.col("_sign") == -1).alias("rebuilt_rows")]
    differing = (both.groupBy(*keys).agg(*(s.alias(f"_sum{i}") for i, s in enumerate(sums)), *counts)
                 .where("_sum0 != 0 OR _sum1 != 0 OR stored_rows != rebuilt_rows").select(*keys, "stored_rows", "rebuilt_rows").checkpoint(eager=True))
    lacking = differing.where("stored_rows = 0 OR rebuilt_rows = 0").withColumn("changed_columns", F.lit(None).cast("array<string>"))
    shared = differing.where("stored_rows > 0 AND rebuilt_rows > 0").select(*keys)
    shared = F.broadcast(shared) if few_keys(shared) else shared
    suspects = both.alias("b").join(shared.alias("d"), [F.col(f"b.{k}").eqNullSafe(F.col(f"d.{k}")) for k in keys], "left_semi")

    def values(column: str, sign: int):
        # A set leaves NULLs out, so each value is wrapped.
        return F.array_sort(F.collect_set(F.when(F.col("_sign") == sign, F.struct(F.col(column).isNull().alias("none"), F.col(column).alias("value")))))

    compared = [c for c in columns if c not in keys]
    changed = F.array_compact(F.array(*(F.when(values(c, 1) != values(c, -1), F.lit(c)) for c in compared)))
    return lacking.unionByName(suspects.groupBy(*keys).agg(*counts, changed.alias("changed_columns")))
