"""Upsert (MERGE) of a batch into a table on a key, as DataFrame algebra.

Semantics follow ``MERGE ... WHEN MATCHED UPDATE SET * WHEN NOT MATCHED
INSERT *``: every target row whose key matches a batch row is replaced whole
by that batch row (NULLs included), unmatched batch rows are inserted and
unmatched target rows stay. Nothing is deleted.

Keys compare with ``=`` by default, so a key holding a NULL never matches
and such batch rows are inserted again on every run; ``null_safe=True``
compares with ``<=>`` and makes a repeated merge change nothing.

Plan: one full outer equi-join of target and batch on the key (sort-merge,
or a broadcast of the batch when adaptive execution measures it small), then
a projection choosing the batch side where it exists. The batch must be
unique on the key; ``check_unique_keys`` enforces that before a stored merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_T = "__merge_target"
_B = "__merge_batch"
_T_ROW = "__merge_target_row"
_B_ROW = "__merge_batch_row"
ORIGIN = "merge_origin"

# Keys that are sent to every executor at most.
FEW_KEYS = 1_000_000


def _key_condition(keys, null_safe: bool) -> Column:
    cond = None
    for k in keys:
        left, right = F.col(f"{_T}.{k}"), F.col(f"{_B}.{k}")
        part = left.eqNullSafe(right) if null_safe else left == right
        cond = part if cond is None else cond & part
    return cond


def _joined(target: DataFrame, batch: DataFrame, keys, null_safe: bool):
    cols = target.columns
    if sorted(batch.columns) != sorted(cols):
        raise ValueError(f"batch columns {batch.columns} differ from target columns {cols}")
    t = target.withColumn(_T_ROW, F.lit(True)).alias(_T)
    b = batch.select(*cols).withColumn(_B_ROW, F.lit(True)).alias(_B)
    joined = t.join(b, _key_condition(list(keys), null_safe), "full_outer")
    return joined, cols, F.col(f"{_B}.{_B_ROW}").isNotNull(), F.col(f"{_T}.{_T_ROW}").isNotNull()


def upsert(target: DataFrame, batch: DataFrame, keys, null_safe: bool = False) -> DataFrame:
    """The table after merging ``batch`` into ``target`` on ``keys``."""
    joined, cols, hit, _ = _joined(target, batch, keys, null_safe)
    return joined.select(*[F.when(hit, F.col(f"{_B}.{c}")).otherwise(F.col(f"{_T}.{c}")).alias(c) for c in cols])


def unmatched(target: DataFrame, batch: DataFrame, keys, null_safe: bool = False) -> tuple[DataFrame, bool]:
    """Target rows whose key equals no batch key, and whether they stayed in place, as in most merges.

    Whole rows need not be shuffled if a few keys tell which of them stay:
    those of a small batch, or those that a large one lacks.
    """
    target, given = target.alias(_T), batch.select(*keys)
    match = _key_condition(list(keys), null_safe)
    if few_keys(given):
        return target.join(F.broadcast(given).alias(_B), match, "left_anti"), True
    whole = F.lit(True)
    for k in () if null_safe else keys:
        whole = whole & F.col(k).isNotNull()
    lacking = target.where(whole).select(*keys).alias(_T).join(given.alias(_B), match, "left_anti").checkpoint(eager=True)
    if not few_keys(lacking):
        return target.join(given.alias(_B), match, "left_anti"), False
    return target.where(~whole).unionByName(target.where(whole).join(F.broadcast(lacking).alias(_B), match, "left_semi")), True


def unmatched_if_single(target: DataFrame, batch: DataFrame, keys) -> tuple[DataFrame, bool] | None:
    """``unmatched`` for a NULL-safe merge, or None if a batch row would replace several target rows.

    One pass over the keys of both sides finds those that the batch lacks and
    those that it would replace more than once.
    """
    target, given = target.alias(_T), batch.select(*keys)
    match = _key_condition(list(keys), True)
    if few_keys(given):
        hit = target.join(F.broadcast(given).alias(_B), match, "left_semi")
        return unmatched(target, batch, keys, True) if duplicate_key_rows(hit, keys).isEmpty() else None
    noted = (target.select(*keys, F.lit(1).alias(_T_ROW), F.lit(0).alias(_B_ROW))
             .unionByName(given.withColumns({_T_ROW: F.lit(0), _B_ROW: F.lit(1)}))
             .groupBy(*keys).agg(F.sum(_T_ROW).alias(_T_ROW), F.max(_B_ROW).alias(_B_ROW))
             .where((F.col(_B_ROW) == 0) | (F.col(_T_ROW) > 1)).checkpoint(eager=True))
    if not noted.where(F.col(_B_ROW) == 1).isEmpty():
        return None
    lacking = noted.select(*keys)
    if not few_keys(lacking):
        return target.join(given.alias(_B), match, "left_anti"), False
    return target.join(F.broadcast(lacking).alias(_B), match, "left_semi"), True


def few_keys(keys: DataFrame) -> bool:
    """Whether keys fit into every executor's memory."""
    return keys.limit(FEW_KEYS + 1).count() <= FEW_KEYS


def upsert_tagged(target: DataFrame, batch: DataFrame, keys, null_safe: bool = False) -> DataFrame:
    """The merged rows plus ``merge_origin``: inserted, updated, unchanged or untouched.

    ``updated`` and ``unchanged`` tell matched rows apart by comparing every
    column NULL-safely.
    """
    joined, cols, hit, was_there = _joined(target, batch, keys, null_safe)
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"{_T}.{c}").eqNullSafe(F.col(f"{_B}.{c}"))
    origin = (F.when(hit & ~was_there, "inserted")
              .when(hit & same, "unchanged")
              .when(hit, "updated")
              .otherwise("untouched"))
    picked = [F.when(hit, F.col(f"{_B}.{c}")).otherwise(F.col(f"{_T}.{c}")).alias(c) for c in cols]
    return joined.select(*picked, origin.alias(ORIGIN))


def matched_rows(target: DataFrame, batch: DataFrame, keys, null_safe: bool = False) -> DataFrame:
    """Target rows whose key matches some batch key (a semi-join)."""
    t = target.alias(_T)
    b = batch.select(*keys).alias(_B)
    return t.join(b, _key_condition(list(keys), null_safe), "left_semi")


def duplicate_key_rows(df: DataFrame, keys) -> DataFrame:
    """Keys (NULL parts grouping together) that occur more than once."""
    return df.groupBy(*keys).count().where(F.col("count") > 1)


def check_unique_keys(df: DataFrame, keys, null_safe: bool = True) -> None:
    """Raise when a batch holds a key twice: the merge would be ambiguous.

    With plain equality a key holding a NULL never matches, so only keys
    without NULL parts need to be unique.
    """
    if not null_safe:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    dup = duplicate_key_rows(df, keys).limit(5).collect()
    if dup:
        raise ValueError(f"batch is not unique on {list(keys)}; e.g. {[tuple(r)[:-1] for r in dup]}")
