"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.config import work_dir


CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_noted: list[list[str]] = []


@contextmanager
def noting_tables() -> Iterator[list[str]]:
    """Collect the paths of all working tables that ``stored`` writes meanwhile."""
    _noted.append([])
    try:
        yield _noted[-1]
    finally:
        _noted.pop()


def remove_tables(spark: SparkSession, paths: list[str]) -> None:
    """Delete working tables that this run noted and nothing reads any more; the list is emptied."""
    while paths:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(paths.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared working folder and read it back.

    Later steps then see one fixed result: nothing is computed twice, and a
    lost executor cannot make two readers see different rows.
    """
    spark = df.sparkSession
    path = work_dir(spark, label)
    for noted in _noted:
        noted.append(path)
    before = spark.conf.get(CLEAN_SHUFFLES, None)
    spark.conf.set(CLEAN_SHUFFLES, "true")  # nothing reads the shuffle files of this write again
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before) if before is not None else spark.conf.unset(CLEAN_SHUFFLES)
    return spark.read.schema(df.schema).parquet(path)


def slices(batch: pa.RecordBatch, text: str, rows: int = 2000, size: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts have at most ``size`` bytes together; a longer text stands alone."""
    ends, at = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)), 0
    while at < len(batch):
        before = ends[at - 1] if at else 0
        end = min(at + rows, max(at + 1, int(np.searchsorted(ends, before + size, side="right"))))
        yield batch.slice(at, end - at)
        at = end


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, also where it is used for every element of an array."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def number_in_task(keys: np.ndarray, seen: dict[int, int]) -> np.ndarray:
    """Running number of each row among the rows of its key, continuing the counts in ``seen``."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    first = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]]) if len(keys) else np.zeros(0, np.int64)
    sizes = np.diff(np.r_[first, len(keys)])
    starts = np.array([seen.get(int(k), 0) for k in ranked[first]], np.int64)
    for k, start, size in zip(ranked[first], starts, sizes):
        seen[int(k)] = int(start + size)
    out = np.empty(len(keys), np.int64)
    out[order] = np.arange(len(keys)) - np.repeat(first, sizes) + np.repeat(starts, sizes)
    return out


def add_ranks(df: DataFrame, key: str, rank: str, label: str) -> DataFrame:
    """Number the rows of each ``key`` (a whole number, never null) gaplessly from 0.

    Every task numbers its own rows; only the row counts per task and key are
    shuffled to find where each task starts. So one key may hold any share of
    the rows without landing in one task.
    """
    def count_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), {}
        for batch in batches:
            keys = batch.column(key).to_numpy(zero_copy_only=False).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(keys), task, np.int32)), pa.array(number_in_task(keys, seen))],
                [*batch.schema.names, "_task", "_nth"])

    schema = T.StructType([*df.schema.fields, T.StructField("_task", T.IntegerType()), T.StructField("_nth", T.LongType())])
    numbered = stored(df.mapInArrow(count_on, schema), label)
    before = Window.partitionBy(key).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    # Spark knows the size of a stored table, so it can send a small one to the rows instead of shuffling them.
    starts = stored(numbered.groupBy(key, "_task").agg(F.count("*").alias("_rows"))
                    .select(key, "_task", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")), f"{label}-starts")
    return (numbered.join(starts, [key, "_task"])
            .select(*df.columns, (F.col("_start") + F.col("_nth")).alias(rank)))
