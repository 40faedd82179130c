"""Stored layers on plain Parquet: create, read back, replace partitions, upsert.

Two kinds of stored table:

* ``PartitionedLayer`` (bronze, silver): Parquet partitioned by pickup
  ``(year, month)``. A merge rewrites only the partitions the batch touches,
  in place, with dynamic partition overwrite; other partitions' files stay
  as they are.
* ``VersionedTable`` (marts and other small tables): every overwrite writes
  a new version folder and readers take the newest committed one, so a
  failed write leaves the previous version readable and readers never see an
  empty table. Old versions are kept for rollback; removing them is left to
  the operator.

A table exists when Spark's commit marker ``_SUCCESS`` is present. This is
weaker than a transactional table format: one writer at a time, and a
partitioned commit is not atomic across partitions. Deployments that need
more should write through a transactional format with ``DataFrame.mergeInto``.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.dates import month_of, year_of
from strata.operators.merge import check_unique_keys, unmatched, unmatched_if_single, upsert
from strata.schema import PARTITION_COLUMNS, PICKUP

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` has committed."""
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (and its parents)."""
    fs, jpath = _fs(spark, path)
    fs.create(jpath, True).close()


def same_schema(a: T.StructType, b: T.StructType) -> bool:
    """Same column names (ignoring case) and types, in any order."""
    def norm(s):
        return sorted((f.name.lower(), f.dataType.simpleString()) for f in s.fields)
    return norm(a) == norm(b)


def partition_match(values, partition_by) -> Column:
    """Predicate selecting the given partition tuples; NULL values match NULL."""
    cond = F.lit(False)
    for row in values:
        part = F.lit(True)
        for name, v in zip(partition_by, row):
            part = part & F.col(name).eqNullSafe(F.lit(v))
        cond = cond | part
    return cond


class PartitionedLayer:
    """A trip layer stored as Parquet partitioned by ``partition_by``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys=(),
                 partition_by=PARTITION_COLUMNS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = tuple(keys)
        self.partition_by = tuple(partition_by)

    def exists(self) -> bool:
        return committed(self.spark, self.path)

    def read(self) -> DataFrame:
        """Rows with the declared schema and column order, also when empty.

        Partition columns come back where the schema puts them, typed as
        declared; ``__HIVE_DEFAULT_PARTITION__`` folders come back as NULL.
        """
        df = self.spark.read.schema(self.schema).parquet(self.path)
        return df.select(*self.schema.fieldNames())

    def _conform(self, df: DataFrame) -> DataFrame:
        if not same_schema(df.schema, self.schema):
            raise ValueError(f"schema of batch {df.schema.simpleString()} differs from layer "
                             f"{self.schema.simpleString()} at {self.path}")
        return df.select(*self.schema.fieldNames())

    def overwrite(self, df: DataFrame, in_order: bool = False) -> None:
        """Create or wholly replace the layer (a partly written one included), whatever the session's overwrite mode.

        Rows ``in_order``, whose tasks hold few partitions each, are written without a shuffle.
        """
        self._write(df if in_order else self._rebalanced(df), "static")

    def replace_partitions(self, df: DataFrame) -> None:
        """Replace exactly the partitions present in ``df``; keep the others' files."""
        if not self.exists():
            self.overwrite(df)
            return
        self._write(self._rebalanced(df), "dynamic")
        self._recheck_strays()

    def append(self, df: DataFrame) -> None:
        self._conform(df).write.mode("append").partitionBy(*self.partition_by).parquet(self.path)
        self._recheck_strays()

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        """Rows of a partition side by side, so that it gets few files; adaptive execution splits large partitions."""
        return df.hint("rebalance", *[F.col(c) for c in self.partition_by])

    def _write(self, df: DataFrame, replaced: str) -> None:
        (self._conform(df).write.mode("overwrite").option("partitionOverwriteMode", replaced).option("compression", "zstd")
         .partitionBy(*self.partition_by).parquet(self.path))

    def _astray(self) -> Column:
        """Whether a row lies in another partition than its pickup gives."""
        if self.partition_by != PARTITION_COLUMNS or PICKUP not in self.keys:
            return F.lit(True)
        return ~(F.col("year").eqNullSafe(year_of(PICKUP)) & F.col("month").eqNullSafe(month_of(PICKUP)))

    def strays(self) -> list[tuple]:
        """Partitions that hold rows whose pickup belongs elsewhere, as tables adopted from other writers may have.

        Found in one scan of the pickup and partition columns before the
        first merge, and kept beside the data until the layer is overwritten.
        """
        path = f"{self.path}/_strays"
        if not committed(self.spark, path):
            self._find_strays()
        return self._kept_partitions(path)

    def _partition_schema(self) -> T.StructType:
        return T.StructType([self.schema[c] for c in self.partition_by])

    def _find_strays(self) -> None:
        self._keep_strays(self.touched_partitions(self.read().where(self._astray())))

    def _keep_strays(self, partitions: list[tuple]) -> None:
        self._keep_partitions(partitions, f"{self.path}/_strays")

    def _keep_partitions(self, partitions: list[tuple], path: str) -> None:
        self.spark.createDataFrame(partitions, self._partition_schema()).coalesce(1).write.mode("overwrite").parquet(path)

    def _kept_partitions(self, path: str) -> list[tuple]:
        return [tuple(row) for row in self.spark.read.schema(self._partition_schema()).parquet(path).collect()]

    def _recheck_strays(self) -> None:
        if committed(self.spark, f"{self.path}/_strays"):
            self._find_strays()

    def touched_partitions(self, batch: DataFrame) -> list[tuple]:
        """Distinct partition values of a batch: one row per month, so small."""
        return [tuple(r) for r in batch.select(*self.partition_by).distinct().collect()]

    def upsert(self, batch: DataFrame, keys=None, null_safe: bool = False, check_keys: bool = True,
               stage_path: str | None = None, in_order: bool = False) -> None:
        """Merge ``batch`` into the layer, reading and rewriting only the partitions it can match.

        The partition columns derive from the key, so a matched row lies in a
        partition that the batch touches, or in one known to hold strays. The
        batch is checkpointed first, so it is computed once for the partition
        list, the key check and the merge.

        With a ``stage_path`` the step can be repeated after a stop at any
        point: the merged partitions are stored there before they replace the
        layer's, and a repeat takes them from there instead of merging again.
        """
        keys = tuple(keys or self.keys)
        if stage_path is not None and committed(self.spark, stage_path):
            self._swap_in(stage_path)
            return
        batch = self._conform(batch)
        creating = f"{stage_path}-creates"
        if not self.exists() or (stage_path is not None and path_exists(self.spark, creating)):
            if stage_path is not None:
                touch(self.spark, creating)
            self.overwrite(batch, in_order)
            return
        batch = batch.checkpoint(eager=True)
        if check_keys:
            check_unique_keys(batch, keys, null_safe)
        touched = set(self.touched_partitions(batch))
        if not touched:
            return
        if PICKUP in self.keys and PICKUP not in keys:
            raise ValueError(f"a merge into {self.path} needs {PICKUP} in its key")
        if self.partition_by == PARTITION_COLUMNS and PICKUP in self.keys:
            touched |= set(self.touched_partitions(batch.withColumns({"year": year_of(PICKUP), "month": month_of(PICKUP)})))
        strays = self.strays()
        held = self.read().where(partition_match(touched.union(strays), self.partition_by))
        staying = unmatched_if_single(held, batch, keys) if null_safe else unmatched(held, batch, keys)
        if staying is None:
            merged, in_order = upsert(held, batch, keys, null_safe=True), False
        else:
            kept, in_place = staying
            merged, in_order = kept.unionByName(batch), in_order and in_place
        if stage_path is None and not strays and not batch.where(self._astray()).limit(1).collect():
            self._write(merged if in_order else self._rebalanced(merged), "dynamic")
            return
        parent, name = self.path.rsplit("/", 1)
        stage_path = stage_path or f"{parent}/_staging/{name}-{uuid.uuid4().hex[:12]}"
        self._staged(stage_path).overwrite(merged, in_order)
        self._swap_in(stage_path)

    def replace(self, rows: DataFrame, partitions: list[tuple], stage_path: str) -> None:
        """Put ``rows`` in place of all that the given partitions hold; those that get no row become empty.

        The rows are stored at ``stage_path`` first. If the step stops after
        that, ``finish`` completes it.
        """
        self._keep_partitions(partitions, f"{stage_path}-replaces")
        self._staged(stage_path).overwrite(rows)
        self._swap_in(stage_path)

    def finish(self, stage_path: str) -> bool:
        """Complete a replacement that was fully staged; false if there is none."""
        staged = committed(self.spark, stage_path)
        if staged:
            self._swap_in(stage_path)
        return staged

    def _staged(self, stage_path: str) -> PartitionedLayer:
        return PartitionedLayer(self.spark, stage_path, self.schema, self.keys, self.partition_by)

    def _swap_in(self, stage_path: str) -> None:
        """Replace the merged partitions by the staged ones; those replaced by nothing, and strays that the merge emptied, become empty."""
        staged = self._staged(stage_path).read()
        self._write(staged, "dynamic")
        strays = set(self.strays())
        found = set(self.touched_partitions(staged.where(self._astray())))
        if found - strays:
            self._keep_strays(list(strays | found))
        replaced = set(self._kept_partitions(f"{stage_path}-replaces")) if committed(self.spark, f"{stage_path}-replaces") else set()
        filled = set(self.touched_partitions(staged)) if strays or replaced else set()
        for values in (strays | replaced) - filled:
            folder = "/".join(f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for c, v in zip(self.partition_by, values))
            staged.limit(0).drop(*self.partition_by).write.mode("overwrite").parquet(f"{self.path}/{folder}")


_VERSION = re.compile(r"^v(\d{8})$")


class VersionedTable:
    """An unpartitioned table whose overwrites publish new versions."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys=()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = tuple(keys)

    def versions(self) -> list[int]:
        out = []
        for name in list_names(self.spark, self.path):
            m = _VERSION.match(name)
            if m and committed(self.spark, f"{self.path}/{name}"):
                out.append(int(m.group(1)))
        return sorted(out)

    def _version_path(self, n: int) -> str:
        return f"{self.path}/v{n:08d}"

    def exists(self) -> bool:
        return bool(self.versions())

    def current_path(self) -> str:
        v = self.versions()
        if not v:
            raise FileNotFoundError(f"no committed version of {self.path}")
        return self._version_path(v[-1])

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.current_path()).select(*self.schema.fieldNames())

    def overwrite(self, df: DataFrame) -> None:
        """Publish ``df`` as the new current version.

        The new version only becomes visible when its write commits, so a
        failed write leaves the previous version current.
        """
        if not same_schema(df.schema, self.schema):
            raise ValueError(f"schema {df.schema.simpleString()} differs from {self.schema.simpleString()}")
        existing = [int(m.group(1)) for m in (_VERSION.match(n) for n in list_names(self.spark, self.path)) if m]
        n = (max(existing) + 1) if existing else 1
        df.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(self._version_path(n))

    def upsert(self, batch: DataFrame, keys=None, null_safe: bool = False, check_keys: bool = True,
               stage_path: str | None = None) -> None:
        """Merge ``batch`` into the current version and publish the result.

        With a ``stage_path`` the version merged into is noted there first, so
        that a repeat after a stop merges into the same one again.
        """
        keys = tuple(keys or self.keys)
        base = max(self.versions(), default=0)
        if stage_path is not None:
            noted = [int(m.group(1)) for m in map(_VERSION.match, list_names(self.spark, stage_path)) if m]
            if noted:
                base = noted[0]
            else:
                touch(self.spark, f"{stage_path}/v{base:08d}")
        if not base:
            self.overwrite(batch)
            return
        if check_keys:
            check_unique_keys(batch, keys, null_safe)
        stored = self.spark.read.schema(self.schema).parquet(self._version_path(base)).select(*self.schema.fieldNames())
        self.overwrite(upsert(stored, batch.select(*self.schema.fieldNames()), keys, null_safe))


def upsert_or_create(table, batch: DataFrame, keys=None, null_safe: bool = False) -> None:
    """Merge into ``table`` when it exists, else create it from the batch.

    Existence is checked explicitly, and a schema difference, or in a merge a
    repeated batch key, raises before the table changes: an error never turns
    into an overwrite. A new table takes all rows of the batch.
    """
    table.upsert(batch, keys, null_safe=null_safe, check_keys=True)


class RunLog:
    """Durable markers of completed steps of one run, for resuming after a failure."""

    def __init__(self, spark: SparkSession, path: str, run_id: str):
        self.spark = spark
        self.path = f"{path.rstrip('/')}/{run_id}"

    def done(self, step: str) -> bool:
        return path_exists(self.spark, f"{self.path}/{step}.done")

    def mark(self, step: str) -> None:
        touch(self.spark, f"{self.path}/{step}.done")

    def completed(self) -> list[str]:
        return sorted(n[: -len(".done")] for n in list_names(self.spark, self.path) if n.endswith(".done"))
