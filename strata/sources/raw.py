"""Raw trip deliveries read under the declared schema.

Deliveries drift: a count arrives as ``double``, a column is renamed in
another case, a surcharge column is added. Each delivery's own schema is
taken from its Parquet footers (metadata only), checked against the declared
schema, and the delivery is then scanned with an explicit schema and
conformed: names matched ignoring case, whole-number doubles cast to bigint,
absent optional columns filled with NULL. Deliveries are stacked by name.

A delivery with a missing declared column or an incompatible type fails the
read instead of being silently coerced.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schema import OPTIONAL_TRIP_FIELDS, RAW_TRIP_FIELDS

STATUSES = ("ok", "castable", "missing", "extra", "mismatch")

# Footers of this many files are asked for at once; executors read them.
_FOOTERS_AT_ONCE = 16

# Found type -> declared types it may be cast to without loss of a whole value.
_CASTABLE = {(T.DoubleType, T.LongType)}


def _status(declared: T.DataType | None, found: T.DataType | None) -> str:
    if found is None:
        return "missing"
    if declared is None:
        return "extra"
    if type(found) is type(declared):
        return "ok"
    if (type(found), type(declared)) in _CASTABLE:
        return "castable"
    return "mismatch"


def compare_schema(found: T.StructType, declared=RAW_TRIP_FIELDS) -> list[tuple[str, str | None, str | None, str]]:
    """Rows (column_name, declared_type, found_type, status), declared columns first."""
    by_lower = {f.name.lower(): f for f in found.fields}
    declared_lower = {name.lower() for name, _ in declared}
    rows = []
    for name, dtype in declared:
        f = by_lower.get(name.lower())
        rows.append((name, dtype.simpleString(), f.dataType.simpleString() if f else None,
                     _status(dtype, f.dataType if f else None)))
    for f in found.fields:
        if f.name.lower() not in declared_lower:
            rows.append((f.name, None, f.dataType.simpleString(), "extra"))
    return rows


def delivery_schema(spark: SparkSession, path: str) -> T.StructType:
    """The schema a delivery's files carry (read from Parquet footers)."""
    return spark.read.parquet(path).schema


def schema_report(spark: SparkSession, deliveries: dict[str, str], declared=RAW_TRIP_FIELDS) -> DataFrame:
    """Per delivery, one row per declared column and per undeclared column found."""
    rows = []
    for table_name, path in deliveries.items():
        for column_name, declared_type, found_type, status in compare_schema(delivery_schema(spark, path), declared):
            rows.append((table_name, column_name, declared_type, found_type, status))
    schema = "table_name string, column_name string, declared_type string, found_type string, status string"
    return spark.createDataFrame(rows, schema)


class SchemaMismatchError(ValueError):
    """A delivery lacks a declared column or carries an incompatible type."""


def conform_plan(found: T.StructType, declared=RAW_TRIP_FIELDS, optional=OPTIONAL_TRIP_FIELDS, where: str = ""):
    """(read schema, projection) turning a delivery's columns into the declared ones.

    Names match ignoring case; a ``double`` where ``bigint`` is declared is
    cast (whole values keep their value, fractions truncate toward zero, NaN
    or out-of-range values become NULL instead of failing the job); absent
    optional columns become NULL. Raises on a missing or mismatched column.
    """
    problems = [r for r in compare_schema(found, declared) if r[3] in ("missing", "mismatch")]
    if problems:
        raise SchemaMismatchError(f"{where}: " + ", ".join(f"{r[0]} {r[3]} (found {r[2]})" for r in problems))
    by_lower = {f.name.lower(): f for f in found.fields}
    read_fields, select = [], []
    for name, dtype in list(declared) + list(optional):
        f = by_lower.get(name.lower())
        if f is None:
            select.append(F.lit(None).cast(dtype).alias(name))
            continue
        read_fields.append(T.StructField(f.name, f.dataType, True))
        col = F.col(f"`{f.name}`")
        if type(f.dataType) is not type(dtype):
            if _status(dtype, f.dataType) not in ("ok", "castable"):
                raise SchemaMismatchError(f"{where}: optional column {name} has type {f.dataType.simpleString()}")
            col = col.try_cast(dtype)
        select.append(col.alias(name))
    return T.StructType(read_fields), select


def read_delivery(spark: SparkSession, path: str, declared=RAW_TRIP_FIELDS, optional=OPTIONAL_TRIP_FIELDS) -> DataFrame:
    """One delivery conformed to the declared columns, then the optional ones."""
    read_schema, select = conform_plan(delivery_schema(spark, path), declared, optional, path)
    return spark.read.schema(read_schema).parquet(path).select(*select)


def stream_delivery(spark: SparkSession, path: str, declared=RAW_TRIP_FIELDS, optional=OPTIONAL_TRIP_FIELDS,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of delivery files under ``path``, conformed like ``read_delivery``.

    A file stream needs its schema up front: it is taken from the files
    already present and must hold for files arriving later.
    """
    read_schema, select = conform_plan(delivery_schema(spark, path), declared, optional, path)
    return stream_files(spark, path, read_schema, max_files_per_trigger).select(*select)


def stream_files(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None):
    """A Parquet file stream over a folder, or over one file given by its path.

    A file source watches a folder; a single file is streamed by watching its
    folder with a filter on the file's name.
    """
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return reader.option("pathGlobFilter", jpath.getName()).parquet(jpath.getParent().toString())
    return reader.parquet(path)


def read_deliveries(spark: SparkSession, paths, declared=RAW_TRIP_FIELDS, optional=OPTIONAL_TRIP_FIELDS) -> DataFrame:
    """All deliveries as one table: declared columns in order, then optional ones."""
    paths = list(paths)
    if not paths:
        raise ValueError("no delivery paths given")
    out = read_delivery(spark, paths[0], declared, optional)
    for p in paths[1:]:
        out = out.unionByName(read_delivery(spark, p, declared, optional))
    return out


def read_drifted_files(spark: SparkSession, pattern: str, declared=RAW_TRIP_FIELDS, optional=OPTIONAL_TRIP_FIELDS) -> DataFrame:
    """All Parquet files that match ``pattern`` as one table, though their schemas differ.

    Files with the same schema are scanned together, so the plan grows with
    the number of schemas and not of files. Every file's schema is checked
    first; the error names each file that cannot be read as declared.
    """
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(pattern).select("path")
    files = sorted(row.path for row in listed.collect())
    if not files:
        raise FileNotFoundError(f"no Parquet file matches {pattern}")
    with ThreadPoolExecutor(_FOOTERS_AT_ONCE) as pool:
        schemas = list(pool.map(lambda file: delivery_schema(spark, file), files))
    groups = defaultdict(list)
    for file, schema in zip(files, schemas):
        groups[schema.json()].append((file, schema))
    problems, plans = [], []
    for members in groups.values():
        paths = [file for file, _ in members]
        try:
            plans.append((paths, *conform_plan(members[0][1], declared, optional, ", ".join(paths))))
        except SchemaMismatchError as error:
            problems.append(str(error))
    if problems:
        raise SchemaMismatchError("; ".join(problems))
    tables = [spark.read.schema(schema).parquet(*paths).select(*columns) for paths, schema, columns in plans]
    out = tables[0]
    for table in tables[1:]:
        out = out.unionByName(table)
    return out
