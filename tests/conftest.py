import math
import os
import tempfile
from datetime import date, datetime

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("trip_records", "trip_redelivery", "bronze_trips", "trip_feed", "gold_revenue_by_day", "quality_checks")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="strata-test-")
    session = (SparkSession.builder.master("local[*]").appName("strata-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.checkpoint.dir", checkpoints)
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def normalize(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 6)
    if isinstance(value, list):
        return tuple(normalize(v) for v in value)
    return value


def rows_equal(got, expected, rel=1e-9, abs_tol=1e-6) -> bool:
    """Multiset equality of rows, floats compared with a tolerance."""
    def key(r):
        return tuple(str(type(v).__name__) + (f"{v:.3f}" if isinstance(v, float) and not math.isnan(v) else str(v))
                     for v in r)

    g = sorted((tuple(r) for r in got), key=key)
    e = sorted((tuple(r) for r in expected), key=key)
    if len(g) != len(e):
        return False
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False
                elif math.isnan(x) or math.isnan(y):
                    if not (math.isnan(x) and math.isnan(y)):
                        return False
                elif not math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol):
                    return False
            elif isinstance(x, (list, tuple)) or isinstance(y, (list, tuple)):
                if list(x or []) != list(y or []):
                    return False
            elif x != y:
                return False
    return True


__all__ = ["duck", "rows_equal", "normalize", "data_root", "date", "datetime"]
