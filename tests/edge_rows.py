"""Hand-written trips covering every cleaning and merge boundary.

The rows are made up for the tests. ``n`` labels each row and doubles as an
extra column that must pass through the layers untouched.
"""

from datetime import datetime

from pyspark.sql import types as T

from strata.schema import RAW_TRIP_FIELDS

NAN = float("nan")


def ts(text):
    return None if text is None else datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


# n, vendor, pickup, dropoff, passengers, distance, fare, total
ROWS = [
    (1, 1, "2024-01-01 00:00:00", "2024-01-01 00:10:00", 1, 1.5, 10.0, 12.5),
    (2, 1, "2024-01-01 00:00:00", "2024-01-01 00:10:00", 1, 1.5, 10.0, 12.5),
    (3, 2, "2024-01-01 08:00:00", "2024-01-01 08:20:00", 2, 3.0, 20.0, 25.0),
    (4, 2, "2024-01-01 08:00:00", "2024-01-01 08:20:00", 2, 3.0, -20.0, -25.0),
    (5, 1, "2024-02-29 23:50:00", "2024-03-01 00:10:00", 1, 4.0, 18.0, 22.25),
    (6, 2, "2024-03-31 23:59:59", "2024-04-01 00:05:00", 1, 1.0, 7.0, None),
    (7, 1, "2024-04-01 00:00:00", "2024-04-01 00:10:00", 1, 1.0, 7.0, 9.0),
    (8, 1, "2023-01-15 10:00:00", "2023-01-15 10:10:00", 1, 1.0, 7.0, 9.0),
    (9, 1, "2024-01-02 10:00:00", "2024-01-02 10:10:00", 1, 0.0, 7.0, 9.0),
    (10, 1, "2024-01-02 11:00:00", "2024-01-02 11:10:00", 1, 1.0, 0.0, 2.0),
    (11, 1, "2024-01-02 12:00:00", "2024-01-02 12:10:00", 0, 1.0, 7.0, 9.0),
    (12, 1, "2024-01-02 13:00:00", "2024-01-02 13:10:00", None, 1.0, 7.0, 9.0),
    (13, 1, "2024-01-02 14:00:00", "2024-01-02 14:00:00", 1, 1.0, 7.0, 9.0),
    (14, 1, "2024-01-02 15:00:00", "2024-01-02 15:10:00", 1, NAN, 7.0, 9.0),
    (15, None, "2024-01-03 08:30:00", "2024-01-03 08:40:00", 1, 2.0, 9.0, 11.0),
    (16, 1, None, "2024-01-03 09:10:00", 1, 1.0, 7.0, 9.0),
    (17, 2, "2024-01-04 02:30:00", "2024-01-04 02:40:00", 1, 1.0, 7.0, -3.0),
    (18, 1, "2024-01-05 09:00:00", None, 1, 1.0, 7.0, 9.0),
]


def edge_trips(spark):
    """The rows as a raw delivery with the declared schema plus ``n`` (last)."""
    names = [n for n, _ in RAW_TRIP_FIELDS]
    data = []
    for n, vendor, pick, drop, pax, dist, fare, total in ROWS:
        rec = dict.fromkeys(names)
        rec.update(VendorID=vendor, tpep_pickup_datetime=ts(pick), tpep_dropoff_datetime=ts(drop),
                   passenger_count=pax, trip_distance=dist, fare_amount=fare, total_amount=total,
                   PULocationID=100 + n, DOLocationID=200, payment_type=1, extra=0.0, mta_tax=0.5, tip_amount=0.0,
                   tolls_amount=0.0, improvement_surcharge=1.0)
        data.append(tuple(rec[c] for c in names) + (n,))
    schema = T.StructType([T.StructField(n, t, True) for n, t in RAW_TRIP_FIELDS] + [T.StructField("n", T.LongType())])
    return spark.createDataFrame(data, schema)
