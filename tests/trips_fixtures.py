"""Small raw trip rows built by the tests (made up for the tests, not real trips)."""

from __future__ import annotations

import datetime as dt

from farebox.schemas import RAW_COLUMNS, RAW_TRIP_SCHEMA

BASE = {
    "VendorID": 1,
    "tpep_pickup_datetime": dt.datetime(2024, 2, 5, 8, 0, 0),
    "tpep_dropoff_datetime": dt.datetime(2024, 2, 5, 8, 10, 0),
    "passenger_count": 1.0,
    "trip_distance": 2.0,
    "RatecodeID": 1.0,
    "store_and_fwd_flag": "N",
    "PULocationID": 161,
    "DOLocationID": 237,
    "payment_type": 1,
    "fare_amount": 10.0,
    "extra": 0.0,
    "mta_tax": 0.5,
    "tip_amount": 2.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 1.0,
    "total_amount": 15.0,
    "congestion_surcharge": 2.5,
    "Airport_fee": 0.0,
}


def trip(**changes) -> tuple:
    row = dict(BASE)
    row.update(changes)
    return tuple(row[c] for c in RAW_COLUMNS)


def trips_df(spark, rows):
    return spark.createDataFrame(rows, RAW_TRIP_SCHEMA)


def at(hour: int, minute: int = 0, second: int = 0, micro: int = 0, day: int = 5) -> dt.datetime:
    return dt.datetime(2024, 2, day, hour, minute, second, micro)
