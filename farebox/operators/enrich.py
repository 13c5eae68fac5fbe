"""Enrichment: the derived columns every staged trip carries.

All derivations read the pickup wall-clock time and the trip's own fields,
so they are narrow projections that Catalyst folds into one Project node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import labels
from farebox.functions.numeric import ratio, round_doubles
from farebox.schemas import DERIVED_COLUMNS

PICKUP = "tpep_pickup_datetime"

# Quality flags, first match wins: (label, test on the rounded values).
HIGH_SPEED_MPH = 60
HIGH_FARE_PER_MILE = 10
LONG_DISTANCE_MILES = 50


def time_features(df: DataFrame) -> DataFrame:
    """pickup_hour (0..23), pickup_day_of_week (1 = Sunday), pickup_date."""
    return df.withColumns(
        {
            "pickup_hour": F.hour(PICKUP),
            "pickup_day_of_week": F.dayofweek(PICKUP),
            "pickup_date": F.to_date(PICKUP),
        }
    )


def time_of_day_category(df: DataFrame) -> DataFrame:
    return df.withColumn("time_of_day_category", labels.time_of_day("pickup_hour"))


def day_type(df: DataFrame) -> DataFrame:
    return df.withColumn("day_type", labels.day_type("pickup_day_of_week"))


def average_speed(df: DataFrame) -> DataFrame:
    hours = F.col("trip_duration_minutes") / F.lit(60.0)
    return df.withColumn("average_speed_mph", round_doubles(ratio("trip_distance", hours), 2))


def payment_method(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "payment_method", labels.code_label("payment_type", labels.PAYMENT_METHODS, labels.PAYMENT_OTHER)
    )


def rate_code_desc(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "rate_code_desc", labels.code_label("RatecodeID", labels.RATE_CODES, labels.RATE_CODE_OTHER)
    )


def fare_per_mile(df: DataFrame) -> DataFrame:
    return df.withColumn("fare_per_mile", round_doubles(ratio("fare_amount", "trip_distance"), 2))


def data_quality_flag(df: DataFrame) -> DataFrame:
    """Flag from the rounded speed and fare per mile; flagged trips are kept."""
    flag = (
        F.when(F.col("average_speed_mph") > HIGH_SPEED_MPH, "High Speed")
        .when(F.col("fare_per_mile") > HIGH_FARE_PER_MILE, "High Fare Rate")
        .when(F.col("trip_distance") > LONG_DISTANCE_MILES, "Long Distance")
        .otherwise("Normal")
    )
    return df.withColumn("data_quality_flag", flag)


def distance_category(df: DataFrame) -> DataFrame:
    return df.withColumn("distance_category", labels.distance_category("trip_distance"))


def enrich_trips(clean: DataFrame) -> DataFrame:
    """All derived staging columns, in staging order, after the raw columns."""
    out = clean
    for step in (
        time_features,
        time_of_day_category,
        day_type,
        average_speed,
        payment_method,
        rate_code_desc,
        fare_per_mile,
        data_quality_flag,
    ):
        out = step(out)
    others = [c for c in out.columns if c not in DERIVED_COLUMNS]
    return out.select(*others, *DERIVED_COLUMNS)


def normalize_staging(df: DataFrame) -> DataFrame:
    """Make staged trips read from any layout agree on types and derived time columns.

    Partition columns can be lost (a recursive listing) or typed differently
    depending on how the files were listed.  Columns that are present keep
    their values, so filters on them still prune folders; missing ones are
    rebuilt from the pickup time, which every staged row keeps.
    """
    out = df
    for field in out.schema.fields:
        if isinstance(field.dataType, T.TimestampType):
            # Wall-clock time must not move with the session time zone.
            out = out.withColumn(field.name, F.col(field.name).cast("timestamp_ntz"))
    rebuilt = {
        "pickup_date": F.to_date(PICKUP),
        "pickup_hour": F.hour(PICKUP),
    }
    out = out.withColumns(
        {name: (F.col(name).cast("date" if name == "pickup_date" else "int") if name in out.columns else expr)
         for name, expr in rebuilt.items()}
    )
    if "time_of_day_category" in out.columns:
        return out.withColumn("time_of_day_category", F.col("time_of_day_category").cast("string"))
    return out.withColumn("time_of_day_category", labels.time_of_day("pickup_hour"))
