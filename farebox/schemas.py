"""Table contracts: raw trips, staged trips, the five marts and their typed forms."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The 19 columns of a raw monthly trip file, in delivery order.  Files may
# store passenger_count and RatecodeID as integers; they are read as doubles.
RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
    ]
)
RAW_COLUMNS = tuple(f.name for f in RAW_TRIP_SCHEMA.fields)

# Columns added to every staged trip, in order.
DERIVED_COLUMNS = (
    "trip_duration_minutes",
    "pickup_hour",
    "pickup_day_of_week",
    "pickup_date",
    "time_of_day_category",
    "day_type",
    "average_speed_mph",
    "payment_method",
    "rate_code_desc",
    "fare_per_mile",
    "data_quality_flag",
)
STAGING_PARTITIONS = ("pickup_date", "time_of_day_category")
SOURCE_MONTH = "source_month"

# The full staged-trip schema, as read back from the staging area.
STAGING_SCHEMA = T.StructType(
    RAW_TRIP_SCHEMA.fields
    + [
        T.StructField("trip_duration_minutes", T.DoubleType()),
        T.StructField("pickup_hour", T.IntegerType()),
        T.StructField("pickup_day_of_week", T.IntegerType()),
        T.StructField("pickup_date", T.DateType()),
        T.StructField("time_of_day_category", T.StringType()),
        T.StructField("day_type", T.StringType()),
        T.StructField("average_speed_mph", T.DoubleType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("rate_code_desc", T.StringType()),
        T.StructField("fare_per_mile", T.DoubleType()),
        T.StructField("data_quality_flag", T.StringType()),
        T.StructField(SOURCE_MONTH, T.StringType()),
    ]
)


@dataclass(frozen=True)
class MartSpec:
    name: str
    grain: tuple[str, ...]
    columns: tuple[str, ...]
    partitions: tuple[str, ...]


DAILY = MartSpec(
    "daily_summary",
    ("pickup_date", "day_type"),
    (
        "pickup_date", "day_type", "total_trips", "total_revenue", "avg_fare", "avg_distance",
        "avg_duration", "avg_speed", "max_fare", "min_fare", "credit_card_trips", "cash_trips",
        "total_passengers", "anomaly_trips", "revenue_per_trip", "credit_card_percentage",
        "avg_passengers_per_trip", "anomaly_percentage",
    ),
    ("day_type",),
)
HOURLY = MartSpec(
    "hourly_patterns",
    ("pickup_hour", "time_of_day_category", "day_type"),
    (
        "pickup_hour", "time_of_day_category", "day_type", "trip_count", "avg_fare", "avg_distance",
        "avg_duration", "avg_speed", "total_revenue", "fare_stddev", "revenue_per_hour",
        "fare_coefficient_of_variation",
    ),
    ("day_type", "time_of_day_category"),
)
PAYMENT = MartSpec(
    "payment_analysis",
    ("payment_method", "day_type"),
    (
        "payment_method", "day_type", "trip_count", "total_revenue", "avg_fare", "avg_distance",
        "avg_tip", "median_fare", "median_tip", "avg_tip_percentage",
    ),
    ("payment_method",),
)
DISTANCE = MartSpec(
    "distance_analysis",
    ("distance_category", "time_of_day_category"),
    (
        "distance_category", "time_of_day_category", "trip_count", "avg_fare", "avg_duration",
        "avg_speed", "total_revenue", "avg_fare_per_mile", "fare_efficiency",
    ),
    ("distance_category",),
)
LOCATION = MartSpec(
    "location_analysis",
    ("rate_code_desc", "day_type"),
    (
        "rate_code_desc", "day_type", "trip_count", "avg_fare", "avg_distance", "avg_duration",
        "total_revenue", "market_share_rank",
    ),
    ("rate_code_desc",),
)
MARTS = (DAILY, HOURLY, PAYMENT, DISTANCE, LOCATION)
MART_BY_NAME = {m.name: m for m in MARTS}

# Column types of the stored Parquet marts (partition folders lose types).
MART_TYPES = {
    "pickup_date": "date",
    "pickup_hour": "int",
    "day_type": "string",
    "time_of_day_category": "string",
    "payment_method": "string",
    "distance_category": "string",
    "rate_code_desc": "string",
    "total_trips": "bigint",
    "trip_count": "bigint",
    "credit_card_trips": "bigint",
    "cash_trips": "bigint",
    "anomaly_trips": "bigint",
    "market_share_rank": "bigint",
}


@dataclass(frozen=True)
class TypedColumn:
    """One column of a typed table: SQL type, and whether null is refused."""

    name: str
    sql_type: str
    not_null: bool = False


def _typed(*cols: tuple) -> tuple[TypedColumn, ...]:
    return tuple(TypedColumn(*c) for c in cols)


# Typed-table contracts of the five marts.
TYPED_MARTS: dict[str, tuple[TypedColumn, ...]] = {
    "daily_summary": _typed(
        ("pickup_date", "date", True),
        ("day_type", "varchar(10)", True),
        ("total_trips", "bigint", True),
        ("total_revenue", "decimal(12,2)", True),
        ("avg_fare", "decimal(8,2)"),
        ("avg_distance", "decimal(8,2)"),
        ("avg_duration", "decimal(8,2)"),
        ("avg_speed", "decimal(6,2)"),
        ("max_fare", "decimal(10,2)"),
        ("min_fare", "decimal(8,2)"),
        ("credit_card_trips", "bigint"),
        ("cash_trips", "bigint"),
        ("total_passengers", "bigint"),
        ("anomaly_trips", "bigint"),
        ("revenue_per_trip", "decimal(8,2)"),
        ("credit_card_percentage", "decimal(5,2)"),
        ("avg_passengers_per_trip", "decimal(4,2)"),
        ("anomaly_percentage", "decimal(5,2)"),
    ),
    "hourly_patterns": _typed(
        ("pickup_hour", "int", True),
        ("time_of_day_category", "varchar(10)", True),
        ("day_type", "varchar(10)", True),
        ("trip_count", "bigint", True),
        ("avg_fare", "decimal(8,2)"),
        ("avg_distance", "decimal(8,2)"),
        ("avg_duration", "decimal(8,2)"),
        ("avg_speed", "decimal(6,2)"),
        ("total_revenue", "decimal(12,2)"),
        ("fare_stddev", "decimal(8,2)"),
        ("revenue_per_hour", "decimal(12,2)"),
        ("fare_coefficient_of_variation", "decimal(6,3)"),
    ),
    "payment_analysis": _typed(
        ("payment_method", "varchar(20)", True),
        ("day_type", "varchar(10)", True),
        ("trip_count", "bigint", True),
        ("total_revenue", "decimal(12,2)", True),
        ("avg_fare", "decimal(8,2)"),
        ("avg_distance", "decimal(8,2)"),
        ("avg_tip", "decimal(8,2)"),
        ("median_fare", "decimal(8,2)"),
        ("median_tip", "decimal(8,2)"),
        ("avg_tip_percentage", "decimal(5,2)"),
    ),
    "distance_analysis": _typed(
        ("distance_category", "varchar(25)", True),
        ("time_of_day_category", "varchar(10)", True),
        ("trip_count", "bigint", True),
        ("avg_fare", "decimal(8,2)"),
        ("avg_duration", "decimal(8,2)"),
        ("avg_speed", "decimal(6,2)"),
        ("total_revenue", "decimal(12,2)"),
        ("avg_fare_per_mile", "decimal(8,2)"),
        ("fare_efficiency", "decimal(8,2)"),
    ),
    "location_analysis": _typed(
        ("rate_code_desc", "varchar(50)", True),
        ("day_type", "varchar(10)", True),
        ("trip_count", "bigint", True),
        ("avg_fare", "decimal(8,2)"),
        ("avg_distance", "decimal(8,2)"),
        ("avg_duration", "decimal(8,2)"),
        ("total_revenue", "decimal(12,2)"),
        ("market_share_rank", "decimal(10,0)"),
    ),
}
