"""Profiles of a raw trip table: nulls, time range, means, distinct zones, top values.

Each profile is one distributed aggregate over the whole table; NaN counts as
missing, as analysts of the raw files expect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.numeric import percent, round_half_away

r = round_half_away

_FLOATING = (T.DoubleType, T.FloatType)


def _missing(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, _FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: column_name, data_type, row_count, null_count, null_pct."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(_missing(f)).alias(f"n{i}") for i, f in enumerate(fields)],
    )
    per_column = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("pos"),
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col(f"n{i}").alias("null_count"),
                )
                for i, f in enumerate(fields)
            ]
        )
    )
    rows = counts.select("row_count", per_column.alias("c"))
    return rows.select(
        "c.column_name",
        "c.data_type",
        "row_count",
        "c.null_count",
        r(percent("c.null_count", "row_count"), 1).alias("null_pct"),
    ).orderBy("c.pos")


def time_range_profile(
    df: DataFrame, pickup: str = "tpep_pickup_datetime", dropoff: str = "tpep_dropoff_datetime"
) -> DataFrame:
    """Earliest and latest pickup and dropoff times."""
    return df.agg(
        F.min(pickup).alias("earliest_pickup"),
        F.max(pickup).alias("latest_pickup"),
        F.min(dropoff).alias("earliest_dropoff"),
        F.max(dropoff).alias("latest_dropoff"),
    )


def _mean(name: str) -> Column:
    c = F.col(name).cast("double")
    return F.avg(F.nanvl(c, F.lit(None).cast("double")))


def mean_profile(df: DataFrame) -> DataFrame:
    """Means of distance, fare, total charge and passengers, skipping null and NaN."""
    return df.agg(
        r(_mean("trip_distance"), 2).alias("avg_trip_distance"),
        r(_mean("fare_amount"), 2).alias("avg_fare_amount"),
        r(_mean("total_amount"), 2).alias("avg_total_amount"),
        r(_mean("passenger_count"), 1).alias("avg_passenger_count"),
    )


def distinct_profile(df: DataFrame, pickup: str = "PULocationID", dropoff: str = "DOLocationID") -> DataFrame:
    """Exact numbers of distinct pickup and dropoff zones."""
    return df.agg(
        F.count_distinct(pickup).alias("unique_pickup_locations"),
        F.count_distinct(dropoff).alias("unique_dropoff_locations"),
    )


def top_values(df: DataFrame, column: str = "payment_type", n: int = 5) -> DataFrame:
    """The ``n`` commonest non-null values with their share of all rows (nulls included)."""
    all_rows = df.agg(F.count(F.lit(1)).cast("double")).scalar()
    counts = (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("v"))
        .agg(F.count(F.lit(1)).alias("value_count"))
    )
    top = counts.orderBy(F.desc("value_count"), "v").limit(n)
    return top.select(
        F.col("v").cast("string").alias("value"),
        "value_count",
        r(percent("value_count", all_rows), 1).alias("pct"),
    ).orderBy(F.desc("value_count"), "v")


def file_profile(stored: DataFrame, folders: list[str]) -> DataFrame:
    """Files, bytes and rows per partition folder of a stored table.

    ``stored`` must be a direct read of the table's files.  Rows are first
    counted per file (combined on each task, so one row per file leaves a
    task), then the files are summed per folder.
    """
    per_file = stored.groupBy(
        *folders,
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("file_size"),
    ).agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_file.groupBy(*folders)
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("file_size").alias("bytes"),
            F.sum("rows").alias("rows"),
            F.min("file_size").alias("smallest_file_bytes"),
        )
        .orderBy(*folders)
    )
