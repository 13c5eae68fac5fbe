"""Raw monthly trip files: reading them under the declared schema, and landing them.

Monthly files drift: integer passenger counts, a lower-case airport fee
column, new fee columns.  Each file is read with its own footer schema and
then conformed by name (ignoring case) to the declared 19 columns; columns the
contract does not know are kept after them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.schemas import RAW_TRIP_SCHEMA

DEFAULT_DATASET = "nyc_taxi"
# Files for a month are published about two months after it ends.
DEFAULT_LAG_DAYS = 60


def conform_raw(df: DataFrame) -> DataFrame:
    """Declared raw columns with declared types, then any extra columns as they are."""
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in RAW_TRIP_SCHEMA.fields:
        found = by_lower.get(field.name.lower())
        src = F.col(f"`{found}`") if found is not None else F.lit(None)
        cols.append(src.cast(field.dataType).alias(field.name))
    declared = {f.name.lower() for f in RAW_TRIP_SCHEMA.fields}
    extras = [F.col(f"`{c}`") for c in df.columns if c.lower() not in declared]
    return df.select(*cols, *extras)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """One raw trip file (or folder of files with one schema), conformed."""
    return conform_raw(spark.read.parquet(path))


def month_folder(root: str, dataset: str, year: int, month: int) -> str:
    return f"{root.rstrip('/')}/dataset={dataset}/year={year:04d}/month={month:02d}"


def default_month(as_of: dt.datetime | dt.date) -> tuple[int, int]:
    """The month of ``as_of`` minus the publication lag."""
    day = as_of.date() if isinstance(as_of, dt.datetime) else as_of
    then = day - dt.timedelta(days=DEFAULT_LAG_DAYS)
    return then.year, then.month


def land_raw_month(
    trips: DataFrame,
    root: str,
    year: int | None = None,
    month: int | None = None,
    dataset: str = DEFAULT_DATASET,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Copy one month's trips, unchanged, into ``dataset=/year=/month=`` under ``root``.

    The month comes from the arguments (or ``as_of``), never from the rows, so
    late or early pickups travel with their file.  Landing the month again
    replaces that month's folder only.  Returns one row with the row count
    read back from the folder.
    """
    if year is None or month is None:
        if as_of is None:
            raise ValueError("give year and month, or as_of")
        year, month = default_month(as_of)
    folder = month_folder(root, dataset, year, month)
    trips.write.mode("overwrite").parquet(folder)
    spark = trips.sparkSession
    landed = spark.read.parquet(folder)
    return landed.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(dataset).alias("dataset"),
        F.lit(year).cast("int").alias("year"),
        F.lit(f"{month:02d}").alias("month"),
        "row_count",
    )


def scan_raw_month(spark: SparkSession, root: str, year: int, month: int, dataset: str = DEFAULT_DATASET) -> DataFrame:
    """Read one landed month; the folder names select the files (partition pruning)."""
    return read_raw(spark, month_folder(root, dataset, year, month))
