"""The staging area: cleaned, enriched trips partitioned by source month, date and time of day.

Layout: ``<root>/run=.../source_month=YYYY-MM/pickup_date=.../time_of_day_category=.../``.
Each run writes one source month to a folder of its own and then publishes it
(:mod:`farebox.sources.published`), in place of what the month held before.  A
rerun, after a crash or a completed run, thus leaves the month exactly as one
clean run would; trips whose pickup falls in another month never touch that
month; and readers always see one whole version of every month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators.enrich import normalize_staging
from farebox.schemas import DERIVED_COLUMNS, RAW_COLUMNS, SOURCE_MONTH, STAGING_PARTITIONS, STAGING_SCHEMA
from farebox.sources.folders import a_data_file, subfolders
from farebox.sources.published import new_run, publish_change, published

# Spark's errors for a folder that holds files at different depths.
MIXED_LAYOUT = ("CONFLICTING_PARTITION_COLUMN_NAMES", "CONFLICTING_DIRECTORY_STRUCTURES")


def write_month(trips: DataFrame, root: str, source_month: str) -> str:
    """Writes staged trips as ``source_month`` and returns their folder below ``root``, for publishing.

    Rows are rebalanced on the partition keys first: with adaptive execution
    Spark splits a hot key over several tasks and merges small ones, so each
    folder gets a few files of sensible size instead of one file per input
    split, and no task carries a whole hot date.
    """
    data = trips.drop(SOURCE_MONTH) if SOURCE_MONTH in trips.columns else trips
    folder = f"{new_run()}/{SOURCE_MONTH}={source_month}"
    (
        data.hint("rebalance", *STAGING_PARTITIONS)
        .write.option("compression", "snappy")
        .partitionBy(*STAGING_PARTITIONS)
        .parquet(f"{root.rstrip('/')}/{folder}")
    )
    return folder


def write_staging(trips: DataFrame, root: str, source_month: str) -> str:
    """Replaces ``source_month`` with ``trips`` (staged rows) and returns the path of their folder."""
    folder = write_month(trips, root, source_month)
    publish_change(trips.sparkSession, root, {source_month: folder})
    return f"{root.rstrip('/')}/{folder}"


def month_folders(spark: SparkSession, root: str) -> list[str]:
    """The current folder of every staged month; in an area where nothing was published, all that are there."""
    folders = published(spark, root).folders.values()
    return [f"{root.rstrip('/')}/{folder}" for folder in folders] or subfolders(spark, root, 1)


def read_staging(spark: SparkSession, root: str) -> DataFrame:
    """All staged months as one table, schemas merged across months."""
    return read_months(spark, root, month_folders(spark, root))


def read_months(spark: SparkSession, root: str, months: Sequence[str]) -> DataFrame:
    """The months in some folders below ``root`` as one table.

    One run writes a month with one schema, so one file per month tells the
    columns of all.  They come back in staging order: raw columns, derived
    columns, ``source_month``, then columns that later months added.
    """
    found = {month: a_data_file(spark, month) for month in months}
    months, samples = [month for month in months if found[month]], [file for file in found.values() if file]
    if not samples:  # no month, or none that kept a trip
        return spark.createDataFrame([], STAGING_SCHEMA)
    folders = [STAGING_SCHEMA[name] for name in (SOURCE_MONTH, *STAGING_PARTITIONS)]
    stored = spark.read.option("mergeSchema", "true").parquet(*samples).schema
    stored = T.StructType([f for f in stored.fields if f not in folders])
    try:
        df = spark.read.schema(T.StructType(stored.fields + folders)).option("basePath", root).parquet(*months)
    except SparkRuntimeException as err:
        if err.getCondition() not in MIXED_LAYOUT:
            raise
        # Read every file instead: the folder columns are lost, so the month is
        # taken from each file's path, and the date and time of day are rebuilt
        # from the pickup time.
        df = spark.read.schema(stored).option("recursiveFileLookup", "true").parquet(*months)
        month = F.regexp_extract(F.col("_metadata.file_path"), f"{SOURCE_MONTH}=([^/]+)", 1)
        df = df.withColumn(SOURCE_MONTH, month)
    df = normalize_staging(df)
    known = (*RAW_COLUMNS, *DERIVED_COLUMNS, SOURCE_MONTH, "run")
    extras = [c for c in df.columns if c not in known]
    return df.select(*RAW_COLUMNS, *DERIVED_COLUMNS, SOURCE_MONTH, *extras)
