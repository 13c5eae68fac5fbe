"""CSV exports of reports for download."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def export_csv(report: DataFrame, path: str) -> None:
    """Write ``report`` as one CSV file with a header, rows in the report's order.

    Reports are small, ordered results; ``coalesce(1)`` after the sort keeps
    that order in the single output file.  Nulls become empty fields and only
    fields that need it are quoted.  A rerun replaces the file.
    """
    (
        report.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def export_summary(spark: SparkSession, name: str, path: str) -> DataFrame:
    """One row for a written export: export_name, row_count (data rows), column_names (header line)."""
    lines = spark.read.text(path)
    header = lines.limit(1).select(F.col("value").alias("column_names"))
    rows = spark.read.option("header", True).option("multiLine", True).csv(path).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    return rows.select(F.lit(name).alias("export_name"), "row_count", header.scalar().alias("column_names"))
