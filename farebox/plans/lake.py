"""Runnable lake jobs: landing, multi-month staging, external tables, typed loads, exports.

Each function takes ``(spark, data_dir)``, does its job on every call, and
writes under the folder that the shared scratch root holds for these tables, so
a repeated call replaces what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from farebox.operators import checks, reports
from farebox.operators.drift import feed_drift as drift
from farebox.operators.marts import Marts
from farebox.plans.jobs import raw_to_staging as stage_month
from farebox.plans.trips import DATASET_NAME
from farebox.plans.workspace import FIRST_MONTH, NEXT_MONTH, table_path, workspace
from farebox.schemas import MARTS
from farebox.session import new_run_folder
from farebox.sources.catalog import ExternalTable
from farebox.sources.catalog import register_external_tables as register
from farebox.sources.export import export_csv, export_summary
from farebox.sources.raw import land_raw_month as land
from farebox.sources.staging import month_folders, read_staging

RAW_DATASET = "nyc_taxi"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _now(summary: DataFrame) -> DataFrame:
    """A summary of a few rows as it is now, whatever later runs replace."""
    return summary.sparkSession.createDataFrame(summary.collect(), summary.schema)


def land_raw_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land February's raw file under dataset/year/month folders and count it back."""
    root = f"{workspace(spark, data_dir).root}/landing"
    landed = land(_table(spark, data_dir, "trips_raw"), root, 2024, 2, RAW_DATASET)
    return _now(landed)


def stage_months(spark: SparkSession, data_dir: str, staging_root: str) -> None:
    """Stage February's file and the drifted March file, each with its own schema."""
    stage_month(_table(spark, data_dir, "trips_raw_next"), staging_root, NEXT_MONTH)
    stage_month(_table(spark, data_dir, "trips_raw"), staging_root, FIRST_MONTH)


def stage_two_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage two months into one staging area and read them back as one table."""
    staging_root = new_run_folder(spark, "two_months")
    stage_months(spark, data_dir, staging_root)
    return read_staging(spark, staging_root)


def register_external_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the landed raw months, the two-month staging area and its marts by name."""
    layers = workspace(spark, data_dir).two_months()
    tables = [
        # Month folders are two-digit text ("02"), as landing reports them.
        ExternalTable("raw_trips", layers["raw"], ("dataset", "year", "month"), (("month", T.StringType()),), 3),
        ExternalTable(
            "staging_trips", layers["staging"], ("source_month", "pickup_date", "time_of_day_category"),
            folders=tuple(month_folders(spark, layers["staging"])),
        ),
    ] + [ExternalTable(spec.name, f"{layers['curated']}/{spec.name}", spec.partitions) for spec in MARTS]
    database = "farebox_lake_" + workspace(spark, data_dir).database.rsplit("_", 1)[-1]
    return register(spark, database, tables)


def load_typed_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed daily_summary table loaded from the mart files (the other four load alike)."""
    tables = workspace(spark, data_dir).reload_typed_tables()
    return spark.table(tables["daily_summary"])


def typed_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart values that broke a typed-table rule during the load."""
    ws = workspace(spark, data_dir)
    ws.typed_tables()
    return spark.read.schema(
        "table_name string, filename string, colname string, type string, raw_field_value string, err_reason string"
    ).parquet(ws.rejects_path)


def exported_reports(m: Marts) -> dict[str, DataFrame]:
    """The reports that are exported for download, by name."""
    return {
        "daily_volume_bands": reports.daily_volume_bands(m.daily_summary).drop("metric_category"),
        "rush_hour_profile": reports.rush_hour_profile(m.hourly_patterns).drop("metric_category"),
        "payment_totals": reports.payment_totals(m.payment_analysis).drop("metric_category"),
        "executive_summary": reports.executive_summary(m.daily_summary, m.hourly_patterns, DATASET_NAME),
        "trip_reconciliation": checks.trip_reconciliation(m),
    }


def export_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export five reports as single ordered CSV files; one row per export."""
    exports = exported_reports(workspace(spark, data_dir).marts())
    root = f"{workspace(spark, data_dir).root}/exports"
    out = None
    for name, report in exports.items():
        path = f"{root}/{name}"
        export_csv(report, path)
        summary = export_summary(spark, name, path)
        out = summary if out is None else out.unionByName(summary)
    return _now(out)


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How March's raw file differs from February's, column by column."""
    return drift(_table(spark, data_dir, "trips_raw_next"), _table(spark, data_dir, "trips_raw"))
