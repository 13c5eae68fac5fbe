"""Runnable trip jobs and reports over a folder of source tables.

Every function here takes ``(spark, data_dir)``, where ``data_dir`` holds
``trips_raw.parquet`` (and, for the two-month jobs, ``trips_raw_next.parquet``),
and returns a DataFrame.  Shared layers (staging, marts, typed tables) are
built once per session by :mod:`farebox.plans.workspace`.

Reports come in two families, as analysts use them: core reports and
digests read the typed tables (measures already fixed to their decimal
scale), trend and summary reports read the unrounded Parquet marts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import checks, dashboard, fares, marts, masking, profile, reports, zones
from farebox.operators.clean import cleaning_audit as audit_raw
from farebox.operators.clean import rejects_by_day as clean_rejects_by_day
from farebox.operators.clean import rejects_by_rule, with_reject_reason
from farebox.plans.workspace import table_path, workspace
from farebox.session import new_run_folder
from farebox.sources.raw import read_raw
from farebox.sources.staging import month_folders

DATASET_NAME = "NYC Yellow Taxi - February 2024"
# The moment freshness is judged at when no other time is given.
DEFAULT_AS_OF = dt.datetime(2024, 3, 1)
# Forecasts learn from trips before this time: the last full week of the delivered month is left to check them.
FORECAST_FROM = dt.datetime(2024, 2, 23)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, table_path(data_dir, "trips_raw"))


# ------------------------------------------------------------ jobs and marts


def raw_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage February's raw trips and return every stored staging row."""
    return workspace(spark, data_dir).stage_again()


def staging_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the five marts from staging; one row per mart with rows written."""
    return workspace(spark, data_dir).rebuild_marts()


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_raw(_raw(spark, data_dir))


def rejected_trips_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected raw trips with the first rule they break; count per rule."""
    raw = _raw(spark, data_dir)
    quarantine = f"{new_run_folder(spark, 'quarantine')}/rejected_trips"
    with_reject_reason(raw).where(F.col("rule").isNotNull()).write.mode("overwrite").parquet(quarantine)
    stored = spark.read.parquet(quarantine)
    return rejects_by_rule(stored, raw)


def rejects_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw trips per pickup date and first broken rule."""
    return clean_rejects_by_day(_raw(spark, data_dir))


def staging_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.staging_summary(workspace(spark, data_dir).staging())


def staging_file_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, bytes and rows per staging folder (source month, date, time of day).

    Many small files slow every later scan; this shows how each staging run
    laid its month out.
    """
    ws = workspace(spark, data_dir)
    ws.staging_report()
    stored = spark.read.option("basePath", ws.staging_root).parquet(*month_folders(spark, ws.staging_root))
    return profile.file_profile(stored, ["source_month", "pickup_date", "time_of_day_category"])


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return workspace(spark, data_dir).marts().daily_summary


def hourly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return workspace(spark, data_dir).marts().hourly_patterns


def payment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return workspace(spark, data_dir).marts().payment_analysis


def distance_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return workspace(spark, data_dir).marts().distance_analysis


def location_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return workspace(spark, data_dir).marts().location_analysis


# ------------------------------------------------------------- core reports


def _typed(spark: SparkSession, data_dir: str):
    return workspace(spark, data_dir).typed_marts()


def _marts(spark: SparkSession, data_dir: str):
    return workspace(spark, data_dir).marts()


def daily_overview(spark, data_dir):
    return reports.daily_overview(_typed(spark, data_dir).daily_summary)


def day_type_revenue(spark, data_dir):
    return reports.day_type_revenue(_typed(spark, data_dir).daily_summary)


def hourly_demand(spark, data_dir):
    return reports.hourly_demand(_typed(spark, data_dir).hourly_patterns)


def peak_revenue_hours(spark, data_dir):
    return reports.peak_revenue_hours(_typed(spark, data_dir).hourly_patterns)


def speed_by_time_of_day(spark, data_dir):
    return reports.speed_by_time_of_day(_typed(spark, data_dir).hourly_patterns)


def payment_share(spark, data_dir):
    return reports.payment_share(_typed(spark, data_dir).payment_analysis)


def payment_by_day_type(spark, data_dir):
    return reports.payment_by_day_type(_typed(spark, data_dir).payment_analysis)


def distance_share(spark, data_dir):
    return reports.distance_share(_typed(spark, data_dir).distance_analysis)


def distance_by_time_of_day(spark, data_dir):
    return reports.distance_by_time_of_day(_typed(spark, data_dir).distance_analysis)


def rate_code_performance(spark, data_dir):
    return reports.rate_code_performance(_typed(spark, data_dir).location_analysis)


def rate_code_popularity(spark, data_dir):
    return reports.rate_code_popularity(_typed(spark, data_dir).location_analysis)


def fare_gap_matrix(spark, data_dir):
    m = _typed(spark, data_dir)
    return reports.fare_gap_matrix(m.payment_analysis, m.distance_analysis)


def hour_vs_day_demand(spark, data_dir):
    m = _typed(spark, data_dir)
    return reports.hour_vs_day_demand(m.hourly_patterns, m.daily_summary)


def peak_demand_hours(spark, data_dir):
    return reports.peak_demand_hours(_typed(spark, data_dir).hourly_patterns)


def low_efficiency_periods(spark, data_dir):
    return reports.low_efficiency_periods(_typed(spark, data_dir).hourly_patterns)


def tip_recommendations(spark, data_dir):
    return reports.tip_recommendations(_typed(spark, data_dir).payment_analysis)


# ---------------------------------------------------- trend and summary reports


def daily_volume_bands(spark, data_dir):
    return reports.daily_volume_bands(_marts(spark, data_dir).daily_summary)


def weekly_trends(spark, data_dir):
    return reports.weekly_trends(_marts(spark, data_dir).daily_summary)


def location_totals(spark, data_dir):
    return reports.location_totals(_marts(spark, data_dir).location_analysis)


def rush_hour_profile(spark, data_dir):
    return reports.rush_hour_profile(_marts(spark, data_dir).hourly_patterns)


def day_period_distribution(spark, data_dir):
    return reports.day_period_distribution(_marts(spark, data_dir).hourly_patterns)


def payment_totals(spark, data_dir):
    return reports.payment_totals(_marts(spark, data_dir).payment_analysis)


def distance_totals(spark, data_dir):
    return reports.distance_totals(workspace(spark, data_dir).staging())


def executive_summary(spark, data_dir):
    m = _marts(spark, data_dir)
    return reports.executive_summary(m.daily_summary, m.hourly_patterns, DATASET_NAME)


def daily_volatility(spark, data_dir):
    return reports.daily_volatility(_marts(spark, data_dir).daily_summary)


# ------------------------------------------------------------------ digests


def recent_days(spark, data_dir):
    return reports.recent_days(_typed(spark, data_dir).daily_summary)


def busiest_hours(spark, data_dir):
    return reports.busiest_hours(_typed(spark, data_dir).hourly_patterns)


def payment_digest(spark, data_dir):
    return reports.payment_digest(_typed(spark, data_dir).payment_analysis)


def distance_digest(spark, data_dir):
    return reports.distance_digest(_typed(spark, data_dir).distance_analysis)


def rate_code_digest(spark, data_dir):
    return reports.rate_code_digest(_typed(spark, data_dir).location_analysis)


def day_type_digest(spark, data_dir):
    return reports.day_type_digest(_typed(spark, data_dir).daily_summary)


# ------------------------------------------------------------------ dashboard


def kpi_summary(spark, data_dir):
    return dashboard.kpi_summary(_marts(spark, data_dir).daily_summary)


def daily_trends(spark, data_dir):
    return dashboard.daily_trends(_marts(spark, data_dir).daily_summary)


def hourly_trends(spark, data_dir):
    return dashboard.hourly_trends(_marts(spark, data_dir).hourly_patterns)


def payment_mix(spark, data_dir):
    return dashboard.payment_mix(_marts(spark, data_dir).payment_analysis)


def top_rate_codes(spark, data_dir):
    return dashboard.top_rate_codes(_marts(spark, data_dir).location_analysis)


def distance_profile(spark, data_dir):
    return dashboard.distance_profile(workspace(spark, data_dir).staging())


# ---------------------------------------------------------------- validation


def mart_row_counts(spark, data_dir):
    return checks.mart_row_counts(_marts(spark, data_dir))


def mart_overview(spark, data_dir):
    return checks.mart_overview(_typed(spark, data_dir))


def trip_reconciliation(spark, data_dir):
    return checks.trip_reconciliation(_marts(spark, data_dir))


def date_coverage(spark, data_dir):
    return checks.date_coverage(_marts(spark, data_dir).daily_summary)


def revenue_reconciliation(spark, data_dir):
    m = _marts(spark, data_dir)
    return checks.revenue_reconciliation(m.daily_summary, m.payment_analysis)


def mart_totals(spark, data_dir):
    m = _marts(spark, data_dir)
    return checks.mart_totals(m.payment_analysis, m.distance_analysis, m.location_analysis)


def load_summary_text(spark, data_dir):
    return checks.load_summary_text(_typed(spark, data_dir))


def data_freshness(spark, data_dir, as_of: dt.datetime = DEFAULT_AS_OF):
    return checks.data_freshness(_marts(spark, data_dir).daily_summary, as_of)


def missing_days(spark, data_dir):
    return checks.missing_days(_marts(spark, data_dir).daily_summary)


def health_score(spark, data_dir, as_of: dt.datetime = DEFAULT_AS_OF):
    return checks.health_score(_marts(spark, data_dir), as_of)


# ------------------------------------------------------------------ profiling


def null_profile(spark, data_dir):
    return profile.null_profile(_raw(spark, data_dir))


def time_range_profile(spark, data_dir):
    return profile.time_range_profile(_raw(spark, data_dir))


def mean_profile(spark, data_dir):
    return profile.mean_profile(_raw(spark, data_dir))


def distinct_profile(spark, data_dir):
    return profile.distinct_profile(_raw(spark, data_dir))


def top_values(spark, data_dir):
    return profile.top_values(_raw(spark, data_dir))


# ---------------------------------------------------------- zones and fares


def zone_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that start and end in each taxi zone by hour and day type."""
    return zones.zone_hotspots(workspace(spark, data_dir).staging())


def zone_demand_forecast(spark: SparkSession, data_dir: str, cutoff: dt.datetime = FORECAST_FROM) -> DataFrame:
    """Expected and actual pickups per zone and hour for the week from ``cutoff``."""
    return zones.zone_demand_forecast(workspace(spark, data_dir).staging(), cutoff)


def expected_fares(spark: SparkSession, data_dir: str, cutoff: dt.datetime = FORECAST_FROM) -> DataFrame:
    """Trips from ``cutoff`` on with the fare that earlier trips suggest."""
    return fares.expected_fares(workspace(spark, data_dir).staging(), cutoff)


def fare_distance_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely fares follow distance under each rate code."""
    return fares.fare_distance_correlation(workspace(spark, data_dir).staging())


def masked_trips(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Staged trips for development use, with zones only where at least ``k`` trips share them."""
    return masking.masked_trips(workspace(spark, data_dir).staging(), k)
