"""Runnable monitoring jobs over a folder of operational tables.

Each function takes ``(spark, data_dir)``; ``data_dir`` holds ``job_runs``,
``job_catalog``, ``job_metrics``, ``service_costs``, ``alarm_rules`` and
``budget_notifications`` as Parquet files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import monitor, reliability
from farebox.plans.workspace import table_path
from farebox.session import new_run_folder
from farebox.sources.run_state import read_run_state, upsert_run_snapshots

# The time monitoring questions are asked at when no other time is given:
# the end of the month the delivered records cover.
DEFAULT_AS_OF = dt.datetime(2024, 3, 1)
# The look-back that covers that whole month.
MONTH_HOURS = 720


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def job_run_state(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Upsert the run snapshots week by week into the run-state table at ``root`` and read it back."""
    root = root or f"{new_run_folder(spark, 'run_state')}/job_run_state"
    snapshots = _table(spark, data_dir, "job_runs")
    week = F.date_trunc("week", F.col("observed_on").cast("date"))
    for row in snapshots.select(week.alias("week")).distinct().orderBy("week").collect():
        upsert_run_snapshots(snapshots.where(week == row["week"]), root)
    return read_run_state(spark, root)


def latest_job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest run of every catalogued job, or NO_RUNS."""
    runs = monitor.run_state(_table(spark, data_dir, "job_runs"))
    return monitor.latest_job_runs(runs, _table(spark, data_dir, "job_catalog"))


def metric_windows(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                   hours_back: float = MONTH_HOURS) -> DataFrame:
    """Metric summaries per five-minute period over the month before ``as_of``."""
    return monitor.metric_windows(_table(spark, data_dir, "job_metrics"), as_of, hours_back)


def threshold_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which an alarm rule fires."""
    return monitor.threshold_alarms(_table(spark, data_dir, "job_metrics"), _table(spark, data_dir, "alarm_rules"))


def cost_rollup(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Cost per day and service over the week before ``as_of``, with a rounded total."""
    return monitor.cost_rollup(_table(spark, data_dir, "service_costs"), as_of)


def cost_by_usage_type(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Cost and line items per service and usage type over the week before ``as_of``."""
    return monitor.cost_by_usage_type(_table(spark, data_dir, "service_costs"), as_of)


def budget_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """First firing day per budget notification and period."""
    return monitor.budget_breaches(
        _table(spark, data_dir, "service_costs"), _table(spark, data_dir, "budget_notifications")
    )


def overall_health_status(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                          available: bool = True) -> DataFrame:
    """One overall status from the main jobs, serving availability, failures and cost."""
    runs = monitor.run_state(_table(spark, data_dir, "job_runs"))
    return monitor.overall_health_status(
        runs,
        _table(spark, data_dir, "job_catalog"),
        _table(spark, data_dir, "job_metrics"),
        _table(spark, data_dir, "service_costs"),
        as_of,
        available,
    )


def job_reliability(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                    days_back: int = 30) -> DataFrame:
    """Failures, streaks, run times, overruns and worker hours of every catalogued job."""
    runs = monitor.run_state(_table(spark, data_dir, "job_runs"))
    return reliability.job_reliability(runs, _table(spark, data_dir, "job_catalog"), as_of, days_back)


def job_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every job costs per day."""
    runs = monitor.run_state(_table(spark, data_dir, "job_runs"))
    return reliability.job_costs(_table(spark, data_dir, "service_costs"), runs, _table(spark, data_dir, "job_catalog"))


def alarm_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarm firings as incidents, with the job runs that failed meanwhile."""
    runs = monitor.run_state(_table(spark, data_dir, "job_runs"))
    rules, catalog = _table(spark, data_dir, "alarm_rules"), _table(spark, data_dir, "job_catalog")
    return reliability.alarm_incidents(threshold_alarms(spark, data_dir), rules, runs, catalog)
