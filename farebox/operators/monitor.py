"""Monitoring analytics over job-run snapshots, metric points and cost line items.

Run snapshots, metric points and cost items grow with the workload, and one
job (the staging job) produces far more of them than the others.  Every
reduction here is therefore an aggregate that Spark combines partially on
each task before shuffling (``max_by``, ``sum``, ``count``), and the small
configuration tables (alarm rules, budgets) are joined by equality on their
keys, never as a cross product.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.columns import epoch_seconds, from_epoch_seconds, period_start
from farebox.functions.numeric import round_half_away
from farebox.operators.joins import join_small

RUN_COLUMNS = (
    "run_id", "job_name", "status", "started_on", "completed_on", "execution_time",
    "error_message", "attempt", "observed_on",
)
LATEST_RUN_COLUMNS = ("status", "started_on", "completed_on", "execution_time", "error_message")
FAILED_STATUSES = ("FAILED", "ERROR", "TIMEOUT")
NO_RUNS = "NO_RUNS"

# The two jobs whose latest runs decide the overall status.
MAIN_JOBS = ("trips-raw-to-staging", "trips-staging-to-marts")
FAILED_TASKS_METRIC = "failed_tasks"
DEFAULT_PERIOD_SECONDS = 300


def _ts(value) -> Column:
    return F.lit(str(value)).cast("timestamp_ntz")


# ------------------------------------------------------------------ job runs


def run_state(snapshots: DataFrame) -> DataFrame:
    """One row per run_id: the snapshot with the greatest observed_on.

    Snapshots equal in run_id and observed_on are copies, so which copy wins
    does not matter.  ``max_by`` is combined partially per task, so a run
    with many snapshots never gathers them in one place.
    """
    newest = snapshots.groupBy("run_id").agg(
        F.max_by(F.struct(*[c for c in RUN_COLUMNS if c != "run_id"]), "observed_on").alias("s")
    )
    return newest.select("run_id", *[F.col(f"s.{c}").alias(c) for c in RUN_COLUMNS if c != "run_id"])


def merge_run_state(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of snapshots into a run-state table; the newer observed_on wins."""
    return run_state(state.select(*RUN_COLUMNS).unionByName(batch.select(*RUN_COLUMNS)))


def latest_job_runs(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Newest run of every catalogued job, or NO_RUNS for jobs that never ran.

    ``runs`` holds one row per run.  The newest run is the greatest
    started_on, ties to the greater run_id.  Job names match exactly.
    """
    per_job = runs.groupBy("job_name").agg(
        F.max_by(F.struct(*LATEST_RUN_COLUMNS), F.struct("started_on", "run_id")).alias("latest")
    )
    jobs = catalog.select("job_name").distinct()
    joined = jobs.join(per_job, "job_name", "left")
    return joined.select(
        "job_name",
        F.coalesce(F.col("latest.status"), F.lit(NO_RUNS)).alias("status"),
        *[F.col(f"latest.{c}").alias(c) for c in LATEST_RUN_COLUMNS if c != "status"],
    )


# ------------------------------------------------------------------- metrics


def metric_windows(
    metrics: DataFrame,
    as_of: dt.datetime | None,
    hours_back: float | None = 1,
    period_seconds: int = DEFAULT_PERIOD_SECONDS,
) -> DataFrame:
    """Count, sum, mean and max per metric, dimension and period within the look-back.

    Points with ``as_of - hours_back <= ts < as_of`` count (no bound when
    ``as_of`` or ``hours_back`` is None); arrival time is ignored.  The time
    filter is a plain comparison on ``ts`` and reaches the Parquet scan.
    """
    points = metrics
    if as_of is not None:
        points = points.where(F.col("ts") < _ts(as_of))
        if hours_back is not None:
            start = as_of - dt.timedelta(hours=hours_back)
            points = points.where(F.col("ts") >= _ts(start))
    return window_summary(points, period_seconds)


def window_summary(points: DataFrame, period_seconds: int = DEFAULT_PERIOD_SECONDS) -> DataFrame:
    """Count, sum, mean and max of value per metric, dimension and period of ``ts``."""
    return (
        points.groupBy("metric", "dimension", period_start("ts", period_seconds).alias("period_start"))
        .agg(
            F.count(F.lit(1)).alias("sample_count"),
            F.sum("value").alias("sum_value"),
            F.avg("value").alias("avg_value"),
            F.max("value").alias("max_value"),
        )
    )


_COMPARISONS = {
    "greater_than": lambda v, t: v > t,
    "greater_than_or_equal": lambda v, t: v >= t,
    "less_than": lambda v, t: v < t,
    "less_than_or_equal": lambda v, t: v <= t,
}


def _breaches(value: Column, threshold: Column, comparison: Column) -> Column:
    expr = None
    for name, test in _COMPARISONS.items():
        cond = comparison == name
        expr = F.when(cond, test(value, threshold)) if expr is None else expr.when(cond, test(value, threshold))
    return expr.otherwise(F.lit(False))


def threshold_alarms(metrics: DataFrame, rules: DataFrame) -> DataFrame:
    """Periods in which a rule fires: its statistic breaches for N periods running.

    A period counts when it holds a non-null value; a period with no data
    breaks the run.  Instead of a window over each rule's whole history, each
    breaching period vouches for itself and the N - 1 periods after it; a
    period fires when N breaching periods vouch for it, which is one grouped
    count that Spark spreads over all tasks.
    """
    points = metrics.where(F.col("value").isNotNull()).select("ts", "metric", "dimension", "value")
    rule_cols = rules.select(
        "rule_name", "metric", "dimension", "statistic", "comparison", "threshold",
        "evaluation_periods", "period_seconds",
    )
    matched = join_small(points, rule_cols, ["metric", "dimension"])
    period_secs = F.col("period_seconds").cast("long")
    per_period = matched.groupBy(
        "rule_name", "statistic", "comparison", "threshold", "evaluation_periods", "period_seconds",
        F.floor(epoch_seconds("ts") / period_secs).cast("long").alias("period_index"),
    ).agg(F.sum("value").alias("s"), F.avg("value").alias("a"), F.max("value").alias("m"))
    stat = (
        F.when(F.col("statistic") == "sum", F.col("s"))
        .when(F.col("statistic") == "avg", F.col("a"))
        .when(F.col("statistic") == "max", F.col("m"))
    )
    breaching = per_period.withColumn("statistic_value", stat).where(
        _breaches(F.col("statistic_value"), F.col("threshold"), F.col("comparison"))
    )
    vouched = breaching.select(
        "rule_name",
        "evaluation_periods",
        "period_seconds",
        "statistic_value",
        F.explode(F.sequence(F.lit(0), F.col("evaluation_periods") - 1)).alias("ahead"),
        "period_index",
    ).withColumn("target", F.col("period_index") + F.col("ahead"))
    votes = vouched.groupBy("rule_name", "evaluation_periods", "period_seconds", "target").agg(
        F.count(F.lit(1)).alias("votes"),
        F.max(F.when(F.col("ahead") == 0, F.col("statistic_value"))).alias("statistic_value"),
        F.max((F.col("ahead") == 0).cast("int")).alias("own"),
    )
    fired = votes.where((F.col("own") == 1) & (F.col("votes") >= F.col("evaluation_periods")))
    return fired.select(
        "rule_name",
        from_epoch_seconds(F.col("target") * F.col("period_seconds").cast("long")).alias("period_start"),
        "statistic_value",
    )


# --------------------------------------------------------------------- costs


def _window(costs: DataFrame, as_of, days_back: int) -> DataFrame:
    end = F.to_date(_ts(as_of))
    return costs.where((F.col("usage_date") >= F.date_sub(end, days_back)) & (F.col("usage_date") < end))


def cost_rollup(costs: DataFrame, as_of, days_back: int = 7) -> DataFrame:
    """Cost per day and service over the ``days_back`` days before ``as_of``, plus a rounded total."""
    week = _window(costs, as_of, days_back).select("usage_date", "service", "amount")
    details = week.groupBy("usage_date", "service").agg(F.sum("amount").alias("amount")).withColumn(
        "is_total", F.lit(False)
    )
    total = week.agg(
        round_half_away(F.coalesce(F.sum("amount"), F.lit(0.0)), 2).alias("amount")
    ).select(
        F.lit(None).cast("date").alias("usage_date"),
        F.lit(None).cast("string").alias("service"),
        "amount",
        F.lit(True).alias("is_total"),
    )
    return details.unionByName(total)


def cost_by_usage_type(costs: DataFrame, as_of, days_back: int = 7) -> DataFrame:
    """Cost per service and usage type over the ``days_back`` days before ``as_of``.

    amount is the exact sum; line_items counts the cost rows (restatements and
    repeats included); a missing usage type is its own group.
    """
    week = _window(costs, as_of, days_back)
    return week.groupBy("service", "usage_type").agg(
        F.sum("amount").alias("amount"),
        F.count(F.lit(1)).alias("line_items"),
    )


def weekly_cost(costs: DataFrame, as_of, days_back: int = 7) -> Column:
    """The rounded cost total of the week before ``as_of``, as a scalar subquery."""
    week = _window(costs, as_of, days_back)
    return week.agg(round_half_away(F.coalesce(F.sum("amount"), F.lit(0.0)), 2)).scalar()


def budget_breaches(costs: DataFrame, budgets: DataFrame) -> DataFrame:
    """First day in each period on which a budget notification fires.

    Daily spend is a grouped sum; month-to-date spend is a running sum within
    each month (a month has at most 31 daily rows).  Each day becomes one
    MONTHLY and one DAILY candidate, joined to the notifications of that time
    unit by equality.
    """
    daily = costs.groupBy("usage_date").agg(F.sum("amount").alias("spend"))
    month = F.trunc("usage_date", "month")
    running = Window.partitionBy(month).orderBy("usage_date").rowsBetween(Window.unboundedPreceding, 0)
    days = daily.withColumns(
        {
            "month_start": month,
            "mtd": F.sum("spend").over(running),
        }
    ).withColumn(
        "forecast",
        F.col("mtd") / F.dayofmonth("usage_date") * F.dayofmonth(F.last_day("usage_date")),
    )
    candidates = days.select(
        "usage_date",
        F.explode(
            F.array(
                F.struct(
                    F.lit("MONTHLY").alias("time_unit"),
                    F.col("month_start").alias("period_start"),
                    F.col("mtd").alias("actual"),
                    F.col("forecast").alias("forecast"),
                ),
                F.struct(
                    F.lit("DAILY").alias("time_unit"),
                    F.col("usage_date").alias("period_start"),
                    F.col("spend").alias("actual"),
                    F.col("spend").alias("forecast"),
                ),
            )
        ).alias("c"),
    ).select("usage_date", "c.*")
    notes = budgets.select(
        "notification_name", "time_unit", "limit_amount", "notification_type", "threshold", "threshold_type"
    )
    paired = join_small(candidates, notes, ["time_unit"])
    value = F.when(F.col("notification_type") == "FORECASTED", F.col("forecast")).otherwise(F.col("actual"))
    bar = F.when(
        F.col("threshold_type") == "PERCENTAGE", F.col("threshold") / 100.0 * F.col("limit_amount")
    ).otherwise(F.col("threshold"))
    fired = paired.withColumn("value", value).where(F.col("value") > bar)
    return fired.groupBy("notification_name", "period_start").agg(
        F.min("usage_date").alias("breach_date"),
        F.min_by("value", "usage_date").alias("amount"),
    )


# ------------------------------------------------------------- overall health


def overall_health_status(
    runs: DataFrame,
    catalog: DataFrame,
    metrics: DataFrame,
    costs: DataFrame,
    as_of,
    available: bool = True,
    jobs: tuple[str, ...] = MAIN_JOBS,
) -> DataFrame:
    """One row: overall_status, failed_jobs, recent_failure_periods, weekly_cost_usd.

    Unavailable serving wins over failures (DEGRADED over UNHEALTHY); the
    failed-job count keeps failures visible either way.
    """
    latest = latest_job_runs(runs, catalog).where(F.col("job_name").isin(*jobs))
    failed_jobs = latest.agg(F.count_if(F.col("status").isin(*FAILED_STATUSES)).cast("int")).scalar()
    failures = metric_windows(
        metrics.where((F.col("metric") == FAILED_TASKS_METRIC) & (F.col("dimension") == jobs[0])), as_of, 1
    )
    failure_periods = failures.agg(F.count_if(F.col("sum_value") > 0)).scalar()
    status = (
        F.when(~F.lit(available), "DEGRADED")
        .when(F.col("failed_jobs") > 0, "UNHEALTHY")
        .otherwise("HEALTHY")
    )
    base = latest.sparkSession.range(1).select(failed_jobs.alias("failed_jobs"))
    return base.select(
        status.alias("overall_status"),
        "failed_jobs",
        failure_periods.cast("bigint").alias("recent_failure_periods"),
        weekly_cost(costs, as_of).alias("weekly_cost_usd"),
    )
