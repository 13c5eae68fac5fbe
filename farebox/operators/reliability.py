"""How the workload's jobs behave: failures, run times, what they cost, and failures during alarms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.columns import epoch_seconds
from farebox.functions.numeric import percent, ratio, round_half_away
from farebox.operators.joins import join_small
from farebox.operators.monitor import FAILED_STATUSES

SUCCEEDED = "SUCCEEDED"
JOB_COSTS_SERVICE = "etl-jobs"
DEFAULT_WORKERS = 1


def _failed() -> Column:
    return F.col("status").isin(*FAILED_STATUSES)


def failure_streaks(runs: DataFrame) -> DataFrame:
    """The most failed runs in a row of each job, by start and run_id; runs that neither failed nor succeeded are skipped.

    An hour of a job's runs shrinks to four figures: failures before the first
    success, failures after the last, the longest streak within, and whether
    any run succeeded.  A job's hours are then joined in order, so no task
    holds a job's whole history.
    """
    ended = runs.where(_failed() | (F.col("status") == SUCCEEDED))
    order = F.array_sort(F.collect_list(F.struct("started_on", "run_id", _failed().alias("failed"))))

    def count(known: Column, run: Column) -> Column:
        last = F.when(run["failed"], known["last"] + 1).otherwise(0)
        return F.struct(
            F.when(run["failed"] & ~known["ended"], known["first"] + 1).otherwise(known["first"]).alias("first"),
            last.alias("last"), F.greatest(known["most"], last).alias("most"),
            (known["ended"] | ~run["failed"]).alias("ended"),
        )

    def join(known: Column, hour: Column) -> Column:
        return F.struct(
            F.when(hour["ended"], hour["last"]).otherwise(known["last"] + hour["last"]).alias("last"),
            F.greatest(known["most"], hour["most"], known["last"] + hour["first"]).alias("most"),
        )

    zero = F.lit(0).cast("int")
    empty = F.struct(zero.alias("first"), zero.alias("last"), zero.alias("most"), F.lit(False).alias("ended"))
    hours = ended.groupBy("job_name", F.floor(epoch_seconds("started_on") / 3600).alias("hour")).agg(
        F.aggregate(order, empty, count).alias("runs")
    )
    in_order = F.array_sort(F.collect_list(F.struct("hour", "runs")))
    joined = F.aggregate(F.transform(in_order, lambda x: x["runs"]), F.struct(zero.alias("last"), zero.alias("most")), join)
    return hours.groupBy("job_name").agg(joined["most"].cast("bigint").alias("longest_failure_streak"))


def _percentile(runs: DataFrame, share: int) -> DataFrame:
    """Each job's smallest execution time that at least ``share`` percent of its values do not exceed."""
    counts = runs.where("execution_time is not null").groupBy("job_name", "execution_time").agg(F.count(F.lit(1)).alias("n"))
    job = Window.partitionBy("job_name")  # over distinct seconds, not over runs
    ranked = counts.withColumns({"upto": F.sum("n").over(job.orderBy("execution_time")), "all": F.sum("n").over(job)})
    enough = ranked.where(F.col("upto") * 100 >= F.col("all") * share)
    return enough.groupBy("job_name").agg(F.min("execution_time").alias(f"p{share}_seconds"))


def job_reliability(runs: DataFrame, catalog: DataFrame, as_of: dt.datetime, days_back: int = 30) -> DataFrame:
    """Failures, run times, overruns and worker hours of every catalogued job over the days before ``as_of``.

    ``runs`` holds one row per run.  Job names match exactly.  Jobs without
    runs have counts of 0 and nulls.
    """
    since, until = (F.lit(str(t)).cast("timestamp_ntz") for t in (as_of - dt.timedelta(days=days_back), as_of))
    runs = runs.where((F.col("started_on") >= since) & (F.col("started_on") < until))
    jobs = catalog.select("job_name", "timeout_minutes", "number_of_workers")
    seconds = F.col("execution_time")
    known = join_small(runs, jobs, ["job_name"])
    figures = known.groupBy("job_name").agg(
        F.count(F.lit(1)).alias("run_count"),
        F.count_if(_failed()).alias("failed_runs"),
        F.count_if(F.col("status") == SUCCEEDED).alias("succeeded"),
        F.avg(seconds).alias("mean_seconds"),
        F.count_if(seconds > 60 * F.col("timeout_minutes")).alias("overrun_runs"),
        (F.sum(seconds * F.col("number_of_workers")) / 3600.0).alias("worker_hours"),
    )
    rows = jobs.join(figures, "job_name", "left").join(failure_streaks(runs), "job_name", "left")
    rows = rows.join(_percentile(runs, 95), "job_name", "left")
    return rows.select(
        "job_name",
        *[F.coalesce(name, F.lit(0)).alias(name) for name in ("run_count", "failed_runs")],
        round_half_away(percent("failed_runs", F.col("failed_runs") + F.col("succeeded")), 2).alias("failure_pct"),
        F.coalesce("longest_failure_streak", F.lit(0)).alias("longest_failure_streak"),
        "mean_seconds", "p95_seconds", F.coalesce("overrun_runs", F.lit(0)).alias("overrun_runs"), "worker_hours",
    )


def job_costs(costs: DataFrame, runs: DataFrame, catalog: DataFrame, service: str = JOB_COSTS_SERVICE) -> DataFrame:
    """Each day's spend on job runs, shared among the jobs that started that day by their worker seconds.

    A day without runs keeps its cost in one row without a job, so that the
    amounts add up to what was paid.
    """
    spend = costs.where(F.col("service") == service).groupBy("usage_date").agg(F.sum("amount").alias("cost"))
    workers = catalog.select("job_name", "number_of_workers")
    seconds = F.col("execution_time") * F.coalesce("number_of_workers", F.lit(DEFAULT_WORKERS))
    per_job = (
        join_small(runs.select("job_name", "execution_time", F.to_date("started_on").alias("usage_date")), workers, ["job_name"], "left")
        .withColumn("seconds", seconds).where("seconds > 0")
        .groupBy("usage_date", "job_name").agg(F.sum("seconds").alias("seconds"))
    )
    per_day = per_job.groupBy("usage_date").agg(F.sum("seconds").alias("day_seconds"))
    shared = spend.join(per_day, "usage_date", "left").join(per_job, "usage_date", "left")
    return shared.select(
        "usage_date", "job_name",
        F.coalesce(F.col("seconds") / 3600.0, F.lit(0.0)).alias("worker_hours"),
        F.when(F.col("seconds").isNull(), F.col("cost")).otherwise(F.col("cost") * ratio("seconds", "day_seconds")).alias("amount"),
    )


def alarm_incidents(alarms: DataFrame, rules: DataFrame, runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Alarm firings joined into incidents, with the failed runs of the rule's job that were under way meanwhile.

    ``alarms`` are firing periods (rule_name, period_start, statistic_value).
    Periods of a rule that follow each other without a gap are one incident.
    ``failed_runs`` is null for rules on something other than a catalogued job.
    A run that has not completed counts at its start.
    """
    known = join_small(alarms, rules.select("rule_name", "dimension", "period_seconds"), ["rule_name"])
    seconds = epoch_seconds("period_start")
    rule = Window.partitionBy("rule_name").orderBy("period_start")  # over firing periods only
    # Consecutive periods keep their distance from the row number.
    place = F.row_number().over(rule)
    incidents = known.withColumn("run_of", seconds / F.col("period_seconds") - place).groupBy(
        "rule_name", "dimension", "run_of"
    ).agg(
        F.min("period_start").alias("started_at"),
        F.timestamp_add("SECOND", F.max("period_seconds"), F.max("period_start")).alias("ended_at"),
        F.count(F.lit(1)).alias("firing_periods"), F.max("statistic_value").alias("peak_value"),
    ).drop("run_of")
    jobs = catalog.select(F.col("job_name").alias("dimension"), F.lit(True).alias("is_job"))
    incidents = join_small(incidents, jobs, ["dimension"], "left")
    failed = runs.where(_failed()).select(
        F.col("job_name").alias("dimension"), "started_on", F.coalesce("completed_on", "started_on").alias("until")
    )
    # Both sides are dealt by day, so that a run meets only the incidents of its days.
    day = lambda since, until: F.explode(F.sequence(F.to_date(since), F.to_date(until))).alias("day")
    spans = incidents.select("rule_name", "dimension", "started_at", "ended_at", day("started_at", "ended_at"))
    failed = failed.where("until >= started_on").select("*", day("started_on", "until"))
    first_common_day = F.greatest(F.to_date("started_on"), F.to_date("started_at"))
    meanwhile = spans.join(failed, ["dimension", "day"]).where(
        (F.col("started_on") < F.col("ended_at")) & (F.col("until") >= F.col("started_at")) & (F.col("day") == first_common_day)
    )
    counts = meanwhile.groupBy("rule_name", "started_at").agg(F.count(F.lit(1)).alias("failed_runs"))
    return incidents.join(counts, ["rule_name", "started_at"], "left").select(
        "rule_name", "started_at", "ended_at", "firing_periods", "peak_value",
        F.when(F.col("is_job"), F.coalesce("failed_runs", F.lit(0))).alias("failed_runs"),
    )
