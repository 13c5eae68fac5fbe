"""Physical plans: filters reach the scan, scans read only needed columns, no Python runs per row."""

import datetime as dt

from farebox.operators import monitor
from farebox.operators.marts import daily_summary
from farebox.operators.masking import distinct_trips
from farebox.plans.jobs import stage_trips
from farebox.plans.workspace import workspace


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_metric_look_back_is_pushed_to_the_scan(spark, sf01):
    metrics = spark.read.parquet(f"{sf01}/job_metrics.parquet")
    plan = _plan(monitor.metric_windows(metrics, dt.datetime(2024, 3, 1), 1))
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "GreaterThanOrEqual(ts" in pushed and "LessThan(ts" in pushed


def test_marts_read_only_their_columns(spark, sf01):
    marts = workspace(spark, sf01).marts()
    plan = _plan(marts.location_analysis)
    assert "ReadSchema" in plan
    plan_daily = _plan(daily_summary(workspace(spark, sf01).staging()))
    read_schema = plan_daily.split("ReadSchema: ")[1].split("\n")[0]
    assert "tip_amount" not in read_schema and "DOLocationID" not in read_schema


def test_staging_runs_without_python_evaluation(spark, sf01):
    raw = spark.read.parquet(f"{sf01}/trips_raw.parquet")
    plan = _plan(stage_trips(raw))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan
    assert "Exchange" not in plan


def test_trip_durations_are_counted_without_decimals(spark, sf01):
    plan = _plan(stage_trips(spark.read.parquet(f"{sf01}/trips_raw.parquet")))
    assert "decimal(20,6)" not in plan


def test_repeated_trips_are_looked_for_only_where_equal_trips_meet(spark, sf01):
    plan = _plan(distinct_trips(stage_trips(spark.read.parquet(f"{sf01}/trips_raw.parquet"))))
    assert plan.count("Exchange") == 1 and plan.rindex("Aggregate") < plan.index("Exchange")


def test_report_joins_broadcast_nothing_big(spark, sf01):
    marts = workspace(spark, sf01).marts()
    from farebox.operators import reports

    plan = _plan(reports.fare_gap_matrix(marts.payment_analysis, marts.distance_analysis))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_shared_mart_pass_reads_staging_once_and_shuffles_once(spark, sf01):
    from farebox.operators.marts import shared_pass_groups

    plan = _plan(shared_pass_groups(workspace(spark, sf01).staging()))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange") == 1
    assert "Expand" in plan and "SortAggregate" not in plan
