"""Monitoring analytics on small run, metric and cost tables built by the tests (made up)."""

import datetime as dt
import random

from farebox.operators import monitor

RUNS_SCHEMA = (
    "run_id bigint, job_name string, status string, started_on timestamp_ntz, completed_on timestamp_ntz, "
    "execution_time bigint, error_message string, attempt int, observed_on timestamp_ntz"
)
METRICS_SCHEMA = "ts timestamp_ntz, metric string, dimension string, value double, received_on timestamp_ntz"
RULES_SCHEMA = (
    "rule_name string, metric string, dimension string, statistic string, comparison string, "
    "threshold double, evaluation_periods int, period_seconds int"
)


def t(h, m=0, day=1):
    return dt.datetime(2024, 2, day, h, m)


def snapshot(run, job, status, start, seen, end=None, err=None):
    return (run, job, status, start, end, None if end is None else 60, err, 1, seen)


def test_run_state_keeps_newest_snapshot_in_any_batch_order(spark, scratch):
    from farebox.sources.run_state import read_run_state, upsert_run_snapshots

    snaps = [
        snapshot(1, "a", "STARTING", t(1), t(1, 1)),
        snapshot(1, "a", "RUNNING", t(1), t(1, 5)),
        snapshot(1, "a", "FAILED", t(1), t(1, 9), t(1, 9), "trace  "),
        snapshot(1, "a", "FAILED", t(1), t(1, 9), t(1, 9), "trace  "),
        snapshot(2, "b ", "SUCCEEDED", t(2), t(2, 3), t(2, 3)),
    ]
    expected = {(1, "FAILED", "trace  "), (2, "SUCCEEDED", None)}
    for seed in range(3):
        order = snaps[:]
        random.Random(seed).shuffle(order)
        root = f"{scratch}/state{seed}"
        for one in order:
            upsert_run_snapshots(spark.createDataFrame([one], RUNS_SCHEMA), root)
        state = read_run_state(spark, root)
        assert {(r["run_id"], r["status"], r["error_message"]) for r in state.collect()} == expected
        assert {r["job_name"] for r in state.collect()} == {"a", "b "}


def test_latest_runs_match_names_exactly_and_report_no_runs(spark):
    runs = spark.createDataFrame([
        snapshot(1, "a", "SUCCEEDED", t(1), t(2), t(2)),
        snapshot(2, "a", "FAILED", t(3), t(4), t(4), "boom"),
        snapshot(3, "a", "SUCCEEDED", t(3), t(4), t(4)),
        snapshot(4, "a ", "SUCCEEDED", t(9), t(9), t(9)),
        snapshot(5, "retired", "SUCCEEDED", t(9), t(9), t(9)),
    ], RUNS_SCHEMA)
    catalog = spark.createDataFrame([("a",), ("never",)], "job_name string")
    out = {r["job_name"]: r for r in monitor.latest_job_runs(runs, catalog).collect()}
    assert set(out) == {"a", "never"}
    # Two runs started at 03:00; the greater run_id wins.
    assert out["a"]["status"] == "SUCCEEDED" and out["a"]["started_on"] == t(3)
    assert out["never"]["status"] == "NO_RUNS" and out["never"]["started_on"] is None


def test_metric_windows_bucket_and_bound_the_look_back(spark):
    points = spark.createDataFrame([
        (t(10, 0), "cpu", "w", 1.0, t(10)),
        (t(10, 4), "cpu", "w", 3.0, t(10)),
        (t(10, 5), "cpu", "w", None, t(10)),
        (t(10, 59), "cpu", "w", 5.0, t(10)),
        (t(11, 0), "cpu", "w", 7.0, t(10)),
        (t(9, 59), "cpu", "w", 9.0, t(10)),
    ], METRICS_SCHEMA)
    out = sorted(tuple(r) for r in monitor.metric_windows(points, t(11), 1).collect())
    assert out == [
        ("cpu", "w", t(10, 0), 2, 4.0, 2.0, 3.0),
        ("cpu", "w", t(10, 5), 1, None, None, None),
        ("cpu", "w", t(10, 55), 1, 5.0, 5.0, 5.0),
    ]


def test_alarm_needs_consecutive_breaching_periods(spark):
    rules = spark.createDataFrame([
        ("cpu-high", "cpu", "w", "avg", "greater_than", 80.0, 2, 300),
        ("fails", "failed", "j", "sum", "greater_than", 0.0, 1, 300),
    ], RULES_SCHEMA)
    points = spark.createDataFrame([
        (t(10, 0), "cpu", "w", 90.0, t(10)),
        (t(10, 5), "cpu", "w", 95.0, t(10)),
        (t(10, 10), "cpu", "w", 70.0, t(10)),
        (t(10, 15), "cpu", "w", 99.0, t(10)),
        # 10:20 has no data: the run starting at 10:15 is broken.
        (t(10, 25), "cpu", "w", 99.0, t(10)),
        (t(10, 30), "cpu", "w", 85.0, t(10)),
        (t(10, 30), "cpu", "w", None, t(10)),
        (t(10, 31), "cpu", "other", 99.0, t(10)),
        (t(10, 0), "failed", "j", 0.0, t(10)),
        (t(10, 5), "failed", "j", 2.0, t(10)),
    ], METRICS_SCHEMA)
    out = sorted(tuple(r) for r in monitor.threshold_alarms(points, rules).collect())
    assert out == [
        ("cpu-high", t(10, 5), 95.0),
        ("cpu-high", t(10, 30), 85.0),
        ("fails", t(10, 5), 2.0),
    ]


def test_cost_rollup_window_and_total(spark):
    costs = spark.createDataFrame([
        (dt.date(2024, 2, 22), "etl", 1.0), (dt.date(2024, 2, 23), "etl", 2.0),
        (dt.date(2024, 2, 23), "etl", -0.5), (dt.date(2024, 2, 29), "wh", 0.125),
        (dt.date(2024, 3, 1), "wh", 9.0),
    ], "usage_date date, service string, amount double")
    out = sorted(monitor.cost_rollup(costs, dt.datetime(2024, 3, 1)).collect(), key=lambda r: (r["is_total"], str(r["usage_date"])))
    assert [tuple(r) for r in out] == [
        (dt.date(2024, 2, 23), "etl", 1.5, False),
        (dt.date(2024, 2, 29), "wh", 0.125, False),
        (None, None, 1.63, True),
    ]
    empty = monitor.cost_rollup(costs, dt.datetime(2023, 1, 1)).collect()
    assert [tuple(r) for r in empty] == [(None, None, 0.0, True)]


def test_budget_breaches_first_day_per_period(spark):
    costs = spark.createDataFrame([
        (dt.date(2024, 2, 1), "etl", 10.0), (dt.date(2024, 2, 2), "etl", 31.0),
        (dt.date(2024, 2, 3), "etl", 2.0), (dt.date(2024, 2, 4), "etl", 4.0),
    ], "usage_date date, service string, amount double")
    budgets = spark.createDataFrame([
        ("m80", "monthly", "MONTHLY", 50.0, "ACTUAL", 80.0, "PERCENTAGE"),
        ("mf100", "monthly", "MONTHLY", 50.0, "FORECASTED", 100.0, "PERCENTAGE"),
        ("d3", "daily", "DAILY", 5.0, "ACTUAL", 3.0, "ABSOLUTE_VALUE"),
    ], "notification_name string, budget_name string, time_unit string, limit_amount double, "
       "notification_type string, threshold double, threshold_type string")
    out = sorted(tuple(r) for r in monitor.budget_breaches(costs, budgets).collect())
    assert out == [
        ("d3", dt.date(2024, 2, 1), dt.date(2024, 2, 1), 10.0),
        ("d3", dt.date(2024, 2, 2), dt.date(2024, 2, 2), 31.0),
        ("d3", dt.date(2024, 2, 4), dt.date(2024, 2, 4), 4.0),
        ("m80", dt.date(2024, 2, 1), dt.date(2024, 2, 2), 41.0),
        ("mf100", dt.date(2024, 2, 1), dt.date(2024, 2, 1), 290.0),
    ]


def test_overall_status(spark):
    runs = spark.createDataFrame([
        snapshot(1, "trips-raw-to-staging", "FAILED", t(1), t(2), t(2), "x"),
        snapshot(2, "trips-staging-to-marts", "SUCCEEDED", t(1), t(2), t(2)),
    ], RUNS_SCHEMA)
    catalog = spark.createDataFrame([("trips-raw-to-staging",), ("trips-staging-to-marts",)], "job_name string")
    metrics = spark.createDataFrame([
        (dt.datetime(2024, 2, 29, 23, 10), "failed_tasks", "trips-raw-to-staging", 2.0, t(1)),
        (dt.datetime(2024, 2, 29, 23, 20), "failed_tasks", "trips-raw-to-staging", 0.0, t(1)),
        (dt.datetime(2024, 2, 29, 21, 0), "failed_tasks", "trips-raw-to-staging", 5.0, t(1)),
    ], METRICS_SCHEMA)
    costs = spark.createDataFrame([(dt.date(2024, 2, 28), "etl", 1.234)], "usage_date date, service string, amount double")
    as_of = dt.datetime(2024, 3, 1)
    row = monitor.overall_health_status(runs, catalog, metrics, costs, as_of).first()
    assert tuple(row) == ("UNHEALTHY", 1, 1, 1.23)
    degraded = monitor.overall_health_status(runs, catalog, metrics, costs, as_of, available=False).first()
    assert degraded["overall_status"] == "DEGRADED" and degraded["failed_jobs"] == 1
