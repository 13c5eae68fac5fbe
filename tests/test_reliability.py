"""Job reliability, job costs, incidents, feed drift and run state on small made-up records."""

import datetime as dt
import os

from farebox.operators.dashboard import kpi_summary
from farebox.operators.drift import feed_drift
from farebox.operators.marts import daily_summary
from farebox.operators.monitor import RUN_COLUMNS
from farebox.operators.reliability import alarm_incidents, job_costs, job_reliability
from farebox.plans.jobs import stage_trips
from farebox.sources.published import published
from farebox.sources.run_state import RUN_STATE_SCHEMA, read_run_state, upsert_run_snapshots
from tests.trips_fixtures import trips_df

DAY = dt.datetime(2024, 2, 10)
CATALOG = "job_name string, timeout_minutes int, number_of_workers int"


def _run(run_id, job, status, hours, seconds=None, observed=0, completed=None):
    start = DAY + dt.timedelta(hours=hours)
    return (run_id, job, status, start, completed, seconds, None, 1, start + dt.timedelta(hours=observed))


def _runs(spark, rows):
    return spark.createDataFrame(rows, RUN_STATE_SCHEMA)


def test_streaks_skip_other_states_and_cross_hours(spark):
    failed, good = ("FAILED", "ERROR", "TIMEOUT"), "SUCCEEDED"
    states = [good, failed[0], failed[1], "STOPPED", failed[2], failed[0], good, failed[0], good]
    rows = [_run(i, "a", state, 0.4 * i, 10 * i) for i, state in enumerate(states)]
    # Runs 20 to 22 start together: the run_id decides, so the success stands between the failures.
    rows += [_run(20 + i, "b", state, 1, 100) for i, state in enumerate((failed[0], good, failed[0]))]
    rows += [_run(30, "a ", failed[0], 5), _run(31, "a", failed[0], -24 * 40, 9999), _run(32, "c", "RUNNING", 1)]
    catalog = spark.createDataFrame([("a", 1, 2), ("b", 1, 36), ("c", 1, 1), ("never", 1, 1)], CATALOG)
    found = {row[0]: tuple(row[1:]) for row in job_reliability(_runs(spark, rows), catalog, dt.datetime(2024, 3, 1)).collect()}
    assert found["a"] == (9, 5, 62.5, 4, 40.0, 80, 2, 2 * 360 / 3600)
    assert found["b"] == (3, 2, 66.67, 1, 100.0, 100, 3, 3.0)
    assert found["c"] == (1, 0, None, 0, None, None, 0, None) and found["never"] == (0, 0, None, 0, None, None, 0, None)


def test_95_percent_of_run_times(spark):
    catalog = spark.createDataFrame([("a", 1, 1)], CATALOG)
    for count, expected in ((1, 1), (19, 19), (20, 19), (21, 20), (40, 38)):
        runs = _runs(spark, [_run(i, "a", "SUCCEEDED", 1, i) for i in range(1, count + 1)])
        assert job_reliability(runs, catalog, dt.datetime(2024, 3, 1)).first()["p95_seconds"] == expected


def test_job_costs_add_up_to_what_was_paid(spark):
    first, second = DAY.date(), DAY.date() + dt.timedelta(days=1)
    costs = [(first, "etl-jobs", 10.0), (first, "etl-jobs", -1.0), (first, "warehouse", 99.0), (second, "etl-jobs", 4.0)]
    costs = spark.createDataFrame(costs, "usage_date date, service string, amount double")
    runs = _runs(spark, [_run(1, "a", "SUCCEEDED", 1, 3600), _run(2, "gone", "FAILED", 23, 3600), _run(3, "a", "RUNNING", 2), _run(4, "a", "FAILED", 3, 0)])
    found = sorted(map(tuple, job_costs(costs, runs, spark.createDataFrame([("a", 1, 2)], CATALOG)).collect()))
    assert found == [(first, "a", 2.0, 6.0), (first, "gone", 1.0, 3.0), (second, None, 0.0, 4.0)]


def test_incidents_count_the_failed_runs_meanwhile(spark):
    minute = lambda m: DAY + dt.timedelta(minutes=m)
    alarms = [("r", minute(m), float(m)) for m in (0, 5, 10, 20)] + [("cpu", minute(1435), 1.0), ("cpu", minute(1440), 2.0)]
    alarms = spark.createDataFrame(alarms, "rule_name string, period_start timestamp_ntz, statistic_value double")
    rules = spark.createDataFrame([("r", "a", 300), ("cpu", "machine", 300)], "rule_name string, dimension string, period_seconds int")
    runs = _runs(spark, [
        _run(1, "a", "FAILED", -48, completed=minute(2)), _run(2, "a", "ERROR", 0.25), _run(3, "a", "TIMEOUT", 0.2, completed=minute(21)),
        _run(4, "a", "SUCCEEDED", 0), _run(5, "a ", "FAILED", 0), _run(6, "a", "FAILED", -1, completed=minute(-1)),
    ])
    found = sorted(map(tuple, alarm_incidents(alarms, rules, runs, spark.createDataFrame([("a", 1, 2)], CATALOG)).collect()))
    assert found == [
        ("cpu", minute(1435), minute(1445), 2, 2.0, None), ("r", minute(0), minute(15), 3, 10.0, 2), ("r", minute(20), minute(25), 1, 20.0, 1)
    ]


def test_each_kind_of_drift(spark):
    nan = float("nan")
    before = spark.createDataFrame(
        [(1, 1.0, "Y", 5, nan, 1), (2, None, "N", 6, 1.0, 1), (2, 99.0, None, 7, None, 1)],
        "VendorID int, RatecodeID double, store_and_fwd_flag string, gone int, Airport_fee double, payment_type int",
    )
    after = spark.createDataFrame(
        [(1, 99, "Y ", 1.0, 2.0, "1"), (6, 3, "y", None, 2.0, "2")],
        "VendorID int, RatecodeID bigint, store_and_fwd_flag string, airport_fee double, added double, payment_type string",
    )
    assert {row[0]: tuple(row[1:]) for row in feed_drift(after, before).collect()} == {
        "VendorID": ("int", "int", "same", 0.0, 0.0, 1),
        "RatecodeID": ("double", "bigint", "retyped", 33.33, 0.0, 1),
        "store_and_fwd_flag": ("string", "string", "same", 33.33, 0.0, 2),
        "gone": ("int", None, "removed", 0.0, None, None),
        "airport_fee": ("double", "double", "renamed", 66.67, 50.0, None),
        "added": (None, "double", "added", None, 0.0, None),
        "payment_type": ("int", "string", "retyped", 0.0, 0.0, 2),
    }
    empty = {row.column_name: row for row in feed_drift(after.limit(0), before).collect()}
    assert (empty["VendorID"].new_null_pct, empty["VendorID"].new_codes, empty["gone"].previous_null_pct) == (None, 0, 0.0)


def test_a_batch_rewrites_only_the_buckets_it_touches(spark, scratch):
    runs = [_run(i, "a", "RUNNING", 1) for i in range(200)]
    upsert_run_snapshots(_runs(spark, runs), scratch)
    before = published(spark, scratch).folders
    late, newer = _run(7, "a", "STARTING", 1, observed=-1), _run(8, "a", "FAILED", 1, observed=2)
    upsert_run_snapshots(_runs(spark, [late, newer, newer]), scratch)
    after = published(spark, scratch).folders
    assert len(before) == len(after) and 1 <= sum(after[name] != before[name] for name in before) <= 2
    assert all(os.path.isdir(f"{scratch}/{folder}") for folder in before.values())
    state = read_run_state(spark, scratch)
    assert state.columns == list(RUN_COLUMNS) and state.count() == 200
    assert {row.run_id: row.status for row in state.where("run_id in (7, 8)").collect()} == {7: "RUNNING", 8: "FAILED"}


def test_headline_figures_of_an_empty_mart(spark):
    row = kpi_summary(daily_summary(stage_trips(trips_df(spark, [])))).first()
    assert row.days_analyzed == 0 and {value for name, value in row.asDict().items() if name != "days_analyzed"} == {None}
