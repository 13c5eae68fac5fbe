"""Checks that only fire on broken marts, and report parameters the delivered data never reaches."""

import datetime as dt

from pyspark.sql import functions as F

from farebox.operators import checks, reports
from farebox.operators.marts import Marts
from farebox.plans.workspace import workspace


def _marts(spark, sf001):
    return workspace(spark, sf001).marts()


def test_removing_days_shows_in_every_check(spark, sf001):
    m = _marts(spark, sf001)
    # Drop every seventh February day from the daily mart only.
    gap = F.col("pickup_date").between(dt.date(2024, 2, 2), dt.date(2024, 2, 28)) & (F.dayofmonth("pickup_date") % 7 == 0)
    broken = Marts(m.daily_summary.where(~gap), *m[1:])
    missing = {r[0] for r in checks.missing_days(broken.daily_summary).collect()}
    assert {dt.date(2024, 2, d) for d in (7, 14, 21, 28)} <= missing
    recon = checks.trip_reconciliation(broken)
    assert recon.select(checks.trips_disagree(recon)).first()[0] is True
    score = checks.health_score(broken, dt.datetime(2024, 3, 1)).first()
    assert score["has_issue"] is True and score["health_score"] == 3


def test_revenue_tolerance_is_exclusive(spark):
    daily = spark.createDataFrame([(1000.0,), (999.99,)], "total_revenue double")
    payment = spark.createDataFrame([(0.0,)], "total_revenue double")
    near = checks.revenue_reconciliation(daily.where(F.col("total_revenue") < 1000), payment).first()
    far = checks.revenue_reconciliation(daily.where(F.col("total_revenue") >= 1000), payment).first()
    assert (near["validation_status"], far["validation_status"]) == ("PASS", "FAIL")


def test_volume_bands_at_lower_thresholds(spark, sf001):
    daily = _marts(spark, sf001).daily_summary
    lo, hi = daily.agg(F.min("total_trips"), F.max("total_trips")).first()
    bands = {r["volume_category"] for r in reports.daily_volume_bands(daily, high=hi - 1, medium=lo).collect()}
    assert bands == {"High Volume", "Medium Volume", "Low Volume"}


def test_freshness_severity(spark):
    daily = spark.createDataFrame([(dt.date(2024, 2, 20),)], "pickup_date date")
    sev = lambda as_of: checks.data_freshness(daily, as_of).first()["severity"]
    assert [sev(dt.datetime(2024, 2, d)) for d in (23, 24, 27, 28)] == ["ok", "warning", "warning", "critical"]
    empty = checks.data_freshness(daily.where("false"), dt.datetime(2024, 3, 1)).first()
    assert empty["days_old"] is None and empty["severity"] == "critical"


def test_rush_hours_with_night_wrap(spark, sf001):
    hourly = _marts(spark, sf001).hourly_patterns
    labels = {r["pickup_hour"]: r["time_category"] for r in reports.rush_hour_profile(hourly, wrap_night=True).collect()}
    assert labels[22] == "Night Hours" and labels[3] == "Night Hours" and labels[8] == "Morning Rush"
    plain = {r["pickup_hour"]: r["time_category"] for r in reports.rush_hour_profile(hourly).collect()}
    assert plain[22] == "Regular Hours"


def test_report_order(spark, sf001):
    m = _marts(spark, sf001)
    dates = [r[0] for r in reports.daily_overview(m.daily_summary).collect()]
    assert dates == sorted(dates, reverse=True)
    ranks = [r["revenue_rank"] for r in reports.peak_revenue_hours(m.hourly_patterns).collect()]
    assert ranks == sorted(ranks) and len(ranks) == 10


def test_short_forms(spark, sf001):
    m = _marts(spark, sf001)
    short = reports.recent_days(m.daily_summary, with_day_type=False)
    assert "day_type" not in short.columns and short.count() == 10
    hours = reports.busiest_hours(m.hourly_patterns, by_category=False)
    assert hours.columns == ["pickup_hour", "total_trips", "avg_fare"]
    total = sum(df.count() for df in m)
    assert checks.load_check_text(m).first()["result"] == f"Total records loaded: {total}"
