"""Results that must not move with the session time zone or the number of shuffle partitions."""

import datetime as dt

from farebox.operators import monitor
from farebox.operators.clean import cleaning_audit
from farebox.operators.marts import daily_summary, hourly_patterns
from farebox.plans.jobs import stage_trips


def _rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def _results(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/trips_raw.parquet")
    staged = stage_trips(raw)
    metrics = spark.read.parquet(f"{sf001}/job_metrics.parquet")
    return [
        _rows(daily_summary(staged)),
        _rows(hourly_patterns(staged)),
        _rows(cleaning_audit(raw)),
        _rows(monitor.metric_windows(metrics, dt.datetime(2024, 3, 1), 720)),
    ]


def test_session_time_zone_does_not_change_results(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _results(spark, sf001)
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        new_york = _results(spark, sf001)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
        kathmandu = _results(spark, sf001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == new_york == kathmandu


def test_shuffle_partitions_do_not_change_results(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _results(spark, sf001)
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        many = _results(spark, sf001)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_shares_add_up_to_one_hundred(spark, sf001):
    from farebox.operators import dashboard, reports
    from farebox.plans.workspace import workspace

    m = workspace(spark, sf001).marts()
    parts = [
        (reports.payment_share(m.payment_analysis), "market_share_pct", 0.01),
        (reports.distance_share(m.distance_analysis), "trip_share_pct", 0.01),
        (reports.payment_digest(m.payment_analysis), "market_share_pct", 0.1),
        (dashboard.payment_mix(m.payment_analysis), "market_share_percent", 0.01),
        (dashboard.top_rate_codes(m.location_analysis), "market_share_percent", 0.01),
    ]
    for df, column, step in parts:
        rows = df.collect()
        assert abs(sum(r[column] for r in rows) - 100) <= step * len(rows) / 2 + 1e-9, column


def test_all_marts_agree_on_trips_and_revenue(spark, sf001):
    from farebox.operators import checks
    from farebox.plans.workspace import workspace

    m = workspace(spark, sf001).marts()
    recon = checks.trip_reconciliation(m)
    assert recon.select(checks.trips_disagree(recon)).first()[0] is False
    revenue = [df.agg({"total_revenue": "sum"}).first()[0] for df in m]
    assert max(revenue) - min(revenue) < 1e-6
