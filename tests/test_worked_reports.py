"""Every report over a few made-up mart rows, against results worked out by hand."""

import datetime as dt

import pytest

from farebox.operators import checks, dashboard, marts, profile, reports
from farebox.plans.jobs import stage_trips
from tests.trips_fixtures import at, trip, trips_df

FRIDAY, SATURDAY, MONDAY = dt.date(2024, 2, 2), dt.date(2024, 2, 3), dt.date(2024, 2, 5)
SHORT, LONG = "Short (≤1 mile)", "Long (5-10 miles)"

MARTS = {
    "daily": (
        "pickup_date date, day_type string, total_trips bigint, total_revenue double, avg_fare double, avg_distance double, "
        "revenue_per_trip double, credit_card_percentage double",
        [(FRIDAY, "Weekday", 100, 1500.0, 15.0, 2.0, 15.0, 60.0), (MONDAY, "Weekday", 300, 6000.0, 20.0, 3.0, 20.0, 71.0),
         (SATURDAY, "Weekend", 200, 5000.0, 25.0, 4.0, 25.0, 80.0)],
    ),
    "hourly": (
        "pickup_hour int, time_of_day_category string, day_type string, trip_count bigint, avg_fare double, avg_distance double, "
        "avg_speed double, total_revenue double",
        [(8, "Morning", "Weekday", 100, 10.0, 2.0, 10.0, 1000.0), (8, "Morning", "Weekend", 50, 20.0, 4.0, 14.0, 1000.0),
         (18, "Evening", "Weekday", 200, 15.0, 3.0, 12.0, 3000.0), (22, "Night", "Weekend", 10, 30.0, 9.0, 30.0, 300.0)],
    ),
    "payment": (
        "payment_method string, day_type string, trip_count bigint, total_revenue double, avg_fare double, avg_tip double, "
        "avg_tip_percentage double",
        [("Credit Card", "Weekday", 300, 6000.0, 20.0, 3.0, 18.0), ("Credit Card", "Weekend", 100, 3000.0, 30.0, 5.0, 20.0),
         ("Cash", "Weekday", 100, 1000.0, 10.0, 0.0, 0.0), ("Dispute", "Weekday", 50, 1000.0, 20.0, 2.0, 12.0)],
    ),
    "distance": (
        "distance_category string, time_of_day_category string, trip_count bigint, avg_fare double, avg_duration double, "
        "avg_speed double, total_revenue double, fare_efficiency double",
        [(SHORT, "Morning", 100, 8.0, 5.0, 9.0, 800.0, 8.0), (SHORT, "Evening", 300, 12.0, 7.0, 8.0, 3600.0, 12.0),
         (LONG, "Morning", 50, 40.0, 30.0, 15.0, 2000.0, 40.0)],
    ),
    "location": (
        "rate_code_desc string, day_type string, trip_count bigint, avg_fare double, avg_distance double, avg_duration double, "
        "total_revenue double, market_share_rank bigint",
        [("Standard Rate", "Weekday", 400, 15.0, 2.0, 10.0, 6000.0, 400), ("Standard Rate", "Weekend", 200, 25.0, 4.0, 20.0, 5000.0, 200),
         ("JFK", "Weekday", 10, 80.0, 17.0, 50.0, 800.0, 10), ("Newark", "Weekday", 10, 90.0, 16.0, 40.0, 900.0, 10)],
    ),
}

PEAK, SLOW = "Increase driver availability", "Optimize routing algorithms"
QUALITY = "Data Quality Summary"
# Report, the marts it reads, and its rows in order.
WORKED = [
    (reports.day_type_revenue, "daily", [("Weekend", 1, 200.0, 5000.0, 25.0, 5000.0, 5000.0), ("Weekday", 2, 200.0, 3750.0, 17.5, 6000.0, 1500.0)]),
    (reports.day_type_digest, "daily", [("Weekend", 1, 200.0, 5000.0, 5000.0), ("Weekday", 2, 200.0, 3750.0, 6000.0)]),
    (reports.weekly_trends, "daily", [("Weekly Trends", MONDAY, 1, 300, 6000.0, 20.0, 71.0), ("Weekly Trends", dt.date(2024, 1, 29), 2, 300, 6500.0, 20.0, 70.0)]),
    (reports.daily_volatility, "daily", [("Performance Benchmarks", 200.0, 300.0, 100.0, 100.0, 4166.67, 6000.0)]),
    (dashboard.kpi_summary, "daily", [(600, 12500.0, 20.0, 3, MONDAY, FRIDAY)]),
    (dashboard.daily_trends, "daily", [(FRIDAY, "Weekday", 100, 1500.0, 15.0, 2.0), (SATURDAY, "Weekend", 200, 5000.0, 25.0, 4.0), (MONDAY, "Weekday", 300, 6000.0, 20.0, 3.0)]),
    (checks.date_coverage, "daily", [(QUALITY, 3, FRIDAY, MONDAY, 600, 12500.0)]),
    (reports.hourly_demand, "hourly", [(8, "Morning", 150, 15.0, 2000.0, 12.0), (18, "Evening", 200, 15.0, 3000.0, 12.0), (22, "Night", 10, 30.0, 300.0, 30.0)]),
    (reports.speed_by_time_of_day, "hourly", [("Night", 1, 30.0, 30.0, 30.0, None), ("Evening", 1, 12.0, 12.0, 12.0, None), ("Morning", 2, 12.0, 10.0, 14.0, 8**0.5)]),
    (reports.hour_vs_day_demand, "hourly daily", [("Evening", 18, 200, 200.0, 100.0), ("Morning", 8, 150, 200.0, 75.0), ("Night", 22, 10, 200.0, 5.0)]),
    (reports.peak_demand_hours, "hourly", [("Peak Demand Hours", 18, "Evening", 200, PEAK), ("Peak Demand Hours", 8, "Morning", 150, PEAK)]),
    (reports.low_efficiency_periods, "hourly", [("Low Efficiency Periods", "Evening", 12.0, SLOW), ("Low Efficiency Periods", "Morning", 12.0, SLOW)]),
    (reports.day_period_distribution, "hourly", [("Time Distribution", "Evening", 210, 22.5, 2), ("Time Distribution", "Morning", 150, 15.0, 1)]),
    (dashboard.hourly_trends, "hourly", [(8, "Morning", 150, 15.0, 3.0), (18, "Evening", 200, 15.0, 3.0), (22, "Night", 10, 30.0, 9.0)]),
    (reports.payment_by_day_type, "payment", [("Cash", "Weekday", 100, 0.0, 10.0), ("Credit Card", "Weekday", 300, 18.0, 20.0), ("Credit Card", "Weekend", 100, 20.0, 30.0), ("Dispute", "Weekday", 50, 12.0, 20.0)]),
    (reports.tip_recommendations, "payment", [
        ("Payment Optimization", "Credit Card", 19.0, "Promote this payment method"), ("Payment Optimization", "Dispute", 12.0, "Monitor performance"),
        ("Payment Optimization", "Cash", 0.0, "Improve tip collection"),
    ]),
    (reports.payment_totals, "payment", [("Payment Analysis", 4, 550, 11000.0, 20.0, 2.5, 12.5)]),
    (reports.distance_by_time_of_day, "distance", [("Morning", 2, 12.0, 24.0, 2800.0), ("Evening", 1, 8.0, 12.0, 3600.0)]),
    (reports.distance_digest, "distance", [(SHORT, 400, 10.0, 8.5, 10.0), (LONG, 50, 40.0, 15.0, 40.0)]),
    (reports.fare_gap_matrix, "payment distance", [
        ("Cash", LONG, 10.0, 40.0, 30.0, "Distance Premium"), ("Dispute", LONG, 20.0, 40.0, 20.0, "Distance Premium"),
        ("Credit Card", LONG, 25.0, 40.0, 15.0, "Distance Premium"), ("Credit Card", SHORT, 25.0, 10.0, 15.0, "Payment Premium"),
        ("Dispute", SHORT, 20.0, 10.0, 10.0, "Payment Premium"), ("Cash", SHORT, 10.0, 10.0, 0.0, "Similar Pricing"),
    ]),
    (reports.rate_code_performance, "location", [("Standard Rate", 600, 20.0, 3.0, 15.0, 11000.0, 300.0), ("JFK", 10, 80.0, 17.0, 50.0, 800.0, 10.0), ("Newark", 10, 90.0, 16.0, 40.0, 900.0, 10.0)]),
    (reports.rate_code_popularity, "location", [("JFK", "Weekday", 10, 80.0, 2), ("Newark", "Weekday", 10, 90.0, 2), ("Standard Rate", "Weekday", 400, 15.0, 1), ("Standard Rate", "Weekend", 200, 25.0, 1)]),
    (reports.location_totals, "location", [("Location Performance", 4, 620, 52.5, 12700.0, 9.75)]),
    (reports.rate_code_digest, "location", [("Standard Rate", 600, 20.0, 3.0), ("JFK", 10, 80.0, 17.0), ("Newark", 10, 90.0, 16.0)]),
    (checks.mart_totals, "payment distance location", [("payment_analysis", 4, 550, 11000.0), ("distance_analysis", 3, 450, None), ("location_analysis", 4, 620, None)]),
]


def _rows(df):
    return [tuple(pytest.approx(v) if isinstance(v, float) else v for v in row) for row in df.collect()]


@pytest.fixture(scope="module")
def made(spark):
    return {name: spark.createDataFrame(rows, schema).coalesce(1).cache() for name, (schema, rows) in MARTS.items()}


@pytest.mark.parametrize("report, reads, expected", WORKED, ids=[case[0].__name__ for case in WORKED])
def test_worked_report(made, report, reads, expected):
    assert _rows(report(*(made[name] for name in reads.split()))) == expected


def test_counts_over_all_marts(made):
    every = marts.Marts(*made.values())
    assert _rows(checks.mart_row_counts(every)) == list(zip(marts.Marts._fields, (3, 4, 4, 3, 4)))
    assert _rows(checks.mart_overview(every)) == [(QUALITY, 3, 4, 4, 3, 4, 600, 12500.0)]


def test_marts_and_reports_over_staged_trips(spark):
    staged = stage_trips(trips_df(spark, [
        trip(trip_distance=1.0, total_amount=10.0, fare_amount=5.0), trip(trip_distance=1.0, total_amount=20.0, fare_amount=8.0),
        trip(trip_distance=6.0, total_amount=30.0, fare_amount=24.0, RatecodeID=2.0),
    ]))
    assert sorted(map(tuple, marts.distance_analysis(staged).collect())) == [
        (LONG, "Morning", 1, 30.0, 10.0, 36.0, 30.0, 4.0, 30.0), (SHORT, "Morning", 2, 15.0, 10.0, 6.0, 30.0, 6.5, 15.0)
    ]
    assert sorted(map(tuple, marts.location_analysis(staged).collect())) == [
        ("JFK", "Weekday", 1, 30.0, 6.0, 10.0, 30.0, 1), ("Standard Rate", "Weekday", 2, 15.0, 1.0, 10.0, 30.0, 2)
    ]
    assert _rows(marts.staging_summary(staged)) == [(20.0, 8 / 3, 10.0, 3)]
    assert _rows(reports.distance_totals(staged)) == [("Distance Analysis", 2, 3, 3.5, 22.5, 5.25)]
    assert _rows(dashboard.distance_profile(staged)) == [("Short (0-2 miles)", 2, 15.0, 1.0, 6.5), (LONG, 1, 30.0, 6.0, 4.0)]


def test_profiles_of_raw_trips(spark):
    raw = trips_df(spark, [
        trip(),
        trip(trip_distance=float("nan"), fare_amount=20.0, total_amount=None, passenger_count=4.0, PULocationID=None, payment_type=2,
             tpep_pickup_datetime=at(7), tpep_dropoff_datetime=at(9)),
        trip(PULocationID=1, payment_type=None, total_amount=30.0, trip_distance=5.0, fare_amount=13.0),
    ])
    assert _rows(profile.time_range_profile(raw)) == [(at(7), at(8), at(8, 10), at(9))]
    assert _rows(profile.mean_profile(raw)) == [(3.5, 14.33, 22.5, 2.0)]
    assert _rows(profile.distinct_profile(raw)) == [(2, 1)]
    assert _rows(profile.top_values(raw)) == [("1", 1, 33.3), ("2", 1, 33.3)]
    missing = {row.column_name: (row.data_type, row.null_count, row.null_pct) for row in profile.null_profile(raw).collect() if row.null_count}
    assert missing == {
        "trip_distance": ("double", 1, 33.3), "PULocationID": ("int", 1, 33.3), "payment_type": ("bigint", 1, 33.3), "total_amount": ("double", 1, 33.3)
    }
