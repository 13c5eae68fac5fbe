"""Three trips on Monday 2024-02-05, with every mart figure worked out by hand."""

import pytest

from farebox.operators import checks, reports
from farebox.operators.marts import build_marts
from farebox.plans.jobs import stage_trips
from tests.trips_fixtures import at, trip, trips_df


@pytest.fixture(scope="module")
def marts(spark):
    rows = [
        trip(tpep_pickup_datetime=at(8, 0), tpep_dropoff_datetime=at(8, 10), passenger_count=1.0,
             trip_distance=2.0, RatecodeID=1.0, payment_type=1, fare_amount=10.0, tip_amount=2.0, total_amount=15.0),
        trip(tpep_pickup_datetime=at(8, 30), tpep_dropoff_datetime=at(9, 0), passenger_count=2.0,
             trip_distance=15.0, RatecodeID=2.0, payment_type=1, fare_amount=70.0, tip_amount=14.0, total_amount=90.0),
        trip(tpep_pickup_datetime=at(22, 0), tpep_dropoff_datetime=at(22, 5), passenger_count=1.0,
             trip_distance=0.5, RatecodeID=1.0, payment_type=2, fare_amount=6.0, tip_amount=0.0, total_amount=9.0),
    ]
    return build_marts(stage_trips(trips_df(spark, rows)))


def test_staged_columns(spark):
    rows = [trip(tpep_pickup_datetime=at(8, 30), tpep_dropoff_datetime=at(9, 0), trip_distance=15.0,
                 fare_amount=70.0, total_amount=90.0),
            trip(tpep_pickup_datetime=at(22, 0), tpep_dropoff_datetime=at(22, 5), trip_distance=0.5,
                 fare_amount=6.0, total_amount=9.0)]
    out = stage_trips(trips_df(spark, rows)).select("average_speed_mph", "fare_per_mile", "data_quality_flag").collect()
    assert [tuple(r) for r in out] == [(30.0, 4.67, "Normal"), (6.0, 12.0, "High Fare Rate")]


def test_daily_summary(marts):
    row = marts.daily_summary.first()
    expected = (
        __import__("datetime").date(2024, 2, 5), "Weekday", 3, 114.0, 38.0, 5.833333, 15.0, 16.0, 90.0, 9.0,
        2, 1, 4.0, 1, 38.0, 66.7, 1.3, 33.33,
    )
    for got, want in zip(tuple(row), expected):
        if isinstance(want, float):
            assert got == pytest.approx(want, abs=1e-5)
        else:
            assert got == want


def test_hourly_spread(marts):
    rows = {r["pickup_hour"]: r for r in marts.hourly_patterns.collect()}
    assert rows[8]["avg_fare"] == 52.5
    assert rows[8]["fare_stddev"] == pytest.approx(53.033009, abs=1e-6)
    assert rows[8]["fare_coefficient_of_variation"] == 1.01
    assert rows[22]["fare_stddev"] is None and rows[22]["fare_coefficient_of_variation"] is None


def test_payment_medians(marts):
    card = [r for r in marts.payment_analysis.collect() if r["payment_method"] == "Credit Card"][0]
    assert (card["avg_tip"], card["median_fare"], card["median_tip"], card["avg_tip_percentage"]) == (8.0, 15.0, 2.0, 18.0)


def test_shares_peak_hour_and_reconciliation(marts):
    shares = {r["payment_method"]: r["market_share_pct"] for r in reports.payment_share(marts.payment_analysis).collect()}
    assert shares == {"Credit Card": 66.67, "Cash": 33.33}
    summary = reports.executive_summary(marts.daily_summary, marts.hourly_patterns, "test").first()
    assert summary["peak_hour"] == 8
    recon = checks.trip_reconciliation(marts).first()
    assert [recon[c] for c in recon.asDict() if c.endswith("_trips")] == [3, 3, 3, 3, 3]


def test_zero_totals_give_null_ratios(spark):
    rows = [trip(total_amount=0.0, tip_amount=0.0, fare_amount=0.0), trip(total_amount=0.0, tip_amount=0.0, fare_amount=0.0)]
    m = build_marts(stage_trips(trips_df(spark, rows)))
    assert m.hourly_patterns.first()["fare_coefficient_of_variation"] is None
    assert m.payment_analysis.first()["avg_tip_percentage"] is None


def test_empty_input_gives_empty_marts(spark):
    m = build_marts(stage_trips(trips_df(spark, [])))
    assert [df.count() for df in m] == [0, 0, 0, 0, 0]
