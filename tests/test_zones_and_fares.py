"""Zones, fares and masked trips: worked-out cases, and the quality that forecasts must reach."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from farebox.operators.fares import expected_fares, fare_distance_correlation
from farebox.operators.masking import masked_trips
from farebox.operators.zones import zone_demand_forecast, zone_hotspots
from farebox.plans.jobs import stage_trips
from tests.trips_fixtures import at, trip, trips_df

CUTOFF = dt.datetime(2024, 2, 23)


@pytest.fixture(scope="module")
def staged(spark, sf01):
    return stage_trips(spark.read.parquet(f"{sf01}/trips_raw.parquet")).cache()


def test_both_ends_of_a_trip_count_in_their_own_hour_and_day_type(spark):
    over_midnight = trip(  # from Friday to Saturday
        tpep_pickup_datetime=dt.datetime(2024, 2, 9, 23, 50), tpep_dropoff_datetime=dt.datetime(2024, 2, 10, 0, 5), PULocationID=1, DOLocationID=2
    )
    trips = stage_trips(trips_df(spark, [over_midnight, over_midnight, trip(PULocationID=None, DOLocationID=1), trip(PULocationID=2, DOLocationID=None)]))
    found = {tuple(row) for row in zone_hotspots(trips).collect()}
    assert found == {(1, "Weekday", 23, 2, 0, -2), (2, "Weekend", 0, 0, 2, 2), (1, "Weekday", 8, 0, 1, 1), (2, "Weekday", 8, 1, 0, -1)}
    assert zone_hotspots(trips.limit(0)).count() == 0


def test_forecast_beats_last_week_and_the_mean(staged):
    found = zone_demand_forecast(staged, CUTOFF).collect()
    hour = lambda t: (t - CUTOFF) // dt.timedelta(hours=1)
    rows = staged.where("PULocationID is not null").select("PULocationID", "tpep_pickup_datetime").collect()
    counts = Counter((row[0], hour(row[1])) for row in rows)
    past = Counter()
    for (zone, at_hour), trips in counts.items():
        if -504 <= at_hour < 0:
            past[zone] += trips
    assert {(row.zone_id, hour(row.hour_start)) for row in found} == {(zone, h) for zone in past for h in range(168)}
    assert all(row.actual_trips == counts[row.zone_id, hour(row.hour_start)] and row.forecast_trips >= 0 for row in found)
    error = lambda guess: sum((guess(row, hour(row.hour_start)) - row.actual_trips) ** 2 for row in found)
    ours = error(lambda row, _: row.forecast_trips)
    assert ours < 0.8 * error(lambda row, h: counts[row.zone_id, h - 168])
    assert ours < error(lambda row, _: past[row.zone_id] / 504)


def test_later_trips_do_not_change_the_forecast(staged):
    fewer = staged.where((F.col("tpep_pickup_datetime") < F.lit(str(CUTOFF)).cast("timestamp_ntz")) | (F.col("PULocationID") % 3 == 0))
    forecasts = [
        {(row.zone_id, row.hour_start): row.forecast_trips for row in zone_demand_forecast(trips, CUTOFF).collect()} for trips in (staged, fewer)
    ]
    assert forecasts[0] == pytest.approx(forecasts[1])


def test_expected_fares_come_close_without_reading_the_fare(staged):
    found = expected_fares(staged, CUTOFF).where("fare_amount is not null and not isnan(fare_amount)")
    gap, = found.agg(F.median(F.abs("fare_gap"))).first()
    usual, = staged.where(F.col("tpep_pickup_datetime") < F.lit(str(CUTOFF)).cast("timestamp_ntz")).agg(F.median("fare_amount")).first()
    assert gap <= found.agg(F.median(F.abs(F.col("fare_amount") - usual))).first()[0] / 5


def test_expected_fares_of_trips_unlike_any_before(spark):
    past = [trip(trip_distance=float(m), fare_amount=3.0 + 2 * m, tpep_dropoff_datetime=at(8, 5 * m)) for m in range(1, 9)]
    late = dict(tpep_pickup_datetime=dt.datetime(2024, 2, 24, 8), tpep_dropoff_datetime=dt.datetime(2024, 2, 24, 8, 20), trip_distance=4.0)
    new = [trip(**late, PULocationID=None, DOLocationID=None, RatecodeID=None, fare_amount=None), trip(**late, RatecodeID=3.0, PULocationID=7, fare_amount=20.0)]
    for rows, expected in ((past + new, 11.0), (new, 0.0)):
        found = expected_fares(stage_trips(trips_df(spark, rows)), CUTOFF).collect()
        assert [row.expected_fare for row in found] == pytest.approx([expected] * 2, abs=1e-6)
        assert {row.fare_gap is None for row in found if row.fare_amount is None} == {True}


def test_fares_against_distance(spark):
    nan = float("nan")
    rows = [trip(trip_distance=float(m), fare_amount=3.0 + 2 * m) for m in range(1, 6)]
    rows += [trip(RatecodeID=2.0, trip_distance=float(m), fare_amount=70.0) for m in (10, 20)]
    rows += [trip(RatecodeID=3.0, fare_amount=f) for f in (5.0, 6.0, nan, None)]
    found = {row[0]: tuple(row[1:]) for row in fare_distance_correlation(stage_trips(trips_df(spark, rows))).collect()}
    assert found["Standard Rate"] == pytest.approx((5, 1.0, 3.0, 2.0))
    assert found["JFK"] == (2, None, 70.0, 0.0) and found["Newark"] == (2, None, None, None) and found[None][0] == 9
    assert [tuple(row) for row in fare_distance_correlation(stage_trips(trips_df(spark, []))).collect()] == [(None, 0, None, None, None)]


def test_masked_trips_hide_zones_that_few_share(spark):
    def trips(count, day, **zones):
        return [trip(tpep_pickup_datetime=at(8, i, day=day), tpep_dropoff_datetime=at(9, i, day=day), **zones) for i in range(count)]

    rows = trips(3, 5, PULocationID=1, DOLocationID=1) + trips(2, 5, PULocationID=1, DOLocationID=2)
    rows += trips(1, 5, PULocationID=1, DOLocationID=3) + trips(1, 5, PULocationID=2, DOLocationID=3) + trips(1, 5, PULocationID=None, DOLocationID=3)
    rows += trips(1, 5, PULocationID=3, DOLocationID=1) + trips(2, 6, PULocationID=9, DOLocationID=9)
    rows += rows[:2]  # repeated rows are one trip
    found = masked_trips(stage_trips(trips_df(spark, rows)), 3).collect()
    assert Counter((row.pickup_date.day, row.PULocationID, row.DOLocationID) for row in found) == {(5, 1, 1): 3, (5, 1, None): 3, (5, None, None): 3}
