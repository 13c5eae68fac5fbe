"""Random raw trips (made up by the test): Spark's cleaning and labels against plain Python rules."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from farebox.operators.clean import with_reject_reason
from farebox.plans.jobs import stage_trips
from tests.trips_fixtures import trip, trips_df

BASE = dt.datetime(2024, 2, 10)


def maybe(strategy):
    """A value from ``strategy`` or null."""
    return st.one_of(st.none(), strategy)


money = st.sampled_from([-0.01, 0.0, 0.01, 9.99, 10.0, 10.01, 999.99, 1000.0, 1000.01, 55.5])
miles = st.sampled_from([0.0, 0.09, 0.1, 0.11, 1.0, 1.01, 5.0, 5.01, 10.0, 10.01, 50.0, 50.01, 100.0, 100.01, math.nan])
people = st.sampled_from([0.0, 1.0, 4.0, 8.0, 9.0, math.nan])
seconds = st.sampled_from([-60, 0, 30, 59, 60, 61, 600, 28800, 28801, 40000])
fractions = st.sampled_from([0, 100000, 900000])

row = st.tuples(
    maybe(st.integers(0, 23)), seconds, fractions, fractions,
    maybe(people), maybe(miles), maybe(money), maybe(st.sampled_from([0.0, 3.0, 70.0, 600.0])),
    maybe(st.sampled_from([0, 1, 2, 3, 4, 5, 6, 7])), maybe(st.sampled_from([1.0, 2.0, 6.0, 99.0])),
)


def _floor_seconds(t):
    return t.replace(microsecond=0)


def expected_rule(pickup, dropoff, pax, dist, total):
    if pickup is None or dropoff is None or pax is None or dist is None or total is None:
        return "null_required"
    if math.isnan(pax) or not 1 <= pax <= 8:
        return "passengers_out_of_range"
    if math.isnan(dist) or not 0.1 <= dist <= 100:
        return "distance_out_of_range"
    if not 0 <= total <= 1000:
        return "total_out_of_range"
    if not pickup < dropoff:
        return "dropoff_not_after_pickup"
    minutes = (_floor_seconds(dropoff) - _floor_seconds(pickup)).total_seconds() / 60
    if not 1 <= minutes <= 480:
        return "duration_out_of_range"
    return None


def _build(values):
    rows, expected = [], []
    for hour, secs, frac_a, frac_b, pax, dist, total, fare, pay, rate in values:
        pickup = None if hour is None else BASE.replace(hour=hour, microsecond=frac_a)
        dropoff = None if pickup is None else pickup.replace(microsecond=frac_b) + dt.timedelta(seconds=secs)
        rows.append(trip(
            tpep_pickup_datetime=pickup, tpep_dropoff_datetime=dropoff, passenger_count=pax,
            trip_distance=dist, total_amount=total, fare_amount=fare, payment_type=pay, RatecodeID=rate,
        ))
        expected.append((pickup, dropoff, pax, dist, total, fare, pay, rate))
    return rows, expected


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=60))
def test_reject_rules_match_plain_python(spark, values):
    rows, expected = _build(values)
    got = [r["rule"] for r in with_reject_reason(trips_df(spark, rows)).select("rule").collect()]
    want = [expected_rule(p, d, pax, dist, total) for p, d, pax, dist, total, *_ in expected]
    assert got == want


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=60))
def test_kept_trips_get_the_expected_labels(spark, values):
    rows, expected = _build(values)
    staged = stage_trips(trips_df(spark, rows)).collect()
    kept = [e for e in expected if expected_rule(*e[:5]) is None]
    assert len(staged) == len(kept)
    payment = {1: "Credit Card", 2: "Cash", 3: "No Charge", 4: "Dispute", 5: "Unknown", 6: "Voided Trip"}
    rates = {1.0: "Standard Rate", 2.0: "JFK", 6.0: "Group Ride"}
    for got, (pickup, dropoff, pax, dist, total, fare, pay, rate) in zip(staged, kept):
        minutes = (_floor_seconds(dropoff) - _floor_seconds(pickup)).total_seconds() / 60
        speed = round(dist / (minutes / 60) + 1e-12, 2)
        per_mile = None if fare is None else round(fare / dist + 1e-12, 2)
        assert got["trip_duration_minutes"] == minutes
        assert got["payment_method"] == payment.get(pay, "Other")
        assert got["rate_code_desc"] == rates.get(rate, "Unknown")
        assert abs(got["average_speed_mph"] - speed) < 0.011
        if per_mile is None:
            assert got["fare_per_mile"] is None
        else:
            assert abs(got["fare_per_mile"] - per_mile) < 0.011
        hour = pickup.hour
        tod = "Morning" if 6 <= hour <= 11 else "Afternoon" if 12 <= hour <= 17 else "Evening" if 18 <= hour <= 21 else "Night"
        assert got["time_of_day_category"] == tod
