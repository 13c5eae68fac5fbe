"""Boundary cases of the cleaning rules and derived columns, worked out by hand."""

import datetime as dt
import math

import pytest

from farebox.operators.clean import cleaning_audit, clean_trips, with_reject_reason
from farebox.operators.enrich import enrich_trips
from farebox.plans.jobs import stage_trips
from tests.trips_fixtures import at, trip, trips_df


def kept(spark, rows):
    return clean_trips(trips_df(spark, rows)).count()


@pytest.mark.parametrize("column", [
    "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance", "total_amount",
])
def test_null_in_required_column_is_dropped(spark, column):
    assert kept(spark, [trip(**{column: None})]) == 0
    assert kept(spark, [trip()]) == 1


@pytest.mark.parametrize("value,expected", [(0.0, 0), (1.0, 1), (8.0, 1), (9.0, 0)])
def test_passenger_range(spark, value, expected):
    assert kept(spark, [trip(passenger_count=value)]) == expected


@pytest.mark.parametrize("value,expected", [(0.09, 0), (0.1, 1), (100.0, 1), (100.01, 0), (float("nan"), 0)])
def test_distance_range(spark, value, expected):
    # 100 miles in 10 minutes is implausible but only flagged, never dropped.
    rows = [trip(trip_distance=value, tpep_dropoff_datetime=at(16))]
    assert kept(spark, rows) == expected


@pytest.mark.parametrize("value,expected", [(-0.01, 0), (0.0, 1), (1000.0, 1), (1000.01, 0)])
def test_total_range(spark, value, expected):
    assert kept(spark, [trip(total_amount=value)]) == expected


@pytest.mark.parametrize("seconds,expected", [(0, 0), (59, 0), (60, 1), (28800, 1), (28801, 0)])
def test_duration_range(spark, seconds, expected):
    rows = [trip(tpep_dropoff_datetime=at(8) + dt.timedelta(seconds=seconds))]
    assert kept(spark, rows) == expected


def test_fractions_of_a_second_are_cut_before_the_difference(spark):
    rows = [trip(tpep_pickup_datetime=at(0, 0, 0, 900000), tpep_dropoff_datetime=at(0, 1, 0, 100000))]
    out = clean_trips(trips_df(spark, rows)).select("trip_duration_minutes").collect()
    assert [r[0] for r in out] == [1.0]


@pytest.mark.parametrize("hour,label", [
    (5, "Night"), (6, "Morning"), (11, "Morning"), (12, "Afternoon"),
    (17, "Afternoon"), (18, "Evening"), (21, "Evening"), (22, "Night"),
])
def test_time_of_day(spark, hour, label):
    rows = [trip(tpep_pickup_datetime=at(hour), tpep_dropoff_datetime=at(hour, 10))]
    out = stage_trips(trips_df(spark, rows)).select("time_of_day_category").first()[0]
    assert out == label


@pytest.mark.parametrize("day,label", [(2, "Weekday"), (3, "Weekend"), (4, "Weekend"), (5, "Weekday")])
def test_day_type(spark, day, label):
    rows = [trip(tpep_pickup_datetime=at(8, day=day), tpep_dropoff_datetime=at(8, 10, day=day))]
    out = stage_trips(trips_df(spark, rows)).select("day_type").first()[0]
    assert out == label


@pytest.mark.parametrize("code,label", [(0, "Other"), (5, "Unknown"), (None, "Other"), (1, "Credit Card")])
def test_payment_method(spark, code, label):
    out = stage_trips(trips_df(spark, [trip(payment_type=code)])).select("payment_method").first()[0]
    assert out == label


@pytest.mark.parametrize("code,label", [(99.0, "Unknown"), (None, "Unknown"), (2.0, "JFK")])
def test_rate_code(spark, code, label):
    out = stage_trips(trips_df(spark, [trip(RatecodeID=code)])).select("rate_code_desc").first()[0]
    assert out == label


def test_speed_flag_uses_the_rounded_speed(spark):
    # 1.00006666 miles in 1 minute is 60.004 mph (rounds to 60.0); 1.0001666 miles is 60.01 mph.
    one_minute = at(8, 1)
    rows = [
        trip(trip_distance=1.0000666666, tpep_dropoff_datetime=one_minute, fare_amount=5.0),
        trip(trip_distance=1.0001666666, tpep_dropoff_datetime=one_minute, fare_amount=5.0),
    ]
    flags = [r[0] for r in stage_trips(trips_df(spark, rows)).select("data_quality_flag").collect()]
    assert sorted(flags) == ["High Speed", "Normal"]


def test_first_matching_flag_wins(spark):
    rows = [trip(trip_distance=55.0, tpep_dropoff_datetime=at(8, 30), fare_amount=600.0, total_amount=700.0)]
    assert stage_trips(trips_df(spark, rows)).select("data_quality_flag").first()[0] == "High Speed"


def test_null_fare_is_kept_with_null_fare_per_mile(spark):
    row = stage_trips(trips_df(spark, [trip(fare_amount=None)])).select("fare_per_mile", "data_quality_flag").first()
    assert row["fare_per_mile"] is None
    assert row["data_quality_flag"] == "Normal"


def test_reject_rules_charge_the_first_broken_rule(spark):
    rows = [
        trip(passenger_count=None, trip_distance=500.0),
        trip(passenger_count=9.0, trip_distance=500.0),
        trip(trip_distance=500.0, total_amount=-1.0),
        trip(total_amount=-1.0, tpep_dropoff_datetime=at(7)),
        trip(tpep_dropoff_datetime=at(7)),
        trip(tpep_dropoff_datetime=at(8, 0, 30)),
        trip(),
    ]
    rules = [r[0] for r in with_reject_reason(trips_df(spark, rows)).select("rule").collect()]
    assert rules == [
        "null_required", "passengers_out_of_range", "distance_out_of_range",
        "total_out_of_range", "dropoff_not_after_pickup", "duration_out_of_range", None,
    ]


def test_audit_counts_every_row_and_repeats(spark):
    rows = [trip(), trip(), trip(passenger_count=0.0)]
    audit = cleaning_audit(trips_df(spark, rows)).first()
    assert (audit["initial_count"], audit["final_count"], audit["removed_count"]) == (3, 2, 1)
    assert audit["removal_rate"] == 33.33


def test_audit_of_empty_input_has_null_rate(spark):
    audit = cleaning_audit(trips_df(spark, [])).first()
    assert audit["initial_count"] == 0 and audit["removal_rate"] is None


def test_enrichment_keeps_raw_columns_unchanged(spark):
    raw = trips_df(spark, [trip()])
    staged = enrich_trips(clean_trips(raw))
    assert staged.columns[:19] == raw.columns
    assert tuple(staged.select(*raw.columns).first()) == tuple(raw.first())


def test_rounding_is_half_away_from_zero_after_nine_places(spark):
    from farebox.functions.numeric import round_half_away

    df = spark.createDataFrame([(1.005,), (-1.005,), (2.675,), (None,)], "x double")
    out = [r[0] for r in df.select(round_half_away("x", 2)).collect()]
    assert out == [1.01, -1.01, 2.68, None]
    assert not any(isinstance(v, float) and math.isnan(v) for v in out)
