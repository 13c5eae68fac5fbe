"""The lasting lake: months merge into the marts, failed runs change nothing, runs can be taken back."""

import datetime as dt
import glob
import math

import pytest
from pyspark.sql import functions as F

from farebox.operators.marts import build_marts, marts_from_shares, amount_counts, month_share
from farebox.plans import refresh
from farebox.plans.jobs import stage_trips
from farebox.sources.published import published
from tests.trips_fixtures import trip, trips_df

#: Made-up trips: two months with keys in common, a late trip of February in March's file, refunds and missing amounts.
FEBRUARY = [trip(), trip(total_amount=31.5, tip_amount=None), trip(payment_type=2, total_amount=9.0, fare_amount=None), trip(passenger_count=0.0)]
MARCH = [
    trip(tpep_pickup_datetime=dt.datetime(2024, 3, day, 8), tpep_dropoff_datetime=dt.datetime(2024, 3, day, 8, 20), total_amount=10.0 + day)
    for day in (1, 2, 4)
] + [trip(total_amount=44.0), trip(payment_type=2, total_amount=9.0), trip(RatecodeID=2.0, trip_distance=17.5, tip_amount=8.0)]
CORRECTED = MARCH[:4] + [trip(total_amount=45.0)]


def _rows(df):
    return sorted((tuple(_short(v) for v in row) for row in df.collect()), key=str)


def _short(value):
    return float(f"{value:.9g}") if isinstance(value, float) and math.isfinite(value) else value


def _same_marts(found, rows, spark):
    for mart, expected in zip(found, build_marts(stage_trips(trips_df(spark, rows)))):
        assert mart.columns == expected.columns and dict(mart.dtypes) == dict(expected.dtypes)
        assert _rows(mart) == _rows(expected)


def test_shares_of_parts_give_the_marts_of_all(spark, sf001):
    staged = stage_trips(spark.read.parquet(f"{sf001}/trips_raw.parquet"))
    parts = [staged.where(F.pmod(F.hash("tpep_pickup_datetime"), F.lit(3)) == i) for i in range(3)]
    shares = month_share(parts[0]).unionByName(month_share(parts[1])).unionByName(month_share(parts[2]))
    counts = amount_counts(parts[0]).unionByName(amount_counts(parts[1])).unionByName(amount_counts(parts[2]))
    for mart, expected in zip(marts_from_shares(shares, counts), build_marts(staged)):
        assert mart.columns == expected.columns and _rows(mart) == _rows(expected)


def test_months_merge_in_any_order_without_reading_other_trips(spark, scratch):
    february, march, corrected = (trips_df(spark, rows) for rows in (FEBRUARY, MARCH, CORRECTED))
    refresh.add_month(spark, march, scratch, "2024-03")
    for file in glob.glob(f"{scratch}/staging/run=*/source_month=2024-03/**/*.parquet", recursive=True):
        with open(file, "wb") as damaged:
            damaged.write(b"these staged trips must not be read again")
    _same_marts(refresh.add_month(spark, february, scratch, "2024-02").marts(), FEBRUARY + MARCH, spark)
    _same_marts(refresh.add_month(spark, corrected, scratch, "2024-03").marts(), FEBRUARY + CORRECTED, spark)


def test_a_refresh_fails_whole_repeats_and_is_taken_back(spark, scratch, monkeypatch):
    figures = lambda lake: _rows(refresh.lake_figures(lake))
    first = refresh.refresh_month(spark, trips_df(spark, FEBRUARY), scratch, 2024, 2)
    before = figures(first)
    assert before[0][:4] == ("mart", "daily_summary", 1, 3) and len(before) == 12
    with monkeypatch.context() as broken:
        def fail(*_):
            raise OSError("made up for the test")

        broken.setattr(refresh, "export_csv", fail)
        with pytest.raises(OSError, match="made up"):
            refresh.refresh_month(spark, trips_df(spark, MARCH), scratch, 2024, 3)
    assert published(spark, scratch) == first.version and figures(refresh.Lake(spark, scratch)) == before

    second = refresh.refresh_month(spark, trips_df(spark, MARCH), scratch, 2024, 3)
    after = figures(second)
    assert after != before
    for _ in range(2):
        restored = refresh.take_back(spark, scratch, second.version.number, "taken_back")
        assert figures(restored) == before and restored.version.number == 3
        assert spark.table("taken_back.raw_trips").count() == len(FEBRUARY)
        assert spark.table("taken_back.staging_trips").count() == spark.table("taken_back_typed.daily_summary").first()["total_trips"] == 3
    assert figures(second) == after  # the withdrawn version can still be read
    assert len(glob.glob(f"{restored.folder('exports')}/*/*.csv")) == 5
    rejected = spark.read.parquet(*restored.months("quarantine"))
    assert [row.rule for row in rejected.collect()] == ["passengers_out_of_range"]
