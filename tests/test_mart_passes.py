"""The one-scan grouping-sets pass gives the same marts as one aggregation per mart."""

from farebox.operators.marts import build_marts, marts_from_groups, shared_pass_groups
from farebox.plans.jobs import stage_trips
from tests.trips_fixtures import trip, trips_df


def _rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def test_shared_pass_equals_separate_aggregations(spark, sf001):
    staged = stage_trips(spark.read.parquet(f"{sf001}/trips_raw.parquet"))
    direct = build_marts(staged)
    shared = marts_from_groups(shared_pass_groups(staged))
    for name in ("daily_summary", "hourly_patterns", "distance_analysis", "location_analysis"):
        assert shared[name].columns == getattr(direct, name).columns
        assert _rows(shared[name]) == _rows(getattr(direct, name)), name


def test_shared_pass_on_one_trip_and_on_none(spark):
    one = stage_trips(trips_df(spark, [trip()]))
    shared = marts_from_groups(shared_pass_groups(one))
    assert [shared[n].count() for n in sorted(shared)] == [1, 1, 1, 1]
    assert shared["hourly_patterns"].first()["fare_stddev"] is None
    none = stage_trips(trips_df(spark, []))
    assert all(df.count() == 0 for df in marts_from_groups(shared_pass_groups(none)).values())
