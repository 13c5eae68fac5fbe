"""The staging area: months replace only themselves, schemas merge, reruns change nothing."""

import datetime as dt
import os

from pyspark.sql import functions as F

from farebox.operators.marts import build_marts
from farebox.plans.jobs import raw_to_staging, stage_trips, staging_to_marts
from farebox.plans.lake import stage_months
from farebox.sources.curated import read_marts
from farebox.sources.staging import month_folders, read_staging, write_month
from farebox.schemas import STAGING_PARTITIONS
from tests.trips_fixtures import trip, trips_df


def _multiset(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_two_months_merge_schemas(spark, sf001, scratch):
    root = f"{scratch}/staging"
    stage_months(spark, sf001, root)
    staged = read_staging(spark, root)
    assert staged.columns[-2:] == ["source_month", "cbd_congestion_fee"]
    assert dict(staged.dtypes)["passenger_count"] == "double"
    assert "airport_fee" not in staged.columns and "Airport_fee" in staged.columns
    feb = staged.where(F.col("source_month") == "2024-02")
    assert feb.where(F.col("cbd_congestion_fee").isNotNull()).count() == 0
    expected = stage_trips(spark.read.parquet(f"{sf001}/trips_raw.parquet")).count() + stage_trips(
        spark.read.parquet(f"{sf001}/trips_raw_next.parquet")
    ).count()
    assert staged.count() == expected


def test_rerun_after_partial_output_equals_one_clean_run(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/trips_raw.parquet")
    clean_root, rerun_root = f"{scratch}/clean", f"{scratch}/rerun"
    raw_to_staging(raw, clean_root, "2024-02")
    # A stopped run: some part files in place but not published, others uncommitted.
    partial = stage_trips(raw).where(F.col("VendorID") == 2)
    folder = write_month(partial, rerun_root, "2024-02")
    raw_to_staging(raw, rerun_root, "2024-02")
    partial.write.partitionBy(*STAGING_PARTITIONS).parquet(f"{rerun_root}/{folder}/_temporary/0")
    raw_to_staging(raw, rerun_root, "2024-02")
    assert _multiset(read_staging(spark, rerun_root)) == _multiset(read_staging(spark, clean_root))


def test_rerun_of_one_month_leaves_other_months_alone(spark, scratch):
    root = f"{scratch}/staging"
    jan_trip = trip(tpep_pickup_datetime=dt.datetime(2024, 1, 31, 23, 50), tpep_dropoff_datetime=dt.datetime(2024, 2, 1, 0, 5))
    jan_file = trips_df(spark, [trip(tpep_pickup_datetime=dt.datetime(2024, 1, 31, 8), tpep_dropoff_datetime=dt.datetime(2024, 1, 31, 8, 10))])
    feb_file = trips_df(spark, [trip(), jan_trip])
    raw_to_staging(jan_file, root, "2024-01")
    raw_to_staging(feb_file, root, "2024-02")
    raw_to_staging(feb_file, root, "2024-02")
    staged = read_staging(spark, root)
    by_month = {r["source_month"]: r["count"] for r in staged.groupBy("source_month").count().collect()}
    assert by_month == {"2024-01": 1, "2024-02": 2}
    # The late January pickup stays with the February file that delivered it.
    assert staged.where(F.col("pickup_date") == dt.date(2024, 1, 31)).count() == 2


def test_labels_with_special_characters_round_trip_through_folders(spark, scratch):
    staging_root, curated_root = f"{scratch}/s", f"{scratch}/c"
    raw_to_staging(trips_df(spark, [trip(trip_distance=0.5), trip(trip_distance=12.0)]), staging_root, "2024-02")
    counts, schemas = staging_to_marts(spark, staging_root, curated_root)
    stored = read_marts(spark, curated_root, schemas)
    cats = sorted(r[0] for r in stored.distance_analysis.select("distance_category").collect())
    assert cats == ["Short (≤1 mile)", "Very Long (>10 miles)"]
    assert os.path.isdir(f"{curated_root}/distance_analysis")


def test_marts_from_stored_staging_equal_marts_from_memory(spark, sf001, scratch):
    staging_root, curated_root = f"{scratch}/s", f"{scratch}/c"
    raw = spark.read.parquet(f"{sf001}/trips_raw.parquet")
    raw_to_staging(raw, staging_root, "2024-02")
    counts, schemas = staging_to_marts(spark, staging_root, curated_root)
    stored = read_marts(spark, curated_root, schemas)
    direct = build_marts(stage_trips(raw))
    for a, b in zip(stored, direct):
        assert a.count() == b.count()
        assert a.columns == b.columns
    assert {r["table_name"]: r["row_count"] for r in counts.collect()}["daily_summary"] == direct.daily_summary.count()


def test_empty_staging_gives_zero_counts(spark, scratch):
    staging_root, curated_root = f"{scratch}/s", f"{scratch}/c"
    raw_to_staging(trips_df(spark, [trip(passenger_count=0.0)]), staging_root, "2024-02")
    counts, _ = staging_to_marts(spark, staging_root, curated_root)
    assert sorted(r["row_count"] for r in counts.collect()) == [0, 0, 0, 0, 0]


def test_staging_report_figures(spark, scratch):
    report = raw_to_staging(trips_df(spark, [trip(), trip(), trip(passenger_count=0.0)]), f"{scratch}/s", "2024-02")
    assert (report.initial_count, report.final_count, report.removed_count, report.removal_rate) == (3, 2, 1, 33.33)
    assert report.total_trips == 2 and report.avg_fare == 15.0


def test_mixed_layout_falls_back_to_a_recursive_read(spark, scratch):
    root = f"{scratch}/staging"
    raw_to_staging(trips_df(spark, [trip(), trip(payment_type=2)]), root, "2024-02")
    # A stray file written straight into the month folder breaks folder discovery.
    stray = stage_trips(trips_df(spark, [trip(payment_type=3)])).drop(*STAGING_PARTITIONS)
    stray.write.parquet(f"{month_folders(spark, root)[0]}/loose")
    staged = read_staging(spark, root)
    rows = staged.select("source_month", "pickup_date", "time_of_day_category", "payment_method").collect()
    assert sorted(r["payment_method"] for r in rows) == ["Cash", "Credit Card", "No Charge"]
    assert {(r["source_month"], r["pickup_date"], r["time_of_day_category"]) for r in rows} == {
        ("2024-02", dt.date(2024, 2, 5), "Morning")
    }


def test_file_profile_counts_every_file_once(spark, sf001):
    import glob

    from farebox.plans.trips import staging_file_sizes
    from farebox.plans.workspace import workspace

    profile = staging_file_sizes(spark, sf001).collect()
    ws = workspace(spark, sf001)
    on_disk = glob.glob(f"{ws.staging_root}/**/*.parquet", recursive=True)
    assert sum(r["files"] for r in profile) == len(on_disk)
    assert sum(r["rows"] for r in profile) == ws.staging().count()
    assert sum(r["bytes"] for r in profile) == sum(os.path.getsize(p) for p in on_disk)


def test_two_months_read_back_equals_staging_each_file(spark, sf001):
    from farebox.plans.lake import stage_two_months

    stored = stage_two_months(spark, sf001)
    feb = stage_trips(spark.read.parquet(f"{sf001}/trips_raw.parquet")).withColumns(
        {"source_month": F.lit("2024-02"), "cbd_congestion_fee": F.lit(None).cast("double")}
    )
    mar = stage_trips(spark.read.parquet(f"{sf001}/trips_raw_next.parquet")).withColumn("source_month", F.lit("2024-03"))
    expected = feb.unionByName(mar).select(*stored.columns)
    assert _multiset(stored) == _multiset(expected)


def test_workspace_is_rebuilt_when_the_trip_file_changes(spark, sf001, scratch):
    import shutil

    from farebox.plans.workspace import workspace

    folder = f"{scratch}/tables"
    os.makedirs(folder)
    shutil.copyfile(f"{sf001}/trips_raw.parquet", f"{folder}/trips_raw.parquet")
    first = workspace(spark, folder)
    assert workspace(spark, folder) is first
    trips_df(spark, [trip()]).coalesce(1).write.parquet(f"{scratch}/one")
    part = [p for p in os.listdir(f"{scratch}/one") if p.endswith(".parquet")][0]
    shutil.copyfile(f"{scratch}/one/{part}", f"{folder}/trips_raw.parquet")
    second = workspace(spark, folder)
    assert second is not first
    assert second.staging().count() == 1


def test_a_rerun_that_fails_leaves_the_month_readable(spark, scratch):
    import pytest

    root = f"{scratch}/staging"
    good = trips_df(spark, [trip(), trip(payment_type=2)])
    raw_to_staging(good, root, "2024-02")
    before = _multiset(read_staging(spark, root))
    failing = good.withColumn("extra", F.raise_error(F.lit("made up for the test")).cast("double"))
    with pytest.raises(Exception, match="made up for the test"):
        raw_to_staging(failing, root, "2024-02")
    assert _multiset(read_staging(spark, root)) == before


def test_columns_come_from_one_file_per_month(spark, sf001, scratch, monkeypatch):
    from pyspark.sql.readwriter import DataFrameReader

    root = f"{scratch}/staging"
    stage_months(spark, sf001, root)
    read, real = [], DataFrameReader.parquet
    monkeypatch.setattr(DataFrameReader, "parquet", lambda self, *paths, **o: read.append(paths) or real(self, *paths, **o))
    read_staging(spark, root)
    assert [len(paths) for paths in read] == [2, 2] and list(read[1]) == month_folders(spark, root)


def test_an_area_that_never_published_is_read_as_it_is(spark, scratch):
    staged = stage_trips(trips_df(spark, [trip(), trip(payment_type=2)]))
    staged.write.partitionBy(*STAGING_PARTITIONS).parquet(f"{scratch}/source_month=2024-02")
    assert {r["source_month"] for r in read_staging(spark, scratch).collect()} == {"2024-02"}


def test_of_two_jobs_that_publish_at_once_the_second_fails(spark, scratch):
    import pytest

    from farebox.sources.published import PublishedMeanwhile, publish, publish_change, published

    start = published(spark, scratch)
    first = publish(spark, scratch, {"a": "one"}, start)
    with pytest.raises(PublishedMeanwhile):
        publish(spark, scratch, {"a": "two"}, start)
    assert published(spark, scratch) == first == published(spark, scratch, 1)
    assert publish_change(spark, scratch, {"b": "three"}).folders == {"a": "one", "b": "three"}
    assert [name for name in os.listdir(f"{scratch}/_published") if name.endswith("json")] == ["00000001.json", "00000002.json"]
