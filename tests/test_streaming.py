"""Streaming jobs: late input still counts, and a restart neither loses nor repeats rows."""

import datetime as dt

from pyspark.sql import functions as F

from farebox.operators.marts import daily_summary
from farebox.plans.jobs import stage_trips
from farebox.schemas import RAW_TRIP_SCHEMA
from farebox.operators.monitor import metric_windows
from farebox.streaming.jobs import (
    read_daily_summary, read_metric_windows, start_daily_summary_stream, start_metric_windows_stream,
)
from tests.trips_fixtures import trip, trips_df

METRICS_SCHEMA = "ts timestamp_ntz, metric string, dimension string, value double, received_on timestamp_ntz"


def _rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def _day(day, hour=8, **kw):
    start = dt.datetime(2024, 2, day, hour)
    return trip(tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(minutes=12), **kw)


def test_daily_stream_counts_late_trips_and_survives_restart(spark, scratch):
    landing, sink, ckpt = f"{scratch}/in", f"{scratch}/sink", f"{scratch}/ckpt"
    batches = [
        [_day(20), _day(21, total_amount=30.0)],
        [_day(3), _day(3), trip(tpep_pickup_datetime=dt.datetime(2024, 1, 31, 23), tpep_dropoff_datetime=dt.datetime(2024, 1, 31, 23, 20))],
        [_day(21, payment_type=2), _day(20, passenger_count=0.0)],
    ]
    everything = []
    for i, rows in enumerate(batches):
        everything += rows
        trips_df(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        if i != 1:
            query = start_daily_summary_stream(spark, landing, RAW_TRIP_SCHEMA, sink, ckpt, max_files_per_trigger=1)
            query.awaitTermination()
    expected = daily_summary(stage_trips(trips_df(spark, everything)))
    assert _rows(read_daily_summary(spark, sink)) == _rows(expected)


def test_metric_stream_accepts_points_twelve_hours_late(spark, scratch):
    landing, sink, ckpt = f"{scratch}/in", f"{scratch}/sink", f"{scratch}/ckpt"
    day = dt.datetime(2024, 2, 10)
    slices = [
        [(day, "cpu", "w", 1.0, day), (day + dt.timedelta(minutes=7), "cpu", "w", 2.0, day)],
        [(day + dt.timedelta(hours=20), "cpu", "w", 3.0, day + dt.timedelta(hours=20))],
        # Received 11 hours after the point, behind newer points already seen.
        [(day + dt.timedelta(hours=9, minutes=1), "cpu", "w", 4.0, day + dt.timedelta(hours=20, minutes=1)),
         (day + dt.timedelta(hours=20, minutes=2), "cpu", "w", None, day + dt.timedelta(hours=20, minutes=2))],
    ]
    everything = []
    for i, rows in enumerate(slices):
        everything += rows
        spark.createDataFrame(rows, METRICS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        query = start_metric_windows_stream(spark, landing, METRICS_SCHEMA, sink, ckpt)
        query.awaitTermination()
    expected = metric_windows(spark.createDataFrame(everything, METRICS_SCHEMA), None)
    assert _rows(read_metric_windows(spark, sink)) == _rows(expected)
    assert read_metric_windows(spark, sink).where(F.col("sum_value") == 4.0).count() == 1


def test_compacted_batches_read_the_same_from_fewer_folders(spark, scratch):
    from farebox.sources.published import published
    from farebox.streaming.upsert_sink import batch_writer, read_upserts

    schema, expected = "k int, v int", {}
    write = batch_writer(scratch, schema, ["k"], compact_every=4)
    for batch_id in range(10):
        rows = [(k, 100 * batch_id + k) for k in range(batch_id % 3, 6, 2)]
        expected |= dict(rows)
        for _ in range(2):  # a batch may be replayed
            write(spark.createDataFrame(rows, schema), batch_id)
        assert dict(map(tuple, read_upserts(spark, scratch, schema, ["k"]).collect())) == expected
    assert list(published(spark, scratch).folders) == ["7"]
    opened = {file.split("/")[-2] for file in read_upserts(spark, scratch, schema, ["k"]).inputFiles()}
    assert len(opened) == 3  # the compacted folder and two batches since
