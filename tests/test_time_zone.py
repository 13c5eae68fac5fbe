"""Wall-clock arithmetic across the hour that daylight saving skips."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.functions.columns import epoch_micros, epoch_seconds, period_start


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_durations_and_periods_ignore_the_session_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame(
            [(dt.datetime(2024, 3, 10, 1, 50), dt.datetime(2024, 3, 10, 2, 20)),
             (dt.datetime(2024, 3, 10, 2, 50, 0, 900_000), dt.datetime(2024, 3, 10, 3, 5, 0, 100_000)),
             (dt.datetime(1969, 12, 31, 23, 59, 59, 500_000), dt.datetime(1970, 1, 1))],
            "a timestamp_ntz, b timestamp_ntz",
        )
        found = rows.select(
            ((epoch_seconds("b") - epoch_seconds("a")) / 60).alias("minutes"),
            period_start("b", 3600).cast("string").alias("hour"),
            (epoch_micros("b") - epoch_micros("a")).alias("micros"),
        ).collect()
        assert [row.minutes for row in found] == [30.0, 15.0, 1 / 60]
        assert [row.hour for row in found] == ["2024-03-10 02:00:00", "2024-03-10 03:00:00", "1970-01-01 00:00:00"]
        assert [row.micros for row in found] == [1_800_000_000, 899_200_000, 500_000]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
