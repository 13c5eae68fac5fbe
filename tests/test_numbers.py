"""Quick forms of rounding and of whole seconds agree with the decimal ones."""

import datetime as dt

from pyspark.sql import functions as F

from farebox.functions.columns import epoch_seconds
from farebox.functions.numeric import round_doubles, round_half_away


def test_doubles_round_as_decimals_do(spark):
    odd = [None, float("nan"), float("inf"), -0.0, -0.001, 1.005, -1.005, 0.005, 2.675, 1e7 + 0.005, 123456789012.345, 1e40]
    values = spark.createDataFrame([(v,) for v in odd], "v double").union(spark.range(-20_000, 20_000).select(F.col("id") / 1000 * 1.1))
    quick, exact = round_doubles("v", 2), round_half_away("v", 2)
    # As text, -0.0 and 0.0 differ.
    assert values.where(~quick.cast("string").eqNullSafe(exact.cast("string"))).count() == 0


def test_whole_seconds_are_floored_before_and_after_1970(spark):
    times = [dt.datetime(1969, 12, 31, 23, 59, 58, 500_000), dt.datetime(1970, 1, 1), dt.datetime(2024, 2, 5, 8, 0, 0, 999_999), dt.datetime(1, 1, 1, 0, 0, 0, 1)]
    rows = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz").select(epoch_seconds("t")).collect()
    assert [row[0] for row in rows] == [(t - dt.datetime(1970, 1, 1)) // dt.timedelta(seconds=1) for t in times]
