"""Where trips start and end: hotspots per taxi zone and hour, and a forecast of demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import labels
from farebox.functions.columns import epoch_seconds
from farebox.functions.numeric import ratio
from farebox.operators.joins import join_small

WEEK_HOURS = 168
# How much of a zone's own past for an hour of the week counts against what its
# size and the shape of everyone's week suggest, in weeks.
SHAPE_WEEKS = 3.0


def zone_hotspots(staged: DataFrame) -> DataFrame:
    """Trips that start and end in each zone by hour and day type, and how many more end than start.

    Each end of a trip counts by its own wall-clock time, so a trip over
    midnight may leave on a weekday and arrive at the weekend.  An end without
    a zone is left out alone.  Both ends are counted in one aggregation.
    """

    def end(zone: str, time: str, starts: int) -> Column:
        return F.struct(
            F.col(zone).alias("zone_id"), labels.day_type(F.dayofweek(time)).alias("day_type"),
            F.hour(time).alias("hour"), F.lit(starts).alias("starts"),
        )

    ends = F.array(end("PULocationID", "tpep_pickup_datetime", 1), end("DOLocationID", "tpep_dropoff_datetime", 0))
    counted = staged.select(F.inline(ends)).where(F.col("zone_id").isNotNull()).groupBy("zone_id", "day_type", "hour").agg(
        F.sum("starts").alias("pickups"), F.sum(1 - F.col("starts")).alias("dropoffs")
    )
    return counted.withColumn("net_arrivals", F.col("dropoffs") - F.col("pickups"))


def zone_demand_forecast(staged: DataFrame, cutoff: dt.datetime, weeks: int = 3) -> DataFrame:
    """Expected pickups per zone for each of the 168 hours from ``cutoff``, beside the actual ones.

    A zone's forecast for an hour of the week blends two estimates from the
    ``weeks`` before the cutoff: its own mean for that hour, which is right but
    rests on few trips, and its mean over all hours shaped by how all zones'
    trips spread over the week.  Zones without a pickup in that time, and
    pickups without a zone, get no row.
    """
    start = F.lit(str(cutoff)).cast("timestamp_ntz")
    hour = F.floor((epoch_seconds("tpep_pickup_datetime") - epoch_seconds(start)) / 3600)
    near = staged.where(
        (F.col("tpep_pickup_datetime") >= F.lit(str(cutoff - dt.timedelta(weeks=weeks))).cast("timestamp_ntz"))
        & (F.col("tpep_pickup_datetime") < F.lit(str(cutoff + dt.timedelta(weeks=1))).cast("timestamp_ntz"))
        & F.col("PULocationID").isNotNull()
    )
    counts = near.groupBy(F.col("PULocationID").alias("zone_id"), F.pmod(hour, F.lit(WEEK_HOURS)).cast("int").alias("slot")).agg(
        F.count_if(hour < 0).alias("past"), F.count_if(hour >= 0).alias("actual_trips")
    )
    zones = counts.groupBy("zone_id").agg(F.sum("past").alias("zone_past")).where("zone_past > 0")
    shape = counts.groupBy("slot").agg(F.sum("past").alias("slot_past"))
    every_hour = zones.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))))
    grid = join_small(every_hour.join(counts, ["zone_id", "slot"], "left"), shape, ["slot"], "left")
    shaped = F.col("zone_past") * F.coalesce(ratio("slot_past", shape.agg(F.sum("slot_past")).scalar()), F.lit(0.0))
    own = F.coalesce("past", F.lit(0))
    return grid.select(
        "zone_id",
        F.timestamp_add("HOUR", F.col("slot"), start).alias("hour_start"),
        ((own + shaped / weeks * SHAPE_WEEKS) / (weeks + SHAPE_WEEKS)).alias("forecast_trips"),
        F.coalesce("actual_trips", F.lit(0)).alias("actual_trips"),
    )
