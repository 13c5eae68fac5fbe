"""What fares follow from: expected fares learnt from earlier trips, and their tie to distance."""

from __future__ import annotations

import datetime as dt
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.operators.joins import join_small

# Trips of a pair of zones that count as much as having seen none of them.
UNSEEN_TRIPS = 20.0


def _finite(amount: str) -> Column:
    c = F.col(amount)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def _tariffs(past: DataFrame) -> dict[str | None, list[float]]:
    """Base fare, price per mile and price per minute of each rate code; under None those of all trips.

    Least squares from sums that Spark adds up: a dozen numbers for each rate
    code come back, whatever the number of trips.
    """
    terms = [F.lit(1.0), F.col("trip_distance"), F.col("trip_duration_minutes")]
    sums = [F.sum(a * b) for a, b in product(terms, [*terms, F.col("fare_amount")])]
    rows = {row[0]: np.array(row[1:], float).reshape(3, 4) for row in past.groupBy("rate_code_desc").agg(*sums).collect()}
    rows[None] = sum(rows.values(), np.zeros((3, 4)))
    return {code: np.linalg.lstsq(m[:, :3], m[:, 3], rcond=1e-12)[0].tolist() for code, m in rows.items()}


def expected_fares(staged: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Every trip from ``cutoff`` on with the fare that earlier trips suggest, and the gap to the fare charged.

    The expected fare is the rate code's base fare plus its prices for the
    trip's miles and minutes, plus what trips between the same two zones cost
    beyond that on average, which counts for less the fewer they were.  A rate
    code never seen takes the prices of all trips, a pair of zones never seen
    adds nothing.  No amount of the trip itself is used.
    """
    start = F.lit(str(cutoff)).cast("timestamp_ntz")
    past = staged.where((F.col("tpep_pickup_datetime") < start) & _finite("fare_amount"))
    tariffs = _tariffs(past)
    prices = F.lit(tariffs.pop(None)).cast("array<double>")
    for code, known in tariffs.items():
        prices = F.when(F.col("rate_code_desc") == code, F.lit(known).cast("array<double>")).otherwise(prices)
    metered = F.col("p")[0] + F.col("p")[1] * F.col("trip_distance") + F.col("p")[2] * F.col("trip_duration_minutes")

    def priced(trips: DataFrame) -> DataFrame:
        return trips.withColumn("p", prices).withColumns({
            "metered": metered,
            "from_zone": F.coalesce("PULocationID", F.lit(-1)), "to_zone": F.coalesce("DOLocationID", F.lit(-1)),
        })

    zones = ["from_zone", "to_zone"]
    beyond = priced(past).groupBy(*zones).agg(
        (F.sum(F.col("fare_amount") - F.col("metered")) / (F.count(F.lit(1)) + UNSEEN_TRIPS)).alias("beyond")
    )
    later = join_small(priced(staged.where(F.col("tpep_pickup_datetime") >= start)), beyond, zones, "left")
    return later.withColumn("expected_fare", F.col("metered") + F.coalesce("beyond", F.lit(0.0))).select(
        "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "trip_distance",
        "rate_code_desc", "fare_amount", "expected_fare",
        (F.col("fare_amount") - F.col("expected_fare")).alias("fare_gap"),
    )


def fare_distance_correlation(staged: DataFrame) -> DataFrame:
    """How closely fares follow distance per rate code, with the line that fits best; null rate code for all trips.

    Without any spread in distance there is no line, and without any in
    distance or fare no correlation; a flat fare has a price per mile of 0.
    """
    fare, miles = F.col("fare_amount"), F.col("trip_distance")
    moves, varies = F.min(miles) < F.max(miles), F.min(fare) < F.max(fare)
    together, deviations = F.covar_pop(fare, miles), F.stddev_pop(fare) * F.stddev_pop(miles)
    slope = F.when(varies, F.try_divide(together, F.var_pop(miles))).otherwise(0.0)
    figures = [
        F.count(F.lit(1)).alias("trip_count"),
        F.when(moves & varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(together, deviations)))).alias("correlation"),
        F.when(moves, F.avg(fare) - slope * F.avg(miles)).alias("base_fare"),
        F.when(moves, slope).alias("price_per_mile"),
    ]
    trips = staged.where(_finite("fare_amount"))
    whole = trips.agg(*figures).withColumn("rate_code_desc", F.lit(None).cast("string"))
    return trips.groupBy("rate_code_desc").agg(*figures).unionByName(whole)
