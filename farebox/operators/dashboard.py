"""Datasets behind the dashboard: headline figures, series and mixes.

Unlike the reports, the payment mix and rate-code tables weight each mart
row's mean by its trip count, so they give true per-trip means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import labels
from farebox.functions.numeric import percent, ratio, round_half_away

r = round_half_away


def _weighted_mean(value: str, weight: str = "trip_count"):
    return ratio(F.sum(F.col(value) * F.col(weight)), F.sum(weight))


def kpi_summary(daily: DataFrame) -> DataFrame:
    """Headline figures in one row: trips, revenue, mean charge, days covered and date range.

    An empty mart covers 0 days and has no other figures.
    """
    return daily.agg(
        F.sum("total_trips").cast("bigint").alias("total_trips"),
        F.sum("total_revenue").alias("total_revenue"),
        F.avg("avg_fare").alias("avg_fare"),
        F.count_distinct("pickup_date").alias("days_analyzed"),
        F.max("pickup_date").alias("latest_date"),
        F.min("pickup_date").alias("earliest_date"),
    )


def daily_trends(daily: DataFrame) -> DataFrame:
    """Daily series of trips, revenue, mean charge and distance, oldest first."""
    return daily.select(
        F.col("pickup_date").alias("trip_date"),
        "day_type",
        "total_trips",
        "total_revenue",
        F.col("avg_fare").alias("avg_fare_per_trip"),
        F.col("avg_distance").alias("avg_distance_per_trip"),
    ).orderBy("trip_date", "day_type")


def hourly_trends(hourly: DataFrame) -> DataFrame:
    """Trips, mean charge and mean distance per hour of day."""
    return (
        hourly.groupBy(F.col("pickup_hour").alias("hour_of_day"), "time_of_day_category")
        .agg(
            F.sum("trip_count").cast("bigint").alias("total_trips"),
            F.avg("avg_fare").alias("avg_fare"),
            F.avg("avg_distance").alias("avg_distance"),
        )
        .orderBy("hour_of_day", "time_of_day_category")
    )


def payment_mix(payment: DataFrame) -> DataFrame:
    """Per payment method: trips, revenue, trip-weighted mean charge, tip share, market share."""
    all_trips = payment.agg(F.sum("trip_count").cast("double")).scalar()
    mix = payment.groupBy("payment_method").agg(
        F.sum("trip_count").cast("bigint").alias("total_trips"),
        F.sum("total_revenue").alias("total_fare_amount"),
        _weighted_mean("avg_fare").alias("avg_fare_per_trip"),
        _weighted_mean("avg_tip").alias("w_tip"),
    )
    tip_share = percent("w_tip", F.col("avg_fare_per_trip") - F.col("w_tip"))
    return mix.select(
        "payment_method",
        "total_trips",
        "total_fare_amount",
        "avg_fare_per_trip",
        r(tip_share, 1).alias("avg_tip_percentage"),
        r(percent("total_trips", all_trips), 2).alias("market_share_percent"),
    ).orderBy(F.desc("market_share_percent"), F.desc("total_trips"), "payment_method")


def top_rate_codes(location: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` rate codes with most trips, with revenue and trip-weighted means."""
    all_trips = location.agg(F.sum("trip_count").cast("double")).scalar()
    codes = location.groupBy("rate_code_desc").agg(
        F.sum("trip_count").cast("bigint").alias("total_trips"),
        F.sum("total_revenue").alias("total_revenue"),
        _weighted_mean("avg_fare").alias("avg_fare_per_trip"),
        _weighted_mean("avg_distance").alias("avg_distance_per_trip"),
    )
    shared = codes.withColumn("market_share_percent", r(percent("total_trips", all_trips), 2))
    # Order on the exact trip count so that rounding never reorders the cut.
    return shared.orderBy(F.desc("total_trips"), "rate_code_desc").limit(n)


def distance_profile(staging: DataFrame) -> DataFrame:
    """Trips, charge, distance and fare per mile in the dashboard's own distance bands."""
    band = labels.upper_bound_label("trip_distance", labels.PROFILE_DISTANCE_BANDS, labels.PROFILE_DISTANCE_OTHER)
    order = [label for _, label in labels.PROFILE_DISTANCE_BANDS] + [labels.PROFILE_DISTANCE_OTHER]
    return (
        staging.groupBy(band.alias("distance_category"))
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            F.avg("total_amount").alias("avg_fare_amount"),
            F.avg("trip_distance").alias("avg_trip_distance"),
            F.avg("fare_per_mile").alias("avg_fare_per_mile"),
        )
        .orderBy(labels.band_order("distance_category", order), "distance_category")
    )
