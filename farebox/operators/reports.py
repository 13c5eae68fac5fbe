"""Business reports over the marts.

Reports read marts of at most a few hundred rows, never trips, so every
aggregate, window and ranking here runs on tiny inputs.  A figure needed from
another table (a total, a mean of all rows) is joined in as a scalar
subquery, which Spark evaluates once and inlines, instead of a cross join.

Unless a report says otherwise, a mean is the unweighted mean of mart rows:
a weekend row weighs as much as a weekday row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import labels
from farebox.functions.numeric import percent, round_half_away

r = round_half_away


def _sum_int(name: str) -> Column:
    return F.sum(name).cast("bigint")


def _total(df: DataFrame, name: str) -> Column:
    """Sum of ``name`` over all rows of ``df``, as a scalar subquery."""
    return df.agg(F.sum(name).cast("double")).scalar()


def _top(df: DataFrame, n: int, *order: Column) -> DataFrame:
    return df.orderBy(*order).limit(n)


# ---------------------------------------------------------------- core reports


def daily_overview(daily: DataFrame) -> DataFrame:
    """Each day's trips, revenue, fare and quality shares, newest date first."""
    return daily.select(
        "pickup_date", "day_type", "total_trips", "total_revenue", "revenue_per_trip",
        "avg_fare", "avg_distance", "credit_card_percentage", "anomaly_percentage",
    ).orderBy(F.desc("pickup_date"), "day_type")


def day_type_revenue(daily: DataFrame) -> DataFrame:
    """Weekdays against weekends: days covered, mean daily trips and revenue, best and worst day."""
    return (
        daily.groupBy("day_type")
        .agg(
            F.count_distinct("pickup_date").alias("days_analyzed"),
            F.avg("total_trips").alias("avg_daily_trips"),
            F.avg("total_revenue").alias("avg_daily_revenue"),
            F.avg("revenue_per_trip").alias("avg_revenue_per_trip"),
            F.max("total_revenue").alias("peak_daily_revenue"),
            F.min("total_revenue").alias("lowest_daily_revenue"),
        )
        .orderBy(F.desc_nulls_last("avg_daily_revenue"), "day_type")
    )


def hourly_demand(hourly: DataFrame) -> DataFrame:
    """Trips, mean charge, revenue and speed per pickup hour, across day types, in hour order."""
    return (
        hourly.groupBy("pickup_hour", "time_of_day_category")
        .agg(
            _sum_int("trip_count").alias("total_trips"),
            F.avg("avg_fare").alias("avg_fare"),
            F.sum("total_revenue").alias("total_revenue"),
            F.avg("avg_speed").alias("avg_speed_mph"),
        )
        .orderBy("pickup_hour", "time_of_day_category")
    )


def peak_revenue_hours(hourly: DataFrame, n: int = 10) -> DataFrame:
    """Pickup hours ranked by revenue (ties share a rank); the ``n`` highest."""
    by_hour = hourly.groupBy("pickup_hour", "time_of_day_category").agg(
        F.sum("total_revenue").alias("hourly_revenue")
    )
    # At most 24 x 4 groups: the global ranking window is tiny.
    ranked = by_hour.withColumn(
        "revenue_rank", F.rank().over(Window.orderBy(F.desc_nulls_last("hourly_revenue")))
    )
    return _top(ranked, n, "revenue_rank", "pickup_hour", "time_of_day_category")


def speed_by_time_of_day(hourly: DataFrame) -> DataFrame:
    """Mean, lowest, highest and spread of speeds per time of day, fastest first."""
    return (
        hourly.groupBy("time_of_day_category")
        .agg(
            F.count(F.lit(1)).alias("data_points"),
            F.avg("avg_speed").alias("avg_speed_mph"),
            F.min("avg_speed").alias("min_speed_mph"),
            F.max("avg_speed").alias("max_speed_mph"),
            F.stddev_samp("avg_speed").alias("speed_variation"),
        )
        .orderBy(F.desc_nulls_last("avg_speed_mph"), "time_of_day_category")
    )


def payment_share(payment: DataFrame) -> DataFrame:
    """Trips, revenue, means and share of all trips per payment method, most trips first."""
    all_trips = _total(payment, "trip_count")
    return (
        payment.groupBy("payment_method")
        .agg(
            _sum_int("trip_count").alias("total_trips"),
            F.sum("total_revenue").alias("total_revenue"),
            F.avg("avg_fare").alias("avg_fare"),
            F.avg("avg_tip").alias("avg_tip"),
            F.avg("avg_tip_percentage").alias("avg_tip_percentage"),
        )
        .withColumn("market_share_pct", r(percent("total_trips", all_trips), 2))
        .orderBy(F.desc("total_trips"), "payment_method")
    )


def payment_by_day_type(payment: DataFrame) -> DataFrame:
    """Trips, tip share and mean charge per payment method and day type."""
    return (
        payment.groupBy("payment_method", "day_type")
        .agg(
            _sum_int("trip_count").alias("trips"),
            F.avg("avg_tip_percentage").alias("avg_tip_pct"),
            F.avg("avg_fare").alias("avg_fare"),
        )
        .orderBy("payment_method", "day_type")
    )


def distance_share(distance: DataFrame) -> DataFrame:
    """Trips, means, fare efficiency and share of all trips per distance band."""
    all_trips = _total(distance, "trip_count")
    return (
        distance.groupBy("distance_category")
        .agg(
            _sum_int("trip_count").alias("total_trips"),
            F.avg("avg_fare").alias("avg_fare"),
            F.avg("avg_duration").alias("avg_duration_min"),
            F.avg("avg_speed").alias("avg_speed_mph"),
            F.avg("fare_efficiency").alias("fare_efficiency"),
        )
        .withColumn("trip_share_pct", r(percent("total_trips", all_trips), 2))
        .orderBy(F.desc("total_trips"), "distance_category")
    )


def distance_by_time_of_day(distance: DataFrame) -> DataFrame:
    """Distance bands seen, mean speed, fare efficiency and revenue per time of day."""
    return (
        distance.groupBy("time_of_day_category")
        .agg(
            F.count_distinct("distance_category").alias("distance_categories"),
            F.avg("avg_speed").alias("avg_speed_mph"),
            F.avg("fare_efficiency").alias("avg_fare_efficiency"),
            F.sum("total_revenue").alias("total_revenue"),
        )
        .orderBy(F.desc_nulls_last("avg_speed_mph"), "time_of_day_category")
    )


def rate_code_performance(location: DataFrame) -> DataFrame:
    """Trips, means and revenue per rate code, most used first."""
    return (
        location.groupBy("rate_code_desc")
        .agg(
            _sum_int("trip_count").alias("total_trips"),
            F.avg("avg_fare").alias("avg_fare"),
            F.avg("avg_distance").alias("avg_distance"),
            F.avg("avg_duration").alias("avg_duration"),
            F.sum("total_revenue").alias("total_revenue"),
            F.avg("market_share_rank").alias("avg_market_rank"),
        )
        .orderBy(F.desc("total_trips"), "rate_code_desc")
    )


def rate_code_popularity(location: DataFrame) -> DataFrame:
    """Each rate code's trips ranked within its day type."""
    by_day_type = Window.partitionBy("day_type").orderBy(F.desc("trip_count"))
    return location.select(
        "rate_code_desc",
        "day_type",
        F.col("trip_count").alias("trips"),
        "avg_fare",
        F.rank().over(by_day_type).alias("popularity_rank"),
    ).orderBy("rate_code_desc", "day_type")


def fare_gap_matrix(payment: DataFrame, distance: DataFrame) -> DataFrame:
    """Every payment method against every distance band.

    The band side has at most one row per distance band (a fixed label set),
    so it travels as one small array in a scalar subquery and is exploded
    next to each payment row: all pairs without a join.
    """
    pay = payment.groupBy("payment_method").agg(F.avg("avg_fare").alias("payment_avg_fare"))
    bands = (
        distance.groupBy("distance_category")
        .agg(F.avg("avg_fare").alias("distance_avg_fare"))
        .agg(F.collect_list(F.struct("distance_category", "distance_avg_fare")))
        .scalar()
    )
    pairs = pay.select("payment_method", "payment_avg_fare", F.explode(bands).alias("band")).select(
        "payment_method",
        "band.distance_category",
        "payment_avg_fare",
        "band.distance_avg_fare",
    )
    diff = F.col("payment_avg_fare") - F.col("distance_avg_fare")
    return pairs.withColumns(
        {
            "fare_difference": F.abs(diff),
            "pricing_pattern": F.when(diff > 0, "Payment Premium")
            .when(diff < 0, "Distance Premium")
            .otherwise("Similar Pricing"),
        }
    ).orderBy(F.desc_nulls_last("fare_difference"), "payment_method", "distance_category")


def hour_vs_day_demand(hourly: DataFrame, daily: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` busiest hours' trips against mean daily trips, as a percentage."""
    daily_trips = daily.agg(F.avg("total_trips")).scalar()
    by_hour = hourly.groupBy("time_of_day_category", "pickup_hour").agg(
        _sum_int("trip_count").alias("hourly_trips")
    )
    out = by_hour.withColumns(
        {
            "daily_trips": daily_trips,
            "hour_vs_day_pct": r(percent("hourly_trips", daily_trips), 2),
        }
    )
    return _top(out, n, F.desc("hourly_trips"), "time_of_day_category", "pickup_hour")


def peak_demand_hours(hourly: DataFrame, factor: float = 1.5) -> DataFrame:
    """Pickup hours whose trips exceed ``factor`` times the mean hourly mart row."""
    bar = F.lit(factor) * hourly.agg(F.avg("trip_count")).scalar()
    by_hour = hourly.groupBy("pickup_hour", "time_of_day_category").agg(_sum_int("trip_count").alias("trips"))
    return (
        by_hour.where(F.col("trips") > bar)
        .select(
            F.lit("Peak Demand Hours").alias("insight_type"),
            "pickup_hour",
            "time_of_day_category",
            "trips",
            F.lit("Increase driver availability").alias("recommendation"),
        )
        .orderBy(F.desc("trips"), "pickup_hour", "time_of_day_category")
    )


def low_efficiency_periods(hourly: DataFrame, factor: float = 0.8) -> DataFrame:
    """Times of day whose mean speed is below ``factor`` times the overall mean."""
    bar = F.lit(factor) * hourly.agg(F.avg("avg_speed")).scalar()
    by_period = hourly.groupBy("time_of_day_category").agg(F.avg("avg_speed").alias("avg_speed_mph"))
    return (
        by_period.where(F.col("avg_speed_mph") < bar)
        .select(
            F.lit("Low Efficiency Periods").alias("insight_type"),
            "time_of_day_category",
            "avg_speed_mph",
            F.lit("Optimize routing algorithms").alias("recommendation"),
        )
        .orderBy("avg_speed_mph", "time_of_day_category")
    )


def tip_recommendations(payment: DataFrame, promote_above: float = 15, improve_below: float = 10) -> DataFrame:
    """Mean tip share per payment method with a recommendation."""
    by_method = payment.groupBy("payment_method").agg(F.avg("avg_tip_percentage").alias("avg_tip_pct"))
    advice = (
        F.when(F.col("avg_tip_pct") > promote_above, "Promote this payment method")
        .when(F.col("avg_tip_pct") < improve_below, "Improve tip collection")
        .otherwise("Monitor performance")
    )
    return by_method.select(
        F.lit("Payment Optimization").alias("insight_type"),
        "payment_method",
        "avg_tip_pct",
        advice.alias("recommendation"),
    ).orderBy(F.desc_nulls_last("avg_tip_pct"), "payment_method")


# ----------------------------------------------------- trend and summary reports


def daily_volume_bands(daily: DataFrame, high: int = 300000, medium: int = 200000) -> DataFrame:
    """Each day's trips, revenue, charge and card use with a volume band, newest first."""
    band = (
        F.when(F.col("total_trips") > high, "High Volume")
        .when(F.col("total_trips") > medium, "Medium Volume")
        .otherwise("Low Volume")
    )
    return daily.select(
        F.lit("Daily Performance Overview").alias("metric_category"),
        "pickup_date",
        "total_trips",
        r("total_revenue", 2).alias("daily_revenue"),
        r("revenue_per_trip", 2).alias("avg_fare"),
        r("credit_card_percentage", 1).alias("credit_card_usage_pct"),
        band.alias("volume_category"),
    ).orderBy(F.desc("pickup_date"), "total_trips")


def weekly_trends(daily: DataFrame) -> DataFrame:
    # trunc(..., "week") gives the Monday on or before the date.
    """Days rolled up into Monday-based weeks, newest week first."""
    weeks = daily.withColumn("week_start", F.trunc("pickup_date", "week"))
    return (
        weeks.groupBy("week_start")
        .agg(
            F.count(F.lit(1)).alias("days_in_week"),
            _sum_int("total_trips").alias("weekly_trips"),
            r(F.sum("total_revenue"), 2).alias("weekly_revenue"),
            r(F.avg("revenue_per_trip"), 2).alias("avg_weekly_fare"),
            r(F.avg("credit_card_percentage"), 1).alias("avg_credit_usage"),
        )
        .select(F.lit("Weekly Trends").alias("metric_category"), "*")
        .orderBy(F.desc("week_start"))
    )


def location_totals(location: DataFrame) -> DataFrame:
    """One row over the rate-code mart: rows, trips, mean charge, estimated revenue, distance."""
    return location.agg(
        F.count(F.lit(1)).alias("total_records"),
        _sum_int("trip_count").alias("total_trips"),
        r(F.avg("avg_fare"), 2).alias("average_fare"),
        r(F.sum(F.col("trip_count") * F.col("avg_fare")), 2).alias("estimated_total_revenue"),
        r(F.avg("avg_distance"), 2).alias("avg_distance_miles"),
    ).select(F.lit("Location Performance").alias("metric_category"), "*")


def rush_hour_profile(hourly: DataFrame, wrap_night: bool = False) -> DataFrame:
    """Per pickup hour: trips, charge, estimated revenue and distance, with its rush period."""
    hour = F.col("pickup_hour")
    category = labels.range_label(hour, labels.RUSH_BANDS, labels.RUSH_OTHER)
    if wrap_night:
        night = (hour >= 22) | (hour <= 5)
        category = F.when(night, labels.NIGHT_HOURS_LABEL).otherwise(category)
    return (
        hourly.groupBy("pickup_hour")
        .agg(
            _sum_int("trip_count").alias("total_trips"),
            r(F.avg("avg_fare"), 2).alias("avg_hourly_fare"),
            r(F.sum(F.col("trip_count") * F.col("avg_fare")), 2).alias("estimated_revenue"),
            r(F.avg("avg_distance"), 2).alias("avg_hourly_distance"),
        )
        .select(
            F.lit("Hourly Performance").alias("metric_category"),
            "pickup_hour",
            "total_trips",
            "avg_hourly_fare",
            "estimated_revenue",
            "avg_hourly_distance",
            category.alias("time_category"),
        )
        .orderBy(F.desc("total_trips"), "pickup_hour")
    )


def day_period_distribution(hourly: DataFrame) -> DataFrame:
    """Trips, mean charge and hours covered per day period (hour 22 counts as evening)."""
    period = labels.range_label("pickup_hour", labels.DAY_PERIOD_BANDS, labels.DAY_PERIOD_OTHER)
    return (
        hourly.groupBy(period.alias("time_period"))
        .agg(
            _sum_int("trip_count").alias("period_trips"),
            r(F.avg("avg_fare"), 2).alias("period_avg_fare"),
            F.count_distinct("pickup_hour").alias("hours_in_period"),
        )
        .select(F.lit("Time Distribution").alias("metric_category"), "*")
        .orderBy(F.desc("period_trips"), "time_period")
    )


def payment_totals(payment: DataFrame) -> DataFrame:
    """One row over the payment mart: rows, trips, revenue, mean charge, tip and tip share."""
    return payment.agg(
        F.count(F.lit(1)).alias("payment_type_records"),
        _sum_int("trip_count").alias("total_trips"),
        r(F.sum("total_revenue"), 2).alias("total_revenue"),
        r(F.avg("avg_fare"), 2).alias("avg_fare_by_payment"),
        r(F.avg("avg_tip"), 2).alias("avg_tip_amount"),
        r(F.avg("avg_tip_percentage"), 1).alias("avg_tip_percentage"),
    ).select(F.lit("Payment Analysis").alias("metric_category"), "*")


def distance_totals(staging: DataFrame) -> DataFrame:
    """One row over the distance grain, with the mean distance the mart itself lacks."""
    groups = (
        staging.withColumn("distance_category", labels.distance_category("trip_distance"))
        .groupBy("distance_category", "time_of_day_category")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.avg("trip_distance").alias("avg_distance"),
            F.avg("total_amount").alias("avg_fare"),
            F.avg("fare_per_mile").alias("avg_fare_per_mile"),
        )
    )
    return groups.agg(
        F.count(F.lit(1)).alias("distance_category_records"),
        _sum_int("trip_count").alias("total_trips"),
        r(F.avg("avg_distance"), 2).alias("overall_avg_distance"),
        r(F.avg("avg_fare"), 2).alias("overall_avg_fare"),
        r(F.avg("avg_fare_per_mile"), 2).alias("avg_fare_per_mile"),
    ).select(F.lit("Distance Analysis").alias("metric_category"), "*")


def executive_summary(daily: DataFrame, hourly: DataFrame, dataset_name: str) -> DataFrame:
    """One row: days, trips, revenue, mean charge, card use and the busiest pickup hour."""
    by_hour = hourly.groupBy("pickup_hour").agg(F.sum("trip_count").alias("trips"))
    # Busiest hour; a tie goes to the smaller hour.
    peak_hour = by_hour.agg(
        F.max_by("pickup_hour", F.struct("trips", (-F.col("pickup_hour")).alias("earlier")))
    ).scalar()
    return daily.agg(
        F.when(F.count(F.lit(1)) > 0, F.count_distinct("pickup_date")).alias("days_analyzed"),
        F.coalesce(_sum_int("total_trips"), F.lit(0).cast("bigint")).alias("total_trips"),
        r(F.sum("total_revenue"), 2).alias("total_revenue"),
        r(F.avg("revenue_per_trip"), 2).alias("avg_fare_per_trip"),
        r(F.avg("credit_card_percentage"), 1).alias("avg_credit_usage"),
    ).select(
        F.lit("Executive Summary").alias("report_type"),
        F.lit(dataset_name).alias("dataset_name"),
        "*",
        peak_hour.cast("int").alias("peak_hour"),
    )


def daily_volatility(daily: DataFrame) -> DataFrame:
    """One row: mean, peak, lowest and spread of daily trips; mean and peak daily revenue."""
    return daily.agg(
        r(F.avg("total_trips"), 0).alias("avg_daily_trips"),
        r(F.max("total_trips"), 0).alias("peak_daily_trips"),
        r(F.min("total_trips"), 0).alias("lowest_daily_trips"),
        r(F.stddev_samp("total_trips"), 0).alias("daily_trip_volatility"),
        r(F.avg("total_revenue"), 2).alias("avg_daily_revenue"),
        r(F.max("total_revenue"), 2).alias("peak_daily_revenue"),
    ).select(F.lit("Performance Benchmarks").alias("report_type"), "*")


# --------------------------------------------------------------------- digests


def recent_days(daily: DataFrame, n: int = 10, with_day_type: bool = True) -> DataFrame:
    """The ``n`` newest days; ``with_day_type=False`` gives the short form without day_type."""
    newest = _top(daily, n, F.desc("pickup_date"), "day_type")
    cols = [
        "pickup_date",
        *(["day_type"] if with_day_type else []),
        "total_trips",
        r("total_revenue", 2).alias("total_revenue"),
        r("revenue_per_trip", 2).alias("revenue_per_trip"),
        r("credit_card_percentage", 1).alias("credit_card_pct"),
    ]
    return newest.select(*cols, F.col("day_type").alias("_day_type")).orderBy(
        F.desc("pickup_date"), "_day_type"
    ).drop("_day_type")


def busiest_hours(hourly: DataFrame, n: int = 10, by_category: bool = True) -> DataFrame:
    """The ``n`` busiest pickup hours; ``by_category=False`` gives the short form by hour only,
    without time of day and speed."""
    if not by_category:
        by_hour = hourly.groupBy("pickup_hour").agg(
            _sum_int("trip_count").alias("total_trips"),
            r(F.avg("avg_fare"), 2).alias("avg_fare"),
        )
        return _top(by_hour, n, F.desc("total_trips"), "pickup_hour")
    by_hour = hourly.groupBy("pickup_hour", "time_of_day_category").agg(
        _sum_int("trip_count").alias("total_trips"),
        r(F.avg("avg_fare"), 2).alias("avg_fare"),
        r(F.avg("avg_speed"), 1).alias("avg_speed_mph"),
    )
    return _top(by_hour, n, F.desc("total_trips"), "pickup_hour", "time_of_day_category")


def payment_digest(payment: DataFrame) -> DataFrame:
    """Rounded trips, revenue, tip share and market share per payment method."""
    all_trips = _total(payment, "trip_count")
    return (
        payment.groupBy("payment_method")
        .agg(
            _sum_int("trip_count").alias("total_trips"),
            r(F.sum("total_revenue"), 2).alias("total_revenue"),
            r(F.avg("avg_tip_percentage"), 1).alias("avg_tip_pct"),
        )
        .withColumn("market_share_pct", r(percent("total_trips", all_trips), 1))
        .orderBy(F.desc("total_trips"), "payment_method")
    )


def distance_digest(distance: DataFrame) -> DataFrame:
    """Rounded trips, mean charge, speed and fare efficiency per distance band."""
    return (
        distance.groupBy("distance_category")
        .agg(
            _sum_int("trip_count").alias("total_trips"),
            r(F.avg("avg_fare"), 2).alias("avg_fare"),
            r(F.avg("avg_speed"), 1).alias("avg_speed_mph"),
            r(F.avg("fare_efficiency"), 2).alias("fare_efficiency"),
        )
        .orderBy(F.desc("total_trips"), "distance_category")
    )


def rate_code_digest(location: DataFrame) -> DataFrame:
    """Rounded trips, mean charge and mean distance per rate code."""
    return (
        location.groupBy("rate_code_desc")
        .agg(
            _sum_int("trip_count").alias("total_trips"),
            r(F.avg("avg_fare"), 2).alias("avg_fare"),
            r(F.avg("avg_distance"), 1).alias("avg_distance_miles"),
        )
        .orderBy(F.desc("total_trips"), "rate_code_desc")
    )


def day_type_digest(daily: DataFrame) -> DataFrame:
    """Rounded days, mean daily trips and revenue, and peak revenue per day type."""
    return (
        daily.groupBy("day_type")
        .agg(
            F.count_distinct("pickup_date").alias("days_analyzed"),
            r(F.avg("total_trips"), 0).alias("avg_daily_trips"),
            r(F.avg("total_revenue"), 2).alias("avg_daily_revenue"),
            r(F.max("total_revenue"), 2).alias("peak_daily_revenue"),
        )
        .orderBy(F.desc_nulls_last("avg_daily_revenue"), "day_type")
    )
