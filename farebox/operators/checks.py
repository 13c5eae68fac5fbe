"""Validation and reconciliation checks over the marts.

Each check is a one-row (or few-row) aggregate.  Figures from other marts are
brought in as scalar subqueries, so a check never joins tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.numeric import round_half_away
from farebox.operators.marts import Marts

r = round_half_away


def _rows(df: DataFrame) -> Column:
    return df.agg(F.count(F.lit(1))).scalar()


def _sum(df: DataFrame, name: str) -> Column:
    return df.agg(F.sum(name)).scalar()


def _as_of_date(as_of: dt.datetime | dt.date | str) -> Column:
    return F.to_date(F.lit(str(as_of)).cast("timestamp_ntz"))


def mart_row_counts(marts: Marts) -> DataFrame:
    """Rows in each of the five marts."""
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in zip(Marts._fields, marts)
    ]
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out


def mart_overview(marts: Marts) -> DataFrame:
    """One row: rows of each mart, plus trips and revenue according to the daily mart."""
    return marts.daily_summary.agg(
        F.count(F.lit(1)).alias("daily_records"),
        F.sum("total_trips").cast("bigint").alias("total_trips_processed"),
        F.sum("total_revenue").cast("double").alias("total_revenue_analyzed"),
    ).select(
        F.lit("Data Quality Summary").alias("report_type"),
        "daily_records",
        _rows(marts.hourly_patterns).alias("hourly_records"),
        _rows(marts.payment_analysis).alias("payment_records"),
        _rows(marts.distance_analysis).alias("distance_records"),
        _rows(marts.location_analysis).alias("location_records"),
        "total_trips_processed",
        "total_revenue_analyzed",
    )


def trip_reconciliation(marts: Marts) -> DataFrame:
    """One row with each mart's trip total; all five should be equal."""
    return marts.daily_summary.agg(F.sum("total_trips").cast("bigint").alias("daily_summary_trips")).select(
        F.lit("Data Consistency Check").alias("validation_type"),
        "daily_summary_trips",
        _sum(marts.hourly_patterns, "trip_count").cast("bigint").alias("hourly_patterns_trips"),
        _sum(marts.payment_analysis, "trip_count").cast("bigint").alias("payment_analysis_trips"),
        _sum(marts.distance_analysis, "trip_count").cast("bigint").alias("distance_analysis_trips"),
        _sum(marts.location_analysis, "trip_count").cast("bigint").alias("location_analysis_trips"),
    )


def trips_disagree(reconciliation: DataFrame) -> Column:
    """True when the five trip totals of ``trip_reconciliation`` are not all equal."""
    names = [c for c in reconciliation.columns if c.endswith("_trips")]
    first = F.col(names[0])
    agree = F.lit(True)
    for name in names[1:]:
        agree = agree & first.eqNullSafe(F.col(name))
    return ~agree


def date_coverage(daily: DataFrame) -> DataFrame:
    """Dates covered by the daily mart, with the trips and revenue processed."""
    return daily.agg(
        F.count_distinct("pickup_date").alias("unique_dates"),
        F.min("pickup_date").alias("earliest_date"),
        F.max("pickup_date").alias("latest_date"),
        F.sum("total_trips").cast("bigint").alias("total_processed_trips"),
        r(F.sum("total_revenue"), 2).alias("total_processed_revenue"),
    ).select(F.lit("Data Quality Summary").alias("validation_type"), "*")


def revenue_reconciliation(daily: DataFrame, payment: DataFrame, tolerance: float = 1000) -> DataFrame:
    """Each side is summed on its own before the two totals are compared."""
    payment_total = _sum(payment, "total_revenue")
    gap = F.abs(F.col("d") - F.col("p"))
    return (
        daily.agg(F.sum("total_revenue").alias("d"))
        .withColumn("p", payment_total)
        .select(
            F.lit("Revenue Validation").alias("validation_type"),
            r("d", 2).alias("daily_summary_revenue"),
            r("p", 2).alias("payment_analysis_revenue"),
            r(gap, 2).alias("revenue_difference"),
            F.when(gap < tolerance, "PASS").otherwise("FAIL").alias("validation_status"),
        )
    )


def mart_totals(payment: DataFrame, distance: DataFrame, location: DataFrame) -> DataFrame:
    """Rows and trips of the payment, distance and rate-code marts, and payment revenue."""
    def totals(name: str, df: DataFrame, revenue: bool) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("total_records"),
            F.sum("trip_count").cast("bigint").alias("total_trips"),
            (r(F.sum("total_revenue"), 2) if revenue else F.lit(None).cast("double")).alias("total_revenue"),
        ).select(F.lit(name).alias("table_name"), "*")

    return (
        totals("payment_analysis", payment, True)
        .unionByName(totals("distance_analysis", distance, False))
        .unionByName(totals("location_analysis", location, False))
    )


def _total_rows(marts: Marts) -> Column:
    total = None
    for df in marts:
        rows = _rows(df)
        total = rows if total is None else total + rows
    return total


def load_summary_text(marts: Marts) -> DataFrame:
    """One-line text summary: tables, records loaded and the data period."""
    total = _total_rows(marts)
    return marts.daily_summary.agg(
        F.min("pickup_date").alias("first"), F.max("pickup_date").alias("last")
    ).select(
        F.lit("Analytics Pipeline Summary").alias("metric_type"),
        F.concat(
            F.lit("Total Tables: 5, Total Records: "),
            total.cast("string"),
            F.lit(", Data Period: "),
            F.date_format("first", "MMM dd"),
            F.lit(" - "),
            F.date_format("last", "MMM dd, yyyy"),
        ).alias("summary"),
    )


def load_check_text(marts: Marts) -> DataFrame:
    """Short load check: check_type, result = 'Total records loaded: <n>' over the five marts."""
    total = _total_rows(marts)
    base = marts.daily_summary.sparkSession.range(1)
    return base.select(
        F.lit("Data Quality Check").alias("check_type"),
        F.concat(F.lit("Total records loaded: "), total.cast("string")).alias("result"),
    )


def data_freshness(daily: DataFrame, as_of, warning_days: int = 3, critical_days: int = 7) -> DataFrame:
    """Days from the newest trip date to ``as_of``, with a severity level."""
    days_old = F.datediff(_as_of_date(as_of), F.col("latest_date"))
    return daily.agg(F.max("pickup_date").alias("latest_date")).select(
        "latest_date",
        days_old.cast("int").alias("days_old"),
        F.when(days_old.isNull() | (days_old > critical_days), "critical")
        .when(days_old > warning_days, "warning")
        .otherwise("ok")
        .alias("severity"),
    )


def missing_days(daily: DataFrame) -> DataFrame:
    """Dates strictly between the first and last daily date that have no row.

    The calendar is generated from one (min, max) row; its length is the span
    in days, and the anti join against the mart's distinct dates is between
    two date lists.
    """
    dates = daily.select(F.col("pickup_date").alias("missing_date")).distinct()
    span = daily.agg(F.min("pickup_date").alias("lo"), F.max("pickup_date").alias("hi"))
    calendar = span.where(F.datediff("hi", "lo") >= 2).select(
        F.explode(F.sequence(F.date_add("lo", 1), F.date_sub("hi", 1))).alias("missing_date")
    )
    return calendar.join(dates, "missing_date", "left_anti").orderBy("missing_date")


def health_score(marts: Marts, as_of) -> DataFrame:
    """1..10 from freshness and the trip, revenue and calendar checks."""
    recon = trip_reconciliation(marts)
    trips_issue = recon.select(trips_disagree(recon)).scalar()
    revenue_issue = (
        revenue_reconciliation(marts.daily_summary, marts.payment_analysis)
        .select(F.col("validation_status") == "FAIL")
        .scalar()
    )
    gaps = missing_days(marts.daily_summary)
    gap_issue = gaps.agg(F.count(F.lit(1)) > 0).scalar()
    fresh = data_freshness(marts.daily_summary, as_of)
    issue = F.coalesce(trips_issue, F.lit(False)) | F.coalesce(revenue_issue, F.lit(False)) | gap_issue
    days_old = F.col("days_old")
    score = (
        F.when(F.col("has_issue"), 3)
        .when(days_old < 2, 10)
        .when(days_old < 5, 7)
        .otherwise(3)
    )
    return fresh.select("days_old", issue.alias("has_issue")).withColumn("health_score", score.cast("int"))
