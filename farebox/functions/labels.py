"""Band and code tables that turn numbers into the labels used by the marts.

Every table is plain data; one builder turns it into a ``CASE WHEN`` chain in
which the first matching entry wins, so the whole lookup stays a JVM-side
expression inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.functions.columns import as_col

# Time of day by pickup hour: (first hour, last hour, label); other hours are Night.
TIME_OF_DAY_BANDS = ((6, 11, "Morning"), (12, 17, "Afternoon"), (18, 21, "Evening"))
TIME_OF_DAY_OTHER = "Night"

# Day periods of the time-distribution report, where hour 22 is still evening.
DAY_PERIOD_BANDS = ((6, 11, "Morning"), (12, 17, "Afternoon"), (18, 22, "Evening"))
DAY_PERIOD_OTHER = "Night"

# Rush periods of the hourly performance report.
RUSH_BANDS = ((7, 9, "Morning Rush"), (17, 19, "Evening Rush"))
RUSH_OTHER = "Regular Hours"
NIGHT_HOURS_LABEL = "Night Hours"

# Day of week numbers (1 = Sunday .. 7 = Saturday) that make a weekend.
WEEKEND_DAYS = (1, 7)

# Payment type codes of the trip record.
PAYMENT_METHODS = (
    (1, "Credit Card"),
    (2, "Cash"),
    (3, "No Charge"),
    (4, "Dispute"),
    (5, "Unknown"),
    (6, "Voided Trip"),
)
PAYMENT_OTHER = "Other"

# Rate code ids of the trip record.
RATE_CODES = (
    (1, "Standard Rate"),
    (2, "JFK"),
    (3, "Newark"),
    (4, "Nassau or Westchester"),
    (5, "Negotiated Fare"),
    (6, "Group Ride"),
)
RATE_CODE_OTHER = "Unknown"

# Distance bands of the distance mart: (upper bound in miles, inclusive; label).
DISTANCE_BANDS = ((1.0, "Short (≤1 mile)"), (5.0, "Medium (1-5 miles)"), (10.0, "Long (5-10 miles)"))
DISTANCE_OTHER = "Very Long (>10 miles)"

# Distance bands of the dashboard's distance profile.
PROFILE_DISTANCE_BANDS = ((2.0, "Short (0-2 miles)"), (5.0, "Medium (2-5 miles)"), (10.0, "Long (5-10 miles)"))
PROFILE_DISTANCE_OTHER = "Very Long (10+ miles)"


def range_label(value: Column | str, bands: Sequence[tuple[int, int, str]], other: str) -> Column:
    """Label of the first (lo, hi, label) band with lo <= value <= hi, else ``other``."""
    v = as_col(value)
    expr = None
    for lo, hi, label in bands:
        cond = v.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(other) if expr is None else expr.otherwise(other)


def upper_bound_label(value: Column | str, bands: Sequence[tuple[float, str]], other: str) -> Column:
    """Label of the first (bound, label) band with value <= bound, else ``other``."""
    v = as_col(value)
    expr = None
    for bound, label in bands:
        cond = v <= bound
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(other) if expr is None else expr.otherwise(other)


def code_label(value: Column | str, codes: Sequence[tuple[int, str]], other: str) -> Column:
    """Label of a numeric code; unknown codes and null give ``other``."""
    v = as_col(value)
    expr = None
    for code, label in codes:
        cond = v == code
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(other) if expr is None else expr.otherwise(other)


def band_order(value: Column | str, labels: Sequence[str]) -> Column:
    """Sort key that puts ``labels`` in the given order and anything else last."""
    v = as_col(value)
    expr = None
    for pos, label in enumerate(labels):
        cond = v == label
        expr = F.when(cond, pos) if expr is None else expr.when(cond, pos)
    return F.lit(len(labels)) if expr is None else expr.otherwise(len(labels))


def time_of_day(hour: Column | str) -> Column:
    return range_label(hour, TIME_OF_DAY_BANDS, TIME_OF_DAY_OTHER)


def day_type(day_of_week: Column | str) -> Column:
    return F.when(as_col(day_of_week).isin(*WEEKEND_DAYS), "Weekend").otherwise("Weekday")


def distance_category(miles: Column | str) -> Column:
    return upper_bound_label(miles, DISTANCE_BANDS, DISTANCE_OTHER)
