"""Cleaning: which raw trips are kept, and why the others are rejected.

All rules are column expressions, so a month of trips is cleaned in one
narrow pass with no shuffle; the same expressions name the first rule a
rejected trip breaks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import epoch_seconds
from farebox.functions.numeric import percent, round_half_away

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


@dataclass(frozen=True)
class CleaningRules:
    """Limits a trip must meet to be kept; every range includes both ends."""

    required: tuple[str, ...] = (PICKUP, DROPOFF, "passenger_count", "trip_distance", "total_amount")
    passengers: tuple[float, float] = (1, 8)
    distance_miles: tuple[float, float] = (0.1, 100)
    total_amount: tuple[float, float] = (0, 1000)
    duration_minutes: tuple[float, float] = (1, 480)


DEFAULT_RULES = CleaningRules()

# Rejection reasons, in the order they are checked.
REJECT_RULES = (
    "null_required",
    "passengers_out_of_range",
    "distance_out_of_range",
    "total_out_of_range",
    "dropoff_not_after_pickup",
    "duration_out_of_range",
)


def trip_duration_minutes() -> Column:
    """(dropoff − pickup) in minutes, each end first cut to whole seconds."""
    return (epoch_seconds(DROPOFF) - epoch_seconds(PICKUP)) / F.lit(60.0)


def _rule_tests(rules: CleaningRules) -> list[tuple[str, Column]]:
    """(reason, passes) pairs; each test is true when the row passes it.

    A null in a tested column makes the test null, which counts as failing.
    """
    lo_p, hi_p = rules.passengers
    lo_d, hi_d = rules.distance_miles
    lo_t, hi_t = rules.total_amount
    lo_m, hi_m = rules.duration_minutes
    dist = F.col("trip_distance")
    return [
        ("null_required", _all_not_null(rules.required)),
        ("passengers_out_of_range", F.col("passenger_count").between(lo_p, hi_p)),
        ("distance_out_of_range", ~F.isnan(dist) & dist.between(lo_d, hi_d)),
        ("total_out_of_range", F.col("total_amount").between(lo_t, hi_t)),
        ("dropoff_not_after_pickup", F.col(PICKUP) < F.col(DROPOFF)),
        ("duration_out_of_range", trip_duration_minutes().between(lo_m, hi_m)),
    ]


def _all_not_null(cols: tuple[str, ...]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def passes_rules(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """True for a trip that meets every rule, false otherwise (never null)."""
    cond = F.lit(True)
    for _, ok in _rule_tests(rules):
        cond = cond & F.coalesce(ok, F.lit(False))
    return cond


def reject_reason(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """The first rule a trip breaks, or null for a kept trip."""
    expr = None
    for reason, ok in _rule_tests(rules):
        broken = ~F.coalesce(ok, F.lit(False))
        expr = F.when(broken, reason) if expr is None else expr.when(broken, reason)
    return expr


def drop_null_critical(df: DataFrame, cols: tuple[str, ...] = DEFAULT_RULES.required) -> DataFrame:
    return df.dropna(subset=list(cols))


def filter_valid_ranges(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    lo_p, hi_p = rules.passengers
    lo_d, hi_d = rules.distance_miles
    lo_t, hi_t = rules.total_amount
    dist = F.col("trip_distance")
    return df.where(
        F.col("passenger_count").between(lo_p, hi_p)
        & ~F.isnan(dist)
        & dist.between(lo_d, hi_d)
        & F.col("total_amount").between(lo_t, hi_t)
        & (F.col(PICKUP) < F.col(DROPOFF))
    )


def with_trip_duration(df: DataFrame) -> DataFrame:
    return df.withColumn("trip_duration_minutes", trip_duration_minutes())


def filter_duration(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    lo, hi = rules.duration_minutes
    return df.where(F.col("trip_duration_minutes").between(lo, hi))


def clean_trips(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Kept trips with ``trip_duration_minutes`` added; repeated trips stay."""
    in_range = filter_valid_ranges(drop_null_critical(raw, rules.required), rules)
    return filter_duration(with_trip_duration(in_range), rules)


def cleaning_audit(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """One row: initial_count, final_count, removed_count, removal_rate (percent, 2 places)."""
    counts = raw.agg(
        F.count(F.lit(1)).alias("initial_count"),
        F.count_if(passes_rules(rules)).alias("final_count"),
    )
    return counts.select(
        "initial_count",
        "final_count",
        (F.col("initial_count") - F.col("final_count")).alias("removed_count"),
        round_half_away(percent(F.col("initial_count") - F.col("final_count"), "initial_count"), 2).alias(
            "removal_rate"
        ),
    )


def with_reject_reason(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Raw trips with a ``rule`` column naming the first rule broken (null if kept)."""
    return raw.withColumn("rule", reject_reason(rules))


def rejects_by_rule(rejected: DataFrame, all_rows: DataFrame) -> DataFrame:
    """Rows per rule among ``rejected``, with their share of ``all_rows`` (percent, 2 places)."""
    total = all_rows.agg(F.count(F.lit(1))).scalar()
    per_rule = rejected.groupBy("rule").agg(F.count(F.lit(1)).alias("rejected_rows"))
    return per_rule.select(
        "rule",
        "rejected_rows",
        round_half_away(percent("rejected_rows", total), 2).alias("share_pct"),
    )


def rejects_by_day(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rejected trips per pickup date and first broken rule (null date for a missing pickup).

    Shows whether a feed degrades on particular days; one grouped count with
    partial aggregation, so a bad day with many rejects is no hot spot.
    """
    ruled = with_reject_reason(raw, rules).where(F.col("rule").isNotNull())
    return ruled.groupBy(F.to_date(PICKUP).alias("pickup_date"), "rule").agg(
        F.count(F.lit(1)).alias("rejected_rows")
    )
