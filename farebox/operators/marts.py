"""The five summary marts and the one-row staging summary.

Each mart is a ``groupBy().agg()`` over staged trips with a handful of
low-cardinality keys.  Spark aggregates partially on every task before the
shuffle, so a key that holds a third of all trips costs one small partial row
per task, not a hot reducer.

Each mart can be built on its own (one column-pruned scan each), or four of
them together in one scan with ``GROUPING SETS`` (:func:`shared_pass_groups`);
the payment mart keeps its own narrow scan because only it needs the
approximate-median digests.  Both ways use the same measures and finishing
steps, so they give the same rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import labels
from farebox.functions.numeric import percent, ratio, round_half_away
from farebox.schemas import DAILY, DISTANCE, HOURLY, LOCATION, PAYMENT


class Marts(NamedTuple):
    daily_summary: DataFrame
    hourly_patterns: DataFrame
    payment_analysis: DataFrame
    distance_analysis: DataFrame
    location_analysis: DataFrame


def _rows():
    return F.count(F.lit(1))


def _measures() -> dict[str, Column]:
    """Every trip measure a mart aggregates, by name."""
    return {
        "trips": _rows(),
        "revenue": F.sum("total_amount"),
        "avg_fare": F.avg("total_amount"),
        "avg_distance": F.avg("trip_distance"),
        "avg_duration": F.avg("trip_duration_minutes"),
        "avg_speed": F.avg("average_speed_mph"),
        "max_fare": F.max("total_amount"),
        "min_fare": F.min("total_amount"),
        "credit_card_trips": F.count_if(F.col("payment_method") == "Credit Card"),
        "cash_trips": F.count_if(F.col("payment_method") == "Cash"),
        "total_passengers": F.sum("passenger_count"),
        "anomaly_trips": F.count_if(F.col("data_quality_flag") != "Normal"),
        "fare_stddev": F.stddev_samp("total_amount"),
        "avg_fare_per_mile": F.avg("fare_per_mile"),
        "avg_tip": F.avg("tip_amount"),
    }


# Mart column <- measure, for each mart aggregated from trips.
DAILY_MEASURES = (
    ("total_trips", "trips"), ("total_revenue", "revenue"), ("avg_fare", "avg_fare"),
    ("avg_distance", "avg_distance"), ("avg_duration", "avg_duration"), ("avg_speed", "avg_speed"),
    ("max_fare", "max_fare"), ("min_fare", "min_fare"), ("credit_card_trips", "credit_card_trips"),
    ("cash_trips", "cash_trips"), ("total_passengers", "total_passengers"), ("anomaly_trips", "anomaly_trips"),
)
HOURLY_MEASURES = (
    ("trip_count", "trips"), ("avg_fare", "avg_fare"), ("avg_distance", "avg_distance"),
    ("avg_duration", "avg_duration"), ("avg_speed", "avg_speed"), ("total_revenue", "revenue"),
    ("fare_stddev", "fare_stddev"),
)
PAYMENT_MEASURES = (
    ("trip_count", "trips"), ("total_revenue", "revenue"), ("avg_fare", "avg_fare"),
    ("avg_distance", "avg_distance"), ("avg_tip", "avg_tip"),
)
DISTANCE_MEASURES = (
    ("trip_count", "trips"), ("avg_fare", "avg_fare"), ("avg_duration", "avg_duration"),
    ("avg_speed", "avg_speed"), ("total_revenue", "revenue"), ("avg_fare_per_mile", "avg_fare_per_mile"),
)
LOCATION_MEASURES = (
    ("trip_count", "trips"), ("avg_fare", "avg_fare"), ("avg_distance", "avg_distance"),
    ("avg_duration", "avg_duration"), ("total_revenue", "revenue"),
)


def _aggregate(trips: DataFrame, grain: tuple[str, ...], measures) -> DataFrame:
    all_measures = _measures()
    return trips.groupBy(*grain).agg(*[all_measures[m].alias(col) for col, m in measures])


def _banded(staging: DataFrame) -> DataFrame:
    return staging.withColumn("distance_category", labels.distance_category("trip_distance"))


def _finish_daily(agg: DataFrame) -> DataFrame:
    return agg.withColumns(
        {
            "revenue_per_trip": round_half_away(ratio("total_revenue", "total_trips"), 2),
            "credit_card_percentage": round_half_away(percent("credit_card_trips", "total_trips"), 1),
            "avg_passengers_per_trip": round_half_away(ratio("total_passengers", "total_trips"), 1),
            "anomaly_percentage": round_half_away(percent("anomaly_trips", "total_trips"), 2),
        }
    ).select(*DAILY.columns)


def _finish_hourly(agg: DataFrame) -> DataFrame:
    return agg.withColumns(
        {
            "revenue_per_hour": round_half_away("total_revenue", 2),
            "fare_coefficient_of_variation": round_half_away(ratio("fare_stddev", "avg_fare"), 3),
        }
    ).select(*HOURLY.columns)


def _finish_distance(agg: DataFrame) -> DataFrame:
    return agg.withColumn(
        "fare_efficiency", round_half_away(ratio("total_revenue", "trip_count"), 2)
    ).select(*DISTANCE.columns)


def _finish_location(agg: DataFrame) -> DataFrame:
    # The stored "rank" is the trip count itself; reports rank on it later.
    return agg.withColumn("market_share_rank", F.col("trip_count")).select(*LOCATION.columns)


def daily_summary(staging: DataFrame) -> DataFrame:
    return _finish_daily(_aggregate(staging, DAILY.grain, DAILY_MEASURES))


def hourly_patterns(staging: DataFrame) -> DataFrame:
    return _finish_hourly(_aggregate(staging, HOURLY.grain, HOURLY_MEASURES))


def amount_counts(staging: DataFrame) -> DataFrame:
    """Trips per payment method, day type, kind of amount (fare or tip) and amount.

    A group that holds a third of all trips reaches the shuffle as one row per
    amount and task.  Amounts are in cents and bounded by the cleaning rules.
    """
    grain = list(PAYMENT.grain)
    amounts = F.array(
        F.struct(F.lit("fare").alias("kind"), F.col("total_amount").alias("amount")),
        F.struct(F.lit("tip").alias("kind"), F.col("tip_amount").alias("amount")),
    )
    return (
        staging.select(*grain, F.inline(amounts))
        .where(F.col("amount").isNotNull())
        .groupBy(*grain, "kind", "amount")
        .agg(_rows().alias("trips"))
    )


def payment_medians(counts: DataFrame) -> DataFrame:
    """Lower medians of charge and tip per payment method and day type, from counts per amount."""
    grain = list(PAYMENT.grain)
    group = Window.partitionBy(*grain, "kind")
    ranked = counts.withColumns({
        "last_rank": F.sum("trips").over(group.orderBy("amount")),
        "all_trips": F.sum("trips").over(group),
    })
    upper_half = ranked.where(F.col("last_rank") * 2 >= F.col("all_trips"))
    return upper_half.groupBy(*grain).agg(
        F.min(F.when(F.col("kind") == "fare", F.col("amount"))).alias("median_fare"),
        F.min(F.when(F.col("kind") == "tip", F.col("amount"))).alias("median_tip"),
    )


def payment_analysis(staging: DataFrame) -> DataFrame:
    return _finish_payment(_aggregate(staging, PAYMENT.grain, PAYMENT_MEASURES), amount_counts(staging))


def _finish_payment(agg: DataFrame, counts: DataFrame) -> DataFrame:
    medians = payment_medians(counts).withColumnsRenamed({key: f"median_{key}" for key in PAYMENT.grain})
    same = [F.col(key).eqNullSafe(F.col(f"median_{key}")) for key in PAYMENT.grain]
    tip_share = percent("avg_tip", F.col("avg_fare") - F.col("avg_tip"))
    return (
        agg.join(medians, same, "left")
        .withColumn("avg_tip_percentage", round_half_away(tip_share, 1))
        .select(*PAYMENT.columns)
    )


def distance_analysis(staging: DataFrame) -> DataFrame:
    return _finish_distance(_aggregate(_banded(staging), DISTANCE.grain, DISTANCE_MEASURES))


def location_analysis(staging: DataFrame) -> DataFrame:
    return _finish_location(_aggregate(staging, LOCATION.grain, LOCATION_MEASURES))


# Marts computed together in one pass over the trips, with their measures.
SHARED_PASS = (
    (DAILY, DAILY_MEASURES, _finish_daily),
    (HOURLY, HOURLY_MEASURES, _finish_hourly),
    (DISTANCE, DISTANCE_MEASURES, _finish_distance),
    (LOCATION, LOCATION_MEASURES, _finish_location),
)


def shared_pass_groups(staging: DataFrame) -> DataFrame:
    """Daily, hourly, distance and rate-code groups in one aggregation.

    ``GROUPING SETS`` reads the trips once and shuffles once; each trip is
    counted in one group per mart, partial aggregation combines them on every
    task, and ``set_id`` tells the marts' rows apart.  The result has one row
    per mart row, so it is small at any input size.
    """
    keys = []
    for spec, _, _ in SHARED_PASS:
        keys += [k for k in spec.grain if k not in keys]
    names = sorted({m for _, measures, _ in SHARED_PASS for _, m in measures})
    all_measures = _measures()
    return _banded(staging).groupingSets([list(spec.grain) for spec, _, _ in SHARED_PASS], *keys).agg(
        F.grouping_id().alias("set_id"), *[all_measures[m].alias(m) for m in names]
    )


def _set_id(keys: list[str], grain: tuple[str, ...]) -> int:
    # grouping_id() sets bit (n - 1 - i) when the i-th key is not grouped.
    return sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in grain)


def marts_from_groups(groups: DataFrame) -> dict[str, DataFrame]:
    """Split the shared-pass groups into the four marts they hold."""
    keys = [c for c in groups.columns if c in {k for spec, _, _ in SHARED_PASS for k in spec.grain}]
    out = {}
    for spec, measures, finish in SHARED_PASS:
        rows = groups.where(F.col("set_id") == _set_id(keys, spec.grain))
        out[spec.name] = finish(rows.select(*spec.grain, *[F.col(m).alias(col) for col, m in measures]))
    return out


# Averaged columns, by the name that their sum and count have in a month's share.
AVERAGED = {
    "fare": "total_amount", "distance": "trip_distance", "duration": "trip_duration_minutes",
    "speed": "average_speed_mph", "fare_per_mile": "fare_per_mile", "tip": "tip_amount",
}
ADDED = ("trips", "credit_card_trips", "cash_trips", "total_passengers", "anomaly_trips")
SHARED = (*SHARED_PASS, (PAYMENT, PAYMENT_MEASURES, None))


def month_share(staged: DataFrame) -> DataFrame:
    """What some trips contribute to the groups of all five marts, in a form that adds up.

    Sums, counts, extremes and squared distances from the mean instead of
    means and deviations.  One pass over the trips; as many rows as the marts have.
    """
    keys = list(dict.fromkeys(key for spec, _, _ in SHARED for key in spec.grain))
    measures = {name: measure for name, measure in _measures().items() if name in (*ADDED, "max_fare", "min_fare")}
    for name, column in AVERAGED.items():
        measures |= {f"{name}_sum": F.sum(column), f"{name}_count": F.count(column)}
    measures["fare_squares"] = F.var_pop("total_amount") * F.count("total_amount")
    mart = F.lit(None)
    for spec, _, _ in SHARED:
        mart = F.when(F.grouping_id() == _set_id(keys, spec.grain), spec.name).otherwise(mart)
    return _banded(staged).groupingSets([list(spec.grain) for spec, _, _ in SHARED], *keys).agg(
        mart.alias("mart"), *[measure.alias(name) for name, measure in measures.items()]
    )


def _squares_of_all(parts: Column) -> Column:
    """Squared distances from the common mean, from those of parts (count, sum, squares) from their own."""

    def join(known: Column, part: Column) -> Column:
        count = known["n"] + part["n"]
        off = part["total"] / part["n"] - known["total"] / F.greatest(known["n"], F.lit(1))
        between = off * off * known["n"] * part["n"] / count
        return F.struct(
            count.alias("n"), (known["total"] + part["total"]).alias("total"),
            (known["squares"] + part["squares"] + between).alias("squares"),
        )

    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("total"), F.lit(0.0).alias("squares"))
    return F.aggregate(F.filter(parts, lambda part: part["n"] > 0), start, join)["squares"]


def marts_from_shares(shares: DataFrame, counts: DataFrame) -> Marts:
    """The five marts from the shares and amount counts of any number of months."""
    keys = list(dict.fromkeys(key for spec, _, _ in SHARED for key in spec.grain))
    sums = [name for name in shares.columns if name in ADDED or name.endswith(("_sum", "_count"))]
    part = F.struct(F.col("fare_count").alias("n"), F.col("fare_sum").alias("total"), F.col("fare_squares").alias("squares"))
    whole = shares.groupBy("mart", *keys).agg(
        *[F.sum(name).alias(name) for name in sums],
        F.max("max_fare").alias("max_fare"), F.min("min_fare").alias("min_fare"),
        _squares_of_all(F.collect_list(part)).alias("squares"),  # one part for each month
    )
    whole = whole.withColumns({f"avg_{name}": ratio(f"{name}_sum", f"{name}_count") for name in AVERAGED}).withColumns({
        "revenue": F.col("fare_sum"),
        "fare_stddev": F.when(F.col("fare_count") > 1, F.sqrt(F.col("squares") / (F.col("fare_count") - 1))),
    })
    counts = counts.groupBy(*PAYMENT.grain, "kind", "amount").agg(F.sum("trips").alias("trips"))
    out = {}
    for spec, measures, finish in SHARED:
        rows = whole.where(F.col("mart") == spec.name)
        rows = rows.select(*spec.grain, *[F.col(measure).alias(column) for column, measure in measures])
        out[spec.name] = finish(rows) if finish else _finish_payment(rows, counts)
    return Marts(**out)


def build_marts(staging: DataFrame) -> Marts:
    """The five marts, each as its own aggregation over the trips."""
    return Marts(
        daily_summary(staging),
        hourly_patterns(staging),
        payment_analysis(staging),
        distance_analysis(staging),
        location_analysis(staging),
    )


def staging_summary(staging: DataFrame) -> DataFrame:
    """One row: avg_fare, avg_distance, avg_duration, total_trips."""
    return staging.agg(
        F.avg("total_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("trip_duration_minutes").alias("avg_duration"),
        _rows().alias("total_trips"),
    )
