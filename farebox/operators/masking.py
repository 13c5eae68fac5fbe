"""Trips for development use, in which no passenger's trip can be picked out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import stored

TIME = ("pickup_date", "time_of_day_category")
ZONES = ("PULocationID", "DOLocationID")
PUBLISHED = (*TIME, *ZONES, "trip_distance", "payment_method", "fare_amount", "tip_amount", "total_amount")


def masked_trips(staged: DataFrame, k: int = 5) -> DataFrame:
    """Staged trips without exact times, whose zones stay only where at least ``k`` trips share them.

    Trips are grouped by date, time of day and both zones.  Smaller groups lose
    the dropoff zone and are grouped anew, then the pickup zone as well; what is
    still fewer than ``k`` is left out.  Repeated rows are one trip, missing
    zones are a zone of their own.  Groups are decided from their counts; the
    trips are only then joined to them.
    """
    trips = stored(distinct_trips(staged).select(*PUBLISHED), "masked")
    groups = trips.groupBy(*TIME, *ZONES).agg(F.count(F.lit(1)).alias("n"))
    no_zone = F.lit(None).cast("int")
    kept = groups.where(F.col("n") >= k).withColumns({"pickup": F.col(ZONES[0]), "dropoff": F.col(ZONES[1])})
    small = groups.where(F.col("n") < k)
    by_pickup = small.groupBy(*TIME, ZONES[0]).agg(F.sum("n").alias("together"))
    marked = small.alias("s").join(by_pickup.alias("p"), _same("s", "p", (*TIME, ZONES[0]))).select("s.*", "together")
    rest = marked.where(F.col("together") < k).groupBy(*TIME).agg(F.sum("n").alias("left_over"))
    marked = marked.alias("s").join(rest.alias("r"), _same("s", "r", TIME), "left").select("s.*", "left_over")
    shown = F.col("together") >= k
    masked = marked.where(shown | (F.col("left_over") >= k)).select(
        *TIME, *ZONES, "n", F.when(shown, F.col(ZONES[0])).alias("pickup"), no_zone.alias("dropoff")
    )
    decided = kept.unionByName(masked)
    joined = trips.alias("t").join(decided.alias("d"), _same("t", "d", (*TIME, *ZONES)))
    zones = {ZONES[0]: "d.pickup", ZONES[1]: "d.dropoff"}
    return joined.select(*[F.col(zones.get(name, f"t.{name}")).alias(name) for name in PUBLISHED])


def distinct_trips(staged: DataFrame) -> DataFrame:
    """Each trip once.

    Hardly any trip repeats, so looking for repeats in every input split would
    hold the whole split in memory and drop next to nothing.  Equal rows are
    brought together first, in partitions whose size Spark bounds.  Fractions
    are left out of the partitioning: Spark normalizes them before it compares
    rows, and would then shuffle once more.
    """
    exact = [name for name, kind in staged.dtypes if kind not in ("double", "float")]
    return staged.repartition(*exact).dropDuplicates()


def _same(a: str, b: str, names: tuple[str, ...]):
    return [F.col(f"{a}.{name}").eqNullSafe(F.col(f"{b}.{name}")) for name in names]
