"""The two batch jobs: raw month -> staging, and staging -> five marts.

Raw to staging reads the month once and writes it once, with the cleaning
filters pushed into the Parquet scan; its run-log figures (the cleaning audit
and the staged summary) come from the committed output.  Staging to marts
makes one GROUPING SETS pass for four marts and two narrow ones for the
payment mart.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.operators.clean import DEFAULT_RULES, CleaningRules, clean_trips
from farebox.operators.enrich import enrich_trips
from farebox.operators.marts import marts_from_groups, payment_analysis, shared_pass_groups
from farebox.schemas import MARTS
from farebox.session import scratch_root
from farebox.sources.curated import read_marts, write_curated
from farebox.sources.raw import conform_raw
from farebox.sources.staging import read_staging, write_staging


@dataclass(frozen=True)
class StagingReport:
    """Run-log figures of one raw-to-staging run."""

    source_month: str
    initial_count: int
    final_count: int
    removed_count: int
    removal_rate: float | None
    avg_fare: float | None
    avg_distance: float | None
    avg_duration: float | None
    total_trips: int


def _staged_figures(spark: SparkSession, folder: str, schema: StructType) -> dict:
    """Mean charge, distance and duration and the row count of one staged month's files.

    The month is read with the schema it was written with, so no footer needs
    to be read to plan the scan.
    """
    stored = spark.read.schema(schema).parquet(folder)
    return stored.agg(
        F.avg("total_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("trip_duration_minutes").alias("avg_duration"),
        F.count(F.lit(1)).alias("total_trips"),
    ).first().asDict()


def stage_trips(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Cleaned and enriched trips, ready for the staging area."""
    return enrich_trips(clean_trips(conform_raw(raw), rules))


def raw_to_staging(
    raw: DataFrame,
    staging_root: str,
    source_month: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> StagingReport:
    """Clean and enrich one month of raw trips and replace its staging folder.

    The run-log figures are read from what was committed (the raw row count
    from the Parquet footers, the staged figures from the month's new files),
    so a stage that Spark re-runs after losing an executor cannot count rows
    twice.
    """
    staged = stage_trips(raw, rules)
    spark = raw.sparkSession
    s = _staged_figures(spark, write_staging(staged, staging_root, source_month), staged.schema)
    initial, final = raw.count(), int(s["total_trips"])
    removed = initial - final
    rate = None
    if initial:
        exact = Decimal(100 * removed) / Decimal(initial)
        rate = float(exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
    return StagingReport(
        source_month, initial, final, removed, rate, s["avg_fare"], s["avg_distance"], s["avg_duration"], final
    )


def staging_to_marts(
    spark: SparkSession,
    staging_root: str,
    curated_root: str,
) -> tuple[DataFrame, dict]:
    """Rebuild the five marts in full from all staged months.

    Returns (one row per mart: table_name, row_count written; mart schemas).
    The marts cannot be updated in place (their medians do not merge), so each
    run replaces every mart.  The daily, hourly, distance and rate-code marts
    come from one pass over staging (their groups are checkpointed to the
    shared folder, a few hundred rows); the payment mart reads five columns
    for its means and four for its medians.  Row counts come from the stored marts.
    """
    scratch_root(spark)
    staging = read_staging(spark, staging_root)
    groups = shared_pass_groups(staging).checkpoint(eager=True)
    shared = marts_from_groups(groups)
    marts = [(spec, shared.get(spec.name)) for spec in MARTS]
    marts = [(spec, df if df is not None else payment_analysis(staging)) for spec, df in marts]
    # Each mart is its own small write; running them together overlaps them.
    with ThreadPoolExecutor(max_workers=len(marts)) as pool:
        list(pool.map(lambda pair: write_curated(pair[1], curated_root, pair[0]), marts))
    schemas = {spec.name: mart.schema for spec, mart in marts}
    stored = read_marts(spark, curated_root, schemas)
    report = None
    for spec, mart in zip(MARTS, stored):
        count = mart.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(spec.name).alias("table_name"), "row_count")
        report = count if report is None else report.unionByName(count)
    return report, schemas
