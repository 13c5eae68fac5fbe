"""The monthly run over a lasting lake: from a delivered file to marts, typed tables and exports.

A lake is one root folder.  Each run lands, stages and summarises its own month,
adds that month's share to those of all others for the marts, and derives typed
tables and exported reports from them, all in new folders.  Only then does one
published version (:mod:`farebox.sources.published`) replace the last, for all
layers together.  A run that fails leaves the lake as it was; a month delivered
again replaces that month alone; a faulty run can be taken back.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators import checks
from farebox.operators.clean import with_reject_reason
from farebox.operators.marts import Marts, amount_counts, build_marts, marts_from_shares, month_share
from farebox.plans.jobs import stage_trips
from farebox.plans.lake import exported_reports
from farebox.plans.workspace import table_path
from farebox.schemas import MART_BY_NAME, MARTS, SOURCE_MONTH, STAGING_SCHEMA
from farebox.session import new_run_folder
from farebox.sources.catalog import ExternalTable, register_external_tables
from farebox.sources.curated import read_curated, read_marts, write_curated
from farebox.sources.export import export_csv
from farebox.sources.published import Version, new_run, publish, published
from farebox.sources.raw import DEFAULT_DATASET, conform_raw, land_raw_month, month_folder
from farebox.sources.staging import read_months, write_month
from farebox.sources.warehouse import create_database, register_typed, write_typed


class MartsDisagree(RuntimeError):
    """The marts do not account for the same trips or revenue."""


class Lake:
    """A lake's folders as one version names them."""

    def __init__(self, spark: SparkSession, root: str, version: Version | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        self.version = version or published(spark, root)

    def months(self, layer: str, folders: dict[str, str] | None = None) -> list[str]:
        """The folders of a monthly layer, by month."""
        folders = self.version.folders if folders is None else folders
        return [f"{self.root}/{folder}" for name, folder in sorted(folders.items()) if name.startswith(f"{layer}/")]

    def folder(self, layer: str) -> str:
        return f"{self.root}/{self.version.folders[layer]}"

    def raw(self) -> DataFrame:
        """All landed trips under the declared columns and types."""
        months = [conform_raw(self.spark.read.parquet(folder)) for folder in self.months("raw")]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), months)

    def staging(self) -> DataFrame:
        return read_months(self.spark, f"{self.root}/staging", self.months("staging"))

    def mart_schemas(self) -> dict[str, T.StructType]:
        marts = build_marts(self.spark.createDataFrame([], STAGING_SCHEMA))
        return {spec.name: mart.schema for spec, mart in zip(MARTS, marts)}

    def marts(self) -> Marts:
        return read_marts(self.spark, self.folder("marts"), self.mart_schemas())

    def typed(self) -> Marts:
        return Marts(*(self.spark.read.parquet(f"{self.folder('typed')}/{spec.name}") for spec in MARTS))


def _together(jobs: list[Callable]) -> None:
    """Runs small independent writes at once, which keeps executors busy between them."""
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        for job in [pool.submit(job) for job in jobs]:
            job.result()


def merge_month(lake: Lake, staged: DataFrame, source_month: str) -> dict[str, str]:
    """Stages one month and brings all five marts up to date; returns the new folders, not yet published.

    Of other months only their shares of the marts are read, a few rows each,
    never their trips.
    """
    spark, root, run = lake.spark, lake.root, new_run()
    month = f"{SOURCE_MONTH}={source_month}"
    new = {f"staging/{source_month}": f"staging/{write_month(staged, f'{root}/staging', source_month)}"}
    staged = read_months(spark, f"{root}/staging", [f"{root}/{folder}" for folder in new.values()])
    new |= {f"{layer}/{source_month}": f"{layer}/{run}/{month}" for layer in ("shares", "amounts")}
    _together([
        lambda: month_share(staged).write.parquet(f"{root}/shares/{run}/{month}"),
        lambda: amount_counts(staged).write.parquet(f"{root}/amounts/{run}/{month}"),
    ])
    folders = lake.version.folders | new
    shares, amounts = (spark.read.parquet(*lake.months(layer, folders)) for layer in ("shares", "amounts"))
    marts = marts_from_shares(shares, amounts)
    _together([partial(write_curated, mart, f"{root}/marts/{run}", spec) for spec, mart in zip(MARTS, marts)])
    return new | {"marts": f"marts/{run}"}


def add_month(spark: SparkSession, trips: DataFrame, root: str, source_month: str) -> Lake:
    """Merges one delivered month into the staged trips and marts of a lake."""
    lake = Lake(spark, root)
    new = merge_month(lake, stage_trips(trips), source_month)
    return Lake(spark, root, publish(spark, root, lake.version.folders | new, lake.version))


def _reconcile(marts: Marts) -> None:
    trips = checks.trip_reconciliation(marts)
    revenue = checks.revenue_reconciliation(marts.daily_summary, marts.payment_analysis)
    if not trips.where(checks.trips_disagree(trips)).isEmpty():
        raise MartsDisagree(f"trips differ: {trips.first().asDict()}")
    if marts.daily_summary.count() and revenue.first()["validation_status"] != "PASS":
        raise MartsDisagree(f"revenue differs: {revenue.first().asDict()}")


def refresh_month(
    spark: SparkSession, trips: DataFrame, root: str, year: int, month: int,
    database: str | None = None, dataset: str = DEFAULT_DATASET,
) -> Lake:
    """Takes one delivered month through all layers of a lake and publishes them together.

    ``database`` makes the tables queryable by name (:func:`register_lake`).
    """
    lake, run, source_month = Lake(spark, root), new_run(), f"{year:04d}-{month:02d}"
    root = lake.root
    land_raw_month(trips, f"{root}/raw/{run}", year, month, dataset).collect()
    landed = month_folder(f"{root}/raw/{run}", dataset, year, month)
    raw = conform_raw(spark.read.parquet(landed))
    new = {f"raw/{source_month}": landed.removeprefix(f"{root}/")}
    new[f"quarantine/{source_month}"] = f"quarantine/{run}/{SOURCE_MONTH}={source_month}"
    rejected = with_reject_reason(raw).where(F.col("rule").isNotNull())
    rejected.write.parquet(f"{root}/{new[f'quarantine/{source_month}']}")
    new |= merge_month(lake, stage_trips(raw), source_month)
    new |= {layer: f"{layer}/{run}" for layer in ("typed", "typed_rejects", "exports")}
    done = Lake(spark, root, Version(lake.version.number, lake.version.folders | new))
    marts, schemas = done.marts(), done.mart_schemas()
    _reconcile(marts)
    with_files = {
        spec.name: read_curated(spark, done.folder("marts"), spec, schemas[spec.name], with_source_file=True)
        for spec in MARTS
    }
    write_typed(with_files, done.folder("typed"), done.folder("typed_rejects"))
    reports = exported_reports(marts).items()
    _together([partial(export_csv, report, f"{done.folder('exports')}/{name}") for name, report in reports])
    done = Lake(spark, root, publish(spark, root, done.version.folders, lake.version))
    if database:
        register_lake(done, database)
    return done


def take_back(spark: SparkSession, root: str, number: int, database: str | None = None) -> Lake:
    """Puts the version before ``number`` in force again, for all layers at once.

    No data is copied or deleted: the withdrawn version can still be read.
    Taking it back again changes nothing.  Fails if later runs built on it.
    """
    now, withdrawn, before = (published(spark, root, n) for n in (None, number, number - 1))
    if now.folders == withdrawn.folders:
        now = publish(spark, root, before.folders, now)
    elif now.folders != before.folders:
        raise ValueError(f"{root}: version {number} is not the last run, take back the later ones first")
    lake = Lake(spark, root, now)
    if database and now.folders:
        register_lake(lake, database)
    return lake


def register_lake(lake: Lake, database: str) -> DataFrame:
    """Makes a lake's tables queryable by name; one row per table and column.

    ``database`` gets raw_trips, staging_trips and the five marts, and
    ``<database>_typed`` the typed tables.  Names follow the version in force
    when this is called, so call it again if a run stopped after publishing.
    """
    monthly = {
        "raw_trips": ("raw", ("dataset", "year", "month"), (("month", T.StringType()),)),
        "staging_trips": ("staging", (SOURCE_MONTH, "pickup_date", "time_of_day_category"), ()),
    }
    tables = [
        ExternalTable(name, f"{lake.root}/{layer}", parts, types, folders=tuple(lake.months(layer)))
        for name, (layer, parts, types) in monthly.items()
    ] + [ExternalTable(spec.name, f"{lake.folder('marts')}/{spec.name}", spec.partitions) for spec in MARTS]
    create_database(lake.spark, f"{database}_typed", f"{lake.root}/warehouse")
    register_typed(lake.spark, f"{database}_typed", lake.folder("typed"))
    return register_external_tables(lake.spark, database, tables)


def lake_figures(lake: Lake) -> DataFrame:
    """Rows, trips and revenue of every stored table: layer, table_name, row_count, trip_count, total_revenue."""

    def figures(layer: str, name: str, rows: DataFrame, trips, revenue: str) -> DataFrame:
        return rows.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.coalesce(F.sum(trips), F.lit(0)).cast("bigint").alias("trip_count"),
            F.sum(revenue).cast("double").alias("total_revenue"),
        ).select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "*")

    found = [
        figures("raw", "raw_trips", lake.raw(), F.lit(1), "total_amount"),
        figures("staging", "staging_trips", lake.staging(), F.lit(1), "total_amount"),
    ]
    for layer, marts in (("mart", lake.marts()), ("typed", lake.typed())):
        for name, mart in zip(MART_BY_NAME, marts):
            trips = "total_trips" if "total_trips" in mart.columns else "trip_count"
            found.append(figures(layer, name, mart, trips, "total_revenue"))
    return reduce(DataFrame.unionByName, found)


# ------------------------------------------------------- runs over delivered files


def _delivered(spark: SparkSession, data_dir: str, next_month: bool = False) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "trips_raw_next" if next_month else "trips_raw"))


def _lake_database(root: str) -> str:
    return f"farebox_monthly_{root.rsplit('/', 1)[-1][:12]}"


def monthly_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """February, then March, then March delivered again; what every stored table then holds."""
    root = root or new_run_folder(spark, "lake")
    refresh_month(spark, _delivered(spark, data_dir), root, 2024, 2)
    refresh_month(spark, _delivered(spark, data_dir, True), root, 2024, 3)
    return lake_figures(refresh_month(spark, _delivered(spark, data_dir, True), root, 2024, 3, _lake_database(root)))


def merge_month_into_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment mart after March was merged into February's marts."""
    root = new_run_folder(spark, "merged")
    add_month(spark, _delivered(spark, data_dir), root, "2024-02")
    return add_month(spark, _delivered(spark, data_dir, True), root, "2024-03").marts().payment_analysis


def roll_back_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """February, then March, then March taken back; every table's figures now and as withdrawn."""
    root = root or new_run_folder(spark, "lake")
    refresh_month(spark, _delivered(spark, data_dir), root, 2024, 2)
    faulty = refresh_month(spark, _delivered(spark, data_dir, True), root, 2024, 3)
    restored = take_back(spark, root, faulty.version.number, _lake_database(root))
    names = {"row_count": "withdrawn_row_count", "trip_count": "withdrawn_trip_count", "total_revenue": "withdrawn_revenue"}
    withdrawn = lake_figures(faulty).withColumnsRenamed(names)
    return lake_figures(restored).join(withdrawn, ["layer", "table_name"])
