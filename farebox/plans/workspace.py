"""Per-session build of the trip layers for one folder of source tables.

Many reports read the same staging area, marts and typed tables.  A
workspace builds each layer once per Spark application and source folder,
under the shared scratch folder (``spark.checkpoint.dir``), and every later
request reads the stored files.  Stored layers also cut lineage: a report's
plan starts at the mart files, not at the raw trips.
"""

from __future__ import annotations

import os
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from farebox.operators.marts import Marts
from farebox.plans.jobs import StagingReport, raw_to_staging, staging_to_marts
from farebox.schemas import MARTS
from farebox.session import new_run_folder
from farebox.sources.curated import read_curated, read_marts
from farebox.sources.raw import DEFAULT_DATASET as RAW_DATASET
from farebox.sources.raw import land_raw_month, read_raw
from farebox.sources.staging import read_staging
from farebox.sources.warehouse import create_database, read_typed_as_double, register_typed, write_typed

# Source months of the two delivered raw files.
FIRST_MONTH = "2024-02"
NEXT_MONTH = "2024-03"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


class TripWorkspace:
    """Staging, marts and typed tables built from ``trips_raw`` in ``data_dir``,
    and a two-month lake built from ``trips_raw`` and ``trips_raw_next``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.root = new_run_folder(spark, "trips")
        self._runs = 0
        self.staging_root = self._new_root("staging")
        self.curated_root = self._new_root("curated")
        self.database = f"farebox_{uuid.uuid4().hex[:12]}"
        self._lock = threading.RLock()
        self._staging_report: StagingReport | None = None
        self._mart_counts: DataFrame | None = None
        self._mart_schemas: dict | None = None
        self._typed_tables: dict | None = None
        self._two_months: dict | None = None

    def _new_root(self, layer: str) -> str:
        """A folder for one build of a layer; what earlier builds returned stays readable."""
        self._runs += 1
        return f"{self.root}/{layer}/run={self._runs:04d}"

    def stage_again(self) -> DataFrame:
        """Runs raw to staging anew.  Marts and typed tables follow when next asked for."""
        with self._lock:
            self.staging_root = self._new_root("staging")
            self._staging_report = self._mart_counts = self._typed_tables = None
            self.curated_root = self._new_root("curated")
            return self.staging()

    def rebuild_marts(self) -> DataFrame:
        """Runs staging to marts anew."""
        with self._lock:
            self.curated_root = self._new_root("curated")
            self._mart_counts = self._typed_tables = None
            return self.mart_counts()

    def reload_typed_tables(self) -> dict[str, str]:
        """Loads the typed tables anew from the marts."""
        with self._lock:
            self._typed_tables = None
            return self.typed_tables()

    def raw(self) -> DataFrame:
        return read_raw(self.spark, table_path(self.data_dir, "trips_raw"))

    def staging_report(self) -> StagingReport:
        with self._lock:
            if self._staging_report is None:
                self._staging_report = raw_to_staging(self.raw(), self.staging_root, FIRST_MONTH)
            return self._staging_report

    def staging(self) -> DataFrame:
        self.staging_report()
        return read_staging(self.spark, self.staging_root)

    def mart_counts(self) -> DataFrame:
        with self._lock:
            if self._mart_counts is None:
                self.staging_report()
                self._mart_counts, self._mart_schemas = staging_to_marts(
                    self.spark, self.staging_root, self.curated_root
                )
            return self._mart_counts

    def marts(self) -> Marts:
        self.mart_counts()
        return read_marts(self.spark, self.curated_root, self._mart_schemas)

    def marts_with_files(self) -> dict[str, DataFrame]:
        self.mart_counts()
        return {
            spec.name: read_curated(
                self.spark, self.curated_root, spec, self._mart_schemas[spec.name], with_source_file=True
            )
            for spec in MARTS
        }

    def typed_tables(self) -> dict[str, str]:
        with self._lock:
            if self._typed_tables is None:
                create_database(self.spark, self.database, f"{self.root}/warehouse")
                folder, self.rejects_path = self._new_root("typed"), self._new_root("typed_rejects")
                write_typed(self.marts_with_files(), folder, self.rejects_path)
                self._typed_tables = register_typed(self.spark, self.database, folder)
            return self._typed_tables

    def typed_marts(self) -> Marts:
        """Typed tables with decimals read back as doubles."""
        tables = self.typed_tables()
        return Marts(*(read_typed_as_double(self.spark, tables[spec.name]) for spec in MARTS))

    def two_months(self) -> dict[str, str]:
        """Both delivered months landed, staged and aggregated: folder by layer.

        February's file and the drifted March file are landed under
        dataset/year/month folders, staged (each read with its own schema) into
        one staging area, and the marts rebuilt from both.
        """
        with self._lock:
            if self._two_months is None:
                root = f"{self.root}/two_months"
                layers = {"raw": f"{root}/raw", "staging": f"{root}/staging", "curated": f"{root}/curated"}
                for name, year, month, source_month in (
                    ("trips_raw", 2024, 2, FIRST_MONTH),
                    ("trips_raw_next", 2024, 3, NEXT_MONTH),
                ):
                    trips = self.spark.read.parquet(table_path(self.data_dir, name))
                    land_raw_month(trips, layers["raw"], year, month, RAW_DATASET).collect()
                    raw_to_staging(trips, layers["staging"], source_month)
                staging_to_marts(self.spark, layers["staging"], layers["curated"])
                self._two_months = layers
            return self._two_months


_WORKSPACES: dict[tuple, TripWorkspace] = {}
_WORKSPACES_LOCK = threading.Lock()


def _fingerprint(spark: SparkSession, data_dir: str) -> tuple:
    """Size and modification time of the trip files, so replaced files get a new workspace."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    marks = []
    for name in ("trips_raw", "trips_raw_next"):
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            summary = fs.getContentSummary(path)
            changed = fs.getFileStatus(path).getModificationTime()
            marks.append((name, summary.getLength(), summary.getFileCount(), changed))
    return tuple(marks)


def workspace(spark: SparkSession, data_dir: str) -> TripWorkspace:
    """The workspace of this Spark application for ``data_dir``, created on first use.

    A new workspace is built when the trip files change (size, file count or
    modification time), so replaced source files are never served stale.
    """
    folder = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    key = (spark.sparkContext.applicationId, folder, _fingerprint(spark, data_dir))
    with _WORKSPACES_LOCK:
        ws = _WORKSPACES.get(key)
        if ws is None:
            ws = TripWorkspace(spark, data_dir)
            _WORKSPACES[key] = ws
        return ws
