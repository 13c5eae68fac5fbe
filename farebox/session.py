"""Session-level settings: where shared intermediate tables live.

Jobs that cut lineage or keep intermediate tables write them under the
shared folder that the cluster names in ``spark.checkpoint.dir``.  Only when
that setting is missing and Spark runs in local mode (tests, a laptop) does
the library pick a fresh folder of its own, one for each Spark application.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

_local_roots: dict[str, str] = {}


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables of this session."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; name a folder that every executor can reach"
            )
        if context.applicationId not in _local_roots:
            _local_roots[context.applicationId] = tempfile.mkdtemp(prefix="farebox-")
        root = _local_roots[context.applicationId]
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, kind: str) -> str:
    """A folder no other run uses, under the shared scratch root."""
    return f"{scratch_root(spark)}/farebox/{kind}/{uuid.uuid4().hex}"


def folder_uri(folder: str) -> str:
    """The folder as a URI, for writers that do not go through Spark."""
    return folder if ":" in folder.split("/")[0] else f"file://{folder}"


def stored(rows: DataFrame, kind: str) -> DataFrame:
    """The rows, written to a fresh shared folder and read back.

    Cuts lineage: later jobs start at the written files, which outlive any
    executor, instead of computing the rows again.
    """
    folder = new_run_folder(rows.sparkSession, kind)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
