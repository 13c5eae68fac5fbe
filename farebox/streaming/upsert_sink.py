"""An upsert sink for streaming aggregates.

Each micro-batch of an ``update``-mode aggregation carries the new values of
the keys it changed.  The sink appends them under ``batch_id=<n>``; replaying
a batch after a restart rewrites exactly that folder, so the sink is
idempotent.  Reading keeps, for every key, the row of the greatest batch.

From time to time the current values of all keys are written to one folder and
published (:mod:`farebox.sources.published`) with the last batch they include.
Readers then open that folder and the few batches since, however long the
stream has run.  Earlier batches stay for readers that have them open.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources.folders import subfolders
from farebox.sources.published import new_run, publish, published

COMPACT_EVERY = 100  # micro-batches
BATCH = "batch_id="


def batch_writer(
    sink_root: str, schema: str, keys: Sequence[str], compact_every: int = COMPACT_EVERY
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores each batch's rows under its id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % compact_every == 0:
            compact(batch.sparkSession, sink_root, schema, keys, batch_id - 1)
        batch.write.mode("overwrite").parquet(f"{sink_root.rstrip('/')}/{BATCH}{batch_id}")

    return write


def compact(spark: SparkSession, sink_root: str, schema: str, keys: Sequence[str], last: int) -> None:
    """Publishes the values as of batch ``last``, which must be complete, in one folder."""
    now, folder = published(spark, sink_root), f"compacted/{new_run()}"
    if last <= _compacted(now.folders)[0]:
        return
    _newest(spark, sink_root, schema, keys, last).write.parquet(f"{sink_root.rstrip('/')}/{folder}")
    publish(spark, sink_root, {str(last): folder}, now)


def _compacted(folders: dict[str, str]) -> tuple[int, list[str]]:
    """The last batch that is in the compacted folder, and the folder."""
    return max(map(int, folders), default=-1), list(folders.values())


def _newest(spark: SparkSession, sink_root: str, schema: str, keys: Sequence[str], last: int | None = None) -> DataFrame:
    """Every key's row from the newest batch up to ``last``, with the batch's id."""
    root = sink_root.rstrip("/")
    since, compacted = _compacted(published(spark, root).folders)
    ids = {folder: int(folder.rpartition(BATCH)[2]) for folder in subfolders(spark, root, 1) if BATCH in folder}
    fresh = [folder for folder, number in ids.items() if number > since and (last is None or number <= last)]
    full = f"{schema}, batch_id bigint"
    stored = spark.createDataFrame([], full)
    if fresh:
        stored = spark.read.schema(full).option("basePath", root).parquet(*fresh)
    if compacted:
        stored = stored.unionByName(spark.read.schema(full).parquet(*[f"{root}/{folder}" for folder in compacted]))
    values = [c for c in stored.columns if c not in keys and c != "batch_id"]
    newest = stored.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"), F.max("batch_id").alias("batch_id"))
    return newest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values], "batch_id")


def read_upserts(spark: SparkSession, sink_root: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """Current value of every key: its row from the newest batch."""
    return _newest(spark, sink_root, schema, keys).drop("batch_id")
