"""The stored job-run state table, kept current by upserting snapshot batches.

Runs are dealt out to buckets by their id.  A batch rewrites only the buckets
that it touches, into new folders, and one published version
(:mod:`farebox.sources.published`) then names the current folder of each bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.monitor import RUN_COLUMNS, merge_run_state
from farebox.sources.published import PublishedMeanwhile, new_run, publish, published

RUN_STATE_SCHEMA = (
    "run_id bigint, job_name string, status string, started_on timestamp_ntz, "
    "completed_on timestamp_ntz, execution_time bigint, error_message string, attempt int, "
    "observed_on timestamp_ntz"
)
BUCKETS = 64  # of a table, for good: another number would put known runs into other buckets


def _read(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], RUN_STATE_SCHEMA)
    return spark.read.schema(RUN_STATE_SCHEMA).parquet(*[f"{root.rstrip('/')}/{folder}" for folder in folders])


def read_run_state(spark: SparkSession, root: str) -> DataFrame:
    """The newest snapshot of every run."""
    return _read(spark, root, list(published(spark, root).folders.values())).select(*RUN_COLUMNS)


def upsert_run_snapshots(batch: DataFrame, root: str) -> int:
    """Merge a batch of run snapshots into the state table at ``root``.

    Batches may come in any order and repeat: for every run the snapshot with
    the greatest observed_on wins, so an older snapshot arriving late never
    replaces a newer one.  If another batch was published meanwhile, this one
    is merged again.  Returns the published version.
    """
    spark = batch.sparkSession
    bucket = F.pmod(F.xxhash64("run_id"), F.lit(BUCKETS)).cast("int")
    touched = [str(row[0]) for row in batch.select(bucket).distinct().collect()]
    while touched:
        now, run = published(spark, root), new_run()
        known = _read(spark, root, [now.folders[name] for name in touched if name in now.folders])
        merged = merge_run_state(known, batch).withColumn("bucket", bucket)
        merged.repartition("bucket").write.partitionBy("bucket").parquet(f"{root.rstrip('/')}/{run}")
        try:
            return publish(spark, root, now.folders | {name: f"{run}/bucket={name}" for name in touched}, now).number
        except PublishedMeanwhile:
            continue
    return published(spark, root).number
