"""Streaming versions of the daily mart and the metric period summaries.

Both read files as they land in a folder, aggregate with Spark's stateful
streaming aggregation, and upsert each micro-batch's changed keys into a
sink (:mod:`farebox.streaming.upsert_sink`).  Progress and state live in the
checkpoint folder, so a stopped query resumes where it left off without
losing or double-counting input.

* Daily mart: trips may arrive days late and still count in their own date,
  so no watermark drops them; the state holds one row per date and day type.
* Metric periods: points arrive up to 12 hours late; a 12-hour watermark on
  the point time keeps the state to recent periods only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox.functions.columns import epoch_micros, epoch_ntz
from farebox.operators.marts import daily_summary
from farebox.plans.jobs import stage_trips
from farebox.schemas import DAILY
from farebox.streaming.upsert_sink import batch_writer, read_upserts

DAILY_SINK_SCHEMA = (
    "pickup_date date, day_type string, total_trips bigint, total_revenue double, avg_fare double, "
    "avg_distance double, avg_duration double, avg_speed double, max_fare double, min_fare double, "
    "credit_card_trips bigint, cash_trips bigint, total_passengers double, anomaly_trips bigint, "
    "revenue_per_trip double, credit_card_percentage double, avg_passengers_per_trip double, "
    "anomaly_percentage double"
)
METRIC_SINK_SCHEMA = (
    "metric string, dimension string, period_start timestamp_ntz, sample_count bigint, "
    "sum_value double, avg_value double, max_value double"
)
METRIC_KEYS = ("metric", "dimension", "period_start")
LATENESS = "12 hours"


def _start(stream: DataFrame, sink_root: str, schema: str, keys: tuple[str, ...], checkpoint: str,
           available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer(sink_root, schema, keys))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_daily_summary_stream(
    spark: SparkSession,
    source_dir: str,
    source_schema,
    sink_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the daily mart current from raw trip files landing in ``source_dir``."""
    reader = spark.readStream.schema(source_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    trips = stage_trips(reader.parquet(source_dir))
    mart = daily_summary(trips)
    return _start(mart, sink_root, DAILY_SINK_SCHEMA, DAILY.grain, checkpoint, available_now, processing_time)


def read_daily_summary(spark: SparkSession, sink_root: str) -> DataFrame:
    current = read_upserts(spark, sink_root, DAILY_SINK_SCHEMA, DAILY.grain)
    return current.select(*DAILY.columns)


def metric_period_summary(points: DataFrame, period_seconds: int = 300, lateness: str = LATENESS) -> DataFrame:
    """Streaming count, sum, mean and max per metric, dimension and period of ``ts``.

    The watermark needs a zoned timestamp; the wall-clock ``ts`` is mapped to
    the instant with the same UTC reading, so periods stay aligned to
    1970-01-01 00:00:00 whatever the session time zone.
    """
    timed = points.withColumn("event_time", F.timestamp_micros(epoch_micros("ts"))).withWatermark("event_time", lateness)
    period = F.window("event_time", f"{period_seconds} seconds")
    agg = timed.groupBy("metric", "dimension", period.alias("period")).agg(
        F.count(F.lit(1)).alias("sample_count"),
        F.sum("value").alias("sum_value"),
        F.avg("value").alias("avg_value"),
        F.max("value").alias("max_value"),
    )
    start_ntz = F.timestamp_add("MICROSECOND", F.unix_micros(F.col("period.start")), epoch_ntz())
    return agg.select(
        "metric", "dimension", start_ntz.alias("period_start"),
        "sample_count", "sum_value", "avg_value", "max_value",
    )


def start_metric_windows_stream(
    spark: SparkSession,
    source_dir: str,
    source_schema,
    sink_root: str,
    checkpoint: str,
    period_seconds: int = 300,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep five-minute metric summaries current from metric files landing in ``source_dir``."""
    reader = spark.readStream.schema(source_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    summary = metric_period_summary(reader.parquet(source_dir), period_seconds)
    return _start(summary, sink_root, METRIC_SINK_SCHEMA, METRIC_KEYS, checkpoint, available_now, processing_time)


def read_metric_windows(spark: SparkSession, sink_root: str) -> DataFrame:
    return read_upserts(spark, sink_root, METRIC_SINK_SCHEMA, METRIC_KEYS)
