"""The curated area: one Parquet folder per mart, partitioned as the reports filter it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.operators.marts import Marts
from farebox.schemas import MART_TYPES, MARTS, MartSpec


def mart_folder(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_curated(df: DataFrame, root: str, spec: MartSpec) -> None:
    """Replace the mart's folder with ``df``, partitioned by the mart's keys."""
    df.write.mode("overwrite").option("compression", "snappy").partitionBy(*spec.partitions).parquet(
        mart_folder(root, spec.name)
    )


def read_curated(
    spark: SparkSession,
    root: str,
    spec: MartSpec,
    schema: StructType | None = None,
    with_source_file: bool = False,
) -> DataFrame:
    """A stored mart with its declared column order and key types restored.

    With ``schema`` (the schema the mart was written with) nothing is inferred,
    and an empty mart reads back as an empty table.  ``with_source_file`` adds
    ``source_file``, the path of the file each row came from.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(mart_folder(root, spec.name))
    cols = []
    for name in spec.columns:
        c = F.col(name)
        if name in MART_TYPES:
            c = c.cast(MART_TYPES[name])
        elif name in spec.partitions:
            c = c.cast("string")
        cols.append(c.alias(name))
    if with_source_file:
        cols.append(F.col("_metadata.file_path").alias("source_file"))
    return df.select(*cols)


def read_marts(spark: SparkSession, root: str, schemas: dict[str, StructType] | None = None) -> Marts:
    schemas = schemas or {}
    return Marts(*(read_curated(spark, root, spec, schemas.get(spec.name)) for spec in MARTS))
