"""Typed warehouse tables loaded from the mart files, with their rejects kept apart."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators.typed import typed_rejects, typed_rows
from farebox.schemas import MARTS, TYPED_MARTS
from farebox.sources.catalog import drop_definition


def create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def write_typed(marts_with_files: dict[str, DataFrame], folder: str, rejects_folder: str) -> None:
    """Writes the typed form of each mart below ``folder``, and the values that broke a rule.

    ``marts_with_files`` maps mart name to the stored mart with a
    ``source_file`` column.  Rows are sorted on the grain within each file so
    the Parquet min/max statistics skip blocks on key filters.  Both folders must be new.
    """

    def write(spec) -> None:
        rows = typed_rows(marts_with_files[spec.name], TYPED_MARTS[spec.name])
        rows.sortWithinPartitions(*spec.grain).write.parquet(f"{folder}/{spec.name}")

    # The five loads are independent jobs on small inputs; submitting them
    # together keeps the executors busy instead of idling between jobs.
    with ThreadPoolExecutor(max_workers=len(MARTS)) as pool:
        list(pool.map(write, MARTS))
    rejects = [typed_rejects(marts_with_files[spec.name], TYPED_MARTS[spec.name], spec.name) for spec in MARTS]
    reduce(DataFrame.unionByName, rejects).write.parquet(rejects_folder)


def register_typed(spark: SparkSession, database: str, folder: str) -> dict[str, str]:
    """Points the five typed tables of a database at a folder that :func:`write_typed` wrote.

    Gathers statistics for the optimizer.  Returns mart name -> table.
    """
    tables = {spec.name: f"`{database}`.`{spec.name}`" for spec in MARTS}
    for name, table in tables.items():
        drop_definition(spark, table)
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{folder}/{name}'")
        spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR ALL COLUMNS")
    return tables


def read_typed_as_double(spark: SparkSession, table: str) -> DataFrame:
    """A typed table with its decimals read back as doubles, as the reports use them."""
    df = spark.table(table)
    return df.select(
        *[
            F.col(f.name).cast("double").alias(f.name) if isinstance(f.dataType, T.DecimalType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )
