"""External tables over the lake folders, so raw, staging and marts are queryable by name.

Registration reads one footer per folder that was written as one, builds the
union of the columns (names that differ only in case are one column; integer
columns that a later file widened to double are double), declares the folder
columns as partitions, and recovers the partitions present now.  Where a column
changed its type between folders, the name stands for a view that casts each
folder's rows.  Registering again drops and recreates the definitions (never
the data), so new folders and new columns are picked up and a repeat gives the
same tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from farebox.sources.folders import a_data_file, subfolders

_WIDER = {
    (T.IntegerType, T.LongType): T.LongType(),
    (T.IntegerType, T.DoubleType): T.DoubleType(),
    (T.LongType, T.DoubleType): T.DoubleType(),
    (T.FloatType, T.DoubleType): T.DoubleType(),
}


@dataclass(frozen=True)
class ExternalTable:
    """A lake folder to register: its folder (partition) columns, any of their
    types to declare instead of inferring them from folder names, and how many
    folder levels down the files of one folder all have one schema.  Where only
    some of the folders below ``path`` count, ``folders`` lists them."""

    name: str
    path: str
    partitions: tuple[str, ...] = ()
    partition_types: tuple[tuple[str, T.DataType], ...] = ()
    written_at: int = 0
    folders: tuple[str, ...] = ()


def _wider(a: T.DataType, b: T.DataType) -> T.DataType:
    if a == b:
        return a
    return _WIDER.get((type(a), type(b))) or _WIDER.get((type(b), type(a))) or a


def merge_schemas(schemas: Sequence[T.StructType]) -> T.StructType:
    """Union of columns in first-seen order; case-insensitive names, numeric widening."""
    fields: dict[str, T.StructField] = {}
    for schema in schemas:
        for f in schema.fields:
            key = f.name.lower()
            if key in fields:
                old = fields[key]
                fields[key] = T.StructField(old.name, _wider(old.dataType, f.dataType), True)
            else:
                fields[key] = T.StructField(f.name, f.dataType, True)
    return T.StructType(list(fields.values()))


def schemas_by_folder(spark: SparkSession, table: ExternalTable) -> dict[str, T.StructType]:
    """The schema of each folder that was written as one, from one of its files."""
    reader = spark.read.option("basePath", table.path)
    folders = table.folders or subfolders(spark, table.path, table.written_at)
    found = {folder: a_data_file(spark, folder) for folder in folders}
    schemas = {folder: reader.parquet(file).schema for folder, file in found.items() if file}
    # What the folder's own path says is a column only if it is declared as one.
    return {
        folder: T.StructType([f for f in schema.fields if f.name in table.partitions or f.name not in _values(folder)])
        for folder, schema in schemas.items()
    }


def _values(folder: str) -> dict[str, str]:
    """What a path says of the rows below it, by folder column."""
    return {name: unquote(value) for name, _, value in (part.partition("=") for part in folder.split("/")) if value}


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _select(folder: str, own: T.StructType, columns: T.StructType, partitions: Sequence[str]) -> str:
    """SQL for one folder's rows under the columns and types of all."""
    values = _values(folder)
    own_names = {f.name.lower(): f.name for f in own.fields}
    picked = []
    for f in columns.fields:
        if f.name in partitions and f.name in values:
            source = _quoted(values[f.name])
        else:
            source = f"`{own_names[f.name.lower()]}`" if f.name.lower() in own_names else "NULL"
        picked.append(f"CAST({source} AS {f.dataType.simpleString()}) AS `{f.name}`")
    return f"SELECT {', '.join(picked)} FROM parquet.`{folder}`"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def drop_definition(spark: SparkSession, name: str) -> None:
    """Removes a table or view from the catalog; the files of an external table stay."""
    if spark.catalog.tableExists(name):
        kind = "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} {name}")


def _register(spark: SparkSession, name: str, table: ExternalTable) -> None:
    schemas = schemas_by_folder(spark, table)
    merged = merge_schemas(list(schemas.values()))
    declared = dict(table.partition_types)
    types = {f.name: declared.get(f.name, f.dataType) for f in merged.fields}
    data = [f for f in merged.fields if f.name not in table.partitions]
    # Partition columns follow the folder order, as PARTITIONED BY lists them.
    columns = T.StructType(data + [T.StructField(p, types[p]) for p in table.partitions if p in types])
    drop_definition(spark, name)
    stored = {f.name.lower(): f.dataType for f in data}
    drifted = any(stored.get(f.name.lower(), f.dataType) != f.dataType for own in schemas.values() for f in own.fields)
    if schemas and (table.folders or drifted):
        # Spark reads no integer file as double, so each folder is read as it is
        # and cast.  A filter on folder columns still leaves the others unread.
        parts = [_select(folder, own, columns, table.partitions) for folder, own in schemas.items()]
        spark.sql(f"CREATE VIEW {name} AS {' UNION ALL '.join(parts)}")
        return
    partitioned = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in table.partitions)})" if table.partitions else ""
    spark.sql(f"CREATE TABLE {name} ({_ddl(columns)}) USING parquet{partitioned} LOCATION '{table.path}'")
    if table.partitions:
        spark.catalog.recoverPartitions(name)


def register_external_tables(spark: SparkSession, database: str, tables: Sequence[ExternalTable]) -> DataFrame:
    """Register ``tables`` in ``database``; one row per table and column.

    Output columns: table_name, column_name, data_type (Spark SQL type name),
    is_partition (whether the column comes from folder names).
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    listing = []
    for table in tables:
        name = f"`{database}`.`{table.name}`"
        _register(spark, name, table)
        for col in spark.catalog.listColumns(name):
            listing.append((table.name, col.name, col.dataType, col.name in table.partitions))
    return spark.createDataFrame(
        listing, "table_name string, column_name string, data_type string, is_partition boolean"
    )
