"""Listing folders of a lake through the Hadoop file system of their path."""

from __future__ import annotations

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as its object."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def _visible(spark: SparkSession, folder: str) -> list:
    """What readers see in a folder, by name; Spark skips names that start with _ or a dot."""
    fs, path = file_system(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(
        (s for s in fs.listStatus(path) if s.getPath().getName()[0] not in "_."), key=lambda s: s.getPath().getName()
    )


def subfolders(spark: SparkSession, root: str, depth: int) -> list[str]:
    """The folders ``depth`` levels below ``root``; at depth 0 the root itself."""
    level = [root.rstrip("/")]
    for _ in range(depth):
        level = [s.getPath().toString() for folder in level for s in _visible(spark, folder) if s.isDirectory()]
    return level


def a_data_file(spark: SparkSession, folder: str) -> str | None:
    """The first file with data at any depth below ``folder``, or None."""
    for status in _visible(spark, folder):
        path = status.getPath().toString()
        found = a_data_file(spark, path) if status.isDirectory() else path
        if found:
            return found
    return None

