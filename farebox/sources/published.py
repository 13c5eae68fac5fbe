"""Published versions: one small file says which folders of a lake are current.

Jobs write every result to a folder of its own and never change it afterwards.
A result counts once a version names its folder.  Publishing writes one file,
``_published/<number>.json``, which appears whole or not at all: a job that
stops midway leaves the version before it in force, readers that began earlier
keep the folders they opened, and an older version can be put in force again.
Of two jobs that publish at once the second fails, so neither undoes the
other's change unseen.
"""

from __future__ import annotations

import json
import re
import uuid
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from farebox.sources.folders import file_system

FOLDER = "_published"


class Version(NamedTuple):
    """The current folders by name, relative to the root.  Number 0 is the empty start."""

    number: int
    folders: dict[str, str]


class PublishedMeanwhile(RuntimeError):
    """Another job has published since the version that this one started from."""


def new_run() -> str:
    """A folder name that no other run uses; readers can tell it from the data's own folder columns."""
    return f"run=r{uuid.uuid4().hex}"


def _file(root: str, number: int) -> str:
    return f"{root.rstrip('/')}/{FOLDER}/{number:08d}.json"


def published(spark: SparkSession, root: str, number: int | None = None) -> Version:
    """The version in force, or the one with a number."""
    if number is None:
        fs, folder = file_system(spark, f"{root.rstrip('/')}/{FOLDER}")
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        number = max((int(m[1]) for m in map(re.compile(r"(\d+)\.json$").match, names) if m), default=0)
    if not number:
        return Version(0, {})
    fs, path = file_system(spark, _file(root, number))
    stream = fs.open(path)
    try:
        return Version(number, json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
    finally:
        stream.close()


def publish(spark: SparkSession, root: str, folders: dict[str, str], after: Version) -> Version:
    """Puts ``folders`` in force in place of the version ``after``, or raises :class:`PublishedMeanwhile`."""
    hadoop, java = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._gateway
    target = _file(root, after.number + 1)
    fs, path = file_system(spark, target)
    draft = hadoop.Path(path.getParent(), f".{uuid.uuid4().hex}")
    stream = fs.create(draft)
    stream.write(bytearray(json.dumps(folders, indent=1, sort_keys=True).encode()))
    stream.close()
    rename = getattr(hadoop, "Options$Rename")
    mode = java.new_array(rename, 1)
    mode[0] = rename.NONE  # fails where the number is taken
    try:
        files = hadoop.FileContext.getFileContext(fs.makeQualified(path).toUri(), spark.sparkContext._jsc.hadoopConfiguration())
        files.rename(fs.makeQualified(draft), fs.makeQualified(path), mode)
    except Py4JJavaError as err:
        fs.delete(draft, False)
        if fs.exists(path):
            raise PublishedMeanwhile(f"{root}: version {after.number + 1} was published meanwhile") from err
        raise
    return Version(after.number + 1, dict(folders))


def publish_change(spark: SparkSession, root: str, changed: dict[str, str]) -> Version:
    """Puts some folders in force beside whatever is current, for results that depend on no others."""
    while True:
        now = published(spark, root)
        try:
            return publish(spark, root, now.folders | changed, now)
        except PublishedMeanwhile:
            continue
