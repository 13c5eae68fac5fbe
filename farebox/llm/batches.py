"""Running a Python function over the Arrow batches of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string


PART_BYTES = 4 << 20  # of a batch at a time, since Spark's batches may be much larger

_kept: dict[type, tuple[str, object]] = {}


def once_per_worker(kind: type, key: str, make: Callable):
    """An object that the tasks of one Python worker share, the latest of its kind."""
    if kind not in _kept or _kept[kind][0] != key:
        _kept[kind] = key, make()
    return _kept[kind][1]


def map_batches(rows: DataFrame, start: Callable, schema: str) -> DataFrame:
    """The columns that a function makes of each batch of rows.

    ``start`` runs once in each task and returns the function from a part of a
    batch to a dictionary of columns, so that tables it needs are built once a task.
    """
    fields: StructType = _parse_datatype_string(schema)
    arrow = to_arrow_schema(fields)

    def run(batches):
        convert = start()
        for batch in batches:
            size = max(1, batch.num_rows * PART_BYTES // max(batch.nbytes, 1))
            for at in range(0, batch.num_rows, size):
                yield pa.RecordBatch.from_pydict(convert(batch.slice(at, size)), schema=arrow)

    return rows.mapInArrow(run, fields)


def texts_of(column: pa.Array):
    """The texts of a column one by one, null as the empty text."""
    return (value.as_py() or "" for value in column)


def whole_groups(batches, n_keys: int):
    """Tables of whole groups from batches that are sorted by their first ``n_keys`` columns.

    Yields where the groups of a table begin, and the table.  Groups must fit
    into memory; only the last one of a batch is held back.
    """
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]).combine_chunks() if held is not None else table
        starts = _group_starts(table, n_keys)
        held = table.slice(starts[-1]) if len(starts) else None
        if len(starts) > 1:
            yield starts[:-1], table.slice(0, starts[-1])
    if held is not None and held.num_rows:
        yield np.zeros(1, int), held


def _group_starts(table: pa.Table, n_keys: int) -> np.ndarray:
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for column in table.columns[:n_keys]:
        values = column.to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def keep_rows(docs: DataFrame, kept: DataFrame, key: str, text: str) -> DataFrame:
    """The rows of ``docs`` whose key and text are in ``kept`` (key, text_key), each once, with all columns."""
    # As text, which is never null, the key serves the join and the distinct rows alike: one shuffle for both.
    own_key = F.coalesce(F.concat(F.lit("="), F.col(key).cast("string")), F.lit("")).alias("own_key")
    marked = docs.select(F.struct("*").alias("doc"), own_key, F.xxhash64(text).alias("own_text"))
    kept = kept.select(own_key, F.col("text_key").alias("own_text"))
    names = ["own_key", "own_text"]
    return marked.join(kept, names, "left_semi").dropDuplicates(names).select("doc.*")
