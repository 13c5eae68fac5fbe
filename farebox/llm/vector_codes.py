"""Compressed vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted by Lloyd's rounds over all vectors.  Between rounds every
part keeps its entry and the exact distance to it.  If that entry did not move
since, only the moved entries can have come nearer, and only they are
compared; a part whose entry moved is compared with all.  Everything is
counted in whole numbers, so reruns agree to the last digit.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.batches import map_batches
from farebox.llm.whitening import usable
from farebox.session import stored

LARGEST = 1 << 26  # of a scaled number; squares of distances then fit a long


class Compressed(NamedTuple):
    """``rows`` with ``code`` (a byte for each part) and ``error`` (the squared distance
    from the coded vector), and ``codebooks``: part by entry by place in the part."""

    rows: DataFrame
    codebooks: np.ndarray


def scaled(vector: str, scale: int):
    """The vector's numbers times ``scale``, rounded down and held within the largest that fits."""
    return F.transform(
        vector,
        lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int"),
    )


def compress_vectors(
    rows: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
    key: str = "vec_id",
    vector: str = "embedding",
    keep: tuple[str, ...] = (),
) -> Compressed:
    """Codes for all vectors, with codebooks of at most 256 entries fitted on all of them.

    Codebooks start as the parts of the ``entries`` smallest keys' vectors (null
    keys last, equal keys by their vectors).  Vectors that are null or hold
    null or non-finite numbers are dropped, as are those whose length differs
    from the first key's or does not divide into ``parts``.  Equal rows count
    each time.  Ties between entries go to the lower one; an entry without
    parts stays as it is.  Returns ``key``, the columns in ``keep`` (other than
    ones named like the next two), ``code`` and ``error``.
    """
    good = rows.where(usable(vector) & (F.size(vector) % parts == 0)).select(
        F.struct(*[F.col(f"`{c}`") for c in dict.fromkeys([key, *keep]) if c not in ("code", "error")]).alias("row"),
        scaled(vector, scale).alias("vector"),
    )
    order = [F.col("row").getField(key).asc_nulls_last(), "vector"]
    first = [row.vector for row in good.select("row", "vector").orderBy(*order).limit(entries).collect()]
    first = np.array([x for x in first if len(x) == len(first[0])], np.int64)
    books = first.reshape(len(first), parts, -1).transpose(1, 0, 2) if len(first) else np.zeros((parts, 0, 0), np.int64)
    kept = good.where(F.size("vector") == books.shape[0] * books.shape[2])
    own = kept.schema["row"].dataType.simpleString()
    state = f"row {own}, vector array<int>, code binary, distances array<bigint>"
    kept = kept.withColumns({"code": F.lit(None).cast("binary"), "distances": F.lit(None).cast("array<bigint>")})
    moved = np.ones(books.shape[:2], bool)
    for _ in range(rounds):
        kept = stored(map_batches(kept, _assign(books, moved), state), "vector-codes")
        books, moved = _moved_books(books, kept)
    coded = map_batches(kept, _assign(books, moved), state)
    error = F.aggregate("distances", F.lit(0).cast("bigint"), lambda total, x: total + x)
    return Compressed(coded.select("row.*", "code", error.alias("error")), books)


def _assign(books: np.ndarray, moved: np.ndarray):
    """Gives every part its nearest entry, comparing no more entries than can have become the nearest."""

    def start():
        def convert(batch):
            count = batch.num_rows
            vectors = batch.column(1).flatten().to_numpy().reshape(count, len(books), -1).astype(np.int64)
            known = batch.column(2).null_count == 0
            code = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8) if known else np.zeros(0, np.uint8)
            code = code.reshape(count, -1).astype(int) if known else np.zeros((count, len(books)), int)
            distances = batch.column(3).flatten().to_numpy().reshape(count, -1).copy() if known else np.zeros_like(code)
            for part, book in enumerate(books):
                own, at, nearest = vectors[:, part], code[:, part], distances[:, part]
                stale = moved[part][at] if known else np.ones(count, bool)
                at[stale], nearest[stale] = _nearest(own[stale], book, np.arange(len(book)))
                still, others = np.flatnonzero(~stale), np.flatnonzero(moved[part])
                if len(still) and len(others):
                    other, distance = _nearest(own[still], book, others)
                    better = (distance < nearest[still]) | (distance == nearest[still]) & (other < at[still])
                    at[still[better]], nearest[still[better]] = other[better], distance[better]
            ends = np.arange(0, code.size + 1, len(books), dtype=np.int32)
            return {
                "row": batch.column(0),
                "vector": batch.column(1),
                "code": [row.tobytes() for row in code.astype(np.uint8)],
                "distances": pa.ListArray.from_arrays(ends, distances.ravel()),
            }

        return convert

    return start


def _nearest(own: np.ndarray, book: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of some entries, the lowest of several, and the squared distance."""
    squares = sum((own[:, i, None] - book[among, i]) ** 2 for i in range(own.shape[1]))
    at = squares.argmin(1)
    return among[at], squares[np.arange(len(own)), at]


def _moved_books(books: np.ndarray, kept: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Each entry as the mean of its parts, rounded down, and which entries moved."""
    parts, entries, width = books.shape

    def totals(batches):
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            vectors = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, parts, width)
            code = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(batch.num_rows, parts)
            for part in range(parts):
                np.add.at(sums[part, :, 0], code[:, part], 1)
                np.add.at(sums[part, :, 1:], code[:, part], vectors[:, part])
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_pydict({"place": used, "total": sums.ravel()[used]})

    # One row for each number of the codebooks and task.
    found = kept.select("vector", "code").mapInArrow(totals, "place long, total long").groupBy("place").agg(F.sum("total"))
    sums = np.zeros(parts * entries * (width + 1), np.int64)
    for place, total in found.collect():
        sums[place] = total
    sums = sums.reshape(parts, entries, width + 1)
    count = sums[:, :, :1]
    moved = np.where(count > 0, sums[:, :, 1:] // np.maximum(count, 1), books)
    return moved, (moved != books).any(2)
