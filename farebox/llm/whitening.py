"""Whitening: embeddings turned into a few uncorrelated numbers of unit variance.

Each task lets a spectrum grow over its vectors; spectra are merged a few at a
time until one is left.  Its leading directions then span a small space in
which all vectors are measured once more, exactly centred, and the
eigenvectors of that small matrix settle the components (Rayleigh-Ritz).
Only matrices of the vectors' width leave the tasks, never vectors.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm import spectra
from farebox.llm.batches import map_batches
from farebox.session import stored

MERGED = 16  # spectra that one task merges
SPARE = 8  # directions measured besides the wanted ones, so that these lose nothing
SPECTRUM = "part long, count long, mean array<double>, values array<double>, basis array<double>"


class Whitening(NamedTuple):
    """What whitening needs: the components are the rows of ``directions``, by falling variance."""

    count: int
    mean: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _row(part: int, found: spectra.Spectrum) -> pa.RecordBatch:
    columns = [part], [found.count], [found.mean], [found.values], [found.basis.ravel()]
    return pa.RecordBatch.from_pydict(dict(zip(("part", "count", "mean", "values", "basis"), columns)))


def _grow(batches):
    """One spectrum for all vectors of a task."""
    found = None
    for batch in batches:
        if batch.num_rows:
            vectors = _matrix(batch.column(0))
            found = spectra.add_vectors(found or spectra.empty(vectors.shape[1]), vectors)
    if found:
        yield _row(TaskContext.get().partitionId(), found)


def _merge(table: pa.Table) -> pa.Table:
    """One spectrum for the few of a group."""
    found = None
    for row in table.sort_by("part").to_pylist():
        mean, values, basis = (np.array(row[name]) for name in ("mean", "values", "basis"))
        other = spectra.Spectrum(row["count"], mean, values, basis.reshape(len(mean), -1))
        found = spectra.merge(found, other) if found else other
    return pa.Table.from_batches([_row(row["part"] // MERGED, found)])


def _measure(mean: np.ndarray, basis: np.ndarray):
    """Sums over a task: products of the vectors' coordinates along the basis, and last their squared lengths."""

    def run(batches):
        sums = np.zeros(basis.shape[1] ** 2 + 1)
        for batch in batches:
            if batch.num_rows:
                centred = _matrix(batch.column(0)) - mean
                along = centred @ basis
                sums += np.append(along.T @ along, (centred * centred).sum())
        yield pa.RecordBatch.from_pydict({"place": np.arange(len(sums)), "sum": sums})

    return run


def usable(vector: str = "embedding"):
    """Whether a vector is there and holds finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def fit_whitening(rows: DataFrame, components: int = 8, vector: str = "embedding") -> Whitening | None:
    """The leading components of the vectors, or None if there are none.

    Vectors that are null, empty, or hold null or non-finite numbers are left
    out, and so are those whose length is not the commonest (the shortest of
    several).  Equal rows count each time.  Without any spread all variances
    are 0.  Other columns are not read.
    """
    vectors = rows.where(usable(vector)).select(vector)
    lengths = vectors.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return None
    vectors = vectors.where(F.size(vector) == lengths["length"])
    found = stored(vectors.mapInArrow(_grow, SPECTRUM), "spectra")
    while found.count() > 1:
        group = F.floor(F.col("part") / MERGED)
        found = stored(found.groupBy(group).applyInArrow(_merge, SPECTRUM), "spectra")
    last = found.first()
    mean = np.array(last["mean"])
    basis = np.array(last["basis"]).reshape(len(mean), -1)[:, ::-1][:, : components + SPARE]
    sums = vectors.mapInArrow(_measure(mean, basis), "place long, sum double").groupBy("place").agg(F.sum("sum"))
    *products, squares = (total / last["count"] for _, total in sorted(sums.collect()))
    variances, turned = np.linalg.eigh(np.reshape(products, (basis.shape[1], -1)))
    leading = np.argsort(-variances, kind="stable")[:components]
    return Whitening(last["count"], mean, (basis @ turned[:, leading]).T, np.maximum(variances[leading], 0), squares)


def whiten(rows: DataFrame, fitted: Whitening, vector: str = "embedding", name: str = "whitened") -> DataFrame:
    """Adds ``name``: the vector's coordinate along each component, of mean 0 and variance 1.

    A component without spread gives null, and a vector that fitting leaves out
    gives a null array.  All other columns stay; one called ``name`` is replaced.
    """
    known = fitted.variances > 1e-14 * fitted.total_variance
    turned = fitted.directions.T * np.where(known, fitted.variances, 1) ** -0.5
    fits = usable(vector) & (F.size(vector) == len(fitted.mean))
    kept = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in rows.columns if c != name]).alias("row"),
        F.when(fits, F.col(vector)).alias("vector"),
    )

    def start():
        def convert(batch):
            vectors = batch.column(1)
            along = (vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(fitted.mean)) - fitted.mean) @ turned
            there = vectors.is_valid().to_numpy(zero_copy_only=False)
            ends = np.append(0, np.cumsum(there * len(known))).astype(np.int32)
            numbers = pa.array(along.ravel(), mask=np.broadcast_to(~known, along.shape).ravel())
            return {
                "row": batch.column(0),
                "whitened": pa.ListArray.from_arrays(ends, numbers, mask=pa.array(~there)),
            }

        return convert

    schema = f"row {kept.schema['row'].dataType.simpleString()}, whitened array<double>"
    return map_batches(kept, start, schema).select("row.*", F.col("whitened").alias(name))
