"""Eigendecompositions that grow as vectors arrive.

A spectrum holds the number of vectors seen, their mean, and the eigenvalues
and eigenvectors of their scatter matrix.  Further vectors, or another
spectrum, change that matrix by centred rank-one terms; each term's new
eigenvalues are the roots of a secular equation between the old ones.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

EPS = float(np.finfo(float).eps)


class Spectrum(NamedTuple):
    """Vectors seen, their mean, and their scatter matrix as values (ascending) and columns of ``basis``."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    basis: np.ndarray


def empty(width: int) -> Spectrum:
    return Spectrum(0, np.zeros(width), np.zeros(width), np.eye(width))


def add_vectors(known: Spectrum, vectors: np.ndarray) -> Spectrum:
    """The spectrum with more vectors, the rows of an array.

    Rows about their mean have the scatter of their triangular factor, so a
    block of any length takes one rank-one term for each dimension at most.
    """
    mean = vectors.mean(0)
    return _joined(known, len(vectors), mean, np.linalg.qr(vectors - mean, mode="r"))


def merge(a: Spectrum, b: Spectrum) -> Spectrum:
    """The spectrum of the vectors of both."""
    return _joined(a, b.count, b.mean, (b.basis * np.sqrt(np.maximum(b.values, 0))).T)


def _joined(known: Spectrum, count: int, mean: np.ndarray, terms: np.ndarray) -> Spectrum:
    """Adds ``count`` vectors with this mean, whose scatter about it is the sum of the terms' squares."""
    total, off = known.count + count, mean - known.mean
    values, basis = known.values, known.basis
    for term in [off * np.sqrt(known.count * count / total), *terms]:
        values, basis = add_term(values, basis, term)
    return Spectrum(total, known.mean + off * (count / total), values, basis)


def add_term(values: np.ndarray, basis: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors of ``basis diag(values) basis' + term term'``.

    Deflation keeps the eigenpairs that the term does not reach: directions at
    a right angle to it, and all but one of the directions with equal values.
    """
    z = basis.T @ term
    size = z @ z
    least = 8 * EPS * max(values[-1], size)
    if size <= least:
        return values, basis
    values, basis = values.copy(), basis.copy()
    apart = np.flatnonzero(np.diff(values) > least) + 1
    if len(apart) + 1 < len(values):
        for same in np.split(np.arange(len(values)), apart):
            _gather(z, basis, same)
    reached = np.flatnonzero(np.abs(z) * np.sqrt(size) > least)
    values[reached], turned = _secular_roots(values[reached], z[reached])
    basis[:, reached] = basis[:, reached] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], basis[:, order]


def _gather(z: np.ndarray, basis: np.ndarray, same: np.ndarray) -> None:
    """Mirrors directions with equal values so that the term reaches only the last of them."""
    mirror = z[same]
    length = np.sqrt(mirror @ mirror)
    if len(same) == 1 or not length:
        return
    end = -np.copysign(length, mirror[-1])
    mirror[-1] -= end
    basis[:, same] -= np.outer(basis[:, same] @ mirror, mirror * (2 / (mirror @ mirror)))
    z[same], z[same[-1]] = 0, end


def _secular_roots(poles: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of ``diag(poles) + z z'`` for rising poles and no zero in z.

    Each eigenvalue is the one root of ``1 + sum(z^2 / (poles - x))`` between
    two poles.  It is sought as the distance from the nearer pole, which keeps
    all its digits.  Steps solve the equation with the sums to the left and
    right replaced by one fraction each; a step that leaves the bracket halves it.
    """
    weight, count = z * z, len(z)
    gap = np.append(np.diff(poles), weight.sum())
    rank = np.arange(count)
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        middle = 1 + (weight[:, None] / (poles[:, None] - poles - gap / 2)).sum(0)
        right = (middle < 0) & (rank < count - 1)
        origin = rank + right
        away = poles[:, None] - poles[origin]
        low, high = np.where(right, -gap / 2, 0), np.where(right, 0, np.where(middle < 0, 2 * gap, gap / 2))
        at = (low + high) / 2
        before, found = rank[:, None] <= rank, np.zeros(count, bool)
        for _ in range(100):
            off = away - at
            part = weight[:, None] / off
            slope = part / off
            left, left_slope = (part * before).sum(0), (slope * before).sum(0)
            whole, whole_slope = part.sum(0), slope.sum(0)
            value = 1 + whole
            found |= np.abs(value) <= 8 * EPS * (1 + whole - 2 * left + np.abs(at) * whole_slope)
            if found.all():
                break
            low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
            a, b = off[rank, rank], np.append(off[rank[1:], rank[:-1]], 0)
            s, t = left_slope * a * a, (whole_slope - left_slope) * b * b
            c = value - left_slope * a - (whole_slope - left_slope) * b
            p, q = c * (a + b) + s + t, value * a * b
            root = np.sqrt(np.maximum(p * p - 4 * c * q, 0))
            step = np.where(p > 0, 2 * q / (p + root), (p - root) / (2 * c))
            step[-1] = a[-1] + s[-1] / c[-1]
            moved = at + step
            found |= moved == at
            at = np.where(found, at, np.where((moved > low) & (moved < high), moved, (low + high) / 2))
    off = away - at
    # The term for which these roots are exact: its eigenvectors stand at right angles.
    others = poles - poles[:, None]
    others[rank, rank] = 1
    exact = np.copysign(np.sqrt(np.abs(np.prod(off / others, axis=1))), z)
    turned = exact[:, None] / off
    return poles[origin] + at, turned / np.sqrt((turned * turned).sum(0))
