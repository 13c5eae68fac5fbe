"""Near-duplicate embeddings: every shard of vectors compared with every other.

Equal vectors are first taken together.  The distinct ones are dealt out to
shards of limited size.  Each shard is compared in full with itself and with
the shards after it, which finds every link once: within a shard, matrix
products cost less than walking an index, and miss nothing.  A task returns
one row for a linked vector, not one for a link.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.batches import whole_groups
from farebox.llm.components import connected, local_components
from farebox.session import stored

SHARD_VECTORS, SHARD_NUMBERS = 32_768, 1 << 22  # large shards: each is sent to all others
BLOCK = 64  # vectors compared with a shard at a time
PER_LENGTH = 1 << 24  # shards that vectors of one length may have


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _pack(batches):
    """One row for each shard: its vectors, their numbers and copies."""
    for starts, table in whole_groups(batches, 1):
        for first, end in zip(starts, [*starts[1:], table.num_rows]):
            rows = table.slice(first, end - first)
            vectors = rows.column(3).combine_chunks().flatten().to_numpy().astype(np.float64)
            yield pa.RecordBatch.from_pydict({
                "shard": rows.column(0)[:1].combine_chunks(),
                "node": [rows.column(1).to_pylist()],
                "copies": [rows.column(2).to_pylist()],
                "exact": [vectors.tobytes()],
            })


def _near(mine: np.ndarray, theirs: np.ndarray, least: float, same: bool):
    """Pairs of rows with a cosine of at least ``least``, for one block of ``mine`` after another.

    Single precision decides wherever its rounding cannot matter, double
    precision the rest.  In a shard compared with itself (``same``) each pair
    comes once, and no vector is paired with itself.
    """
    width = mine.shape[1]
    rounding = (width + 4) * float(np.finfo(np.float32).eps)
    short, others = mine.astype(np.float32), theirs.astype(np.float32)
    for start in range(0, len(mine), BLOCK):
        skipped = start if same else 0
        alike = (short[start : start + BLOCK] @ others[skipped:].T).ravel()
        at = np.flatnonzero(alike >= least - rounding)
        close = alike[at] >= least + rounding
        a, b = np.divmod(at, len(theirs) - skipped)
        a, b = a + start, b + skipped
        unsure = np.flatnonzero(~close)
        for part in np.array_split(unsure, len(unsure) * width // SHARD_NUMBERS + 1):
            close[part] = np.einsum("ij,ij->i", mine[a[part]], theirs[b[part]]) >= least
        if same:
            close &= a < b
        yield a[close], b[close]


def _compare(least: float):
    """Links between the vectors of two shards, or within one."""

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                own, other = ({k: batch.column(f"{side}_{k}")[row] for k in ("shard", "node", "copies", "exact")}
                              for side in ("own", "other"))
                mine, theirs = (_units(np.frombuffer(x["exact"].as_py()).reshape(len(x["node"]), -1)) for x in (own, other))
                same = own["shard"].as_py() == other["shard"].as_py()
                ends = [own] if same else [own, other]
                node, copies = (np.concatenate([x[k].values.to_numpy() for x in ends]) for k in ("node", "copies"))
                links, root = np.zeros(len(node)), np.arange(len(node))
                for a, b in _near(mine, theirs, least, same):  # a large group has too many pairs to hold
                    b = b + (0 if same else len(mine))
                    links += np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
                    a, b = root[a], root[b]
                    root = local_components(len(node), a[a != b], b[a != b])[root]
                linked = links > 0
                yield pa.RecordBatch.from_pydict({
                    "node": node[linked], "links": links[linked].astype(np.int64), "root": node[root[linked]],
                })

    return run


def link_vectors(
    rows: DataFrame, least: float = 0.9, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Links vectors with a cosine of at least ``least``.

    Returns for each input row ``key``, ``n_links`` (other vectors linked
    directly, equal ones included), ``component_id`` (the smallest key that
    links lead to) and ``kept`` (key = component_id).  Vectors that are null,
    empty, zero, or hold null or non-finite numbers link with nothing;
    vectors of different lengths do not link.  Repeated rows are equal
    vectors.  Other columns are not read.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))) & F.exists(
        vector, lambda x: x != 0
    )
    rows = rows.select(F.col(key).alias("key"), F.when(usable, F.col(vector)).alias("vector"))
    distinct = stored(
        rows.where("vector is not null")
        .groupBy("vector")
        .agg(F.count("*").alias("copies"), F.min("key").alias("least"))
        .withColumn("node", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    per_length = distinct.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("count"))
    room = F.greatest(F.lit(1), F.least(F.lit(SHARD_VECTORS), F.lit(SHARD_NUMBERS) / F.col("length")))
    shards = per_length.select("length", F.ceil(F.col("count") / room).alias("shards"))
    first = F.size("vector") * F.lit(PER_LENGTH)
    dealt = distinct.join(shards, F.size("vector") == F.col("length")).select(
        (first + F.pmod(F.xxhash64("node"), "shards")).alias("shard"), "node", "copies", "vector"
    )
    schema = "shard long, node array<long>, copies array<long>, exact binary"
    packed = stored(
        dealt.repartition("shard").sortWithinPartitions("shard").mapInArrow(_pack, schema), "vector-shards"
    )
    sides = [packed.select([F.col(c).alias(f"{side}_{c}") for c in packed.columns]) for side in ("own", "other")]
    last = F.col("own_length") * F.lit(PER_LENGTH) + F.col("shards") - 1
    own = sides[0].withColumn("own_length", F.floor(F.col("own_shard") / PER_LENGTH))
    own = own.join(shards, F.col("own_length") == F.col("length"))
    pairs = own.withColumn("other_shard", F.explode(F.sequence("own_shard", last))).join(sides[1], "other_shard")
    linked = stored(pairs.mapInArrow(_compare(least), "node long, links long, root long"), "vector-links")
    links = linked.groupBy("node").agg(F.sum("links").alias("links"))
    known = (
        distinct.join(links, "node", "left")
        .join(connected(linked.select("node", "root")), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    smallest = known.groupBy("component").agg(F.min("least").alias("component_id"))
    known = known.join(smallest, "component").select(
        "vector", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    component = F.coalesce("component_id", "key")
    return rows.join(known, "vector", "left").select(
        F.col("key").alias(key),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.col("key").eqNullSafe(component).alias("kept"),
    )
