"""Exact duplicates by content-defined chunk recipes.

Texts are cut where their own content says so, so equal texts are cut alike.
Each chunk gets a 64-bit identifier, verified over the whole corpus against
the SHA-256 of all chunks that carry it, and texts are compared by their
ordered identifier lists.  Only these short lists move between tasks, however
long the texts are.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.batches import keep_rows, map_batches, texts_of
from farebox.session import stored

WHITE_SPACE = b"\t\n\x0b\x0c\r "
SHORTEST, LONGEST = 2048, 65536
CUT_BITS = 12  # a place is a cut with a chance of one in 4096
GEAR = np.random.default_rng(7).integers(0, 2**32, 256, np.uint32)


def chunk_ends(content: bytes) -> list[int]:
    """Where chunks end: at places chosen by the 16 bytes before them."""
    ends, start = [], 0
    if len(content) > SHORTEST:
        rolling = GEAR[np.frombuffer(content, np.uint8)]
        for width in (1, 2, 4, 8):
            rolling[width:] = rolling[width:] + (rolling[:-width] << np.uint32(width))
        for place in np.flatnonzero(rolling >> np.uint32(32 - CUT_BITS) == 0) + 1:
            while place - start > LONGEST:
                start += LONGEST
                ends.append(start)
            if place - start >= SHORTEST:
                start = int(place)
                ends.append(start)
    while len(content) - start > LONGEST:
        start += LONGEST
        ends.append(start)
    return ends if ends and ends[-1] == len(content) else [*ends, len(content)]


def chunk_recipes(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Per row: code points, SHA-256 of the normalised text, and its chunks in order."""

    def convert(batch):
        columns = {name: [] for name in ("n_points", "text_sha256", "chunk_ids", "chunk_digests")}
        for value in texts_of(batch.column(1)):
            content = value.encode().translate(None, WHITE_SPACE)
            ends = chunk_ends(content)
            chunks = [content[a:b] for a, b in zip([0, *ends], ends)]
            columns["n_points"].append(len(value))
            columns["text_sha256"].append(sha256(content).hexdigest())
            columns["chunk_ids"].append([xxhash.xxh3_64_intdigest(chunk) - 2**63 for chunk in chunks])
            columns["chunk_digests"].append([sha256(chunk).digest() for chunk in chunks])
        return {"key": batch.column(0), "text_key": batch.column(2), **columns}

    kind = docs.schema[key].dataType.simpleString()
    return map_batches(
        docs.select(key, text, F.xxhash64(text)),
        lambda: convert,
        f"key {kind}, text_key long, n_points long, text_sha256 string, chunk_ids array<long>, chunk_digests array<binary>",
    )


def find_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups texts that are equal but for white space (tab to carriage return, and space).

    Returns for each input row ``key``, ``keep_id`` (key of the row that
    stays), ``group_size``, ``kept``, ``text_sha256`` of the normalised text,
    ``n_chunks`` and ``text_key`` (a hash of the text as it is).  The row with the most code points stays, then the one
    with the smallest key; of rows that agree in both exactly one stays.
    Null keys come last.  Null and empty texts are equal.  Other columns are
    not read.
    """
    rows = stored(
        chunk_recipes(docs, key, text).withColumn("row", F.monotonically_increasing_id()), "chunk-recipes"
    )
    chunks = rows.select("row", F.explode(F.arrays_zip("chunk_ids", "chunk_digests")).alias("chunk")).select(
        "row", "chunk.*"
    )
    shared_ids = (
        chunks.groupBy("chunk_ids")
        .agg(F.min("chunk_digests").alias("least"), F.max("chunk_digests").alias("most"))
        .where("least != most")
        .select("chunk_ids")
    )
    unverified = chunks.join(shared_ids, "chunk_ids", "left_semi").select("row").distinct()
    recipes = rows.join(unverified.withColumn("unverified", F.lit(True)), "row", "left").withColumn(
        # Texts with an identifier that stands for several chunks are told apart by the chunks' digests.
        "recipe", F.struct("chunk_ids", F.when(F.col("unverified"), F.col("chunk_digests")).alias("digests"))
    )
    order = F.struct(-F.col("n_points"), F.col("key").isNull(), "key", "row")
    # Written first, so that Spark can split the rows of a large group in the join below.
    groups = stored(
        recipes.groupBy("recipe")
        .agg(F.count("*").alias("copies"), F.min(order).alias("stays"))
        .where("copies > 1")
        .select("recipe", "copies", F.col("stays.key").alias("stays_key"), F.col("stays.row").alias("stays_row")),
        "copied-recipes",
    )
    alone = F.col("copies").isNull()
    return recipes.join(groups, "recipe", "left").select(
        F.col("key").alias(key),
        F.when(alone, F.col("key")).otherwise(F.col("stays_key")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("stays_row"))).alias("kept"),
        "text_sha256",
        F.size("chunk_ids").alias("n_chunks"),
        "text_key",
    )


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows that stay, with all their columns."""
    return keep_rows(docs, find_copies(docs, key, text).where("kept"), key, text)
