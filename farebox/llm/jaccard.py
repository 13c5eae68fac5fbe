"""Similarity join on word shingles: a MinHash forest, then exact comparison.

Each text has MinHash values for several trees.  Sorted by these values, the
texts of a tree form a trie: those that agree in the first values share a
branch.  The search begins at the longest prefixes, which few texts share, and
shortens them value by value, until a pair just at the threshold meets in some
tree with the required probability; more similar pairs meet earlier.  A pair
is looked at only where its common prefix ends, so a shorter prefix costs no
more than the pairs that it adds.  Pairs whose signatures look similar tie
texts into families, and within a family all pairs are compared exactly by
their shingles.  A large branch or family is dealt out in pairs of blocks.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.batches import keep_rows, map_batches, texts_of, whole_groups
from farebox.llm.components import connected, local_components
from farebox.llm.token_counts import in_parts
from farebox.session import stored

TREES, DEPTH = 16, 6
VALUES = TREES * DEPTH
MARGIN = 3.7  # standard errors by which an estimate may fall short of the threshold
BLOCK_TEXTS, BLOCK_WORDS = 512, 400_000

_random = np.random.default_rng(11)
_BYTES = _random.integers(0, 2**64, 256, np.uint64)
_STEP, _WORD_STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_BACK = np.uint64(pow(int(_STEP), -1, 2**64))
_FLIPS = _random.integers(0, 2**32, VALUES, np.uint32)
_FACTORS = _random.integers(0, 2**32, VALUES, np.uint32) | np.uint32(1)
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(count, base)], dtype=np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit hashes over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of some texts, and where each text's words begin (and end)."""
    content = np.frombuffer(b"\n".join([*(text.encode() for text in texts), b""]) or b"\n", np.uint8)
    space = _IS_SPACE[content]
    first = np.flatnonzero(~space & np.r_[True, space[:-1]])
    last = np.flatnonzero(~space & np.r_[space[1:], True]) + 1
    sums = np.r_[np.uint64(0), np.cumsum(_BYTES[content] * _powers(_STEP, len(content) - 1), dtype=np.uint64)]
    back = _powers(_BACK, len(content))
    hashes = _mixed((sums[last] - sums[first]) * back[first] + (last - first).astype(np.uint64))
    ends = np.cumsum([len(text.encode()) + 1 for text in texts])
    return hashes, np.r_[0, np.searchsorted(first, ends)]


def shingle_hashes(words: np.ndarray, starts: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within each text, and where each text's runs begin.

    A shorter text has one shingle of all its words; one without words has none.
    """
    counts = np.diff(starts)
    runs = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    ends = np.cumsum(runs)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[:-1] - ends + runs, runs)
    stop = np.repeat(starts[1:], runs)
    total = np.zeros(len(at), np.uint64)
    padded = np.r_[words, np.zeros(width, np.uint64)]
    for i in range(width):
        total = total * _WORD_STEP + np.where(at + i < stop, padded[at + i], np.uint64(0))
    return _mixed(total), np.r_[0, ends]


def sign(texts: list[str]) -> dict[str, list]:
    """Word count, identity of the word sequence and MinHash values of each text."""
    words, starts = word_hashes(texts)
    shingles, runs = shingle_hashes(words, starts)
    filled = np.flatnonzero(np.diff(runs))
    signatures = np.zeros((len(texts), VALUES), ">u4")
    if len(filled):
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        for i in range(VALUES):
            signatures[filled, i] = np.minimum.reduceat((short ^ _FLIPS[i]) * _FACTORS[i], runs[filled])
    return {
        "n_words": np.diff(starts).tolist(),
        "content": [xxhash.xxh3_128_digest(words[a:b].tobytes()) for a, b in zip(starts, starts[1:])],
        "signature": [row.tobytes() for row in signatures],
    }


def _blocks(rows: DataFrame, group: str, blocks) -> DataFrame:
    """Deals a group out in pairs of blocks, so that every two rows meet in one task of limited size.

    Adds ``own``, ``low`` and ``high``: a row's block, and the two blocks that meet.
    """
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    return (
        rows.withColumn("blocks", blocks.cast("int"))
        .withColumn("own", own.cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .drop("blocks", "other")
        .repartition(group, "low", "high")
        .sortWithinPartitions(group, "low", "high")
    )


def _branches(texts: DataFrame, depth: int) -> DataFrame:
    """The texts that part in some tree after ``depth`` values, with their signatures.

    ``following`` is the tree's next value: texts that agree in it as well have met at a longer prefix.
    """
    def values(tree: int, start: int, count: int):
        return F.substring("signature", (tree * DEPTH + start) * 4 + 1, count * 4)

    def following(tree: int):
        # Nothing follows a whole label, so no two texts agree in it.
        return F.col("node") if depth == DEPTH else F.xxhash64(values(tree, depth, 1))

    label = [
        F.struct(
            F.xxhash64(F.lit(tree), values(tree, 0, depth)).alias("branch"),
            following(tree).alias("following"),
        )
        for tree in range(TREES)
    ]
    labels = texts.select("node", F.inline(F.array(*label)))
    parting = labels.groupBy("branch").agg(
        F.count("*").alias("size"), F.min("following").alias("least"), F.max("following").alias("most")
    ).where("least != most").select("branch", "size")
    members = labels.join(parting, "branch").join(texts.select("node", "signature"), "node")
    return _blocks(members, "branch", F.ceil(F.col("size") / BLOCK_TEXTS)).select(
        "branch", "low", "high", "own", "node", "signature", "following"
    )


def _similar(branches: DataFrame, threshold: float) -> DataFrame:
    """Links that tie together the texts of each branch whose signatures look similar."""
    least = threshold - MARGIN * (threshold * (1 - threshold) / VALUES) ** 0.5

    def run(batches):
        for group, table in whole_groups(batches, 3):
            node = table.column(4).to_numpy()
            own = table.column(3).to_numpy()
            across = table.column(1).to_numpy() != table.column(2).to_numpy()
            following = table.column(6).to_numpy()
            signatures = np.frombuffer(b"".join(table.column(5).to_pylist()), np.uint32).reshape(-1, VALUES)
            after = np.r_[group[1:], len(node)].repeat(np.diff(np.r_[group, len(node)])) - np.arange(len(node))
            pairs = []
            for step in range(1, int(after.max())):
                a = np.flatnonzero(after > step)
                a = a[(following[a] != following[a + step]) & (~across[a] | (own[a] != own[a + step]))]
                for part in np.array_split(a, len(a) // 20_000 + 1):
                    close = (signatures[part] == signatures[part + step]).mean(axis=1) >= least
                    pairs.append((part[close], part[close] + step))
            a, b = (np.concatenate([pair[i] for pair in pairs] or [np.zeros(0, int)]) for i in (0, 1))
            root = local_components(len(node), a, b)
            tied = np.flatnonzero(root != np.arange(len(node)))
            yield pa.RecordBatch.from_pydict({"a": node[tied], "b": node[root[tied]]})

    return branches.mapInArrow(run, "a long, b long")


def _families(texts: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Texts with a possible partner: ``node`` and ``component``."""
    ties = []
    for depth in range(DEPTH, 0, -1):
        ties.append(stored(_similar(_branches(texts, depth), threshold), "similar"))
        if 1 - (1 - threshold**depth) ** TREES >= recall:
            break
    return connected(reduce(DataFrame.union, ties))


def intersections(shingles: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many distinct shingles each text has, and how many each two share."""
    count = len(runs) - 1
    text = np.repeat(np.arange(count), np.diff(runs))
    _, shingle = np.unique(shingles, return_inverse=True)
    pair = np.unique(shingle.astype(np.int64) * count + text)
    shingle, text = np.divmod(pair, count)
    sizes = np.bincount(text, minlength=count)
    spread = np.bincount(shingle)
    column = np.cumsum(spread > 1) - 1
    common = spread[shingle] > 1
    text, column = text[common], column[shingle[common]]
    shared = np.zeros((count, count), np.float32)
    width = 8192
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (start, start + width))
        present = np.zeros((count, min(width, int(column[b - 1]) - start + 1)), np.float32)
        present[text[a:b], column[a:b] - start] = 1
        shared += present @ present.T
    return sizes, shared


def _compare(families: DataFrame, threshold: float) -> DataFrame:
    """Exact links within families: per text their number, and a text that it is tied to."""

    def run(batches):
        for group, table in whole_groups(batches, 3):
            for first, end in zip(group, [*group[1:], table.num_rows]):
                rows = table.slice(first, end - first)
                own, node, copies = (rows.column(i).to_numpy() for i in (3, 4, 5))
                sizes, shared = intersections(*shingle_hashes(*word_hashes(list(texts_of(rows.column(6))))))
                alike = shared >= threshold * (sizes[:, None] + sizes - shared) - 1e-6
                np.fill_diagonal(alike, False)
                if rows.column(1)[0] != rows.column(2)[0]:
                    alike &= own[:, None] != own
                root = local_components(len(node), *np.nonzero(alike))
                yield pa.RecordBatch.from_pydict({"node": node, "links": alike @ copies, "root": node[root]})

    return families.mapInArrow(run, "node long, links long, root long")


def join_similar(
    docs: DataFrame, threshold: float = 0.8, recall: float = 0.999, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Links documents whose sets of five-word shingles have a Jaccard similarity of the threshold or more.

    Words are what stands between ASCII white space.  Returns for each input
    row ``key``, ``component_id`` (the smallest key that links lead to),
    ``n_links`` (other documents linked directly, copies included), ``kept``
    (true for one row of each component, that with the smallest key) and
    ``text_key`` (a hash of the text).  A text of fewer than five words has
    one shingle; null texts and those without words link with nothing.
    Repeated rows are copies of each other.  Other columns are not read.
    ``recall`` is the probability with which a pair just at the threshold is found.
    """
    own = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    kind = own.schema["key"].dataType.simpleString()

    def convert(batch):
        parts = [sign(part) for part in in_parts(texts_of(batch.column(2)), 1_000_000)]
        made = {name: sum((part[name] for part in parts), []) for name in ("n_words", "content", "signature")}
        return {"key": batch.column(0), "text_key": batch.column(1), **made}

    signed = map_batches(
        own, lambda: convert, f"key {kind}, text_key long, n_words long, content binary, signature binary"
    )
    rows = stored(signed.withColumn("row", F.monotonically_increasing_id()), "signatures")
    texts = stored(
        rows.where("n_words > 0").groupBy("content").agg(
            F.min(F.struct("row", "key", "text_key", "n_words")).alias("of"),
            F.count("*").alias("copies"),
            F.min(F.struct(F.col("key").isNull(), "key", "row")).alias("least"),
            F.first("signature").alias("signature"),
        ).select("content", F.col("of.row").alias("node"), "of.key", "of.text_key", "of.n_words", "copies", "least", "signature"),
        "distinct-texts",
    )
    families = _families(texts, threshold, recall)
    members = families.join(texts.select("node", "key", "text_key", "n_words", "copies"), "node")
    sizes = members.groupBy("component").agg(F.count("*").alias("size"), F.sum("n_words").alias("words"))
    members = members.join(sizes, "component").withColumnRenamed("key", "member_key")
    with_text = own.join(
        members.withColumnRenamed("text_key", "member_text"),
        F.col("key").eqNullSafe(F.col("member_key")) & (F.col("text_key") == F.col("member_text")),
    ).dropDuplicates(["node"])
    blocks = F.ceil(F.greatest(F.col("size") / BLOCK_TEXTS, F.col("words") / BLOCK_WORDS))
    dealt = _blocks(with_text, "component", blocks).select("component", "low", "high", "own", "node", "copies", "text")
    compared = stored(_compare(dealt, threshold), "compared")
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    classes = connected(compared.select("node", "root"))
    known = (
        texts.select("content", "node", "copies", "least")
        .join(links, "node", "left")
        .join(classes, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    least = known.groupBy("component").agg(F.min("least").alias("stays"))
    known = known.join(least, "component").select(
        "content", "stays", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links")
    )
    alone = F.col("stays").isNull()
    return rows.join(known, "content", "left").select(
        F.col("key").alias(key),
        F.when(alone, F.col("key")).otherwise(F.col("stays.key")).alias("component_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        (alone | (F.col("row") == F.col("stays.row"))).alias("kept"),
        "text_key",
    )


def drop_similar(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each component, with all its columns."""
    return keep_rows(docs, join_similar(docs, key=key, text=text).where("kept"), key, text)
