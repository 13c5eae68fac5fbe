"""Mixing sources to target weights by capped water-filling.

Every source gets a share of all words by its weight, but no more than a
number of epochs of what it has; what is cut off goes to the others by
weight until none is above its cap.  Documents are then repeated whole, as
often as their source's target allows, and once more for a seeded part of
them, with a fraction of a repetition at the edge of that part.  Where the
texts themselves are needed, whole documents are taken at the edge as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.session import stored

SLICES = 4096  # seeded slices of a source; those at the edge are taken in part
MOST_BROADCAST = 50_000  # sources; one row of about 100 bytes each

WORD = r"[^\x20\x09-\x0D]+"


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (1.0, 2.0, 3.0),
    epochs: float = 3.0,
    seed: int = 17,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    whole_documents: bool = False,
) -> DataFrame:
    """Adds to every document how many of its words the mix takes.

    ``weights`` go to the sources in code point order, null last, and repeat.
    Adds ``size`` (words of the text; null: 0), ``source_size``, ``target``
    (of its source) and ``taken``: the document's words times its whole
    repetitions, and for some documents a part of one more.  A source's taken
    words differ from its target by rounding only.  The choice depends on
    key and seed alone; rows with the same key are treated alike.  Sources
    without words have a target of 0.  Columns of ``docs`` with the added
    names are replaced.

    With ``whole_documents`` no document is taken in part: those at the edge
    follow in a finer seeded order, by key and text, while they fit.  A source
    then falls short of its target by less than its next document.
    """
    size = _size(F.col(text))
    part = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(SLICES))
    slices = stored(
        docs.select(F.col(source).alias("mix_source"), size.alias("words"), part.alias("slice"))
        .groupBy("mix_source", "slice")
        .agg(F.sum("words").alias("words")),
        "mix-slices",
    )
    plan = _plan(slices, weights, epochs)
    if whole_documents:
        texts = docs.select(
            F.col(source).alias("own_source"), F.col(key).alias("key"), F.col(text).alias("text"), part.alias("slice")
        )
        plan = _with_last(plan, texts, seed)
    own = [name for name in docs.columns if name not in ("size", "source_size", "target", "taken")]
    doc = F.struct(*own) if own else F.struct(F.lit(1))
    sized = docs.select(
        doc.alias("doc"), F.col(source).alias("own_source"), size.alias("size"), part.alias("slice"),
        *([_order(F.col(key), F.col(text), seed).alias("order")] if whole_documents else []),
    )
    at_edge = F.round(F.col("size") * F.col("edge_share"))
    if whole_documents:
        at_edge = F.when(F.col("order") <= F.col("last"), F.col("size"))
    extra = F.when(F.col("slice") < F.col("edge"), F.col("size")).when(
        F.col("slice") == F.col("edge"), at_edge
    )
    taken = F.col("size") * F.col("whole") + F.coalesce(extra, F.lit(0))
    return sized.join(plan, F.col("own_source").eqNullSafe(F.col("mix_source"))).select(
        "doc.*", "size", "source_size", "target", taken.cast("long").alias("taken")
    )


def _size(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _order(key: Column, text: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), key, text)


def _in_turn(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Adds the ``turn`` of each source in the repeating weights, and its ``weight``."""
    ordered = stored(
        sizes.orderBy(F.col("mix_source").asc_nulls_last()).withColumn("place", F.monotonically_increasing_id()),
        "mix-sources",
    )
    part, row = F.shiftright("place", 33), F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    counts = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("sources"))
    before = F.sum("sources").over(Window.orderBy("part")) - F.col("sources")  # one row for each partition
    starts = F.broadcast(counts.select("part", before.alias("start")))
    turn = ((F.col("start") + row) % len(weights)).cast("int")
    weight = F.element_at(F.array(*(F.lit(float(one)) for one in weights)), F.col("turn") + 1)
    numbered = ordered.join(starts, part == F.col("part")).withColumn("turn", turn)
    return numbered.select("mix_source", "source_size", "turn", weight.alias("weight"))


def water_level(sources: DataFrame, weights: Sequence[float], epochs: float) -> float:
    """The words for each unit of weight at which all sources together hold as many words as before.

    Each pass clamps the sources that the level so far fills, and shares what
    they leave among the others; it ends when no further source is full.
    Passes add up whole numbers only, so reruns agree to the last bit.
    """
    level = 0.0
    while True:
        full = F.col("weight") * F.lit(level) >= F.col("source_size") * F.lit(float(epochs))
        total, clamped, *free = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(full, F.col("source_size")).otherwise(0)),
            *(F.count_if(~full & (F.col("turn") == turn)) for turn in range(len(weights))),
        ).first()
        weight = sum(one * count for one, count in zip(weights, free))
        if not weight or (total - epochs * clamped) / weight <= level:
            return level
        level = (total - epochs * clamped) / weight


def fill_targets(sizes: DataFrame, weights: Sequence[float], epochs: float = 3.0) -> DataFrame:
    """Shares the sum of all sizes by weight, no source above ``epochs`` times its size.

    ``sizes`` has one row for each source: mix_source and source_size.  Adds ``target``.
    """
    sources = stored(_in_turn(sizes, weights), "mix-weights")
    level = water_level(sources, weights, epochs)
    target = F.least(F.col("weight") * F.lit(level), F.col("source_size") * F.lit(float(epochs)))
    return sources.select("mix_source", "source_size", target.alias("target"))


def _small(plan: DataFrame) -> DataFrame:
    return F.broadcast(plan) if plan.count() <= MOST_BROADCAST else plan


def _plan(slices: DataFrame, weights: Sequence[float], epochs: float) -> DataFrame:
    """Per source: its target, whole repetitions, and the slice where the extra one ends."""
    sizes = slices.groupBy("mix_source").agg(F.sum("words").alias("source_size"))
    whole = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)) + 1e-9).cast("int")
    planned = (
        fill_targets(sizes, weights, epochs)
        .withColumn("whole", whole)
        .withColumn("extra", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")))
    )
    planned = _small(stored(planned, "mix-targets"))
    # At most SLICES rows for each source.
    before = F.sum("words").over(Window.partitionBy("mix_source").orderBy("slice")) - F.col("words")
    edges = (
        slices.withColumn("before", before)
        .join(planned.withColumnRenamed("mix_source", "name"), F.col("mix_source").eqNullSafe(F.col("name")))
        .where("before <= extra and extra < before + words")
        .withColumn("edge_words", F.col("extra") - F.col("before"))
        .select("name", F.col("slice").alias("edge"), "edge_words", (F.col("edge_words") / F.col("words")).alias("edge_share"))
    )
    plan = planned.join(edges, F.col("mix_source").eqNullSafe(F.col("name")), "left").drop("name", "extra")
    return _small(stored(plan, "mix-plan"))


def _with_last(plan: DataFrame, docs: DataFrame, seed: int) -> DataFrame:
    """Adds to each source the ``last`` document of its edge slice, in seeded order, that still fits its target."""
    edge = docs.join(plan, F.col("own_source").eqNullSafe(F.col("mix_source")) & (F.col("slice") == F.col("edge")))
    order = _order(F.col("key"), F.col("text"), seed).alias("order")
    words = edge.groupBy("own_source", "edge_words", order).agg(F.sum(_size(F.col("text"))).alias("words"))
    # One slice of each source; words are whole numbers, targets may be off by rounding.
    upto = F.sum("words").over(Window.partitionBy("own_source").orderBy("order"))
    fits = words.withColumn("upto", upto).where("upto <= edge_words + 1e-3")
    last = fits.groupBy("own_source").agg(F.max("order").alias("last"))
    plan = plan.join(last, F.col("mix_source").eqNullSafe(F.col("own_source")), "left").drop("own_source")
    return _small(stored(plan, "mix-plan"))


def repeat_documents(mixed: DataFrame, text: str = "text") -> DataFrame:
    """Writes out a mix: each document as often as it was taken, the last time perhaps in part.

    A part is the leading words of the text.  Documents without taken words
    are left out, and the columns that mixing added are dropped.
    """
    added = ("size", "source_size", "target", "taken")
    size, taken = F.col("doc.size"), F.col("doc.taken")
    last = (F.ceil(taken / size) - 1).cast("int")
    words = F.least(size, taken - F.col("repetition") * size)
    whole = F.col(f"doc.`{text}`")
    written = F.when(words < size, leading_words(whole, words)).otherwise(whole).alias(text)
    return (
        mixed.where("taken > 0")
        .select(F.struct("*").alias("doc"))
        .select("doc", F.explode(F.sequence(F.lit(0), last)).alias("repetition"))
        .select(*(written if name == text else F.col(f"doc.`{name}`") for name in mixed.columns if name not in added))
    )


def mixed_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Whole documents repeated or left out as ``mix_sources`` decides, with all their own columns.

    Null and empty texts hold no words and are left out; rows with the same
    key and text are treated alike.  Columns may have any names.
    """
    names = {name: f"column_{i}" for i, name in enumerate(docs.columns)}
    renamed = docs.toDF(*names.values())
    mixed = mix_sources(renamed, key=names[key], text=names[text], source=names[source], whole_documents=True)
    return repeat_documents(mixed, names[text]).toDF(*docs.columns)


def leading_words(text: Column, count: Column) -> Column:
    """The text up to the end of so many words."""
    pieces = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(pieces, F.lit(1), count.cast("int")), "")
