"""Document fingerprints that can be added up.

A fingerprint is the sum of one wide vector for each paragraph, every number
modulo a power of two.  The order of paragraphs therefore doesn't matter, and
a paragraph put in or taken out changes a fingerprint by its own: no other
text is read again (:func:`with_paragraphs`, :func:`without_paragraphs`).

The vector has two kinds of numbers.  Those from the paragraph's SHA-256 make
fingerprints equal only where the same paragraphs occur equally often.  Those
from its phrases count, for each bit, the phrases whose hash has it: texts that
share many phrases have similar counts (:func:`likeness`).

All functions are column expressions, so a fingerprint needs no shuffle.
"""

from __future__ import annotations

import sys

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIGEST_NUMBERS, DIGEST_BITS = 8, 32
# Three counts share a long, each with a bit to spare that takes the carry.
COUNT_BITS, STRIDE, SHARING = 20, 21, 3
COUNTS = STRIDE * SHARING
ONE_EACH = sum(1 << (STRIDE * i) for i in range(SHARING))
ALL_BITS = ONE_EACH * ((1 << COUNT_BITS) - 1)
# A few words within a line, up to one with a certain last letter, so that phrases
# after a change are those from before it.  Where there is none, 64 characters.
PHRASE = r".{1,64}?(?:[nst](?=\s)|$)|.{1,64}"

RANGE_ROWS, MOST_RANGES = 20_000, 100_000


def _whole(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def _sums(number: int, values: Column, of, mask: int) -> Column:
    """An array of ``number`` sums over an array of values, each within ``mask``."""
    names = [f"s{i}" for i in range(number)]
    start = F.struct(*[F.lit(0).cast("bigint").alias(name) for name in names])
    return F.aggregate(
        values, start,
        lambda total, x: F.struct(*[(total[name] + of(x, i)).bitwiseAND(F.lit(mask)).alias(name) for i, name in enumerate(names)]),
        lambda total: F.array(*[total[name] for name in names]),
    )


def fingerprint(text: str | Column) -> Column:
    """A text's fingerprint: an array of longs.

    Paragraphs end at line feeds; empty ones count too.  Null is the empty
    text.  Texts with the same paragraphs in another order are equal.
    """
    text = F.coalesce(_whole(text), F.lit(""))
    paragraphs = F.split(text, "\n")
    digests = F.transform(paragraphs, lambda p: F.sha2(F.encode(p, "UTF-8"), 256))
    digits = DIGEST_BITS // 4
    exact = _sums(
        DIGEST_NUMBERS, digests,
        lambda digest, i: F.conv(F.substring(digest, 1 + i * digits, digits), 16, 10).cast("bigint"),
        (1 << DIGEST_BITS) - 1,
    )

    phrases = F.regexp_extract_all(text, F.lit(PHRASE), F.lit(0))
    hashes = F.transform(phrases, lambda phrase: F.xxhash64(phrase))
    counts = _sums(
        STRIDE, hashes, lambda phrase, i: F.shiftrightunsigned(phrase, i).bitwiseAND(F.lit(ONE_EACH)), ALL_BITS
    )
    size = F.array(F.size(hashes).cast("bigint").bitwiseAND(F.lit((1 << COUNT_BITS) - 1)))
    return F.concat(exact, counts, size)


def _combine(a: str | Column, b: str | Column, sign: int) -> Column:
    masks = [(1 << DIGEST_BITS) - 1] * DIGEST_NUMBERS + [ALL_BITS] * STRIDE + [(1 << COUNT_BITS) - 1]
    spare = [(1 << DIGEST_BITS)] * DIGEST_NUMBERS + [ONE_EACH << COUNT_BITS] * STRIDE + [1 << COUNT_BITS]
    a, b = _whole(a), _whole(b)
    return F.array(*[
        (a[i] + b[i] if sign > 0 else a[i].bitwiseOR(F.lit(spare[i])) - b[i]).bitwiseAND(F.lit(mask))
        for i, mask in enumerate(masks)
    ])


def with_paragraphs(known: str | Column, added: str | Column) -> Column:
    """The fingerprint of a text after paragraphs with the fingerprint ``added`` were put in anywhere."""
    return _combine(known, added, 1)


def without_paragraphs(known: str | Column, removed: str | Column) -> Column:
    """The fingerprint of a text after paragraphs with the fingerprint ``removed`` were taken out."""
    return _combine(known, removed, -1)


def _leaning(known: Column) -> Column:
    """For each bit, by how many more phrases have it than lack it."""
    size = known[DIGEST_NUMBERS + STRIDE]
    half, whole = 1 << (COUNT_BITS - 1), (1 << COUNT_BITS) - 1
    counts = [
        F.shiftrightunsigned(known[DIGEST_NUMBERS + i], STRIDE * j).bitwiseAND(F.lit(whole))
        for i in range(STRIDE) for j in range(SHARING)
    ]
    return F.array(*[((count * 2 - size + half).bitwiseAND(F.lit(whole)) - half).cast("double") for count in counts])


def likeness(a: str | Column, b: str | Column) -> Column:
    """How alike two texts are by their phrases, from 0 to 1, where 1 means equal fingerprints.

    Estimates the cosine of their phrase counts, with a standard error of about 0.13.
    """
    a, b = _whole(a), _whole(b)

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda u, v: u * v), F.lit(0.0), lambda total, z: total + z)

    sides = F.struct(_leaning(a).alias("a"), _leaning(b).alias("b"))
    cosine = F.transform(
        F.array(sides), lambda s: F.try_divide(dot(s["a"], s["b"]), F.sqrt(dot(s["a"], s["a"]) * dot(s["b"], s["b"])))
    )[0]
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.coalesce(cosine, F.lit(0.0)), F.lit(0.999999))))


def as_text(known: str | Column) -> Column:
    """A fingerprint as a string of hexadecimal digits."""
    known = _whole(known)
    return F.lower(F.concat(*[F.lpad(F.hex(known[i]), 8 if i < DIGEST_NUMBERS else 16, "0") for i in range(DIGEST_NUMBERS + STRIDE + 1)]))


def with_next(docs: DataFrame, key: str, *columns: str) -> DataFrame:
    """Adds ``next``: some columns of the row with the next lower key; after the lowest comes the highest.

    Equal keys follow each other by ``columns``; null keys come last.  Rows are
    dealt out by ranges of keys that hold about as many rows each, and the
    first row of a range also goes to the range before it.  Each row is thus
    shuffled once, and no task gets more than its range.
    """
    placed = docs.withColumn("_place", F.coalesce(-F.col(key).cast("double"), F.lit(sys.float_info.max)))
    count, first = placed.agg(F.count("*"), F.min("_place")).first()
    ranges = min(count // RANGE_ROWS + 1, MOST_RANGES)
    found = placed.agg(F.percentile_approx("_place", [i / ranges for i in range(ranges)], 20 * ranges)).first()[0]
    cuts = sorted({first, *found}) if count else [0.0]
    dealt = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol="_place", outputCol="_range")
    own, opens = F.col("_range").cast("int"), F.lit(cuts)[F.col("_range").cast("int") - 1] == F.col("_place")
    before = F.when(own == 1, len(cuts)).otherwise(own - 1)
    stays = F.struct(own.alias("range"), F.lit(False).alias("guest"))
    visits = F.struct(before.alias("range"), F.lit(True).alias("guest"))
    placed = dealt.transform(placed).withColumn(
        "_dealt", F.explode(F.when(opens, F.array(stays, visits)).otherwise(F.array(stays)))
    )
    order = Window.partitionBy("_dealt.range").orderBy("_dealt.guest", "_place", F.desc_nulls_last(key), *columns)
    following = F.lead(F.struct(*columns)).over(order)
    return placed.withColumn("next", following).where("not _dealt.guest").drop("_place", "_range", "_dealt")
