"""Removes lines that many sites share.

Each distinct line gets a HyperLogLog sketch of the sites it stands on.  The
sketches merge in Spark's aggregation, so a line that stands in a third of
all documents costs one small sketch per task.  Only for lines whose
estimate is near the threshold are the sites counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import stored

SKETCH_BITS = 8  # 256 registers: a standard error of 6.5 %
NEAR = 0.3  # estimates within this share of the threshold are counted exactly


def shared_lines(lines: DataFrame, least_sites: int) -> DataFrame:
    """The lines (column ``line``) that stand on at least so many distinct sites (``site``)."""
    estimates = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites")
    )
    estimates = stored(estimates.where(F.col("sites") >= least_sites * (1 - NEAR)), "line-spread")
    sure = F.col("sites") >= least_sites * (1 + NEAR)
    counted = (
        lines.join(estimates.where(~sure), "line", "left_semi")
        .distinct()
        .groupBy("line")
        .count()
        .where(F.col("count") >= least_sites)
    )
    return estimates.where(sure).select("line").union(counted.select("line"))


def remove_shared_lines(
    docs: DataFrame, least_sites: int = 10, site: str = "source", text: str = "text"
) -> DataFrame:
    """All columns of ``docs``, with the lines gone that stand on ``least_sites`` or more sites.

    Lines are compared without white space around them; blank lines stay.  A
    null site counts for no line.  Null texts stay null, and a text may become
    empty.  Adds ``n_lines`` and ``n_removed``; columns of these names are
    replaced.  Repeated rows are each cleaned.
    """
    def trimmed(line):
        return F.xxhash64(F.regexp_replace(line, r"^\s+|\s+$", ""))

    blank = F.xxhash64(F.lit(""))
    split = F.split(F.coalesce(text, F.lit("")), "\n")
    own_text = F.xxhash64(text)
    lines = stored(
        docs.select(
            F.col(site).cast("string").alias("site"),
            own_text.alias("own_text"),
            F.explode(F.array_distinct(F.transform(split, trimmed))).alias("line"),
        ).where(F.col("line") != blank),
        "lines",
    )
    shared = stored(shared_lines(lines.where("site is not null").select("line", "site"), least_sites), "shared-lines")
    hits = (
        lines.select("own_text", "line")
        .join(shared, "line", "left_semi")
        .groupBy("own_text")
        .agg(F.collect_set("line").alias("shared"))
    )
    kept = [name for name in docs.columns if name not in ("n_lines", "n_removed")]
    found = docs.select(F.struct(*kept).alias("doc"), own_text.alias("own_text")).join(hits, "own_text", "left")
    whole = F.split(F.col(f"doc.{text}"), "\n")
    clean = F.filter(whole, lambda line: ~F.array_contains("shared", trimmed(line)))
    left = F.when(F.col("shared").isNull(), whole).otherwise(clean)
    is_null = F.col(f"doc.{text}").isNull()
    return found.withColumn("left", left).select(
        *(F.array_join("left", "\n").alias(name) if name == text else F.col(f"doc.`{name}`") for name in kept),
        F.when(is_null, 0).otherwise(F.size(whole)).alias("n_lines"),
        F.when(is_null, 0).otherwise(F.size(whole) - F.size("left")).alias("n_removed"),
    )
