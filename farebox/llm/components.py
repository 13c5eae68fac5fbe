"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import stored


def connected(links: DataFrame) -> DataFrame:
    """The component of every linked node: its smallest node.

    ``links`` has two columns of node numbers (long).  Each step lets every
    node follow its smallest neighbour, and that one's, and merges the nodes
    that meet; what is left of the graph shrinks until no link remains.  All
    steps are aggregations and joins over written tables.  Returns ``node``
    and ``component``; nodes without a link to another are missing.
    """
    a, b = links.columns
    links = links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where("a < b").distinct()
    links = stored(links, "links")
    found = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        # Written first, so that Spark can split the many nodes that follow one.
        follow = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(
            F.col("a").alias("node"), F.least("a", "b").alias("to")
        ), "components")
        follow = stored(_jump(_jump(follow)), "components")
        if found is None:
            found = follow.select("node", F.col("to").alias("component"))
        else:
            moved = follow.withColumnRenamed("node", "component")
            found = found.join(moved, "component", "left").select(
                "node", F.coalesce("to", "component").alias("component")
            )
        found = stored(found, "components")
        ends = follow.select(F.col("node").alias("a"), F.col("to").alias("from_a"))
        links = links.join(ends, "a").join(ends.toDF("b", "from_b"), "b").select(
            F.least("from_a", "from_b").alias("a"), F.greatest("from_a", "from_b").alias("b")
        )
        links = stored(links.where("a < b").distinct(), "links")
    return links.toDF("node", "component") if found is None else found


def _jump(follow: DataFrame) -> DataFrame:
    """Each node follows where the node that it follows goes."""
    return follow.join(follow.toDF("to", "further"), "to").select("node", F.col("further").alias("to"))


def local_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes the smallest node that it is linked with, in one task."""
    label = np.arange(size)
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label != (further := label[label])).any():
            label = further
        open_ = label[a] != label[b]
        a, b = a[open_], b[open_]
    return label
