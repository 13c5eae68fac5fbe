"""Joins against small configuration tables.

A side is broadcast only after its row count has been checked against a
bound; above the bound the join is left to Spark's planner (sort-merge or
shuffled hash join, re-planned at run time by adaptive execution).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a configuration table may have to be broadcast.
MAX_BROADCAST_ROWS = 100_000


def join_small(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
               max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` to ``small`` on ``on``, broadcasting ``small`` when it is proven small."""
    # limit(max_rows + 1) bounds the work of the check itself.
    size = small.limit(max_rows + 1).count()
    side = F.broadcast(small) if size <= max_rows else small
    return big.join(side, on, how)
