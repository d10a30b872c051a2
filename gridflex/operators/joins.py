"""Size-checked broadcast joins.

A broadcast hash join avoids shuffling the large side, but only a side with a
known bound may be broadcast. ``join_small`` counts at most ``max_rows + 1``
rows of the small side (a cheap, limit-bounded job) and broadcasts it only if
it fits; otherwise it falls back to a plain join, which Spark plans as a
shuffle (sort-merge) join and adaptive execution can still re-plan, including
its skew-join splitting of hot partitions.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default upper bound on rows broadcast to every executor.
DEFAULT_MAX_ROWS = 2_000_000


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def small(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows, else unchanged.

    The checked table is cached while it is counted, so the broadcast reuses
    the rows instead of computing the table a second time; a table that turns
    out too large is released and joined by shuffle instead. Cached blocks
    lost with an executor are recomputed from the plan.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    if fits(cached, max_rows):
        return F.broadcast(cached)
    cached.unpersist()
    return df


def join_small(big: DataFrame, dim: DataFrame, on, how: str = "inner", max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Join ``big`` to ``dim``, broadcasting ``dim`` only when its size is within ``max_rows``."""
    return big.join(small(dim, max_rows), on, how)
