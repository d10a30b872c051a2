"""Exact nearest vectors by inner product with a vector-approximation file.

1. Components become small integers, and equal vectors one entry that knows its
   smallest ids; more ids than the result is long can't matter.
2. Every entry is approximated by one byte per component, the cell it lies in.
   Blocks of queries meet blocks of cells: each cell gives a lower and an upper
   bound for the score, and what can't reach the best lower bounds is dropped.
3. The exact vectors of all remaining entries are read at once and scored. One
   filter by the best lower bounds stands in for reading them in the order of
   their upper bounds: the result is the same, only more vectors are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridflex.llm.tables import kept

SCALE = 64

# Cells per component: one byte.
CELLS = 256

# Vectors in a block. A block of queries and one of cells are one task's work.
QUERIES, VECTORS = 2_048, 16_384


def _entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The vectors that take part, as integers, with the largest component for the width of the cells."""
    for batch in batches:
        rows = []
        for vec_id, vector in zip(batch["vec_id"], batch["embedding"]):
            if vector is None or pd.isna(vec_id):
                continue
            vector = np.asarray(vector, dtype=np.float64)
            if len(vector) and np.isfinite(vector).all():
                whole = np.floor(SCALE * vector)
                rows.append((vec_id, len(whole), whole.astype("<i4").tobytes(), int(np.abs(whole).max())))
        yield pd.DataFrame(rows, columns=["vec_id", "size", "vector", "reach"])


def _whole(packed: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(packed), dtype="<i4").reshape(len(packed), -1).astype(np.float64)


def _bounded(width: int, k: int):
    """Compares one block of queries with one of cells and keeps what can be among the best."""

    def bounds(queries: pd.DataFrame, cells: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "entry", "least", "most"]
        if queries.empty or cells.empty:
            return pd.DataFrame(columns=columns).astype("int64")
        wanted = _whole(queries["vector"])
        low = (np.frombuffer(b"".join(cells["cells"]), dtype=np.uint8).reshape(len(cells), -1) - CELLS / 2) * width
        high = low + width - 1
        up, down = np.maximum(wanted, 0), np.minimum(wanted, 0)
        least = up @ low.T + down @ high.T
        most = up @ high.T + down @ low.T
        # One more than asked for, as a query isn't its own neighbour.
        n = min(k + 1, len(cells))
        enough = np.partition(least, -n, axis=1)[:, -n] if n == k + 1 else np.full(len(queries), -np.inf)
        i, j = np.nonzero(most >= enough[:, None])
        found = (queries["vec_id"].to_numpy()[i], cells["entry"].to_numpy()[j], least[i, j], most[i, j])
        return pd.DataFrame(dict(zip(columns, found))).astype("int64")

    return bounds


def _scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        score = np.einsum("ij,ij->i", _whole(batch["wanted"]), _whole(batch["vector"])) if len(batch) else []
        yield batch[["query_id", "entry"]].assign(score=np.asarray(score, dtype="int64"))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` best other rows for every row of ``vectors`` (``vec_id``, ``embedding``) that ``is_query`` selects.

    Components count as ``floor(64 * x)``; the score is the inner product.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go
    to the smaller id, and there are fewer rows if there are fewer vectors.
    Null vectors and those that are empty or hold null or non-finite components
    take no part, nor do rows without an id. Only vectors of equal length are
    compared. Ids are expected to be unique; other columns are ignored.
    Components must stay below 2**31 and scores below 2**53 to be exact.
    """
    rows = kept(
        vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInPandas(
            _entries, "vec_id long, size int, vector binary, reach int"
        )
    )
    most = rows.agg(F.max("reach")).first()[0] or 0
    width = 2 * most // (CELLS - 1) + 1
    # The smallest ids of equal vectors, first within a part of them, so that no vector's copies meet in one task.
    part = F.pmod(F.xxhash64("vec_id"), F.lit(64))
    first = Window.partitionBy("vector", "part").orderBy("vec_id")
    again = Window.partitionBy("vector").orderBy("vec_id")
    ids = (
        rows.withColumn("part", part)
        .withColumn("place", F.row_number().over(first))
        .where(F.col("place") <= k + 1)
        .withColumn("place", F.row_number().over(again))
        .where(F.col("place") <= k + 1)
        .groupBy("vector", "size")
        .agg(F.min("vec_id").alias("entry"), F.collect_list("vec_id").alias("ids"))
    )
    entries = kept(ids)
    queries = rows.where(is_query).select("vec_id", "size", "vector")
    query_blocks = max(1, -(-queries.count() // QUERIES))
    cell_blocks = max(1, -(-entries.count() // VECTORS))

    def dealt(df: DataFrame, key: str, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row once for every block of the other side."""
        return df.withColumn(own, F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        )

    def to_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cells = [(np.frombuffer(x, "<i4") // width + CELLS // 2).astype(np.uint8).tobytes() for x in batch["vector"]]
            yield batch[["entry", "size"]].assign(cells=cells)

    cells = entries.select("entry", "size", "vector").mapInPandas(to_cells, "entry long, size int, cells binary")
    keys = ["size", "query_block", "cell_block"]
    left = dealt(queries, "vec_id", "query_block", query_blocks, "cell_block", cell_blocks).groupBy(*keys)
    right = dealt(cells, "entry", "cell_block", cell_blocks, "query_block", query_blocks).groupBy(*keys)
    bounds = kept(
        left.cogroup(right).applyInPandas(_bounded(width, k), "query_id long, entry long, least long, most long")
    )
    by_least = Window.partitionBy("query_id").orderBy(F.desc("least"))
    certain = (
        bounds.withColumn("place", F.row_number().over(by_least))
        .withColumn("enough", F.min(F.when(F.col("place") == k + 1, F.col("least"))).over(Window.partitionBy("query_id")))
        .where(F.col("enough").isNull() | (F.col("most") >= F.col("enough")))
        .select("query_id", "entry")
    )
    scored = (
        certain.join(entries.select("entry", "vector"), "entry")
        .join(queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("wanted")), "query_id")
        .mapInPandas(_scores, "query_id long, entry long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        scored.join(entries.select("entry", F.explode("ids").alias("vec_id")), "entry")
        .where("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
