"""Quality rules with an isolation forest for what fixed limits miss.

Fixed limits catch the known kinds of junk. The forest looks at the same rule
statistics together: random splits separate an unusual document from all others
after few steps, so a short mean path marks it as an anomaly. How short is too
short is set on labelled rows, so that hardly any good document is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflex.llm.signals import COUNTS, describe

# Isolation trees grow on few rows each, so that odd ones don't hide among others like them.
TREES, SAMPLE = 200, 64

# Steps from 0 to 1 in which an anomaly is given.
GRADES = 10_000

# Share of good labelled documents that the forest may reject.
LOST = 0.005

# ASCII punctuation.
_MARKS = np.r_[33:48, 58:65, 91:97, 123:127]


def statistics(counts: pd.DataFrame, letters: np.ndarray) -> np.ndarray:
    """The rule statistics that the forest splits: means and shares, which don't depend on the length.

    They are word length, symbols, punctuation and words that echo the last one.
    """
    words = np.maximum(counts["n_words"].to_numpy(), 1)
    chars = np.maximum(counts["word_chars"].to_numpy(), 1)
    return np.column_stack(
        [
            chars / words,
            counts["n_symbols"] / chars,
            letters[:, _MARKS].sum(axis=1) / chars,
            counts["n_echoes"] / words,
        ]
    )


def failed(counts: pd.DataFrame) -> pd.Series:
    """The fixed limits: under 20 words, or over 30% of the words in repeated passages."""
    return (counts["n_words"] < 20) | (100 * counts["n_repeat_words"] > 30 * counts["n_words"])


def _usual_path(n: np.ndarray | int) -> np.ndarray:
    """Mean steps of an unsuccessful search in a binary tree of ``n`` points."""
    n = np.maximum(n, 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, n - 1.0)


class Forest:
    """Trees of random splits over ``rows``, kept as flat arrays."""

    def __init__(self, rows: np.ndarray, seed: int = 5) -> None:
        random = np.random.default_rng(seed)
        size = min(SAMPLE, len(rows))
        self.depth = max(1, int(np.ceil(np.log2(max(size, 2)))))
        self.usual = max(float(_usual_path(size)), 1.0)
        self.trees = [self._tree(rows[random.choice(len(rows), size, replace=False)], random) for _ in range(TREES)]

    def _tree(self, rows: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, ...]:
        """Node ``i`` has the children ``2 i + 1`` and ``2 i + 2``; a leaf has the column -1."""
        nodes = 2 ** (self.depth + 1) - 1
        column, at, path = np.full(nodes, -1), np.zeros(nodes), np.zeros(nodes)
        todo = [(0, 0, rows)]
        while todo:
            node, depth, part = todo.pop()
            low, high = (part.min(axis=0), part.max(axis=0)) if len(part) else (np.zeros(1), np.zeros(1))
            varied = np.flatnonzero(high > low)
            if depth == self.depth or not len(varied):
                path[node] = depth + _usual_path(len(part))
                continue
            column[node] = pick = random.choice(varied)
            at[node] = random.uniform(low[pick], high[pick])
            below = part[:, pick] < at[node]
            todo += [(2 * node + 1, depth + 1, part[below]), (2 * node + 2, depth + 1, part[~below])]
        return column, at, path

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row: near 1 for short paths, 0.5 and less for usual ones."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for column, at, path in self.trees:
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(self.depth):
                pick = column[node]
                right = rows[every, pick] >= at[node]
                node = np.where(pick < 0, node, 2 * node + 1 + right)
            total += path[node]
        return np.rint(GRADES * 2 ** (-total / len(self.trees) / self.usual)) / GRADES


def _measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts, letters = describe(batch["text"])
        rows = pd.DataFrame({"doc_id": batch["doc_id"], "row": list(statistics(counts, letters))})
        yield rows[~failed(counts)]


def _grades(rows: DataFrame, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
    """How many bad and how many good ``rows`` have each anomaly, from 0 to ``GRADES``."""

    def graded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                grade = np.rint(GRADES * forest.score(np.stack(batch["row"].to_numpy()))).astype(int)
                yield pd.DataFrame({"quality": batch["quality"], "grade": grade})

    found = np.zeros((2, GRADES + 1), dtype=np.int64)
    for x in rows.mapInPandas(graded, "quality int, grade int").groupBy("quality", "grade").count().collect():
        found[x["quality"], x["grade"]] = x["count"]
    return found[0], found[1]


def fit(docs: DataFrame, labels: DataFrame) -> tuple[Forest, float] | None:
    """A forest grown on labelled documents within the fixed limits, and the anomaly from which one is rejected.

    Each tree draws its rows at random; the limit is set on all labelled
    documents. It is as low as it can be while at most ``LOST`` of the good ones
    fall, and not lower than separates them best from the bad ones. None
    without good labelled documents.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int")).where(
        "doc_id is not null and quality in (0, 1)"
    )
    measured = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(_measured, "doc_id long, row array<double>")
    rows = measured.join(known, "doc_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        drawn = rows.orderBy(F.xxhash64("doc_id"), "doc_id", "quality", "row").limit(TREES * SAMPLE).collect()
        if not drawn:
            return None
        forest = Forest(np.array([x.row for x in drawn]))
        bad, good = _grades(rows, forest)
    finally:
        rows.unpersist()
    if not good.any():
        return None
    usual, odd = np.cumsum(good), np.cumsum(bad)
    limit = np.searchsorted(usual, min(usual[-1] - 1, int(np.ceil(usual[-1] * (1 - LOST)))), side="right")
    if odd[-1]:
        tried = np.append(np.flatnonzero(bad[limit + 1 :]) + limit + 1, limit)
        limit = tried[np.argmax((odd[-1] - odd[tried]) / odd[-1] - (usual[-1] - usual[tried]) / usual[-1])]
    return forest, float(limit / GRADES)


def judge(docs: DataFrame, fitted: tuple[Forest, float] | None) -> DataFrame:
    """The rule counts of every row of ``docs`` (``doc_id``, ``text``) and whether it is kept.

    ``base_failed`` marks texts under 20 words or with over 30% of their words
    in repeated passages. Others are kept unless the forest finds them more
    unusual than its limit (``anomaly``); without a forest they are kept. A null
    text counts as an empty one. Repeated rows are judged each; other columns
    are ignored.
    """

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts, letters = describe(batch["text"])
            out = pd.concat([batch[["doc_id"]].reset_index(drop=True), counts[COUNTS]], axis=1)
            out["base_failed"] = failed(counts)
            out["anomaly"] = fitted[0].score(statistics(counts, letters)) if fitted else 0.0
            out["kept"] = ~out["base_failed"] & (out["anomaly"] <= (fitted[1] if fitted else 1.0))
            yield out

    columns = ", ".join(f"{x} long" for x in COUNTS)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        judged, f"doc_id long, {columns}, base_failed boolean, anomaly double, kept boolean"
    )
