"""A quality score learned from trusted documents and unlabelled web text.

Bad documents are too varied to label well, so the model sees only positives
and unlabelled text, which mixes good and bad in an unknown share. It minimises
the non-negative unbiased risk: what unlabelled text costs as negatives, less
what its good part would cost, never below zero.

All documents take part. Their features are stored once, and every Newton step
adds up a slope and a curvature over them. The share of good text is estimated
from the scores: among the best ones there is hardly any bad text, so there the
share of all documents to the share of the trusted ones comes down to it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflex.llm.signals import describe
from gridflex.llm.tables import kept
from gridflex.operators.joins import join_small

# Newton steps of a fit, and how strongly large weights are held back.
STEPS, DECAY = 8, 1e-2

# Texts that a task describes at a time.
TEXTS = 500

# Tasks in which partial sums meet before they reach the driver.
MEETING = 16

# The share of good text that is assumed before it is estimated, and the least share of trusted documents it is judged by.
FIRST_PRIOR, LEAST_TRUSTED = 0.5, 0.8

# Trusted documents whose ids may be broadcast; beyond it they are joined by shuffle.
BROADCAST_IDS = 1_000_000


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: every third, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def features(texts: pd.Series) -> np.ndarray:
    """One row per text: how often each ASCII character and others occur, word length and repetition."""
    return np.vstack([_features(texts[i : i + TEXTS]) for i in range(0, max(len(texts), 1), TEXTS)])


def _features(texts: pd.Series) -> np.ndarray:
    counts, letters = describe(texts)
    size = np.maximum(letters.sum(axis=1, keepdims=True), 1)
    words = np.maximum(counts["n_words"].to_numpy(), 1)
    shares = np.sqrt(np.hstack([letters[:, :128], letters[:, 128:].sum(axis=1, keepdims=True)]) / size)
    more = [
        counts["word_chars"] / words / 10,
        np.log1p(counts["n_words"]) / 10,
        counts["n_repeat_words"] / words,
        np.minimum(10 * counts["n_dup_lines"] / words, 1),
        np.minimum(counts["n_symbols"] / words, 1),
        counts["n_echoes"] / words,
    ]
    return np.column_stack([shares, *more]).astype(np.float32)


class Model:
    """A linear model of features standardised by their ``mean`` and ``spread``."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray) -> None:
        self.mean, self.scale = mean, spread + 0.01
        self.weights = np.zeros(len(mean) + 1)

    def inputs(self, rows: np.ndarray) -> np.ndarray:
        return np.column_stack([np.clip((rows - self.mean) / self.scale, -8, 8), np.ones(len(rows))])

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance of each document to be good."""
        return 1 / (1 + np.exp(-np.clip(self.inputs(rows) @ self.weights, -30, 30)))


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.drop(columns="text").assign(features=[x.tobytes() for x in features(batch["text"])])


def _total(rows: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``measure(features, trusted)`` over all ``rows``, added up in tasks and in a few tasks again."""

    def added(parts: Iterator[np.ndarray]) -> Iterator[pd.DataFrame]:
        total = None
        for part in parts:
            total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"total": [total.astype(float).tobytes()]})

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        full = (x for x in batches if len(x))
        stacked = ((np.frombuffer(b"".join(x["features"]), np.float32).reshape(len(x), -1), x["trusted"]) for x in full)
        return added(measure(some.astype(float), trusted.to_numpy(bool)) for some, trusted in stacked)

    def met(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return added(np.frombuffer(x) for batch in batches for x in batch["total"])

    sums = rows.mapInPandas(measured, "total binary").repartition(MEETING).mapInPandas(met, "total binary").collect()
    return sum(np.frombuffer(x.total) for x in sums)


def _moments(rows: np.ndarray, trusted: np.ndarray) -> np.ndarray:
    return np.concatenate([[len(rows), trusted.sum()], rows.sum(axis=0), (rows**2).sum(axis=0)])


def _minimised(model: Model, rows: DataFrame, prior: float) -> Model:
    """``model`` with the weights of the least risk if a share of ``prior`` of all documents is good.

    A logistic loss costs a document ``log(1 + e^z)`` if it is called bad, and
    ``z`` less if it is called good. A step that raises the risk or makes the
    cost of bad documents negative is halved.
    """
    size, best, least = len(model.weights), model.weights, np.inf
    step = np.zeros(size)
    for _ in range(STEPS):
        model.weights = best + step

        def measure(some: np.ndarray, trusted: np.ndarray) -> np.ndarray:
            inputs = model.inputs(some)
            z, chance = inputs @ model.weights, model.score(some)
            cost = np.logaddexp(0, z)
            curvature = (inputs * (chance * (1 - chance))[:, None]).T @ inputs
            sums = [len(some), trusted.sum(), cost.sum(), cost[trusted].sum()]
            return np.concatenate([sums, inputs[trusted].sum(axis=0), chance @ inputs, curvature.ravel()])

        (n, n_trusted, cost, trusted_cost), sums = np.split(_total(rows, measure), [4])
        good, slope, curvature = np.split(sums, [size, 2 * size])
        good = good / n_trusted
        risk = cost / n - prior * good @ model.weights + DECAY / 2 * model.weights @ model.weights
        if risk > least or cost / n < prior * trusted_cost / n_trusted:
            step = step / 2
            continue
        best, least = model.weights, risk
        slope = slope / n - prior * good + DECAY * best
        step = -np.linalg.solve(curvature.reshape(size, size) / n + DECAY * np.eye(size), slope)
    model.weights = best
    return model


def _prior(model: Model, rows: DataFrame) -> float:
    """The share of good documents: the least ratio of all to trusted documents above any score."""
    edges = np.linspace(0, 1, 1001)

    def measure(some: np.ndarray, trusted: np.ndarray) -> np.ndarray:
        scores = model.score(some)
        return np.concatenate([np.histogram(x, edges)[0] for x in (scores, scores[trusted])])

    above = [np.cumsum(x[::-1]) / x.sum() for x in np.split(_total(rows, measure), 2)]
    enough = above[1] >= LEAST_TRUSTED
    return float(np.clip((above[0][enough] / above[1][enough]).min(), 0.01, 0.99))


def fit(docs: DataFrame, labels: DataFrame) -> Model | None:
    """The model for ``docs``, or None if there are no trusted documents.

    Trusted are the rows of ``labels`` (``doc_id``, ``quality``) with quality 1
    that aren't held out; no other label is read. All documents are the
    unlabelled text, those without an id too, each row once.
    """
    trusted = labels.select(F.col("doc_id").cast("long").alias("_id")).where(
        (F.col("quality") == 1) & ~held_out(F.col("_id"))
    ).distinct().withColumn("trusted", F.lit(True))
    described = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(_packed, "doc_id long, features binary")
    rows = kept(
        join_small(described, trusted, F.col("doc_id") == F.col("_id"), "left", BROADCAST_IDS).select(
            "features", F.coalesce("trusted", F.lit(False)).alias("trusted")
        )
    )
    sums = _total(rows, _moments)
    if not np.any(sums) or not sums[1]:
        return None
    mean, squares = np.split(sums[2:] / sums[0], 2)
    model = _minimised(Model(mean, np.sqrt(np.maximum(squares - mean**2, 0))), rows, FIRST_PRIOR)
    return _minimised(model, rows, _prior(model, rows))


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher for better text) and ``predicted`` (1 from 0.5 on).

    Every row is scored by its whole text alone; a null text counts as an empty
    one. Without a model all scores are 0.5. Columns of these names are replaced.
    """
    docs = docs.drop("score", "predicted")

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chance = model.score(features(batch["text"])) if model and len(batch) else 0.5
            batch["score"] = chance
            batch["predicted"] = (batch["score"] >= 0.5).astype("int32")
            yield batch

    names = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in docs.schema)
    return docs.mapInPandas(scored, f"{names}, score double, predicted int")
