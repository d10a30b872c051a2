"""Compression of vectors to one small number for each of their parts.

Every part position has a codebook, and a part's code is its nearest entry.
Distances are sums over the parts' integer Walsh-Hadamard transforms, which
equal the squared distances times the transform's size. The coefficients come
in order of their sign changes: the first ones hold most of a smooth part, so
an entry whose sum already exceeds the distance of a good one is dropped early.
All numbers are integers, so reruns and other cluster sizes give equal codes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflex.llm.whole_vectors import matrix


def walsh(size: int) -> np.ndarray:
    """The Walsh-Hadamard matrix of the next power of two, its rows by number of sign changes."""
    signs = np.ones((1, 1), dtype=np.int64)
    while len(signs) < size:
        signs = np.block([[signs, signs], [signs, -signs]])
    return signs[np.argsort((np.diff(signs, axis=1) != 0).sum(axis=1))]


def closest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part, the lower one of equals, and its squared distance."""
    signs = walsh(parts.shape[1])
    # Leaving out the last columns is the same as filling the parts up with zeros.
    used = signs[:, : parts.shape[1]].T
    parts, entries = parts @ used, entries @ used
    first = (parts[:, :1] - entries[:, 0]) ** 2
    most = ((parts - entries[first.argmin(axis=1)]) ** 2).sum(axis=1)
    row, entry = np.nonzero(first <= most[:, None])
    total = first[row, entry]
    for k in range(1, len(signs)):
        total = total + (parts[row, k] - entries[entry, k]) ** 2
        near = total <= most[row]
        row, entry, total = row[near], entry[near], total[near]
    # Every part has entries left, as the one that gave the limit never exceeds it.
    least = np.minimum.reduceat(total, np.flatnonzero(np.diff(row, prepend=-1)))
    best = np.flatnonzero(total == least[row])
    best = best[np.diff(row[best], prepend=-1) > 0]
    return entry[best], least // len(signs)


def _cut(vectors: np.ndarray, parts: int) -> np.ndarray:
    """The parts of every vector by position; a length that can't be divided is filled up with zeros."""
    filled = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % parts)))
    return filled.reshape(len(filled), parts, -1).transpose(1, 0, 2)


def _sums(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The sum and number of the parts nearest to each entry, over all vectors of a task."""
    total, count = np.zeros_like(books), np.zeros(books.shape[:2], dtype=np.int64)
    for batch in batches:
        if len(batch):
            for i, parts in enumerate(_cut(matrix(batch["vector"]), len(books))):
                entry, _ = closest(parts, books[i])
                np.add.at(total[i], entry, parts)
                count[i] += np.bincount(entry, minlength=books.shape[1])
    place = np.flatnonzero(np.repeat(count, books.shape[2]))
    columns = [place, total.ravel()[place], np.repeat(count, books.shape[2])[place]]
    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["place", "total", "n"])


def fit(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks for ``vectors`` (``vec_id``, ``vector`` of whole numbers): position, entry, component.

    They start as the parts of the ``entries`` smallest ids, of all vectors if
    there are fewer. Every round replaces an entry by the rounded-down mean of
    the parts nearest to it; an entry that is nearest to none stays. Only sums
    for every entry leave a task. The vector of the smallest id sets the length;
    those of other lengths take no part. Without vectors there are no entries.
    """
    size = vectors.agg(F.min(F.struct("vec_id", F.size("vector").alias("size"))).alias("first")).first()["first"]
    if size is None:
        return np.zeros((parts, 0, 0), dtype=np.int64)
    same = vectors.where(F.size("vector") == size["size"]).select("vec_id", "vector")
    first = same.orderBy("vec_id", "vector").limit(entries).collect()
    books = _cut(np.array([x["vector"] for x in first], dtype=np.int64), parts).copy()
    for _ in range(rounds):
        sums = same.select("vector").mapInArrow(
            lambda batches, books=books: _sums(batches, books), "place long, total long, n long"
        )
        books = books.copy()
        for place, total, n in sums.groupBy("place").agg(F.sum("total"), F.sum("n")).collect():
            books.flat[place] = total // n
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (one byte for each part) and ``error``, the squared distance, of every vector.

    Vectors of another length than the codebooks' have a null code and error.
    Repeated rows are encoded each.
    """

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = [closest(x, book) for x, book in zip(_cut(matrix(batch["vector"]), len(books)), books)]
                code = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
                error = sum(distance for _, distance in found)
                columns = [batch["vec_id"], batch["label"], pa.array([x.tobytes() for x in code]), pa.array(error)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    kind = vectors.schema["label"].dataType.simpleString()
    width = books.shape[0] * books.shape[2]
    fits = F.ceil(F.size("vector") / books.shape[0]) * books.shape[0] == width
    missing = [F.lit(None).cast("binary").alias("code"), F.lit(None).cast("long").alias("error")]
    return (
        vectors.where(fits)
        .mapInArrow(codes, f"vec_id long, label {kind}, code binary, error long")
        .unionByName(vectors.where(~fits).select("vec_id", "label", *missing))
    )
