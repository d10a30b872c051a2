"""Near-duplicate documents by MinHash: many universal hash minima, banding, verification and components.

1. Every text becomes a set of word shingles, and the set a sketch: a digest,
   the minima of many universal hash functions in bands, and a short signature.
2. Documents with equal sets collapse to one representative, so a text copied
   a million times is looked at once.
3. Representatives that agree in a whole band are candidates. Linking each to
   the smallest of its bucket, instead of to all others, joins the same
   documents into families.
4. Inside a family, pairs whose signatures agree are confirmed on their full
   sets. Large families are dealt out as pairs of blocks. Each block reports
   enough confirmed links to keep connected what is connected, never all pairs.
5. Components of the confirmed links are the groups of near-duplicates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflex.llm.components import components
from gridflex.llm.tables import kept
from gridflex.llm.wording import hashed_texts, mix, shingles
from gridflex.operators.joins import join_small

BANDS, ROWS = 24, 4

# Pairs whose signatures agree less than this much below the threshold can't be links in practice:
# with 96 minima it is over six standard deviations.
SLACK = 0.25

# Documents of a family that one task compares with each other or with as many others.
BLOCK = 256

# Family members whose ids may be broadcast to fetch their texts; beyond it they are joined by shuffle.
BROADCAST_IDS = 250_000

_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(0, 2**63, (BANDS * ROWS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 2**63, (BANDS * ROWS, 1), dtype=np.uint64)


def minima(hashes: np.ndarray) -> np.ndarray:
    """The minimum of each universal hash function over a non-empty set."""
    best = np.full(BANDS * ROWS, 2**64 - 1, dtype=np.uint64)
    for at in range(0, len(hashes), 4096):
        best = np.minimum(best, (_FACTORS * hashes[at : at + 4096] + _OFFSETS).min(axis=1))
    return best


def _bands(best: np.ndarray) -> np.ndarray:
    key = np.arange(BANDS, dtype=np.uint64)
    for row in best.reshape(BANDS, ROWS).T:
        key = mix(key * np.uint64(31) + row)
    return key.view(np.int64)


def _sketches(batches: Iterator[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], hashed_texts(batch["text"], lower=True)):
            found = shingles(text, words)
            if len(found):
                best = minima(found)
                digest = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
                rows.append((doc_id, len(found), digest, _bands(best), mix(best).astype(np.uint8).tobytes()))
            else:
                rows.append((doc_id, 0, None, None, None))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest", "bands", "signature"])


def _full_sets(batches: Iterator[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingles(x, words).tobytes() for x in hashed_texts(batch["text"], lower=True)]
        yield batch.drop(columns="text").assign(shingles=sets)


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every set on the left with every set on the right."""
    if len(left) * len(right) <= 64:
        return np.array([[len(np.intersect1d(x, y, assume_unique=True)) for y in right] for x in left])
    shared = np.intersect1d(np.unique(np.concatenate(left)), np.unique(np.concatenate(right)), assume_unique=True)
    counts = np.zeros((len(left), len(right)), dtype=np.int64)
    for at in range(0, len(shared), 8192):
        part = shared[at : at + 8192]

        def table(sets: list[np.ndarray]) -> np.ndarray:
            out = np.zeros((len(sets), len(part)), dtype=np.float32)
            for row, x in zip(out, sets):
                where = np.searchsorted(part, x)
                where[where == len(part)] = 0
                row[where[part[where] == x]] = 1
            return out

        counts += (table(left) @ table(right).T).astype(np.int64)
    return counts


def _confirmed(rows: pd.DataFrame, threshold: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between the documents of one block or of two."""
    ids = rows["doc_id"].to_numpy()
    sides = rows["side"].to_numpy()
    first, second = np.flatnonzero(sides == 0), np.flatnonzero(sides == 1)
    second = second if len(second) else first
    signs = np.frombuffer(b"".join(rows["signature"]), dtype=np.uint8).reshape(len(rows), -1)
    alike = np.zeros((len(first), len(second)), dtype=np.int16)
    for column in signs.T:
        alike += column[first][:, None] == column[second][None, :]
    near = alike >= (threshold / 100 - SLACK) * signs.shape[1]
    near &= first[:, None] != second[None, :]
    first, second, near = first[near.any(axis=1)], second[near.any(axis=0)], near[near.any(axis=1)][:, near.any(axis=0)]
    if not near.size:
        return []
    sets = [np.frombuffer(x, dtype=np.uint64) for x in rows["shingles"]]
    both = _overlaps([sets[i] for i in first], [sets[i] for i in second])
    sizes = np.array([len(x) for x in sets])
    union = sizes[first][:, None] + sizes[second][None, :] - both
    linked = near & (100 * both >= threshold * union)
    root = {}

    def top(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        return x

    out = []
    for i, j in zip(*np.nonzero(linked)):
        a, b = top(first[i]), top(second[j])
        if a != b:
            root[a] = b
            out.append((ids[first[i]], ids[second[j]]))
    return out


def _links(batches: Iterator[pd.DataFrame], threshold: int) -> Iterator[pd.DataFrame]:
    """Confirmed links of rows that come sorted by task; a task's rows may go over several batches."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        keys = batch[["family", "low_block", "high_block"]].to_numpy()
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1)]
        found = [x for a, b in zip(cuts, cuts[1:]) for x in _confirmed(batch.iloc[a:b], threshold)]
        rest = batch.iloc[cuts[-1] :]
        yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")
    if rest is not None:
        yield pd.DataFrame(_confirmed(rest, threshold), columns=["a", "b"], dtype="int64")


def _families(sketches: DataFrame) -> DataFrame:
    """Documents that banding joins, over any number of steps: ``node``, ``component``."""
    buckets = sketches.select("doc_id", F.explode("bands").alias("band"))
    first = buckets.groupBy("band").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    found = buckets.join(first.where("first < last").select("band", "first"), "band")
    return components(found.where("doc_id > first").select("doc_id", "first"))


def near_duplicates(docs: DataFrame, words: int = 5, threshold: int = 80) -> DataFrame:
    """The group of near-duplicates of every row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked if their sets of ``words``-word shingles, with A-Z
    in lower case, have ``100 * intersection >= threshold * union``. Returns for
    each row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that
    links reach) and ``kept`` (whether the row is that document).

    A null or empty text has no shingles and no links. A text of fewer words is
    one shingle. Rows without an id are kept, alone, with a null group. Rows
    that repeat an id count as one document. Other columns are ignored.

    A link of exactly the threshold is missed if no band agrees: at 80 one in
    300,000, at 85 one in 50 million.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = kept(
        docs.mapInPandas(
            lambda batches: _sketches(batches, words),
            "doc_id long, n_shingles long, digest binary, bands array<long>, signature binary",
        )
    )
    shown = sketches.where("doc_id is not null and digest is not null")
    classes = kept(shown.groupBy("digest").agg(F.min("doc_id").alias("first_id")))
    single = (
        shown.select("doc_id", "digest", "bands", "signature")
        .join(classes, "digest")
        .where("doc_id = first_id")
        .select("doc_id", "bands", "signature")
    )
    families = _families(single)
    sizes = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = kept(
        families.join(sizes, "component")
        .withColumnsRenamed({"node": "doc_id", "component": "family"})
        .join(single.select("doc_id", "signature"), "doc_id")
        .dropDuplicates(["doc_id"])
    )
    sets = join_small(docs, members, "doc_id", max_rows=BROADCAST_IDS).mapInPandas(
        lambda batches: _full_sets(batches, words),
        "doc_id long, family long, blocks int, signature binary, shingles binary",
    )
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = (
        sets.withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low_block": F.least("block", "other"), "high_block": F.greatest("block", "other")})
        .withColumn("side", (F.col("block") > F.col("other")).cast("int"))
        .select("family", "low_block", "high_block", "side", "doc_id", "signature", "shingles")
        .repartition("family", "low_block", "high_block")
        .sortWithinPartitions("family", "low_block", "high_block")
    )
    links = dealt.mapInPandas(lambda batches: _links(batches, threshold), "a long, b long")
    groups = components(links)
    found = classes.join(groups, classes["first_id"] == groups["node"], "left").select(
        "digest", F.coalesce("component", "first_id").alias("class_id")
    )
    component = F.coalesce("class_id", "doc_id")
    return (
        sketches.select("doc_id", "n_shingles", "digest")
        .join(found, "digest", "left")
        .select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
        )
    )
