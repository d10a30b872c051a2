"""Mixing sources to target weights by pivotal dependent rounding.

A source that should give 1.3 times its words needs every document 1.3 times.
Rounding each on its own would miss the target by chance. Here fractional
documents are paired: words move at random from one to the other until one of
them is whole. Expected copies stay as wanted and the source's total stays put.
Chunks of a source are rounded in parallel; each leaves at most one fractional
document, and these are paired again level by level in a reduction tree.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflex.llm.tables import kept
from gridflex.operators.joins import join_small

WEIGHTS = (5, 2, 1)

# Documents of a source rounded together, and leftovers combined at each level of the tree.
CHUNK, FAN_IN = 1_000, 64

_STATE = "doc_id long, size long, source_key string, chunk long, copies int, share double"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: int = 2) -> DataFrame:
    """Words wanted of every source: adds ``target`` to ``source_key`` and ``source_size``.

    Sources in code point order, null last, have the ``weights`` in turn and
    divide ``share`` times all words. None gives over ``most`` times its own
    size; what it can't give goes to the others by weight. One level of words
    per weight suits all sources: those that reach their limit below it are
    full, found by going through the sources in the order in which they fill.
    The windows hold one row per source, never documents.
    """
    by_name = Window.orderBy(F.col("source_key").isNull(), "source_key")
    turns = F.array(*map(F.lit, weights))[F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))]
    limit, fills_at = most * F.col("source_size"), F.col("limit") / F.col("weight")
    filling = Window.orderBy("fills_at", F.col("source_key").isNull(), "source_key")
    before, rest = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum(
        "weight"
    ).over(rest)
    return (
        sizes.withColumns({"weight": turns, "limit": limit})
        .withColumn("fills_at", fills_at)
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything))
        .withColumn("target", F.least(F.col("level") * F.col("weight"), F.col("limit").cast("double")))
        .drop("weight", "limit", "fills_at", "level")
    )


def _rounded(rows: pd.DataFrame, last: bool) -> pd.DataFrame:
    """Pair the fractional documents of one chunk until at most one is left; round that one too if ``last``.

    The longest go first: the many short ones after them move enough words to
    make them whole, so what is left at the end is short.
    """
    rows = rows.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable", ignore_index=True)
    seed = zlib.crc32(repr((rows["source_key"].iat[0], int(rows["chunk"].iat[0]), len(rows), last)).encode())
    chance = np.random.default_rng(seed).random(len(rows) + 1)
    sizes, shares, copies = rows["size"].to_numpy(), rows["share"].tolist(), rows["copies"].tolist()
    held = None
    for i, share in enumerate(shares):
        if held is None:
            held = i
            continue
        a, b, p = sizes[held], sizes[i], shares[held]
        up, down = min(a * (1 - p), b * share), min(a * p, b * (1 - share))
        if up + down == 0:
            words = 0.0
        else:
            words = up if chance[i] * (up + down) < down else -down
        p, share = p + words / a, share - words / b
        # The one that became whole is done; rounding errors leave it next to 0 or 1.
        if min(p, 1 - p) <= min(share, 1 - share):
            copies[held] += round(p)
            shares[held], shares[i], held = None, share, i
        else:
            copies[i] += round(share)
            shares[held], shares[i] = p, None
    if last and held is not None:
        up = int(chance[-1] < shares[held])
        missing = sizes[held] * (shares[held] - up)
        copies[held] += up
        shares[held] = None
        # Of the documents rounded the other way, turn the one that best makes up for this last step.
        turn = 1 if missing > 0 else -1
        free = np.array(copies) - rows["copies"].to_numpy() == (turn < 0)
        free[held] = False
        gap = np.where(free, np.abs(abs(missing) - sizes), np.inf)
        if gap.min() < abs(missing):
            copies[int(gap.argmin())] += turn
    return rows.assign(copies=copies, share=pd.Series(shares, dtype="float64"))


def _round(rows: pd.DataFrame) -> pd.DataFrame:
    return _rounded(rows, False)


def _round_last(rows: pd.DataFrame) -> pd.DataFrame:
    return _rounded(rows, True)


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: int = 2) -> DataFrame:
    """How many copies of every row of ``docs`` (``doc_id``, ``text``, ``source``) the mixture takes.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (its
    source's words in the mixture), ``copies`` and ``taken`` (``copies`` times
    ``size``). A source's taken words differ from its target by less than its
    longest document. A null source is a source. A text without words is taken
    once and counts nothing. Repeated rows are decided each. Equal input gives
    equal results, however it is partitioned. Other columns are ignored.
    """
    rows = kept(
        docs.select(
            F.col("doc_id").cast("long"),
            F.col("source").cast("string").alias("source_key"),
            F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        )
    )
    sizes = rows.groupBy("source_key").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = kept(source_targets(sizes, weights, share, most))
    chunks = F.greatest(F.ceil(F.col("documents") / CHUNK), F.lit(1))
    known = targets.withColumnRenamed("source_key", "key")
    wanted = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    state = (
        join_small(rows, known, rows["source_key"].eqNullSafe(known["key"]))
        .withColumn("wanted", wanted)
        .select(
            "doc_id",
            "size",
            "source_key",
            F.pmod(F.xxhash64("doc_id"), chunks).alias("chunk"),
            F.floor("wanted").cast("int").alias("copies"),
            (F.col("wanted") - F.floor("wanted")).alias("share"),
        )
    )
    whole = state.where("share = 0")
    open_rows, left = state.where("share > 0"), targets.agg(F.max(chunks)).first()[0] or 1
    done = [whole]
    while True:
        last = left <= 1
        level = kept(open_rows.groupBy("source_key", "chunk").applyInPandas(_round_last if last else _round, _STATE))
        done.append(level.where("share is null"))
        if last:
            break
        open_rows = level.where("share is not null").withColumn("chunk", F.floor(F.col("chunk") / FAN_IN))
        left = -(-left // FAN_IN)
    decided = done[0]
    for part in done[1:]:
        decided = decided.union(part)
    return join_small(decided, known, decided["source_key"].eqNullSafe(known["key"])).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.col("copies").cast("long").alias("copies"),
        (F.col("copies") * F.col("size")).cast("long").alias("taken"),
    )
