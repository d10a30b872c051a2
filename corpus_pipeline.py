"""From landed documents to packed training sequences, in five stages.

Each stage works on all that the one before it kept. Its result is written as
Parquet and read again, so a later failure never repeats an earlier stage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflex.llm import line_dedup, mixing, near_dedup, packing, quality_model
from gridflex.llm.tables import table
from gridflex.operators.joins import join_small
from gridflex.streaming.plan_intake import state_root

# Rows of ids and decisions that may be broadcast to the documents; beyond it they are joined by shuffle.
BROADCAST_IDS = 250_000


def beside(docs: DataFrame, change: Callable[[DataFrame], DataFrame], *added: str) -> DataFrame:
    """The columns of ``docs`` after ``change``, whose ``added`` columns may bear the names of some of them."""
    own = {x: f"own_{x}" for x in added if x in docs.columns}
    changed = change(docs.withColumnsRenamed(own)).drop(*added)
    return changed.withColumnsRenamed({new: old for old, new in own.items()}).select(docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects, each by its whole text; a null text counts as an empty one.

    Without trusted labels all documents stay.
    """
    model = quality_model.fit(docs, table(spark, sf_dir, "labels"))
    return beside(docs, lambda x: quality_model.score(x, model).where("predicted = 1"), "score", "predicted")


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat earlier ones, and documents of which only lines too short to be compared are left.

    Documents without a text or an id stay as they are.
    """
    left = (F.col("n_removed") == 0) | F.exists(F.split("text", "\n"), line_dedup.is_compared)
    size = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))

    def cleaned(x: DataFrame) -> DataFrame:
        return line_dedup.without_repeated_lines(x).where(left | F.col("text").isNull()).withColumn("n_chars", size)

    return beside(docs, cleaned, "n_lines", "n_removed")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates; those without words or an id all stay."""
    copies = near_dedup.near_duplicates(docs).where("not kept").select("doc_id")
    return join_small(docs, copies, "doc_id", "left_anti", BROADCAST_IDS)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its share of the words; a missing source is one too."""
    copies = mixing.mix(docs).where("copies <> 1").select(F.col("doc_id").alias("_id"), F.col("copies").alias("_copies"))
    copies = copies.dropDuplicates(["_id"])
    times = F.expr("explode(array_repeat(0, cast(coalesce(_copies, 1) as int)))").alias("_time")
    return join_small(docs, copies, docs["doc_id"] == copies["_id"], "left", BROADCAST_IDS).select(
        *[docs[x] for x in docs.columns], times
    ).drop("_time")


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal all tokens out to training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality_classifier", good_documents),
    ("line_dedup", new_lines),
    ("near_dedup", distinct_documents),
    ("source_mixture", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the packed pieces."""
    docs, folder = table(spark, sf_dir, "documents"), f"{state_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
