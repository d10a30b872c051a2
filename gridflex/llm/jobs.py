"""Jobs that apply the operators to the landed text tables.

Each takes a SparkSession and the folder of the tables and returns one row per
document, vector, page or piece.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflex.llm import byte_pairs, hard_negatives, line_dedup, mixing, near_dedup, packing, personal_data
from gridflex.llm import quality_model, quality_rules, secret_scan, url_rules, vector_codes, vector_search
from gridflex.llm.spans import number, written
from gridflex.llm.tables import kept, table
from gridflex.llm.whole_vectors import whole_vectors
from gridflex.operators.joins import join_small


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, with the number of lines it had and lost."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")


def _digests(found: DataFrame, base: Column, spans: Column, kinds: tuple[str, ...], n_base: int) -> DataFrame:
    """Counts of the ``n_base`` first kinds, the checksum of their spans, and all spans written out."""
    counts = [number(F.col("base"), i).alias(f"n_{kind}") for i, kind in enumerate(kinds[:n_base])]
    return found.select("doc_id", base.alias("base"), spans.alias("spans")).select(
        "doc_id", *counts, F.sha2(written(F.col("base"), kinds), 256).alias("base_sha256"),
        written(F.col("spans"), kinds).alias("spans"),
    )


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The credentials in every document: counts by kind, a checksum and the places."""
    findings, _ = secret_scan.scan(table(spark, folder, "documents"))
    base = F.filter("spans", lambda x: x["kind"] < 3)
    return _digests(findings, base, F.col("spans"), secret_scan.KINDS, 3)


def personal_details(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document and the terms that reveal it: counts by kind, a checksum and the places."""
    found = personal_data.find(table(spark, folder, "documents"))
    return _digests(found, F.col("base"), F.concat("base", "added"), personal_data.KINDS, 4)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best other vectors for every twentieth vector."""
    return vector_search.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by three-word shingles and a similarity of 0.85."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"), words=3, threshold=85)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often every document goes into a mixture of all sources by weight."""
    return mixing.mix(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page's URL is allowed, and the rule that says so."""
    return url_rules.judge_urls(table(spark, folder, "pages"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The quality-rule counts of every document and whether it is kept."""
    docs = table(spark, folder, "documents")
    return quality_rules.judge(docs, quality_rules.fit(docs, table(spark, folder, "labels")))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of every document lies in the training sequences."""
    return packing.pack(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The learned quality of every document, and whether its label was held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = quality_model.score(docs, quality_model.fit(docs, table(spark, folder, "labels")))
    return scored.select("doc_id", quality_model.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of other labels close to every hundredth vector, some labels moved on by one first."""
    rows = whole_vectors(table(spark, folder, "embeddings"), 256)
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(rows.withColumn("label", moved), F.col("vec_id") % 100 == 0)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document and checksums of its ids and of the text they give back."""
    tokens = byte_pairs.encode(table(spark, folder, "documents"))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    counted = tokens.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"))
    return byte_pairs.decode(counted).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("bytes", 256).alias("decoded_sha256")
    )


def vector_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's code of 16 parts and its error, the error of its label, and a checksum of the codebooks."""
    rows = whole_vectors(table(spark, folder, "embeddings"), 256)
    books = vector_codes.fit(rows)
    codes = kept(vector_codes.encode(rows, books))
    labels = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    checksum = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return join_small(codes, labels, F.col("label").eqNullSafe(F.col("_label")), "left").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(checksum).alias("codebooks_sha256")
    )
