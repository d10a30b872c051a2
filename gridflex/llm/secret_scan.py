"""Finding credentials in every version of every text with an incremental ledger.

Texts are addressed by their content, so a text that lies at many paths, or
comes back unchanged, is one blob. The ledger records which blobs were scanned
by which version of which rule. A run scans only what is missing there and
joins the findings back to all paths that hold the blob.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflex.llm.spans import matches
from gridflex.llm.tables import kept

KINDS = ("assign", "access", "hex", "key")

# A rule's version goes up whenever its pattern changes: the ledger then has it scanned anew.
VERSIONS = ("assign-1", "access-1", "hex-1", "key-1")

_NAME = r"(?i:password|passwd|secret|token|api_?key)"
_VALUE = r"[A-Za-z0-9+/_.=-]"

PATTERNS = (
    rf"{_NAME}[\"']?\x20*[:=]\x20*[\"']?{_VALUE}+",
    "AKIA[A-Z0-9]{16,}",
    "[0-9a-f]{24,}",
    "-----BEGIN [A-Z ]*PRIVATE KEY-----",
)


def _found(text: Column, rule: int) -> Column:
    always = lambda hit: F.lit(True)
    # An assigned value counts from six characters on; a shorter one still uses up its text.
    long_enough = lambda hit: F.length(F.regexp_extract(hit, rf"^{_NAME}[\"']?\x20*[:=]\x20*[\"']?({_VALUE}+)$", 1)) >= 6
    return matches(text, PATTERNS[rule], rule, always if rule else long_enough)


def scan(versions: DataFrame, ledger: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The findings of every row of ``versions`` (``doc_id``, ``text``), and the entries that the ledger lacked.

    Findings have ``doc_id``, ``blob`` and ``spans`` (start, kind, end, value;
    the kind counts from 0 in ``KINDS``). Append the second result to the table
    that the next run passes as ``ledger``: ``blob``, ``rules`` (versions of the
    rules that scanned it) and ``spans``. A blob may have many entries there.

    A null text counts as an empty one. Rows without an id, repeated rows and
    ids with several texts get their own findings each. Other columns are
    ignored.
    """
    texts = versions.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "blob", F.unhex(F.sha2("text", 256))
    )
    # One path stands for all that hold the blob, so only one copy is scanned.
    place = F.coalesce("doc_id", F.lit(-1)).alias("place")
    unseen = texts.select("blob", place).groupBy("blob").agg(F.min("place").alias("place"))
    rules = F.array(*map(F.lit, VERSIONS))
    if ledger is None:
        unseen = unseen.withColumn("rules", rules)
    else:
        seen = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_set("rules"))).alias("seen"))
        left = F.array_except(rules, F.coalesce("seen", F.array().cast("array<string>")))
        unseen = unseen.join(seen, "blob", "left").select("blob", "place", left.alias("rules")).where("size(rules) > 0")
    each = [
        F.when(F.array_contains("rules", version), _found(F.col("text"), i)).otherwise(F.array())
        for i, version in enumerate(VERSIONS)
    ]
    # The hint keeps the texts from being sorted: they stream past the table of unseen blobs.
    new = kept(
        texts.select("blob", place, "text")
        .join(unseen.hint("shuffle_hash"), ["blob", "place"])
        .select("blob", "rules", F.concat(*each).alias("spans"))
    )
    entries = new if ledger is None else ledger.select("blob", "rules", "spans").unionByName(new)
    current = F.filter("spans", lambda x: F.array_contains("rules", F.element_at(rules, x["kind"] + 1)))
    known = (
        entries.select("blob", current.alias("spans"))
        .where("size(spans) > 0")
        .groupBy("blob")
        .agg(F.array_distinct(F.flatten(F.collect_set("spans"))).alias("spans"))
    )
    findings = texts.select("doc_id", "blob").join(known, "blob", "left")
    return findings.withColumn("spans", F.coalesce("spans", F.array())), new
