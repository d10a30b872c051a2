"""Removing personal data, and the terms that give it away.

E-mail addresses, IP addresses, card and phone numbers have a form of their
own. A name or a nickname beside them has none, but it may tell just as much:
if nearly every use of a term in the corpus is beside one address, the term
reveals the address. How much it reveals is the information still missing
about the entity once the term is read, estimated from the share of the term's
texts in which it is beside the entity. Terms that leave almost nothing open
are removed, those that leave little are replaced by a general mark, wherever
they stand: away from the entity they give it away by themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflex.llm.spans import matches, replaced
from gridflex.llm.tables import kept
from gridflex.operators.joins import join_small, small

KINDS = ("email", "ip", "card", "phone", "term", "hint")
MARKS = ("[EMAIL]", "[IP]", "[CARD]", "[PHONE]", "", "[NAME]")

# Each run of characters is entered at its start only, or where the last match ended. So long runs take linear time.
_START = r"(?:\G|(?<![{0}]))[{0}]++"
PATTERNS = (
    _START.format("A-Za-z0-9._%+-") + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    _START.format("0-9") + r"\.[0-9]++\.[0-9]++\.[0-9]++",
    r"[0-9](?:[\x20-]?[0-9])++",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"

# Characters on either side of an entity whose terms are beside it.
BESIDE = 60
TERM = r"\p{L}{3,}+"
# An address is one token, so its parts don't count as uses of a term.
TOKEN = f"{PATTERNS[0]}|{TERM}"

# Surroundings without the entity that are assumed besides those seen. So a term seen beside an entity once is
# generalised at most, and one that is seen there in two different places and nowhere else is removed.
UNSEEN = 0.5

# Bits about the entity that a removed and a generalised term leave open at most.
REMOVED, GENERALISED = 0.5, 1.0


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _luhn(hit: Column) -> Column:
    """Whether the digits have the checksum of card numbers."""
    digits = F.split(F.reverse(_digits(hit)), "")
    value = lambda x, i: F.when(i % 2 == 0, x.cast("int")).otherwise(
        2 * x.cast("int") - F.when(x.cast("int") > 4, 9).otherwise(0)
    )
    return F.aggregate(F.transform(digits, value), F.lit(0), lambda a, x: a + x) % 10 == 0


def _valid(kind: int, hit: Column) -> Column:
    if kind == 1:
        return hit.rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$")
    if kind == 2:
        return F.when(F.length(_digits(hit)).between(12, 19), _luhn(hit)).otherwise(False)
    if kind == 3:
        return F.length(_digits(hit)).between(9, 15)
    return F.lit(True)


def _folded(text: Column) -> Column:
    """``text`` in lower case, of the same length."""
    return F.lower(F.replace(text, F.lit("İ"), F.lit("i")))


def _used(docs: DataFrame) -> DataFrame:
    """Every term once for each row of ``docs`` that uses it: the other columns and ``term``."""
    found = lambda pattern: F.regexp_extract_all(_folded(F.col("text")), F.lit(pattern), F.lit(0))
    # Most texts have no address and are read faster without looking for one.
    words = F.when(F.contains("text", F.lit("@")), found(TOKEN)).otherwise(found(TERM))
    return docs.withColumn("word", F.explode(F.array_distinct(words))).withColumn("term", F.xxhash64("word")).drop("text", "word")


def _beside(text: Column, x: Column) -> Column:
    """The entity of the match ``x``, a hash of its surroundings and the terms in them."""
    start = F.greatest(x["start"] - BESIDE - 1, F.lit(0))
    before = F.substring(text, (start + 1).cast("int"), (x["start"] - start).cast("int"))
    after = F.substring(text, (x["end"] + 1).cast("int"), F.lit(BESIDE + 1))
    # One character more tells whether the outermost word is cut off.
    whole = lambda part, cut: F.when(F.length(part) > BESIDE, F.regexp_replace(part, cut, "")).otherwise(part)
    around = F.concat_ws("\n", whole(before, r"^\p{L}+"), whole(after, r"(?<!\p{L})\p{L}+$"))
    words = F.array_distinct(F.regexp_extract_all(_folded(around), F.lit(TOKEN), F.lit(0)))
    return F.struct(
        F.xxhash64(x["kind"], F.lower(x["value"])).alias("entity"),
        F.xxhash64(before, after).alias("surroundings"),
        F.transform(words, lambda word: F.xxhash64(word)).alias("terms"),
    )


def _places(docs: DataFrame, revealing: DataFrame) -> DataFrame:
    """Where the terms of ``revealing`` (``term``, ``kind``) stand in ``docs``: ``doc_id`` and ``added``."""
    of = lambda kind: F.collect_set(F.when(F.col("kind") == kind, F.col("term")))
    held = (
        _used(docs.where("doc_id is not null"))
        .join(small(revealing), "term")
        .groupBy("doc_id")
        .agg(of(4).alias("removed"), of(5).alias("generalised"))
    )
    term = lambda hit: F.xxhash64(_folded(hit))
    found = matches(
        F.col("text"), TERM, 4, lambda hit: F.array_contains("removed", term(hit)) | F.array_contains("generalised", term(hit))
    )
    span = lambda x: F.struct(
        x["start"].alias("start"),
        F.when(F.array_contains("removed", term(x["value"])), 4).otherwise(5).alias("kind"),
        x["end"].alias("end"),
        F.lit(None).cast("string").alias("value"),
    )
    return (
        join_small(docs, kept(held), "doc_id")
        .select("doc_id", F.transform(found, span).alias("added"))
        .groupBy("doc_id")
        .agg(F.array_distinct(F.flatten(F.collect_list("added"))).alias("added"))
    )


def find(docs: DataFrame) -> DataFrame:
    """The personal data in every row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``base`` and ``added``.

    Both are arrays of start, kind (from 0 in ``KINDS``), end and value.
    ``base`` has what the patterns match; ``added`` every use of the terms that
    reveal it, also far from it and in other documents.
    Counts cover the whole corpus; equal texts count once. A null text counts as
    an empty one. Rows without an id have no added terms. Rows that repeat an id
    count as one document. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    base = F.concat(*[matches(F.col("text"), x, i, lambda hit, i=i: _valid(i, hit)) for i, x in enumerate(PATTERNS)])
    beside = F.transform("base", lambda x: _beside(F.col("text"), x)).alias("beside")
    found = kept(docs.withColumn("base", base).select("doc_id", F.xxhash64("text").alias("copy"), "base", beside))
    mentions = found.select("copy", F.explode("beside").alias("x")).select("copy", "x.*").withColumn("term", F.explode("terms"))
    together = kept(
        mentions.groupBy("entity", "term").agg(
            F.count_distinct("surroundings").alias("surroundings"), F.count_distinct("copy").alias("near")
        )
    )
    copies = found.groupBy("copy").agg(F.count("*").alias("copies")).where("copies > 1")
    texts = join_small(docs.withColumn("copy", F.xxhash64("text")), copies, "copy", "left").select("text", "copies")
    # Only the terms in question are counted, over all documents. The copies of a text add up to one.
    used = (
        _used(texts)
        .join(small(together.select("term").distinct()), "term")
        .groupBy("term")
        .agg(F.round(F.sum(1 / F.coalesce("copies", F.lit(1)))).alias("used"))
    )
    seen = F.col("surroundings") / (F.col("surroundings") + UNSEEN)
    missing = -F.log2(seen * F.least(F.col("near") / F.col("used"), F.lit(1.0)))
    revealing = (
        together.join(used, "term")
        .withColumn("missing", missing)
        .where(F.col("missing") <= GENERALISED)
        .groupBy("term")
        .agg(F.when(F.min("missing") <= REMOVED, 4).otherwise(5).alias("kind"))
    )
    # What lies within an address goes with it.
    apart = lambda x: ~F.exists("base", lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"]))
    added = F.filter(F.coalesce("added", F.array()), apart)
    return found.join(_places(docs, kept(revealing)), "doc_id", "left").select("doc_id", "base", added.alias("added"))


def sanitised(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with their personal data replaced by marks and revealing terms removed or generalised.

    ``found`` is the result of ``find`` for them, with one row per ``doc_id``.
    """
    spans = found.select(F.col("doc_id").alias("_id"), F.concat("base", "added").alias("_spans")).where("size(_spans) > 0")
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(replaced(F.col("text"), F.col("_spans"), MARKS))
    return docs.join(spans, docs["doc_id"] == spans["_id"], "left").withColumn("text", text).drop("_id", "_spans")
