"""Removing lines that repeat an earlier line, also if one word differs, by a deletion-neighbourhood join.

Two lines differ by one changed word if they are equal once the word at that
place is deleted, and by one extra word if the longer is equal to the shorter
once that word is deleted. So every line emits a hashed key for each of its
words left out, and equal keys find all such pairs. A key keeps only the
earliest line that has it. Thus a line that a million pages share with another
date costs no more than any other, and no pairs are made.

A line goes only if an earlier one that stays is that close. So text that
changes step by step isn't lost: what is next to a removed line may stay.

Equal lines collapse first. Keys are emitted only for lines that share their
first or second half with another line: one edit leaves one half as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflex.llm.tables import kept
from gridflex.operators.joins import join_small

# Lines of fewer words and characters repeat by chance. They go only if the lines next to them repeat with them.
LEAST_WORDS, LEAST_CHARS = 3, 20

# So many characters in a row say as much in scripts that put no spaces between words.
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]{8}"

# From so many words on, lines that differ by one word count as repeated: nine tenths are equal.
EDIT_WORDS = 10

# Documents whose line numbers may be broadcast to fetch or rewrite texts; beyond it they are joined by shuffle.
BROADCAST_IDS = 250_000

_WHITE = " \t\n\v\f\r"
_BREAK = r"[\x20\x09-\x0D]+"


def _words(line: Column) -> Column:
    """The words of a line; one empty word if it has none."""
    return F.split(F.btrim(line, F.lit(_WHITE)), _BREAK)


def is_compared(line: Column) -> Column:
    """Whether a line has ``LEAST_WORDS`` words or is as long without them, so that it hardly repeats by chance."""
    word = r"[^\x20\x09-\x0D]"
    # Reads no further than it must, and never twice.
    words = line.rlike(r"^[\x20\x09-\x0D]*+" + _BREAK.join([word + "++"] * (LEAST_WORDS - 1) + [word]))
    return words | (F.length(F.btrim(line, F.lit(_WHITE))) >= LEAST_CHARS) | line.rlike(_UNSPACED)


def _spaced(line: Column) -> Column:
    """``line`` with one space between words; most lines are like that already."""
    return F.when(line.rlike(r"[\x09-\x0D]|\x20\x20"), F.regexp_replace(line, _BREAK, " ")).otherwise(line)


def _halves() -> Column:
    """Hashes of the first and last half of the words of ``spaced``; even lines also have those of a word less."""

    def of(size: Column) -> Column:
        part = lambda sign: F.call_function("substring_index", F.col("spaced"), F.lit(" "), sign * size)
        return F.array(F.xxhash64(F.lit("first"), size, part(1)), F.xxhash64(F.lit("last"), size, part(-1)))

    half = F.floor(F.col("n_words") / 2).cast("int")
    sizes = F.filter(
        F.array(half, F.when(F.col("n_words") % 2 == 0, half - 1)), lambda x: x.isNotNull() & (F.col("n_words") >= EDIT_WORDS)
    )
    # A function over the sizes keeps the generated code of this stage small enough to be compiled.
    return F.flatten(F.transform(sizes, of))


def _short(*parts: Column) -> Column:
    """A hash of 44 bits, of which half a million can be added up."""
    return F.shiftright(F.xxhash64(*parts), 20)


def _with_sums(lines: DataFrame) -> DataFrame:
    """``lines`` with sums over the hashes of ``words`` by place (``placed``) and of neighbours (``linked``)."""
    total = lambda x: F.aggregate(x, F.lit(0).cast("bigint"), lambda a, b: a + b)
    end = F.array(F.lit(""))
    links = F.zip_with(F.concat(end, "words"), F.concat("words", end), lambda a, b: _short(a, b))
    return lines.withColumns({"placed": total(F.transform("words", lambda w, i: _short(w, i))), "linked": total(links)})


def _neighbourhood(lines: DataFrame) -> DataFrame:
    """Keys of every line whole and with each word left out: ``at``, ``key`` and ``role``.

    A key doesn't hash all remaining words anew: it takes what the missing word
    gave off the sum over all of them. Lines with a changed word meet under the
    role 0, whole lines have the role 1, and longer lines that lack a word 2.
    """
    at, size, end = F.struct("doc_id", "line_no").alias("at"), F.col("n_words"), F.array(F.lit(""))
    before, after = F.concat(end, F.slice("words", 1, size - 1)), F.concat(F.slice("words", 2, size), end)
    each = lines.select(
        at,
        "n_words",
        "placed",
        "linked",
        F.posexplode(F.arrays_zip(before.alias("a"), F.col("words").alias("w"), after.alias("b"))).alias("i", "x"),
    ).select("*", "x.*")
    changed = F.xxhash64(F.lit("changed"), "i", size, F.col("placed") - _short(F.col("w"), F.col("i")))
    a, w, b = F.col("a"), F.col("w"), F.col("b")
    shorter = F.xxhash64(F.lit("extra"), size - 1, F.col("linked") - _short(a, w) - _short(w, b) + _short(a, b))
    left_out = each.select("at", changed.alias("changed"), shorter.alias("shorter"))
    return (
        left_out.select("at", F.posexplode(F.array("changed", "shorter")).alias("role", "key"))
        .select("at", "key", (2 * F.col("role")).alias("role"))
        .union(lines.select(at, F.xxhash64(F.lit("extra"), size, F.col("linked")), F.lit(1)))
    )


def _edited_once(a: Column, b: Column) -> Column:
    """Whether two word sequences are at most one changed, missing or extra word apart."""

    def common(x: Column, y: Column) -> Column:
        differs = F.array_position(F.zip_with(x, y, lambda v, w: v.eqNullSafe(w)), F.lit(False))
        return F.when(differs == 0, F.size(x)).otherwise(differs - 1)

    return common(a, b) + common(F.reverse(a), F.reverse(b)) >= F.greatest(F.size(a), F.size(b)) - 1


def _lines(docs: DataFrame) -> DataFrame:
    """What is compared of every line: ``doc_id``, ``line_no`` (from 0) and ``line``.

    That is the line itself if it is long enough, else the line between its two
    neighbours, with line feeds, if they are long enough together.
    """
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.where(is_compared(F.col("line"))).union(_short_lines(docs))


def _short_lines(docs: DataFrame) -> DataFrame:
    """The short lines between their neighbours; blank lines are passed over."""
    numbered = F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("line_no"), x.alias("line")))
    filled = docs.select("doc_id", F.filter(numbered, lambda x: x["line"].rlike(r"[^\x20\x09-\x0D]")).alias("filled"))
    end = F.array(F.lit(""))
    above, below = F.concat(end, "filled.line"), F.concat(F.slice("filled.line", 2, 2**31 - 1), end)
    each = F.arrays_zip(F.col("filled").alias("x"), above.alias("above"), below.alias("below"))
    return (
        filled.where("size(filled) > 1")
        .select("doc_id", F.explode(each).alias("y"))
        .where(F.col("y.x").isNotNull() & ~is_compared(F.col("y.x.line")))
        .select("doc_id", "y.x.line_no", F.concat_ws("\n", "y.above", "y.x.line", "y.below").alias("line"))
        .where(is_compared(F.col("line")))
    )


def _first_lines(docs: DataFrame) -> DataFrame:
    """The first of all equal lines, by document and line number: ``doc_id``, ``line_no``, ``halves``."""
    lines = (
        _lines(docs)
        .withColumn("spaced", _spaced(F.btrim("line", F.lit(_WHITE))))
        .withColumn("n_words", F.length("spaced") - F.length(F.replace("spaced", F.lit(" "))) + 1)
        # Short lines go only if they and their neighbours are equal.
        .withColumn("n_words", F.when(F.contains("line", F.lit("\n")), 1).otherwise(F.col("n_words")))
    )
    # Two hashes make 128 bits. Equal lines have equal halves; as a key these are hashed before anything is sorted.
    return (
        lines.groupBy(
            F.xxhash64("line").alias("hash"), F.xxhash64(F.lit(1), "line").alias("hash_2"), _halves().alias("halves")
        )
        .agg(F.min(F.struct("doc_id", "line_no")).alias("first"))
        .select("first.*", "halves")
    )


def _earlier_neighbours(lines: DataFrame) -> DataFrame:
    """Lines (``at``) with an earlier line (``other``) one word off; the earliest one for every word left out."""
    keys = _neighbourhood(lines)
    earliest = (
        keys.groupBy("key")
        .agg(
            F.min(F.when(F.col("role") != 2, F.col("at"))).alias("whole"),
            F.min(F.when(F.col("role") == 2, F.col("at"))).alias("shorter"),
            F.count("*").alias("n"),
        )
        .where("n > 1")
        .drop("n")
    )
    other = F.when(F.col("role") == 1, F.col("shorter")).otherwise(F.col("whole"))
    pairs = keys.join(earliest, "key").select("at", other.alias("other")).where("other < at").distinct()
    at = F.struct("doc_id", "line_no")
    one = lines.select(at.alias("at"), F.col("words").alias("a"))
    two = lines.select(at.alias("other"), F.col("words").alias("b"))
    return pairs.join(one, "at").join(two, "other").where(_edited_once(F.col("a"), F.col("b"))).select("at", "other")


def _edited_lines(docs: DataFrame, first: DataFrame) -> DataFrame:
    """The lines of ``first`` that are one word off an earlier line of it that stays: ``doc_id``, ``line_no``."""
    halves = first.select("doc_id", "line_no", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").count().where("count > 1").select("half")
    chosen = (
        halves.join(shared, "half").groupBy("doc_id").agg(F.array_distinct(F.collect_list("line_no")).alias("chosen"))
    )
    numbered = F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("line_no"), x.alias("line")))
    lines = (
        join_small(docs, kept(chosen), "doc_id", max_rows=BROADCAST_IDS)
        .select("doc_id", F.explode(F.filter(numbered, lambda x: F.array_contains("chosen", x["line_no"]))).alias("x"))
        .select("doc_id", "x.line_no", _words(F.col("x.line")).alias("words"))
        .withColumn("n_words", F.size("words"))
    )
    lines, gone = kept(_with_sums(lines)), None
    while True:
        pairs = kept(_earlier_neighbours(lines))
        # A line without any earlier neighbour stays, and its neighbours go. Those next to none of these wait.
        later = pairs.select(F.col("at").alias("other")).distinct()
        stays = pairs.select("other").distinct().join(later, "other", "left_anti")
        found = kept(pairs.join(stays, "other", "left_semi").select("at").distinct())
        gone = found if gone is None else gone.union(found)
        waiting = pairs.join(found, "at", "left_anti").select("at.*").distinct()
        if waiting.isEmpty():
            return gone.select("at.*")
        # Only lines that share a key with a waiting one can still decide about it.
        wanted = _neighbourhood(lines.join(waiting, ["doc_id", "line_no"], "left_semi")).select("key").distinct()
        near = _neighbourhood(lines).join(wanted, "key", "left_semi").select("at").distinct()
        near = near.join(found, "at", "left_anti").select("at.*")
        lines = kept(lines.join(near, ["doc_id", "line_no"], "left_semi"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that repeat an earlier line, and how many those were.

    Lines are parts of ``text`` between line feeds. The earliest is that of the
    smallest ``doc_id``, then the first in the text. A line goes if an earlier
    one is equal and long enough (``is_compared``) or has equal neighbours, or
    one that stays is one changed, missing or extra word off and has
    ``EDIT_WORDS`` words or more. Blank lines stay, and very long lines are
    compared whole. Adds ``n_lines``
    and ``n_removed``; all other columns stay, but for ``_id`` and ``_gone``.

    A null or empty text and rows without an id stay as they are. Rows that
    repeat an id count as one document and are all cleaned alike.
    """
    docs = docs.drop("_id", "_gone")
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    first = kept(_first_lines(texts))
    stays = first.join(_edited_lines(texts, first), ["doc_id", "line_no"], "left_anti")
    numbers = F.collect_set("line_no")
    # Only documents that lose lines are rewritten.
    touched = kept(
        _lines(texts)
        .groupBy("doc_id")
        .agg(numbers.alias("all"))
        .join(stays.groupBy("doc_id").agg(numbers.alias("stay")), "doc_id", "left")
        .select(
            F.col("doc_id").alias("_id"),
            F.array_except("all", F.coalesce("stay", F.array().cast("array<int>"))).alias("_gone"),
        )
        .where("size(_gone) > 0")
    )
    left = F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("_gone", i))
    breaks = F.length("text") - F.length(F.replace("text", F.lit("\n")))
    return (
        join_small(docs, touched, docs["doc_id"] == touched["_id"], "left", BROADCAST_IDS)
        .withColumn("n_lines", F.coalesce(breaks + 1, F.lit(0)))
        .withColumn("n_removed", F.coalesce(F.size("_gone"), F.lit(0)))
        .withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
        .drop("_id", "_gone")
    )
