"""Where patterns match in a text, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_NONE = "cast(array() as array<struct<start: bigint, kind: int, end: bigint, value: string>>)"


def matches(text: Column, pattern: str, kind: int, valid: Callable[[Column], Column]) -> Column:
    """The leftmost non-overlapping matches of ``pattern`` that are ``valid``: start, kind, end and value.

    Positions are code points, the end exclusive. They follow from the lengths
    of the matches and of the gaps between them.
    """
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit")
    )

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        found = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["hit"].alias("value"))
        return F.struct(
            end.alias("at"),
            F.when(part["hit"].isNotNull() & valid(part["hit"]), F.concat(state["found"], F.array(found)))
            .otherwise(state["found"])
            .alias("found"),
        )

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.expr(_NONE).alias("found"))
    return F.aggregate(parts, start, step, lambda state: state["found"])


def written(spans: Column, kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of every span, comma-joined, by start and then in the order of ``kinds``."""
    names = F.array(*map(F.lit, kinds))
    one = lambda x: F.concat_ws(":", F.element_at(names, x["kind"] + 1), x["start"], x["end"])
    return F.array_join(F.transform(F.array_sort(spans), one), ",")


def number(spans: Column, kind: int) -> Column:
    """How many of ``spans`` are of ``kind``."""
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def replaced(text: Column, spans: Column, marks: tuple[str, ...]) -> Column:
    """``text`` with every span replaced by the mark of its kind; of overlapping spans the first counts."""
    names = F.array(*map(F.lit, marks))

    def step(state: Column, x: Column) -> Column:
        between = F.substring(text, (state["at"] + 1).cast("int"), (x["start"] - state["at"]).cast("int"))
        done = F.concat(state["out"], between, F.element_at(names, x["kind"] + 1))
        return F.when(x["start"] >= state["at"], F.struct(x["end"].alias("at"), done.alias("out"))).otherwise(state)

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))
    rest = lambda state: F.concat(state["out"], F.substring(text, (state["at"] + 1).cast("int"), F.lit(2**31 - 1)))
    return F.aggregate(F.array_sort(spans), start, step, rest)
