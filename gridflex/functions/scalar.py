"""Column expressions: parsing, local time, temperature curves, bins and rule checks.

Everything here is a plain ``pyspark.sql.Column`` built from built-in functions,
so it stays inside whole-stage code generation. NULL inputs give NULL outputs:
clipping uses ``when`` rather than ``least``/``greatest``, which skip NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Danish wall-clock zone of the markets, tariffs and local calendar days.
ZONE = "Europe/Copenhagen"

# Day-ahead bid price edges in DKK/MWh (ten edges, nine right-closed bins).
BID_EDGES = [-500.0, 111.0, 722.0, 1333.0, 1944.0, 2556.0, 3167.0, 3778.0, 4389.0, 5000.0]

# Tolerance used by every audit rule.
TOLERANCE = 1e-6

_WALL_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}$"
_ZONED = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(Z|([+-])(\d{2}):(\d{2}))$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wall_time(c) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` or ``yyyy-MM-dd HH:mm:ss`` as timestamp_ntz; anything else NULL."""
    c = col(c)
    return F.when(c.rlike(_WALL_TIME), c.try_cast("timestamp_ntz"))


def parse_utc_instant(c) -> Column:
    """An ISO instant with ``Z`` or a ``±HH:MM`` offset as its UTC wall time (timestamp_ntz)."""
    c = col(c)
    wall = F.concat_ws(" ", F.regexp_extract(c, _ZONED, 1), F.regexp_extract(c, _ZONED, 2))
    sign = F.when(F.regexp_extract(c, _ZONED, 4) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = sign * (
        F.regexp_extract(c, _ZONED, 5).try_cast("int") * 60
        + F.regexp_extract(c, _ZONED, 6).try_cast("int")
    )
    local = wall.try_cast("timestamp_ntz")
    return F.when(
        c.rlike(_ZONED),
        F.when(F.regexp_extract(c, _ZONED, 3) == "Z", local).otherwise(
            F.timestamp_add("MINUTE", -minutes, local)
        ),
    )


def local_time(ts, zone: str = ZONE) -> Column:
    """UTC wall time to the naive wall time of ``zone`` (CET/CEST for Denmark)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), col(ts))


def utc_time(ts_local, zone: str = ZONE) -> Column:
    """Naive wall time of ``zone`` to UTC wall time."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), col(ts_local))


def field_value(fields, name: str) -> Column:
    """Value of the first ``{name, value}`` element called ``name``; NULL when absent."""
    return F.get(F.filter(col(fields), lambda x: x["name"] == F.lit(name)), 0)["value"]


def normalise_area(c) -> Column:
    return F.upper(F.trim(col(c)))


def normalise_kind(c) -> Column:
    """Unit kind in any spelling to ``plant``, ``heat_pump``, ``battery`` or NULL."""
    k = F.lower(F.trim(col(c)))
    return (
        F.when(k.isin("plant", "chp", "boiler"), F.lit("plant"))
        .when(k.isin("hp", "heat_pump"), F.lit("heat_pump"))
        .when(k == "battery", F.lit("battery"))
    )


def _clip(x: Column, lo: float | None, hi: float | None) -> Column:
    out = x
    if hi is not None:
        out = F.when(out > hi, F.lit(hi)).otherwise(out)
    if lo is not None:
        out = F.when(out < lo, F.lit(lo)).otherwise(out)
    return out


def heat_demand(t, base: float = 20.0, floor: float = 5.0) -> Column:
    """District heat demand in MW: ``20 - (T + 5) / 30 * 15`` clipped to [5, 20]."""
    t = col(t)
    return _clip(F.lit(base) - (t + 5.0) / 30.0 * 15.0, floor, base)


def cop(t) -> Column:
    """Heat-pump coefficient of performance: ``5 - (T - 25) / -30 * 2`` clipped to [3, 5]."""
    t = col(t)
    return _clip(F.lit(5.0) - (t - 25.0) / -30.0 * 2.0, 3.0, 5.0)


def cop_factor(t) -> Column:
    """Heat-pump availability: ``-0.0008 T^2 + 0.0176 T + 0.966``, at most 1.07, no floor."""
    t = col(t)
    return _clip(F.lit(-0.0008) * t * t + F.lit(0.0176) * t + F.lit(0.966), None, 1.07)


def price_bin(spot) -> Column:
    """0-based right-closed bin of ``spot`` over BID_EDGES; NULL outside (-500, 5000]."""
    spot = col(spot)
    edges = F.array(*[F.lit(e) for e in BID_EDGES])
    n = F.size(F.filter(edges, lambda e: e < spot)) - 1
    return F.when((spot > BID_EDGES[0]) & (spot <= BID_EDGES[-1]), n.cast("int"))


def bid_edge(i) -> Column:
    edges = F.array(*[F.lit(e) for e in BID_EDGES])
    return F.get(edges, col(i))


def round_half_even_1(x) -> Column:
    """Round half-even to one decimal; ``-0.0`` becomes ``0.0``."""
    return F.rint(col(x) * 10.0) / 10.0 + F.lit(0.0)


def strict_sum(x) -> Column:
    """Sum that is NULL when any input is NULL (SQL ``sum`` skips NULLs)."""
    x = col(x)
    return F.when(F.count_if(x.isNull()) > 0, F.lit(None).cast("double")).otherwise(
        F.coalesce(F.sum(x), F.lit(0.0))
    )


def _rule(name, actual, bound, broken) -> Column:
    name = F.lit(name) if isinstance(name, str) else name
    return F.struct(
        name.alias("rule"),
        actual.cast("double").alias("actual"),
        bound.cast("double").alias("bound"),
        F.coalesce(broken, F.lit(True)).alias("broken"),
    )


def rule_le(name, actual, bound, tol: float = TOLERANCE) -> Column:
    """Rule ``actual <= bound``; broken above the tolerance or on NULL."""
    return _rule(name, actual, bound, actual - bound > tol)


def rule_ge(name, actual, bound, tol: float = TOLERANCE) -> Column:
    """Rule ``actual >= bound``; broken below the tolerance or on NULL."""
    return _rule(name, actual, bound, bound - actual > tol)


def rule_eq(name, actual, bound, tol: float = TOLERANCE) -> Column:
    """Rule ``actual == bound`` within the tolerance; broken on NULL."""
    return _rule(name, actual, bound, F.abs(actual - bound) > tol)


def broken_rules(df, keys: list[str], rules: list[Column]):
    """One row per broken rule: ``keys + [rule, actual, bound]``."""
    return (
        df.select(*keys, F.inline(F.array(*rules)))
        .filter(F.col("broken"))
        .drop("broken")
    )
