"""Operating curves fitted from measured points: line fits, segment curves, envelopes.

All three are single ``groupBy().agg`` passes over ``unit_points`` keyed by
unit or segment; the groups are small and many, so they spread evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT = ["site_id", "unit", "segment"]
UNIT = ["site_id", "unit"]

# (x, y) pairs fitted per segment: power on heat, fuel on heat, battery factor on power.
FIT_PAIRS = [("q", "p"), ("q", "f"), ("p", "e")]


def _fit(x: str, y: str):
    """Least-squares slope and intercept aggregates with the degenerate cases pinned.

    One row: both NULL. Two or more rows with one x value: slope 0 and the mean of y.
    """
    n = F.count("*")
    flat = F.min(x) == F.max(x)
    slope = F.when(n < 2, F.lit(None).cast("double")).when(flat, F.lit(0.0)).otherwise(F.regr_slope(y, x))
    intercept = F.when(n < 2, F.lit(None).cast("double")).when(flat, F.avg(y)).otherwise(F.regr_intercept(y, x))
    return slope, intercept


def line_fits(points: DataFrame) -> DataFrame:
    """Long form: one row per (site_id, unit, segment, x, y) with n, slope, intercept."""
    aggs = [F.count("*").alias("n")]
    for x, y in FIT_PAIRS:
        s, i = _fit(x, y)
        aggs += [s.alias(f"s_{x}{y}"), i.alias(f"i_{x}{y}")]
    wide = points.groupBy(*SEGMENT).agg(*aggs)
    return wide.select(
        *SEGMENT,
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(x).alias("x"),
                        F.lit(y).alias("y"),
                        F.col("n").cast("bigint").alias("n"),
                        F.col(f"s_{x}{y}").alias("slope"),
                        F.col(f"i_{x}{y}").alias("intercept"),
                    )
                    for x, y in FIT_PAIRS
                ]
            )
        ),
    )


def segment_curves(points: DataFrame, step_minutes: int = 60) -> DataFrame:
    """One row per (site_id, unit, segment): ranges, fitted lines, direction, node, means, ramps.

    Ramps are converted from MW per minute to MW per step of ``step_minutes``.
    """
    a_pe, b_pe = _fit("p", "e")
    a_qp, b_qp = _fit("q", "p")
    a_qf, b_qf = _fit("q", "f")
    out = points.groupBy(*SEGMENT).agg(
        F.min("p").alias("p_min"), F.max("p").alias("p_max"),
        F.min("e").alias("e_min"), F.max("e").alias("e_max"),
        F.min("q").alias("q_min"), F.max("q").alias("q_max"),
        F.min("f").alias("f_min"), F.max("f").alias("f_max"),
        a_pe.alias("a_pe"), b_pe.alias("b_pe"),
        a_qp.alias("a_qp"), b_qp.alias("b_qp"),
        a_qf.alias("a_qf"), b_qf.alias("b_qf"),
        F.max_by("node", F.struct(F.abs("p"), -F.col("node"))).alias("node"),
        F.avg("cv").alias("cv"),
        F.avg("bypass").alias("bypass_share"),
        F.avg("temperature").alias("temperature"),
        F.avg("p_mc").alias("p_mc"),
        F.avg("q_mc").alias("q_mc"),
        F.avg("f_mc").alias("f_mc"),
        F.avg("anc_cost").alias("anc_cost"),
        (F.avg("ramp_up") * step_minutes).alias("ramp_up"),
        (F.avg("ramp_down") * step_minutes).alias("ramp_down"),
    )
    return out.withColumn(
        "direction", F.when(F.col("p_min") < 0, F.lit(-1)).otherwise(F.lit(1)).cast("int")
    ).select(
        *SEGMENT, "p_min", "p_max", "e_min", "e_max", "q_min", "q_max", "f_min", "f_max",
        "a_pe", "b_pe", "a_qp", "b_qp", "a_qf", "b_qf", "direction", "node", "cv", "bypass_share",
        "temperature", "p_mc", "q_mc", "f_mc", "anc_cost", "ramp_up", "ramp_down",
    )


def unit_envelopes(curves: DataFrame) -> DataFrame:
    """Per-unit operating envelope from its segment curves.

    With ``x = max q_max / max cv`` (0 unless ``max cv > 0``):
    ``p_abs = max |P| + x``, ``p_lb = min(min p_min, 0)``,
    ``p_ub = max(max p_max, 0) + x``, ``q_ub = max q_max + max p_max * max bypass_share``,
    ``f_ub = max f_max``; ``anc_cost`` is the largest. Also the unit-wide
    maxima and minima other rules use (cv, bypass share, direction, p_min and
    the smallest up and down ramps).
    """
    env = curves.groupBy(*UNIT).agg(
        F.max(F.greatest(F.abs("p_min"), F.abs("p_max"))).alias("p_absmax"),
        F.min("p_min").alias("min_p_min"),
        F.max("p_max").alias("max_p_max"),
        F.max("q_max").alias("max_q_max"),
        F.max("f_max").alias("f_ub"),
        F.max("cv").alias("max_cv"),
        F.max("bypass_share").alias("max_bypass_share"),
        F.max("direction").alias("max_direction"),
        F.max("anc_cost").alias("anc_cost"),
        F.min("ramp_up").alias("min_ramp_up"),
        F.min("ramp_down").alias("min_ramp_down"),
    )
    x = F.when(F.col("max_cv") > 0, F.try_divide("max_q_max", "max_cv")).otherwise(F.lit(0.0))
    p_lb = F.when(F.col("min_p_min") < 0, F.col("min_p_min")).otherwise(F.lit(0.0))
    p_top = F.when(F.col("max_p_max") > 0, F.col("max_p_max")).otherwise(F.lit(0.0))
    return env.select(
        *UNIT,
        (F.col("p_absmax") + x).alias("p_abs"),
        F.when(F.col("min_p_min").isNotNull(), p_lb).alias("p_lb"),
        F.when(F.col("max_p_max").isNotNull(), p_top + x).alias("p_ub"),
        (F.col("max_q_max") + F.col("max_p_max") * F.col("max_bypass_share")).alias("q_ub"),
        "f_ub",
        "anc_cost",
        "max_cv",
        "max_bypass_share",
        "max_direction",
        "min_p_min",
        "min_ramp_up",
        "min_ramp_down",
    )


def segment_arrays(curves: DataFrame) -> DataFrame:
    """Per unit, its segment curves as one array (sorted by segment name).

    The array is bounded by the segments of one unit, so it is safe to carry
    on every unit-hour row for row-local candidate enumeration.
    """
    cols = [c for c in curves.columns if c not in UNIT]
    return curves.groupBy(*UNIT).agg(F.array_sort(F.collect_list(F.struct(*cols))).alias("segments"))
