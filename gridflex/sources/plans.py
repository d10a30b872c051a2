"""Dispatch plan intake: validation, quarantine and the current plan table.

``dispatch_plans`` is the fact table that grows with the fleet. Intake keeps
one row per (site, scenario, unit, hour): the highest revision wins, then the
latest submission. The rows are dealt out by unit series and sorted once for
that, and windows over a unit's hours find them in place afterwards, so no later
step shuffles or sorts them again. A series has at most one row per hour and
revision, so no key is hot even when one portfolio site holds a large share of
the rows. Validation against sites and units uses size-checked broadcast
semi-joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridflex.operators.joins import join_small

PLAN_KEY = ["site_id", "scenario_id", "unit", "ts"]
SERIES = ["site_id", "scenario_id", "unit"]
PLAN_COLUMNS = [
    "site_id", "scenario_id", "unit", "ts", "segment", "p_line", "q_line", "bypass", "condens",
    "charge", "discharge", "reserves", "revision", "submitted_at",
]
STORE = "store"

# Plan rows that one task sorts at a time, so that they fit in its memory at any size of the table.
ROWS_A_TASK = 200_000

# Order in which plan row checks are reported; the first failing one is the reason.
REASONS = ["unknown_site", "unknown_unit", "outside_span", "missing_power", "store_without_store"]


def _flag_rows(plans: DataFrame, sites: DataFrame, units: DataFrame, start: str, end: str) -> DataFrame:
    site_flags = sites.select(
        "site_id", F.lit(True).alias("_site_known"), F.col("store_size").isNotNull().alias("_has_store")
    )
    unit_flags = units.select("site_id", "unit").distinct().withColumn("_unit_known", F.lit(True))
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    df = join_small(plans, site_flags, "site_id", "left", max_rows=5_000_000)
    df = join_small(df, unit_flags, ["site_id", "unit"], "left", max_rows=20_000_000)
    is_store = F.col("unit") == STORE
    reason = (
        F.when(F.col("_site_known").isNull(), F.lit("unknown_site"))
        .when(~is_store & F.col("_unit_known").isNull(), F.lit("unknown_unit"))
        .when((F.col("ts") < lo) | (F.col("ts") >= hi), F.lit("outside_span"))
        .when(~is_store & (F.col("p_line").isNull() | F.col("q_line").isNull()), F.lit("missing_power"))
        .when(is_store & ~F.col("_has_store"), F.lit("store_without_store"))
    )
    return df.withColumn("reason", reason).drop("_site_known", "_unit_known", "_has_store")


def quarantine(plans: DataFrame, sites: DataFrame, units: DataFrame, start: str, end: str) -> DataFrame:
    """Distinct plan rows failing a check, with the first failing reason."""
    keys = PLAN_KEY + ["revision", "submitted_at"]
    return (
        _flag_rows(plans.dropDuplicates(keys), sites, units, start, end)
        .filter(F.col("reason").isNotNull())
        .select(*keys, "reason")
    )


def _dealt_out(rows: DataFrame, size: int) -> DataFrame:
    """Plan rows by unit series, in as many partitions as a table of ``size`` rows needs, and at least two."""
    return rows.repartition(max(2, -(-size // ROWS_A_TASK)), *SERIES)


def latest(df: DataFrame, size: int, rank: Column | None = None) -> DataFrame:
    """The row of each plan hour that ranks highest, the latest revision by default; ``df`` has at most ``size`` rows.

    Only the columns that a job uses are shuffled and sorted.
    """
    order = [F.col("revision"), F.col("submitted_at")] if rank is None else [rank]
    best_first = Window.partitionBy(*PLAN_KEY).orderBy(*[x.desc() for x in order])
    ranked = _dealt_out(df, size).withColumn("_place", F.row_number().over(best_first))
    return ranked.filter("_place = 1").select(*PLAN_COLUMNS, (F.col("submitted_at") > F.col("ts")).alias("late"))


def current_plans(
    plans: DataFrame,
    start: str,
    end: str,
    sites: DataFrame | None = None,
    units: DataFrame | None = None,
    rank: Column | None = None,
) -> DataFrame:
    """Current plan table: one row per (site, scenario, unit, ts), latest revision winning.

    With ``rank`` the row that it ranks highest wins instead, as with ``known_by``.

    With ``sites`` and ``units`` the rows of unknown sites and units are
    rejected (``store`` is always a known unit); without them only the span is
    checked. Re-running on the same input or on input with more repeats gives
    the same table.
    """
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    df = plans.filter((F.col("ts") >= lo) & (F.col("ts") < hi))
    if sites is not None:
        df = join_small(df, sites.select("site_id").distinct(), "site_id", "left_semi", max_rows=5_000_000)
    if units is not None:
        known = units.select("site_id", "unit").unionByName(
            sites.select("site_id", F.lit(STORE).alias("unit")) if sites is not None else units.select("site_id", F.lit(STORE).alias("unit"))
        ).distinct()
        df = join_small(df, known, ["site_id", "unit"], "left_semi", max_rows=20_000_000)
    return latest(df.select(*PLAN_COLUMNS), plans.count(), rank)


def known_by(time: Column) -> Column:
    """Rank of plan rows by what was known at ``time``: the latest revision by then, before any the lowest."""
    known = F.coalesce(F.col("submitted_at") <= time, F.lit(False))
    revision = F.when(known, F.col("revision")).otherwise(-F.col("revision"))
    return F.struct(known.alias("known"), revision.alias("revision"), F.col("submitted_at"))


def merge_plans(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` plan rows into a current plan table (higher revision wins)."""
    both = current.select(*PLAN_COLUMNS).unionByName(incoming.select(*PLAN_COLUMNS))
    return latest(both, both.count())


def _newest_first(c: str):
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return -F.timestamp_diff("MICROSECOND", epoch, F.col(c))


def revision_changes(plans: DataFrame) -> DataFrame:
    """What each re-submitted plan hour changed between its first and last revision."""
    columns = ["revision", "submitted_at", "segment", "p_line", "q_line"]
    # Dealt out by series once, the rows need no further shuffle for either grouping.
    dealt = _dealt_out(plans.select(*PLAN_KEY, *columns), plans.count())
    d = dealt.dropDuplicates(PLAN_KEY + ["revision", "submitted_at"])
    row = F.struct(*columns)
    agg = d.groupBy(*PLAN_KEY).agg(
        F.min_by(row, F.struct("revision", _newest_first("submitted_at"))).alias("a"),
        F.max_by(row, F.struct("revision", "submitted_at")).alias("b"),
        F.countDistinct("revision").alias("revisions"),
    )
    return agg.filter(F.col("revisions") >= 2).select(
        *PLAN_KEY,
        F.col("a.revision").alias("first_revision"),
        F.col("b.revision").alias("last_revision"),
        F.col("revisions").cast("bigint").alias("revisions"),
        (F.col("b.p_line") - F.col("a.p_line")).alias("dp_line"),
        (F.col("b.q_line") - F.col("a.q_line")).alias("dq_line"),
        (~F.col("a.segment").eqNullSafe(F.col("b.segment"))).alias("segment_changed"),
        (F.timestamp_diff("SECOND", F.col("ts"), F.col("b.submitted_at")) / 3600.0).alias("late_hours"),
    )


def write_current_plans(current: DataFrame, path: str) -> None:
    """Write the current plan table partitioned by plan date (UTC)."""
    (
        current.withColumn("plan_date", F.to_date("ts"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("plan_date")
        .parquet(path)
    )
