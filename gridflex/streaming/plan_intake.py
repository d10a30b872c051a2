"""Continuous plan intake with Structured Streaming.

Submitted plan rows are read as a file stream with the fixed plan schema.
Each micro-batch is validated against the site and unit sheets; bad rows go to
a quarantine table and good rows are reduced to one winner per plan key and
appended to a change table under the micro-batch id. Writing a batch replaces
only that batch's partition, so a batch replayed after a restart (the
checkpoint records which batches committed) is written again, never twice.
The current plan table is the change table reduced by the same "highest
revision, then latest submission" rule as the batch intake, so arrival order
and micro-batch boundaries cannot change it, and a revision that arrives
after a higher one never replaces it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflex.operators.joins import small
from gridflex.sources.plans import PLAN_COLUMNS, STORE, latest
from gridflex.sources.tables import SCHEMAS, read_table
from gridflex.streaming.changes import consume, landed_stream, table_files, write_batch


def state_root(spark: SparkSession) -> str:
    """The shared folder for stream state: the session's ``spark.checkpoint.dir``.

    Only a local-mode session without that setting gets a fresh folder on the
    local disk (there is a single machine, so local state is shared state).
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a shared folder for streaming state")
    return tempfile.mkdtemp(prefix="gridflex-stream-")


def _validate(batch: DataFrame, sites: DataFrame | None, units: DataFrame | None, start: str, end: str) -> DataFrame:
    if sites is None or units is None:
        df = batch.withColumns({"_site": F.lit(True), "_unit": F.lit(True)})
    else:
        site_ok = sites.select("site_id", F.lit(True).alias("_site"))
        unit_ok = units.select("site_id", "unit").distinct().withColumn("_unit", F.lit(True))
        df = batch.join(site_ok, "site_id", "left").join(unit_ok, ["site_id", "unit"], "left")
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    reason = (
        F.when(F.col("_site").isNull(), F.lit("unknown_site"))
        .when((F.col("unit") != STORE) & F.col("_unit").isNull(), F.lit("unknown_unit"))
        .when((F.col("ts") < lo) | (F.col("ts") >= hi), F.lit("outside_span"))
    )
    return df.withColumn("reason", reason).drop("_site", "_unit")


def run_plan_stream(spark: SparkSession, source: str, sites: DataFrame | None, units: DataFrame | None,
                    out_dir: str, start: str, end: str, max_files_per_trigger: int | None = None):
    """Consume every available plan file under ``source`` and stop; returns the finished query.

    ``out_dir`` holds the checkpoint, the change table and the quarantine
    table; running again with the same ``out_dir`` resumes where it stopped.
    Without ``sites`` and ``units`` only the period is checked.
    """
    changes = os.path.join(out_dir, "changes")
    quarantine = os.path.join(out_dir, "quarantine")
    site_keys = small(sites.select("site_id").distinct(), 5_000_000) if sites is not None else None
    unit_keys = small(units.select("site_id", "unit").distinct(), 20_000_000) if units is not None else None

    def upsert(batch: DataFrame, batch_id: int) -> None:
        flagged = _validate(batch, site_keys, unit_keys, start, end)
        write_batch(flagged.filter(F.col("reason").isNotNull()), batch_id, quarantine)
        good = flagged.filter(F.col("reason").isNull()).select(*PLAN_COLUMNS)
        write_batch(latest(good, batch.count()), batch_id, changes)

    return consume(landed_stream(spark, "dispatch_plans", source, max_files_per_trigger), upsert, out_dir)


def current_from_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current plan table: the change table reduced to the winning row per plan key."""
    changes = spark.read.schema(SCHEMAS["dispatch_plans"] + ", late boolean, batch_id bigint").parquet(
        os.path.join(out_dir, "changes")
    )
    return latest(changes.select(*PLAN_COLUMNS), changes.count())


def plan_stream_intake(spark: SparkSession, root: str, start: str = "2024-10-01 00:00:00",
                       end: str = "2024-12-01 00:00:00") -> DataFrame:
    """Run the streaming intake over the landed plans of ``root`` and return the current plan table."""
    out_dir = os.path.join(state_root(spark), f"plan-stream-{uuid.uuid4().hex}")
    run_plan_stream(spark, table_files(root, "dispatch_plans"), read_table(spark, root, "sites"),
                    read_table(spark, root, "units"), out_dir, start, end)
    return current_from_changes(spark, out_dir)


def plan_totals(current: DataFrame) -> DataFrame:
    """Per (site, scenario, ts): unit rows, running units, line power and heat, and reserve MW."""
    units = current.filter(F.col("unit") != STORE)
    mw = F.aggregate(
        F.coalesce("reserves", F.array()), F.lit(0.0), lambda a, x: a + F.coalesce(x["mw"], F.lit(0.0))
    )
    return units.groupBy("site_id", "scenario_id", "ts").agg(
        F.count("*").alias("units"),
        F.count("segment").alias("on_units"),
        F.coalesce(F.sum("p_line"), F.lit(0.0)).alias("p_line_sum"),
        F.coalesce(F.sum("q_line"), F.lit(0.0)).alias("q_line_sum"),
        F.sum(mw).alias("reserve_mw"),
    )


def plan_totals_stream(spark: SparkSession, root: str, start: str = "2024-10-01 00:00:00",
                       end: str = "2024-12-01 00:00:00") -> DataFrame:
    """Stream the landed plans and return per site-hour totals of the current plans.

    Replaced revisions drop out because the totals are taken over the current
    table, which keeps only the winning row of each plan key.
    """
    out_dir = os.path.join(state_root(spark), f"plan-totals-{uuid.uuid4().hex}")
    run_plan_stream(spark, table_files(root, "dispatch_plans"), None, None, out_dir, start, end)
    return plan_totals(current_from_changes(spark, out_dir))
