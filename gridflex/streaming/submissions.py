"""Plan submissions per hour of arrival, counted as they stream in.

Submissions may arrive any time after the hour they belong to, and an exact
repeat may come in any later micro-batch. A stateful stream would have to keep
every window and every row open for ever. The stream therefore appends narrow
rows (keys and a digest of the submission) to a change table, and the counts
are taken over the distinct ones.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflex.functions.scalar import normalise_area
from gridflex.operators.joins import join_small
from gridflex.sources.tables import read_table
from gridflex.streaming.changes import consume, landed_stream, table_files, write_batch
from gridflex.streaming.plan_intake import state_root

_NARROW = "site_id bigint, submitted_at timestamp_ntz, revised boolean, late boolean, digest binary"


def _digest(rows: DataFrame) -> Column:
    """Equal for equal submissions only: their text form names every field that has a value.

    Adding zero makes negative zero, which equals zero but is written differently, the same.
    """
    plain = [(F.col(c) + F.lit(0.0)).alias(c) if kind == "double" else c for c, kind in rows.dtypes if c != "reserves"]
    offers = F.transform("reserves", lambda x: F.struct(x["service"].alias("service"), (x["mw"] + F.lit(0.0)).alias("mw")))
    return F.unhex(F.md5(F.to_json(F.struct(*plain, offers.alias("reserves")))))


def run_submission_stream(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None):
    """Record every available submission under ``source`` in the change table of ``out_dir`` and stop."""

    def record(batch: DataFrame, batch_id: int) -> None:
        narrow = batch.select(
            "site_id",
            "submitted_at",
            F.coalesce(F.col("revision") > 1, F.lit(False)).alias("revised"),
            F.coalesce(F.col("submitted_at") > F.col("ts"), F.lit(False)).alias("late"),
            _digest(batch).alias("digest"),
        )
        write_batch(narrow.distinct(), batch_id, os.path.join(out_dir, "submissions"))

    return consume(landed_stream(spark, "dispatch_plans", source, max_files_per_trigger), record, out_dir)


def submissions_per_hour(spark: SparkSession, out_dir: str, sites: DataFrame) -> DataFrame:
    """Submissions, revisions and late rows per hour of arrival and price area (NULL for unknown sites)."""
    landed = spark.read.schema(_NARROW).parquet(os.path.join(out_dir, "submissions"))
    rows = landed.drop("batch_id").distinct()
    # Counting per site first leaves the area lookup a table of sites and hours instead of all submissions.
    per_site = rows.groupBy("site_id", F.window("submitted_at", "1 hour")["start"].alias("window_start")).agg(
        F.count("*").alias("rows"), F.count_if("revised").alias("revised"), F.count_if("late").alias("late")
    )
    areas = sites.select("site_id", normalise_area("area").alias("area")).dropDuplicates(["site_id"])
    return (
        join_small(per_site, areas, "site_id", "left")
        .groupBy("window_start", "area")
        .agg(*[F.sum(c).alias(c) for c in ("rows", "revised", "late")])
    )


def submission_windows(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed plans of ``root`` and count the submissions per hour of arrival and area."""
    out_dir = os.path.join(state_root(spark), f"submissions-{uuid.uuid4().hex}")
    run_submission_stream(spark, table_files(root, "dispatch_plans"), out_dir)
    return submissions_per_hour(spark, out_dir, read_table(spark, root, "sites"))
