"""Asset sheets: sites, units and their measured operating points.

The sheets grow with the fleet (thousands of sites per scale unit), so joins
against them are size-checked before a broadcast (see ``gridflex.operators.joins``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflex.functions.scalar import normalise_area, normalise_kind


def site_attributes(sites: DataFrame) -> DataFrame:
    """Sites with the normalised price area: site_id, area, dso, charge_code, station_id, store and bands."""
    return sites.select(
        "site_id",
        normalise_area("area").alias("area"),
        "dso",
        "charge_code",
        "station_id",
        "store_size",
        "store_charge_mw",
        "store_discharge_mw",
        "store_initial",
        "soc_bands",
    )


def distinct_units(units: DataFrame) -> DataFrame:
    """Units with repeated (site_id, unit) rows kept once (they are copies)."""
    return units.dropDuplicates(["site_id", "unit"])


def asset_table(units: DataFrame, sites: DataFrame) -> DataFrame:
    """One typed, validated row per unit of a known site.

    ``kind`` is normalised to plant / heat_pump / battery (NULL otherwise); the
    site's area is trimmed and upper-cased. ``valid`` is false for an unknown
    kind or a battery without capacity or initial charge.
    """
    s = sites.select("site_id", normalise_area("area").alias("area"), "dso", "charge_code")
    u = distinct_units(units).withColumn("kind", normalise_kind("kind"))
    valid = F.col("kind").isNotNull() & ~(
        (F.col("kind") == "battery") & (F.col("capacity").isNull() | F.col("initial").isNull())
    )
    return u.join(s, "site_id").select(
        "site_id",
        "unit",
        "kind",
        "area",
        "dso",
        "charge_code",
        "start_cost",
        "capacity",
        "initial",
        valid.alias("valid"),
    )


def units_of_unknown_sites(units: DataFrame, sites: DataFrame) -> DataFrame:
    """Quarantine: unit rows whose site is not in the site sheet."""
    return distinct_units(units).join(sites.select("site_id"), "site_id", "left_anti").withColumn(
        "reason", F.lit("unknown_site")
    )


def unit_sheet_checks(points: DataFrame, units: DataFrame) -> DataFrame:
    """What is wrong with each unit's sheet of operating points, one row per unit of either table.

    ``segments`` and those with a single row (which can't be fitted), rows that
    repeat another one, rows without an activation cost, and whether the unit
    has points and is listed. Names are compared exactly.
    """
    unit = ["site_id", "unit"]
    rows = points.groupBy(*points.columns).agg(F.count("*").alias("n"))
    found = (
        rows.groupBy(*unit, "segment")
        .agg(
            F.sum("n").alias("n"), F.count("*").alias("different"),
            F.sum(F.when(F.col("anc_cost").isNull(), F.col("n")).otherwise(0)).alias("no_cost"),
        )
        .groupBy(*unit)
        .agg(
            F.count("*").alias("segments"), F.count_if(F.col("n") == 1).alias("single_point_segments"),
            (F.sum("n") - F.sum("different")).alias("repeated_points"), F.sum("no_cost").alias("null_anc_cost"),
        )
        .withColumn("has_points", F.lit(True))
    )
    listed = units.select(*unit).distinct().withColumn("has_unit", F.lit(True))
    counts = ["segments", "single_point_segments", "repeated_points", "null_anc_cost"]
    return found.join(listed, unit, "full").select(
        *unit, *[F.coalesce(x, F.lit(0)).cast("bigint").alias(x) for x in counts],
        *[F.coalesce(x, F.lit(False)).alias(x) for x in ("has_points", "has_unit")],
    )
