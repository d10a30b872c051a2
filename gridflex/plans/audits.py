"""Audit jobs: every rule of the operating model checked over the current plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflex.operators import audit, horizon
from gridflex.plans.fleet import Fleet
from gridflex.sources import market
from gridflex.sources.commitments import summed_commitments


def _shares(f: Fleet) -> DataFrame:
    return (
        f.table("units").dropDuplicates(["site_id", "unit"])
        .select("site_id", "unit", F.inline("shares"))
        .groupBy("site_id", "unit", "service").agg(F.max("share").alias("share"))
    )


def audit_operating_limits(spark: SparkSession, root: str, fleet: Fleet | None = None) -> DataFrame:
    return audit.operating_limits((fleet or Fleet(spark, root)).flows)


def audit_ramps(spark: SparkSession, root: str, fleet: Fleet | None = None) -> DataFrame:
    return audit.ramps((fleet or Fleet(spark, root)).flows)


def audit_reserve_capacity(spark: SparkSession, root: str, fleet: Fleet | None = None) -> DataFrame:
    f = fleet or Fleet(spark, root)
    return audit.reserve_capacity(f.costed, f.services, _shares(f))


def audit_battery_energy(spark: SparkSession, root: str, fleet: Fleet | None = None) -> DataFrame:
    f = fleet or Fleet(spark, root).of_kind("battery")
    return audit.battery_energy(f.costed, f.services)


def audit_heat_store(spark: SparkSession, root: str, fleet: Fleet | None = None) -> DataFrame:
    f = fleet or Fleet(spark, root)
    return audit.heat_store(f.store_levels, f.flows, f.services)


def audit_heat_supply(spark: SparkSession, root: str, fleet: Fleet | None = None) -> DataFrame:
    f = fleet or Fleet(spark, root)
    heat_sites = f.assets.filter(F.col("kind").isin("plant", "heat_pump")).select("site_id").distinct()
    store_rows = f.current.filter(F.col("unit") == "store")
    return audit.heat_supply(f.flows, store_rows, f.site_hours, heat_sites, f.site_attrs)


def audit_reserve_blocks(spark: SparkSession, root: str, fleet: Fleet | None = None) -> DataFrame:
    return audit.reserve_blocks((fleet or Fleet(spark, root)).current)


def audit_market_volume(spark: SparkSession, root: str, fleet: Fleet | None = None) -> DataFrame:
    f = fleet or Fleet(spark, root)
    return audit.market_volume(f.current, market.ffr_prices(f.current_records))


def binding_of(f: Fleet) -> DataFrame:
    batched = horizon.horizon_batches(f.site_hours.select("site_id", "ts"), ["site_id"], 1)
    windows = horizon.lookahead_windows(batched, ["site_id"], 1, 1)
    return horizon.binding_commitments(windows, summed_commitments(f.table("sold_capacity")))


def audit_commitments(spark: SparkSession, root: str, fleet: Fleet | None = None) -> DataFrame:
    f = fleet or Fleet(spark, root)
    return audit.commitments(binding_of(f), f.current, f.net_position)


def plan_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every broken rule of every current plan, without repeats."""
    parts = [
        audit_operating_limits, audit_ramps, audit_reserve_capacity, audit_battery_energy, audit_heat_store,
        audit_heat_supply, audit_reserve_blocks, audit_market_volume, audit_commitments,
    ]
    fleet = Fleet(spark, root)
    out = None
    for part in parts:
        df = part(spark, root, fleet)
        out = df if out is None else out.unionByName(df)
    return out.dropDuplicates(["site_id", "scenario_id", "unit", "ts", "rule"])


def write_violations(violations: DataFrame, path: str) -> None:
    """Write the violation table partitioned by scenario, beside the plans."""
    violations.write.mode("overwrite").partitionBy("scenario_id").parquet(path)
