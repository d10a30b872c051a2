"""Settlement jobs: flows, costs, storage levels, positions and money per site-hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridflex.functions.scalar import local_time
from gridflex.operators import settlement
from gridflex.operators.site_hours import expand_to_hours
from gridflex.plans.fleet import Fleet

ROW_KEY = settlement.ROW_KEY


def thermal_flows(spark: SparkSession, root: str) -> DataFrame:
    """Physical flows of every current unit-hour: line power, net power, heat, fuel, battery energy."""
    return settlement.thermal_flows(Fleet(spark, root).flows)


def unit_availability(spark: SparkSession, root: str) -> DataFrame:
    """Availability of every unit in every aligned site hour (heat-pump factor, else 1)."""
    f = Fleet(spark, root)
    units = f.assets.join(f.site_attrs.select("site_id", "station_id"), "site_id")
    hours = expand_to_hours(f.dealt_out(units), f.inputs)
    avail = F.when(F.col("kind") == "heat_pump", F.col("cop_factor")).otherwise(F.lit(1.0))
    return hours.select("site_id", "unit", "ts", avail.alias("avail"))


def power_costs(spark: SparkSession, root: str) -> DataFrame:
    """Hourly electricity cost per unit: spot value of net power plus marginal cost and tariff."""
    df = Fleet(spark, root).flows.filter(F.col("in_inputs"))
    return df.select(*ROW_KEY, "spot", "tariff", settlement.power_cost_column().alias("power_cost"))


def unit_costs(spark: SparkSession, root: str) -> DataFrame:
    """Hourly power, heat, fuel and start cost and their total per unit (aligned hours only)."""
    df = settlement.with_costs(Fleet(spark, root).flows).filter(F.col("in_inputs"))
    return df.select(*ROW_KEY, "power_cost", "heat_cost", "fuel_cost", "start", "start_cost", "total_cost")


def unit_starts(spark: SparkSession, root: str) -> DataFrame:
    """Start flag per unit-hour: 1 when the unit turns on after an off hour."""
    df = settlement.with_starts(Fleet(spark, root).flows)
    return df.select(*ROW_KEY, "is_on", "start")


def battery_soc(spark: SparkSession, root: str) -> DataFrame:
    """Battery energy flow and end-of-hour state of charge."""
    df = settlement.with_soc(Fleet(spark, root).of_kind("battery").flows).filter(F.col("kind") == "battery")
    return df.select(*ROW_KEY, "e", "soc")


def soc_wear_cost(spark: SparkSession, root: str) -> DataFrame:
    """Hourly wear cost of each battery from the state-of-charge band it is in."""
    df = settlement.with_wear(settlement.with_soc(Fleet(spark, root).of_kind("battery").flows)).filter(F.col("kind") == "battery")
    return df.select(*ROW_KEY, "soc", "band", "wear_cost")


def heat_store_level(spark: SparkSession, root: str) -> DataFrame:
    """Heat store level per site, scenario and hour, without losses."""
    df = Fleet(spark, root).store_levels
    return df.select("site_id", "scenario_id", "ts", "charge", "discharge", "level")


def reserve_headroom(spark: SparkSession, root: str) -> DataFrame:
    """Upward and downward reserve room of each unit-hour."""
    df = Fleet(spark, root).flows.withColumns(settlement.headroom_columns())
    return df.select(*ROW_KEY, "room_up", "room_down")


def reserve_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Reserve revenue of each unit-hour: offered MW times the unit's margin."""
    df = Fleet(spark, root).enriched.withColumns(settlement.revenue_columns())
    return df.select(*ROW_KEY, "revenue", "unpriced")


def net_position(spark: SparkSession, root: str) -> DataFrame:
    """Net electric position per site, scenario and hour."""
    return Fleet(spark, root).net_position


def plan_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Money per site, scenario and aligned hour: power, heat, fuel, start, wear, reserves, total."""
    return Fleet(spark, root).settlement.select(
        "site_id", "scenario_id", "ts", "power_cost", "heat_cost", "fuel_cost", "start_cost", "wear_cost",
        "reserve_revenue", "total",
    )


def total_cost_of(settled: DataFrame, days: int = 1) -> DataFrame:
    """Cost in millions of DKK per (site, scenario, batch of days) and for the whole run (batch NULL)."""
    w = Window.partitionBy("site_id", "scenario_id").orderBy("ts")
    df = settled.withColumn("batch", (F.floor((F.row_number().over(w) - 1) / (days * 24))).cast("int"))
    batches = df.groupBy("site_id", "scenario_id", "batch").agg(
        F.sum(F.col("total") / 1e6).alias("cost_mdkk"),
        F.count("*").alias("hours"),
        F.count_if(F.col("total").isNull()).alias("null_hours"),
    )
    # The whole run is summed beside its batches, so that the plans are settled once.
    sums = ["cost_mdkk", "hours", "null_hours"]
    run = F.struct(F.lit(None).cast("int").alias("batch"), *[F.sum(c).alias(c) for c in sums])
    return batches.groupBy("site_id", "scenario_id").agg(
        F.collect_list(F.struct("batch", *sums)).alias("batches"), F.array(run).alias("run")
    ).select("site_id", "scenario_id", F.inline(F.concat("batches", "run")))


def total_cost(spark: SparkSession, root: str) -> DataFrame:
    """Plan cost in millions of DKK per daily batch and for the whole run."""
    return total_cost_of(Fleet(spark, root).settlement)


def site_daily_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Settlement per site, scenario and Danish calendar day."""
    s = Fleet(spark, root).settlement.withColumn("day", F.to_date(local_time("ts")))
    money = ["power_cost", "heat_cost", "fuel_cost", "start_cost", "wear_cost", "reserve_revenue", "total"]
    return s.groupBy("site_id", "scenario_id", "day").agg(
        *[F.sum(c).alias(c) for c in money],
        F.count("*").alias("hours"),
        F.count_if(F.col("total").isNull()).alias("null_hours"),
    )


def scenario_cost_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Each alternative scenario's run cost against the same site's base scenario."""
    run = total_cost(spark, root).filter(F.col("batch").isNull())
    base = run.filter(F.col("scenario_id") == 0).select("site_id", F.col("cost_mdkk").alias("base_mdkk"))
    alt = run.filter(F.col("scenario_id") != 0).select("site_id", "scenario_id", "cost_mdkk")
    return alt.join(base, "site_id").withColumn("delta_mdkk", F.col("cost_mdkk") - F.col("base_mdkk"))


def area_fleet_position(spark: SparkSession, root: str) -> DataFrame:
    """Fleet net position per price area and hour in the base scenario, beside the spot price."""
    from gridflex.sources import market

    f = Fleet(spark, root)
    pos = f.net_position.filter(F.col("scenario_id") == 0).join(
        f.site_attrs.select("site_id", "area"), "site_id"
    )
    agg = pos.groupBy("area", "ts").agg(
        F.sum("net_p").alias("net_p"),
        F.count("*").alias("sites"),
        F.count_if(F.col("net_p").isNull()).alias("null_sites"),
    )
    spot = market.spot_prices(f.current_records).select(F.col("price_area").alias("area"), "ts", "spot")
    return agg.join(spot, ["area", "ts"], "left").select("area", "ts", "net_p", "sites", "null_sites", "spot")
