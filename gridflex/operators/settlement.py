"""Settlement of any schedule: physical flows, money per unit-hour and storage levels.

The input is a plan table (ours, a third party's or a metered one) with at
most one active segment per unit-hour. ``enrich_unit_hours`` attaches the
unit's sheet, its active segment curve, its envelope, the reserve services it
may sell and the site-hour inputs, each through a size-checked broadcast join,
so the plan rows are never shuffled to meet their dimensions. Everything after
that is row-local column arithmetic, plus windows partitioned by unit (starts,
state of charge) or site-scenario (heat store), each a small series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridflex.functions.scalar import strict_sum
from gridflex.operators.joins import join_small
from gridflex.operators.site_hours import lookup_hours
from gridflex.sources.plans import STORE

UNIT_KEY = ["site_id", "scenario_id", "unit"]
ROW_KEY = ["site_id", "scenario_id", "unit", "ts"]
SITE_HOUR = ["site_id", "scenario_id", "ts"]
SEG_FIELDS = [
    "p_min", "p_max", "e_min", "e_max", "q_min", "q_max", "f_min", "f_max", "a_qp", "b_qp", "a_qf",
    "b_qf", "direction", "cv", "bypass_share", "temperature", "p_mc", "q_mc", "f_mc", "ramp_up",
    "ramp_down",
]
UNIT_MAX_ROWS = 20_000_000


def unit_services(assets: DataFrame, units: DataFrame, services: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Reserve services each unit may sell, with its share and expected activation cost.

    A service qualifies when it is active, sold in the site's area (or in every
    area) and listed in the unit's shares with a positive share.
    Columns: site_id, unit, service, share, cost, up, down, nem, running,
    energy_res, clearing_order, rank.
    """
    shares = (
        units.dropDuplicates(["site_id", "unit"])
        .select("site_id", "unit", F.inline("shares"))
        .groupBy("site_id", "unit", "service")
        .agg(F.max("share").alias("share"))
    )
    rank = F.row_number().over(Window.orderBy("clearing_order", "service"))
    svc = services.filter(F.col("active") == 1).withColumn("rank", rank.cast("int"))
    site_area = assets.select("site_id", "unit", "area")
    env = envelopes.select("site_id", "unit", "anc_cost")
    out = (
        shares.filter(F.col("share") > 0)
        .join(F.broadcast(svc.withColumnRenamed("area", "service_area")), "service")
        .join(site_area, ["site_id", "unit"])
        .filter(F.col("service_area").isNull() | (F.col("service_area") == F.col("area")))
        .join(env, ["site_id", "unit"], "left")
    )
    return out.select(
        "site_id", "unit", "service", "share",
        (F.col("load_factor") * F.col("anc_cost")).alias("cost"),
        "up", "down", "nem", "running", "energy_res", "clearing_order", "rank",
    )


def unit_service_maps(unit_svc: DataFrame) -> DataFrame:
    """Per unit: ``cost_map`` (service -> expected activation cost) and the sorted ``offers`` list."""
    entry = F.struct("rank", "service", "share", "cost", "up", "down", "nem", "running", "energy_res")
    return unit_svc.groupBy("site_id", "unit").agg(
        F.map_from_entries(F.collect_list(F.struct("service", "cost"))).alias("cost_map"),
        F.array_sort(F.collect_list(entry)).alias("offers"),
    )


def enrich_unit_hours(
    current: DataFrame,
    assets: DataFrame,
    site_attrs: DataFrame,
    curves: DataFrame,
    envelopes: DataFrame,
    svc_maps: DataFrame,
    inputs,
) -> DataFrame:
    """Plan rows with everything settlement, audit and reports need.

    Store rows stay, without a unit sheet. Adds kind, start cost, capacity, initial, area, soc_bands, the active
    segment as ``seg`` (NULL when off or unknown), the envelope columns, the
    unit's ``cost_map`` and ``offers``, the site-hour inputs and ``avail``.
    """
    a = assets.filter(F.col("unit") != STORE).select("site_id", "unit", "kind", "start_cost", "capacity", "initial")
    s = site_attrs.select("site_id", "area", "dso", "charge_code", "station_id", "soc_bands")
    seg = curves.select("site_id", "unit", "segment", F.struct(*SEG_FIELDS).alias("seg"))
    df = join_small(current, a, ["site_id", "unit"], "left", UNIT_MAX_ROWS)
    df = join_small(df, s, "site_id", "left", UNIT_MAX_ROWS)
    df = join_small(df, seg, ["site_id", "unit", "segment"], "left", UNIT_MAX_ROWS)
    df = join_small(df, envelopes, ["site_id", "unit"], "left", UNIT_MAX_ROWS)
    df = join_small(df, svc_maps, ["site_id", "unit"], "left", UNIT_MAX_ROWS)
    df = lookup_hours(df, inputs)
    avail = F.when(F.col("in_inputs") & (F.col("kind") == "heat_pump"), F.col("cop_factor")).otherwise(F.lit(1.0))
    return df.withColumn("avail", avail).withColumn(
        "is_on", F.col("segment").isNotNull().cast("int")
    )


def flow_columns(kind: Column, is_on: Column, seg: Column, p_line: Column, q_line: Column,
                 bypass: Column, condens: Column, avail: Column, max_cv: Column) -> dict[str, Column]:
    """Physical flows of one unit-hour (see ``thermal_flows``) as column expressions."""
    on = is_on == 1
    plant = kind.isin("plant", "heat_pump")
    battery = kind == "battery"
    zero = F.lit(0.0)
    null = F.lit(None).cast("double")
    line_from_heat = F.when(avail <= 0, null).otherwise(
        F.try_divide(seg["a_qp"] * q_line + seg["b_qp"], avail)
    )
    plant_p_line = F.when(seg["q_min"].isNull(), null).when(seg["q_min"] > 0, line_from_heat).otherwise(p_line)
    out_p_line = F.when(~on, zero).when(plant, plant_p_line).otherwise(p_line)
    out_q_line = F.when(~on, zero).otherwise(q_line)
    p = F.when(~on, zero).when(plant, plant_p_line - bypass + condens).when(battery, p_line).otherwise(null)
    q = F.when(~on, zero).when(plant, q_line + bypass - condens * max_cv).when(battery, zero).otherwise(null)
    f = F.when(~on, zero).when(plant, seg["a_qf"] * q_line + seg["b_qf"]).when(battery, zero).otherwise(null)
    e = F.when(~on, zero).when(plant, zero).when(battery, p_line * seg["e_max"]).otherwise(null)
    return {"p_line": out_p_line, "q_line": out_q_line, "p": p, "q": q, "f": f, "e": e}


def with_flows(enriched: DataFrame) -> DataFrame:
    """Add p_line, q_line (settled), p, q, f, e; keep the plan's values as plan_p_line, plan_q_line."""
    df = enriched.withColumnsRenamed({"p_line": "plan_p_line", "q_line": "plan_q_line"})
    cols = flow_columns(
        F.col("kind"), F.col("is_on"), F.col("seg"), F.col("plan_p_line"), F.col("plan_q_line"),
        F.col("bypass"), F.col("condens"), F.col("avail"), F.col("max_cv"),
    )
    return df.withColumns(cols)


FLOW_COLUMNS = ["site_id", "scenario_id", "unit", "ts", "kind", "segment", "is_on", "p_line", "q_line",
                "bypass", "condens", "p", "q", "f", "e"]


def thermal_flows(flows: DataFrame) -> DataFrame:
    return flows.select(*FLOW_COLUMNS)


def power_cost_column(kind=None, is_on=None, seg=None, p=None, p_line=None, bypass=None, condens=None,
                      spot=None, tariff=None) -> Column:
    """``-p * spot + (p_line * direction - bypass + condens) * (p_mc + t)``; t is the tariff when consuming."""
    kind = F.col("kind") if kind is None else kind
    is_on = F.col("is_on") if is_on is None else is_on
    seg = F.col("seg") if seg is None else seg
    p = F.col("p") if p is None else p
    p_line = F.col("p_line") if p_line is None else p_line
    bypass = F.col("bypass") if bypass is None else bypass
    condens = F.col("condens") if condens is None else condens
    spot = F.col("spot") if spot is None else spot
    tariff = F.col("tariff") if tariff is None else tariff
    battery = kind == "battery"
    by = F.when(battery, F.lit(0.0)).otherwise(bypass)
    co = F.when(battery, F.lit(0.0)).otherwise(condens)
    t = F.when(seg["direction"] == -1, tariff).otherwise(F.lit(0.0))
    cost = -p * spot + (p_line * seg["direction"] - by + co) * (seg["p_mc"] + t)
    return F.when(is_on == 0, F.lit(0.0)).otherwise(cost)


def heat_cost_column() -> Column:
    on = F.col("is_on") == 1
    plant = F.col("kind").isin("plant", "heat_pump")
    seg = F.col("seg")
    cost = (F.col("q_line") + F.col("bypass") - F.col("condens") * seg["cv"]) * seg["q_mc"]
    return F.when(~on, F.lit(0.0)).when(plant, cost).when(F.col("kind") == "battery", F.lit(0.0))


def fuel_cost_column() -> Column:
    on = F.col("is_on") == 1
    plant = F.col("kind").isin("plant", "heat_pump")
    return F.when(~on, F.lit(0.0)).when(plant, F.col("f") * F.col("seg")["f_mc"]).when(
        F.col("kind") == "battery", F.lit(0.0)
    )


def with_starts(df: DataFrame) -> DataFrame:
    """``start = max(is_on - previous is_on, 0)`` per unit in ts order; 0 in the first row."""
    w = Window.partitionBy(*UNIT_KEY).orderBy("ts")
    prev = F.lag("is_on").over(w)
    return df.withColumn(
        "start", F.when(prev.isNull(), F.lit(0)).otherwise(F.greatest(F.col("is_on") - prev, F.lit(0))).cast("int")
    )


def with_costs(flows: DataFrame) -> DataFrame:
    """Add start, power_cost, heat_cost, fuel_cost, start_cost and total_cost (DKK; negative is profit).

    A unit without a known start cost has NULL only in the hours in which it starts.
    """
    df = with_starts(flows)
    df = df.withColumns(
        {
            "power_cost": power_cost_column(),
            "heat_cost": heat_cost_column(),
            "fuel_cost": fuel_cost_column(),
            "start_cost": F.when(F.col("start") == 0, F.lit(0.0)).otherwise(F.col("start_cost")),
        }
    )
    return df.withColumn(
        "total_cost", F.col("power_cost") + F.col("heat_cost") + F.col("fuel_cost") + F.col("start_cost")
    )


def running_level(initial: Column, delta: Column, w: Window) -> Column:
    """``initial + running sum of delta``; NULL from the first NULL onwards."""
    nulls = F.sum(F.when(delta.isNull() | initial.isNull(), 1).otherwise(0)).over(w)
    return F.when(nulls > 0, F.lit(None).cast("double")).otherwise(initial + F.sum(delta).over(w))


def with_soc(flows: DataFrame) -> DataFrame:
    """Battery state of charge at the end of each hour: ``initial - running sum of e``."""
    w = Window.partitionBy(*UNIT_KEY).orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    soc = running_level(F.col("initial"), -F.col("e"), w)
    return flows.withColumn("soc", F.when(F.col("kind") == "battery", soc))


def wear_columns(soc: Column, capacity: Column, bands: Column, slack: float = 1e-9) -> dict[str, Column]:
    """SoC band and its wear cost: the cheapest matching band, ties to the lowest lower edge."""
    indexed = F.transform(
        bands, lambda b, i: F.struct(b["cost"].alias("cost"), b["lower"].alias("lower"), i.alias("band"))
    )
    matches = F.filter(
        indexed,
        lambda x: (F.get(bands, x["band"])["lower"] * capacity - slack <= soc)
        & (soc <= F.get(bands, x["band"])["upper"] * capacity + slack),
    )
    best = F.array_min(matches)
    ok = soc.isNotNull() & capacity.isNotNull() & bands.isNotNull()
    return {
        "band": F.when(ok, best["band"]).cast("int"),
        "wear_cost": F.when(ok, best["cost"]),
    }


def with_wear(soc_rows: DataFrame) -> DataFrame:
    return soc_rows.withColumns(wear_columns(F.col("soc"), F.col("capacity"), F.col("soc_bands")))


def heat_store_levels(current: DataFrame, site_attrs: DataFrame) -> DataFrame:
    """Heat store level per (site, scenario, ts): ``store_initial + running sum(charge - discharge)``."""
    stores = site_attrs.filter(F.col("store_size").isNotNull()).select(
        "site_id", "store_size", "store_charge_mw", "store_discharge_mw", "store_initial"
    )
    rows = join_small(current.filter(F.col("unit") == STORE), stores, "site_id", "inner", UNIT_MAX_ROWS)
    w = Window.partitionBy(*UNIT_KEY).orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    level = running_level(F.col("store_initial"), F.col("charge") - F.col("discharge"), w)
    return rows.withColumn("level", level)


def headroom_columns() -> dict[str, Column]:
    m = F.when(F.col("min_p_min") > 0, F.col("min_p_min")).otherwise(
        F.when(F.col("min_p_min").isNotNull(), F.lit(0.0))
    )
    return {
        "room_up": F.col("p_ub") * F.col("avail") - F.col("p"),
        "room_down": F.col("p") - F.col("p_lb") - m * F.col("is_on"),
    }


def revenue_columns() -> dict[str, Column]:
    """Reserve revenue of a plan row: sum of ``mw * margin`` over its reserve elements."""

    def margin(service):
        return F.try_element_at(F.col("price_map"), service) - F.try_element_at(F.col("cost_map"), service)

    init = F.struct(F.lit(0.0).alias("rev"), F.lit(0).alias("unpriced"))

    def step(acc, x):
        m = F.when(F.col("price_map").isNotNull() & F.col("cost_map").isNotNull(), margin(x["service"]))
        priced = x["mw"].isNotNull() & m.isNotNull()
        return F.struct(
            (acc["rev"] + F.when(priced, x["mw"] * m).otherwise(F.lit(0.0))).alias("rev"),
            (acc["unpriced"] + F.when(priced, F.lit(0)).otherwise(F.lit(1))).alias("unpriced"),
        )

    agg = F.aggregate(F.col("reserves"), init, step)
    return {
        "revenue": F.when(F.col("reserves").isNotNull(), agg["rev"]),
        "unpriced": F.coalesce(agg["unpriced"], F.lit(0)).cast("int"),
    }


def net_position(flows: DataFrame) -> DataFrame:
    """Net electric position per (site, scenario, ts): strict sum of p over units (positive sells)."""
    return flows.groupBy(*SITE_HOUR).agg(
        strict_sum("p").alias("net_p"), F.count("*").cast("bigint").alias("units")
    )


SETTLED_KINDS = ["plant", "heat_pump", "battery"]


def site_settlement(unit_rows: DataFrame) -> DataFrame:
    """Money per (site, scenario, ts) from settled unit rows (with costs, wear and revenue).

    ``unit_rows`` are the unit-hours and store hours inside the aligned inputs.
    A store has no kind and adds no money, only its site-hour. Sums are strict:
    a NULL term of any settled unit makes the site-hour's sum NULL.
    """
    settled = F.col("kind").isin(*SETTLED_KINDS)

    def term(c):
        return F.when(settled, F.col(c))

    def strict(c):
        x = term(c)
        return F.when(F.count_if(settled & F.col(c).isNull()) > 0, F.lit(None).cast("double")).otherwise(
            F.coalesce(F.sum(x), F.lit(0.0))
        )

    rows = unit_rows.withColumn(
        "wear", F.when(F.col("kind") == "battery", F.col("wear_cost")).otherwise(F.lit(0.0))
    )
    out = rows.groupBy(*SITE_HOUR).agg(
        strict("power_cost").alias("power_cost"),
        strict("heat_cost").alias("heat_cost"),
        strict("fuel_cost").alias("fuel_cost"),
        strict("start_cost").alias("start_cost"),
        strict("wear").alias("wear_cost"),
        strict("revenue").alias("reserve_revenue"),
    )
    total = (
        F.col("power_cost") + F.col("heat_cost") + F.col("fuel_cost") + F.col("start_cost")
        + F.col("wear_cost") - F.col("reserve_revenue")
    )
    return out.withColumn("total", total)
