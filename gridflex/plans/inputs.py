"""Jobs over the raw feeds and sheets: prices, tariffs, weather, assets, intake.

Each job takes a SparkSession and the folder holding the landed tables and
returns a lazy DataFrame with the job's documented columns.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflex.functions.scalar import BID_EDGES, local_time, price_bin
from gridflex.operators import curves, planning
from gridflex.plans.fleet import PERIOD_END, PERIOD_START, Fleet
from gridflex.sources import assets, market, plans, tariffs, weather
from gridflex.sources.commitments import commitment_table


def market_feed_load(spark: SparkSession, root: str) -> DataFrame:
    """Typed hourly price table: the latest correction of every record, one row per field."""
    return market.feed_load(Fleet(spark, root).table("market_records"))


def spot_prices(spark: SparkSession, root: str, areas=("DK1", "DK2")) -> DataFrame:
    """Hourly spot price per area in DKK/MWh."""
    return market.spot_prices(Fleet(spark, root).current_records, list(areas))


def spot_price_forecast(spark: SparkSession, root: str, first_day: str = "2024-10-15") -> DataFrame:
    """Spot prices from ``first_day`` on beside their forecast from earlier days."""
    return market.price_forecast(market.spot_prices(Fleet(spark, root).current_records), first_day)


def planning_day_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Each site's prices and weather as they were known when the day began, without hindsight."""
    f = Fleet(spark, root)
    return planning.planning_day_inputs(
        f.table("sites"), f.table("market_records"), f.table("weather_forecasts"),
        market.period_hours(spark, PERIOD_START, PERIOD_END),
    )


def heat_forecast_error(spark: SparkSession, root: str) -> DataFrame:
    """How far heat demand planned from weather forecasts misses the observed one, per site and days ahead."""
    f = Fleet(spark, root)
    observed = weather.observation_hours(f.table("weather_observations"), PERIOD_START, PERIOD_END)
    return planning.heat_forecast_error(f.table("sites"), f.table("weather_forecasts"), observed)


def fcr_dk1_prices(spark: SparkSession, root: str) -> DataFrame:
    return market.fcr_dk1_prices(Fleet(spark, root).current_records)


def fcr_dk2_auction_prices(spark: SparkSession, root: str) -> DataFrame:
    return market.fcr_dk2_auction_prices(Fleet(spark, root).current_records)


def ffr_prices(spark: SparkSession, root: str) -> DataFrame:
    return market.ffr_prices(Fleet(spark, root).current_records)


def afrr_prices(spark: SparkSession, root: str, areas=("DK1", "DK2")) -> DataFrame:
    return market.afrr_prices(Fleet(spark, root).current_records, list(areas))


def mfrr_prices(spark: SparkSession, root: str, areas=("DK1", "DK2")) -> DataFrame:
    return market.mfrr_prices(Fleet(spark, root).current_records, list(areas))


def market_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Hours of the period missing from each feed series."""
    return market.gap_report(Fleet(spark, root).table("market_records"), PERIOD_START, PERIOD_END)


def local_wall_time(spark: SparkSession, root: str) -> DataFrame:
    return market.local_wall_times(Fleet(spark, root).table("market_records"))


def period_bounds(start: str | None, end: str | None, today: date) -> tuple[str, str]:
    """Period bounds cut to the minute; yesterday 00:00 to today 00:00 if either is missing."""
    if start is None or end is None:
        lo = datetime.combine(today - timedelta(days=1), datetime.min.time())
        hi = datetime.combine(today, datetime.min.time())
    else:
        lo = datetime.strptime(start, "%Y-%m-%d %H:%M:%S").replace(second=0)
        hi = datetime.strptime(end, "%Y-%m-%d %H:%M:%S").replace(second=0)
    return lo.strftime("%Y-%m-%d %H:%M:%S"), hi.strftime("%Y-%m-%d %H:%M:%S")


def period_filter(spark: SparkSession, root: str, start: str | None = "2024-11-01 00:00:00",
                  end: str | None = "2024-11-08 00:00:00", today: date = date(2024, 12, 1)) -> DataFrame:
    """Current spot prices whose local hour lies in the requested local period."""
    lo, hi = period_bounds(start, end, today)
    spot = market.spot_prices(Fleet(spark, root).current_records)
    return spot.filter(
        (F.col("ts_local") >= F.lit(lo).cast("timestamp_ntz")) & (F.col("ts_local") < F.lit(hi).cast("timestamp_ntz"))
    ).select("price_area", "ts", "ts_local", "spot")


def price_bins(spark: SparkSession, root: str) -> DataFrame:
    """Each hourly spot price in its right-closed day-ahead bid bin."""
    spot = market.spot_prices(Fleet(spark, root).current_records)
    b = price_bin("spot")
    edges = F.array(*[F.lit(e) for e in BID_EDGES])
    return spot.select(
        "price_area", "ts", "spot", b.alias("bin"),
        F.get(edges, b).alias("lower"), F.get(edges, b + 1).alias("upper"),
    )


def spot_price_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th spot percentiles per area and Danish calendar month."""
    spot = market.spot_prices(Fleet(spark, root).current_records).filter(F.col("spot").isNotNull())
    month = F.trunc(F.to_date(local_time("ts")), "month")
    q = F.percentile_approx("spot", [0.05, 0.5, 0.95], accuracy)
    return (
        spot.groupBy("price_area", month.alias("month"))
        .agg(F.count("*").alias("n"), q.alias("q"))
        .select("price_area", "month", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"),
                F.col("q")[2].alias("p95"))
    )


def tariff_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hourly DKK/MWh grid tariff per operator and charge code over the period."""
    return tariffs.tariff_hours(Fleet(spark, root).table("tariff_versions"), PERIOD_START, PERIOD_END)


def latest_tariff_versions(spark: SparkSession, root: str, as_of: str = "2024-12-01 00:00:00",
                           n: int = 20) -> DataFrame:
    return tariffs.latest_versions(Fleet(spark, root).table("tariff_versions"), as_of, n)


def tariff_version_overlaps(spark: SparkSession, root: str) -> DataFrame:
    return tariffs.version_overlaps(Fleet(spark, root).table("tariff_versions"))


def weather_observation_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hourly station temperatures over the period padded five hours each side."""
    return weather.observation_hours(Fleet(spark, root).table("weather_observations"), PERIOD_START, PERIOD_END)


def _curve(spark, root, name):
    hours = weather_observation_hours(spark, root)
    return weather.with_heat_curves(hours).select("station_id", "ts", "temperature", name)


def heat_demand_curve(spark: SparkSession, root: str) -> DataFrame:
    return _curve(spark, root, "heat_demand")


def heat_pump_cop(spark: SparkSession, root: str) -> DataFrame:
    return _curve(spark, root, "cop")


def heat_pump_factor(spark: SparkSession, root: str) -> DataFrame:
    return _curve(spark, root, "cop_factor")


def weather_forecast_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hourly forecast temperatures per grid point, the period's end extended three days."""
    return weather.forecast_hours(Fleet(spark, root).table("weather_forecasts"), PERIOD_START, PERIOD_END)


def weather_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Per station, the hours without any or without a usable temperature, and the repeated rows."""
    return weather.gap_report(Fleet(spark, root).table("weather_observations"), PERIOD_START, PERIOD_END)


def asset_tables_read(spark: SparkSession, root: str) -> DataFrame:
    """One typed, validated row per unit of a known site."""
    return Fleet(spark, root).assets


def unit_sheet_checks(spark: SparkSession, root: str) -> DataFrame:
    """What is wrong with each unit's sheet of operating points."""
    f = Fleet(spark, root)
    return assets.unit_sheet_checks(f.table("unit_points"), f.table("units"))


def line_fits(spark: SparkSession, root: str) -> DataFrame:
    return curves.line_fits(Fleet(spark, root).table("unit_points"))


def segment_curves(spark: SparkSession, root: str) -> DataFrame:
    return Fleet(spark, root).curves


def unit_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Each unit's bounds for power, heat and fuel, its activation cost and its smallest ramp."""
    return Fleet(spark, root).envelopes.select(
        "site_id", "unit", "p_abs", "p_lb", "p_ub", "q_ub", "f_ub", "anc_cost",
        F.least("min_ramp_up", "min_ramp_down").alias("min_ramp"),
    )


def clearing_order(spark: SparkSession, root: str) -> DataFrame:
    """Active reserve services ranked by clearing order, ties by name."""
    from pyspark.sql import Window

    svc = Fleet(spark, root).services.filter(F.col("active") > 0)
    rank = F.row_number().over(Window.orderBy("clearing_order", "service")).cast("int")
    return svc.withColumn("rank", rank).select(
        "service", "clearing_order", "rank", "up", "down", "nem", "load_factor", "running", "energy_res", "area"
    )


def site_hour_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Each site's aligned hourly inputs: spot, reserve prices, tariff and weather."""
    return Fleet(spark, root).site_hours


def plan_intake(spark: SparkSession, root: str) -> DataFrame:
    """Current plan table: latest revision per site, scenario, unit and hour."""
    return Fleet(spark, root).current


def plan_quarantine(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return plans.quarantine(f.table("dispatch_plans"), f.table("sites"), f.table("units"), PERIOD_START, PERIOD_END)


def plan_revision_changes(spark: SparkSession, root: str) -> DataFrame:
    return plans.revision_changes(Fleet(spark, root).table("dispatch_plans"))


def commitment_intake(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return commitment_table(f.table("sold_capacity"), f.table("sites"), f.services)


# DuckDB SQL stating what some of the jobs above return, over views named after
# the landed tables. Used by the tests as an independent statement of the result.

CURRENT_RECORDS_SQL = """
with parsed as (
    select *,
        case when regexp_full_match(hour_utc, '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}')
             then cast(replace(hour_utc, 'T', ' ') as timestamp) end as ts,
        case when regexp_full_match(hour_dk, '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}')
             then cast(replace(hour_dk, 'T', ' ') as timestamp) end as ts_local
    from market_records
), cur as (
    select * from parsed where ts is not null
    qualify row_number() over (
        partition by dataset, price_area, auction_type, product_name, ts
        order by published_at desc, record_id desc) = 1
)
"""

SPOT_PRICES_SQL = CURRENT_RECORDS_SQL + """
select price_area, ts, ts_local,
       list_filter(fields, lambda x: x.name = 'SpotPriceDKK')[1].value as spot
from cur where dataset = 'spot' and price_area in ('DK1', 'DK2')
"""

FCR_DK1_PRICES_SQL = CURRENT_RECORDS_SQL + """
select ts, 'FCR' as service, list_filter(fields, lambda x: x.name = 'FCRdk_DKK')[1].value as price
from cur where dataset = 'fcr_dk1'
"""

FFR_PRICES_SQL = CURRENT_RECORDS_SQL + """
select ts, 'FFR' as service,
       list_filter(fields, lambda x: x.name = 'FFR_PriceDKK')[1].value as price,
       list_filter(fields, lambda x: x.name = 'FFR_PurchasedMW')[1].value as purchased_mw
from cur where dataset = 'ffr'
"""

AFRR_PRICES_SQL = CURRENT_RECORDS_SQL + """
select price_area, ts, 'aFRR_Up' as service,
       list_filter(fields, lambda x: x.name = 'aFRR_UpCapPriceDKK')[1].value as price
from cur where dataset = 'afrr' and price_area in ('DK1', 'DK2')
union all
select price_area, ts, 'aFRR_Down', list_filter(fields, lambda x: x.name = 'aFRR_DownCapPriceDKK')[1].value
from cur where dataset = 'afrr' and price_area in ('DK1', 'DK2')
"""

MFRR_PRICES_SQL = CURRENT_RECORDS_SQL + """
select price_area, ts, 'mFRR_Up' as service,
       list_filter(fields, lambda x: x.name = 'mFRR_UpPriceDKK')[1].value as price
from cur where dataset = 'mfrr' and price_area in ('DK1', 'DK2')
union all
select price_area, ts, 'mFRR_Down', list_filter(fields, lambda x: x.name = 'mFRR_DownPriceDKK')[1].value
from cur where dataset = 'mfrr' and price_area in ('DK1', 'DK2')
"""

PRICE_BINS_SQL = CURRENT_RECORDS_SQL + """
, spot as (
    select price_area, ts, list_filter(fields, lambda x: x.name = 'SpotPriceDKK')[1].value as spot
    from cur where dataset = 'spot' and price_area in ('DK1', 'DK2')
), edges as (select [-500.0, 111.0, 722.0, 1333.0, 1944.0, 2556.0, 3167.0, 3778.0, 4389.0, 5000.0] as e)
select price_area, ts, spot, b as bin, e[b + 1] as lower, e[b + 2] as upper
from (
    select price_area, ts, spot, e,
           case when spot > -500 and spot <= 5000
                then cast(len(list_filter(e, lambda x: x < spot)) - 1 as integer) end as b
    from spot, edges
)
"""

CLEARING_ORDER_SQL = """
select service, clearing_order,
       cast(row_number() over (order by clearing_order, service) as integer) as rank,
       up, down, nem, load_factor, running, energy_res, area
from reserve_services where active > 0
"""

COMMITMENT_INTAKE_SQL = """
with d as (select distinct * from sold_capacity),
s as (select site_id, product, ts, sum(mw) as mw from d group by all)
select s.site_id, s.product, s.ts, s.mw,
       s.product = 'DA' or r.service is not null as known,
       s.product = 'DA' or coalesce(r.active = 1, false) as active
from s left join reserve_services r on r.service = s.product
where s.site_id in (select site_id from sites)
"""

ASSET_TABLES_READ_SQL = """
with u as (select * from units qualify row_number() over (partition by site_id, unit) = 1),
k as (
    select u.*, case
        when lower(trim(kind)) in ('plant', 'chp', 'boiler') then 'plant'
        when lower(trim(kind)) in ('hp', 'heat_pump') then 'heat_pump'
        when lower(trim(kind)) = 'battery' then 'battery' end as k
    from u
)
select k.site_id, k.unit, k.k as kind, upper(trim(s.area)) as area, s.dso, s.charge_code,
       k.start_cost, k.capacity, k.initial,
       k.k is not null and not (k.k = 'battery' and (k.capacity is null or k.initial is null)) as valid
from k join sites s using (site_id)
"""
