"""What was known when a planning day began, and how good the weather forecasts were.

Prices and forecasts are bounded feeds (areas, grid points and stations do not
grow with the fleet), so everything is worked out once per area, point or
station and only then given to the sites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflex.functions.scalar import cop_factor, field_value, heat_demand, local_time, normalise_area, utc_time
from gridflex.operators.joins import join_small
from gridflex.sources import market, weather


def with_forecast_point(sites: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Sites with the forecast grid point nearest by great circle: adds point_lat, point_lon.

    Equally near points go to the lowest latitude, then longitude. The grid is
    a short list, so each site compares itself with all of it in its own row.
    """
    grid = forecasts.agg(F.collect_set(F.struct("lat", "lon"))).scalar()

    def haversine(point: Column) -> Column:
        north = F.sin(F.radians(point["lat"] - F.col("lat")) / 2)
        east = F.sin(F.radians(point["lon"] - F.col("lon")) / 2)
        return north * north + F.cos(F.radians("lat")) * F.cos(F.radians(point["lat"])) * east * east

    nearest = F.array_min(
        F.transform("grid", lambda x: F.struct(haversine(x).alias("far"), x["lat"].alias("lat"), x["lon"].alias("lon")))
    )
    return (
        sites.withColumn("grid", grid)
        .withColumn("nearest", nearest)
        .withColumns({"point_lat": F.col("nearest.lat"), "point_lon": F.col("nearest.lon")})
        .drop("grid", "nearest")
    )


def heat_forecast_error(sites: DataFrame, forecasts: DataFrame, observed: DataFrame) -> DataFrame:
    """Forecast minus observed heat demand (MW) per site and whole days of lead time.

    ``observed`` holds hourly temperatures per station. Every value of every
    run counts. Sites that share a grid point and a station share the errors.
    """
    placed = with_forecast_point(sites, forecasts).select("site_id", "station_id", "point_lat", "point_lon")
    pairs = placed.select("station_id", "point_lat", "point_lon").distinct()
    lead = F.floor(F.timestamp_diff("HOUR", F.col("issued_at"), F.col("ts")) / 24).cast("int")
    planned = weather.forecast_values(forecasts).select(
        F.col("lat").alias("point_lat"), F.col("lon").alias("point_lon"), "ts", lead.alias("lead_days"),
        heat_demand("temperature").alias("planned"),
    )
    actual = observed.select("station_id", "ts", heat_demand("temperature").alias("actual"))
    error = F.col("planned") - F.col("actual")
    errors = (
        planned.join(pairs, ["point_lat", "point_lon"])
        .join(actual, ["station_id", "ts"])
        .filter(error.isNotNull())
        .groupBy("station_id", "point_lat", "point_lon", "lead_days")
        .agg(
            F.count("*").alias("pairs"), F.avg(error).alias("bias"), F.avg(F.abs(error)).alias("mae"),
            F.max(F.abs(error)).alias("max_error"),
        )
    )
    return join_small(placed, errors, ["station_id", "point_lat", "point_lon"]).select(
        "site_id", "lead_days", "pairs", "bias", "mae", "max_error"
    )


def day_start(ts) -> Column:
    """The UTC time at which the Danish calendar day of ``ts`` began."""
    return utc_time(F.to_date(local_time(ts)).cast("timestamp_ntz"))


def planning_day_inputs(sites: DataFrame, records: DataFrame, forecasts: DataFrame, hours: DataFrame) -> DataFrame:
    """Per site and hour of ``hours``: published price and forecast weather as of the day's start.

    ``known_at`` is the local midnight before the hour. Later records and runs
    change only ``spot_final``. Missing inputs are NULL; no hour is dropped.
    """
    hours = hours.select("ts", day_start("ts").alias("known_at"))
    price = field_value("fields", "SpotPriceDKK")
    version = F.struct("published_at", "record_id")
    prices = (
        market.parsed_records(records.filter(F.col("dataset") == "spot"))
        .filter(F.col("ts").isNotNull())
        .groupBy(F.col("price_area").alias("area"), "ts")
        .agg(
            F.max_by(price, F.when(F.col("published_at") <= day_start("ts"), version)).alias("spot_known"),
            F.max_by(price, version).alias("spot_final"),
        )
    )
    forecast = (
        weather.forecast_values(forecasts)
        .filter(F.col("temperature").isNotNull() & (F.col("issued_at") <= day_start("ts")))
        .groupBy(F.col("lat").alias("point_lat"), F.col("lon").alias("point_lon"), "ts")
        .agg(F.max_by("temperature", "issued_at").alias("temperature"))
    )
    placed = with_forecast_point(sites, forecasts).select(
        "site_id", normalise_area("area").alias("area"), "point_lat", "point_lon"
    )
    every_hour = placed.withColumn("hour", F.explode(hours.agg(F.collect_list(F.struct("ts", "known_at"))).scalar()))
    df = every_hour.select("site_id", "area", "point_lat", "point_lon", "hour.*")
    df = join_small(df, prices, ["area", "ts"], "left")
    df = join_small(df, forecast, ["point_lat", "point_lon", "ts"], "left")
    return df.select(
        "site_id", "ts", "known_at", "spot_known", "spot_final", "temperature",
        heat_demand("temperature").alias("heat_demand"), cop_factor("temperature").alias("cop_factor"),
    )


def write_planning_inputs(rows: DataFrame, path: str) -> None:
    """Write the planning inputs partitioned by UTC date, replacing only the dates present."""
    (
        rows.withColumn("date", F.to_date("ts"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )


def price_exposure(positions: DataFrame, spot: DataFrame) -> DataFrame:
    """Each plan day's electricity income at the prices of every complete day of its area.

    ``positions``: site_id, scenario_id, area, ts, net_p; ``spot``: area, ts,
    spot. The price history of an area is one row of at most a few thousand
    days, which travels to the plan days; these are never multiplied by it.
    """
    local = local_time("ts")
    day, hour = F.to_date(local), F.hour(local)
    hourly = (
        spot.filter(F.col("spot").isNotNull())
        .groupBy("area", day.alias("day"), hour.alias("hour"))
        .agg(F.min_by("spot", "ts").alias("spot"))
    )
    history = (
        hourly.groupBy("area", "day")
        .agg(F.array_sort(F.collect_list(F.struct("hour", "spot"))).alias("prices"))
        .filter(F.size("prices") == 24)
        .groupBy("area")
        .agg(F.collect_list(F.transform("prices", lambda x: x["spot"])).alias("history"))
    )
    income = F.col("net_p") * F.col("spot")
    days = (
        join_small(positions, spot.select("area", "ts", "spot"), ["area", "ts"], "left")
        .groupBy("site_id", "scenario_id", "area", day.alias("day"))
        .agg(
            F.count_if(F.col("net_p").isNull()).alias("null_hours"),
            F.collect_list(F.when(F.col("net_p").isNotNull(), F.struct(hour.alias("hour"), "net_p"))).alias("plan"),
            F.when(
                F.count_if(F.col("net_p").isNotNull() & F.col("spot").isNull()) == 0,
                F.coalesce(F.sum(income), F.lit(0.0)),
            ).alias("actual"),
        )
    )

    def value(prices: Column) -> Column:
        return F.aggregate("plan", F.lit(0.0), lambda total, x: total + x["net_p"] * F.get(prices, x["hour"]))

    values = F.array_sort(F.transform(F.coalesce("history", F.array().cast("array<array<double>>")), value))
    n = F.size("values")

    def ranked(percent: int) -> Column:
        return F.get("values", F.floor((n * percent + 99) / 100).cast("int") - 1)

    return (
        join_small(days, history, "area", "left")
        .select("site_id", "scenario_id", "day", "null_hours", "actual", values.alias("values"))
        .select(
            "site_id", "scenario_id", "day", "null_hours", n.cast("bigint").alias("price_days"),
            F.array_min("values").alias("worst"), ranked(5).alias("p05"), ranked(50).alias("p50"),
            F.array_max("values").alias("best"), "actual",
        )
    )
