"""Site-hour inputs: spot, reserve prices, grid tariff and weather aligned on the hour.

The inputs are three bounded dimension tables, none of which grows with the fleet:

* area hours (area, ts): spot, reserve prices and whether every feed the
  alignment needs is present (at most areas x period hours rows);
* tariff hours (dso, charge code, ts) from the tariff versions;
* weather hours (station, ts) from the station observations.

Fleet-sized tables (sites, units, plan rows) pick up their inputs through
broadcast joins to these tables, so a plan row never has to be shuffled to
meet its site's hour, and a portfolio site with many units cannot skew a
join on ``site_id``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflex.functions.scalar import local_time
from gridflex.operators.joins import small
from gridflex.sources import market, tariffs, weather

SITE_HOUR_COLUMNS = [
    "site_id", "ts", "ts_local", "area", "spot", "reserve_prices", "tariff", "temperature",
    "heat_demand", "cop", "cop_factor",
]

# Number of DK2 FCR auction prices (three products x two auctions) an hour needs.
DK2_FCR_PRICES = 6

# Largest bounded dimension table broadcast without further thought (rows).
DIM_MAX_ROWS = 5_000_000


@dataclass
class HourInputs:
    """The three bounded hourly dimension tables of one period."""

    area_hours: DataFrame
    tariff_hours: DataFrame
    weather_hours: DataFrame

    @classmethod
    def build(cls, cur_records: DataFrame, tariff_versions: DataFrame, observations: DataFrame,
              start: str, end: str) -> "HourInputs":
        return cls(
            area_hours=small(area_hours(cur_records, start, end), DIM_MAX_ROWS),
            tariff_hours=small(
                tariffs.tariff_hours(tariff_versions, start, end).select(
                    F.col("charge_owner").alias("dso"),
                    F.col("charge_type_code").alias("charge_code"),
                    "ts",
                    "tariff",
                    F.lit(True).alias("_has_tariff"),
                ),
                DIM_MAX_ROWS,
            ),
            weather_hours=small(
                weather.with_heat_curves(weather.observation_hours(observations, start, end)),
                DIM_MAX_ROWS,
            ),
        )


def area_hours(cur: DataFrame, start: str, end: str, areas=market.AREAS) -> DataFrame:
    """Per (area, ts) in ``[start, end)``: spot, reserve prices and completeness.

    ``reserve_prices`` holds the prices a site of that area sees, sorted by
    service: FCR from the DK1 feed in DK1, the six DK2 auction prices
    elsewhere, FFR, and the area's aFRR and mFRR. ``price_map`` maps every
    service with a price record (any feed) to its price, for margin lookups.
    ``complete`` is true when spot, FCR, FFR, aFRR and mFRR records all exist.
    """
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    spot = market.spot_prices(cur, areas).select(
        F.col("price_area").alias("area"), "ts", F.lit(None).cast("string").alias("service"),
        F.col("spot").alias("price"), F.lit("spot").alias("feed"),
    )
    long = market.area_service_prices(cur, areas).unionByName(spot).filter(
        (F.col("ts") >= lo) & (F.col("ts") < hi)
    )
    is_dk1 = F.col("area") == "DK1"
    fcr_feed = F.when(is_dk1, F.lit("fcr_dk1")).otherwise(F.lit("fcr_dk2"))
    in_area_list = (F.col("feed") != "spot") & (
        ~F.col("feed").isin("fcr_dk1", "fcr_dk2") | (F.col("feed") == fcr_feed)
    )
    entry = F.struct("service", "price")
    agg = long.groupBy("area", "ts").agg(
        F.max(F.when(F.col("feed") == "spot", F.col("price"))).alias("spot"),
        F.count_if(F.col("feed") == "spot").alias("n_spot"),
        F.count_if(F.col("feed") == "fcr_dk1").alias("n_fcr_dk1"),
        F.count_if(F.col("feed") == "fcr_dk2").alias("n_fcr_dk2"),
        F.count_if(F.col("feed") == "ffr").alias("n_ffr"),
        F.count_if(F.col("feed") == "afrr").alias("n_afrr"),
        F.count_if(F.col("feed") == "mfrr").alias("n_mfrr"),
        F.array_sort(F.collect_list(F.when(in_area_list, entry))).alias("reserve_prices"),
        F.map_from_entries(
            F.collect_list(F.when(F.col("feed") != "spot", F.struct("service", "price")))
        ).alias("price_map"),
    )
    has_fcr = F.when(is_dk1, F.col("n_fcr_dk1") > 0).otherwise(F.col("n_fcr_dk2") >= DK2_FCR_PRICES)
    complete = (
        (F.col("n_spot") > 0) & has_fcr & (F.col("n_ffr") > 0) & (F.col("n_afrr") > 0) & (F.col("n_mfrr") > 0)
    )
    return agg.select(
        "area", "ts", local_time("ts").alias("ts_local"), "spot", "reserve_prices", "price_map",
        complete.alias("complete"), (F.col("n_spot") > 0).alias("has_spot"),
    )


def _attach_tariff_weather(df: DataFrame, inputs: HourInputs) -> DataFrame:
    df = df.join(inputs.tariff_hours, ["dso", "charge_code", "ts"], "left")
    return df.join(
        inputs.weather_hours.select("station_id", "ts", "temperature", "heat_demand", "cop", "cop_factor"),
        ["station_id", "ts"],
        "left",
    )


def expand_to_hours(df: DataFrame, inputs: HourInputs) -> DataFrame:
    """Expand rows carrying site attributes (area, dso, charge_code, station_id) to their site hours.

    Only hours where every input is present are kept (the inner alignment).
    Each row meets its area's hours through a broadcast equi-join on area, so
    no row of ``df`` is shuffled.
    """
    ah = inputs.area_hours.filter("complete").drop("complete", "has_spot")
    out = df.join(ah, "area")
    out = _attach_tariff_weather(out, inputs)
    return out.filter(F.col("_has_tariff")).drop("_has_tariff")


def lookup_hours(df: DataFrame, inputs: HourInputs) -> DataFrame:
    """Add the site-hour inputs to rows with site attributes and ``ts``.

    ``in_inputs`` tells whether the site hour is part of the aligned input
    table; input columns are NULL where it is not.
    """
    ah = inputs.area_hours.select(
        "area", "ts", "ts_local", "spot", "reserve_prices", "price_map", "complete",
        F.col("has_spot").alias("_has_spot"), F.col("spot").alias("_area_spot"),
    )
    out = df.join(ah, ["area", "ts"], "left")
    out = _attach_tariff_weather(out, inputs)
    in_inputs = F.coalesce(F.col("complete") & F.col("_has_tariff"), F.lit(False))
    out = out.withColumn("in_inputs", in_inputs)
    for c in ["spot", "reserve_prices", "tariff", "temperature", "heat_demand", "cop", "cop_factor"]:
        out = out.withColumn(c, F.when(F.col("in_inputs"), F.col(c)))
    return out.withColumnRenamed("_area_spot", "area_spot").drop("complete", "_has_tariff", "_has_spot")


def site_hour_inputs(site_attrs: DataFrame, inputs: HourInputs) -> DataFrame:
    """The aligned hourly input table: one row per site and hour with every input present."""
    df = site_attrs.select("site_id", "area", "dso", "charge_code", "station_id")
    return expand_to_hours(df, inputs).select(*SITE_HOUR_COLUMNS)


def write_site_hours(site_hours: DataFrame, path: str) -> None:
    """Write the site-hour table partitioned by area and UTC date."""
    (
        site_hours.withColumn("date", F.to_date("ts"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("area", "date")
        .parquet(path)
    )
