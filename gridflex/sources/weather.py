"""Weather: station observations and gridded forecasts as hourly temperatures.

Both feeds are fixed in size (stations and grid points do not grow with the
fleet), so the hourly tables built here are small, bounded dimension tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflex.functions.scalar import cop, cop_factor, heat_demand, local_time, parse_utc_instant

TEMPERATURE = "temp_mean_past1h"
KELVIN = 273.15


def _padded(obs: DataFrame, start: str, end: str, pad_hours: int) -> DataFrame:
    """Temperature rows observed in ``[start - pad, end + pad)``, with the instant as ``ts``."""
    lo = F.timestamp_add("HOUR", F.lit(-pad_hours), F.lit(start).cast("timestamp_ntz"))
    hi = F.timestamp_add("HOUR", F.lit(pad_hours), F.lit(end).cast("timestamp_ntz"))
    rows = obs.filter(F.col("parameter_id") == TEMPERATURE).withColumn("ts", parse_utc_instant("observed"))
    return rows.filter((F.col("ts") >= lo) & (F.col("ts") < hi))


def observation_hours(obs: DataFrame, start: str, end: str, pad_hours: int = 5) -> DataFrame:
    """Hourly mean temperature (deg C) per station over ``[start - pad, end + pad)``.

    Exact repeats of a row count once and NULL values are ignored, so an hour
    whose values are all NULL keeps a row with a NULL temperature.
    Columns: station_id, ts, ts_local (Danish wall time), temperature.
    """
    hours = _padded(obs.distinct(), start, end, pad_hours).groupBy("station_id", "ts")
    return hours.agg(F.avg("value").alias("temperature")).select(
        "station_id", "ts", local_time("ts").alias("ts_local"), "temperature"
    )


def with_heat_curves(hours: DataFrame) -> DataFrame:
    """Add heat demand, heat-pump COP and heat-pump availability factor."""
    return hours.withColumns(
        {
            "heat_demand": heat_demand("temperature"),
            "cop": cop("temperature"),
            "cop_factor": cop_factor("temperature"),
        }
    )


def forecast_values(forecasts: DataFrame) -> DataFrame:
    """Every value of every run: lat, lon, ts (the hour it is valid for), issued_at, temperature (deg C)."""
    return forecasts.dropDuplicates(["issued_at", "lat", "lon", "step"]).select(
        "lat",
        "lon",
        parse_utc_instant("step").alias("ts"),
        parse_utc_instant("issued_at").alias("issued_at"),
        (F.col("temperature_0m") - KELVIN).alias("temperature"),
    )


def forecast_hours(forecasts: DataFrame, start: str, end: str, extend_days: int = 3) -> DataFrame:
    """Hourly forecast temperature (deg C) per grid point and valid hour.

    Valid hours lie in ``[start, end + extend_days)``. Runs overlap, so each
    (point, hour) takes the latest run that was issued by then and has a value;
    issued_at and temperature are NULL if there is none.
    Columns: lat, lon, ts, ts_local (Danish wall time), issued_at, temperature.
    """
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.timestamp_add("DAY", F.lit(extend_days), F.lit(end).cast("timestamp_ntz"))
    usable = F.col("temperature").isNotNull() & (F.col("issued_at") <= F.col("ts"))
    latest = (
        forecast_values(forecasts).filter((F.col("ts") >= lo) & (F.col("ts") < hi))
        .groupBy("lat", "lon", "ts")
        .agg(F.max_by(F.struct("issued_at", "temperature"), F.when(usable, F.col("issued_at"))).alias("w"))
    )
    return latest.select("lat", "lon", "ts", local_time("ts").alias("ts_local"), "w.issued_at", "w.temperature")


def gap_report(obs: DataFrame, start: str, end: str, pad_hours: int = 5) -> DataFrame:
    """Per station that reports temperatures, the hours of the padded period without one.

    Counting a station's hours avoids building the grid of stations and hours.
    Columns: station_id, missing_hours (no row), null_hours (only NULL values)
    and repeated_rows (exact repeats of an earlier row, at any time).
    """
    period = F.timestamp_diff("HOUR", F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")) + 2 * pad_hours
    hours = (
        _padded(obs, start, end, pad_hours)
        .groupBy("station_id", F.date_trunc("HOUR", "ts").alias("hour")).agg(F.count("value").alias("values"))
        .groupBy("station_id").agg(F.count("*").alias("seen"), F.count_if(F.col("values") == 0).alias("null_hours"))
    )
    rows = obs.filter(F.col("parameter_id") == TEMPERATURE).groupBy(*obs.columns).agg(F.count("*").alias("n"))
    repeats = rows.groupBy("station_id").agg((F.sum("n") - F.count("*")).alias("repeated_rows"))
    none = F.lit(0)
    return repeats.join(hours, "station_id", "left").select(
        "station_id", (period - F.coalesce("seen", none)).alias("missing_hours"),
        F.coalesce("null_hours", none).cast("bigint").alias("null_hours"), "repeated_rows",
    )
