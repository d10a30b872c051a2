"""Start costs that aren't known, and the reports on weather and unit sheets, on made-up rows."""

from datetime import datetime

from pyspark.sql import functions as F

from gridflex.operators import settlement
from gridflex.sources import assets, weather

DAY = ("2024-10-01 00:00:00", "2024-10-01 03:00:00")


def test_unknown_start_cost_matters_only_in_hours_with_a_start(spark):
    rows = [("known", h, on, 100.0) for h, on in enumerate([1, 0, 1])] + [("unknown", h, on, None) for h, on in enumerate([1, 0, 1])]
    units = spark.createDataFrame(rows, "unit string, ts int, is_on int, start_cost double")
    zero = [F.lit(0.0).alias(x) for x in ("p", "p_line", "q_line", "f", "bypass", "condens", "spot", "tariff")]
    curve = F.struct(F.lit(1).alias("direction"), *[F.lit(0.0).alias(x) for x in ("p_mc", "q_mc", "f_mc", "cv")]).alias("seg")
    found = settlement.with_costs(units.select("*", F.lit(1).alias("site_id"), F.lit(0).alias("scenario_id"), F.lit("plant").alias("kind"), curve, *zero))
    costs = {name: [x.total_cost for x in found.filter(F.col("unit") == name).orderBy("ts").collect()] for name in ("known", "unknown")}
    assert costs == {"known": [0.0, 0.0, 100.0], "unknown": [0.0, 0.0, None]}


def observations(spark):
    t = "temp_mean_past1h"
    rows = [("A", t, "2024-10-01T00:00:00Z", 5.0), ("A", t, "2024-10-01T00:00:00Z", 5.0), ("A", t, "2024-10-01T00:00:00+00:00", 8.0),
            ("A", t, "2024-10-01T01:00:00Z", None), ("A", "humidity_past1h", "2024-10-01T02:00:00Z", 60.0), ("A", t, "no time", 1.0)]
    return spark.createDataFrame(rows, "station_id string, parameter_id string, observed string, value double")


def test_observations_count_repeats_once(spark):
    found = weather.observation_hours(observations(spark), *DAY).orderBy("ts").collect()
    assert found[0].asDict() == {"station_id": "A", "ts": datetime(2024, 10, 1), "ts_local": datetime(2024, 10, 1, 2), "temperature": 6.5}
    assert [x.temperature for x in found] == [6.5, None]


def test_gap_report(spark):
    assert weather.gap_report(observations(spark), *DAY).first().asDict() == {
        "station_id": "A", "missing_hours": 11, "null_hours": 1, "repeated_rows": 1,
    }


def test_forecast_takes_the_latest_usable_run(spark):
    valid = "2024-10-01T02:00:00Z"
    rows = [(1.0, 2.0, "2024-09-30T00:00:00Z", valid, 280.15), (1.0, 2.0, "2024-09-30T12:00:00Z", valid, None),
            (1.0, 2.0, "2024-10-01T12:00:00Z", valid, 300.0), (1.0, 3.0, "2024-09-30T00:00:00Z", valid, None)]
    table = spark.createDataFrame(rows, "lat double, lon double, issued_at string, step string, temperature_0m double")
    found = {x.lon: x for x in weather.forecast_hours(table, *DAY).collect()}
    assert (found[2.0].issued_at, round(found[2.0].temperature, 6)) == (datetime(2024, 9, 30), 7.0)
    assert found[2.0].ts_local == datetime(2024, 10, 1, 4)
    assert (found[3.0].issued_at, found[3.0].temperature) == (None, None)


def test_unit_sheet_checks(spark):
    points = [(1, "A", "s", 1.0, 5.0), (1, "A", "s", 1.0, 5.0), (1, "A", "s", 2.0, None), (1, "A", "t", 2.0, 5.0), (2, "X", "s", 1.0, None)]
    table = spark.createDataFrame(points, "site_id bigint, unit string, segment string, p double, anc_cost double")
    units = spark.createDataFrame([(1, "A"), (1, "A"), (1, "B")], "site_id bigint, unit string")
    assert sorted(map(tuple, assets.unit_sheet_checks(table, units).collect())) == [
        (1, "A", 2, 1, 1, 1, True, True), (1, "B", 0, 0, 0, 0, False, True), (2, "X", 1, 1, 0, 1, True, False),
    ]
