from datetime import datetime

import pytest

from gridflex.operators.planning import price_exposure, with_forecast_point
from gridflex.sources.market import price_forecast


def hours(day, price):
    return [("DK1", datetime(2024, 11, day, h), float(price)) for h in range(24)]


def test_plan_day_is_valued_at_every_complete_day(spark):
    # Danish time is one hour ahead in November, so UTC days 1 to 4 hold three complete local days.
    spot = spark.createDataFrame(
        hours(1, 10) + hours(2, 20) + hours(3, 30) + hours(4, 40), "area string, ts timestamp_ntz, spot double"
    )
    plan = [(1, 0, "DK1", datetime(2024, 11, 3, 10), 2.0), (1, 0, "DK1", datetime(2024, 11, 3, 11), None)]
    positions = spark.createDataFrame(plan, "site_id bigint, scenario_id int, area string, ts timestamp_ntz, net_p double")
    row = price_exposure(positions, spot).first()
    assert (row.null_hours, row.price_days, row.actual) == (1, 3, 60.0)
    assert (row.worst, row.p05, row.p50, row.best) == (40.0, 40.0, 60.0, 80.0)


def test_forecast_ignores_the_day_itself_and_is_never_missing(spark):
    rows = [("DK1", datetime(2024, 11, d, 12), datetime(2024, 11, d, 13), p) for d, p in enumerate([5.0, 900.0, 7.0, None, 1.0], 1)]
    spot = spark.createDataFrame(rows, "price_area string, ts timestamp_ntz, ts_local timestamp_ntz, spot double")
    got = {r.ts.day: r.forecast for r in price_forecast(spot, "2024-11-01").collect()}
    assert got == {1: 0.0, 2: 5.0, 3: 452.5, 4: 7.0, 5: 453.5}


def test_nearest_forecast_point_breaks_ties_by_latitude(spark):
    sites = spark.createDataFrame([(1, 56.0, 10.0)], "site_id bigint, lat double, lon double")
    points = spark.createDataFrame([(57.0, 10.0), (56.0, 10.5), (50.0, 10.0)], "lat double, lon double")
    row = with_forecast_point(sites, points).first()
    assert (row.point_lat, row.point_lon) == (56.0, 10.5)
