import pytest
from pyspark.sql import functions as F

from gridflex.functions.scalar import (
    cop, cop_factor, heat_demand, local_time, parse_utc_instant, parse_wall_time, price_bin, round_half_even_1,
)


def test_temperature_curves(spark):
    df = spark.createDataFrame([(-10.0,), (10.0,), (30.0,), (None,)], "t double")
    rows = df.select(heat_demand("t").alias("h"), cop("t").alias("c"), cop_factor("t").alias("f")).collect()
    assert rows[0].h == 20 and rows[0].c == 3 and rows[0].f == pytest.approx(0.71)
    assert rows[1].h == 12.5 and rows[1].c == 4 and rows[1].f == pytest.approx(1.062)
    assert rows[2].h == 5 and rows[2].c == 5 and rows[2].f == pytest.approx(0.774)
    assert rows[3].h is None and rows[3].c is None and rows[3].f is None


def test_price_bins_are_right_closed(spark):
    df = spark.createDataFrame([(-500.0,), (722.0,), (800.0,), (5000.0,), (5001.0,), (None,)], "s double")
    assert [r.b for r in df.select(price_bin("s").alias("b")).collect()] == [None, 1, 2, 8, None, None]


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(0.25,), (0.35,), (-0.04,), (5.04,), (-3.26,)], "v double")
    got = [r.r for r in df.select(round_half_even_1("v").alias("r")).collect()]
    assert got == [0.2, 0.4, 0.0, 5.0, -3.3]
    assert str(got[2]) == "0.0"


def test_parsing_and_clock_change(spark):
    df = spark.createDataFrame(
        [("2024-10-27T00:00:00", "2024-10-27T00:00:00Z"), ("2024-10-27 01:00:00", "2024-10-27T03:00:00+02:00"),
         ("27/10/2024 01:00", "bad")],
        "w string, z string",
    )
    rows = df.select(parse_wall_time("w").alias("w"), parse_utc_instant("z").alias("z")).collect()
    assert rows[2].w is None and rows[2].z is None
    assert rows[1].z == rows[1].w
    local = df.select(local_time(parse_wall_time("w")).alias("l")).collect()
    assert local[0].l == local[1].l and local[0].l.hour == 2
