import os

import duckdb
import pytest
from pyspark.sql import functions as F

from gridflex.plans import inputs
from gridflex.sources import plans, tariffs
from gridflex.sources.tables import read_table


def test_spot_prices_match_sql(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = sorted((r.price_area, r.ts, r.ts_local, r.spot) for r in inputs.spot_prices(spark, root).collect())
    con = duckdb.connect()
    con.execute(f"create view market_records as select * from '{root}/market_records.parquet'")
    want = sorted(con.execute(inputs.SPOT_PRICES_SQL).fetchall())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3] and (g[3] == w[3] or (g[3] is None and w[3] is None))


def test_tariff_hours_on_the_autumn_clock_change(spark):
    cols = ", ".join(f"price{i} double" for i in range(1, 25))
    row = ("op", "g", "t", "C1", "d", None, "2024-10-26T00:00:00", None, True, False, "PT1H", "v",
           *[float(i) for i in range(1, 25)])
    df = spark.createDataFrame([row, row], "charge_owner string, gln_number string, charge_type string, "
                               "charge_type_code string, description string, note string, valid_from string, "
                               "valid_to string, transparent_invoicing boolean, tax_indicator boolean, "
                               "resolution_duration string, vat_class string, " + cols)
    out = tariffs.tariff_hours(df, "2024-10-26 00:00:00", "2024-10-29 00:00:00")
    day = out.filter(F.to_date("ts_local") == F.lit("2024-10-27").cast("date"))
    assert day.count() == 25
    twice = day.filter(F.hour("ts_local") == 2).collect()
    assert len(twice) == 2 and all(r.tariff == 3000.0 for r in twice)


def test_plan_intake_ignores_repeats(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    raw = read_table(spark, root, "dispatch_plans")
    sites, units = read_table(spark, root, "sites"), read_table(spark, root, "units")
    a = plans.current_plans(raw, "2024-10-01 00:00:00", "2024-12-01 00:00:00", sites, units)
    b = plans.current_plans(raw.unionByName(raw), "2024-10-01 00:00:00", "2024-12-01 00:00:00", sites, units)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert a.groupBy("site_id", "scenario_id", "unit", "ts").count().filter("count > 1").count() == 0
