import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gridflex.operators.planning import day_start
from gridflex.plans import corrections
from gridflex.plans.fleet import Fleet
from gridflex.sources import market, plans

RECORD = (
    "record_id bigint, dataset string, price_area string, auction_type string, product_name string, hour_utc string, "
    "hour_dk string, fields array<struct<name:string,value:double>>, published_at timestamp_ntz"
)


def record(i, dataset, area, field, price, day, hour="2024-10-05T10:00:00"):
    return (i, dataset, area, None, None, hour, None, [(field, price)], datetime(2024, 10, day))


def test_first_records_ignore_corrections_and_repeats(spark):
    rows = [record(2, "spot", "DK1", "SpotPriceDKK", 5.0, 4), record(1, "spot", "DK1", "SpotPriceDKK", 7.0, 4),
            record(3, "spot", "DK1", "SpotPriceDKK", 9.0, 6), record(3, "spot", "DK1", "SpotPriceDKK", 9.0, 6)]
    records = spark.createDataFrame(rows, RECORD)
    assert [x.spot for x in market.spot_prices(market.first_records(records)).collect()] == [7.0]
    assert [x.spot for x in market.spot_prices(market.current_records(records)).collect()] == [9.0]


def test_only_changed_prices_are_corrections(spark):
    rows = [record(1, "spot", "DK1", "SpotPriceDKK", 5.0, 4), record(2, "spot", "DK1", "SpotPriceDKK", 5.0, 6),
            record(3, "ffr", None, "FFR_PriceDKK", 5.0, 4, "2024-10-05T11:00:00"),
            record(4, "ffr", None, "FFR_PriceDKK", 6.0, 6, "2024-10-05T11:00:00")]
    hours = corrections.corrected_hours(spark.createDataFrame(rows, RECORD)).collect()
    assert [x.ts for x in hours] == [datetime(2024, 10, 5, 11)]


def test_price_for_all_areas_is_the_latest_published(spark):
    rows = [record(1, "fcr_dk1", "DK1", "FCRdk_DKK", 5.0, 4), record(2, "fcr_dk1", None, "FCRdk_DKK", 6.0, 6)]
    got = market.fcr_dk1_prices(market.current_records(spark.createDataFrame(rows, RECORD))).collect()
    assert [x.price for x in got] == [6.0]


def test_plans_known_when_the_day_began(spark):
    # The Danish day of these hours begins at 22:00 UTC on 4 October.
    ts, before, after = datetime(2024, 10, 5, 10), datetime(2024, 10, 4, 22), datetime(2024, 10, 4, 22, 1)
    rows = [("early", 1, before), ("early", 2, before), ("early", 3, after), ("late", 2, after), ("late", 1, after),
            ("unknown", 1, None), ("unknown", 2, before)]
    known = (
        spark.createDataFrame(rows, "unit string, revision int, submitted_at timestamp_ntz")
        .withColumn("ts", F.lit(ts))
        .withColumn("ts", F.col("ts").cast("timestamp_ntz"))
        .groupBy("unit").agg(F.max_by("revision", plans.known_by(day_start("ts"))).alias("revision"))
    )
    assert {x.unit: x.revision for x in known.collect()} == {"early": 2, "late": 1, "unknown": 2}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_corrections_equal_the_difference_of_whole_settlements(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    total = lambda f: {(x.site_id, x.scenario_id, x.ts): x.total for x in f.settlement.collect()}
    final, first = total(Fleet(spark, root)), total(corrections.FirstPublished(spark, root))
    want = {}
    for key in final.keys() | first.keys():
        a, b = first.get(key), final.get(key)
        if (a is None) != (b is None) or (a is not None and abs(b - a) > 1e-6):
            want[key] = (a, b)
    got = {(x.site_id, x.scenario_id, x.ts): (x.first_total, x.final_total)
           for x in corrections.settlement_corrections(spark, root).collect()}
    assert want and got.keys() == want.keys()
    for key, pair in got.items():
        assert pair == pytest.approx(want[key])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_positions_change_only_by_late_revisions(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = corrections.intraday_position_changes(spark, root)
    late = Fleet(spark, root).current.filter("scenario_id = 0").filter(F.col("submitted_at") > day_start("ts"))
    assert got.count() > 0
    assert got.join(late, ["site_id", "ts"], "left_anti").count() == 0
    assert got.groupBy("site_id", "ts").count().filter("count > 1").count() == 0
