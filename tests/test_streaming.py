import os
import shutil
import tempfile

from gridflex.sources import market, plans
from gridflex.sources.tables import read_table
from gridflex.streaming.market_feed import current_prices, run_market_stream
from gridflex.streaming.plan_intake import current_from_changes, run_plan_stream
from gridflex.streaming.submissions import run_submission_stream, submissions_per_hour

START, END = "2024-10-01 00:00:00", "2024-12-01 00:00:00"


def test_stream_intake_equals_batch_intake_across_restarts(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    raw = read_table(spark, root, "dispatch_plans")
    sites, units = read_table(spark, root, "sites"), read_table(spark, root, "units")
    work = tempfile.mkdtemp(prefix="gridflex-stream-test-")
    src = os.path.join(work, "source")
    # Split the submissions into files arriving in a shuffled order: revisions can
    # arrive before the rows they replace, and every row comes twice.
    parts = raw.unionByName(raw).repartition(6)
    parts.write.parquet(src)
    files = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    out = os.path.join(work, "out")
    for f in files[::-1][:3]:
        shutil.copy(os.path.join(src, f), landing)
    run_plan_stream(spark, landing, sites, units, out, START, END, max_files_per_trigger=1)
    for f in files[::-1][3:]:
        shutil.copy(os.path.join(src, f), landing)
    run_plan_stream(spark, landing, sites, units, out, START, END, max_files_per_trigger=2)
    got = current_from_changes(spark, out)
    want = plans.current_plans(raw, START, END, sites, units)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def _landing(df, work):
    """The rows twice over, in files that arrive one after the other."""
    src = os.path.join(work, "landing")
    df.unionByName(df).repartition(4).write.parquet(src)
    return src


def test_price_table_of_the_stream_equals_the_batch_load(spark, data_dir):
    records = read_table(spark, os.path.join(data_dir, "odd"), "market_records")
    work = tempfile.mkdtemp(prefix="gridflex-stream-test-")
    source = _landing(records, work)
    run_market_stream(spark, source, work, 1)
    run_market_stream(spark, source, work, 1)
    got, want = current_prices(spark, work), market.feed_load(records)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_submissions_are_counted_once_however_late(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    rows = read_table(spark, root, "dispatch_plans")
    work = tempfile.mkdtemp(prefix="gridflex-stream-test-")
    run_submission_stream(spark, _landing(rows, work), work, 1)
    got = submissions_per_hour(spark, work, read_table(spark, root, "sites"))
    assert got.agg({"rows": "sum"}).first()[0] == rows.distinct().count()
