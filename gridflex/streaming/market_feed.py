"""The market feed as a stream: a current price table in which corrections replace earlier records."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from gridflex.sources import market
from gridflex.sources.tables import SCHEMAS
from gridflex.streaming.changes import consume, landed_stream, table_files, write_batch
from gridflex.streaming.plan_intake import state_root


def run_market_stream(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None):
    """Consume every available feed file under ``source`` into the change table of ``out_dir`` and stop.

    Each micro-batch is reduced to one record per series and hour before it is
    written. Running again with the same ``out_dir`` goes on where it stopped.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(market.latest_deliveries(batch), batch_id, os.path.join(out_dir, "changes"))

    return consume(landed_stream(spark, "market_records", source, max_files_per_trigger), upsert, out_dir)


def current_prices(spark: SparkSession, out_dir: str) -> DataFrame:
    """The hourly price table as of the last micro-batch."""
    changes = spark.read.schema(SCHEMAS["market_records"]).parquet(os.path.join(out_dir, "changes"))
    return market.feed_load(changes)


def market_feed_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed market records of ``root`` and return the current price table."""
    out_dir = os.path.join(state_root(spark), f"market-feed-{uuid.uuid4().hex}")
    run_market_stream(spark, table_files(root, "market_records"), out_dir)
    return current_prices(spark, out_dir)
