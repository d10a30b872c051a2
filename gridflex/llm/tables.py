"""Reading the text tables and keeping intermediate results that must outlive an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridflex.streaming.plan_intake import state_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of ``folder``, read by Spark so that any file system works."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder, its lineage cut.

    The files survive lost executors; Spark removes them when the result is no
    longer used, if its reference cleaner is told to.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(state_root(df.sparkSession))
    return df.checkpoint()
