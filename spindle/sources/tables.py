"""Readers for the raw feed tables delivered as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spindle.schemas import FEED_COLUMNS, LOAD_COLUMNS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_raw(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Raw rows of one feed: its feed columns in file order plus src_file and
    loaded_at.  Column pruning and filters reach the Parquet scan."""
    return read_table(spark, root, f"raw_{feed}").select(*FEED_COLUMNS[feed], *LOAD_COLUMNS)
