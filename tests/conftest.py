"""Shared fixtures: a local Spark session and the test table folders."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return base


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="spindle-test-"))
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_dir(), "sf0.001")


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def duck_rows(sql: str, root: str, tables=None) -> tuple[list[str], list[tuple]]:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    names = tables or [f[:-8] for f in os.listdir(root) if f.endswith(".parquet")]
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    out = sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=_key)
    return cols, out


def make_raw(spark, feed: str, rows: list[tuple], src_file: str = "f/2024-01-01/a.csv",
             loaded_at: str = "2024-01-01 00:00:00"):
    """A raw feed DataFrame from invented rows of feed columns."""
    from pyspark.sql import functions as F

    from spindle.schemas import FEED_COLUMNS
    cols = FEED_COLUMNS[feed]
    types = {"album_id": "bigint", "band_id": "bigint"}
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in cols)
    df = spark.createDataFrame(rows, schema)
    return df.select("*", F.lit(src_file).alias("src_file"),
                     F.to_timestamp(F.lit(loaded_at)).alias("loaded_at"))
