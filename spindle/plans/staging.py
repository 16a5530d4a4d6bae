"""Staging: exact repeated records are removed from every feed but copies."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spindle.schemas import FEED_COLUMNS, FEEDS


def stage(raw: DataFrame, feed: str) -> DataFrame:
    """Staged rows of one feed over its feed columns.

    Five feeds keep each distinct row once (nulls equal, text exact).  Copies
    keep every row: two equal rows are two physical copies.
    """
    rows = raw.select(*FEED_COLUMNS[feed])
    return rows if feed == "copies" else rows.distinct()


# -- reference SQL (DuckDB, over views named after the raw tables) -----------
def _stage_counts_sql() -> str:
    parts = []
    for feed in FEEDS:
        cols = ", ".join(FEED_COLUMNS[feed])
        staged = (f"(SELECT count(*) FROM raw_{feed})" if feed == "copies"
                  else f"(SELECT count(*) FROM (SELECT DISTINCT {cols} FROM raw_{feed}))")
        parts.append(f"SELECT '{feed}' AS feed, (SELECT count(*) FROM raw_{feed}) AS raw_rows, "
                     f"{staged} AS staged_rows")
    return "\nUNION ALL\n".join(parts)


FEED_STAGE_DEDUP_SQL = _stage_counts_sql()
