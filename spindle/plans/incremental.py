"""Incremental loads: each run absorbs all files that have arrived since the last.

A load keeps a ledger next to its table, with one record per absorbed file and
the part that holds its rows.  A run writes the rows of all new files as one
part and then the ledger records of those files in one commit, so a stop at
any point followed by a restart neither repeats nor skips a file: a part that
the ledger doesn't name is never read.  The number of Spark jobs doesn't depend
on the number of files.

Parts hold every delivered row.  Whether a user is registered is decided when
the table is read, so a user may register long after the rows arrived.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from spindle.functions.casts import to_int
from spindle.operators.relational import number_rows
from spindle.plans.curated import BUILD_WISHES_SQL, Catalog, typed_copies
from spindle.schemas import CURATED_SCHEMAS, FEED_COLUMNS
from spindle.session import progress_dir
from spindle.sources.tables import table_path

LEDGER = "src_file string, first_loaded timestamp, part string"


class FileLedger:
    """Which files a table has absorbed, and where their rows are."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def _read(self, folder: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.base}/{folder}")
        except AnalysisException:  # nothing has been written yet
            return self.spark.createDataFrame([], schema)

    def files(self) -> DataFrame:
        """One row per absorbed file."""
        return self._read("ledger", LEDGER)

    def rows(self, schema: str) -> DataFrame:
        """Rows of all parts that the ledger names."""
        named = self.files().select("part").distinct()
        return self._read("parts", f"{schema}, part string").join(named, "part", "left_semi").drop("part")

    def absorb(self, raw: DataFrame, step: Callable[[DataFrame], DataFrame], stop_after: int | None = None) -> None:
        """Add ``step`` of the rows of all files that the ledger lacks, or of the
        first ``stop_after`` of them in load order (ties by name)."""
        part = uuid.uuid4().hex
        files = raw.groupBy("src_file").agg(F.min("loaded_at").alias("first_loaded"))
        new = files.join(self.files(), "src_file", "left_anti").orderBy("first_loaded", "src_file")
        new = new if stop_after is None else new.limit(stop_after)
        plan = f"{self.base}/plans/{part}"
        new.select("src_file", "first_loaded", F.lit(part).alias("part")).coalesce(1).write.parquet(plan)
        new = self.spark.read.schema(LEDGER).parquet(plan)
        if new.isEmpty():
            return
        step(raw.join(new.select("src_file"), "src_file", "left_semi")).write.parquet(f"{self.base}/parts/part={part}")
        new.coalesce(1).write.mode("append").parquet(f"{self.base}/ledger")


def load_dir(spark: SparkSession, name: str, root: str, table: str) -> str:
    """State folder of one load of a raw table.  A rerun resumes it unless a file
    of the table that it absorbed has been replaced."""
    return progress_dir(spark, "loads", name, root, [table_path(root, table)])


def load_copies_incrementally(cat: Catalog, base: str, stop_after: int | None = None) -> DataFrame:
    """Append each copies file once; return the typed copies of registered users, numbered 1..N.

    Registered users are those of the whole users feed as it is now.  Two equal
    rows in a file stay two copies with two ids.  ``stop_after`` ends the run
    after that many new files; a later call resumes from the first unloaded one.
    """
    ledger = FileLedger(cat.spark, base)
    columns = FEED_COLUMNS["copies"]
    ledger.absorb(cat.raw("copies"), lambda rows: rows.select(*columns), stop_after)
    rows = ledger.rows(", ".join(f"{c} string" for c in columns))
    numbered = number_rows(typed_copies(cat.registered(rows)), "copy_id")
    return numbered.select(*CURATED_SCHEMAS["copies"].fieldNames())


def _only_new(rows: DataFrame, kept: DataFrame, key: list[str]) -> DataFrame:
    return rows.join(kept.select(*key), [rows[k].eqNullSafe(kept[k]) for k in key], "left_anti")


def merge_wishes_incrementally(cat: Catalog, base: str, stop_after: int | None = None) -> DataFrame:
    """Merge new wishes files into the table of delivered wishes, adding only
    those not already present; return the typed wishes of registered users.
    The result always equals the curated wishes of the files merged so far."""
    ledger = FileLedger(cat.spark, base)
    key = FEED_COLUMNS["wishes"]
    schema = ", ".join(f"{c} string" for c in key)
    kept = ledger.rows(schema)
    ledger.absorb(cat.raw("wishes"), lambda rows: _only_new(rows.select(*key).distinct(), kept, key), stop_after)
    return cat.registered(ledger.rows(schema)).select("username", "album_title", to_int("album_year").alias("album_year"))


def track_user_versions(cat: Catalog, base: str, stop_after: int | None = None) -> DataFrame:
    """Merge new users files into a dated history of (full name, email)
    versions per username; a version seen again keeps its first date."""
    ledger = FileLedger(cat.spark, base)
    key = ["username", "full_name", "email"]
    schema = ", ".join(f"{c} string" for c in key) + ", valid_from timestamp"
    kept = ledger.rows(schema)

    def versions(rows: DataFrame) -> DataFrame:
        found = rows.where(F.col("username").isNotNull()).groupBy(*key).agg(F.min("loaded_at").alias("valid_from"))
        return _only_new(found, kept, key)

    ledger.absorb(cat.raw("users"), versions, stop_after)
    return close_versions(ledger.rows(schema))


def close_versions(versions: DataFrame) -> DataFrame:
    """Give each version its end (the next version's start) and mark the
    last one current.  The window runs per username over its versions."""
    per_user = Window.partitionBy("username").orderBy(
        F.col("valid_from").asc(), F.col("email").asc_nulls_first(),
        F.col("full_name").asc_nulls_first())
    nxt = F.lead("valid_from").over(per_user)
    return versions.select(
        "username", "full_name", "email", "valid_from", nxt.alias("valid_to"),
        F.lead(F.lit(1)).over(per_user).isNull().alias("is_current"))


# -- reference SQL (DuckDB, over views named after the raw tables) -----------
USER_PROFILE_HISTORY_SQL = """
SELECT username, full_name, email, valid_from,
  lead(valid_from) OVER w AS valid_to, lead(1) OVER w IS NULL AS is_current
FROM (SELECT username, full_name, email, min(loaded_at) AS valid_from FROM raw_users
      WHERE username IS NOT NULL GROUP BY username, full_name, email)
WINDOW w AS (PARTITION BY username ORDER BY valid_from ASC, email ASC NULLS FIRST,
             full_name ASC NULLS FIRST)"""

WISHES_INCREMENTAL_MERGE_SQL = BUILD_WISHES_SQL
