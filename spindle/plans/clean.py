"""Publishing the valid part of a faulty load.

Tables are judged in the order of their references, so that a rejected row also
takes along the rows that refer to it.  Each table is written once, its rows
parted into published and rejected ones, and the run's manifest is written last:
readers see all eight tables or none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spindle.functions.text import is_valid_email, is_valid_url
from spindle.plans.audits import SQL_EMAIL, SQL_URL, audit_domain_casts
from spindle.plans.curated import with_catalog
from spindle.plans.publish import MANIFEST, stage_feeds, write_concurrently
from spindle.schemas import CURATED_SCHEMAS, CURATED_TABLES, FOREIGN_KEYS, PRIMARY_KEYS, REQUIRED_COLUMNS
from spindle.session import new_run_dir

#: Tables that can be judged together, after those that they refer to.
STEPS = [("users", "bands"), ("albums",), ("album_genres", "editions", "tracks", "wishes"), ("copies",)]

#: What a present value must satisfy, by table and column.
RULES = {
    "users": {"email": is_valid_email},
    "bands": {"band_url": is_valid_url},
    "albums": {"cover_url": is_valid_url},
    "tracks": {"duration_s": lambda c: F.col(c) >= 0},
    "copies": {"copy_id": lambda c: F.col(c) > 0},
}


def _references(table: str) -> list[tuple[list[str], str]]:
    """References to check: columns and parent table.  Copies need no look at
    the albums, as every published edition has one and copies need an edition."""
    return [(columns, parent) for child, columns, parent, _ in FOREIGN_KEYS if child == table and (child, parent) != ("copies", "albums")]


def _own_fault(table: str) -> Column:
    """The first rule that a row breaks by itself, else null."""
    faults = [F.when(F.col(c).isNull(), f"{c} is missing") for c in dict.fromkeys(PRIMARY_KEYS[table] + REQUIRED_COLUMNS.get(table, []))]
    faults += [F.when(~holds(c), f"{c} is not valid") for c, holds in RULES.get(table, {}).items()]
    return F.coalesce(*faults)


def judge(table: str, rows: DataFrame, published: dict[str, DataFrame]) -> DataFrame:
    """The distinct rows of a built table with ``n_rows``, how many equal rows
    stand behind each, and ``reason``, null if the row is published.

    A row is rejected for a missing or invalid value, for a reference that no
    published row meets, or because another row with its key is published.
    Of equal rows one can be published, so they may return as two: one published
    row and the others together.
    """
    columns = CURATED_SCHEMAS[table].fieldNames()
    keys = PRIMARY_KEYS[table]
    numbered = table == "copies"  # no two copies are equal or share a key
    rows = rows.withColumn("n_rows", F.lit(1).cast("long")) if numbered else rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_rows"))
    rows = rows.withColumn("reason", _own_fault(table))
    for parts, parent in _references(table):
        met = f"_{parent}"
        rows = rows.join(published[parent].select(*parts, F.lit(True).alias(met)), parts, "left")
        present = F.lit(True)
        for c in parts:
            present = present & F.col(c).isNotNull()
        rows = rows.withColumn("reason", F.coalesce("reason", F.when(present & F.col(met).isNull(), f"not among the published {parent}")))
    rows = rows.select(*columns, "n_rows", "reason")
    if numbered:
        return rows
    others = [c for c in columns if c not in keys]
    first = F.lit(True)
    if others:
        # Rejected rows compete with none, so those with a missing key are dealt out by their values.
        apart = F.when(F.col("reason").isNotNull(), F.xxhash64(*columns))
        first = F.row_number().over(Window.partitionBy(*keys, apart).orderBy(*others)) == 1
    valid, again = F.col("reason").isNull(), F.lit("another row has its key")
    one = F.when(valid & F.col("_first"), 1).otherwise(0).cast("long")
    fates = F.array(F.struct(one.alias("n_rows"), F.lit(None).cast("string").alias("reason")),
                    F.struct((F.col("n_rows") - one).alias("n_rows"), F.coalesce("reason", again).alias("reason")))
    return rows.withColumn("_first", first).select(*columns, F.inline(F.filter(fates, lambda x: x["n_rows"] > 0)))


def _judged(spark: SparkSession, run_dir: str, table: str) -> DataFrame:
    kinds = T.StructType([*CURATED_SCHEMAS[table], *T.StructType.fromDDL("n_rows bigint, reason string, fate string")])
    return spark.read.schema(kinds).parquet(f"{run_dir}/judged/{table}")


def publish_valid(cat, run_dir: str | None = None) -> DataFrame:
    """Build all tables, publish their valid rows and keep the rejected ones apart.

    ``read_valid`` and ``read_rejected`` read the rows back; ``cast_failures`` in
    the run folder holds the feed texts that didn't convert.  Returns one row per
    table, which is also the manifest: rows built, published and rejected.
    """
    spark = cat.spark
    run_dir = run_dir or new_run_dir(spark, "clean")
    cat = stage_feeds(cat, run_dir)
    published: dict[str, DataFrame] = {}
    counts = {}
    for step in STEPS:
        fate = F.when(F.col("reason").isNull(), "published").otherwise("rejected")
        judged = {t: judge(t, cat.table(t), published).withColumn("fate", fate) for t in step}
        write_concurrently(judged, f"{run_dir}/judged", partition_by="fate")
        for t in step:
            rows = _judged(spark, run_dir, t)
            published[t] = rows.where("fate = 'published'")
            counts[t] = dict(map(tuple, rows.groupBy("fate").agg(F.sum("n_rows")).collect()))  # two rows at most
    write_concurrently({"cast_failures": audit_domain_casts(cat)}, run_dir)
    report = [(t, sum(counts[t].values()), counts[t].get("published", 0), counts[t].get("rejected", 0)) for t in CURATED_TABLES]
    report = spark.createDataFrame(report, "table_name string, n_built bigint, n_published bigint, n_rejected bigint")
    report.coalesce(1).write.json(f"{run_dir}/{MANIFEST}")
    return report


def read_valid(spark: SparkSession, run_dir: str, table: str) -> DataFrame:
    """A published table; fails if the run has no manifest."""
    spark.read.json(f"{run_dir}/{MANIFEST}").limit(1).collect()
    return _judged(spark, run_dir, table).where("fate = 'published'").select(*CURATED_SCHEMAS[table].fieldNames())


def read_rejected(spark: SparkSession, run_dir: str, table: str) -> DataFrame:
    """A table's rejected rows with their ``reason`` and ``n_rows``, the number of equal rows."""
    return _judged(spark, run_dir, table).where("fate = 'rejected'").drop("fate")


# -- reference SQL (DuckDB, over views named after the raw tables) -----------
def _clean_publish_sql() -> str:
    """Valid rows counted by key, table after table."""
    rules = {"email": f"(email IS NULL OR regexp_full_match(email, '{SQL_EMAIL}'))",
             "band_url": f"(band_url IS NULL OR regexp_full_match(band_url, '{SQL_URL}'))",
             "cover_url": f"(cover_url IS NULL OR regexp_full_match(cover_url, '{SQL_URL}'))",
             "duration_s": "(duration_s IS NULL OR duration_s >= 0)"}
    ctes, counts = [], []
    for table in [t for step in STEPS for t in step]:
        holds = [f"t.{c} IS NOT NULL" for c in PRIMARY_KEYS[table] + REQUIRED_COLUMNS.get(table, [])]
        holds += [rules[c] for c in RULES.get(table, {}) if c in rules]
        for child, columns, parent, _ in FOREIGN_KEYS:
            if child == table:
                absent = " OR ".join(f"t.{c} IS NULL" for c in columns)
                same = " AND ".join(f"p.{c} = t.{c}" for c in columns)
                holds.append(f"({absent} OR EXISTS (SELECT 1 FROM ok_{parent} p WHERE {same}))")
        ctes.append(f"ok_{table} AS (SELECT DISTINCT {', '.join(PRIMARY_KEYS[table])} FROM {table} t WHERE {' AND '.join(holds)})")
        counts.append(f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS n_built, (SELECT count(*) FROM ok_{table}) AS n_published")
    return with_catalog(f"SELECT *, n_built - n_published AS n_rejected FROM ({' UNION ALL '.join(counts)})", *ctes)


CATALOG_CLEAN_PUBLISH_SQL = _clean_publish_sql()
