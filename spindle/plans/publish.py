"""Loading, gating and publishing the curated catalogue.

A load builds all eight tables into a fresh run folder, audits them and only
then writes the run's manifest, last.  Readers open a run only through its
manifest, so a stopped or failed load never exposes a partial catalogue, and a
rerun simply writes another run folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from spindle.functions.casts import converts, to_condition, to_format, to_int
from spindle.plans import reports
from spindle.plans.audits import AUDIT_TABLES, violation_counts
from spindle.plans.curated import Catalog, with_catalog
from spindle.schemas import CURATED_SCHEMAS, CURATED_TABLES, EDITION, FEED_COLUMNS
from spindle.session import new_run_dir, stored
from spindle.sources import records

MANIFEST = "_manifest"
WRITERS = 4


def _rule_pairs(spark) -> DataFrame:
    rows = [(rule, table) for rule, tables in AUDIT_TABLES.items() for table in tables]
    return spark.createDataFrame(rows, "rule string, table_name string")


def build_and_gate(cat, run_dir: str | None = None) -> DataFrame:
    """Stage and build all tables once in a run folder, and audit what was written."""
    run_dir = run_dir or new_run_dir(cat.spark, "gate")
    return publish_gate(write_tables(stage_feeds(cat, run_dir), run_dir))


def publish_gate(cat) -> DataFrame:
    """Violation count of every (rule, table) pair, zero included, and whether
    the catalogue may be published (no violation anywhere)."""
    counts = violation_counts(cat)
    pairs = _rule_pairs(cat.spark).join(counts, ["rule", "table_name"], "left")
    n = F.coalesce(F.col("n_violations"), F.lit(0)).cast("long")
    everything = Window.partitionBy()  # one row per rule and table: a few dozen rows
    return pairs.select("rule", "table_name", n.alias("n_violations")).withColumn(
        "publish", F.sum("n_violations").over(everything) == 0)


def write_concurrently(jobs: dict[str, DataFrame], base: str, partition_by: str | None = None) -> None:
    """Write independent DataFrames, submitting the Spark jobs concurrently so
    small tables do not leave the cluster idle between them."""
    with ThreadPoolExecutor(max_workers=WRITERS) as pool:
        futures = [pool.submit(df.write.mode("errorifexists").parquet, f"{base}/{name}", partitionBy=partition_by)
                   for name, df in jobs.items()]
        for f in futures:
            f.result()


def stage_feeds(cat, run_dir: str) -> Catalog:
    """Write the six staged feeds under ``run_dir`` once and return a
    catalogue built on them, so each feed is deduplicated a single time."""
    spark = cat.spark
    base = f"{run_dir}/_staged"
    write_concurrently({feed: cat.staged(feed) for feed in FEED_COLUMNS}, base)
    staged = {feed: spark.read.schema(cat.staged(feed).schema).parquet(f"{base}/{feed}")
              for feed in FEED_COLUMNS}
    return Catalog(spark, staged, prestaged=True)


def write_tables(cat, run_dir: str) -> Catalog:
    """Write the eight curated tables into ``run_dir`` and return a catalogue
    that reads them back (later steps reuse the written data)."""
    spark = cat.spark
    write_concurrently({name: cat.table(name) for name in CURATED_TABLES}, run_dir)
    written = Catalog(spark, {feed: cat.raw(feed) for feed in FEED_COLUMNS},
                      prestaged=cat._prestaged)
    for name in CURATED_TABLES:
        written.__dict__[name] = spark.read.schema(CURATED_SCHEMAS[name]).parquet(
            f"{run_dir}/{name}")
    written.__dict__["copies_typed"] = written.__dict__["copies"].drop("copy_id")
    return written


def build_from_lines(lines: DataFrame, run_dir: str | None = None) -> DataFrame:
    """Take delivered lines to the curated catalogue, and count every table written.

    ``lines`` holds whole files of all feeds (``spindle.sources.records.LINE``).
    Under the run folder, ``raw_<feed>`` holds the records of each feed,
    ``malformed_lines`` the lines that belong to none, and each curated table has
    its own name.  Returns one row per table: ``table_name`` and ``n_rows``.
    """
    spark = lines.sparkSession
    run_dir = run_dir or new_run_dir(spark, "from-files")
    parsed = stored(records.parse_records(lines), "parsed-records")
    raw = {f"raw_{feed}": records.bind_records(parsed, feed) for feed in FEED_COLUMNS}
    outputs = raw | {"malformed_lines": records.malformed(parsed)}
    write_concurrently(outputs, run_dir)
    written = {name: spark.read.schema(df.schema).parquet(f"{run_dir}/{name}") for name, df in outputs.items()}
    cat = Catalog(spark, {feed: written[f"raw_{feed}"] for feed in FEED_COLUMNS})
    built = write_tables(stage_feeds(cat, run_dir), run_dir)
    tables = written | {name: built.table(name) for name in CURATED_TABLES}
    return spark.createDataFrame([(name, df.count()) for name, df in tables.items()], "table_name string, n_rows bigint")


def load_catalog(cat, run_dir: str | None = None) -> DataFrame:
    """Stage, build, audit and (only when clean) publish the catalogue.

    Returns one row per curated table: rows built, audit rows naming it and
    whether the run was published.  The manifest is written last and only when
    no audit row exists.
    """
    spark = cat.spark
    run_dir = run_dir or new_run_dir(spark, "catalog")
    built = write_tables(stage_feeds(cat, run_dir), run_dir)
    gate = publish_gate(built).cache()
    total = gate.agg(F.sum("n_violations")).first()[0]
    sizes = None
    for name in CURATED_TABLES:
        part = built.table(name).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows")
        sizes = part if sizes is None else sizes.unionByName(part)
    per_table = gate.groupBy("table_name").agg(F.sum("n_violations").alias("n_violations"))
    report = sizes.join(per_table, "table_name", "left").select(
        "table_name", "n_rows",
        F.coalesce(F.col("n_violations"), F.lit(0)).cast("long").alias("n_violations"),
        F.lit(total == 0).alias("published"))
    report = spark.createDataFrame(report.collect(), report.schema)  # eight rows
    if total == 0:
        report.coalesce(1).write.json(f"{run_dir}/{MANIFEST}")
    gate.unpersist()
    return report


def run_reports(cat, parameters: dict[str, dict] | None = None, run_dir: str | None = None) -> DataFrame:
    """Run the twelve reports over one build of the catalogue, and write each.

    ``parameters`` maps a report's name to its own parameters, such as
    ``{"user_wishlist": {"name": "Ana Gil"}}``; what isn't given keeps its default.
    Each report is written to ``reports/<name>`` in the run folder.  Returns one
    row per report: ``report`` and ``n_rows``.
    """
    parameters = parameters or {}
    unknown = set(parameters) - set(reports.REPORTS)
    if unknown:
        raise ValueError(f"no such report: {', '.join(sorted(unknown))}")
    run_dir = run_dir or new_run_dir(cat.spark, "reports")
    built = write_tables(stage_feeds(cat, run_dir), run_dir)
    outputs = {name: report(built, **parameters.get(name, {})) for name, report in reports.REPORTS.items()}
    write_concurrently(outputs, f"{run_dir}/reports")
    counts = [(name, cat.spark.read.schema(df.schema).parquet(f"{run_dir}/reports/{name}").count()) for name, df in outputs.items()]
    return cat.spark.createDataFrame(counts, "report string, n_rows bigint")


def read_published(spark, run_dir: str, table: str) -> DataFrame:
    """A table of a published run; fails if the run has no manifest."""
    spark.read.json(f"{run_dir}/{MANIFEST}").limit(1).collect()
    return spark.read.schema(CURATED_SCHEMAS[table]).parquet(f"{run_dir}/{table}")


def quarantine_copies(cat) -> DataFrame:
    """Every raw copy row that cannot be published, with its first failing
    reason: unknown_user, bad_year, bad_format, bad_condition, unknown_album,
    unknown_edition (the last two only for rows with every part present)."""
    raw = cat.raw("copies").select(*FEED_COLUMNS["copies"], "src_file")
    flagged = raw.join(cat.usernames.withColumn("_known", F.lit(True)), "username", "left")
    typed = flagged.select(
        "*", to_int("album_year").alias("_ay"), to_int("edition_year").alias("_ey"),
        to_format("format").alias("_fmt"), to_condition("condition").alias("_cond"))
    albums = cat.album_keys.select(F.col("album_title").alias("_t"),
                                   F.col("album_year").alias("_y"), F.lit(True).alias("_album"))
    editions = cat.editions.select(*EDITION).dropna().distinct().select(
        *[F.col(c).alias(f"_e_{c}") for c in EDITION], F.lit(True).alias("_edition"))
    typed = typed.join(albums, (F.col("album_title") == F.col("_t")) & (F.col("_ay") == F.col("_y")),
                       "left")
    typed = typed.join(editions, (F.col("country") == F.col("_e_country"))
                       & (F.col("_ey") == F.col("_e_edition_year"))
                       & (F.col("_fmt") == F.col("_e_format"))
                       & (F.col("album_title") == F.col("_e_album_title"))
                       & (F.col("_ay") == F.col("_e_album_year")), "left")
    complete = F.lit(True)
    for part in ("album_title", "_ay", "country", "_ey", "_fmt"):
        complete &= F.col(part).isNotNull()
    reason = (
        F.when(F.col("username").isNull() | F.col("_known").isNull(), "unknown_user")
        .when(~converts("album_year", "_ay") | ~converts("edition_year", "_ey"), "bad_year")
        .when(~converts("format", "_fmt"), "bad_format")
        .when(F.col("_cond").isNull(), "bad_condition")
        .when(complete & F.col("_album").isNull(), "unknown_album")
        .when(complete & F.col("_edition").isNull(), "unknown_edition"))
    return typed.select(*FEED_COLUMNS["copies"], "src_file", reason.alias("reason")).where(
        F.col("reason").isNotNull())


def export_partitioned(cat, out_dir: str | None = None) -> DataFrame:
    """Write editions by album year and copies by format into a new export
    folder (one folder per value, nulls in their own) and count the rows each
    partition folder received."""
    spark = cat.spark
    out_dir = out_dir or new_run_dir(spark, "export")
    specs = [("editions", cat.editions, "album_year"), ("copies", cat.copies, "format")]
    parts = []
    for name, df, key in specs:
        # One shuffle by value keeps each folder's files few; a value with very
        # many rows is split over several tasks and files.
        df.hint("rebalance", key).write.mode("errorifexists").partitionBy(key).parquet(f"{out_dir}/{name}")
        back = spark.read.schema(CURATED_SCHEMAS[name]).parquet(f"{out_dir}/{name}")
        parts.append(back.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), F.col(key).cast("string").alias("partition_value"),
            "n_rows"))
    report = parts[0].unionByName(parts[1])
    report = spark.createDataFrame(report.collect(), report.schema)  # one row per folder
    report.coalesce(1).write.json(f"{out_dir}/{MANIFEST}")
    return report


def latest_published_run(spark, base: str) -> str | None:
    """The newest run folder under ``base`` that has a manifest."""
    try:
        found = spark.read.json(f"{base.rstrip('/')}/run-*/{MANIFEST}")
    except AnalysisException:
        return None
    runs = found.select(
        F.regexp_extract(F.input_file_name(), r"(.*/run-[^/]+)/" + MANIFEST, 1).alias("run"))
    return runs.agg(F.max("run")).first()[0]


# -- reference SQL (DuckDB, over views named after the raw tables) -----------
def _gate_sql() -> str:
    from spindle.plans import audits
    audit_sql = {
        "audit_not_null": audits.AUDIT_NOT_NULL_SQL,
        "audit_primary_keys": audits.AUDIT_PRIMARY_KEYS_SQL,
        "audit_album_id_unique": audits.AUDIT_ALBUM_ID_UNIQUE_SQL,
        "audit_foreign_keys": audits.AUDIT_FOREIGN_KEYS_SQL,
        "audit_emails": audits.AUDIT_EMAILS_SQL,
        "audit_urls": audits.AUDIT_URLS_SQL,
        "audit_ranges": audits.AUDIT_RANGES_SQL,
        "audit_domain_casts": audits.AUDIT_DOMAIN_CASTS_SQL,
    }
    counts = []
    for rule, sql in audit_sql.items():
        tables = AUDIT_TABLES[rule]
        table = "table_name" if rule not in ("audit_emails", "audit_album_id_unique") else f"'{tables[0]}'"
        counts.append(f"SELECT '{rule}' AS rule, {table} AS table_name, count(*) AS n "
                      f"FROM ({sql}) GROUP BY ALL")
    pairs = " UNION ALL ".join(f"SELECT '{r}' AS rule, '{t}' AS table_name"
                               for r, ts in AUDIT_TABLES.items() for t in ts)
    return f"""
SELECT p.rule, p.table_name, coalesce(c.n, 0)::BIGINT AS n_violations,
       sum(coalesce(c.n, 0)) OVER () = 0 AS publish
FROM ({pairs}) p LEFT JOIN ({' UNION ALL '.join(counts)}) c
  ON p.rule = c.rule AND p.table_name = c.table_name"""


CATALOG_PUBLISH_GATE_SQL = _gate_sql()


def _quarantine_sql() -> str:
    from spindle.plans.curated import sql_in, sql_int
    from spindle.schemas import CONDITION_GRADES, FORMAT_LABELS
    ay, ey = sql_int("c.album_year"), sql_int("c.edition_year")
    fmt, cond = sql_in("c.format", FORMAT_LABELS), sql_in("c.condition", CONDITION_GRADES)
    return with_catalog(f"""
SELECT username, album_title, album_year, edition_year, country, format, condition, src_file, reason
FROM (SELECT c.*, CASE
  WHEN c.username IS NULL OR c.username NOT IN (SELECT username FROM registered) THEN 'unknown_user'
  WHEN (c.album_year IS NOT NULL AND {ay} IS NULL)
    OR (c.edition_year IS NOT NULL AND {ey} IS NULL) THEN 'bad_year'
  WHEN c.format IS NOT NULL AND {fmt} IS NULL THEN 'bad_format'
  WHEN {cond} IS NULL THEN 'bad_condition'
  WHEN c.album_title IS NOT NULL AND {ay} IS NOT NULL AND c.country IS NOT NULL
    AND {ey} IS NOT NULL AND {fmt} IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM albums a WHERE a.album_title = c.album_title AND a.album_year = {ay})
    THEN 'unknown_album'
  WHEN c.album_title IS NOT NULL AND {ay} IS NOT NULL AND c.country IS NOT NULL
    AND {ey} IS NOT NULL AND {fmt} IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM editions e WHERE e.country = c.country AND e.edition_year = {ey}
      AND e.format = {fmt} AND e.album_title = c.album_title AND e.album_year = {ay})
    THEN 'unknown_edition' END AS reason
  FROM raw_copies c) WHERE reason IS NOT NULL""")


COPIES_QUARANTINE_SQL = _quarantine_sql()

CATALOG_PARTITIONED_EXPORT_SQL = with_catalog("""
SELECT 'editions' AS table_name, CAST(album_year AS VARCHAR) AS partition_value, count(*) AS n_rows
FROM editions GROUP BY album_year
UNION ALL
SELECT 'copies', format, count(*) FROM copies GROUP BY format""")
