"""Integrity audits: each returns the rows that break one catalogue rule.

The rules are those the curated tables declare: required values, primary and
foreign keys, a unique staged album id, email and link patterns, value ranges
and type conversions.  An empty result means the rule holds.  Audits are plain
joins and aggregates, so they scale with the tables and can run before
anything is published.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.functions.casts import converts, duration_seconds, to_condition, to_format, to_int
from spindle.functions.text import is_valid_email, is_valid_url
from spindle.operators.relational import as_text_array
from spindle.plans.curated import with_catalog
from spindle.schemas import CURATED_SCHEMAS, FOREIGN_KEYS, PRIMARY_KEYS, REQUIRED_COLUMNS
from spindle.session import stored


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_not_null(cat) -> DataFrame:
    """One row per curated row and required column that is null; the record
    holds the row's values as text (passwords left out)."""
    parts = []
    for table, required in REQUIRED_COLUMNS.items():
        df = cat.table(table)
        shown = [c for c in CURATED_SCHEMAS[table].fieldNames() if c != "password"]
        for col in required:
            parts.append(df.where(F.col(col).isNull()).select(
                F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                as_text_array(shown).alias("record")))
    return _union(parts)


def audit_primary_keys(cat) -> DataFrame:
    """Key values carried by two or more rows, or with a missing part.

    Keys of all eight tables are compared as text arrays (integers in
    decimal), so one aggregate covers every table.  A copy's key holds its id,
    so copies are first counted by their ids alone, and only those whose id
    repeats or whose key has a missing part are compared in full.
    """
    parts = []
    for table, keys in PRIMARY_KEYS.items():
        rows = cat.table(table)
        if table == "copies":
            ids = rows.groupBy("copy_id").agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2").select("copy_id", F.lit(True).alias("_again"))
            missing = reduce(or_, (F.col(k).isNull() for k in keys))
            # Written first, so that Spark knows how few ids repeat.
            rows = rows.join(stored(ids, "repeated-ids"), "copy_id", "left").where(missing | F.col("_again"))
        parts.append(rows.select(F.lit(table).alias("table_name"), as_text_array(keys).alias("key_value")))
    counts = _union(parts).groupBy("table_name", "key_value").agg(
        F.count(F.lit(1)).alias("n_rows"))
    has_null = F.exists("key_value", lambda x: x.isNull())
    return counts.where(has_null | (F.col("n_rows") >= 2)).select(
        "table_name", "key_value", "n_rows",
        F.when(has_null, F.lit("null part")).otherwise(F.lit("repeated")).alias("reason"))


def audit_album_id_unique(cat) -> DataFrame:
    """Album ids carried by two or more distinct staged album records."""
    staged = cat.staged("albums").where(F.col("album_id").isNotNull())
    counts = staged.groupBy("album_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where(F.col("n_rows") >= 2)


def audit_foreign_keys(cat) -> DataFrame:
    """Child rows whose fully present reference matches no parent row.

    Every reference's child and parent keys are compared as text arrays, so
    all nine references are checked by one anti-join.  Child rows are counted
    per distinct key first, so a key carried by a huge share of rows (one
    very active user, one popular album) is a single row in the join; the
    counts are expanded back to one output row per violating child row.
    References don't hold copy ids, so copies are not numbered for this.
    """
    children, parents = [], []
    for child, ccols, parent, pcols in FOREIGN_KEYS:
        ref = f"{child}->{parent}"
        present = F.lit(True)
        for k in ccols:
            present = present & F.col(k).isNotNull()
        numbered = child != "copies" or cat.has_numbered_copies
        rows = cat.table(child) if numbered else cat.copies_typed
        children.append(rows.where(present).select(
            F.lit(child).alias("table_name"), F.lit(ref).alias("reference"),
            as_text_array(ccols).alias("key_value")))
        parents.append(cat.table(parent).select(
            F.lit(ref).alias("reference"), as_text_array(pcols).alias("key_value")))
    known = _union(parents).distinct()
    counted = _union(children).groupBy("table_name", "reference", "key_value").agg(
        F.count(F.lit(1)).alias("_n"))
    missing = counted.join(known, ["reference", "key_value"], "left_anti")
    repeat = F.explode(F.array_repeat(F.lit(True), F.col("_n").cast("int")))
    return missing.select("table_name", "reference", "key_value", repeat.alias("_r")).drop("_r")


def audit_emails(cat) -> DataFrame:
    """Users whose non-null email breaks the address pattern."""
    u = cat.users
    return u.where(F.col("email").isNotNull() & ~is_valid_email("email")).select("username", "email")


def audit_urls(cat) -> DataFrame:
    """Band links and cover links that are present but not valid web links."""
    bands = cat.bands.where(F.col("band_url").isNotNull() & ~is_valid_url("band_url")).select(
        F.lit("bands").alias("table_name"), as_text_array(["band_name"]).alias("key_value"),
        F.col("band_url").alias("url"))
    albums = cat.albums.where(F.col("cover_url").isNotNull() & ~is_valid_url("cover_url")).select(
        F.lit("albums").alias("table_name"),
        as_text_array(["album_title", "album_year"]).alias("key_value"),
        F.col("cover_url").alias("url"))
    return bands.unionByName(albums)


def audit_ranges(cat) -> DataFrame:
    """Negative track durations and non-positive copy ids.  Ids are looked at
    once copies are numbered; numbering itself starts from 1."""
    tracks = cat.tracks.where(F.col("duration_s") < 0).select(
        F.lit("tracks").alias("table_name"),
        as_text_array(["track_title", "album_title", "album_year"]).alias("key_value"),
        F.col("duration_s").cast("long").alias("value"))
    if not cat.has_numbered_copies:
        return tracks
    copies = cat.copies.where(F.col("copy_id") <= 0).select(
        F.lit("copies").alias("table_name"),
        as_text_array(["username", "album_title", "album_year", "country", "edition_year",
                       "format"]).alias("key_value"),
        F.col("copy_id").cast("long").alias("value"))
    return tracks.unionByName(copies)


def _failures(df: DataFrame, table: str, checks: list) -> DataFrame:
    """Texts of all checked columns of one table that fail, in one pass over it."""
    texts = F.array(*[F.struct(
        F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("raw_value"),
        converts(c, convert(c)).alias("fine")) for c, convert in checks])
    return df.select(F.inline(F.filter(texts, lambda t: ~t["fine"]))).drop("fine")


def cast_inputs(cat) -> dict[str, DataFrame]:
    """Rows as they reach each curated table before conversion: unknown users
    and album ids dropped, no deduplication after conversion."""
    lookup = cat.staged("albums").select("album_id")
    return {
        "albums": cat.staged("albums"),
        "editions": cat.staged("editions").join(lookup, "album_id"),
        "tracks": cat.surviving_tracks.join(lookup, "album_id"),
        "wishes": cat.registered(cat.staged("wishes")),
        "copies": cat.registered(cat.staged("copies")),
    }


# Checked conversions: (curated table, feed column, conversion).
CAST_CHECKS = [
    ("albums", "album_year", to_int),
    ("editions", "edition_year", to_int),
    ("editions", "format", to_format),
    ("tracks", "duration", duration_seconds),
    ("wishes", "album_year", to_int),
    ("copies", "album_year", to_int),
    ("copies", "edition_year", to_int),
    ("copies", "format", to_format),
    ("copies", "condition", to_condition),
]


def audit_domain_casts(cat, tables=None) -> DataFrame:
    """Feed texts that fail conversion to their year, duration, format or
    grade type, counted per table, column and text (optionally only for the
    given curated tables)."""
    inputs = cast_inputs(cat)
    checks: dict[str, list] = {}
    for table, column, convert in CAST_CHECKS:
        if tables is None or table in tables:
            checks.setdefault(table, []).append((column, convert))
    failed = _union([_failures(inputs[t], t, own) for t, own in checks.items()])
    return failed.groupBy("table_name", "column_name", "raw_value").agg(
        F.count(F.lit(1)).alias("n_rows"))


# Every (rule, table) pair the audits cover, for the publish gate.
AUDIT_TABLES = {
    "audit_not_null": list(REQUIRED_COLUMNS),
    "audit_primary_keys": list(PRIMARY_KEYS),
    "audit_album_id_unique": ["albums_staged"],
    "audit_foreign_keys": list(dict.fromkeys(child for child, *_ in FOREIGN_KEYS)),
    "audit_emails": ["users"],
    "audit_urls": ["bands", "albums"],
    "audit_ranges": ["tracks", "copies"],
    "audit_domain_casts": [t for t in dict.fromkeys(t for t, _, _ in CAST_CHECKS)],
}

AUDITS = {
    "audit_not_null": audit_not_null,
    "audit_primary_keys": audit_primary_keys,
    "audit_album_id_unique": audit_album_id_unique,
    "audit_foreign_keys": audit_foreign_keys,
    "audit_emails": audit_emails,
    "audit_urls": audit_urls,
    "audit_ranges": audit_ranges,
    "audit_domain_casts": audit_domain_casts,
}


def violation_counts(cat) -> DataFrame:
    """Violations per (rule, table_name) over all audits, zero rows omitted."""
    parts = []
    for rule, fn in AUDITS.items():
        df = fn(cat)
        single = AUDIT_TABLES[rule][0]
        table = F.col("table_name") if "table_name" in df.columns else F.lit(single)
        parts.append(df.select(F.lit(rule).alias("rule"), table.alias("table_name")))
    return _union(parts).groupBy("rule", "table_name").agg(
        F.count(F.lit(1)).alias("n_violations"))


# -- reference SQL (DuckDB, over views named after the raw tables) -----------

def _sql_text_list(cols) -> str:
    return "[" + ", ".join(f"CAST({c} AS VARCHAR)" for c in cols) + "]"


def _sql_union(parts) -> str:
    return "\nUNION ALL\n".join(parts)


def _not_null_sql() -> str:
    parts = []
    for table, required in REQUIRED_COLUMNS.items():
        shown = [c for c in CURATED_SCHEMAS[table].fieldNames() if c != "password"]
        for col in required:
            parts.append(f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
                         f"{_sql_text_list(shown)} AS record FROM {table} WHERE {col} IS NULL")
    return with_catalog(_sql_union(parts))


def _primary_keys_sql() -> str:
    parts = []
    for table, keys in PRIMARY_KEYS.items():
        any_null = " OR ".join(f"{k} IS NULL" for k in keys)
        cols = ", ".join(keys)
        parts.append(
            f"SELECT '{table}' AS table_name, {_sql_text_list(keys)} AS key_value, "
            f"count(*) AS n_rows, CASE WHEN {any_null} THEN 'null part' ELSE 'repeated' END AS reason "
            f"FROM {table} GROUP BY {cols} HAVING count(*) >= 2 OR {any_null}")
    return with_catalog(_sql_union(parts))


def _foreign_keys_sql() -> str:
    parts = []
    for child, ccols, parent, pcols in FOREIGN_KEYS:
        present = " AND ".join(f"c.{k} IS NOT NULL" for k in ccols)
        match = " AND ".join(f"p.{b} = c.{a}" for a, b in zip(ccols, pcols))
        parts.append(
            f"SELECT '{child}' AS table_name, '{child}->{parent}' AS reference, "
            f"{_sql_text_list('c.' + k for k in ccols)} AS key_value FROM {child} c "
            f"WHERE {present} AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE {match})")
    return with_catalog(_sql_union(parts))


SQL_EMAIL = r"[A-Za-z0-9áÁéÉíÍóÓúÚüÜñÑ._%+-]+@[A-Za-z0-9áÁéÉíÍóÓúÚüÜñÑ.-]+\.[A-Za-z]{2,}"
SQL_URL = r"(?s)(http|https)://[^\t\n\x0B\f\r /$.?#].[^\t\n\x0B\f\r ]*"

AUDIT_NOT_NULL_SQL = _not_null_sql()
AUDIT_PRIMARY_KEYS_SQL = _primary_keys_sql()
AUDIT_FOREIGN_KEYS_SQL = _foreign_keys_sql()

AUDIT_ALBUM_ID_UNIQUE_SQL = with_catalog("""
SELECT album_id, count(*) AS n_rows FROM s_albums WHERE album_id IS NOT NULL
GROUP BY album_id HAVING count(*) >= 2""")

AUDIT_EMAILS_SQL = with_catalog(f"""
SELECT username, email FROM users
WHERE email IS NOT NULL AND NOT regexp_full_match(email, '{SQL_EMAIL}')""")

AUDIT_URLS_SQL = with_catalog(f"""
SELECT 'bands' AS table_name, [band_name] AS key_value, band_url AS url FROM bands
WHERE band_url IS NOT NULL AND NOT regexp_full_match(band_url, '{SQL_URL}')
UNION ALL
SELECT 'albums', [album_title, CAST(album_year AS VARCHAR)], cover_url FROM albums
WHERE cover_url IS NOT NULL AND NOT regexp_full_match(cover_url, '{SQL_URL}')""")

AUDIT_RANGES_SQL = with_catalog("""
SELECT 'tracks' AS table_name, [track_title, album_title, CAST(album_year AS VARCHAR)] AS key_value,
       duration_s::BIGINT AS value FROM tracks WHERE duration_s < 0
UNION ALL
SELECT 'copies', [username, album_title, CAST(album_year AS VARCHAR), country,
                  CAST(edition_year AS VARCHAR), format], copy_id FROM copies WHERE copy_id <= 0""")


def _domain_casts_sql() -> str:
    from spindle.plans.curated import sql_duration, sql_in, sql_int
    from spindle.schemas import CONDITION_GRADES, FORMAT_LABELS
    inputs = {
        "albums": "s_albums",
        "editions": "(SELECT e.* FROM s_editions e JOIN s_albums a ON e.album_id = a.album_id)",
        "tracks": "(SELECT t.* FROM surviving_tracks t JOIN s_albums a ON t.album_id = a.album_id)",
        "wishes": "(SELECT * FROM s_wishes WHERE username IN (SELECT username FROM registered))",
        "copies": "(SELECT * FROM s_copies WHERE username IN (SELECT username FROM registered))",
    }
    conv = {"album_year": sql_int, "edition_year": sql_int, "duration": sql_duration,
            "format": lambda x: sql_in(x, FORMAT_LABELS),
            "condition": lambda x: sql_in(x, CONDITION_GRADES)}
    parts = []
    for table, column, _ in CAST_CHECKS:
        parts.append(
            f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS raw_value, "
            f"count(*) AS n_rows FROM {inputs[table]} "
            f"WHERE {column} IS NOT NULL AND {conv[column](column)} IS NULL GROUP BY {column}")
    return with_catalog(_sql_union(parts))


AUDIT_DOMAIN_CASTS_SQL = _domain_casts_sql()
