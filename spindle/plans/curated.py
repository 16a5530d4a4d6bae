"""The eight curated tables, derived lazily from the raw feeds.

``Catalog`` holds the raw DataFrames and exposes each staged feed and curated
table as a lazily built DataFrame.  Reports, audits and analytics compose these
plans, so Catalyst sees the whole query (from Parquet scan to result) and
prunes columns and pushes filters into the scans.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.functions.casts import duration_seconds, to_condition, to_format, to_int
from spindle.functions.text import genre_list
from spindle.operators.relational import number_rows
from spindle.plans.staging import stage
from spindle.schemas import CURATED_SCHEMAS, FEED_COLUMNS, FEEDS
from spindle.sources.tables import read_raw

def typed_copies(copies: DataFrame) -> DataFrame:
    """Copy rows with years, format and grade converted (ids not yet added)."""
    return copies.select(
        "username", "album_title", to_int("album_year").alias("album_year"),
        "country", to_int("edition_year").alias("edition_year"),
        to_format("format").alias("format"), to_condition("condition").alias("condition"))


class Catalog:
    """Raw feeds plus lazily built staged feeds and curated tables."""

    #: Wishes and copies of one user that a single task takes.
    rows_per_task = 100_000

    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame], prestaged: bool = False):
        self.spark = spark
        self._raw = dict(raw)
        self._prestaged = prestaged

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Catalog":
        """Catalog over the ``raw_<feed>.parquet`` tables under ``root``."""
        return cls(spark, {feed: read_raw(spark, root, feed) for feed in FEEDS})

    @classmethod
    def from_delimited(cls, spark: SparkSession, folder: str) -> "Catalog":
        """Catalog over delivered delimited files, one sub-folder per feed
        (``<folder>/<feed>/...``); malformed lines are written apart."""
        from spindle.sources.records import read_delimited
        return cls(spark, {feed: read_delimited(spark, f"{folder.rstrip('/')}/{feed}", feed)
                           for feed in FEEDS})

    def raw(self, feed: str) -> DataFrame:
        return self._raw[feed]

    def staged(self, feed: str) -> DataFrame:
        if self._prestaged:
            return self._raw[feed].select(*FEED_COLUMNS[feed])
        return stage(self._raw[feed], feed)

    # -- registered usernames -------------------------------------------------
    @cached_property
    def usernames(self) -> DataFrame:
        """Distinct non-null usernames of the users feed."""
        return self.raw("users").select("username").where(F.col("username").isNotNull()).distinct()

    @cached_property
    def _busy_names(self) -> DataFrame:
        """Names on so many wishes and copies that one task should not hold them
        all, with the number of pieces to cut their rows into."""
        held = [self.raw(feed).select("username") for feed in ("copies", "wishes") if feed in self._raw]
        counts = reduce(DataFrame.unionByName, held).where(F.col("username").isNotNull()).groupBy("username").agg(F.count(F.lit(1)).alias("_n"))
        busy = counts.where(F.col("_n") > self.rows_per_task)
        return F.broadcast(busy.select("username", F.ceil(F.col("_n") / self.rows_per_task).cast("int").alias("_pieces")))

    def registered(self, df: DataFrame) -> DataFrame:
        """Rows whose username is registered (exact match); others drop out.

        One account may hold a large share of all copies, so the rows of a busy
        name are dealt over several tasks and its name goes to each of them."""
        pieces = F.coalesce("_pieces", F.lit(1))
        own = F.pmod(F.xxhash64(*df.columns), pieces).cast("int")
        rows = df.join(self._busy_names, "username", "left").select(*df.columns, own.alias("_piece"))
        names = self.usernames.join(self._busy_names, "username", "left").select(
            "username", F.explode(F.sequence(F.lit(0), pieces - 1)).alias("_piece"))
        return rows.join(names, ["username", "_piece"], "left_semi").drop("_piece")

    # -- curated tables -------------------------------------------------------
    @cached_property
    def users(self) -> DataFrame:
        return self.staged("users").select("username", "email", "full_name", "password")

    @cached_property
    def bands(self) -> DataFrame:
        return self.staged("albums").select("band_name", "band_url").distinct()

    @cached_property
    def albums(self) -> DataFrame:
        return self.staged("albums").select(
            "album_title", to_int("album_year").alias("album_year"), "cover_url",
            "band_name").distinct()

    @cached_property
    def album_keys(self) -> DataFrame:
        """Distinct (album_title, album_year) of the albums table, both non-null."""
        return (self.albums.select("album_title", "album_year")
                .where(F.col("album_title").isNotNull() & F.col("album_year").isNotNull())
                .distinct())

    def _album_lookup(self) -> DataFrame:
        return self.staged("albums").select(
            "album_id", "album_title", to_int("album_year").alias("album_year"))

    @cached_property
    def editions(self) -> DataFrame:
        """Editions with the album id swapped for the album's title and year;
        unknown and null ids drop out, an id on two album rows gives two rows."""
        e = self.staged("editions")
        return e.join(self._album_lookup(), "album_id").select(
            "country", to_int("edition_year").alias("edition_year"),
            to_format("format").alias("format"), "album_title", "album_year")

    @cached_property
    def surviving_tracks(self) -> DataFrame:
        """One row per (album_id, track_title): the greatest duration text in
        binary order, null only if the pair has no duration.  Rows with a null
        id or title pass unchanged.  One aggregate replaces the two self-joins
        a row-store would use."""
        t = self.staged("tracks")
        keyed = F.col("album_id").isNotNull() & F.col("track_title").isNotNull()
        kept = t.where(keyed).groupBy("album_id", "track_title").agg(
            F.max("duration").alias("duration"))
        return kept.unionByName(t.where(~keyed))

    @cached_property
    def tracks(self) -> DataFrame:
        return self.surviving_tracks.join(self._album_lookup(), "album_id").select(
            "track_title", duration_seconds("duration").alias("duration_s"),
            "album_title", "album_year").distinct()

    @cached_property
    def album_genres(self) -> DataFrame:
        listed = self.staged("albums").where(F.col("genres").isNotNull()).select(
            "album_title", to_int("album_year").alias("album_year"),
            genre_list("genres").alias("_genres"))
        return listed.select("album_title", "album_year",
                             F.explode("_genres").alias("genre")).distinct()

    @cached_property
    def wishes(self) -> DataFrame:
        return self.registered(self.staged("wishes")).select(
            "username", "album_title", to_int("album_year").alias("album_year"))

    @cached_property
    def copies_typed(self) -> DataFrame:
        """Curated copies without their id: every registered copy row, typed."""
        return typed_copies(self.registered(self.staged("copies")))

    @cached_property
    def copies(self) -> DataFrame:
        """Curated copies with ids 1..N in no particular order; equal rows get
        distinct ids."""
        return number_rows(self.copies_typed, "copy_id")

    @property
    def has_numbered_copies(self) -> bool:
        """Whether ``copies`` has been built or read already."""
        return "copies" in self.__dict__

    def table(self, name: str) -> DataFrame:
        df = getattr(self, name)
        return df.select(*CURATED_SCHEMAS[name].fieldNames())


# -- reference SQL ------------------------------------------------------------
# The same tables stated in DuckDB SQL over views named after the raw tables,
# used by the tests as an independent statement of what each build returns.

_SQL_SPACE = "chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"


def sql_int(x: str) -> str:
    t = f"trim({x}, {_SQL_SPACE})"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END)"


def sql_in(x: str, values) -> str:
    listed = ", ".join("'" + v.replace("'", "''") + "'" for v in values)
    return f"(CASE WHEN {x} IN ({listed}) THEN {x} END)"


def sql_duration(x: str) -> str:
    total = (f"({sql_int(f'split_part({x}, chr(58), 1)')}::BIGINT * 60 "
             f"+ {sql_int(f'split_part({x}, chr(58), 2)')})")
    return f"(CASE WHEN {total} BETWEEN -2147483648 AND 2147483647 THEN {total}::INTEGER END)"


def _sql_catalog() -> str:
    from spindle.schemas import CONDITION_GRADES, FORMAT_LABELS

    def fmt(x):
        return sql_in(x, FORMAT_LABELS)

    def cond(x):
        return sql_in(x, CONDITION_GRADES)

    genre_piece = "trim(replace(trim(g, '[]'), '''', ''), ' ')"
    body = "replace(trim(genres, '[]'), ' & ', '')"
    return f"""
s_users AS (SELECT DISTINCT full_name, username, email, password FROM raw_users),
s_albums AS (SELECT DISTINCT album_id, album_title, album_year, band_id, band_name, band_url,
             genres, cover_url FROM raw_albums),
s_editions AS (SELECT DISTINCT album_id, edition_year, country, format FROM raw_editions),
s_tracks AS (SELECT DISTINCT album_id, track_title, duration FROM raw_tracks),
s_wishes AS (SELECT DISTINCT username, album_title, album_year FROM raw_wishes),
s_copies AS (SELECT username, album_title, album_year, edition_year, country, format, condition
             FROM raw_copies),
registered AS (SELECT DISTINCT username FROM raw_users WHERE username IS NOT NULL),
users AS (SELECT username, email, full_name, password FROM s_users),
bands AS (SELECT DISTINCT band_name, band_url FROM s_albums),
albums AS (SELECT DISTINCT album_title, {sql_int('album_year')} AS album_year, cover_url, band_name
           FROM s_albums),
album_lookup AS (SELECT album_id, album_title, {sql_int('album_year')} AS album_year FROM s_albums),
editions AS (SELECT e.country, {sql_int('e.edition_year')} AS edition_year, {fmt('e.format')} AS format,
             a.album_title, a.album_year
             FROM s_editions e JOIN album_lookup a ON e.album_id = a.album_id),
surviving_tracks AS (
  SELECT album_id, track_title, max(duration) AS duration FROM s_tracks
  WHERE album_id IS NOT NULL AND track_title IS NOT NULL GROUP BY album_id, track_title
  UNION ALL
  SELECT album_id, track_title, duration FROM s_tracks
  WHERE album_id IS NULL OR track_title IS NULL),
tracks AS (SELECT DISTINCT t.track_title, {sql_duration('t.duration')} AS duration_s,
           a.album_title, a.album_year
           FROM surviving_tracks t JOIN album_lookup a ON t.album_id = a.album_id),
genre_lists AS (SELECT album_title, {sql_int('album_year')} AS album_year,
                CASE WHEN {body} = '' THEN []::VARCHAR[] ELSE string_split({body}, ',') END AS gl
                FROM s_albums WHERE genres IS NOT NULL),
album_genres AS (SELECT DISTINCT album_title, album_year, {genre_piece} AS genre
                 FROM (SELECT album_title, album_year, unnest(gl) AS g FROM genre_lists)),
wishes AS (SELECT username, album_title, {sql_int('album_year')} AS album_year FROM s_wishes
           WHERE username IN (SELECT username FROM registered)),
copies_typed AS (SELECT username, album_title, {sql_int('album_year')} AS album_year, country,
                 {sql_int('edition_year')} AS edition_year, {fmt('format')} AS format,
                 {cond('condition')} AS condition
                 FROM s_copies WHERE username IN (SELECT username FROM registered)),
copies AS (SELECT *, row_number() OVER ()::BIGINT AS copy_id FROM copies_typed)"""


CATALOG_SQL = _sql_catalog()


def with_catalog(select: str, *extra_ctes: str) -> str:
    """A full statement: the curated tables as CTEs, then ``select``."""
    ctes = ",\n".join((CATALOG_SQL,) + extra_ctes)
    return f"WITH {ctes}\n{select}"


BUILD_USERS_SQL = with_catalog("SELECT * FROM users")
BUILD_BANDS_SQL = with_catalog("SELECT * FROM bands")
BUILD_ALBUMS_SQL = with_catalog("SELECT * FROM albums")
BUILD_EDITIONS_SQL = with_catalog("SELECT * FROM editions")
BUILD_TRACKS_SQL = with_catalog("SELECT * FROM tracks")
BUILD_ALBUM_GENRES_SQL = with_catalog("SELECT * FROM album_genres")
BUILD_WISHES_SQL = with_catalog("SELECT * FROM wishes")
COPIES_WITHOUT_ID_SQL = with_catalog("SELECT * FROM copies_typed")
TRACK_DURATION_DEDUP_SQL = with_catalog("SELECT * FROM surviving_tracks")
