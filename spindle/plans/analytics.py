"""Collection and catalogue analytics over the curated tables.

Every job is a composition of joins and aggregates.  Where a report needs a
per-user or per-album figure on the far side of a many-to-many join, both
sides are aggregated on the join key first, so the join never multiplies raw
rows (a shop account owning a tenth of all copies, or an album wished for by
thousands, stays one row per key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindle.functions.casts import duration_seconds, to_condition, to_format, to_int
from spindle.functions.text import normal_title
from spindle.operators.pairs import shared_items
from spindle.operators.relational import keep_max_with_ties, number_rows
from spindle.plans.curated import sql_duration, with_catalog
from spindle.schemas import ALBUM, FEED_COLUMNS, FEEDS, LOAD_COLUMNS
from spindle.session import stored



def _n():
    """Row count of a group."""
    return F.count(F.lit(1))



def _zero(c: str):
    """A count column where a missing match means zero."""
    return F.coalesce(F.col(c), F.lit(0)).cast("long")


def _keyed(df: DataFrame) -> DataFrame:
    """Rows whose album key is fully present (null parts never match)."""
    return df.where(F.col("album_title").isNotNull() & F.col("album_year").isNotNull())


# -- parsing and ids ---------------------------------------------------------
def parse_durations(cat) -> DataFrame:
    """Every raw track row with its duration in seconds and whether the text
    converted (a null duration converts to null and is fine)."""
    t = cat.raw("tracks")
    secs = duration_seconds("duration")
    return t.select("album_id", "track_title", "duration", secs.alias("duration_s"),
                    (F.col("duration").isNull() | secs.isNotNull()).alias("ok"))


RAW_COPY_COLUMNS = FEED_COLUMNS["copies"] + LOAD_COLUMNS


def number_raw_copies(cat) -> DataFrame:
    """Every raw copy row, unchanged, with an id 1..N in no particular order
    (equal rows get distinct ids)."""
    return number_rows(cat.raw("copies").select(*RAW_COPY_COLUMNS), "copy_id")


# -- data-quality views ------------------------------------------------------
def unknown_user_rows(cat) -> DataFrame:
    """Wish (staged) and copy (raw) rows whose username is null or not
    registered, counted per feed and name.  Names are counted before they are
    looked up, so a very active user is one row there."""
    parts = []
    for feed in ("wishes", "copies"):
        names = cat.staged(feed).groupBy("username").agg(_n().alias("n_rows"))
        parts.append(names.join(cat.usernames, "username", "left_anti").select(
            F.lit(feed).alias("feed"), "username", "n_rows"))
    return parts[0].unionByName(parts[1])


def late_file_report(cat) -> DataFrame:
    """Files loaded two or more whole days after the date in their folder."""
    parts = []
    for feed in FEEDS:
        files = cat.raw(feed).groupBy("src_file", "loaded_at").agg(_n().alias("n_rows"))
        name_date = F.to_date(F.regexp_extract("src_file", r"(?:^|/)(\d{4}-\d{2}-\d{2})/", 1))
        files = files.withColumn("name_date", name_date)
        delay = F.floor((F.unix_micros("loaded_at")
                         - F.unix_date("name_date").cast("long") * 86_400_000_000)
                        / 86_400_000_000).cast("int")
        parts.append(files.select(F.lit(feed).alias("feed"), "src_file", "name_date",
                                  "loaded_at", delay.alias("delay_days"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("delay_days") >= 2)


def title_variant_groups(cat) -> DataFrame:
    """Titles that differ only in case, Unicode form or white space."""
    titles = None
    for feed in ("albums", "wishes", "copies"):
        t = cat.raw(feed).select("album_title").where(F.col("album_title").isNotNull())
        titles = t if titles is None else titles.unionByName(t)
    titles = titles.distinct()
    normal = titles.select("album_title", normal_title("album_title").alias("normal_title"))
    groups = normal.groupBy("normal_title").agg(
        F.count(F.lit(1)).cast("int").alias("n_variants"),
        F.sort_array(F.collect_list("album_title")).alias("variants"))
    return groups.where(F.col("n_variants") >= 2)


# -- collections -------------------------------------------------------------
def wished_and_owned(cat) -> DataFrame:
    """Wishes for albums the same user already owns, with the copies held."""
    owned = _keyed(cat.copies_typed).groupBy("username", *ALBUM).agg(_n().alias("n_copies"))
    return cat.wishes.join(owned, ["username", *ALBUM]).select(
        "username", *ALBUM, "n_copies")


_EDITION_OF_COPY = ["username", "album_title", "album_year", "country", "edition_year", "format"]


def repeated_copies(cat) -> DataFrame:
    """Users owning one edition more than once, with the copies' grades.

    Copies are first counted per edition and grade (at most eight grade
    values per group), so the grade list is assembled from counts rather than
    by collecting every copy row of a group.
    """
    per_grade = cat.copies_typed.groupBy(*_EDITION_OF_COPY, "condition").agg(_n().alias("_n"))
    grouped = per_grade.groupBy(*_EDITION_OF_COPY).agg(
        F.sum("_n").cast("long").alias("n_copies"),
        F.sort_array(F.collect_list(F.struct(
            F.col("condition").isNull().alias("_null"), F.col("condition").alias("c"),
            F.col("_n").cast("int").alias("n")))).alias("_grades"))
    conditions = F.flatten(F.transform("_grades", lambda g: F.array_repeat(g["c"], g["n"])))
    return grouped.where(F.col("n_copies") >= 2).select(
        *_EDITION_OF_COPY, "n_copies", conditions.alias("conditions"))


def edition_before_album(cat) -> DataFrame:
    """Copies whose edition year precedes the album's release year."""
    c = cat.copies.where(F.col("edition_year") < F.col("album_year"))
    return c.select("copy_id", "username", "album_title", "album_year", "edition_year",
                    (F.col("album_year").cast("long") - F.col("edition_year")).try_cast("int").alias("gap"))


def format_condition_counts(cat) -> DataFrame:
    """Copies and distinct owners per (format, condition)."""
    raw = cat.staged("copies")
    per_owner = cat.registered(raw.groupBy(
        to_format("format").alias("format"), to_condition("condition").alias("condition"),
        "username").agg(_n().alias("_n")))
    return per_owner.groupBy("format", "condition").agg(
        F.sum("_n").cast("long").alias("n_copies"), _n().alias("n_owners"))


def top_collectors_by_format(cat) -> DataFrame:
    """Per format, the users owning the most copies in it, ties included."""
    raw = cat.staged("copies").select("username", to_format("format").alias("format"))
    counts = cat.registered(raw.where(F.col("format").isNotNull()).groupBy(
        "format", "username").agg(_n().alias("n_copies")))
    return keep_max_with_ties(counts, "n_copies", ["format"]).select(
        "format", "username", "n_copies")


def owner_albums(cat) -> DataFrame:
    """Copy rows per (owner, album key) of registered owners.  Rows are
    counted before the registered-user check, so that check sees one row per
    (user, album)."""
    raw = cat.staged("copies").select("username", "album_title",
                                      to_int("album_year").alias("album_year"))
    counts = _keyed(raw).groupBy("username", *ALBUM).agg(_n().alias("_c"))
    return cat.registered(counts).withColumnRenamed("username", "owner")


def wisher_albums(cat) -> DataFrame:
    """Wish rows per (wisher, album key) of registered wishers."""
    raw = cat.staged("wishes").select("username", "album_title",
                                      to_int("album_year").alias("album_year"))
    counts = _keyed(raw).groupBy("username", *ALBUM).agg(_n().alias("_w"))
    return cat.registered(counts).withColumnRenamed("username", "wisher")


def _album_lists(cat) -> tuple[DataFrame, DataFrame]:
    """Per owner and per wisher, the numbers of albums that somebody owns and
    somebody wishes for: each album once, and once for each copy or wish row."""
    owned, wished = stored(owner_albums(cat), "owned-albums"), stored(wisher_albums(cat), "wished-albums")
    albums = wished.select(*ALBUM).distinct().join(owned.select(*ALBUM).distinct(), ALBUM, "left_semi")
    albums = stored(albums.withColumn("album", F.monotonically_increasing_id()), "traded-albums")

    def lists(rows: DataFrame, user: str, n: str) -> DataFrame:
        each = F.flatten(F.collect_list(F.array_repeat("album", F.col(n).cast("int"))))
        return rows.join(albums, ALBUM).groupBy(user).agg(F.collect_list("album").alias("albums"), each.alias("rows"))

    return lists(owned, "owner", "_c"), lists(wished, "wisher", "_w")


def trade_pairs(cat, pairs_per_task: int = 500_000_000) -> DataFrame:
    """Per (owner, wisher) of different users: albums the owner holds that the
    wisher wants, and the number of (copy, wish) row pairs behind them."""
    owners, wishers = _album_lists(cat)
    return shared_items(owners, wishers, ["n_albums", "n_copies"], pairs_per_task=pairs_per_task).where("owner != wisher")


def trade_matches_all_pairs(cat) -> DataFrame:
    """For every owner and wisher pair: albums and (copy, wish) row pairs that match."""
    return trade_pairs(cat)


def mutual_trade_pairs(cat) -> DataFrame:
    """Pairs of users who each own an album the other wishes for."""
    owners, wishers = _album_lists(cat)
    both = stored(owners.select(F.col("owner").alias("x"), F.col("albums").alias("owned")).join(
        wishers.select(F.col("wisher").alias("x"), F.col("albums").alias("wished")), "x"), "traders")
    pairs = shared_items(both, both.select(F.col("x").alias("y"), "wished", "owned"), ["x_gives", "y_gives"], same=True)
    first = F.col("x") < F.col("y")
    return pairs.select(F.least("x", "y").alias("user_a"), F.greatest("x", "y").alias("user_b"),
                        F.when(first, F.col("x_gives")).otherwise(F.col("y_gives")).alias("a_gives"),
                        F.when(first, F.col("y_gives")).otherwise(F.col("x_gives")).alias("b_gives"))


def wish_availability(cat) -> DataFrame:
    """For every wish: copies of that album owned by other users, and how many
    other users own one.  Album totals minus the wisher's own copies, so no
    wish-by-copy join is needed."""
    owner_album = owner_albums(cat)
    per_album = owner_album.groupBy(*ALBUM).agg(
        F.sum("_c").cast("long").alias("_total"), _n().alias("_owners"))
    own = owner_album.select(F.col("owner").alias("username"), *ALBUM, F.col("_c").alias("_own"))
    w = cat.wishes.join(per_album, ALBUM, "left").join(own, ["username", *ALBUM], "left")
    own_n = F.coalesce(F.col("_own"), F.lit(0))
    return w.select(
        "username", *ALBUM,
        (F.coalesce(F.col("_total"), F.lit(0)) - own_n).cast("long").alias("n_available"),
        (F.coalesce(F.col("_owners"), F.lit(0))
         - F.when(own_n > 0, 1).otherwise(0)).cast("long").alias("n_owners"))



def wishlist_coverage(cat) -> DataFrame:
    """Per user with wishes: how many of them another user could supply (owns
    at least one copy of that album), and that share of the wish list."""
    avail = wish_availability(cat)
    per_user = avail.groupBy("username").agg(
        _n().alias("n_wishes"),
        F.sum((F.col("n_available") > 0).cast("long")).alias("n_supplied"))
    return per_user.select("username", "n_wishes", "n_supplied",
                           (F.col("n_supplied") / F.col("n_wishes")).alias("share"))


def unmet_demand(cat) -> DataFrame:
    """Catalogue albums that registered users wish for but nobody owns: a
    sourcing list, most wanted first."""
    demand = album_supply_demand(cat).where(
        (F.col("n_wishers") > 0) & (F.col("n_copies") == 0))
    return demand.select(*ALBUM, "n_wishers").orderBy(
        F.desc("n_wishers"), "album_title", "album_year")


# -- catalogue ---------------------------------------------------------------
def genre_cooccurrence(cat) -> DataFrame:
    """How many album keys list each pair of distinct genres."""
    g = cat.album_genres
    a = g.select(*[F.col(c).alias(f"a_{c}") for c in ALBUM], F.col("genre").alias("genre_a"))
    b = g.select(*[F.col(c).alias(f"b_{c}") for c in ALBUM], F.col("genre").alias("genre_b"))
    same = (a["a_album_title"].eqNullSafe(b["b_album_title"])
            & a["a_album_year"].eqNullSafe(b["b_album_year"]))
    pairs = a.join(b, same).where(F.col("genre_a") < F.col("genre_b"))
    return pairs.groupBy("genre_a", "genre_b").agg(_n().alias("n_albums"))


def editions_count_rollup(cat) -> DataFrame:
    """Edition and distinct-album counts per (country, format), per country
    and overall; ``level`` tells subtotals from null group values."""
    rolled = cat.editions.rollup("country", "format").agg(
        F.grouping_id().alias("_gid"), _n().alias("n_editions"),
        F.count_distinct(F.struct(*ALBUM)).alias("n_albums"))
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("level"), "country", "format",
                         "n_editions", "n_albums")


def band_discography(cat) -> DataFrame:
    """Each band's distinct albums as 'year|title' texts, oldest first."""
    keys = cat.albums.where(F.col("band_name").isNotNull()).select(
        "band_name", *ALBUM).distinct()
    grouped = keys.groupBy("band_name").agg(
        F.count(F.lit(1)).cast("int").alias("n_albums"),
        F.min("album_year").alias("first_year"), F.max("album_year").alias("last_year"),
        F.sort_array(F.collect_list(F.struct(
            F.col("album_year").isNull().alias("_null"), F.col("album_year").alias("y"),
            F.col("album_title").isNull().alias("_tnull"),
            F.col("album_title").alias("t")))).alias("_albums"))
    text = F.transform("_albums", lambda a: F.concat(
        F.coalesce(a["y"].cast("string"), F.lit("")), F.lit("|"), a["t"]))
    return grouped.select("band_name", "n_albums", "first_year", "last_year",
                          text.alias("albums"))


def album_supply_demand(cat) -> DataFrame:
    """Per catalogue album: distinct wishers, copies and distinct owners."""
    wishers = wisher_albums(cat).groupBy(*ALBUM).agg(_n().alias("_wishers"))
    supply = owner_albums(cat).groupBy(*ALBUM).agg(
        F.sum("_c").alias("_copies"), _n().alias("_owners"))
    out = cat.album_keys.join(wishers, ALBUM, "left").join(supply, ALBUM, "left")
    z = _zero
    return out.select(*ALBUM, z("_wishers").alias("n_wishers"), z("_copies").alias("n_copies"),
                      z("_owners").alias("n_owners"))


def album_catalog_summary(cat) -> DataFrame:
    """One row per catalogue album: tracks, running time, editions, genres
    and bands (more than one band only where the album key conflicts)."""
    tracks = cat.tracks.groupBy(*ALBUM).agg(
        _n().alias("_tracks"), F.sum("duration_s").cast("long").alias("total_s"))
    editions = cat.editions.groupBy(*ALBUM).agg(_n().alias("_editions"))
    genres = cat.album_genres.groupBy(*ALBUM).agg(F.count_distinct("genre").alias("_genres"))
    bands = cat.albums.where(F.col("band_name").isNotNull()).groupBy(*ALBUM).agg(
        F.count_distinct("band_name").alias("_bands"))
    out = cat.album_keys
    for part in (tracks, editions, genres, bands):
        out = out.join(part, ALBUM, "left")
    z = _zero
    return out.select(*ALBUM, z("_tracks").alias("n_tracks"), "total_s",
                      z("_editions").alias("n_editions"), z("_genres").alias("n_genres"),
                      z("_bands").alias("n_bands"))


def genre_popularity(cat) -> DataFrame:
    """Per genre: albums listing it, copies owned of them, distinct wishers."""
    g = cat.album_genres
    albums = g.groupBy("genre").agg(_n().alias("n_albums"))
    copies = owner_albums(cat).groupBy(*ALBUM).agg(F.sum("_c").alias("_c"))
    copies = g.join(copies, ALBUM).groupBy("genre").agg(F.sum("_c").cast("long").alias("_copies"))
    wishers = g.join(wisher_albums(cat).select("wisher", *ALBUM), ALBUM).select(
        "genre", "wisher").distinct().groupBy("genre").agg(_n().alias("_wishers"))
    out = albums.join(copies, "genre", "left").join(wishers, "genre", "left")
    z = _zero
    return out.select("genre", "n_albums", z("_copies").alias("n_copies"),
                      z("_wishers").alias("n_wishers"))


def band_collection_reach(cat, pairs_per_task: int = 1_000_000) -> DataFrame:
    """Per band: albums in the catalogue, copies owned of them and distinct
    owners (an album key shared by two bands counts for both)."""
    keys = cat.albums.where(F.col("band_name").isNotNull()).select(
        "band_name", *ALBUM).distinct()
    n_albums = keys.groupBy("band_name").agg(_n().alias("n_albums"))
    owner_album = stored(owner_albums(cat), "owner-albums")
    per_album = stored(keys.join(owner_album.groupBy(*ALBUM).agg(F.sum("_c").alias("_c"), _n().alias("_o")), ALBUM), "band-albums")
    copies = per_album.groupBy("band_name").agg(F.sum("_c").cast("long").alias("_copies"))
    # Many bands have an album called "Live", and each of its owners counts for all
    # of them: tasks are as many as these pairs need, not as the tables do.
    n_pairs = per_album.agg(F.sum("_o")).first()[0] or 0
    pairs = keys.join(owner_album.select("owner", *ALBUM), ALBUM).select("band_name", "owner")
    owners = pairs.repartition(n_pairs // pairs_per_task + 1, "band_name", "owner").distinct().groupBy("band_name").agg(_n().alias("_owners"))
    out = n_albums.join(copies, "band_name", "left").join(owners, "band_name", "left")
    z = _zero
    return out.select("band_name", "n_albums", z("_copies").alias("n_copies"),
                      z("_owners").alias("n_owners"))


def format_share_by_decade(cat) -> DataFrame:
    """Share of each format among the editions released in each decade."""
    e = cat.editions.where(F.col("edition_year").isNotNull() & F.col("format").isNotNull())
    year = F.col("edition_year").cast("long")
    decade = (year - F.pmod(year, F.lit(10))).try_cast("int")
    counts = e.groupBy(decade.alias("decade"), "format").agg(_n().alias("n_editions"))
    per_decade = Window.partitionBy("decade")  # at most one row per format in a decade
    return counts.withColumn(
        "share", F.col("n_editions") / F.sum("n_editions").over(per_decade))


def longest_albums_per_genre(cat) -> DataFrame:
    """Per genre, the albums with the greatest total track time, ties included."""
    totals = cat.tracks.groupBy(*ALBUM).agg(F.sum("duration_s").cast("long").alias("total_s"))
    totals = _keyed(totals).where(F.col("total_s").isNotNull())
    ranked = cat.album_genres.join(totals, ALBUM)
    return keep_max_with_ties(ranked, "total_s", ["genre"]).select(
        "genre", *ALBUM, "total_s")


# -- reference SQL (DuckDB, over views named after the raw tables) -----------
PARSE_TRACK_DURATION_SQL = f"""
SELECT album_id, track_title, duration, d AS duration_s, (duration IS NULL OR d IS NOT NULL) AS ok
FROM (SELECT *, {sql_duration('duration')} AS d FROM raw_tracks)"""

COPY_ROWS_SQL = f"""
SELECT {', '.join(RAW_COPY_COLUMNS)} FROM raw_copies"""

UNKNOWN_USER_ROWS_SQL = with_catalog("""
SELECT 'wishes' AS feed, username, count(*) AS n_rows FROM s_wishes
WHERE username IS NULL OR username NOT IN (SELECT username FROM registered) GROUP BY username
UNION ALL
SELECT 'copies', username, count(*) FROM s_copies
WHERE username IS NULL OR username NOT IN (SELECT username FROM registered) GROUP BY username""")


def _late_sql() -> str:
    parts = []
    for feed in FEEDS:
        parts.append(f"""SELECT '{feed}' AS feed, src_file, loaded_at, count(*) AS n_rows,
  CAST(regexp_extract(src_file, '(?:^|/)(\\d{{4}}-\\d{{2}}-\\d{{2}})/', 1) AS DATE) AS name_date
  FROM raw_{feed} GROUP BY src_file, loaded_at""")
    union = "\nUNION ALL\n".join(parts)
    return f"""
SELECT feed, src_file, name_date, loaded_at, delay_days::INTEGER AS delay_days, n_rows FROM (
  SELECT *, floor((epoch_us(loaded_at) - epoch_us(CAST(name_date AS TIMESTAMP) AT TIME ZONE 'UTC'))
                  / 86400000000) AS delay_days
  FROM ({union})) WHERE delay_days >= 2"""


LATE_FILE_REPORT_SQL = _late_sql()

WISHED_AND_OWNED_SQL = with_catalog("""
SELECT w.username, w.album_title, w.album_year, o.n AS n_copies FROM wishes w
JOIN (SELECT username, album_title, album_year, count(*) AS n FROM copies_typed
      WHERE album_title IS NOT NULL AND album_year IS NOT NULL
      GROUP BY username, album_title, album_year) o
  ON w.username = o.username AND w.album_title = o.album_title AND w.album_year = o.album_year""")

REPEATED_COPIES_SQL = with_catalog("""
SELECT username, album_title, album_year, country, edition_year, format, count(*) AS n_copies,
       list_sort(list(condition), 'ASC', 'NULLS LAST') AS conditions
FROM copies_typed
GROUP BY username, album_title, album_year, country, edition_year, format
HAVING count(*) >= 2""")

EDITION_BEFORE_ALBUM_SQL = with_catalog("""
SELECT copy_id, username, album_title, album_year, edition_year, album_year - edition_year AS gap
FROM copies WHERE edition_year < album_year""")

FORMAT_CONDITION_COUNTS_SQL = with_catalog("""
SELECT format, condition, count(*) AS n_copies, count(DISTINCT username) AS n_owners
FROM copies_typed GROUP BY format, condition""")

TOP_COLLECTORS_BY_FORMAT_SQL = with_catalog("""
SELECT format, username, n_copies FROM (
  SELECT format, username, count(*) AS n_copies,
         max(count(*)) OVER (PARTITION BY format) AS best
  FROM copies_typed WHERE format IS NOT NULL GROUP BY format, username)
WHERE n_copies = best""")

_PAIRS = """pairs AS (
  SELECT c.username AS owner, w.username AS wisher, c.album_title, c.album_year,
         count(*) AS n_copies
  FROM copies_typed c JOIN wishes w
    ON c.album_title = w.album_title AND c.album_year = w.album_year AND c.username <> w.username
  GROUP BY c.username, w.username, c.album_title, c.album_year)"""

TRADE_MATCHES_ALL_PAIRS_SQL = with_catalog("""
SELECT owner, wisher, count(*) AS n_albums, sum(n_copies)::BIGINT AS n_copies
FROM pairs GROUP BY owner, wisher""", _PAIRS)

MUTUAL_TRADE_PAIRS_SQL = with_catalog("""
SELECT a.owner AS user_a, a.wisher AS user_b, a.n AS a_gives, b.n AS b_gives
FROM gives a JOIN gives b ON a.owner = b.wisher AND a.wisher = b.owner
WHERE a.owner < a.wisher""", _PAIRS,
    "gives AS (SELECT owner, wisher, count(*) AS n FROM pairs GROUP BY owner, wisher)")

WISH_AVAILABILITY_SQL = with_catalog("""
SELECT w.username, w.album_title, w.album_year,
       count(c.username)::BIGINT AS n_available, count(DISTINCT c.username)::BIGINT AS n_owners
FROM (SELECT *, row_number() OVER () AS _wid FROM wishes) w
LEFT JOIN copies_typed c
  ON c.album_title = w.album_title AND c.album_year = w.album_year AND c.username <> w.username
GROUP BY w._wid, w.username, w.album_title, w.album_year""")

GENRE_COOCCURRENCE_SQL = with_catalog("""
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n_albums
FROM album_genres a JOIN album_genres b
  ON a.album_title IS NOT DISTINCT FROM b.album_title
 AND a.album_year IS NOT DISTINCT FROM b.album_year AND a.genre < b.genre
GROUP BY a.genre, b.genre""")

EDITIONS_COUNT_ROLLUP_SQL = with_catalog("""
SELECT 2 AS level, country, format, count(*) AS n_editions,
       count(DISTINCT (album_title, album_year)) AS n_albums FROM editions GROUP BY country, format
UNION ALL
SELECT 1, country, NULL, count(*), count(DISTINCT (album_title, album_year))
FROM editions GROUP BY country
UNION ALL
SELECT 0, NULL, NULL, count(*), count(DISTINCT (album_title, album_year)) FROM editions""")

BAND_DISCOGRAPHY_SQL = with_catalog("""
SELECT band_name, count(*)::INTEGER AS n_albums, min(album_year) AS first_year,
       max(album_year) AS last_year,
       list(coalesce(CAST(album_year AS VARCHAR), '') || '|' || album_title
            ORDER BY album_year ASC NULLS LAST, album_title ASC NULLS LAST) AS albums
FROM (SELECT DISTINCT band_name, album_title, album_year FROM albums WHERE band_name IS NOT NULL)
GROUP BY band_name""")

ALBUM_SUPPLY_DEMAND_SQL = with_catalog("""
SELECT k.album_title, k.album_year,
  (SELECT count(DISTINCT username) FROM wishes w
   WHERE w.album_title = k.album_title AND w.album_year = k.album_year) AS n_wishers,
  (SELECT count(*) FROM copies_typed c
   WHERE c.album_title = k.album_title AND c.album_year = k.album_year) AS n_copies,
  (SELECT count(DISTINCT username) FROM copies_typed c
   WHERE c.album_title = k.album_title AND c.album_year = k.album_year) AS n_owners
FROM (SELECT DISTINCT album_title, album_year FROM albums
      WHERE album_title IS NOT NULL AND album_year IS NOT NULL) k""")

ALBUM_CATALOG_SUMMARY_SQL = with_catalog("""
SELECT k.album_title, k.album_year,
  (SELECT count(*) FROM tracks t WHERE t.album_title = k.album_title AND t.album_year = k.album_year)
    AS n_tracks,
  (SELECT sum(duration_s) FROM tracks t
   WHERE t.album_title = k.album_title AND t.album_year = k.album_year)::BIGINT AS total_s,
  (SELECT count(*) FROM editions e
   WHERE e.album_title = k.album_title AND e.album_year = k.album_year) AS n_editions,
  (SELECT count(DISTINCT genre) FROM album_genres g
   WHERE g.album_title = k.album_title AND g.album_year = k.album_year) AS n_genres,
  (SELECT count(DISTINCT band_name) FROM albums a
   WHERE a.album_title = k.album_title AND a.album_year = k.album_year) AS n_bands
FROM (SELECT DISTINCT album_title, album_year FROM albums
      WHERE album_title IS NOT NULL AND album_year IS NOT NULL) k""")

GENRE_POPULARITY_SQL = with_catalog("""
SELECT g.genre, count(*) AS n_albums,
  (SELECT count(*) FROM album_genres g2 JOIN copies_typed c
     ON c.album_title = g2.album_title AND c.album_year = g2.album_year
   WHERE g2.genre = g.genre) AS n_copies,
  (SELECT count(DISTINCT w.username) FROM album_genres g2 JOIN wishes w
     ON w.album_title = g2.album_title AND w.album_year = g2.album_year
   WHERE g2.genre = g.genre) AS n_wishers
FROM album_genres g GROUP BY g.genre""")

BAND_COLLECTION_REACH_SQL = with_catalog("""
SELECT k.band_name, count(*) AS n_albums,
  (SELECT count(*) FROM band_keys b JOIN copies_typed c
     ON c.album_title = b.album_title AND c.album_year = b.album_year
   WHERE b.band_name = k.band_name) AS n_copies,
  (SELECT count(DISTINCT c.username) FROM band_keys b JOIN copies_typed c
     ON c.album_title = b.album_title AND c.album_year = b.album_year
   WHERE b.band_name = k.band_name) AS n_owners
FROM band_keys k GROUP BY k.band_name""",
    "band_keys AS (SELECT DISTINCT band_name, album_title, album_year FROM albums "
    "WHERE band_name IS NOT NULL)")

FORMAT_SHARE_BY_DECADE_SQL = with_catalog("""
SELECT decade, format, n_editions, n_editions / sum(n_editions) OVER (PARTITION BY decade) AS share
FROM (SELECT (edition_year - ((edition_year % 10) + 10) % 10)::INTEGER AS decade, format,
             count(*) AS n_editions
      FROM editions WHERE edition_year IS NOT NULL AND format IS NOT NULL GROUP BY 1, 2)""")

LONGEST_ALBUMS_PER_GENRE_SQL = with_catalog("""
SELECT genre, album_title, album_year, total_s FROM (
  SELECT g.genre, g.album_title, g.album_year, t.total_s,
         max(t.total_s) OVER (PARTITION BY g.genre) AS best
  FROM album_genres g JOIN totals t
    ON g.album_title = t.album_title AND g.album_year = t.album_year)
WHERE total_s = best""",
    "totals AS (SELECT album_title, album_year, sum(duration_s)::BIGINT AS total_s FROM tracks "
    "WHERE album_title IS NOT NULL AND album_year IS NOT NULL GROUP BY 1, 2 "
    "HAVING sum(duration_s) IS NOT NULL)")

WISHLIST_COVERAGE_SQL = with_catalog("""
SELECT username, count(*) AS n_wishes, count(*) FILTER (WHERE supplied) AS n_supplied,
       count(*) FILTER (WHERE supplied) / count(*) AS share
FROM (SELECT w.username, EXISTS (SELECT 1 FROM copies_typed c WHERE c.album_title = w.album_title
        AND c.album_year = w.album_year AND c.username <> w.username) AS supplied FROM wishes w)
GROUP BY username""")

UNMET_DEMAND_SQL = with_catalog("""
SELECT k.album_title, k.album_year, count(DISTINCT w.username) AS n_wishers
FROM (SELECT DISTINCT album_title, album_year FROM albums
      WHERE album_title IS NOT NULL AND album_year IS NOT NULL) k
JOIN wishes w ON w.album_title = k.album_title AND w.album_year = k.album_year
WHERE NOT EXISTS (SELECT 1 FROM copies_typed c
                  WHERE c.album_title = k.album_title AND c.album_year = k.album_year)
GROUP BY k.album_title, k.album_year
ORDER BY n_wishers DESC, k.album_title, k.album_year""")
