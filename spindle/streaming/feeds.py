"""Streaming views over the raw feeds as their files arrive.

Each job reads raw tables with ``readStream``, keeps a stateful aggregate
(exactly once, resumable from its checkpoint) and answers from the latest
state.  Only mergeable aggregates are kept in the stream (counts, minimum,
maximum, one row per distinct key); distinct counts are taken when the state
is read, so arrival order and restarts never change the result.  The same
holds for the check of registered users: state covers all users, so one who
registers after the rows arrived still counts.

No watermark is used: files are loaded up to a month after their date and
every row must count whatever its arrival order, so the state keeps one row
per group key (per file, per user and album, per wish).  At scale that state
belongs in the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindle.functions.casts import to_int
from spindle.plans import offers
from spindle.plans.curated import Catalog, sql_int, with_catalog
from spindle.schemas import ALBUM, EDITION, FEEDS
from spindle.sources.tables import read_raw
from spindle.streaming.state import latest_state, read_stream, run_update, stream_dir

DAY_MICROS = 86_400_000_000


def utc_day(ts) -> F.Column:
    """Calendar date (UTC) of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / DAY_MICROS).cast("int"))


def week_start(day) -> F.Column:
    """Monday of the week holding ``day``."""
    return F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)).cast("int"))


def name_date(src_file) -> F.Column:
    """The YYYY-MM-DD folder date in a delivered file's path."""
    return F.to_date(F.regexp_extract(src_file, r"(?:^|/)(\d{4}-\d{2}-\d{2})/", 1))


def _registered_names(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, {"users": read_raw(spark, root, "users")}).usernames


def _run(spark, root, name, agg, keys, *tables):
    base = stream_dir(spark, name, root, list(tables))
    run_update(agg, base)
    return latest_state(spark, base, keys, agg.schema)


def feed_volume_daily(spark: SparkSession, root: str) -> DataFrame:
    """Rows, files and late rows per feed and UTC load day."""
    parts = []
    for feed in FEEDS:
        s = read_stream(spark, root, f"raw_{feed}").select("src_file", "loaded_at")
        parts.append(s.select(F.lit(feed).alias("feed"), "src_file", "loaded_at"))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    day = utc_day("loaded_at")
    late = F.datediff(day, name_date("src_file")) > 1
    per_file = rows.groupBy("feed", day.alias("load_day"), "src_file").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(late.cast("long")).alias("n_late"))
    state = _run(spark, root, "feed_volume_daily", per_file, ["feed", "load_day", "src_file"], *(f"raw_{feed}" for feed in FEEDS))
    return state.groupBy("feed", "load_day").agg(
        F.sum("n_rows").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_files"),
        F.sum("n_late").cast("long").alias("n_late_rows"))


def copies_per_user_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per registered user: copy rows, distinct album texts, last load time."""
    copies = read_stream(spark, root, "raw_copies")
    per_album = copies.groupBy("username", *ALBUM).agg(
        F.count(F.lit(1)).alias("n"), F.max("loaded_at").alias("last"))
    state = _run(spark, root, "copies_per_user_stream", per_album, ["username", *ALBUM], "raw_copies")
    state = state.join(_registered_names(spark, root), "username", "left_semi")
    return state.groupBy("username").agg(
        F.sum("n").cast("long").alias("n_copies"), F.count(F.lit(1)).alias("n_albums"),
        F.max("last").alias("last_loaded_at"))


def album_owner_alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per owner and album held: copies held and how many other users wish
    for the album (wishes arriving after the copy included)."""
    names = _registered_names(spark, root)
    copies = read_stream(spark, root, "raw_copies")
    held = copies.groupBy(F.col("username").alias("owner"), "album_title",
                          to_int("album_year").alias("album_year")).agg(
        F.count(F.lit(1)).alias("n_copies"))
    held = _run(spark, root, "album_owner_alerts_copies", held, ["owner", *ALBUM], "raw_copies")
    held = held.join(names.withColumnRenamed("username", "owner"), "owner", "left_semi")
    wishes = read_stream(spark, root, "raw_wishes")
    wished = wishes.groupBy("username", "album_title",
                            to_int("album_year").alias("album_year")).agg(
        F.count(F.lit(1)).alias("_rows"))
    wished = _run(spark, root, "album_owner_alerts_wishes", wished, ["username", *ALBUM], "raw_wishes")
    wished = wished.join(names, "username", "left_semi").where(F.col("album_title").isNotNull() & F.col("album_year").isNotNull())
    wishers = wished.groupBy(*ALBUM).agg(F.count(F.lit(1)).alias("_wishers"))
    mine = wished.select(F.col("username").alias("owner"), *ALBUM, F.lit(1).alias("_self"))
    out = held.join(wishers, ALBUM, "left").join(mine, ["owner", *ALBUM], "left")
    n = F.coalesce(F.col("_wishers"), F.lit(0)) - F.coalesce(F.col("_self"), F.lit(0))
    return out.select("owner", *ALBUM, F.col("n_copies").cast("long"),
                      n.cast("long").alias("n_wishers"))


def wish_arrivals_weekly_stream(spark: SparkSession, root: str) -> DataFrame:
    """New wishes per album text and week of first arrival."""
    wishes = read_stream(spark, root, "raw_wishes")
    first = wishes.groupBy("username", *ALBUM).agg(F.min("loaded_at").alias("first"))
    state = _run(spark, root, "wish_arrivals_weekly", first, ["username", *ALBUM], "raw_wishes")
    state = state.join(_registered_names(spark, root), "username", "left_semi")
    return state.groupBy(*ALBUM, week_start(utc_day("first")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_new"))


def offer_price_cuts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Offers whose current price fell with a delivery, and the album's wishers.

    The stream keeps one row per offer and delivery: its price at the latest date
    in that delivery, the least of several.  Deliveries are put in order when the
    state is read, so a file that arrives late still finds its place.
    """
    delivery = ["loaded_at", "src_file"]
    prices = offers.typed_offers(read_stream(spark, root, "raw_offers"), *delivery)
    latest = prices.groupBy("offer_id", *EDITION, *delivery).agg(F.max(F.struct("offered_on", (-F.col("price")).alias("minus"))).alias("price"))
    state = _run(spark, root, "offer_price_cuts", latest, ["offer_id", *EDITION, *delivery], "raw_offers")
    cat = Catalog(spark, {feed: read_raw(spark, root, feed) for feed in ("users", "albums", "editions", "wishes")})
    state = state.join(cat.editions.select(*EDITION), EDITION, "left_semi")
    so_far = Window.partitionBy("offer_id", *EDITION).orderBy(*delivery)
    before = F.max("price").over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    after = F.max("price").over(so_far.rowsBetween(Window.unboundedPreceding, 0))
    cuts = state.withColumn("before", before).withColumn("after", after).where(F.col("after.minus") > F.col("before.minus"))
    wishers = cat.wishes.groupBy(*ALBUM).agg(F.countDistinct("username").alias("n_wishers"))
    return cuts.join(wishers, ALBUM, "left").select(
        *delivery, "offer_id", "album_title", "album_year", "country", "edition_year", "format",
        (-F.col("before.minus")).cast(offers.PRICE).alias("old_price"), (-F.col("after.minus")).cast(offers.PRICE).alias("new_price"),
        F.coalesce("n_wishers", F.lit(0).cast("long")).alias("n_wishers"))


# -- reference SQL (DuckDB, over views named after the raw tables) -----------
_UTC_DAY = "CAST((loaded_at AT TIME ZONE 'UTC') AS DATE)"
_NAME_DATE = "CAST(regexp_extract(src_file, '(?:^|/)(\\d{4}-\\d{2}-\\d{2})/', 1) AS DATE)"
_REGISTERED = "(SELECT username FROM raw_users WHERE username IS NOT NULL)"

FEED_VOLUME_DAILY_SQL = f"""
SELECT feed, load_day, count(*) AS n_rows, count(DISTINCT src_file) AS n_files,
       count(*) FILTER (WHERE date_diff('day', name_date, load_day) > 1) AS n_late_rows
FROM ({' UNION ALL '.join(
    f"SELECT '{f}' AS feed, src_file, {_UTC_DAY} AS load_day, {_NAME_DATE} AS name_date FROM raw_{f}"
    for f in FEEDS)})
GROUP BY feed, load_day"""

COPIES_PER_USER_STREAM_SQL = f"""
SELECT username, count(*) AS n_copies, count(DISTINCT (album_title, album_year)) AS n_albums,
       max(loaded_at) AS last_loaded_at
FROM raw_copies WHERE username IN {_REGISTERED} GROUP BY username"""

ALBUM_OWNER_ALERTS_STREAM_SQL = f"""
WITH held AS (
  SELECT username AS owner, album_title, {sql_int('album_year')} AS album_year, count(*) AS n_copies
  FROM raw_copies WHERE username IN {_REGISTERED} GROUP BY ALL),
wished AS (
  SELECT DISTINCT username, album_title, {sql_int('album_year')} AS album_year
  FROM raw_wishes WHERE username IN {_REGISTERED})
SELECT h.owner, h.album_title, h.album_year, h.n_copies,
  (SELECT count(*) FROM wished w WHERE w.album_title = h.album_title
     AND w.album_year = h.album_year AND w.username <> h.owner) AS n_wishers
FROM held h"""

WISH_ARRIVALS_WEEKLY_STREAM_SQL = f"""
SELECT album_title, album_year, week_start, count(*) AS n_new FROM (
  SELECT username, album_title, album_year,
         CAST(date_trunc('week', min(loaded_at) AT TIME ZONE 'UTC') AS DATE) AS week_start
  FROM raw_wishes WHERE username IN {_REGISTERED} GROUP BY username, album_title, album_year)
GROUP BY album_title, album_year, week_start"""

OFFER_PRICE_CUTS_STREAM_SQL = with_catalog("""
SELECT loaded_at, src_file, offer_id, album_title, album_year, country, edition_year, format,
  (-before.minus)::DECIMAL(12,2) AS old_price, (-after.minus)::DECIMAL(12,2) AS new_price,
  (SELECT count(DISTINCT username) FROM wishes w WHERE w.album_title = p.album_title AND w.album_year = p.album_year) AS n_wishers
FROM (SELECT *, max(price) OVER (offer ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
    max(price) OVER (offer ROWS UNBOUNDED PRECEDING) AS after
  FROM (SELECT offer_id, album_title, album_year, country, edition_year, format, loaded_at, src_file,
      max({'day': offered_on, 'minus': -price}) AS price FROM usable GROUP BY ALL)
  WINDOW offer AS (PARTITION BY offer_id, album_title, album_year, country, edition_year, format ORDER BY loaded_at, src_file)) p
WHERE after.minus > before.minus""", offers.usable_offers_sql("loaded_at", "src_file"))
