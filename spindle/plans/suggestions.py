"""Suggesting the catalogue album that a wish, copy or offer probably means.

Titles compare in a normal form without case, Unicode form and outer white space.
Two titles that differ by one inserted, deleted or replaced character agree in the
first or in the second half of the shorter one, so candidates are found by an
equi-join on half titles and only those are compared character by character.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.functions.casts import to_int
from spindle.functions.text import normal_title
from spindle.plans.offers import staged_offers
from spindle.schemas import ALBUM
from spindle.session import stored


def halves(titles: DataFrame) -> DataFrame:
    """Every row once for each half that a title one edit away can share: its
    own length or one less counts as the shorter title's."""
    n = F.length("title")
    short = F.explode(F.array(n, n - 1)).alias("short")
    rows = titles.select("*", short).where("short >= 0")
    half = F.floor(F.col("short") / 2).cast("int")
    first, second = F.xxhash64(F.lit(1), F.left("title", half)), F.xxhash64(F.lit(2), F.right("title", F.col("short") - half))
    return rows.select("*", F.explode(F.array(first, second)).alias("half"))


def unknown_references(cat, raw_offers: DataFrame) -> DataFrame:
    """Album titles and years in wishes, copies and offers that name no catalogue
    album, with the number of rows that carry them."""
    offers = staged_offers(raw_offers).select("album_title", to_int("album_year").alias("album_year"))
    named = cat.wishes.select(*ALBUM).unionByName(cat.copies_typed.select(*ALBUM)).unionByName(offers).dropna()
    return named.groupBy(*ALBUM).agg(F.count(F.lit(1)).alias("n_rows")).join(cat.album_keys, ALBUM, "left_anti")


def album_reference_suggestions(cat, raw_offers: DataFrame) -> DataFrame:
    """The album that each unknown reference probably means.

    First choice is an album of the same year with an equal title, then one whose
    title is one edit away (of several, the least title), then the only album of
    any year with an equal title.  ``n_edits`` is null where nothing fits.
    """
    asked = stored(unknown_references(cat, raw_offers).withColumn("title", normal_title("album_title")), "unknown-albums")
    albums = stored(cat.album_keys.withColumn("title", normal_title("album_title")), "album-titles")
    by_year = albums.groupBy("title", "album_year").agg(F.min("album_title").alias("suggested"))
    anywhere = albums.groupBy("title").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*ALBUM)).alias("only")).where("n = 1").drop("n")

    missing = asked.select("title", "album_year").distinct().join(by_year, ["title", "album_year"], "left_anti")
    other = halves(by_year).select("album_year", "short", "half", F.col("title").alias("other"), "suggested")
    near = halves(missing).join(other, ["album_year", "short", "half"]).where(F.levenshtein("title", "other", 1) == 1)
    near = near.groupBy("title", "album_year").agg(F.min("suggested").alias("near"))

    found = asked.join(by_year, ["title", "album_year"], "left").join(near, ["title", "album_year"], "left").join(anywhere, "title", "left")
    here = F.coalesce("suggested", "near")
    return found.select(
        *ALBUM, "n_rows", F.coalesce(here, F.col("only.album_title")).alias("suggested_title"),
        F.when(here.isNotNull(), F.col("album_year")).otherwise(F.col("only.album_year")).alias("suggested_year"),
        F.when(F.col("suggested").isNotNull(), 0).when(F.col("near").isNotNull(), 1).when(F.col("only").isNotNull(), 0).alias("n_edits"))
