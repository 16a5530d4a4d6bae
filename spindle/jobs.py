"""Runnable jobs: each takes a session and the folder holding the raw tables.

These are the entry points a scheduler or notebook calls.  Each one builds a
``Catalog`` over ``root`` (lazy Parquet scans), runs one plan and returns its
DataFrame; jobs whose purpose is to publish data also write it.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from spindle.plans import accounts, audits, clean, exports, offers, publish, reports
from spindle.plans.curated import Catalog
from spindle.schemas import CURATED_SCHEMAS, FEEDS
from spindle.session import new_run_dir, stored
from spindle.sources.tables import read_table


def _cat(spark: SparkSession, root: str) -> Catalog:
    return Catalog.load(spark, root)


# -- staging and curated tables ----------------------------------------------
def feed_stage_dedup(spark, root):
    """Stage the six feeds into a new run folder (with staged album-id conflicts) and
    return raw and staged row counts per feed."""
    cat = _cat(spark, root)
    run = new_run_dir(spark, "staged")
    staged = publish.stage_feeds(cat, run)
    audits.audit_album_id_unique(staged).write.parquet(f"{run}/albums_id_conflicts")
    # Both counts come from Parquet footers of the raw and the written tables.
    counts = [(feed, cat.raw(feed).count(), staged.staged(feed).count()) for feed in FEEDS]
    return spark.createDataFrame(counts, "feed string, raw_rows bigint, staged_rows bigint")


# Builds whose feed text converts to typed columns also write the texts that
# failed conversion next to the table.
_CAST_TABLES = {t for t, _, _ in audits.CAST_CHECKS}


def _build(name):
    def job(spark, root):
        cat = _cat(spark, root)
        path = new_run_dir(spark, name)
        outputs = {"table": cat.table(name)}
        if name in _CAST_TABLES:
            outputs["cast_failures"] = audits.audit_domain_casts(cat, [name])
        publish.write_concurrently(outputs, path)
        return spark.read.schema(CURATED_SCHEMAS[name]).parquet(f"{path}/table")
    job.__name__ = f"build_{name}"
    columns = ", ".join(CURATED_SCHEMAS[name].fieldNames())
    job.__doc__ = f"Build and write the curated {name} table ({columns})."
    return job


build_users = _build("users")
build_bands = _build("bands")
build_albums = _build("albums")
build_editions = _build("editions")
build_tracks = _build("tracks")
build_album_genres = _build("album_genres")
build_wishes = _build("wishes")
build_copies = _build("copies")


def track_duration_dedup(spark, root):
    """One surviving track record per album id and title (greatest duration text)."""
    return _cat(spark, root).surviving_tracks


def parse_track_duration(spark, root):
    """Every raw track row with its duration in seconds and whether the text converted."""
    from spindle.plans.analytics import parse_durations
    return parse_durations(_cat(spark, root))


def copy_id_assign(spark, root):
    """Every raw copy row, unchanged, with a dense id 1..N."""
    from spindle.plans.analytics import number_raw_copies
    return number_raw_copies(_cat(spark, root))


# -- audits ------------------------------------------------------------------
def audit_not_null(spark, root):
    """One row per curated row and required column that is null; the record holds the row's values
    as text (passwords left out)."""
    return audits.audit_not_null(_cat(spark, root))


def audit_primary_keys(spark, root):
    """Key values carried by two or more rows, or with a missing part."""
    return audits.audit_primary_keys(_cat(spark, root))


def audit_album_id_unique(spark, root):
    """Album ids carried by two or more distinct staged album records."""
    return audits.audit_album_id_unique(_cat(spark, root))


def audit_foreign_keys(spark, root):
    """Child rows whose fully present reference matches no parent row."""
    return audits.audit_foreign_keys(_cat(spark, root))


def audit_emails(spark, root):
    """Users whose non-null email breaks the address pattern."""
    return audits.audit_emails(_cat(spark, root))


def audit_urls(spark, root):
    """Band links and cover links that are present but not valid web links."""
    return audits.audit_urls(_cat(spark, root))


def audit_ranges(spark, root):
    """Negative track durations and non-positive copy ids."""
    return audits.audit_ranges(_cat(spark, root))


def audit_domain_casts(spark, root):
    """Feed texts that fail conversion to their year, duration, format or grade type, counted per
    table, column and text."""
    return audits.audit_domain_casts(_cat(spark, root))


def copies_quarantine(spark, root):
    """Every raw copy row that cannot be published, with its first failing reason: unknown_user,
    bad_year, bad_format, bad_condition, unknown_album, unknown_edition (the last two only for
    rows with every part present)."""
    return stored(publish.quarantine_copies(_cat(spark, root)), "quarantine")


def catalog_publish_gate(spark, root):
    """Violation count of every (rule, table) pair, zero included, and whether the catalogue may be
    published (no violation anywhere)."""
    return publish.build_and_gate(_cat(spark, root))


def catalog_load(spark, root):
    """Stage, build, audit and (only when clean) publish the catalogue."""
    return publish.load_catalog(_cat(spark, root))


def catalog_clean_publish(spark, root):
    """Publish the valid rows of all eight tables and keep each rejected row apart with its reason."""
    return clean.publish_valid(_cat(spark, root))


def catalog_partitioned_export(spark, root):
    """Write editions by album year and copies by format into a new export folder (one folder per
    value, nulls in their own) and count the rows each partition folder received."""
    return publish.export_partitioned(_cat(spark, root))


# -- reports -----------------------------------------------------------------
def _report(report):
    """A report as a job that takes the report's own parameters by name."""
    @wraps(report)
    def job(spark, root, **parameters):
        return report(_cat(spark, root), **parameters)
    return job


albums_with_many_tracks = _report(reports.albums_with_many_tracks)
user_copies_by_format = _report(reports.user_copies_by_format)
longest_albums = _report(reports.longest_albums)
user_wishlist = _report(reports.user_wishlist)
editions_by_release_year = _report(reports.editions_by_release_year)
bands_in_genre = _report(reports.bands_in_genre)
duration_of_early_editions = _report(reports.duration_of_early_editions)
trade_matches = _report(reports.trade_matches)
copies_in_top_condition = _report(reports.copies_in_top_condition)
collection_stats = _report(reports.collection_stats)
bands_with_many_editions = _report(reports.bands_with_many_editions)
top_collectors = _report(reports.top_collectors)


def catalog_reports(spark, root, parameters=None):
    """Run all twelve reports over one build of the catalogue, with each report's own parameters,
    write their rows and count them."""
    return publish.run_reports(_cat(spark, root), parameters)


# -- offers ------------------------------------------------------------------
def edition_price_history(spark, root):
    """Monthly asking prices of each edition, beside the number of users who wish for its album;
    offers whose price or date can't be read are written apart."""
    raw = read_table(spark, root, "raw_offers")
    offers.unreadable_offers(raw).write.parquet(new_run_dir(spark, "unreadable-offers"))
    return offers.edition_price_history(_cat(spark, root), raw)


def wishlist_cost(spark, root):
    """What each user would pay for the whole wish list at the cheapest current offers."""
    return offers.wishlist_cost(_cat(spark, root), read_table(spark, root, "raw_offers"))


def collection_replacement_cost(spark, root):
    """What each collector would pay to replace every copy by its edition in the same grade."""
    return offers.collection_replacement_cost(_cat(spark, root), read_table(spark, root, "raw_offers"))


def offer_price_outliers(spark, root, factor="2", min_others=3):
    """Current offers priced far above or below the same edition's other offers in the same grade."""
    return offers.offer_price_outliers(_cat(spark, root), read_table(spark, root, "raw_offers"), factor, min_others)


def price_guide(spark, root):
    """Estimated asking price of every catalogue edition in all seven grades, learned from current offers."""
    from spindle.plans import price_guide as guide
    cat = _cat(spark, root)
    return guide.price_guide(cat, guide.current_grade_prices(cat, read_table(spark, root, "raw_offers")))


def album_reference_suggestions(spark, root):
    """The catalogue album probably meant by each wish, copy or offer that names none."""
    from spindle.plans import suggestions
    return suggestions.album_reference_suggestions(_cat(spark, root), read_table(spark, root, "raw_offers"))


# -- exports -----------------------------------------------------------------
def album_pages(spark, root):
    """One nested record per album: covers, bands, genres, tracks, and editions with their lowest price."""
    return exports.album_pages(_cat(spark, root), read_table(spark, root, "raw_offers"))


def catalog_changes(spark, root, since="2024-10-15 00:00:00 UTC"):
    """Rows that deliveries since a given time added to each curated table or removed from it."""
    return exports.catalog_changes(_cat(spark, root), since)


def pseudonymous_export(spark, root, secret=None):
    """Copies and wishes for outside analysts, each user standing under one lasting token."""
    return exports.pseudonymous_export(_cat(spark, root), secret)


# -- analytics ---------------------------------------------------------------
def _analytics(fn_name):
    from spindle.plans import analytics

    def job(spark, root):
        return getattr(analytics, fn_name)(_cat(spark, root))
    job.__name__ = fn_name
    job.__doc__ = getattr(analytics, fn_name).__doc__
    return job


unknown_user_rows = _analytics("unknown_user_rows")
late_file_report = _analytics("late_file_report")
title_variant_groups = _analytics("title_variant_groups")
wished_and_owned = _analytics("wished_and_owned")
repeated_copies = _analytics("repeated_copies")
edition_before_album = _analytics("edition_before_album")
format_condition_counts = _analytics("format_condition_counts")
top_collectors_by_format = _analytics("top_collectors_by_format")
trade_matches_all_pairs = _analytics("trade_matches_all_pairs")
mutual_trade_pairs = _analytics("mutual_trade_pairs")
wish_availability = _analytics("wish_availability")
genre_cooccurrence = _analytics("genre_cooccurrence")
editions_count_rollup = _analytics("editions_count_rollup")
band_discography = _analytics("band_discography")
album_supply_demand = _analytics("album_supply_demand")
album_catalog_summary = _analytics("album_catalog_summary")
genre_popularity = _analytics("genre_popularity")
band_collection_reach = _analytics("band_collection_reach")
format_share_by_decade = _analytics("format_share_by_decade")
longest_albums_per_genre = _analytics("longest_albums_per_genre")
wishlist_coverage = _analytics("wishlist_coverage")
unmet_demand = _analytics("unmet_demand")


# -- delivered lines ---------------------------------------------------------
def feed_csv_parse(spark, root):
    """Parse feed_lines; write each feed's ok lines, bound to its columns, and
    the quarantined lines into a new run folder; return the parse table."""
    from spindle.sources import delimited
    parsed = delimited.parse_lines(read_table(spark, root, "feed_lines"))
    run = new_run_dir(spark, "parsed")
    parsed = stored(parsed, "parsed_lines")
    outputs = {feed: delimited.bind_feed(parsed, feed) for feed in FEEDS}
    publish.write_concurrently(outputs | {"quarantine": delimited.quarantined(parsed)}, run)
    return parsed


def catalog_from_files(spark, root):
    """Take delivered lines to the curated catalogue: put records that span lines together, write
    the raw tables, the malformed lines and the eight curated tables, and count each."""
    return publish.build_from_lines(read_table(spark, root, "feed_lines"))


# -- streams -----------------------------------------------------------------
def feed_volume_daily(spark, root):
    """Rows, files and late rows per feed and UTC load day."""
    from spindle.streaming import feeds
    return feeds.feed_volume_daily(spark, root)


def copies_per_user_stream(spark, root):
    """Per registered user: copy rows, distinct album texts, last load time."""
    from spindle.streaming import feeds
    return feeds.copies_per_user_stream(spark, root)


def album_owner_alerts_stream(spark, root):
    """Per owner and album held: copies held and how many other users wish for the album (wishes
    arriving after the copy included)."""
    from spindle.streaming import feeds
    return feeds.album_owner_alerts_stream(spark, root)


def wish_arrivals_weekly_stream(spark, root):
    """New wishes per album text and week of first arrival."""
    from spindle.streaming import feeds
    return feeds.wish_arrivals_weekly_stream(spark, root)


def offer_price_cuts_stream(spark, root):
    """Price cuts as offer files arrive, with the number of users who wish for the album."""
    from spindle.streaming import feeds
    return feeds.offer_price_cuts_stream(spark, root)


# -- file-by-file loads ------------------------------------------------------
def copies_incremental_load(spark, root):
    """Append each new copies file once; all copies of registered users, typed and numbered."""
    from spindle.plans import incremental
    base = incremental.load_dir(spark, "copies", root, "raw_copies")
    return incremental.load_copies_incrementally(_cat(spark, root), base)


def wishes_incremental_merge(spark, root):
    """Merge each wishes file into the wishes table, adding only wishes not already present (the
    staged key is the wish as delivered, so the table always equals the curated wishes of the
    files merged so far)."""
    from spindle.plans import incremental
    base = incremental.load_dir(spark, "wishes", root, "raw_wishes")
    return incremental.merge_wishes_incrementally(_cat(spark, root), base)


def user_profile_history(spark, root):
    """Merge each users file into a dated history of (full name, email) versions per username; a
    version seen again keeps its first date."""
    from spindle.plans import incremental
    base = incremental.load_dir(spark, "user_versions", root, "raw_users")
    return incremental.track_user_versions(_cat(spark, root), base)


# -- estimates and graphs ----------------------------------------------------
def approx_distinct_owners_per_album(spark, root):
    """Estimated distinct owners per album key (never below 1)."""
    from spindle.plans import estimates
    return estimates.approx_distinct_owners_per_album(_cat(spark, root))


def approx_duration_quantiles_by_genre(spark, root):
    """Median and 90th percentile track duration per genre (a track counts once per genre of its
    album), with exact value counts."""
    from spindle.plans import estimates
    return estimates.approx_duration_quantiles_by_genre(_cat(spark, root))


def approx_top_wished_albums(spark, root):
    """The ``k`` most wished-for album keys with their wish counts."""
    from spindle.plans import estimates
    return estimates.approx_top_wished_albums(_cat(spark, root))


def trade_graph_components(spark, root):
    """Per user with at least one possible trade: the least username of the user's component and
    the component's size."""
    from spindle.plans import trade_graph
    return trade_graph.trade_graph_components(_cat(spark, root))


def collector_trade_rank(spark, root):
    """PageRank of users on edges wisher -> owner (distinct, owner != wisher)."""
    from spindle.plans import trade_graph
    return trade_graph.collector_trade_rank(_cat(spark, root))


def duplicate_accounts(spark, root):
    """Groups of usernames that share email addresses, directly or through other accounts."""
    return accounts.duplicate_accounts(_cat(spark, root))


def swap_plan(spark, root):
    """Swaps between users that can all be carried out together, until none is left to add."""
    from spindle.plans import swaps
    return swaps.swap_plan(_cat(spark, root))


def album_owner_overlap(spark, root, more_than=0):
    """Every two bands whose albums more than ``more_than`` users own from both."""
    return accounts.album_owner_overlap(_cat(spark, root), more_than)


# -- learned views -----------------------------------------------------------
def missing_genre_inference(spark, root):
    """Suggested genre for every catalogue album key that lists no genre."""
    from spindle.plans import learning
    return learning.missing_genre_inference(_cat(spark, root))


def collector_segments(spark, root):
    """Each collector's segment from k-means over the copy-share features, with the segment's
    dominant format and grade for reading the result."""
    from spindle.plans import learning
    return learning.collector_segments(_cat(spark, root))


def similar_albums_by_owners(spark, root):
    """Pairs of albums (each with at least ``min_owners`` owners) whose owner sets have Jaccard
    similarity of at least ``threshold``."""
    from spindle.plans import similarity
    return similarity.similar_albums_by_owners(_cat(spark, root))


def album_recommendations(spark, root):
    """Ten unseen catalogue albums per user with copies or wishes, ranked by what users of
    similar taste want."""
    from spindle.plans import recommend
    return recommend.album_recommendations(_cat(spark, root))
