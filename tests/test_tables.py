"""Table-level behaviour on invented feeds: duplicates, ties, publishing."""

from __future__ import annotations

import hashlib
import os

import pytest

from conftest import make_raw, rows_of
from spindle.plans import analytics, publish
from spindle.plans.curated import Catalog


def _catalog(spark, **feeds):
    # Made-up catalogue rows; every feed not given is empty.
    from spindle.schemas import FEED_COLUMNS
    raw = {f: make_raw(spark, f, feeds.get(f, [])) for f in FEED_COLUMNS}
    return Catalog(spark, raw)


# Made-up users, albums and editions shared by the tests below.
USERS = [("Ana Gil Ruiz", "ana1", "ana@example.com", "pw"),
         ("Luis Paz Gil", "luis2", "luis@example.com", "pw"),
         ("Eva Sol Paz", "eva3", "eva@example.com", "pw")]
ALBUMS = [(1, "Blue", "1992", 10, "The Band", "https://example.com/b", "['Rock']", None),
          (2, "Red", "1993", 10, "The Band", "https://example.com/b", "['Pop']", None),
          (3, "Gold", "2000", 11, "Other", "https://example.com/o", "[]", None)]
EDITIONS = [(1, "1992", "US", "CD"), (2, "1993", "UK", "Vinyl"), (3, "2000", "US", "CD")]


def test_track_dedup_prefers_greatest_duration_text(spark):
    tracks = [(1, "Intro", None), (1, "Intro", "3:10"), (1, "Intro", "3:20"), (1, "Outro", None),
              (None, "Lost", "1:00"), (None, "Lost", "2:00")]
    cat = _catalog(spark, albums=ALBUMS, tracks=tracks)
    got = sorted(rows_of(cat.surviving_tracks), key=repr)
    assert (1, "Intro", "3:20") in got and (1, "Outro", None) in got
    assert len([r for r in got if r[1] == "Lost"]) == 2
    assert sorted(rows_of(cat.tracks)) == sorted([("Intro", 200, "Blue", 1992),
                                                  ("Outro", None, "Blue", 1992)])


def test_repeated_wish_once_repeated_copy_twice(spark):
    wishes = [("ana1", "Blue", "1992"), ("ana1", "Blue", "1992"), ("ghost", "Blue", "1992")]
    copies = [("ana1", "Blue", "1992", "1992", "US", "CD", "M")] * 2 + [
        ("ghost", "Blue", "19x2", "1992", "US", "CD", "M")]
    cat = _catalog(spark, users=USERS, albums=ALBUMS, editions=EDITIONS, wishes=wishes, copies=copies)
    assert cat.wishes.count() == 1
    ids = sorted(r.copy_id for r in cat.copies.collect())
    assert ids == [1, 2]


def test_repeated_copies_lists_grades_nulls_last(spark):
    copies = [("ana1", "Blue", "1992", "1992", "US", "CD", g) for g in ("VG", "M", "bad", "M")]
    cat = _catalog(spark, users=USERS, albums=ALBUMS, editions=EDITIONS, copies=copies)
    got = rows_of(analytics.repeated_copies(cat))
    assert got == [("ana1", "Blue", 1992, "US", 1992, "CD", 4, ("M", "M", "VG", None))]


def test_clean_load_publishes_and_dirty_load_does_not(spark, tmp_path):
    wishes = [("ana1", "Blue", "1992")]
    copies = [("ana1", "Blue", "1992", "1992", "US", "CD", "M")]
    tracks = [(1, "a", "3:00")]
    clean = _catalog(spark, users=USERS, albums=ALBUMS, editions=EDITIONS, wishes=wishes,
                     copies=copies, tracks=tracks)
    report = publish.load_catalog(clean, str(tmp_path / "clean")).collect()
    assert all(r.published for r in report) and sum(r.n_violations for r in report) == 0
    assert publish.read_published(spark, str(tmp_path / "clean"), "copies").count() == 1
    dirty = _catalog(spark, users=USERS, albums=ALBUMS, editions=EDITIONS, tracks=tracks,
                     wishes=wishes + [("ana1", "Unknown", "1999")], copies=copies)
    report = publish.load_catalog(dirty, str(tmp_path / "dirty")).collect()
    assert not any(r.published for r in report)
    assert {r.table_name: r.n_violations for r in report}["wishes"] == 1
    with pytest.raises(Exception):
        publish.read_published(spark, str(tmp_path / "dirty"), "copies")
    assert publish.latest_published_run(spark, str(tmp_path)) is None


def test_quarantine_reasons_in_order(spark):
    copies = [("ghost", "Blue", "1992", "1992", "US", "CD", "M"),
              ("ana1", "Blue", "19x2", "1992", "US", "CD", "M"),
              ("ana1", "Blue", "1992", "1992", "US", "LP", "M"),
              ("ana1", "Blue", "1992", "1992", "US", "CD", "Mint"),
              ("ana1", "Nope", "1992", "1992", "US", "CD", "M"),
              ("ana1", "Blue", "1992", "1990", "US", "CD", "M"),
              ("ana1", "Blue", "1992", "1992", "US", "CD", "M")]
    cat = _catalog(spark, users=USERS, albums=ALBUMS, editions=EDITIONS, copies=copies)
    got = [r.reason for r in publish.quarantine_copies(cat).collect()]
    assert sorted(got) == sorted(["unknown_user", "bad_year", "bad_format", "bad_condition",
                                  "unknown_album", "unknown_edition"])


def test_album_with_many_owners_and_one_wisher(spark):
    users = [(f"N {i}", f"u{i}", f"u{i}@example.com", "pw") for i in range(40)]
    copies = [(f"u{i}", "Blue", "1992", "1992", "US", "CD", "M") for i in range(40)]
    cat = _catalog(spark, users=users, albums=ALBUMS, copies=copies, wishes=[("u0", "Blue", "1992")])
    got = rows_of(analytics.trade_pairs(cat, pairs_per_task=5))
    assert got == sorted((f"u{i}", "u0", 1, 1) for i in range(1, 40))


def test_quarantine_skips_catalogue_checks_for_rows_with_a_missing_part(spark):
    copies = [("ana1", "Nope", "1992", "1992", None, "CD", "M"), ("ana1", None, "1992", "1992", "US", "CD", "M"),
              ("ana1", "Nope", "1992", "1992", "US", None, "M"), ("ana1", "Nope", "1992", "1992", None, "CD", "Mint")]
    cat = _catalog(spark, users=USERS, albums=ALBUMS, editions=EDITIONS, copies=copies)
    assert [r.reason for r in publish.quarantine_copies(cat).collect()] == ["bad_condition"]


def test_extreme_years_do_not_stop_a_report(spark):
    copies = [("ana1", "Far", "2147483647", "-2147483648", "US", "CD", "M"), ("ana1", "Blue", "1992", "1990", "US", "CD", "M")]
    albums = ALBUMS + [(4, "Far", "2147483647", 11, "Other", None, None, None)]
    cat = _catalog(spark, users=USERS, albums=albums, editions=EDITIONS + [(4, "-2147483648", "US", "CD")], copies=copies)
    assert sorted(rows_of(analytics.edition_before_album(cat).select("album_title", "gap"))) == [("Blue", 2), ("Far", None)]
    shares = {r.decade: r.share for r in analytics.format_share_by_decade(cat).collect()}
    assert shares[None] == 1.0 and shares[1990] == 0.5


def test_export_splits_a_dominant_format(spark, tmp_path):
    copies = [(USERS[i % 3][1], hashlib.sha256(b"%d" % i).hexdigest(), "1992", "1992", "US", "Vinyl" if i % 10 else "CD", "M") for i in range(20_000)]
    cat = _catalog(spark, users=USERS, albums=ALBUMS, editions=EDITIONS, copies=copies)
    sizes = ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize"]
    for name in sizes:
        spark.conf.set(name, "64k")
    try:
        publish.export_partitioned(cat, str(tmp_path / "export"))
    finally:
        for name in sizes:
            spark.conf.unset(name)
    assert len(list((tmp_path / "export/copies/format=Vinyl").glob("*.parquet"))) > 1
    back = spark.read.schema(cat.copies.schema).parquet(str(tmp_path / "export/copies"))
    assert rows_of(back.select("album_title", "format")) == rows_of(cat.copies_typed.select("album_title", "format"))


def test_partitioned_export_round_trip(spark, tmp_path):
    copies = [("ana1", "Blue", "1992", "1992", "US", f, "M") for f in ("CD", "CD", "LP", "Vinyl")]
    cat = _catalog(spark, users=USERS, albums=ALBUMS, editions=EDITIONS, copies=copies)
    out = str(tmp_path / "export")
    counts = {(r.table_name, r.partition_value): r.n_rows
              for r in publish.export_partitioned(cat, out).collect()}
    assert counts[("copies", "CD")] == 2 and counts[("copies", None)] == 1
    back = spark.read.schema(cat.copies.schema).parquet(f"{out}/copies")
    assert rows_of(back.select(*cat.copies_typed.columns)) == rows_of(cat.copies_typed)
    assert sorted(r.copy_id for r in back.collect()) == [1, 2, 3, 4]
    assert publish.latest_published_run(spark, str(tmp_path)) is None
    assert spark.read.json(f"{out}/_manifest").count() == len(counts)


def test_split_trade_pairs_equal_plain_join(spark):
    cat = Catalog.load(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    plain = analytics.trade_pairs(cat, pairs_per_task=10 ** 12)
    split = analytics.trade_pairs(cat, pairs_per_task=2)
    assert rows_of(split) == rows_of(plain)


def test_title_variants_match_python_folding(spark):
    import unicodedata
    from collections import defaultdict
    cat = Catalog.load(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    titles = set()
    for feed in ("albums", "wishes", "copies"):
        titles |= {r.album_title for r in cat.raw(feed).select("album_title").collect()
                   if r.album_title is not None}
    groups = defaultdict(list)
    for t in titles:
        groups[" ".join(unicodedata.normalize("NFKC", t).casefold().split())].append(t)
    expected = sorted((k, len(v), tuple(sorted(v, key=lambda x: x.encode("utf-8"))))
                      for k, v in groups.items() if len(v) >= 2)
    assert rows_of(analytics.title_variant_groups(cat)) == expected


def test_stopped_load_is_never_read_and_rerun_publishes(spark, tmp_path):
    wishes = [("ana1", "Blue", "1992")]
    copies = [("ana1", "Blue", "1992", "1992", "US", "CD", "M")]
    cat = _catalog(spark, users=USERS, albums=ALBUMS, editions=EDITIONS, wishes=wishes,
                   copies=copies, tracks=[(1, "a", "3:00")])
    base = tmp_path / "catalog"
    # A load stopped after writing its tables but before its audits finished.
    publish.write_tables(publish.stage_feeds(cat, str(base / "run-00000000T000000000000-stop")),
                         str(base / "run-00000000T000000000000-stop"))
    assert publish.latest_published_run(spark, str(base)) is None
    done = str(base / "run-99990101T000000000000-done")
    assert all(r.published for r in publish.load_catalog(cat, done).collect())
    assert publish.latest_published_run(spark, str(base)).endswith("run-99990101T000000000000-done")


def test_owners_of_a_title_shared_by_bands_count_for_each(spark):
    """Made-up feeds; the pairs of bands and owners are dealt over many tasks, and a band's owners count once."""
    cat = Catalog(spark, {
        "users": make_raw(spark, "users", [("N", f"u{i}", f"u{i}@x.es", "pw") for i in range(6)]),
        "albums": make_raw(spark, "albums", [(b * 2 + k, title, "1990", b, f"B{b}", None, None, None)
                                             for b in range(5) for k, title in enumerate(("Live", f"Own{b}"))]),
        "wishes": make_raw(spark, "wishes", [("u0", "Live", "1990")]),
        "copies": make_raw(spark, "copies", [(f"u{i}", title, "1990", "1990", "US", "CD", "M")
                                             for i in range(6) for title in (("Live", "Own0") if i < 4 else ("Own0",))])})
    got = analytics.band_collection_reach(cat, pairs_per_task=2)
    assert {tuple(r) for r in got.collect()} == {("B0", 2, 10, 6)} | {(f"B{b}", 2, 4, 4) for b in range(1, 5)}
