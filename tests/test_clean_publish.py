"""Publishing the valid part of a load: worked rows, and audits over what was published."""

from __future__ import annotations

import os

import pytest

from conftest import data_dir, duck_rows, make_raw, rows_of
from spindle.plans import audits, clean
from spindle.plans.curated import Catalog
from spindle.schemas import CURATED_SCHEMAS, CURATED_TABLES

# Made-up feeds with deliberate faults, named on the right.
FEEDS = {
    "users": [("Ana Gil", "ana", "ana@example.com", "x"), ("Ana Gil", "ana", "other@example.com", "x"),  # one key twice
              ("Bo Paz", "bo", "not an address", "x"), ("Cy Rey", "cy", None, "x"), ("Di Sol", "di", "di@example.com", "x")],
    "albums": [(1, "Blue", "1971", 1, "A", "http://aa.example", "['Rock']", None), (2, "Blue", "1971", 1, "A", "http://aa.example", "['Rock']", "http://cc.example"),
               (3, "Red", "1980", 2, "B", "ftp://bad", "['Pop']", None),  # the band's link is not valid, so all that hangs on it goes
               (4, "Odd", "19x1", 1, "A", "http://aa.example", "[]", None), (5, "Solo", "1990", None, None, None, None, None)],
    "editions": [(1, "1971", "US", "CD"), (2, "1971", "US", "CD"), (3, "1980", "US", "CD"), (5, "1990", None, "CD"), (5, "1990", "UK", "CD")],
    "tracks": [(1, "a", "3:00"), (1, "b", "-1:30"), (2, "a", "4:00"), (3, "c", "1:00")],
    "wishes": [("ana", "Red", "1980"), ("di", "Solo", "1990"), ("bo", "Solo", "1990"), ("di", "Solo", " 1990")],
    "copies": [("di", "Solo", "1990", "1990", "UK", "CD", "M"), ("di", "Solo", "1990", "1990", "UK", "CD", "M"),
               ("di", "Solo", "1990", "1990", "UK", "CD", "Mint"), ("bo", "Solo", "1990", "1990", "UK", "CD", "M"),
               ("ana", "Red", "1980", "1980", "US", "CD", "M"), ("ana", "Blue", "1971", "1971", "US", "CD", "VG")],
}


def test_rejections_pass_from_parents_to_children(spark, tmp_path):
    cat = Catalog(spark, {feed: make_raw(spark, feed, rows) for feed, rows in FEEDS.items()})
    report = clean.publish_valid(cat, str(tmp_path / "run"))
    assert {r.table_name: (r.n_built, r.n_published, r.n_rejected) for r in report.collect()} == {
        "users": (5, 2, 3), "bands": (3, 1, 2), "albums": (5, 2, 3), "album_genres": (2, 1, 1), "editions": (5, 2, 3),
        "tracks": (4, 1, 3), "wishes": (4, 1, 3), "copies": (6, 3, 3)}
    rejected = {r.username + str(r.album_year): r.reason for r in clean.read_rejected(spark, str(tmp_path / "run"), "copies").collect()}
    assert rejected == {"di1990": "condition is missing", "bo1990": "not among the published users", "ana1980": "not among the published editions"}
    copies = clean.read_valid(spark, str(tmp_path / "run"), "copies").drop("copy_id")
    assert rows_of(copies) == [("ana", "Blue", 1971, "US", 1971, "CD", "VG")] + [("di", "Solo", 1990, "UK", 1990, "CD", "M")] * 2
    users = {r.username: (r.reason, r.n_rows) for r in clean.read_rejected(spark, str(tmp_path / "run"), "users").collect()}
    assert users == {"ana": ("another row has its key", 1), "bo": ("email is not valid", 1), "cy": ("email is missing", 1)}


def test_published_tables_pass_every_audit(spark, tmp_path):
    root = os.path.join(data_dir(), "odd")
    raw = Catalog.load(spark, root)
    report = clean.publish_valid(raw, str(tmp_path / "run"))
    assert rows_of(report) == duck_rows(clean.CATALOG_CLEAN_PUBLISH_SQL, root)[1]
    published = Catalog(spark, {})
    for table in CURATED_TABLES:
        published.__dict__[table] = clean.read_valid(spark, str(tmp_path / "run"), table)
    for audit in (audits.audit_not_null, audits.audit_primary_keys, audits.audit_foreign_keys, audits.audit_emails,
                  audits.audit_urls, audits.audit_ranges):
        assert audit(published).count() == 0, audit.__name__
    assert spark.read.parquet(str(tmp_path / "run/cast_failures")).count() == audits.audit_domain_casts(raw).count()


def test_without_a_manifest_nothing_is_published(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        clean.read_valid(spark, str(tmp_path / "none"), "users")


def test_parents_are_looked_up_once(spark):
    cat = Catalog(spark, {feed: make_raw(spark, feed, rows) for feed, rows in FEEDS.items()})
    judged = clean.judge("tracks", spark.createDataFrame([("a", 1, "Blue", 1971)], cat.table("tracks").schema), {"albums": cat.album_keys})
    assert judged._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter") == 1


def test_only_copies_with_repeated_ids_are_compared_in_full(spark):
    cat = Catalog(spark, {feed: make_raw(spark, feed, rows) for feed, rows in FEEDS.items()})
    # Made-up copies: one key twice, one id on two keys, one key without a country.
    rows = [("di", "Solo", 1990, "UK", 1990, "CD", "M", 1)] * 2 + [("di", "Solo", 1990, "US", 1990, "CD", "M", 1),
            ("di", "Solo", 1990, None, 1990, "CD", "M", 2), ("di", "Solo", 1990, "UK", 1990, "CD", "M", 3)]
    cat.__dict__["copies"] = spark.createDataFrame(rows, CURATED_SCHEMAS["copies"])
    found = audits.audit_primary_keys(cat)
    assert "Join LeftOuter, (copy_id" in found._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.key_value[3], r.key_value[6], r.n_rows, r.reason) for r in found.where("table_name = 'copies'").collect()} == {
        ("UK", "1", 2, "repeated"), (None, "2", 1, "null part")}
