"""Offer prices against rows worked out by hand from a made-up catalogue."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from conftest import make_raw
from spindle import jobs

# Made-up feeds.  The catalogue lists the first edition twice, which must not multiply its offers.
FEEDS = {
    "users": [("A", "ana", "a@example.com", "x"), ("B", "bo", "b@example.com", "x"), ("C", "cy", "c@example.com", "x")],
    "albums": [(1, "Blue", "1971", 1, "A", None, None, None), (2, "Blue", "1971", 1, "A", None, None, "http://cc.example"),
               (3, "Red", "1980", 1, "A", None, None, None)],
    "editions": [(1, "1971", "US", "CD"), (2, "1971", "US", "CD"), (1, "1990", "UK", "Vinyl"), (3, "1980", "US", "CD")],
    "tracks": [],
    "wishes": [("ana", "Blue", "1971"), ("ana", "Blue", " 1971"), ("ana", "Red", "1980"), ("ana", "Gone", "1999"), ("ana", "Blue", "x"),
               ("bo", "Blue", "1971"), ("ghost", "Blue", "1971")],
    "copies": [("ana", "Blue", "1971", "1971", "US", "CD", "M"), ("ana", "Blue", "1971", "1971", "US", "CD", "M"),
               ("ana", "Blue", "1971", "1971", "US", "CD", "VG"), ("cy", "Red", "1980", "1980", "US", "CD", "M")],
}
FIRST = ("Blue", "1971", "1971", "US", "CD")
OFFERS = [
    (1, *FIRST, "M", " 20.50 ", "2024-01-05"), (1, *FIRST, "M", "18", "2024-02-07"), (1, *FIRST, "M", "19.00", "2024-02-07"),  # two prices on one day
    (1, *FIRST, "M", "18", "2024-02-07"),  # delivered again
    (2, *FIRST, "NM", "15.5", "2024-01-31"), (2, *FIRST, "NM", "30.00", "2024-04-01"),  # dearer now
    (3, *FIRST, "Mint", "1.00", "2024-04-02"),  # no grade of ours: cheap, but replaces no copy
    (4, *FIRST, "M", "12,50", "2024-04-02"), (5, *FIRST, "M", "-5.00", "2024-04-02"), (6, *FIRST, "M", "free", "2024-04-02"),
    (7, *FIRST, "M", "2.00", "2024-02-30"), (8, *FIRST, "M", "2.00", "05/03/2024"), (9, *FIRST, "M", None, "2024-04-02"),
    (10, "Blue", "1971", "1971", "Atlantis", "CD", "M", "2.00", "2024-04-02"), (11, "Blue", "1971", "1971", None, "CD", "M", "2.00", "2024-04-02"),
    (12, "Blue", "1971", "1990", "UK", "Vinyl", "VG", "12345678901.00", "2024-04-02"), (13, "Blue", "1971", "1990", "UK", "Vinyl", "VG", "0.99", "2024-04-02"),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("offers"))
    for feed, rows in FEEDS.items():
        make_raw(spark, feed, rows).write.parquet(f"{folder}/raw_{feed}.parquet")
    columns = "offer_id long, album_title string, album_year string, edition_year string, country string, format string, condition string, price string, offered_on string"
    spark.createDataFrame(OFFERS, columns).selectExpr("*", "'f' as src_file", "timestamp'2024-05-01' as loaded_at").write.parquet(f"{folder}/raw_offers.parquet")
    return folder


def test_price_history(spark, root):
    found = {(r.country, r.month.isoformat()[:7]): r for r in jobs.edition_price_history(spark, root).collect()}
    first = [(m, found["US", m]) for m in ("2024-01", "2024-02", "2024-04")]
    assert len(found) == 4
    assert [(r.n_offers, r.low_price, r.high_price, r.mean_price, r.low_change, r.n_wishers) for _, r in first] == [
        (2, Decimal("15.50"), Decimal("20.50"), 18.0, None, 2), (1, Decimal("18.00"), Decimal("19.00"), 18.5, Decimal("2.50"), 2),
        (2, Decimal("1.00"), Decimal("30.00"), 15.5, Decimal("-17.00"), 2)]
    assert found["UK", "2024-04"].low_price == Decimal("0.99")
    assert found["UK", "2024-04"].month == dt.date(2024, 4, 1)


def test_wishlist_cost_counts_each_album_once_at_its_cheapest_price(spark, root):
    assert {r.username: tuple(r)[1:] for r in jobs.wishlist_cost(spark, root).collect()} == {
        "ana": (4, 1, Decimal("0.99")), "bo": (1, 1, Decimal("0.99"))}


def test_replacement_cost_uses_latest_prices_of_the_same_grade(spark, root):
    assert {r.username: tuple(r)[1:] for r in jobs.collection_replacement_cost(spark, root).collect()} == {
        "ana": (3, 2, Decimal("36.00")), "cy": (1, 0, Decimal("0.00"))}


def test_outliers_leave_their_own_price_out(spark, tmp_path):
    for feed, rows in FEEDS.items():
        make_raw(spark, feed, rows).write.parquet(f"{tmp_path}/raw_{feed}.parquet")
    prices = [(1, "10.00"), (2, "10.00"), (3, "12.01"), (4, "20.00"), (5, "22.02"), (6, "4.99")]  # made up
    rows = [(i, *FIRST, "M", p, "2024-04-02") for i, p in prices] + [(7, *FIRST, "VG", "900", "2024-04-02"), (8, *FIRST, "VG", "1", "2024-04-02")]
    columns = "offer_id long, album_title string, album_year string, edition_year string, country string, format string, condition string, price string, offered_on string"
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/raw_offers.parquet")
    found = {r.offer_id: (r.direction, r.median_price, r.n_others) for r in jobs.offer_price_outliers(spark, str(tmp_path)).collect()}
    # Without the dearest offer the middle one is 10.00; without the cheapest it is 12.01.
    assert found == {5: ("high", Decimal("10.000"), 5), 6: ("low", Decimal("12.010"), 5)}
    assert 4 in {r.offer_id for r in jobs.offer_price_outliers(spark, str(tmp_path), factor="1.5").collect()}


def test_price_cuts_follow_deliveries_over_restarts(spark, tmp_path):
    for feed, rows in FEEDS.items():
        make_raw(spark, feed, rows).write.parquet(f"{tmp_path}/raw_{feed}.parquet")
    # Made-up deliveries: (file, load day, offer, price, date).
    rows = [("a", 1, 1, "20.00", "2024-01-01"), ("a", 1, 2, "9.00", "2024-01-05"), ("b", 2, 1, "18.00", "2024-01-08"), ("b", 2, 1, "18.00", "2024-01-08"),
            ("b", 2, 2, "5.00", "2024-01-04"),  # older than what is known
            ("c", 3, 1, "19.00", "2024-01-09"), ("d", 4, 1, "17.50", "2024-01-09"), ("d", 4, 3, "1.00", "2024-01-09")]
    spark.conf.set("spark.spindle.output.dir", str(tmp_path / "out"))
    try:
        for files in ("d", "ac", "b"):  # out of order, and one run for each
            part = [(i, *FIRST, "M", p, day, f, f"2024-02-0{d}") for f, d, i, p, day in rows if f in files]
            columns = "offer_id long, album_title string, album_year string, edition_year string, country string, format string, condition string, price string, offered_on string"
            df = spark.createDataFrame(part, columns + ", src_file string, day string")
            df.selectExpr("* except (day)", "cast(day as timestamp) as loaded_at").write.mode("append").parquet(f"{tmp_path}/raw_offers.parquet")
            found = jobs.offer_price_cuts_stream(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.spindle.output.dir")
    assert sorted((r.src_file, r.offer_id, str(r.old_price), str(r.new_price), r.n_wishers) for r in found) == [
        ("b", 1, "20.00", "18.00", 2), ("d", 1, "19.00", "17.50", 2)]
