"""The twelve reports against rows worked out by hand from a made-up catalogue."""

from __future__ import annotations

import pytest

from conftest import make_raw, rows_of
from spindle import jobs

# Made-up people, records and ownership.  Two users share a full name.
USERS = [("Ana Gil Ruiz", "ana1", "ana@example.com", "pw"), ("Ana Gil Ruiz", "ana2", "a2@example.com", "pw"),
         ("Luis Paz Gil", "luis", "luis@example.com", "pw"), ("Eva Gil Paz", "eva", "eva@example.com", "pw")]
ALBUMS = [(1, "Blue", "1971", 10, "Band A", None, "['Rock', 'Pop']", None), (2, "Red", "1985", 10, "Band A", None, "['Pop']", None),
          (3, "Gold", "1972", 11, "Band B", None, "['Rockabilly']", None), (4, "Odd", "19x1", 11, "Band B", None, "[]", None)]
EDITIONS = [(1, "1971", "US", "Vinyl"), (1, "1999", "UK", "CD"), (1, "2000", "UK", "CD"), (2, "1985", "US", "CD"),
            (3, "1980", "DE", "Vinyl"), (9, "1980", "DE", "Vinyl")]
TRACKS = [(1, "a", "2:00"), (1, "b", "3:00"), (1, "c", None), (2, "d", "5:00"), (3, "e", "4:59"), (9, "f", "99:00")]
WISHES = [("luis", "Blue", "1971"), ("luis", "Blue", "1971"), ("luis", "Gold", "1972"), ("eva", "Unknown", "1990"), ("ghost", "Blue", "1971")]
COPIES = [("ana1", "Blue", "1971", "1971", "US", "Vinyl", "NM"), ("ana1", "Blue", "1971", "1971", "US", "Vinyl", "NM"),
          ("ana2", "Gold", "1972", "1980", "DE", "Vinyl", "VG"), ("ana2", "Red", "1985", "1985", "US", "CD", "M"),
          ("eva", "Blue", "1971", "1999", "UK", "CD", "M"), ("ghost", "Blue", "1971", "1999", "UK", "CD", "M")]

EXPECTED = [
    ("albums_with_many_tracks", {"more_than": 2}, [("Blue", 1971, 3)]),
    ("albums_with_many_tracks", {}, []),
    ("user_copies_by_format", {"name": "Ana Gil Ruiz", "fmt": "Vinyl"},
     [("ana1", "Ana Gil Ruiz", "Blue", 1971, "US", 1971, "Vinyl", "NM")] * 2
     + [("ana2", "Ana Gil Ruiz", "Gold", 1972, "DE", 1980, "Vinyl", "VG")]),
    ("longest_albums", {}, [("Blue", 1971, 300), ("Red", 1985, 300)]),
    ("user_wishlist", {"name": "Luis Paz Gil"},
     [("luis", "Luis Paz Gil", "Blue", 1971, "Band A"), ("luis", "Luis Paz Gil", "Gold", 1972, "Band B")]),
    ("user_wishlist", {"name": "Eva Gil Paz"}, []),
    ("editions_by_release_year", {"lo": 1972, "hi": 1985}, [("Gold", 1972, 1980, "DE", "Vinyl"), ("Red", 1985, 1985, "US", "CD")]),
    ("bands_in_genre", {"genre": "Rock"}, [("Band A",)]),
    ("duration_of_early_editions", {"before": 2000}, [("Blue", 1971, 600), ("Gold", 1972, 299), ("Red", 1985, 300)]),
    ("trade_matches", {"owner": "Ana Gil Ruiz", "wisher": "Luis Paz Gil"},
     [("Ana Gil Ruiz", "Luis Paz Gil", "Blue", 1971, "US", 1971, "Vinyl", "NM")] * 2
     + [("Ana Gil Ruiz", "Luis Paz Gil", "Gold", 1972, "DE", 1980, "Vinyl", "VG")]),
    ("collection_stats", {}, [("ana1", 2, 1971, 1971, 1971), ("ana2", 2, 1972, 1985, 1979), ("eva", 1, 1971, 1971, 1971)]),
    ("bands_with_many_editions", {"more_than": 3}, [("Band A", 4)]),
    ("top_collectors", {}, [("ana1", 2), ("ana2", 2)]),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("feeds")
    feeds = {"users": USERS, "albums": ALBUMS, "editions": EDITIONS, "tracks": TRACKS, "wishes": WISHES, "copies": COPIES}
    for feed, rows in feeds.items():
        make_raw(spark, feed, rows).write.parquet(f"{folder}/raw_{feed}.parquet")
    return str(folder)


@pytest.mark.parametrize("name,parameters,expected", EXPECTED)
def test_report(spark, root, name, parameters, expected):
    found = getattr(jobs, name)(spark, root, **parameters)
    assert rows_of(found) == sorted(expected, key=lambda r: tuple((x is None, repr(x)) for x in r))


def test_copies_in_top_condition(spark, root):
    found = jobs.copies_in_top_condition(spark, root, pattern="%Gil%", grades=("M",)).drop("copy_id")
    assert rows_of(found) == [("Ana Gil Ruiz", "Red", 1985, "US", 1985, "CD", "M"), ("Eva Gil Paz", "Blue", 1971, "UK", 1999, "CD", "M")]


def test_ordered_reports_are_in_order(spark, root):
    found = jobs.editions_by_release_year(spark, root, lo=1900, hi=2100).collect()
    assert [r.album_title for r in found] == ["Blue", "Blue", "Blue", "Gold", "Red"]
    assert [r.n_tracks for r in jobs.albums_with_many_tracks(spark, root, more_than=0).collect()] == [1, 1, 3]


def test_all_reports_in_one_job_take_their_own_parameters(spark, root):
    chosen = {name: p for name, p, rows in EXPECTED if p and rows}
    found = dict(rows_of(jobs.catalog_reports(spark, root, chosen)))
    expected = {name: len(rows) for name, p, rows in EXPECTED if chosen.get(name, {}) == p}
    assert found == expected | {"copies_in_top_condition": 0}
    with pytest.raises(ValueError, match="no such report"):
        jobs.catalog_reports(spark, root, {"top_sellers": {}})


def test_a_parameter_changes_its_own_report_only(spark, root):
    before = dict(rows_of(jobs.catalog_reports(spark, root)))
    after = dict(rows_of(jobs.catalog_reports(spark, root, {"albums_with_many_tracks": {"more_than": 0}})))
    assert after == before | {"albums_with_many_tracks": 3}
