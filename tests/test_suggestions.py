"""Price estimates, and suggestions for unknown albums against a plain search."""

from __future__ import annotations

import os
import random

from conftest import data_dir, make_raw
from spindle import jobs
from spindle.functions.text import _fold_title
from spindle.plans import price_guide, suggestions
from spindle.plans.curated import Catalog
from spindle.schemas import CONDITION_GRADES


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_search(title: str, year: int, albums: set[tuple]) -> tuple:
    normal = _fold_title(title)
    same = [t for t, y in albums if y == year and _fold_title(t) == normal]
    near = [t for t, y in albums if y == year and one_edit(_fold_title(t), normal)]
    anywhere = [(t, y) for t, y in albums if _fold_title(t) == normal]
    if same or near:
        return min(same or near, key=lambda t: t.encode()), year, 0 if same else 1
    return (*anywhere[0], 0) if len(anywhere) == 1 else (None, None, None)


def test_suggestions_match_a_plain_search(spark):
    # Made-up titles over a small alphabet, so that many are one edit apart.
    pick = random.Random(5)
    titles = ["".join(pick.choice("aAbÉ é") for _ in range(pick.randint(0, 5))) for _ in range(150)]
    albums = [(i, t, str(pick.choice([1990, 1991, 1992])), 1, "B", None, None, None) for i, t in enumerate(titles[:70])]
    wishes = [("ana", t, str(y)) for t in titles for y in (1990, 1993)] + [("ana", None, "1990"), ("ana", "x", "odd"), ("ghost", "zz", "1990")]
    copies = [("ana", t, "1990", "1990", "US", "CD", "M") for t in titles[:90]] * 2
    cat = Catalog(spark, {"users": make_raw(spark, "users", [("A", "ana", None, None)]), "albums": make_raw(spark, "albums", albums),
                          "wishes": make_raw(spark, "wishes", wishes), "copies": make_raw(spark, "copies", copies)})
    offers = spark.createDataFrame([(1, "zzz", " 1990", None, None, None, None, None, None)] * 2, "offer_id long, album_title string, album_year string, "
                                   "edition_year string, country string, format string, condition string, price string, offered_on string")
    known = {(t, int(y)) for _, t, y, *_ in albums}
    rows = {}
    for t, y in [(t, int(y)) for _, t, y in set(wishes[:300])] + [(t, 1990) for t in titles[:90]] * 2 + [("zzz", 1990)]:
        rows[t, y] = rows.get((t, y), 0) + 1
    found = {(r.album_title, r.album_year): tuple(r)[2:] for r in suggestions.album_reference_suggestions(cat, offers).collect()}
    assert found == {k: (n, *plain_search(*k, known)) for k, n in rows.items() if k not in known}


def test_price_guide_beats_the_median_and_falls_with_the_grade(spark):
    root = os.path.join(data_dir(), "sf0.01")
    report = price_guide.evaluate(Catalog.load(spark, root), spark.read.parquet(f"{root}/raw_offers.parquet"))
    assert report["hidden"] > 300
    assert report["error"] <= 0.65 * report["median_error"]
    editions = {}
    for r in jobs.price_guide(spark, os.path.join(data_dir(), "sf0.001")).collect():
        editions.setdefault(tuple(r)[:5], {})[r.condition] = r.estimate
    cat = Catalog.load(spark, os.path.join(data_dir(), "sf0.001"))
    assert len(editions) == cat.editions.dropna().distinct().count()
    for prices in editions.values():
        ordered = [prices[g] for g in CONDITION_GRADES]
        assert ordered == sorted(ordered, reverse=True) and ordered[-1] > 0


def test_rising_levels_are_pooled():
    assert price_guide.falling([(3.0, 1), (1.0, 1), (2.0, 3), (0.5, 1)]) == [3.0, 1.75, 1.75, 0.5]
    assert price_guide.falling([(1.0, 1), (2.0, 1), (3.0, 1)]) == [2.0, 2.0, 2.0]
