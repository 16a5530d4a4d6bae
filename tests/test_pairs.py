"""Pairs of made-up collectors and bands, counted without moving pairs between tasks."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from conftest import make_raw
from spindle.operators import pairs
from spindle.plans.curated import Catalog


@pytest.mark.parametrize("n_items", [12, 3000])  # most pairs share something; few do
@pytest.mark.parametrize("step", [50, 2_000_000])
def test_counts_match_counting_by_hand(monkeypatch, n_items, step):
    monkeypatch.setattr(pairs, "STEP", step)
    pick = random.Random(n_items)
    left, right = ([[[pick.randrange(n_items) for _ in range(pick.randint(0, 9))] for _ in range(n)] for n in (30, 40)] for _ in range(2))

    def flat(lists):
        import pyarrow as pa
        return pairs._flat(pa.chunked_array([pa.array(lists, pa.list_(pa.int64()))]))

    found = {}
    for cells, counts in pairs._common([flat(left[0]), flat(right[0])], [flat(left[1]), flat(right[1])], 30, 40):
        found |= dict(zip(cells.tolist(), zip(*(c.tolist() for c in counts))))
    expected = {}
    for a in range(30):
        for b in range(40):
            both = tuple(sum(n * Counter(y)[k] for k, n in Counter(x).items()) for x, y in ((left[0][a], left[1][b]), (right[0][a], right[1][b])))
            if all(both):
                expected[a * 40 + b] = both
    assert found == expected


def _catalog(spark):
    users = [("N", f"u{i}", None, None) for i in range(6)]
    albums = [(i, f"t{i}", "1990", i, f"band{i}", None, None, None) for i in range(4)]
    copies = [(f"u{i}", f"t{i % 4}", "1990", "1990", "US", "CD", "M") for i in range(6)]
    wishes = [(f"u{i}", f"t{(i + 1) % 4}", "1990") for i in range(6)]
    rows = {"users": users, "albums": albums, "copies": copies, "wishes": wishes}
    return Catalog(spark, {feed: make_raw(spark, feed, r) for feed, r in rows.items()})
