"""File-by-file loads equal the whole-input builds, across stops and restarts."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of
from spindle.plans import incremental
from spindle.plans.curated import Catalog


def _fresh(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"spindle-{name}-")


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_copies_load_resumes_without_loss(spark, sf):
    cat = Catalog.load(spark, os.path.join(data_dir(), sf))
    base = _fresh("copies")
    first = incremental.load_copies_incrementally(cat, base, stop_after=1)
    assert first.count() > 0
    final = incremental.load_copies_incrementally(cat, base)
    again = incremental.load_copies_incrementally(cat, base)
    expected = Counter(tuple(r) for r in cat.copies_typed.collect())
    got = final.collect()
    assert Counter(tuple(r)[:-1] for r in got) == expected
    ids = sorted(r.copy_id for r in got)
    assert ids == list(range(1, len(ids) + 1))
    assert again.count() == final.count()


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_wishes_merge_equals_build_after_every_file(spark, sf):
    cat = Catalog.load(spark, os.path.join(data_dir(), sf))
    base = _fresh("wishes")
    files = [r.src_file for r in cat.raw("wishes").groupBy("src_file").agg(F.min("loaded_at").alias("t")).orderBy(
        "t", "src_file").collect()]
    for i in range(1, len(files) + 1):
        merged = incremental.merge_wishes_incrementally(cat, base, stop_after=1)
        sub = Catalog(spark, {**{f: cat.raw(f) for f in ("users", "copies")},
                              "wishes": cat.raw("wishes").where(
                                  cat.raw("wishes").src_file.isin(files[:i]))})
        assert rows_of(merged) == rows_of(sub.wishes)


def test_user_history_closes_versions(spark, tmp_path):
    from conftest import make_raw
    # Made-up registrations: one user changes email, then re-sends the first one.
    f1 = make_raw(spark, "users", [("Ana Gil", "ana1", "a@x.es", "pw")],
                  "users/2024-01-01/u1.csv", "2024-01-01 10:00:00")
    f2 = make_raw(spark, "users", [("Ana Gil", "ana1", "b@x.es", "pw")],
                  "users/2024-02-01/u2.csv", "2024-02-01 10:00:00")
    f3 = make_raw(spark, "users", [("Ana Gil", "ana1", "a@x.es", "pw")],
                  "users/2024-03-01/u3.csv", "2024-03-01 10:00:00")
    cat = Catalog(spark, {"users": f1.unionByName(f2).unionByName(f3)})
    rows = incremental.track_user_versions(cat, str(tmp_path / "h")).orderBy("valid_from").collect()
    assert [(r.email, r.is_current) for r in rows] == [("a@x.es", False), ("b@x.es", True)]
    assert rows[0].valid_to == rows[1].valid_from
