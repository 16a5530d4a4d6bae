"""Jobs over catalogues in which one user holds a large share of all copies."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import make_raw, rows_of
from spindle.plans.analytics import unknown_user_rows
from spindle.plans.audits import audit_foreign_keys
from spindle.plans.curated import Catalog
from spindle.schemas import FEEDS


@pytest.fixture
def large_joins(spark):
    """Joins planned as they are for tables too large to send to every task."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.fixture
def shop(spark):
    """A catalogue in which ``shop`` owns 900 copies and everyone else two; ``gone`` isn't registered."""
    names = ["shop"] + [f"user{i}" for i in range(300)]
    copies = [("shop", f"Album {i % 450}", "1990", "1991", "ES", "CD", "NM") for i in range(900)]
    copies += [(n, f"Album {i}", "1990", "1991", "ES", "Vinyl" if i else "CD", "VG") for n in names[1:] for i in range(2)]
    copies += [("gone", f"Album {i}", "1990", "1991", "ES", "CD", "F") for i in range(400)] + [(None, "Album 1", "1990", "1991", "ES", "CD", "F")]
    rows = {"users": [(n, n, f"{n}@example.org", "x") for n in names], "copies": copies}
    cat = Catalog(spark, {feed: make_raw(spark, feed, rows.get(feed, [])) for feed in FEEDS})
    cat.rows_per_task = 50
    return cat


def test_busy_user_is_dealt_over_tasks(large_joins, shop):
    kept = shop.copies_typed
    assert kept.count() == 1500 and kept.where("username = 'gone'").isEmpty()
    per_task = kept.where("username = 'shop'").groupBy(F.spark_partition_id()).count().collect()
    assert sum(n for _, n in per_task) == 900
    assert max(n for _, n in per_task) < 450


def test_names_are_counted_before_they_are_looked_up(large_joins, shop):
    found = unknown_user_rows(shop)
    assert rows_of(found) == rows_of(shop.spark.createDataFrame([("copies", "gone", 400), ("copies", None, 1)], found.schema))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert all("Aggregate" in join.splitlines()[1] for join in plan.split("Join LeftAnti")[1:]), plan


def test_foreign_keys_are_checked_without_numbering_copies(shop):
    assert audit_foreign_keys(shop).where("reference like 'copies->%'").count() == 3000  # no album, no edition
    assert not shop.has_numbered_copies
