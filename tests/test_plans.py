"""Physical plans of the jobs: no cross products, row-at-a-time Python UDFs or
windows over a whole table."""

from __future__ import annotations

import os
import re

import pytest

from conftest import data_dir
from spindle import jobs
from spindle.schemas import FEED_COLUMNS

# Jobs whose plan can be built without running them (no writes or checkpoints).
LAZY = ["albums_with_many_tracks", "user_copies_by_format", "longest_albums", "user_wishlist",
        "editions_by_release_year", "bands_in_genre", "duration_of_early_editions",
        "trade_matches", "collection_stats", "bands_with_many_editions", "top_collectors",
        "audit_foreign_keys", "audit_domain_casts", "audit_primary_keys", "audit_urls",
        "trade_matches_all_pairs", "mutual_trade_pairs",
        "wish_availability", "album_supply_demand", "album_catalog_summary", "genre_popularity",
        "band_collection_reach", "format_share_by_decade", "longest_albums_per_genre",
        "top_collectors_by_format", "genre_cooccurrence", "editions_count_rollup",
        "approx_distinct_owners_per_album", "approx_duration_quantiles_by_genre",
        "approx_top_wished_albums", "copies_quarantine", "late_file_report",
        "missing_genre_inference", "wished_and_owned", "repeated_copies"]


@pytest.mark.parametrize("name", LAZY)
def test_plan_has_no_cross_product(spark, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir(), "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_scans_prune_columns(spark):
    df = jobs.bands_in_genre(spark, os.path.join(data_dir(), "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "email" not in plan and "password" not in plan
    read = {c.split(":")[0] for s in re.findall(r"ReadSchema: struct<([^>]*)>", plan) for c in s.split(",")}
    assert read <= set(FEED_COLUMNS["albums"]), read
