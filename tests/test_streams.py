"""Streams resume from their checkpoints: a new file adds only its own rows."""

from __future__ import annotations

import os
import shutil

import pytest

from conftest import data_dir, duck_rows, rows_of
from spindle import jobs
from spindle.plans import curated, incremental
from spindle.streaming import feeds


def _split_copy(spark, src_root: str, dst_root: str, first: bool):
    """Lay the raw tables out as folders, holding either the first delivered
    copies file only or every copies file (a second arrival)."""
    for name in ("raw_users", "raw_wishes", "raw_copies"):
        df = spark.read.parquet(os.path.join(src_root, f"{name}.parquet"))
        if name == "raw_copies":
            files = sorted(r.src_file for r in df.select("src_file").distinct().collect())
            part = df.where(df.src_file == files[0]) if first else df.where(df.src_file != files[0])
            part.write.mode("append").parquet(os.path.join(dst_root, f"{name}.parquet"))
        elif first:
            df.write.parquet(os.path.join(dst_root, f"{name}.parquet"))


def test_copies_stream_resumes_after_new_file(spark, tmp_path):
    src = os.path.join(data_dir(), "sf0.001")
    root = str(tmp_path / "feeds")
    spark.conf.set("spark.spindle.output.dir", str(tmp_path / "out"))
    try:
        _split_copy(spark, src, root, first=True)
        partial = feeds.copies_per_user_stream(spark, root).count()
        _split_copy(spark, src, root, first=False)
        final = feeds.copies_per_user_stream(spark, root)
        again = feeds.copies_per_user_stream(spark, root)
        cols, expected = duck_rows(feeds.COPIES_PER_USER_STREAM_SQL, src, ["raw_users", "raw_copies"])
        assert rows_of(final) == expected
        assert rows_of(again) == expected
        assert partial <= len(expected)
    finally:
        spark.conf.unset("spark.spindle.output.dir")


RESUMED = {
    "copies_per_user_stream": feeds.COPIES_PER_USER_STREAM_SQL,
    "feed_volume_daily": feeds.FEED_VOLUME_DAILY_SQL,
    "album_owner_alerts_stream": feeds.ALBUM_OWNER_ALERTS_STREAM_SQL,
    "wish_arrivals_weekly_stream": feeds.WISH_ARRIVALS_WEEKLY_STREAM_SQL,
    "copies_incremental_load": curated.COPIES_WITHOUT_ID_SQL,
    "wishes_incremental_merge": incremental.WISHES_INCREMENTAL_MERGE_SQL,
    "user_profile_history": incremental.USER_PROFILE_HISTORY_SQL,
}


@pytest.fixture(scope="module")
def replaced(spark, tmp_path_factory):
    """A folder of raw tables after every job has run on it and its files were then replaced in place."""
    folder = tmp_path_factory.mktemp("replaced")
    root = str(folder / "feeds")
    spark.conf.set("spark.spindle.output.dir", str(folder / "out"))
    shutil.copytree(os.path.join(data_dir(), "sf0.001"), root, copy_function=shutil.copyfile,  # the copies stay writable
                    ignore=lambda _, names: [n for n in names if not n.startswith("raw_")])
    for name in RESUMED:
        getattr(jobs, name)(spark, root).count()
    for table in ("users", "copies", "wishes", "albums"):
        shutil.copyfile(os.path.join(data_dir(), "odd", f"raw_{table}.parquet"), f"{root}/raw_{table}.parquet")
    spark.catalog.clearCache()
    yield root
    spark.conf.unset("spark.spindle.output.dir")


@pytest.mark.parametrize("name", sorted(RESUMED))
def test_replaced_files_are_read_anew(spark, replaced, name):
    columns, expected = duck_rows(RESUMED[name], replaced)
    assert rows_of(getattr(jobs, name)(spark, replaced).select(*columns)) == expected
