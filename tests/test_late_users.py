"""Users who register after their rows arrived count in every load and stream."""

from __future__ import annotations

import os

import pytest

from conftest import data_dir, duck_rows, rows_of
from spindle import jobs
from spindle.plans import curated, incremental
from spindle.streaming import feeds

CASES = {
    "copies_incremental_load": curated.COPIES_WITHOUT_ID_SQL,
    "wishes_incremental_merge": incremental.WISHES_INCREMENTAL_MERGE_SQL,
    "copies_per_user_stream": feeds.COPIES_PER_USER_STREAM_SQL,
    "album_owner_alerts_stream": feeds.ALBUM_OWNER_ALERTS_STREAM_SQL,
    "wish_arrivals_weekly_stream": feeds.WISH_ARRIVALS_WEEKLY_STREAM_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_rows_of_late_users_appear(spark, tmp_path, name):
    source, root = os.path.join(data_dir(), "sf0.001"), str(tmp_path / "feeds")
    for table in ("raw_albums", "raw_editions", "raw_tracks", "raw_wishes", "raw_copies"):
        spark.read.parquet(f"{source}/{table}.parquet").write.parquet(f"{root}/{table}.parquet")
    users = spark.read.parquet(f"{source}/raw_users.parquet")
    early = users.username.isNull() | (users.username < "m")
    spark.conf.set("spark.spindle.output.dir", str(tmp_path / "out"))
    try:
        users.where(early).write.parquet(f"{root}/raw_users.parquet")
        before = getattr(jobs, name)(spark, root).count()
        users.where(~early).write.mode("append").parquet(f"{root}/raw_users.parquet")
        after = getattr(jobs, name)(spark, root)
        cols, expected = duck_rows(CASES[name], source)
        assert before < len(expected)
        assert rows_of(after.select(*cols)) == expected
    finally:
        spark.conf.unset("spark.spindle.output.dir")
