"""Duplicate accounts and owners shared by bands, on made-up users and records."""

from __future__ import annotations

import random

from conftest import rows_of
from spindle.operators.relational import over_earlier, product_join
from pyspark.sql import functions as F


def test_hot_keys_are_dealt_over_pieces(spark):
    rows = [("hot", i) for i in range(300)] + [(f"k{i}", i) for i in range(50)] + [(None, 1)]
    left, right = (spark.createDataFrame(rows, f"k string, {c} int") for c in "ab")
    plain = left.join(right, "k")
    assert rows_of(product_join(left, right, ["k"], pairs_per_task=1000)) == rows_of(plain)


def test_totals_over_earlier_rows_do_not_depend_on_pieces(spark):
    rows = [(g, i, i * i % 7) for g in "ab" for i in range(50) if i % 3]
    df = spark.createDataFrame(rows, "g string, at long, x long")
    for descending in (False, True):
        expected = {(g, i): [y for h, j, y in rows if h == g and (j > i if descending else j < i)] for g, i, _ in rows}
        for piece in (1000, 8):
            found = over_earlier(df, "g", "at", {"n": ("sum", F.col("x")), "most": ("max", F.col("x"))}, descending, piece).collect()
            assert {(r.g, r["at"]): (r.n or 0, r.most) for r in found} == {k: (sum(v), max(v, default=None)) for k, v in expected.items()}
