"""Conversion, parsing and pattern rules on invented edge-case values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spindle.functions.casts import duration_seconds, to_condition, to_format, to_int
from spindle.functions.text import genre_list, is_valid_email, is_valid_url, normal_title


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_year_conversion(spark):
    values = ["0", " 1987", "1987 ", "+12", "-5", "1987.0", "19x7", "", "XIV", None, "99999999999", "\t7\n"]
    assert _one(spark, to_int, values) == [0, 1987, 1987, 12, -5, None, None, None, None, None, None, 7]


def test_durations(spark):
    values = ["3:45", "0:07", "75:00", "3:75", "1:02:03", None, "-1:30", "245", "", "4:5", ":30"]
    assert _one(spark, duration_seconds, values) == [225, 7, 4500, 255, 62, None, -30, None, None,
                                                     245, None]


def test_enum_labels(spark):
    assert _one(spark, to_format, ["Vinyl", "vinyl", "CD ", "LP", "8-Track Cartridge", None]) == [
        "Vinyl", None, None, None, "8-Track Cartridge", None]
    assert _one(spark, to_condition, ["VG+", "G+", "nm", "M", "", None]) == ["VG+", None, None, "M",
                                                                             None, None]


@pytest.mark.parametrize("text,expected", [
    ("['Electronic', 'Pop']", ["Electronic", "Pop"]),
    ("['Folk, World, & Country']", ["Folk", "World", "Country"]),
    ("['Stage & Screen']", ["StageScreen"]),
    ("['R&B']", ["R&B"]),
    ('["Children\'s"]', ['"Childrens"']),
    ("['Rock', 'Rock']", ["Rock", "Rock"]),
    ("['']", [""]),
    ("[]", []),
])
def test_genre_lists(spark, text, expected):
    assert _one(spark, genre_list, [text])[0] == expected


def test_email_pattern(spark):
    good = ["iñigo@example.com", "a..b@example.com", "Ana_B%+x@mail.example.org"]
    # Made-up addresses that break the rule.
    bad = ["a@b", "ç@example.com", "a@example.com\n", "a b@example.com", "a@example.c", "a@example.com "]
    assert _one(spark, is_valid_email, good + bad) == [True] * len(good) + [False] * len(bad)


def test_url_pattern(spark):
    good = ["https://example.com/a", "http://a b", "http://ab"]
    bad = ["ftp://example.com", "HTTP://example.com", "http://a", "http://ab c", "", "http:///x"]
    assert _one(spark, is_valid_url, good + bad) == [True] * len(good) + [False] * len(bad)


def test_title_folding(spark):
    got = _one(spark, normal_title, ["Straße ", "STRASSE", "ﬁve  Stars", "Ｌｉｖｅ", None])
    assert got == ["strasse", "strasse", "five stars", "live", None]
