"""The delimited-text parser against a plain character-by-character reading."""

from __future__ import annotations

import os

import pytest

from conftest import data_dir
from spindle.schemas import FEED_COLUMNS
from spindle.sources import delimited, records


def reference_parse(line: str):
    """Straightforward state machine for the feed dialect: returns the field
    list, or None for an empty line or an unclosed quote."""
    if line.endswith("\r"):
        line = line[:-1]
    if line == "":
        return None
    fields, value, raw, quoted = [], [], [], False
    i = 0
    while i < len(line):
        ch = line[i]
        if quoted:
            if ch == '"':
                if i + 1 < len(line) and line[i + 1] == '"':
                    value.append('"')
                    raw.append('""')
                    i += 2
                    continue
                quoted = False
            else:
                value.append(ch)
            raw.append(ch)
            i += 1
            continue
        if ch == '"':
            quoted = True
            raw.append(ch)
        elif ch == ";":
            fields.append(None if "".join(raw) == "NULL" else "".join(value))
            value, raw = [], []
        else:
            value.append(ch)
            raw.append(ch)
        i += 1
    if quoted:
        return None
    fields.append(None if "".join(raw) == "NULL" else "".join(value))
    return fields


# Invented lines covering the dialect's corners.
EDGE_LINES = [
    "a;b;c", "NULL;x;y", '"NULL";x;y', ";;", '"";x;y', '"a;b";c;d', '"a""b";c;d',
    'Blue "Moon";x;y', '"Hi" there;x;y', 'a "b;c" d;x;y', "a\\b;x;y ", '"open;x;y',
    "x;y;z\r", "", "\r", 'a;b;"c""', '""""";x;y', "NULL ;x;y", "null;x;y",
]


def test_edge_lines_match_reference(spark):
    rows = [(i, "f/2024-01-01/a.csv", i + 2, "tracks", line) for i, line in enumerate(EDGE_LINES)]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, feed string, line string")
    got = {r.line_id: (r.ok, r.fields) for r in delimited.parse_lines(lines).collect()}
    for i, line in enumerate(EDGE_LINES):
        ref = reference_parse(line)
        ok = ref is not None and len(ref) == 3
        assert got[i] == (ok, ref if ok else None), line


def test_examples():
    assert reference_parse('Blue "Moon";"a""b";"NULL";NULL;') == ["Blue Moon", 'a"b', "NULL", None, ""]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_feed_lines_match_reference(spark, sf):
    lines = spark.read.parquet(os.path.join(data_dir(), sf, "feed_lines.parquet"))
    got = {r.line_id: (r.ok, r.fields) for r in delimited.parse_lines(lines).collect()}
    source = lines.where("line_no > 1").collect()
    assert len(got) == len(source)
    for r in source:
        ref = reference_parse(r.line)
        ok = ref is not None and len(ref) == len(FEED_COLUMNS[r.feed])
        assert got[r.line_id] == (ok, ref if ok else None), r.line


def test_read_delimited_round_trip(spark, tmp_path):
    # Made-up user rows written as a delivered file with CRLF endings.
    body = ['Ana Ruiz Gil;anaruiz1;ana@example.com;"p;w"', 'Luis "Lu" Pérez;luis2;NULL;x', "bad;line"]
    path = tmp_path / "users" / "2024-01-01"
    path.mkdir(parents=True)
    (path / "users_1.csv").write_bytes(
        ("full name;user name;email;password\r\n" + "\r\n".join(body) + "\r\n").encode("utf-8"))
    df = records.read_delimited(spark, str(tmp_path / "users"), "users")
    rows = sorted(tuple(r)[:4] for r in df.collect())
    assert rows == [("Ana Ruiz Gil", "anaruiz1", "ana@example.com", "p;w"),
                    ("Luis Lu Pérez", "luis2", None, "x")]
    assert all(r.loaded_at is not None for r in df.collect())


def test_lines_that_do_not_parse_are_kept_apart(spark, tmp_path):
    # Made-up delivered file with one short line.
    (tmp_path / "tracks").mkdir()
    (tmp_path / "tracks" / "t.csv").write_text("album;title;duration\n1;Intro;3:10\nshort;line\n")
    spark.conf.set("spark.spindle.output.dir", str(tmp_path / "out"))
    try:
        assert records.read_delimited(spark, str(tmp_path / "tracks"), "tracks").count() == 1
        rejected = spark.read.parquet(str(tmp_path / "out/rejected_lines/tracks/*"))
        assert [r.line for r in rejected.collect()] == ["short;line"]
    finally:
        spark.conf.unset("spark.spindle.output.dir")
