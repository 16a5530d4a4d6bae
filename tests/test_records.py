"""Records that span lines, against a plain reading line by line."""

from __future__ import annotations

import os
import random

import pytest

from conftest import data_dir, rows_of
from spindle import jobs
from spindle.schemas import CURATED_TABLES, FEED_COLUMNS
from spindle.sources import records
from test_delimited import reference_parse

SCHEMA = "file_name string, line_no long, feed string, line string, loaded_at timestamp"


def reference_read(lines: list[str], n_fields: int):
    """(records, malformed) of a file's lines: first line number with fields or line."""
    good, bad, i = [], [], 1
    while i < len(lines):
        text, end = lines[i], i
        while text.count('"') % 2 and end + 1 < len(lines):
            end += 1
            text += "\n" + lines[end]
        fields = reference_parse(text)
        if fields is None or len(fields) != n_fields:
            bad.append((i + 1, lines[i]))
            i += 1
        else:
            good.append((i + 1, fields))
            i = end + 1
    return good, bad


def parsed(spark, files: dict[str, list[str]], feed: str = "tracks", piece: int = 1_000_000):
    rows = [(name, i + 1, feed, line, None) for name, lines in files.items() for i, line in enumerate(lines)]
    random.Random(1).shuffle(rows)
    good, bad = {name: [] for name in files}, {name: [] for name in files}
    for r in records.parse_records(spark.createDataFrame(rows, SCHEMA), piece).collect():
        if r.ok:
            good[r.file_name].append((r.line_no, r.fields))
        else:
            bad[r.file_name].append((r.line_no, r.line))
    return {name: (sorted(good[name]), sorted(bad[name])) for name in files}


# Made-up track lines below: header, then records and deliberately broken lines.
def test_a_quoted_line_break_is_part_of_its_field(spark):
    lines = ["id;title;duration", '1;"Intro\r', "", 'Part; ""two""\r', 'end";3:10\r', "2;Outro;NULL\r"]
    assert parsed(spark, {"a": lines})["a"] == (
        [(2, ["1", 'Intro\r\n\nPart; "two"\r\nend', "3:10"]), (6, ["2", "Outro", None])], [])


def test_an_unclosed_quote_spoils_one_line_only(spark):
    lines = ["id;title;duration", '1;"Intro;3:10', "2;Outro;4:00", "3;Coda;1:00"]
    assert parsed(spark, {"a": lines})["a"] == ([(3, ["2", "Outro", "4:00"]), (4, ["3", "Coda", "1:00"])], [(2, '1;"Intro;3:10')])


def test_a_wrong_field_count_steps_back_to_the_next_line(spark):
    # The first quote pairs up with that of line 4 to a text of five fields; the lines then stand alone.
    lines = ["id;title;duration", '1;"Intro;3:10', "2;Outro;4:00", '3;Coda";1:00;x', '4;"A', 'B";5:00']
    good, bad = parsed(spark, {"a": lines})["a"]
    assert good == [(3, ["2", "Outro", "4:00"]), (5, ["4", "A\nB", "5:00"])]
    assert [n for n, _ in bad] == [2, 4]


@pytest.mark.parametrize("piece", [1_000_000, 7])
def test_random_files_match_a_plain_reading(spark, piece):
    pick = random.Random(11)
    parts = ['1;a;2', '1;"a', 'b";2', '"', ';', 'x";"y', '1;"a;b";2', '', '""', '1;a"b', '";;"', 'a;"', '\r']
    files = {f"f{i}": ["header"] + ["".join(pick.choice(parts) for _ in range(pick.randint(1, 2))) for _ in range(pick.randint(0, 40))]
             for i in range(60)}
    found = parsed(spark, files, piece=piece)
    for name, lines in files.items():
        assert found[name] == reference_read(lines, 3), lines


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_given_lines_become_the_catalogue(spark, sf):
    root = os.path.join(data_dir(), sf)
    files = {}
    for r in spark.read.parquet(f"{root}/feed_lines.parquet").orderBy("file_name", "line_no").collect():
        files.setdefault((r.feed, r.file_name), []).append(r.line)
    expected = dict.fromkeys([f"raw_{feed}" for feed in FEED_COLUMNS] + ["malformed_lines"], 0)
    for (feed, _), lines in files.items():
        good, bad = reference_read(lines, len(FEED_COLUMNS[feed]))
        expected[f"raw_{feed}"] += len(good)
        expected["malformed_lines"] += len(bad)
    found = dict(rows_of(jobs.catalog_from_files(spark, root)))
    assert set(found) == {*expected, *CURATED_TABLES}
    assert {k: found[k] for k in expected} == expected
    assert found["bands"] > 0


def test_delivered_files_keep_their_line_breaks(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name in "ab":
        (tmp_path / "in" / f"{name}.csv").write_bytes('id;title;length\r\n7;"In\r\ntro";3:10\r\nshort;line\r\n 8 ;Outro;NULL\r\n'.encode())
    spark.conf.set("spark.spindle.output.dir", str(tmp_path / "out"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16")
    try:
        rows = records.read_delimited(spark, str(tmp_path / "in"), "tracks").drop("src_file", "loaded_at")
        assert rows_of(rows) == [(7, "In\r\ntro", "3:10")] * 2 + [(8, "Outro", None)] * 2
        rejected = spark.read.parquet(str(tmp_path / "out/rejected_lines/tracks/*"))
        assert rows_of(rejected.select("line_no", "line")) == [(4, "short;line\r")] * 2
    finally:
        spark.conf.unset("spark.spindle.output.dir")
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
