"""Benchmark passages in documents, found by an Aho-Corasick automaton over words.

Words are runs of ASCII letters and digits or other characters beyond ASCII,
in ASCII lower case.  The automaton holds every run of 13 consecutive words of
a benchmark item (a shorter item whole), each word as a short code.  Each text
is scanned once in such codes, and matches are mapped back to the text.
A benchmark too large for one automaton takes several, each with a scan of its
own, whose matches are then merged.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterable
from functools import lru_cache, reduce
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.batches import map_texts, stored

WINDOW_WORDS = 13
#: Word bytes in lower case, every other byte as a blank.
WORDS_ONLY = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                   for c in range(256))
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: Windows in one automaton, which takes about three kilobytes for each.
WINDOWS_PER_SCAN = 100_000
#: Different letters at one place of a word's code; the automaton tries a node's letters in turn.
LETTERS = 32
RUN = "array<struct<first:bigint,end:bigint,start:bigint,stop:bigint>>"
RUN_TYPE = pa.list_(pa.struct([(n, pa.int64()) for n in ("first", "end", "start", "stop")]))


def windows(text: bytes, width: int = WINDOW_WORDS) -> list[bytes]:
    """Runs of ``width`` words; all words at once if there are fewer, none if none."""
    words = text.translate(WORDS_ONLY).split()
    return [b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []


def word_codes(words: list[bytes]) -> tuple[dict[bytes, str], int]:
    """Codes of equal length for words, and that length.  First letters occur at
    no other place, so a code is never found across two others."""
    width = 1
    while LETTERS ** width < len(words):
        width += 1
    return {w: "".join(chr(1 + i // LETTERS ** k % LETTERS + (LETTERS if k else 0)) for k in range(width))
            for i, w in enumerate(words)}, width


@lru_cache(maxsize=1)
def build_automaton(packed: bytes) -> tuple[dict[bytes, str], int, ahocorasick.Automaton]:
    """Codes of the words in pickled (window, item ids) pairs, their length, and the
    automaton over coded windows.  Its values are a window's length in words and its items."""
    known = [(window.split(), items) for window, items in pickle.loads(packed)]
    codes, width = word_codes(sorted({w for words, _ in known for w in words}))
    found = ahocorasick.Automaton()
    for words, items in known:
        found.add_word("".join(codes[w] for w in words), (len(words), items))
    if known:
        found.make_automaton()
    return codes, width, found


def merge_runs(runs: Iterable[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Join runs that overlap or touch.  A run is its first word and its end,
    and may go on with its start and stop in the text."""
    merged: list[tuple[int, ...]] = []
    for run in sorted(runs):
        if merged and run[0] <= merged[-1][1]:
            last = merged.pop()
            run = tuple(min(x, y) if i % 2 == 0 else max(x, y) for i, (x, y) in enumerate(zip(last, run)))
        merged.append(run)
    return merged


def scan(packed: bytes, text: bytes) -> tuple[int, list[tuple[int, ...]], set[str]]:
    """Number of words, runs of hit words and items found in a text."""
    codes, width, automaton = build_automaton(packed)
    words = text.translate(WORDS_ONLY).split()
    if not words or not codes:
        return len(words), [], set()
    hits: set[tuple[int, int]] = set()
    items: set[str] = set()
    for last, (n, own) in automaton.iter("".join(map(codes.get, words, repeat("\0" * width)))):
        end = last // width + 1
        hits.add((end - n, end))
        items.update(own)
    return len(words), _with_characters(text, merge_runs(hits)), items


def _with_characters(text: bytes, runs: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Add where runs of words start and stop in the original text, in characters."""
    if not runs:
        return []
    words = [m.span() for m in WORD.finditer(text)]
    found, byte, char = [], 0, 0
    for first, end in runs:
        places = []
        for place in (words[first][0], words[end - 1][1]):
            char, byte = char + len(text[byte:place].decode("utf-8")), place
            places.append(char)
        found.append((first, end, *places))
    return found


def _scan_all(df: DataFrame, id_col: str, packed: bytes) -> DataFrame:
    """``n_words``, ``runs`` and ``items`` of every text."""
    def work(texts: list[bytes]) -> list[pa.Array]:
        found = [scan(packed, t) for t in texts]
        runs = [[dict(zip(("first", "end", "start", "stop"), r)) for r in own] for _, own, _ in found]
        return [pa.array([n for n, _, _ in found], pa.int64()), pa.array(runs, RUN_TYPE),
                pa.array([sorted(own) for _, _, own in found], pa.list_(pa.string()))]

    return map_texts(df, id_col, "text", work, f"n_words bigint, runs {RUN}, items array<string>")


def _merged_scans(rows: DataFrame, parts: Iterable[bytes]) -> DataFrame:
    """What one scan for all parts would find.  Only texts with a match are
    written, by their digest: equal texts have equal matches."""
    digest = F.sha2("text", 256).alias("digest")
    texts = rows.select(digest, "text")
    hits = [stored(_scan_all(texts, "digest", p).where("size(runs) > 0").dropDuplicates(["digest"]), "benchmark-hits") for p in parts]
    hits = reduce(DataFrame.unionByName, hits).groupBy("digest").agg(
        F.flatten(F.collect_list("runs")).alias("runs"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    merged = F.udf(merge_runs, RUN, useArrow=False)
    hits = hits.select("digest", merged("runs").alias("runs"), "items")
    counted = _scan_all(rows.select(F.struct("id", digest).alias("row"), "text"), "row", pickle.dumps([])).select("row.*", "n_words")
    return counted.join(hits, "digest", "left").select(
        "id", "n_words", F.coalesce("runs", F.array().cast(RUN)).alias("runs"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def benchmark_windows(benchmark: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """Every window of the benchmark once, with the ids (as text) of the items that hold it."""
    found = map_texts(benchmark, item_col, text_col, lambda texts: [pa.array([windows(t) for t in texts], pa.list_(pa.binary()))],
                      "windows array<binary>")
    return found.select(F.col(item_col).cast("string").alias("item"), F.explode("windows").alias("window")).groupBy("window").agg(
        F.sort_array(F.collect_set("item")).alias("items"))


def find_contamination(df: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", windows_per_scan: int = WINDOWS_PER_SCAN) -> DataFrame:
    """Benchmark passages in every whole text.

    Returns per row: id, ``n_words``, ``n_hit`` (words inside a passage),
    ``items`` (sorted ids, as text, of items with a passage here), ``spans``
    (start and end character of each hit stretch) and ``contaminated`` (at
    least a twentieth of the words is hit).  Null texts have no words; items
    without words match nothing; an item without an id counts hits but isn't
    listed.  Other columns are ignored.

    The texts are scanned once per ``windows_per_scan`` windows of the
    benchmark, so memory doesn't grow with it.
    """
    known = stored(benchmark_windows(benchmark, item_col, item_text_col), "benchmark-windows")
    scans = max(1, -(-known.count() // windows_per_scan))

    def part(i: int) -> bytes:
        rows = known.where(F.pmod(F.xxhash64("window"), F.lit(scans)) == i).collect()
        return pickle.dumps(sorted((bytes(r.window), list(r["items"])) for r in rows))

    text = F.coalesce(df[text_col].cast("string"), F.lit(""))
    rows = df.select(df[id_col].alias("id"), text.alias("text"))
    found = _scan_all(rows, "id", part(0)) if scans == 1 else _merged_scans(rows, map(part, range(scans)))
    return found.select(
        F.col("id").alias(id_col), "n_words", F.expr("aggregate(runs, 0L, (n, r) -> n + r.end - r.first)").alias("n_hit"), "items",
        F.expr("transform(runs, r -> array(r.start, r.stop))").alias("spans")).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
