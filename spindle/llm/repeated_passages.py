"""Repeated passages: bytes covered by a 200-byte string that also starts elsewhere.

Sorting every suffix of a corpus would move each text two hundred times.  So
suffixes are first dealt into small groups that can match at all: a string's
anchor is its 64-byte piece with the least hash, so equal strings have equal
anchors at the same place.  Neighbouring strings mostly share their anchor and
travel as one stretch of text.  Stretches whose anchor occurs once can't
repeat; equal stretches are counted, and one of them stands for all.  What is
left is sorted, anchor by anchor, by deep-shallow suffix sorting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.batches import limit_batches, map_texts, slices, stored
from spindle.llm.shingles import RollingHash
from spindle.llm.suffix_sort import repeated

LENGTH = 200
ANCHOR_BYTES = 64
#: Different stretches of one anchor that a task sorts; the strings of anchors
#: with more are compared one by one, by hash, over all tasks.
MOST_STRETCHES = 10_000
#: Different stretches that are sorted together.
STRETCHES_PER_TASK = 10_000
STRETCH = "array<struct<anchor:bigint,print:bigint,start:int,count:int>>"
STRETCH_TYPE = pa.list_(pa.struct([("anchor", pa.int64()), ("print", pa.int64()), ("start", pa.int32()), ("count", pa.int32())]))

SPANS = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))


def stretches(texts: list[bytes]) -> pa.Array:
    """Runs of strings with one anchor: its hash, a hash of the whole stretch,
    the first string's start and the number of strings."""
    raw = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    strings = len(raw) - LENGTH + 1
    if strings <= 0:
        return pa.array([[] for _ in texts], STRETCH_TYPE)
    hashes = RollingHash(raw)
    place = np.arange(len(raw) - ANCHOR_BYTES + 1)
    piece = hashes.of(place, place + ANCHOR_BYTES)
    # Hash in the upper and place in the lower bits: the least is the leftmost least.
    low = np.uint64((1 << max(24, int(len(raw)).bit_length())) - 1)
    least = (piece & ~low) | place.astype(np.uint64)
    width, wanted = 1, LENGTH - ANCHOR_BYTES + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < wanted:
        least = np.minimum(least[:width - wanted], least[wanted - width:])
    anchor = (least & low).astype(np.int64)
    text = np.searchsorted(ends, np.arange(strings), side="right")
    inside = np.arange(strings) + LENGTH <= ends[text]
    first = np.flatnonzero(inside & np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]))
    ends_here = np.concatenate([np.flatnonzero(np.diff(anchor) | np.diff(text)) + 1, [strings]])
    stop = ends_here[np.searchsorted(ends_here, first, side="right")]
    stop = np.minimum(stop, ends[text[first]] - LENGTH + 1)
    begins = ends - [len(t) for t in texts]
    found = pa.StructArray.from_arrays(
        [pa.array(piece[anchor[first]].view(np.int64)), pa.array(hashes.of(first, stop + LENGTH - 1).view(np.int64)),
         pa.array((first - begins[text[first]]).astype(np.int32)), pa.array((stop - first).astype(np.int32))],
        fields=list(STRETCH_TYPE.value_type))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text[first], np.arange(len(texts) + 1)).astype(np.int32)), found)


def runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edge = np.flatnonzero(np.diff(np.concatenate([[0], marks.astype(np.int8), [0]])))
    return edge[::2], edge[1::2]


def _sort_stretches(part: pa.Table) -> pa.Table:
    """Covered bytes (id, first, end) of single stretches, found by sorting the
    suffixes of all stretches of the part."""
    texts = part["stretch"].to_pylist()
    counts = np.array([len(t) - LENGTH + 1 for t in texts])
    begins = np.cumsum([0, *(len(t) for t in texts[:-1])])
    of = np.repeat(np.arange(len(texts)), counts)
    inner = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
    marks = repeated(np.frombuffer(b"".join(texts), np.uint8), begins[of] + inner, LENGTH)
    marks &= np.array(part["single"].to_pylist(), bool)[of]
    # A blank between stretches keeps their runs apart.
    spaced = np.zeros(len(marks) + len(texts), bool)
    spaced[np.arange(len(marks)) + of] = marks
    a, b = runs(spaced)
    own = np.searchsorted(np.cumsum(counts + 1), a, side="right")
    shift = part["start"].to_numpy()[own] - (np.cumsum(counts + 1) - counts - 1)[own]
    return pa.table({"id": part["id"].combine_chunks().take(pa.array(own)), "first": pa.array((a + shift).astype(np.int32)),
                     "end": pa.array((b + shift + LENGTH - 1).astype(np.int32))})


def remove(text: bytes, covered: list[dict[str, int]]) -> tuple[int, list[dict[str, int]], bytes]:
    """Length of a text, its covered stretches merged where they meet, and the rest."""
    spans: list[dict[str, int]] = []
    for first, end in sorted((c["first"], c["end"]) for c in covered):
        if spans and first <= spans[-1]["end"]:
            spans[-1]["end"] = max(end, spans[-1]["end"])
        else:
            spans.append({"first": first, "end": end})
    cuts = [0, *(x for s in spans for x in (s["first"], s["end"])), len(text)]
    return len(text), spans, b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2]))


def find_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Covered stretches (id, ``first`` and ``end`` byte; they may overlap) of all texts."""
    texts = df.select(df[id_col].alias("id"), F.coalesce(df[text_col].cast("string"), F.lit("")).alias("text"))
    found = map_texts(texts, "id", "text", lambda t: [stretches(t)], f"found {STRETCH}").select("id", F.inline("found"))
    again = found.groupBy("anchor").count().where("count > 1").select("anchor")
    found = stored(found.join(again, "anchor"), "repeats-found")

    alike = found.groupBy("anchor", "print", "count").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "start")).alias("one"))
    alike = stored(alike, "repeats-alike")
    many = alike.where("copies > 1").select("anchor", "print", "count")
    whole = found.join(many, ["anchor", "print", "count"], "left_semi").select(
        "id", F.col("start").alias("first"), (F.col("start") + F.col("count") + LENGTH - 1).alias("end"))

    kinds = alike.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    mixed = alike.join(kinds, "anchor").select(
        "one.id", F.struct("anchor", "one.start", "count", (F.col("copies") == 1).alias("single"), "kinds").alias("s"))
    cuts = mixed.groupBy("id").agg(F.collect_list("s").alias("cuts"))
    cut = texts.join(cuts, "id").select("id", F.col("text").cast("binary").alias("raw"), F.explode("cuts").alias("s")).select(
        "id", "s.*", F.expr(f"substring(raw, s.start + 1, s.count + {LENGTH - 1})").alias("stretch"))
    cut = stored(cut, "repeats-stretches")
    parts = max(1, cut.count() // STRETCHES_PER_TASK)
    kind = df.schema[id_col].dataType.simpleString()
    few = cut.where(F.col("kinds") <= MOST_STRETCHES)
    sorted_ = few.groupBy(F.pmod("anchor", F.lit(parts)).alias("part")).applyInArrow(
        _sort_stretches, f"id {kind}, first int, end int")

    strings = cut.where(F.col("kinds") > MOST_STRETCHES).select(
        "id", "single", "start", "stretch", F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("k")).select(
        "id", "single", (F.col("start") + F.col("k")).alias("first"),
        F.unhex(F.sha2(F.expr(f"substring(stretch, k + 1, {LENGTH})"), 256)).alias("string"))
    twice = strings.groupBy("string").count().where("count > 1").select("string")
    single = strings.where("single").join(twice, "string", "left_semi").select(
        "id", "first", (F.col("first") + LENGTH).alias("end"))
    return whole.unionByName(sorted_).unionByName(single)


def remove_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a 200-byte string that also starts anywhere else.

    Overlapping occurrences and those in the same text count; strings are
    judged on the input.  Returns one row per row of ``df``: id, ``n_bytes``,
    ``spans`` (first and end byte of each removed run, in order) and ``kept``
    (the remaining bytes, which may cut a character).  Null texts count as
    empty and lose nothing.  Ids must be unique; other columns are ignored.
    """
    texts = df.select(df[id_col].alias("id"), F.coalesce(df[text_col].cast("string"), F.lit("")).alias("text"))
    covered = find_repeats(df, id_col, text_col).groupBy("id").agg(F.collect_list(F.struct("first", "end")).alias("covered"))
    covered = stored(covered, "repeats-covered")
    limit_batches(df.sparkSession)
    joined = texts.join(covered, "id", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = [remove(t, c or []) for t, c in zip(part["text"].cast(pa.binary()).to_pylist(), part["covered"].to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array([n for n, _, _ in rows], pa.int64()),
                     pa.array([s for _, s, _ in rows], SPANS), pa.array([k for _, _, k in rows], pa.binary())],
                    names=["id", "n_bytes", "spans", "kept"])

    kind = df.schema[id_col].dataType.simpleString()
    return joined.mapInArrow(run, f"id {kind}, n_bytes bigint, spans array<struct<first:int,end:int>>, kept binary").withColumnRenamed(
        "id", id_col)
