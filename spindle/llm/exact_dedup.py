"""Exact duplicates: two passes over a Bloom filter, then one shuffle of suspects.

The first pass marks the filter slots that two or more rows hit.  The second
pass tests every row: one whose slots aren't all marked is unique and passes
straight through.  Only the other rows are shuffled and compared by digest, so
a false alarm costs a little traffic and never changes the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindle.llm.batches import stored

#: Most slots of the filter, which bounds what is broadcast at 64 MB.  Beyond
#: some hundred million rows more of them count as suspects; results stay exact.
MOST_SLOTS = 1 << 29
SLOTS_PER_ROW = 16
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def without_white_space(text: Column) -> Column:
    """The text by which rows are compared; null counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), WHITE_SPACE, "")


def _slots(digest: str, size: int) -> list[Column]:
    """Two slots of a digest, numbered from 1."""
    return [F.pmod(F.xxhash64(digest, F.lit(i)), F.lit(size)) + 1 for i in range(2)]


def _marked(slot: str, bits: str) -> Column:
    """Whether the slot's bit is set in its part of the filter (null: no part)."""
    at = f"bitmap_bit_position({slot})"
    byte = f"cast(conv(hex(substring({bits}, cast({at} div 8 as int) + 1, 1)), 16, 10) as int)"
    return F.coalesce(F.expr(f"getbit({byte}, cast({at} % 8 as int)) = 1"), F.lit(False))


def repeated_slots(rows: DataFrame, digest: str, size: int) -> DataFrame:
    """The filter: bitmaps of the slots that two or more rows hit, 32,768 slots a row."""
    hits = rows.select(F.explode(F.array(*_slots(digest, size))).alias("slot"))
    twice = hits.groupBy("slot").count().where("count > 1")
    return twice.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))


def find_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of rows whose texts are equal but for ASCII white space.

    The row with the most characters stays, of these the one with the smallest
    id.  Returns one row per row of ``df``: id, ``keep_id`` (the row that
    stays), ``group_size``, ``kept`` and ``text_sha256`` of the text without
    white space.  A null text counts as empty, so all empty texts are one
    group.  If an id repeats with the same text, its rows count singly and all
    of them are kept or none.  Rows without an id come after equally long ones
    with an id, and one of them at most is kept.  Other columns are ignored.
    """
    rows = stored(df.select(
        df[id_col].alias("id"), F.coalesce(F.length(df[text_col].cast("string")), F.lit(0)).alias("n_chars"),
        F.sha2(without_white_space(df[text_col]), 256).alias("text_sha256")), "exact-dedup")
    size = min(MOST_SLOTS, max(1 << 15, 1 << (SLOTS_PER_ROW * rows.count()).bit_length()))
    parts = F.broadcast(repeated_slots(rows, "text_sha256", size))
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    tested = rows.select("*", F.when(F.col("id").isNull(), place).alias("place"), *(s.alias(f"slot{i}") for i, s in enumerate(_slots("text_sha256", size))))
    for i in range(2):
        part = parts.select(F.col("bucket").alias(f"bucket{i}"), F.col("bits").alias(f"bits{i}"))
        tested = tested.join(part, F.bitmap_bucket_number(f"slot{i}") == F.col(f"bucket{i}"), "left")
    tested = tested.select(*rows.columns, "place", (_marked("slot0", "bits0") & _marked("slot1", "bits1")).alias("suspect"))
    suspects = tested.where("suspect").drop("suspect")
    groups = suspects.groupBy("text_sha256").agg(
        F.min(F.struct((-F.col("n_chars")).alias("n"), F.col("id").isNull().alias("no_id"), "id", "place")).alias("best"),
        F.count(F.lit(1)).alias("group_size"))
    kept = F.col("id").eqNullSafe(F.col("best.id")) & F.col("place").eqNullSafe(F.col("best.place"))
    compared = suspects.join(groups, "text_sha256").select(
        "id", F.col("best.id").alias("keep_id"), "group_size", kept.alias("kept"), "text_sha256")
    alone = tested.where("not suspect").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")
    return alone.unionByName(compared).withColumnRenamed("id", id_col)
