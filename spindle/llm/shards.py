"""Shards of nearly equal size that keep groups of equal texts together.

Texts are ordered by a hash, whose leading bits cut the order into atomic
blocks.  A binary search finds the smallest shard capacity for which filling
shards greedily, block after block, needs no more than the wanted number; the
cuts follow from that capacity.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindle.llm.batches import stored

#: Blocks of the order are named by so many bits of the hash; this bounds the
#: table of sizes that the driver cuts at 65,536 rows, whatever the input.
BLOCK_BITS = 16
#: Rows of a block that one task numbers.
ROWS_PER_CELL = 50_000


def greedy_cuts(sums: list[int], capacity: int, most: int, full: int = 0) -> list[int] | None:
    """Ends of the shards when each takes blocks while they fit, after the first
    ``full`` bytes; None if more than ``most`` shards are needed.  ``sums`` are
    running totals of the sizes."""
    cuts: list[int] = []
    while full < sums[-1]:
        end = bisect_right(sums, full + capacity)
        if len(cuts) == most or not end or sums[end - 1] <= full:
            return None
        cuts.append(end)
        full = sums[end - 1]
    return cuts


def smallest_capacity(sums: list[int], shards: int) -> int:
    """Least possible size of the largest of ``shards`` runs of consecutive blocks."""
    low, high = -(-sums[-1] // shards), sums[-1]
    while low < high:
        middle = (low + high) // 2
        if greedy_cuts(sums, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    return low


def even_cuts(sizes: list[int], shards: int) -> list[int]:
    """Ends of the shards.  None exceeds the smallest capacity; within it, each
    takes as nearly as possible its share of what is left."""
    sums = list(accumulate(sizes))
    if not sums:
        return []
    capacity, full, cuts = smallest_capacity(sums, shards), 0, []
    for left in range(shards, 0, -1):
        if full == sums[-1]:
            break
        share = full + (sums[-1] - full) / left
        near = bisect_right(sums, share)
        ends = sorted((e for e in (near, near + 1) if 0 < e <= len(sums) and full < sums[e - 1] <= full + capacity),
                      key=lambda e: abs(sums[e - 1] - share))
        fits = (e for e in ends if greedy_cuts(sums, capacity, left - 1, sums[e - 1]) is not None)
        cuts.append(next(fits, bisect_right(sums, full + capacity)))
        full = sums[cuts[-1] - 1]
    return cuts


def assign_shards(df: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every row into one of ``shards`` shards of nearly equal bytes.

    A row's size is the UTF-8 length of its text plus 1; a null text has
    length 0.  Rows with equal texts share a shard, so a group larger than a
    fair share makes its shard larger.  Returns id, ``size``, ``text_crc32``,
    ``shard`` and ``slot``, the row's gapless position in its shard, in hash
    order.  An empty table gives no rows; other columns are ignored.
    """
    text = F.coalesce(df[text_col].cast("string"), F.lit(""))
    rows = stored(df.select(
        df[id_col].alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("at")), "shards")
    rows = rows.withColumn("block", F.shiftrightunsigned("at", 64 - BLOCK_BITS).cast("int"))
    blocks = sorted(tuple(r) for r in rows.groupBy("block").agg(F.sum("size"), F.count(F.lit(1))).collect())
    cuts = even_cuts([b[1] for b in blocks], shards)
    plan, first = [], 0
    for shard, end in enumerate(cuts):
        taken = 0
        for block, _, count in blocks[first:end]:
            plan.append((block, shard, taken, -(-count // ROWS_PER_CELL)))
            taken += count
        first = end
    plan_df = F.broadcast(df.sparkSession.createDataFrame(plan, "block int, shard int, before long, cells int"))
    # A block with very many rows is numbered by several tasks, cell by cell.
    placed = rows.join(plan_df, "block").withColumn("cell", F.pmod(F.xxhash64("id"), "cells"))
    sizes = placed.groupBy("block", "cell").count()
    earlier = Window.partitionBy("block").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("block", "cell", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    own = Window.partitionBy("block", "cell").orderBy("at", "id")
    numbered = placed.withColumn("_nth", F.row_number().over(own) - 1).join(starts, ["block", "cell"])
    return numbered.select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard",
        (F.col("before") + F.col("_start") + F.col("_nth")).cast("long").alias("slot"))
