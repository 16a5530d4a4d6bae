"""Counts of what two sets have in common, for every two of many sets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from spindle.session import stored

#: Pairs that one step of a task counts at a time.
STEP = 2_000_000


def shared_items(left: DataFrame, right: DataFrame, counts: Sequence[str], same: bool = False,
                 pairs_per_task: int = 500_000_000, least_blocks: int = 8) -> DataFrame:
    """Every (left name, right name) whose lists have something in common.

    Both sides hold a text column of unique names, then one list of integers for
    each of ``counts``.  A count is the number of equal items in its two lists,
    repeated items counting each time; a pair comes up if all of its counts are
    positive.  With ``same``, both sides have the same names and every two
    different ones come up once, in either order.

    The names of each side are dealt over blocks, and a task counts all pairs of
    two blocks.  So lists are moved once per block, and pairs not at all.
    """
    a, b = left.columns[0], right.columns[0]
    sides = [stored(df.toDF("name", *(f"items{i}" for i in range(len(counts)))), "item-lists") for df in (left, right)]
    blocks = max(least_blocks, ceil(sqrt(sides[0].count() * sides[1].count() / pairs_per_task)))
    own = F.pmod(F.xxhash64("name"), F.lit(blocks)).cast("int")
    first, last = F.lit(0), F.lit(blocks - 1)
    rows = sides[0].select("*", F.lit(True).alias("is_left"), own.alias("i")).withColumn(
        "j", F.explode(F.sequence(F.col("i") if same else first, last)))
    rows = rows.unionByName(sides[1].select("*", F.lit(False).alias("is_left"), own.alias("j")).withColumn(
        "i", F.explode(F.sequence(first, F.col("j") if same else last))))
    schema = StructType().add(a, "string").add(b, "string")
    for name in counts:
        schema = schema.add(name, LongType())
    return rows.repartition(min(blocks * blocks, 1000), "i", "j").groupBy("i", "j").applyInArrow(_counter(schema.names, same), schema)


def _counter(names: Sequence[str], same: bool):
    """The function that counts the pairs of two blocks."""
    def count(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        left, right = table.filter(table["is_left"]), table.filter(pc.invert(table["is_left"]))
        if not left.num_rows or not right.num_rows:
            return
        lists = [c for c in table.column_names if c.startswith("items")]
        lefts, rights = (side["name"].combine_chunks() for side in (left, right))
        for cells, counts in _common([_flat(left[c]) for c in lists], [_flat(right[c]) for c in lists], len(lefts), len(rights)):
            found = pa.RecordBatch.from_arrays(
                [lefts.take(pa.array(cells // len(rights))), rights.take(pa.array(cells % len(rights))), *map(pa.array, counts)], list(names))
            yield found.filter(pc.less(found[0], found[1])) if same and key[0] == key[1] else found
    return count


def _flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Items of all lists, and the number of the list that each is in."""
    lists = lists.combine_chunks()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)


def _common(left: list, right: list, n_left: int, n_right: int) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Pairs with something in common as ``left number * n_right + right number``, with their counts."""
    matches, work = [], np.zeros(n_left, "int64")
    for (items, rows), (others, other_rows) in zip(left, right):
        order = np.argsort(others, kind="stable")
        others, other_rows = others[order], other_rows[order]
        start = np.searchsorted(others, items, "left")
        size = np.searchsorted(others, items, "right") - start
        some = size > 0
        rows, start, size = rows[some], start[some], size[some]
        matches.append((rows, start, size, other_rows))
        work += np.bincount(rows, size, n_left).astype("int64")
    steps = np.cumsum(work + np.minimum(n_right, 8 * work)) // STEP
    for begin, end in zip(*(np.flatnonzero(np.diff(steps, **edge)) + at for edge, at in (({"prepend": -1}, 0), ({"append": -1}, 1)))):
        codes = []
        for rows, start, size, other_rows in matches:
            part = slice(*np.searchsorted(rows, (begin, end)))
            n = size[part]
            at = np.arange(n.sum()) + np.repeat(start[part] - (np.cumsum(n) - n), n)
            codes.append(np.repeat((rows[part].astype("int64") - begin) * n_right, n) + other_rows[at])
        found, n_cells = None, int(end - begin) * n_right
        if 8 * sum(map(len, codes)) < n_cells:  # few pairs: number those that occur
            found, numbers = np.unique(np.concatenate(codes), return_inverse=True)
            codes, n_cells = np.split(numbers, np.cumsum([len(c) for c in codes])[:-1]), len(found)
        counts = [np.bincount(c, minlength=n_cells) for c in codes]
        hit = np.flatnonzero(np.logical_and.reduce([c > 0 for c in counts]))
        yield (hit if found is None else found[hit]) + begin * n_right, [c[hit] for c in counts]
