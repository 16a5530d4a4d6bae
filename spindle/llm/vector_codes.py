"""Short codes for vectors: each of eight parts named by its nearest codebook entry.

Codebooks are learned from all vectors by rounds of assignment and averaging, in
whole numbers, so results don't depend on how rows are dealt out.  The nearest
entry is found through memoised grid cells: of each part's coarse cell only those
entries are kept that can be nearest somewhere in the cell's box (no other entry's
greatest distance to the box is below their least), and only these are evaluated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.batches import limit_batches, stored

SCALE = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Greatest component after scaling for which 64-bit sums of squares are exact.
MOST = 1 << 27
#: Cells whose candidates a task keeps for each part, and rows handled at once.
KEPT_CELLS, ROWS = 1 << 16, 1 << 13
#: Cells' side as a share of the codebook's mean spread.
CELL_SHARE = 1.0

_rng = np.random.default_rng(77)


class NearestEntry:
    """Nearest codebook entry of one part, by remembered cells."""

    def __init__(self, book: np.ndarray):
        self.book = book
        self.side = max(1, int(CELL_SHARE * np.abs(book - book.mean(axis=0)).mean()))
        self.factors = _rng.integers(1, 1 << 63, book.shape[1], dtype=np.uint64) | np.uint64(1)
        self.place: dict[int, int] = {}
        self.cells = np.zeros((KEPT_CELLS, book.shape[1]), np.int64)
        self.candidates = np.zeros((KEPT_CELLS, len(book)), bool)

    def _possible(self, cells: np.ndarray) -> np.ndarray:
        """Whether each entry can be nearest to some point of each cell."""
        low = (cells * self.side)[:, None, :]
        below, above = low - self.book, self.book - (low + self.side - 1)
        least = np.square(np.maximum(0, np.maximum(below, above))).sum(axis=2)
        most = np.square(np.maximum(np.abs(below), np.abs(above))).sum(axis=2)
        return least <= most.min(axis=1, keepdims=True)

    def _candidates(self, points: np.ndarray) -> np.ndarray:
        cells = points // self.side
        keys = (cells.astype(np.uint64) * self.factors).sum(axis=1, dtype=np.uint64)
        distinct, first, which = np.unique(keys, return_index=True, return_inverse=True)
        names = distinct.tolist()
        if len(self.place) + len(names) > KEPT_CELLS:
            self.place.clear()
        new = [i for i, k in enumerate(names) if k not in self.place]
        if new:
            at = slice(len(self.place), len(self.place) + len(new))
            self.cells[at] = cells[first[new]]
            self.candidates[at] = self._possible(self.cells[at])
            self.place.update(zip((names[i] for i in new), range(at.start, at.stop)))
        at = np.fromiter(map(self.place.__getitem__, names), np.int64, len(names))[which]
        # Should two cells share a hash, the second one's points try every entry.
        return self.candidates[at] | (self.cells[at] != cells).any(axis=1, keepdims=True)

    def find(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry of each point (the lowest of equal ones) and its squared distance."""
        possible = self._candidates(points)
        best = np.full(len(points), np.iinfo(np.int64).max)
        entry = np.zeros(len(points), np.int64)
        for i, centre in enumerate(self.book):
            rows = np.flatnonzero(possible[:, i])
            distance = np.square(points[rows] - centre).sum(axis=1)
            closer = distance < best[rows]
            best[rows[closer]], entry[rows[closer]] = distance[closer], i
        return entry, best


def whole_numbers(vectors: pa.Array, dims: int) -> np.ndarray:
    """Scaled vectors, cut into parts: an array of rows x parts x components."""
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if len(flat) != dims * len(vectors) or not (np.diff(vectors.offsets.to_numpy()) == dims).all():
        raise ValueError(f"vectors must all have {dims} components")
    if len(flat) and np.abs(flat).max() > MOST:
        raise ValueError(f"components must lie within {MOST // SCALE} of zero")
    return flat.astype(np.int64).reshape(len(vectors), PARTS, dims // PARTS)


def _assigned(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Each batch with its points, entries and squared distances (rows x parts)."""
    dims = books.shape[0] * books.shape[2]
    nearest = [NearestEntry(book) for book in books]
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            rows = batch.slice(at, ROWS)
            points = whole_numbers(rows["vector"], dims)
            found = [n.find(points[:, i]) for i, n in enumerate(nearest)]
            yield rows, points, np.stack([e for e, _ in found], axis=1), np.stack([d for _, d in found], axis=1)


def improved(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks (parts x entries x components) after one round: each entry
    moves to the floored mean of the parts nearest to it.

    A task adds up its own rows and returns one number per component and entry,
    however many rows it has; so does the sum over all tasks.
    """
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for _, points, entry, _ in _assigned(batches, books):
            for p in range(parts):
                np.add.at(sums[p, :, :width], entry[:, p], points[:, p])
                sums[p, :, width] += np.bincount(entry[:, p], minlength=entries)
        slots = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(sums.ravel()[slots])], names=["slot", "total"])

    totals = np.zeros(parts * entries * (width + 1), np.int64)
    for slot, total in rows.mapInArrow(run, "slot long, total long").groupBy("slot").agg(F.sum("total")).collect():
        totals[slot] = total
    totals = totals.reshape(parts, entries, width + 1)
    count = totals[:, :, width:]
    return np.where(count > 0, totals[:, :, :width] // np.maximum(count, 1), books)


def learn_codebooks(rows: DataFrame) -> np.ndarray | None:
    """Codebooks learned from all rows (id, vector), beginning with the vectors
    of the smallest ids; None without rows."""
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").toArrow()["vector"].combine_chunks()
    if not len(first):
        return None
    dims = len(first[0])
    if not dims or dims % PARTS:
        raise ValueError(f"vectors can't be cut into {PARTS} equal parts")
    books = whole_numbers(first, dims).transpose(1, 0, 2)
    for _ in range(ROUNDS):
        books = improved(rows, books)
    return books


def compress(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, np.ndarray | None]:
    """Codes of all usable vectors, and the codebooks they refer to.

    Vectors that are null or hold a null, NaN or infinite component are left out.
    The others must have one length, a multiple of eight, and components within
    32768 of zero; anything else raises an error.  Returns one row per vector:
    id, label, ``code`` (an entry's number for each part) and ``error``, the
    squared distance to the vector that the code stands for, in whole numbers.
    Repeated rows and ids count singly; an empty table has no codebooks.
    """
    limit_batches(df.sparkSession)
    usable = df[vector_col].isNotNull() & F.forall(df[vector_col], lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = df.where(usable).select(df[id_col].alias("id"), df[label_col].alias("label"), df[vector_col].alias("vector"))
    books = learn_codebooks(rows.select("id", "vector"))
    kinds = {name: rows.schema[name].dataType.simpleString() for name in ("id", "label")}
    schema = f"id {kinds['id']}, label {kinds['label']}, code binary, error long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, entry, distance in _assigned(batches, books):
            codes = [row.tobytes() for row in entry.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([part["id"], part["label"], pa.array(codes, pa.binary()), pa.array(distance.sum(axis=1))],
                                             names=["id", "label", "code", "error"])

    codes = rows.limit(0).selectExpr("id", "label", "binary('') as code", "0L as error") if books is None else rows.mapInArrow(run, schema)
    return codes.withColumnsRenamed({"id": id_col, "label": label_col}), books


def with_label_error(codes: DataFrame, label_col: str = "label") -> DataFrame:
    """Add ``label_error``, the errors of all rows with the same label (nulls together)."""
    codes = stored(codes, "vector-codes")
    sums = codes.groupBy(F.col(label_col).alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(sums, codes[label_col].eqNullSafe(sums["_label"])).drop("_label")


def books_digest(books: np.ndarray | None) -> str:
    """SHA-256 of all components, decimal and joined by commas, by part, entry and place."""
    numbers = [] if books is None else books.ravel().tolist()
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()
