"""Packing documents into training sequences by multiway number partitioning.

A document's whole windows are sequences by themselves.  What is left of the
documents is packed group by group with Karmarkar and Karp's differencing: every
piece starts as a partition of its own, and the two partitions with the greatest
imbalance are merged, large sums against small ones, until one partition is left
whose windows are nearly equal.  If a window exceeds the capacity, the group gets
one more.  The emptiest windows are then cut up to fill the small gaps of the
others, and what is left in the end goes into sequences whose lengths are powers
of two, which need no padding.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.batches import limit_batches, slices
from spindle.llm.bpe import read_spec
from spindle.llm.word_tokens import word_encoder

#: Windows packed together; more would hardly make them more equal.
GROUP_WINDOWS = 64
#: Share of the capacity that a first attempt aims to fill.
FIRST_FILL = 0.97

#: A piece of a document: its row, its first token and its number of tokens.
Piece = tuple[int, int, int]


def near_equal(sizes: list[int], parts: int) -> list[list[int]]:
    """Deal ``sizes`` into ``parts`` groups of nearly equal sums; returns their indexes.

    A partition is a list of (sum, content) in descending order, without its
    empty groups.  Sums count from the smallest, as only differences matter.
    """
    heap = [(-size, i, [(size, i)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    for nth in range(len(sizes), 2 * len(sizes) - 1):
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        shared = max(0, len(a) + len(b) - parts)
        alone = len(a) - shared
        both = [(x + y, (s, t)) for (x, s), (y, t) in zip(a[alone:], reversed(b))]
        merged = sorted(a[:alone] + both + b[:len(b) - shared], key=lambda g: g[0], reverse=True)
        low = merged[-1][0] if len(merged) == parts else 0
        if low:
            merged = [(size - low, content) for size, content in merged]
        heapq.heappush(heap, (-merged[0][0], nth, merged))
    groups = []
    for _, content in heap[0][2] if heap else []:
        members, stack = [], [content]
        while stack:
            top = stack.pop()
            if isinstance(top, tuple):
                stack += top
            else:
                members.append(top)
        groups.append(members)
    return groups + [[] for _ in range(parts - len(groups))]


def cut(pieces: list[Piece], length: int) -> tuple[list[Piece], list[Piece]]:
    """The first ``length`` tokens of ``pieces``, and the rest."""
    taken = []
    for i, (row, start, n) in enumerate(pieces):
        if n >= length:
            rest = [(row, start + length, n - length)] if n > length else []
            return taken + [(row, start, length)], rest + pieces[i + 1:]
        taken.append((row, start, n))
        length -= n
    return taken, []


def pack_group(pieces: list[Piece], capacity: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Full windows of ``capacity`` tokens, and pieces that are left, fewer tokens than that."""
    sizes = [n for _, _, n in pieces]
    count = math.ceil(sum(sizes) / (capacity * FIRST_FILL))
    while True:
        groups = near_equal(sizes, count)
        if max((sum(sizes[i] for i in g) for g in groups), default=0) <= capacity:
            break
        count += 1
    windows = sorted(([pieces[i] for i in g] for g in groups), key=lambda w: sum(n for _, _, n in w))
    full, filler = [], []
    while windows:
        window = windows.pop()
        gap = capacity - sum(n for _, _, n in window)
        while gap and sum(n for _, _, n in filler) < gap and windows:
            filler += windows.pop(0)
        taken, filler = cut(filler, gap) if gap else ([], filler)
        window = window + taken
        if sum(n for _, _, n in window) < capacity:
            return full, window + filler
        full.append(window)
    while sum(n for _, _, n in filler) >= capacity:
        window, filler = cut(filler, capacity)
        full.append(window)
    return full, filler


def powers_of_two(pieces: list[Piece]) -> list[list[Piece]]:
    """``pieces`` cut into sequences whose lengths are different powers of two."""
    total, out = sum(n for _, _, n in pieces), []
    for bit in reversed(range(total.bit_length())):
        if total >> bit & 1:
            own, pieces = cut(pieces, 1 << bit)
            out.append(own)
    return out


def pack_documents(df: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Encode whole texts, each ended by ``end_id``, and pack them into sequences.

    Every id lies in exactly one piece.  Returns one row per piece: the id,
    ``start`` (ids of its document before it), ``ids`` (little-endian unsigned
    32-bit integers), ``doc_tokens`` (ids of the whole document), ``sequence_id``
    and ``offset`` (the piece's place in the sequence).  Sequences hold
    ``capacity`` ids or a power of two of them, at most some dozen a partition.  A null text counts as
    empty and leaves its end id; rows with equal or missing ids are packed as
    rows of their own; an empty table gives no rows.  Rows are packed where
    they are read, so nothing is shuffled and a lost task is packed anew alike.
    """
    limit_batches(df.sparkSession)
    spec, end = read_spec(tokenizer_file), end_id.to_bytes(4, "little")
    rows = df.select(df[id_col].alias("id"), F.coalesce(df[text_col].cast("string"), F.lit("")).alias("text"))
    kind = df.schema[id_col].dataType.simpleString()
    names = ["id", "start", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(spec)
        sequence = TaskContext.get().partitionId() << 33
        docs: dict[int, tuple[object, bytes]] = {}  # rows with pieces still to be packed
        waiting: list[Piece] = []
        seen = tokens = 0
        id_type = None

        def table(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for pieces in sequences:
                offset = 0
                for row, start, n in pieces:
                    doc, ids = docs[row]
                    out.append((doc, start, ids[4 * start:4 * (start + n)], len(ids) // 4, sequence, offset))
                    offset += n
                sequence += 1
            columns = list(zip(*out)) or [[] for _ in names]
            kinds = [id_type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)

        for batch in batches:
            id_type = batch.schema.field("id").type
            for part in slices(batch, "text"):
                for doc, text in zip(part["id"].to_pylist(), part["text"].cast(pa.binary()).to_pylist()):
                    ids = encoder.encode(text) + end
                    n = len(ids) // 4
                    docs[seen] = doc, ids
                    whole = n - n % capacity
                    if whole:
                        yield table([[(seen, at, capacity)] for at in range(0, whole, capacity)])
                    if n > whole:
                        waiting.append((seen, whole, n - whole))
                        tokens += n - whole
                    else:
                        del docs[seen]
                    seen += 1
                    if tokens >= GROUP_WINDOWS * capacity:
                        full, waiting = pack_group(waiting, capacity)
                        yield table(full)
                        docs = {row: docs[row] for row, _, _ in waiting}
                        tokens = sum(n for _, _, n in waiting)
        if waiting:
            full, rest = pack_group(waiting, capacity)
            yield table(full + powers_of_two(rest))

    packed = rows.mapInArrow(run, f"id {kind}, start long, ids binary, doc_tokens long, sequence_id long, offset long")
    return packed.withColumnRenamed("id", id_col)
