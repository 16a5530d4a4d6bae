"""Token files: documents' ids in independent zstandard frames with a seek table.

A file holds one frame per document, in ascending id order, then a skippable
frame with the seek table of the public "seekable format": for each frame its
compressed size, plain size and checksum (low half of XXH64 of the plain
bytes), then the number of frames, a descriptor byte and a magic number, all
little-endian.  Plain bytes are unsigned 32-bit token ids.  A reader takes the
table from the file's end and decompresses only the documents it wants.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spindle.llm.batches import limit_batches, slices
from spindle.llm.bpe import TextEncoder, byte_signs, read_spec

SKIPPABLE, SEEKABLE, WITH_CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
#: Distinct words whose ids a Python worker keeps; the library is slow on new ones.
KEPT_WORDS = 600_000
#: Compressed bytes read at once when documents lie side by side.
READ_BYTES = 4 << 20


@lru_cache(maxsize=2)
def library_encoder(spec: str) -> TextEncoder:
    """Encodes with the tokenizers library, each distinct word once while kept.

    Texts are split into words already, so words go straight to the library's
    byte-pair model; its own splitting would take as long again.
    """
    tokenizer = Tokenizer.from_str(spec)
    model, signs = tokenizer.model, byte_signs()

    def words(new: list[bytes]) -> list[bytes]:
        found = (model.tokenize(w.decode("latin-1").translate(signs)) for w in new)
        return [struct.pack(f"<{len(x)}I", *[token.id for token in x]) for x in found]

    special = {t.content.encode(): i for i, t in tokenizer.get_added_tokens_decoder().items()}
    return TextEncoder(words, special, KEPT_WORDS)


def checksum(plain: bytes) -> int:
    return xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF


def seek_table(entries: list[tuple[int, int, int]]) -> bytes:
    body = np.array(entries, ENTRY).tobytes() + struct.pack("<IBI", len(entries), WITH_CHECKSUMS, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(body)) + body


def read_seek_table(f: pa.NativeFile) -> np.ndarray:
    """Entries of an open file's seek table."""
    size = f.size()
    f.seek(size - 9)
    count, flags, magic = struct.unpack("<IBI", f.read(9))
    if magic != SEEKABLE or not flags & WITH_CHECKSUMS:
        raise ValueError("not a token file: its seek table is missing")
    f.seek(size - 9 - count * ENTRY.itemsize)
    return np.frombuffer(f.read(count * ENTRY.itemsize), ENTRY)


def write_token_files(df: DataFrame, tokenizer_file: str, path: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = 0) -> DataFrame:
    """Encode whole texts and write them under ``path``; return the index.

    A null text counts as empty; every document ends with ``end_id``.  Each
    task writes one file of a range of ids.  A retried task writes a file of
    its own, and the index (a Parquet table in ``path/index``: id, part, file,
    frame) names only files of tasks that were committed, so what a lost
    executor left is never read.  Parts ascend with the ids.  An empty table
    gives an empty index.
    """
    limit_batches(df.sparkSession)
    spec = read_spec(tokenizer_file)
    folder = f"{path}/files"
    end = struct.pack("<I", end_id)
    rows = df.select(df[id_col].alias("id"), F.coalesce(df[text_col].cast("string"), F.lit("")).alias("text"))
    rows = rows.repartitionByRange("id").sortWithinPartitions("id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, out, entries = TaskContext.get().partitionId(), None, []
        name = f"part-{part:06d}-{uuid.uuid4().hex}.zst"
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            for piece in slices(batch, "text"):
                if out is None:
                    store, root = fs.FileSystem.from_uri(folder)
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                first = len(entries)
                for ids in library_encoder(spec).encode(piece["text"].cast(pa.binary()).to_pylist()):
                    plain = ids + end
                    packed = packer.compress(plain)
                    entries.append((len(packed), len(plain), checksum(plain)))
                    out.write(packed)
                n = len(piece)
                yield pa.RecordBatch.from_arrays(
                    [piece["id"], pa.array([part] * n, pa.int32()), pa.array([name] * n),
                     pa.array(range(first, first + n), pa.int32())], names=["id", "part", "file", "frame"])
        if out is not None:
            out.write(seek_table(entries))
            out.close()

    kind = df.schema[id_col].dataType.simpleString()
    index = rows.mapInArrow(run, f"id {kind}, part int, file string, frame int").withColumnRenamed("id", id_col)
    index.write.parquet(f"{path}/index")
    return df.sparkSession.read.schema(index.schema).parquet(f"{path}/index")


def read_frames(f: pa.NativeFile, table: np.ndarray, wanted: np.ndarray) -> Iterator[bytes]:
    """Plain bytes of the ``wanted`` frames in turn, each checked; frames that
    lie side by side are fetched together."""
    unpacker = zstandard.ZstdDecompressor()
    at = np.concatenate([[0], np.cumsum(table["packed"], dtype=np.int64)])
    low = high = 0
    data = b""
    for i, frame in enumerate(wanted.tolist()):
        a, b = int(at[frame]), int(at[frame + 1])
        if not low <= a <= b <= high:
            last = frame
            for later in wanted[i + 1:].tolist():
                if later != last + 1 or at[later + 1] - a > READ_BYTES:
                    break
                last = later
            low, high = a, int(at[last + 1])
            f.seek(low)
            data = f.read(high - low)
        plain = unpacker.decompress(data[a - low:b - low])
        if len(plain) != table["plain"][frame] or checksum(plain) != table["checksum"][frame]:
            raise ValueError(f"frame {frame} is damaged")
        yield plain


def read_token_files(index: DataFrame, path: str, id_col: str = "doc_id") -> DataFrame:
    """The documents of ``index`` (any rows of it) read from their files.

    Returns the id, part, ``start`` (ids before the document in its file) and
    ``ids`` (little-endian unsigned 32-bit integers, as stored).
    """
    folder = f"{path}/files"
    rows = index.select(F.col(id_col).alias("id"), "part", "file", "frame")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            files = np.array(batch["file"].to_pylist(), object)
            edges = np.flatnonzero(np.r_[True, files[1:] != files[:-1], True]) if len(files) else []
            for a, b in zip(edges, edges[1:]):
                with store.open_input_file(f"{root}/{files[a]}") as f:
                    table = read_seek_table(f)
                    before = np.concatenate([[0], np.cumsum(table["plain"], dtype=np.int64) // 4])
                    frames = batch["frame"].to_numpy()[a:b]
                    plain = read_frames(f, table, frames)
                    for c in range(a, b, 500):
                        part = batch.slice(c, min(500, b - c))
                        own = frames[c - a:c - a + len(part)]
                        yield pa.RecordBatch.from_arrays(
                            [part["id"], part["part"], pa.array(before[own]),
                             pa.array([next(plain) for _ in own], pa.binary())], names=["id", "part", "start", "ids"])

    kind = index.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, part int, start long, ids binary").withColumnRenamed("id", id_col)


def part_offsets(sizes: DataFrame) -> DataFrame:
    """Ids before each part, from rows of (part, n_tokens): one row per file."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = sizes.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
    return totals.select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("before"))
