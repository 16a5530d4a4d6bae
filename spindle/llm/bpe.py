"""Byte-pair encoding and decoding in batched numpy merge rounds.

Texts are split into words by the byte-level pattern (contractions, letters,
numbers, other signs, white space); each distinct word is encoded once and
kept.  New words are encoded together: their bytes lie in one flat array, a
round finds each word's lowest-ranked pair by binary search over the sorted
pair keys, and merges it everywhere in that word.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.batches import limit_batches, slices

LETTER, NUMBER, OTHER, SPACE = range(4)
NO_RANK = np.iinfo(np.int32).max
#: Distinct words whose ids a Python worker keeps.
KEPT_WORDS = 120_000


@lru_cache(maxsize=1)
def char_classes() -> np.ndarray:
    """Class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER, "Z": SPACE}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER)
                      for c in range(sys.maxunicode + 1)], np.uint8)
    table[[9, 10, 11, 12, 13, 0x85]] = SPACE
    return table


def split_words(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """Words of UTF-8 texts in order, and where each text's words end.

    A word is a contraction ('s 't 're 've 'm 'll 'd), or a run of letters,
    numbers or other signs with one blank before it, or white space that no
    such word takes; the last sign of white space before a word stands alone
    unless the word takes it.
    """
    raw = b"".join(texts)
    if not raw:
        return [], np.zeros(len(texts), np.int64)
    code = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), np.uint32)
    at = np.zeros(len(code) + 1, np.int64)  # byte at which each character starts
    np.cumsum(1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000), out=at[1:])
    kind = char_classes()[code]
    text_ends = np.cumsum([len(t) for t in texts])
    first = np.zeros(len(code) + 1, bool)
    first[np.searchsorted(at, np.concatenate([[0], text_ends]))] = True
    start = first.copy()
    start[1:-1] |= kind[1:] != kind[:-1]
    after = np.flatnonzero(start[1:-1] & ~first[1:-1] & (kind[:-1] == SPACE)) + 1
    start[after - 1] = True
    start[after[code[after - 1] == 32]] = False
    for p in np.flatnonzero(start[:-1] & (code == 39)).tolist():
        short, long = (code[p + 1:p + 3].tobytes().decode("utf-32-le")[:n] for n in (1, 2))
        n = 1 if short in ("s", "t", "m", "d") else 2 if long in ("re", "ve", "ll") else 0
        if n and short and not first[p + 1:p + 1 + n].any():
            start[p + 1:p + 1 + n] = False
            start[p + 1 + n] = True
    edges = at[np.flatnonzero(start)]
    cuts = edges.tolist()
    return [raw[a:b] for a, b in zip(cuts, cuts[1:])], np.searchsorted(edges, text_ends)


def byte_signs() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary file:
    printable Latin-1 signs stand for themselves, others follow from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


class MergeTable:
    """A byte-level vocabulary as arrays."""

    def __init__(self, spec: str):
        model = json.loads(spec)
        vocab = model["model"]["vocab"]
        signs = byte_signs()
        self.byte_id = np.array([vocab[signs[b]] for b in range(256)], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"]]
        pairs = np.array([(vocab[a], vocab[b]) for a, b in merges], np.int64).reshape(-1, 2)
        self.size = max([*vocab.values(), *(t["id"] for t in model["added_tokens"])]) + 1
        keys = pairs[:, 0] * self.size + pairs[:, 1]
        self.rank = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.rank]
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        back = {s: b for b, s in signs.items()}
        self.special = {t["content"].encode(): t["id"] for t in model["added_tokens"]}
        self.token_bytes = [b""] * self.size
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(back[s] for s in token) if all(s in back for s in token) else token.encode()
        for token, i in self.special.items():
            self.token_bytes[i] = token

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair; NO_RANK for pairs that don't merge."""
        if not len(self.keys):
            return np.full(len(left), NO_RANK, np.int32)
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank[at], NO_RANK).astype(np.int32)

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each non-empty word as little-endian unsigned 32-bit integers."""
        sym = self.byte_id[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        rank = np.full(len(sym), NO_RANK, np.int32)
        rank[:-1] = np.where(word[1:] == word[:-1], self.ranks(sym[:-1], sym[1:]), NO_RANK)
        done = []
        while len(sym):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            low = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(sym)]))
            more = low != NO_RANK
            done.append((word[~more], sym[~more]))
            sym, word, rank, low = sym[more], word[more], rank[more], low[more]
            at = np.flatnonzero(rank == low)
            if not len(at):
                break
            # Of pairs that overlap ("aaa"), every second one merges, from the left.
            nth = np.arange(len(at))
            run = np.maximum.accumulate(np.where(np.r_[True, np.diff(at) != 1], nth, 0))
            at = at[(nth - run) % 2 == 0]
            sym[at] = self.merged[rank[at]]
            alive = np.ones(len(sym), bool)
            alive[at + 1] = False
            sym, word, rank = sym[alive], word[alive], rank[alive]
            at -= np.arange(len(at))
            changed = np.zeros(len(sym) + 1, bool)
            changed[at] = changed[at - 1] = True
            near = np.flatnonzero(changed[:-1])
            rank[near] = NO_RANK
            near = near[near < len(sym) - 1]
            near = near[word[near] == word[near + 1]]
            rank[near] = self.ranks(sym[near], sym[near + 1])
        word, sym = (np.concatenate(x) for x in zip(*done)) if done else (np.zeros(0, int), np.zeros(0, int))
        ids = sym[np.argsort(word, kind="stable")].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(word, minlength=len(words)))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]


class TextEncoder:
    """Encodes texts word by word, each distinct word once while it is kept."""

    def __init__(self, encode_words: Callable[[list[bytes]], list[bytes]], special: dict[bytes, int],
                 kept_words: int = KEPT_WORDS):
        self.encode_words, self.kept_words, self.known = encode_words, kept_words, {}
        self.special = {s: np.array([i], "<u4").tobytes() for s, i in special.items()}
        # The leftmost special token counts, and of those that start there the longest.
        self.special_token = re.compile(b"(" + b"|".join(map(re.escape, sorted(special, key=len, reverse=True))) + b")")

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if not any(s in t for s in self.special for t in texts):
            return self._encode_plain(texts)
        cut = [self.special_token.split(t) for t in texts]  # plain pieces, with a special token between any two
        plain = iter(self._encode_plain([piece for pieces in cut for piece in pieces[::2]]))
        return [b"".join(self.special[piece] if i % 2 else next(plain) for i, piece in enumerate(pieces)) for pieces in cut]

    def _encode_plain(self, texts: list[bytes]) -> list[bytes]:
        """Ids of texts without special tokens."""
        words, ends = split_words(texts)
        found = list(map(self.known.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        if missing:
            new = list({words[i] for i in missing})
            if len(self.known) + len(new) > self.kept_words:
                self.known.clear()
            self.known.update(zip(new, self.encode_words(new)))
            for i in missing:
                found[i] = self.known[words[i]]
        ends = ends.tolist()
        return [b"".join(found[a:b]) for a, b in zip([0, *ends], ends)]


@lru_cache(maxsize=2)
def merge_table(spec: str) -> MergeTable:
    return MergeTable(spec)


@lru_cache(maxsize=2)
def text_encoder(spec: str) -> TextEncoder:
    table = merge_table(spec)
    return TextEncoder(table.encode_words, table.special)


def read_spec(tokenizer_file: str) -> str:
    """A tokenizer file's text, read where the job starts and sent along with it."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return f.read()


def _add_columns(df: DataFrame, source: str, added: dict[str, str], size_of: str | None,
                 work: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """``df`` with the columns ``added`` (name and type), made from ``source``;
    ``size_of`` names the text column by which batches are cut, if any."""
    limit_batches(df.sparkSession)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name not in added]
    fields += [f"`{name}` {kind}" for name, kind in added.items()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size_of) if size_of else [batch]:
                kept = [n for n in part.schema.names if n not in added]
                yield pa.RecordBatch.from_arrays([*(part[n] for n in kept), *work(part[source])], names=[*kept, *added])

    return df.mapInArrow(run, ", ".join(fields))


def id_lists(encoded: list[bytes]) -> pa.Array:
    """Encoded texts as an Arrow array of integer lists."""
    ends = np.cumsum([0, *(len(x) // 4 for x in encoded)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), "<i4")))


def decode_lists(ids: pa.Array, table: list[bytes]) -> pa.Array:
    """Texts of an Arrow array of id lists."""
    texts = []
    for own in ids:
        known = np.zeros(0, int) if own.values is None else own.values.drop_null().to_numpy(zero_copy_only=False)
        known = known[(known >= 0) & (known < len(table))]
        texts.append(b"".join(map(table.__getitem__, known.tolist())).decode("utf-8", "replace"))
    return pa.array(texts, pa.string())


def encode(df: DataFrame, tokenizer_file: str, text_col: str = "text", ids_col: str = "token_ids",
           decoded_col: str | None = None) -> DataFrame:
    """Add ``ids_col``, the token ids of the whole ``text_col``.

    A null text counts as empty and gets an empty list.  All rows and columns
    stay; a column already named ``ids_col`` is replaced.  ``decoded_col`` also
    adds the text decoded from those ids, as ``decode`` would in a second pass.
    """
    spec = read_spec(tokenizer_file)

    def work(texts: pa.Array) -> list[pa.Array]:
        ids = id_lists(text_encoder(spec).encode([t or b"" for t in texts.cast(pa.binary()).to_pylist()]))
        return [ids, decode_lists(ids, merge_table(spec).token_bytes)] if decoded_col else [ids]

    added = {ids_col: "array<int>"} | ({decoded_col: "string"} if decoded_col else {})
    return _add_columns(df, text_col, added, text_col, work)


def decode(df: DataFrame, tokenizer_file: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """Add ``text_col``, the text that the ids of ``ids_col`` stand for.

    Bytes that are no valid UTF-8 become U+FFFD; a null list gives an empty
    text; ids outside the vocabulary stand for nothing.
    """
    spec = read_spec(tokenizer_file)
    return _add_columns(df, ids_col, {text_col: "string"}, None,
                        lambda ids: [decode_lists(ids, merge_table(spec).token_bytes)])


def digests(df: DataFrame, id_col: str, ids_col: str, text_col: str) -> DataFrame:
    """Per document: number of tokens, and SHA-256 of the ids (decimal, joined
    by commas) and of the decoded text."""
    return df.select(
        id_col, F.size(ids_col).cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col(ids_col).cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(text_col, 256).alias("decoded_sha256"))
