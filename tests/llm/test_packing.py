"""Packing: every id once, full sequences, ids equal to the library's."""

from __future__ import annotations

import os
import random
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from conftest import data_dir
from spindle.llm import packing, queries
from spindle.llm.word_tokens import WordEncoder

SPEC = queries.tokenizer_file("word_bpe_49k")


def library_ids(texts: list[str | None]) -> list[bytes]:
    found = Tokenizer.from_file(SPEC).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [struct.pack(f"<{len(e.ids) + 1}I", *e.ids, 1) for e in found]


def check_packed(rows, expected: dict, capacity: int) -> None:
    """``rows`` cut each document of ``expected`` (id: ids) into pieces without loss, and fill sequences without gaps."""
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.doc_tokens == len(expected[r.doc_id]) // 4
        docs[r.doc_id].append((r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, len(r.ids) // 4))
    assert {d: b"".join(ids for _, ids in sorted(pieces)) for d, pieces in docs.items()} == expected
    for pieces in docs.values():
        at = 0
        for start, ids in sorted(pieces):
            assert start == at and ids
            at += len(ids) // 4
    for pieces in sequences.values():
        at = 0
        for offset, n in sorted(pieces):
            assert offset == at
            at += n
        assert at == capacity or at < capacity and at & (at - 1) == 0


def test_given_documents_fill_their_sequences(spark):
    root = os.path.join(data_dir(), "sf0.001")
    docs = queries.table(spark, root, "documents")
    texts = {r.doc_id: r.text for r in docs.collect()}
    expected = dict(zip(texts, library_ids(list(texts.values()))))
    check_packed(packing.pack_documents(docs, SPEC).collect(), expected, 2048)
    crcs = defaultdict(dict)
    for r in queries.packed_sequences(spark, root).collect():
        crcs[r.doc_id][r.start] = (r.length, r.ids_crc32)
    for doc, ids in expected.items():
        for start, (length, crc) in crcs[doc].items():
            assert crc == zlib.crc32(ids[4 * start:4 * (start + length)])
        assert sum(length for length, _ in crcs[doc].values()) == len(ids) // 4


def test_odd_rows(spark):
    # Made-up texts: null, empty, white space, one very long word and text, marks that combine, special tokens.
    texts = [None, "", " \n\t ", "x" * 5000, "Don't PANIC, it's 42 ÉTÉ. " * 3000, "é ́a ǄİΣ   　z\x85y",
             "a<|endoftext|>b <|startoftext|>", "世界 \U0001f600 'ſt 'S ''s", "tail"]
    rows = [(i, t, "clash", 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, offset int").coalesce(1)
    found = packing.pack_documents(docs, SPEC, capacity=64)
    assert found.columns == ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
    check_packed(found.collect(), dict(zip(range(len(texts)), library_ids(texts))), 64)
    assert packing.pack_documents(docs.limit(0), SPEC).count() == 0


def test_words_are_encoded_as_the_library_does():
    pick = random.Random(7)
    signs = [*" \t\n\x0b\x1c\x85\u00a0'’abstvredlmABSTVREDLM019!.,-_#|<>", "é", "É", "ß", "×", "÷", "ª", "µ", "²", "\u0301", "İ", "Σ", "ı", "日", "\u200b", "ʼ"]
    texts = ["".join(pick.choice(signs) for _ in range(pick.randint(0, 40))) for _ in range(4000)]
    with open(SPEC, encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    assert [encoder.encode(t.encode()) + b"\1\0\0\0" for t in texts] == library_ids(texts)


def test_repeated_and_missing_ids_are_rows_of_their_own(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "three")], "doc_id long, text string").coalesce(1)
    rows = packing.pack_documents(docs, SPEC).collect()
    assert sum(len(r.ids) // 4 for r in rows if r.doc_id == 1) == 6
    assert sum(len(r.ids) // 4 for r in rows if r.doc_id is None) == 2


def test_differencing_gives_near_equal_windows():
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 1000, 400).tolist()
    groups = packing.near_equal(sizes, 40)
    assert sorted(i for g in groups for i in g) == list(range(400))
    sums = [sum(sizes[i] for i in g) for g in groups]
    assert max(sums) - min(sums) <= 20
    assert packing.near_equal([5], 3) == [[0], [], []]


def test_window_count_rises_when_capacity_is_exceeded():
    # Pieces of 60 in windows of 100: two never fit together, so each needs a window before gaps are filled.
    full, rest = packing.pack_group([(i, 0, 60) for i in range(10)], 100)
    assert [sum(n for _, _, n in w) for w in full] == [100] * 6
    assert rest == []


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError, match="white space"):
        with open(queries.tokenizer_file(), encoding="utf-8") as f:
            WordEncoder(f.read())
