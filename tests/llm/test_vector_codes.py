"""Vector codes against plain exhaustive rounds over all entries."""

from __future__ import annotations

import hashlib
import math
import os

import numpy as np
import pytest

from conftest import data_dir
from spindle.llm import queries, vector_codes

INF, NAN = float("inf"), float("nan")


def exhaustive(rows: list[tuple]) -> tuple[dict, str]:
    """Codes, errors and label errors by (id, vector, label), with Python's whole numbers, and the codebooks' digest."""
    kept = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: r[0])
    width = len(kept[0][1]) // 8
    parts = [[v[p * width:(p + 1) * width] for _, v, _ in kept] for p in range(8)]
    books = [own[:16] for own in parts]

    def nearest(book, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, entry)), i) for i, entry in enumerate(book))

    for _ in range(6):
        for p, book in enumerate(books):
            groups = [[] for _ in book]
            for x in parts[p]:
                groups[nearest(book, x)[1]].append(x)
            books[p] = [[sum(c) // len(g) for c in zip(*g)] if g else old for g, old in zip(groups, book)]
    found, totals = {}, {}
    for n, (i, _, label) in enumerate(kept):
        best = [nearest(books[p], parts[p][n]) for p in range(8)]
        found[i] = ("".join(f"{e:02x}" for _, e in best), sum(d for d, _ in best), label)
        totals[label] = totals.get(label, 0) + found[i][1]
    digest = hashlib.sha256(",".join(str(c) for book in books for entry in book for c in entry).encode()).hexdigest()
    return {i: (code, error, totals[label]) for i, (code, error, label) in found.items()}, digest


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_given_embeddings(spark, sf):
    root = os.path.join(data_dir(), sf)
    rows = [(r.vec_id, r.embedding, r.label) for r in queries.table(spark, root, "embeddings").collect()]
    expected, digest = exhaustive(rows)
    found = queries.vector_compression(spark, root).collect()
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in found} == expected
    assert len(found) == len(expected) and {r.codebooks_sha256 for r in found} == {digest}


def coded(spark, rows):
    df = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<float>, label int, vector string")
    codes, books = vector_codes.compress(df)
    return vector_codes.with_label_error(codes).collect(), books


def test_unusable_components_ties_and_few_rows(spark):
    # Made-up vectors: unusable ones, equal ones, and fewer rows than a codebook has entries.
    good = [(3, [0.5] * 8, 1), (1, [0.5] * 8, None), (2, [-0.25] * 8, None), (9, [0.1, -0.1] * 4, 1)]
    bad = [(4, None, 1), (5, [None] + [0.5] * 7, 1), (6, [NAN] + [0.5] * 7, 1), (7, [0.5] * 7 + [INF], 1), (8, [-INF] * 8, None)]
    found, books = coded(spark, good + bad)
    expected, digest = exhaustive(good + bad)
    assert {r.vec_id: (bytes(r.code).hex(), r.error, r.label_error) for r in found} == expected
    assert vector_codes.books_digest(books) == digest


def test_repeated_rows_count_singly(spark):
    found, _ = coded(spark, [(1, [0.5] * 8, 1), (1, [0.5] * 8, 1), (None, [0.25] * 8, None)])
    assert sorted(r.vec_id or 0 for r in found) == [0, 1, 1]


def test_empty_table_and_unequal_vectors(spark):
    assert coded(spark, []) == ([], None)
    with pytest.raises(ValueError, match="equal parts"):
        coded(spark, [(1, [0.5] * 7, 1)])


def test_candidates_hold_every_nearest_entry():
    rng = np.random.default_rng(5)
    book = rng.integers(-900, 900, (16, 4))
    nearest = vector_codes.NearestEntry(book)
    points = rng.integers(-3000, 3000, (5000, 4))
    distance = np.square(points[:, None] - book).sum(axis=2)
    entry, best = nearest.find(points)
    assert (entry == distance.argmin(axis=1)).all() and (best == distance.min(axis=1)).all()
    assert nearest._candidates(points).mean() < 0.9
