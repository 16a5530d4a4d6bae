"""Filter interactions against a plain replay of every order."""

from __future__ import annotations

import re
from itertools import permutations

from spindle.llm import filter_audit

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def fails(name: str, doc: tuple, docs: list[tuple]) -> bool:
    text = doc[1] or ""
    words = WORDS.findall(text)
    return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": any((d[1] or "") == text and d[0] < doc[0] for d in docs)}[name]


def replay(docs: list[tuple], labels: dict[int, tuple]) -> dict:
    """Counts of every step, by applying the filters one after another."""
    failed = {d[0]: {f for f in "ABCDE" if fails(f, d, docs)} for d in docs}
    out = {}
    for part in {d[2] or "" for d in docs}:
        own = [d[0] for d in docs if (d[2] or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = set(own)
            for i, f in enumerate(order):
                gone = {d for d in left if f in failed[d]}
                bad = {d for d in own if f in failed[d]}
                left -= gone
                removed_by[f] += len(gone)
                out[part, order, i + 1] = [len(left), len(gone), len(bad - gone), sum(failed[d] == {f} for d in own),
                                           sum(labels.get(d, (0, 0))[0] == 1 for d in gone), sum(labels.get(d, (0, 0))[1] == 1 for d in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(removed_by[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def test_every_order_matches_a_replay(spark):
    # Made-up texts that fail different filters; copies across parts, null and empty texts and parts.
    plain = " ".join(f"w{i}" for i in range(60))
    texts = [plain, plain, plain + " #", "A" * 9 + " " + plain, "few words", "few words", None, "", " \t\n", "same " * 80,
             "SAME & " * 80, plain + " x", "SAME & " * 80, plain]
    docs = [(i, t, ["web", "books", None, ""][i % 4]) for i, t in enumerate(texts)]
    labels = {0: (1, 0), 1: (1, 1), 4: (0, 1), 5: (1, None), 12: (1, 1), 99: (1, 1)}
    df = spark.createDataFrame([(*d, 5) for d in docs], "doc_id long, text string, source string, hash int")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_audit.order_effects(filter_audit.failure_counts(df, marks)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == replay(docs, labels)
    assert len(found) == 3 * 120 * 5


def test_rows_without_ids_and_repeated_rows(spark):
    rows = [(None, "x y", "a"), (None, "x y", "a"), (1, "x y", "a"), (1, "x y", "a"), (2, "x y", "a")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    counts = {r.failed: r.n for r in filter_audit.failure_counts(df, marks).collect()}
    assert counts == {1: 4, 1 | filter_audit.COPY: 1}


def test_a_large_group_of_copies_is_dealt_out(spark):
    rows = [(i, "twin" if i % 4 else f"own {i}", "a") for i in range(5000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    counts = {r.failed: r.n for r in filter_audit.failure_counts(df, marks).collect()}
    assert counts == {1: 1251, 1 | filter_audit.COPY: 3749}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.order_effects(filter_audit.failure_counts(docs, marks)).collect() == []
