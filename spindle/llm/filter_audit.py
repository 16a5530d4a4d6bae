"""How text filters overlap: what each removes, alone and after others.

Four filters judge a text by itself.  The fifth removes copies, found by an
existential self-join: a document fails if an identical text with a smaller id
exists.  Every document ends up with one bit per failed filter, and counts of the
32 combinations answer every question about every order of the filters.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindle.llm.batches import stored

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
#: Rows of one hash that are compared in one piece.
COPIES_TOGETHER = 500
#: ASCII white space, by which words are separated.
SPACE = " \t\n\x0b\f\r"


def text_failures(text: Column) -> Column:
    """Bits of the filters that a text fails by itself: A, fewer than 50 words;
    B, under 65 % different words; C, over 5 % capital letters A-Z; D, any of # $ % & * |."""
    trimmed = F.btrim(text, F.lit(SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    n_words, n_different = F.size(words), F.size(F.array_distinct(words))
    n_capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    failed = [n_words < 50, 100 * n_different < 65 * n_words, 100 * n_capitals > 5 * F.length(text), text.rlike("[#$%&*|]")]
    bits = F.lit(0)
    for i, f in enumerate(failed):
        bits = bits + F.when(f, 1 << i).otherwise(0)
    return bits


def repeated_later(texts: DataFrame) -> DataFrame:
    """Rows of ``texts`` (id, text, hash) for which an identical text has a smaller id.

    Only texts whose hash repeats are compared.  Their hashes are written first,
    so that Spark knows how many there are and moves no other texts if they fit
    its broadcast limit.  Of each text, the smallest id alone can decide, so a
    group of copies needs one row on the join's right; a large group is dealt
    into pieces, with that row in each.
    """
    repeated = texts.groupBy("hash").count().where("count > 1").select("hash", F.ceil(F.col("count") / COPIES_TOGETHER).alias("pieces"))
    repeated = stored(repeated, "repeated-hashes")
    suspects = texts.join(repeated, "hash")
    first = suspects.groupBy("hash", "text").agg(F.min("id").alias("first_id"), F.max("pieces").alias("pieces"))
    first = first.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1))).drop("pieces")
    dealt = suspects.withColumn("piece", F.pmod(F.xxhash64("id"), "pieces")).drop("pieces")
    same = (dealt.hash == first.hash) & (dealt.text == first.text) & (dealt.piece == first.piece)
    return dealt.join(first, same & (first.first_id < dealt.id), "left_semi").drop("piece")


def failure_counts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   part_col: str = "source") -> DataFrame:
    """Documents per part and combination of failed filters.

    Returns ``part``, ``failed`` (sum of 1, 2, 4, 8 and 16 for A to E), ``n``, and
    how many of them ``labels`` marks as ``quality`` 1 and as ``toxic`` 1.  A null
    text counts as empty, a null part as the empty string.  Rows without an id
    are never copies and have no labels; rows with one id and the same text
    count singly but are no copies of each other.
    """
    rows = docs.select(docs[id_col].alias("id"), F.coalesce(docs[part_col].cast("string"), F.lit("")).alias("part"),
                       F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("hash", F.xxhash64("text"))
    own = rows.select("id", "part", "hash", text_failures(F.col("text")).alias("failed"), F.lit(0).alias("copy"), F.lit(1).alias("row"))
    copies = repeated_later(rows).select("id", "part", "hash", F.lit(0).alias("failed"), F.lit(COPY).alias("copy"), F.lit(0).alias("row"))
    per_doc = own.unionByName(copies).groupBy("id", "part", "hash").agg(
        (F.max("failed") + F.max("copy")).alias("failed"), F.sum("row").alias("n"))
    marks = labels.groupBy(labels[id_col].alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    return per_doc.join(marks, "id", "left").groupBy("part", "failed").agg(
        F.sum("n").alias("n"), *(F.sum(F.coalesce(F.col(c) * F.col("n"), F.lit(0))).alias(c) for c in ("good", "toxic")))


def order_effects(counts: DataFrame) -> DataFrame:
    """What each step of every order of the filters does, from ``failure_counts``.

    One row per part, order and step: documents ``kept`` after it, ``removed`` by
    it, ``redundant`` (failing its filter but removed before), ``unique_fails``
    (failing its filter only), removed documents of good quality and toxic ones,
    and ``shapley``, what the filter removes summed over all orders.
    """
    combinations = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("found"))
    steps = []
    for order in permutations(FILTERS):
        before = 0
        for i, name in enumerate(order):
            bit = 1 << FILTERS.index(name)
            steps.append(f"('{''.join(order)}', {i + 1}, {before}, {bit})")
            before |= bit
    table = F.expr(f"inline(array({', '.join(steps)})) as (filter_order, step, before, own)")
    rows = combinations.select("part", "found", table)

    def total(what: str, condition: str) -> Column:
        return F.expr(f"aggregate(found, 0L, (sum, x) -> sum + if({condition}, {what}, 0L))")

    removed = "(x.failed & before) = 0 and (x.failed & own) != 0"
    # Of a combination of k failed filters, each comes first in 1/k of all orders.
    share = f"x.n * {len(steps) // len(FILTERS)} div bit_count(x.failed)"
    return rows.select(
        "part", "filter_order", "step",
        total("x.n", "(x.failed & (before | own)) = 0").alias("kept"),
        total("x.n", removed).alias("removed"),
        total("x.n", "(x.failed & before) != 0 and (x.failed & own) != 0").alias("redundant"),
        total("x.n", "x.failed = own").alias("unique_fails"),
        total("x.good", removed).alias("good_lost"),
        total("x.toxic", removed).alias("toxic_lost"),
        total(share, "(x.failed & own) != 0").alias("shapley"))
