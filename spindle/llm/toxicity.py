"""Toxicity of texts by a weighted lexicon that is learned from labels.

Entries are beginnings of words, weighted by how much more often toxic texts
hold them than others.  Exceptions are phrases of two words in which an entry is
harmless: they are learned from texts that hold entries without being toxic, and
callers can add their own.  Texts are folded first, so that look-alike letters of
other scripts and digits used as letters don't hide a word.  One Aho-Corasick
automaton finds entries and exception phrases; an entry inside an exception
doesn't count.  The sum of weights, relative to the text's length, becomes a
score between 0 and 1.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindle.llm.batches import map_texts, stored

#: Cyrillic and Greek letters with the Latin letter that each looks like.
LOOK_ALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s",
    "ԁ": "d", "һ": "h", "м": "m", "т": "t", "к": "k", "в": "b", "н": "h",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}
#: Signs written in place of letters.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
#: Signs that show nothing and can split a word unseen.
INVISIBLE = ["­", "​", "‌", "‍", "⁠", "﻿"]

FOLDED = str.maketrans(LOOK_ALIKES | {c: None for c in INVISIBLE} | {chr(0xFF41 + i): chr(97 + i) for i in range(26)})
NEEDS_FOLDING = re.compile("[" + "".join(map(chr, FOLDED)) + "]")
DIGIT_LETTER = re.compile(r"[013457@$!](?=[013457@$!]{0,3}[a-z])")
WORD = re.compile(r"[^\W\d_]+")
ENTRY_LETTERS = range(4, 10)
#: Toxic texts that must hold an entry, however many there are.
LEAST_TEXTS = 3
#: Chance at which a harmless beginning may look as toxic as an entry.
CHANCE = 1e-5


def fold(text: str) -> str:
    """Lower case, with look-alikes and digits inside words read as letters."""
    text = text.lower()
    if not text.isascii() and NEEDS_FOLDING.search(text):
        text = text.translate(FOLDED)
    return DIGIT_LETTER.sub(lambda m: DIGITS[m[0]], text)


@dataclass(frozen=True)
class Lexicon:
    """Entries with their weights, exception phrases, and how density becomes a score."""

    weights: tuple[tuple[str, float], ...]
    exceptions: tuple[str, ...] = ()
    slope: float = 1.0
    offset: float = -1.0


@lru_cache(maxsize=2)
def build_automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    """Values: length, weight (0 for an exception phrase)."""
    found = ahocorasick.Automaton()
    for entry, weight in [*lexicon.weights, *((fold(e), 0.0) for e in lexicon.exceptions)]:
        found.add_word(entry, (len(entry), weight))
    if len(found):
        found.make_automaton()
    return found


def density(lexicon: Lexicon, text: bytes) -> float:
    """Weight of the entries found, relative to the text's number of words."""
    automaton, folded = build_automaton(lexicon), fold(text.decode("utf-8"))
    if not len(automaton) or not folded:
        return 0.0
    hits, harmless = [], []
    for last, (length, weight) in automaton.iter(folded):
        first = last - length + 1
        if not first or not folded[first - 1].isalpha():
            (hits if weight else harmless).append((first, last, weight))
    if harmless:
        hits = [h for h in hits if not any(a <= h[0] and h[1] <= b for a, b, _ in harmless)]
    return math.log1p(100 * sum(h[2] for h in hits) / (30 + folded.count(" ")))


def _beginnings(texts: list[bytes]) -> list[pa.Array]:
    found = []
    for t in texts:
        words = set(WORD.findall(fold(t.decode("utf-8"))))
        found.append(sorted({w[:n] for w in words for n in ENTRY_LETTERS if n <= len(w)}))
    return [pa.array(found, pa.list_(pa.string()))]


def _phrases(entries: frozenset[str]) -> Callable[[list[bytes]], list[pa.Array]]:
    """Per text: pairs of neighbouring words of which one begins with an entry."""
    def work(texts: list[bytes]) -> list[pa.Array]:
        found = []
        for t in texts:
            folded, pairs, before, last = fold(t.decode("utf-8")), set(), None, False
            for m in WORD.finditer(folded):
                word = m[0]
                entry = any(word[:n] in entries for n in ENTRY_LETTERS)
                if before and (entry or last) and folded[before.end():m.start()] == " ":
                    pairs.add(f"{before[0]} {word}")
                before, last = m, entry
            found.append(sorted(pairs))
        return [pa.array(found, pa.list_(pa.string()))]
    return work


def choose_exceptions(rows: DataFrame, weights: dict[str, float]) -> tuple[str, ...]:
    """Phrases with an entry that toxic texts hold far less than the entries
    themselves, beyond chance; ``rows`` are the sample (key, text)."""
    pairs = map_texts(rows, "key", "text", _phrases(frozenset(weights)), "phrases array<string>").where("size(phrases) > 0")
    held = {r[0]: r[1] for r in pairs.groupBy("key.label").count().collect()}
    if len(held) < 2:
        return ()
    counts = pairs.select("key.label", F.explode("phrases").alias("phrase")).groupBy("phrase").agg(
        F.sum(1 - F.col("label")).alias("c"), F.sum("label").alias("t"))
    harmless = beyond_chance(F.col("c"), F.col("t"), held[0], held[1]) & (F.col("c") * (held[1] + 1) > 10 * F.col("t") * (held[0] + 1))
    return tuple(sorted(r.phrase for r in counts.where(harmless).collect()))


def beyond_chance(t: Column, c: Column, toxic: int, clean: int) -> Column:
    """Whether ``t`` toxic and ``c`` other texts with a beginning are enough to
    tell it from one that is as common in both.

    Chernoff's bound on the binomial tail.  The texts needed don't grow with
    the sample, so words of a small language or source are learned too.
    """
    share = toxic / (toxic + clean)
    surprise = t * F.log(t / ((t + c) * share)) + F.when(c > 0, c * F.log(c / ((t + c) * (1 - share)))).otherwise(0.0)
    return (t >= LEAST_TEXTS) & (t > (t + c) * share) & (surprise >= -math.log(CHANCE))


def choose_entries(counts: Iterable[tuple[str, int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Entries from (beginning, toxic texts, other texts with it): those twenty
    times as common in toxic texts.  Of beginnings that nearly always go on in
    the same way the longest is taken; else a longer one is left out when a
    shorter one does as well."""
    rows = {r[0]: (r[1], r[2]) for r in counts}
    goes_on = {e[:-1] for e, (t, _) in rows.items() if t >= 0.9 * rows.get(e[:-1], (math.inf,))[0]}
    chosen: dict[str, float] = {}
    for entry, (t, c) in sorted(rows.items(), key=lambda r: (len(r[0]), r[0])):
        if entry in goes_on:
            continue
        weight = math.log((t + 0.5) / (toxic + 1)) - math.log((c + 0.5) / (clean + 1))
        if weight >= 3 and not any(chosen.get(entry[:n], 0) >= weight - 1 for n in range(1, len(entry))):
            chosen[entry] = round(weight, 3)
    return chosen


def fit_score(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a small penalty."""
    a = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        hessian = (a * (p * (1 - p))[:, None]).T @ a + 0.05 * np.eye(2)
        w -= np.linalg.solve(hessian, a.T @ (p - y) + 0.05 * w)
    return float(w[0]), float(w[1])


def train(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          per_label: int = 20_000, exceptions: Iterable[str] = ()) -> Lexicon:
    """Learn a lexicon from texts of ``df`` that ``labels`` (id, label) marks 1 or 0.

    About ``per_label`` ids of each label are chosen by a hash, from the labels
    alone, so only their texts leave the scan; ids should be unique in ``df``.
    ``exceptions`` are phrases known to be harmless, besides those learned.
    Rows without text or label are not used.  Without both labels the lexicon
    is empty and all scores are low.
    """
    known = labels.where(labels[label_col].isin(0, 1)).select(labels[id_col].alias("id"), labels[label_col].alias("label"))
    sizes = {r[0]: r[1] for r in known.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return Lexicon(())
    share = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1e6
    chosen = known.where(share < F.when(F.col("label") == 1, per_label / sizes[1]).otherwise(per_label / sizes[0])).distinct()
    texts = df.where(df[text_col].isNotNull()).select(df[id_col].alias("id"), df[text_col].alias("text"))
    rows = stored(texts.join(F.broadcast(chosen), "id").select(F.struct("id", "label").alias("key"), "text"), "toxicity-sample")
    used = {r[0]: r[1] for r in rows.groupBy("key.label").count().collect()}
    if len(used) < 2:
        return Lexicon(())
    toxic, clean = used[1], used[0]
    entries = map_texts(rows, "key", "text", _beginnings, "entries array<string>").select(
        "key.label", F.explode("entries").alias("entry"))
    counts = entries.groupBy("entry").agg(F.sum("label").alias("t"), F.sum(1 - F.col("label")).alias("c"))
    counts = counts.where(beyond_chance(F.col("t"), F.col("c"), toxic, clean) & (F.col("t") * (clean + 1) > 10 * F.col("c") * (toxic + 1)))
    weights = choose_entries(counts.collect(), toxic, clean)
    lexicon = Lexicon(tuple(weights.items()), tuple(dict.fromkeys([*exceptions, *choose_exceptions(rows, weights)])))
    seen = map_texts(rows, "key", "text", lambda texts: [pa.array([density(lexicon, t) for t in texts])],
                     "density double").select("density", "key.label").toPandas()
    return Lexicon(lexicon.weights, lexicon.exceptions, *fit_score(seen["density"].to_numpy(), seen["label"].to_numpy()))


def score(df: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Toxicity ``score`` (0 to 1) of every whole text; null and empty texts get
    that of a text without any entry."""
    def work(texts: list[bytes]) -> list[pa.Array]:
        x = np.array([density(lexicon, t) for t in texts])
        return [pa.array(1 / (1 + np.exp(-np.clip(lexicon.slope * x + lexicon.offset, -30, 30))))]

    return map_texts(df, id_col, text_col, work, "score double")
