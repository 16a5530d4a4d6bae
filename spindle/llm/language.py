"""Language identification: the family first, then the language within it.

Texts are read as counts of hashed byte trigrams.  A linear support vector
machine for every pair of families votes for the family; one for every pair
of languages of that family then votes for the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindle.llm.batches import map_texts

#: Families of closely related languages; a language not named is its own family.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "is"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca"],
    "slavic": ["ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr"],
}
UNDETERMINED = "und"
BINS_LOG2 = 13
#: ASCII letters in lower case, every other ASCII sign as a blank.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
LETTER = regex.compile(r"\p{L}")


def trigram_bins(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bins of all trigrams of texts padded with blanks, and where each text's start."""
    raw = np.frombuffer(b"".join(b" %b  " % t.translate(PLAIN) for t in texts), np.uint8).astype(np.uint32)
    code = raw[:-2] | raw[1:-1] << np.uint32(8) | raw[2:] << np.uint32(16)
    starts = np.cumsum([0, *(len(t) + 3 for t in texts[:-1])])
    return (code * np.uint32(2654435761)) >> np.uint32(32 - BINS_LOG2), starts


@dataclass
class Machine:
    """A linear separator: positive values speak for ``yes``."""

    yes: str
    no: str
    weights: np.ndarray
    bias: float


def fit_machine(x: np.ndarray, yes: np.ndarray, names: tuple[str, str], cost: float = 10.0, rounds: int = 150) -> Machine:
    """Squared-hinge support vector machine by accelerated gradient descent;
    both classes weigh the same.  The last column of ``x`` is 1 throughout."""
    y = np.where(yes, 1.0, -1.0).astype(np.float32)
    each = np.where(yes, 0.5 / max(1, yes.sum()), 0.5 / max(1, (~yes).sum())).astype(np.float32) * cost
    v = np.ones(x.shape[1], np.float32)
    for _ in range(15):  # the largest curvature sets the step
        v = x.T @ (each * (x @ v))
        v /= np.linalg.norm(v) + 1e-12
    step = 1 / (2.2 * float(v @ (x.T @ (each * (x @ v)))) + 0.01)
    w = last = np.zeros(x.shape[1], np.float32)
    for k in range(rounds):
        ahead = w + (k / (k + 3)) * (w - last)
        slack = np.maximum(0, 1 - y * (x @ ahead))
        last, w = w, ahead - step * (0.01 * ahead - 2 * (x.T @ (each * y * slack)))
    return Machine(*names, w[:-1], float(w[-1]))


@dataclass
class LanguageModel:
    families: dict[str, list[str]]
    between: list[Machine]
    within: dict[str, list[Machine]]

    def predict(self, texts: list[bytes]) -> tuple[list[str], list[float], list[bool]]:
        """Language and confidence of each text, and whether it has a letter."""
        letters = [bool(LETTER.search(t.decode("utf-8", "replace"))) for t in texts]
        if not self.families:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts), letters
        bins, starts = trigram_bins(texts)
        sizes = np.array([len(t) + 1 for t in texts])

        def vote(machines: list[Machine], choices: list[str]) -> tuple[np.ndarray, np.ndarray]:
            won, least = np.zeros((len(texts), len(choices))), np.full((len(texts), len(choices)), 9.0)
            for m in machines:
                value = np.add.reduceat(m.weights[bins], starts) * SCALE / sizes + m.bias
                for name, v in ((m.yes, value), (m.no, -value)):
                    won[:, choices.index(name)] += (v > 0) + 1e-3 * np.tanh(v)
                    least[:, choices.index(name)] = np.minimum(least[:, choices.index(name)], v)
            best = won.argmax(axis=1)
            return best, least[np.arange(len(texts)), best]

        names = list(self.families)
        family, margin = vote(self.between, names)
        lang = np.empty(len(texts), object)
        for i, name in enumerate(names):
            if (own := family == i).any():
                best, inner = vote(self.within[name], self.families[name])
                lang[own] = np.array(self.families[name], object)[best[own]]
                margin[own] = np.minimum(margin[own], inner[own])
        sure = 1 / (1 + np.exp(-3 * np.clip(margin, -9, 9)))
        without = ~np.array(letters, bool)
        lang[without], sure[without] = UNDETERMINED, 0.0
        return lang.tolist(), sure.tolist(), letters


SCALE = 30.0


def _features(texts: list[bytes]) -> list[pa.Array]:
    bins, starts = trigram_bins(texts)
    rows = [np.unique(x, return_counts=True) for x in np.split(bins, starts[1:])]
    return [pa.array([k.astype("<u4").tobytes() for k, _ in rows]),
            pa.array([(n * SCALE / (len(t) + 1)).astype("<f4").tobytes() for (_, n), t in zip(rows, texts)])]


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          per_language: int = 1000) -> LanguageModel:
    """Fit on about ``per_language`` rows of each language, chosen by a hash of the id.

    Rows without text or language are not used.  What reaches the driver is a
    row of trigram counts per chosen text, whatever the text's length.
    """
    rows = labelled.where(labelled[text_col].isNotNull() & labelled[lang_col].isNotNull()).select(
        F.struct(labelled[id_col].alias("id"), labelled[lang_col].alias("lang")).alias("key"), labelled[text_col].alias("text"))
    sizes = {r[0]: r[1] for r in rows.groupBy("key.lang").count().collect()}
    if not sizes:
        return LanguageModel({}, [], {})
    share = F.pmod(F.xxhash64("key.id"), F.lit(1_000_000)) / 1e6
    wanted = F.lit(False)
    for lang, n in sizes.items():
        wanted |= (F.col("key.lang") == lang) & (share < per_language / n)
    found = map_texts(rows.where(wanted), "key", "text", _features, "bins binary, counts binary").select(
        "key.lang", "bins", "counts").collect()
    lang = np.array([r.lang for r in found], object)
    family_of = {x: f for f, own in FAMILIES.items() for x in own}
    families: dict[str, list[str]] = {}
    for name in sorted(set(lang)):
        families.setdefault(family_of.get(name, name), []).append(name)
    family = np.array([family_of.get(x, x) for x in lang], object)

    def matrix(rows: np.ndarray) -> np.ndarray:
        """Counts of the given rows; only one machine's rows are spread out at a time."""
        x = np.zeros((len(rows), (1 << BINS_LOG2) + 1), np.float32)
        x[:, -1] = 1
        for own, i in zip(x, rows):
            own[np.frombuffer(found[i].bins, "<u4")] = np.frombuffer(found[i].counts, "<f4")
        return x

    def pairs(labels: np.ndarray, names: list[str]) -> list[Machine]:
        return [fit_machine(matrix(own), labels[own] == a, (a, b))
                for a, b in combinations(names, 2) for own in [np.flatnonzero((labels == a) | (labels == b))]]

    return LanguageModel(families, pairs(family, list(families)), {f: pairs(lang, own) for f, own in families.items()})


def identify(df: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predicted language (``lang_pred``), confidence (``score``, 0 to 1) and
    ``has_letters`` of every whole text.  A null text, or one without a letter,
    is ``und`` with 0; so is every text if the model knows no language."""
    return map_texts(df, id_col, text_col, lambda texts: [pa.array(c) for c in model.predict(texts)],
                     "lang_pred string, score double, has_letters boolean")


def fold(id_col: Column, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(id_col.cast("string").cast("binary")) % folds
