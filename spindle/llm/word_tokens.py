"""Encoding with a tokenizer that drops white space, each distinct word once.

Such a tokenizer never joins text across white space.  The library takes several
times as long for a call as for the byte pairs themselves, so texts of common
Latin letters and signs are cut by the tokenizer's own pattern here, and each
distinct piece is looked up once.  Words with other characters are left to the
library.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Callable
from functools import lru_cache

from tokenizers import Tokenizer

from spindle.llm.bpe import byte_signs

#: The settings of a tokenizer whose words can be cut here: composed, lower-case
#: text, cut into contractions, runs of letters, single digits and runs of signs.
NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: White space, printable ASCII and accented Latin letters, and PATTERN for them in lower case.
COMMON = re.compile(r"[ \t\n\x0b\f\r!-~À-ÖØ-öø-ÿ]*")
PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^ \t\n\x0b\f\ra-zß-öø-ÿ0-9]+")
#: Distinct pieces, and words with other characters, whose ids a Python worker keeps.
KEPT_PIECES, KEPT_WORDS = 600_000, 100_000


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Known(dict):
    """Values that are worked out when first asked for."""

    def __init__(self, work: Callable):
        super().__init__()
        self.work = work

    def __missing__(self, key):
        value = self[key] = self.work(key)
        return value


class WordEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        rules = json.loads(spec)
        splits = (rules["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        if (rules["normalizer"] or {}).get("normalizers") != NORMALIZERS or splits[0].get("pattern") != {"Regex": PATTERN}:
            raise ValueError("this tokenizer does not cut lower-case text at white space; encode with spindle.llm.bpe")
        self.special = [t["content"] for t in rules["added_tokens"]]
        self.signs = byte_signs()
        self.pieces, self.words = Known(self._piece), Known(self._word)

    def _piece(self, piece: str) -> bytes:
        text = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.signs)
        return _packed([t.id for t in self.tokenizer.model.tokenize(text)])

    def _is_common(self, text: str) -> bool:
        return COMMON.fullmatch(text) is not None and not any(s in text for s in self.special)

    def _common(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(text.lower())))

    def _word(self, word: bytes) -> bytes:
        text = word.decode("utf-8")
        return self._common(text) if self._is_common(text) else _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, raw: bytes) -> bytes:
        if len(self.pieces) > KEPT_PIECES:
            self.pieces.clear()
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        text = raw.decode("utf-8")
        return self._common(text) if self._is_common(text) else b"".join(map(self.words.__getitem__, raw.split()))


@lru_cache(maxsize=2)
def word_encoder(spec: str) -> WordEncoder:
    return WordEncoder(spec)
