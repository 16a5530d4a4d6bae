"""Sets of word shingles of texts, as 64-bit hashes, and their MinHash signatures."""

from __future__ import annotations

import numpy as np

WORDS = 5
HASHES, BANDS = 168, 28
#: ASCII letters in lower case, all other bytes as they are.
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

_rng = np.random.default_rng(20240229)
BYTE_VALUE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15
FACTORS = _rng.integers(1, 1 << 32, (HASHES, 1), dtype=np.uint32) | np.uint32(1)
SHIFTS = _rng.integers(1, 1 << 32, (HASHES, 1), dtype=np.uint32)
BAND_FACTORS = _rng.integers(1, 1 << 63, (BANDS, HASHES // BANDS), dtype=np.uint64) | np.uint64(1)


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base % (1 << 64), np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread a hash's information over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


class RollingHash:
    """Hashes of any stretch of a byte string, from its running polynomial."""

    _up, _down = powers(BASE, 1), powers(pow(BASE, -1, 1 << 64), 1)

    def __init__(self, raw: np.ndarray):
        cls = RollingHash
        if len(cls._up) < len(raw):
            size = max(len(raw), 3 << 19)
            cls._up, cls._down = powers(BASE, size), powers(pow(BASE, -1, 1 << 64), size)
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(BYTE_VALUE[raw] * cls._up[:len(raw)], out=self.sums[1:])

    def of(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[first]) * RollingHash._down[first])


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of five words; of all its words
    if there are fewer; empty without words.  Words are split at ASCII white
    space and compared in ASCII lower case."""
    plain = [b" ".join(t.translate(LOWER).split()) for t in texts]
    raw = np.frombuffer(b" ".join([*plain, b""]), np.uint8)
    if not len(raw):
        return [np.zeros(0, np.uint64) for _ in texts]
    ends = np.flatnonzero(raw == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    hashes = RollingHash(raw)
    text_ends = np.cumsum([len(p) + 1 for p in plain]) - 1
    last = np.searchsorted(ends, text_ends)
    out = []
    whole = hashes.of(starts[:-WORDS + 1], ends[WORDS - 1:]) if len(ends) >= WORDS else None
    first = 0
    for p, end in zip(plain, last.tolist()):
        n = end + 1 - first
        if not p:
            out.append(np.zeros(0, np.uint64))
        elif n < WORDS:
            out.append(hashes.of(starts[first:first + 1], ends[end:end + 1]))
        else:
            h = np.sort(whole[first:first + n - WORDS + 1])
            out.append(h[np.concatenate([[True], h[1:] != h[:-1]])])
        first = end + 1
    return out


def signature(shingles: np.ndarray) -> np.ndarray:
    """Least value of each of the hash functions over a non-empty set."""
    low = shingles.astype(np.uint32)
    return np.min([((low[i:i + 2048] ^ SHIFTS) * FACTORS).min(axis=1) for i in range(0, len(low), 2048)], axis=0)


def band_keys(sig: np.ndarray) -> np.ndarray:
    """A key for each band of a signature; equal bands at the same place share it."""
    return mixed((sig.reshape(BANDS, -1).astype(np.uint64) * BAND_FACTORS).sum(axis=1, dtype=np.uint64)).view(np.int64)
