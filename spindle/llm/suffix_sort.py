"""Deep-shallow sorting of text suffixes, in numpy.

Suffixes are first sorted by multikey quicksort, eight bytes at a time, to a
shallow depth.  Groups that still share a prefix there are ordered by blind
tries: a node skips all bytes that its suffixes have in common, and branches at
the first eight bytes in which one of them differs from the group's first.
"""

from __future__ import annotations

import numpy as np

STEP = 8
SHALLOW_BYTES = 24


def eight_bytes(raw: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as numbers that sort like them."""
    padded = np.concatenate([raw, np.zeros(STEP, np.uint8)])
    out = np.zeros(len(raw), np.uint64)
    for k in range(STEP):
        out = (out << np.uint64(8)) | padded[k:k + len(raw)]
    return out


def _split(words: np.ndarray, starts: np.ndarray, group: np.ndarray, depth: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Sort each group by the eight bytes at ``depth``; drop suffixes left alone.

    Returns positions in ``starts``, and for each the number of its new group."""
    word = words[starts + depth]
    order = np.lexsort((word, group))
    word, group = word[order], group[order]
    first = np.concatenate([[True], (word[1:] != word[:-1]) | (group[1:] != group[:-1])])
    alone = first & np.concatenate([first[1:], [True]])
    return order[~alone], (np.cumsum(first) - 1)[~alone]


def repeated(raw: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix shares its first ``length`` bytes with another one.

    ``length`` is a multiple of eight, and ``raw`` holds so many bytes from
    every start on.
    """
    out = np.zeros(len(starts), bool)
    if len(starts) < 2:
        return out
    words = eight_bytes(raw)
    at, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in range(0, min(SHALLOW_BYTES, length), STEP):
        kept, group = _split(words, starts[at], group, depth)
        at = at[kept]
        if not len(at):
            return out
    depth = np.full(len(at), min(SHALLOW_BYTES, length))
    while len(at):
        # The node's depth: the least prefix that a member shares with the first.
        new = np.concatenate([[True], group[1:] != group[:-1]])
        heads = np.flatnonzero(new)
        size = np.diff(np.concatenate([heads, [len(at)]]))
        head = np.repeat(starts[at[heads]], size)
        shared, alike = depth.copy(), np.arange(len(at))
        while len(alike):
            alike = alike[shared[alike] < length]
            same = words[starts[at[alike]] + shared[alike]] == words[head[alike] + shared[alike]]
            alike = alike[same]
            shared[alike] += STEP
        depth = np.repeat(np.minimum.reduceat(shared, heads), size)
        out[at[depth >= length]] = True
        open_ = depth < length
        at, group, depth = at[open_], group[open_], depth[open_]
        if len(at):
            kept, group = _split(words, starts[at], group, depth)
            at, depth = at[kept], depth[kept] + STEP
    return out
