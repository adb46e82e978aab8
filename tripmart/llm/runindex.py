"""Repeated passages found with a run-length compressed Burrows-Wheeler transform.

In a repetitive text the transform has few runs.  How far a position matches the
suffix sorted before it need only be measured where a run begins; within a
run each next position matches one byte less.
"""

from __future__ import annotations

import numpy as np

DEPTH = 256


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Positions sorted by all the bytes that follow."""
    size = len(text)
    padded = np.r_[text, np.zeros(8, np.uint8)]
    packed = np.zeros(size, np.uint64)
    for i in range(8):
        packed = packed << np.uint64(8) | padded[i:size + i].astype(np.uint64)
    rank = np.unique(packed, return_inverse=True)[1].astype(np.int64)
    at, bits, width = np.arange(size), size.bit_length(), 8
    while width < size and rank.max(initial=0) + 1 < size:
        later = np.zeros(size, np.int64)
        later[:max(size - width, 0)] = rank[width:] + 1
        if 3 * bits < 64:
            # Sorting numbers that hold their position is several times faster than sorting positions by them.
            keys = np.sort((rank << bits | later) << bits | at)
            places = keys & (1 << bits) - 1
            keys >>= bits
            rank[places] = np.cumsum(np.r_[False, keys[1:] != keys[:-1]])
        else:
            rank = np.unique(rank * (size + 1) + later, return_inverse=True)[1]
        width *= 2
    return np.argsort(rank, kind="stable")


class RunIndex:
    """Runs of the transform of ``text``, with the text positions at which they begin."""

    def __init__(self, text: np.ndarray):
        self.text, self.order = text, suffix_order(text)
        letters = text[self.order - 1]
        self.heads = np.flatnonzero(np.r_[True, letters[1:] != letters[:-1]]) if len(text) else np.zeros(0, np.int64)

    def match_lengths(self, also: np.ndarray) -> np.ndarray:
        """How many bytes each position shares with the suffix sorted before it, ``DEPTH`` at most.

        Measured at run heads and at the positions ``also``, carried on from there.
        """
        size = len(self.text)
        before = np.full(size, -1)
        before[self.order[1:]] = self.order[:-1]
        sampled = np.zeros(size, bool)
        sampled[self.order[self.heads]] = True
        sampled[also] = True
        sampled[:1] = True
        at = np.flatnonzero(sampled)
        length, going = np.zeros(len(at), np.int64), np.flatnonzero(before[at] >= 0)
        padded = np.r_[self.text, np.arange(16) % 2 == 1].astype(np.uint8)
        while len(going):
            one, other = at[going] + length[going], before[at[going]] + length[going]
            same = (np.maximum(one, other) < size) & (length[going] < DEPTH)
            same[same] = padded[one[same]] == padded[other[same]]
            going = going[same]
            length[going] += 1
        last = np.cumsum(sampled) - 1
        return np.maximum(length[last] - (np.arange(size) - at[last]), 0)

    def repeats(self, length: int, starts: np.ndarray, inside: np.ndarray | None = None) -> np.ndarray:
        """Whether the ``length`` bytes at each position also begin at an earlier one; ``starts`` begin passages.

        Strings count as earlier ones only at positions marked ``inside``, if given.
        """
        if not len(self.text):
            return np.zeros(0, bool)
        first = np.flatnonzero(self.match_lengths(starts)[self.order] < length)
        order = self.order if inside is None else np.where(inside[self.order], self.order, len(self.text))
        repeated = np.ones(len(self.text) + 1, bool)
        repeated[np.minimum.reduceat(order, first)] = False
        return repeated[:-1]
