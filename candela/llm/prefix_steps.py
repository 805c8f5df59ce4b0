"""Token counts at every byte of many stretches of text, advanced side by side.

All stretches take a step of one byte at a time. A token that may end there began at one of the places whose
bytes so far lead through the vocabulary's tree of beginnings, so a step only touches those.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def spread(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``begin, begin + 1, ...`` of stretches of the given sizes, one stretch after the other."""
    places = np.repeat(begins - (np.cumsum(sizes) - sizes), sizes)
    return places + np.arange(len(places))


def _slots(keys: np.ndarray, bits: int, level: int = 0) -> np.ndarray:
    factor = np.random.default_rng(level).integers(1 << 62, 1 << 63, dtype=np.uint64) | np.uint64(1)
    return (keys.view(np.uint64) * factor >> np.uint64(64 - bits)).view(np.int64)


class KeyTable:
    """Whole numbers by 64-bit key, for arrays of keys. Keys that share a slot move to a further, smaller table."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, level: int = 0):
        self._level, self._bits = level, max(4, (len(keys) * 4).bit_length())
        slots, rows = _slots(keys, self._bits, level), np.arange(len(keys))
        owner = np.zeros(1 << self._bits, np.int64)
        owner[slots] = rows
        here = owner[slots] == rows
        self._keys, self._values = np.full(1 << self._bits, -1, np.int64), np.full(1 << self._bits, -1, np.int64)
        self._keys[slots[here]], self._values[slots[here]] = keys[here], values[here]
        self._further = None if here.all() else KeyTable(keys[~here], values[~here], level + 1)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for unknown ones."""
        slots = _slots(keys, self._bits, self._level)
        missing = np.flatnonzero(self._keys[slots] != keys)
        found = self._values[slots]
        found[missing] = -1 if self._further is None else self._further.get(keys[missing])
        return found


class PrefixSteps:
    """Counts tokens at every byte; ``apart(left, right)`` tells whether two tokens stay apart side by side."""

    PAIR_BITS = 20

    def __init__(self, tokens: dict[bytes, int], apart: Callable[[int, int], bool]):
        edges: dict[int, int] = {}
        ends = {}
        for token, number in tokens.items():
            node = 0
            for byte in token:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            ends[node] = number
        self._edges = KeyTable(np.array(list(edges), np.int64), np.array(list(edges.values()), np.int64))
        self._token = np.full(len(edges) + 1, -1, np.int64)
        self._token[list(ends)] = list(ends.values())
        self._apart = apart
        # The latest pair of tokens seen per slot, and whether it stays apart.
        self._pairs = np.full(1 << self.PAIR_BITS, -1, np.int64)
        self._answers = np.zeros(1 << self.PAIR_BITS, bool)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        slots = _slots(pairs, self.PAIR_BITS)
        answers = self._answers[slots]
        new = np.flatnonzero(self._pairs[slots] != pairs)
        if len(new):
            fresh, back = np.unique(pairs[new], return_inverse=True)
            learnt = np.array([self._apart(p >> 32, p & 0xFFFFFFFF) for p in fresh.tolist()], bool)
            answers[new] = learnt[back]
            slots = _slots(fresh, self.PAIR_BITS)
            self._pairs[slots], self._answers[slots] = fresh, learnt
        return answers

    def counts(self, text: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """For each byte of ``text``, the tokens from the beginning of its stretch up to and with it.

        The stretches ``text[begin : begin + size]`` cover the text; no token crosses from one to the next.
        """
        count, last = np.zeros(len(text), np.int64), np.zeros(len(text), np.int64)
        order = np.argsort(-sizes, kind="stable")
        lengths = np.arange(1, int(sizes.max(initial=0)) + 1)
        reached = np.searchsorted(-sizes[order], -lengths, "right")
        first = np.zeros(len(sizes), np.int64)
        row = start = node = np.zeros(0, np.int64)
        for size, n in zip(lengths.tolist(), reached.tolist()):
            going = sizes[row] >= size
            row = np.concatenate([row[going], order[:n]])
            start = np.concatenate([start[going], np.full(n, size - 1)])
            node = np.concatenate([node[going], np.zeros(n, np.int64)])
            node = self._edges.get(node << 8 | text[begins[row] + size - 1])
            alive = node >= 0
            row, start, node = row[alive], start[alive], node[alive]
            token = self._token[node]
            whole = token >= 0
            r, s, t = row[whole], start[whole], token[whole]
            while len(r):  # the longest token that can stand here is the last one
                place = np.arange(len(r))
                first[r[::-1]] = place[::-1]
                tried = np.flatnonzero(first[r] == place)
                at, before = begins[r[tried]] + size - 1, begins[r[tried]] + s[tried] - 1
                inner = s[tried] > 0
                fits = ~inner
                fits[inner] = self._stay_apart(last[before[inner]], t[tried][inner])
                last[at[fits]] = t[tried][fits]
                count[at[fits]] = np.where(inner, count[before], 0)[fits] + 1
                left = count[begins[r] + size - 1] == 0
                left[tried] = False
                r, s, t = r[left], s[left], t[left]
        if not count.all():
            raise ValueError("the vocabulary lacks a byte of the text")
        return count
