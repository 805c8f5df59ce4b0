"""Simple-8b coding: integers packed into 64-bit words by vectorised steps.

The top four bits of a word select how many integers it holds and how wide they are. Integers lie in
blocks that start on a word of their own, so any block can be decoded alone. An integer of more than
30 bits does not fit the shared widths; it escapes into a word of its own with 60 bits.
"""

from __future__ import annotations

import numpy as np

#: Per selector: integers in the word and bits for each. One integer of 60 bits is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPE = len(COUNTS) - 1
BLOCK = 256


def _fitting_selector(values: np.ndarray, room: np.ndarray) -> np.ndarray:
    """For a word that starts at each position: the selector that packs most integers into it."""
    width = np.zeros(len(values), np.uint8)
    rest = values.astype(np.uint64)
    for shift in (32, 16, 8, 4, 2, 1):
        high = rest >= np.uint64(1 << shift)
        width[high] += shift
        rest[high] >>= np.uint64(shift)
    width += 1
    chosen = np.full(len(values), ESCAPE, np.uint8)
    # The widest value among the next n integers, for growing n.
    widest, span = width.copy(), 1
    for selector in np.argsort(COUNTS, kind="stable"):
        n, bits = int(COUNTS[selector]), int(BITS[selector])
        if n == 1:
            continue
        while span < n:
            step = min(span, n - span)
            np.maximum(widest[:-step], widest[step:].copy(), out=widest[:-step])
            span += step
        chosen[(widest <= bits) & (room >= n)] = selector
    return chosen


def encode(values: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack consecutive blocks of ``sizes`` integers; returns the words and the words per block."""
    values = np.asarray(values, np.uint64)
    sizes = np.asarray(sizes, np.int64)
    if not len(values):
        return np.zeros(0, np.uint64), np.zeros(len(sizes), np.int64)
    ends = np.cumsum(sizes)
    selector = _fitting_selector(values, np.repeat(ends, sizes) - np.arange(len(values)))
    # Walk all blocks side by side, one word of each per step.
    at, blocks = (ends - sizes)[sizes > 0], np.flatnonzero(sizes)
    starts, owners = [], []
    while len(at):
        starts.append(at)
        owners.append(blocks)
        at = at + COUNTS[selector[at]]
        left = at < ends[blocks]
        at, blocks = at[left], blocks[left]
    start, owner = np.concatenate(starts), np.concatenate(owners)
    order = np.argsort(start)
    start, owner = start[order], owner[order]
    chosen = selector[start]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen):
        rows = np.flatnonzero(chosen == s)
        for i in range(COUNTS[s]):
            words[rows] |= values[start[rows] + i] << np.uint64(i * int(BITS[s]))
    return words, np.bincount(owner, minlength=len(sizes))


def counts(words: np.ndarray) -> np.ndarray:
    """How many integers each word holds."""
    return COUNTS[(words >> np.uint64(60)).astype(np.int64)]


def decode(words: np.ndarray) -> np.ndarray:
    """The integers of any run of whole blocks."""
    words = np.asarray(words, np.uint64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    held = COUNTS[selector]
    begin = np.cumsum(held) - held
    out = np.zeros(int(held.sum()), np.uint64)
    for s in np.unique(selector):
        rows = np.flatnonzero(selector == s)
        mask = np.uint64((1 << int(BITS[s])) - 1)
        for i in range(COUNTS[s]):
            out[begin[rows] + i] = (words[rows] >> np.uint64(i * int(BITS[s]))) & mask
    return out
