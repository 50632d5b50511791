"""Simple-8b coding of token ids, packed and read in whole arrays.

A 64-bit word holds a selector in its upper 4 bits and, below, as many ids of equal
width as fit in 60 bits; the last selector is the escape for a single id of any
width. Ids are coded in blocks of ``BLOCK``. Every block begins with a new word, and
the offsets of the blocks let all blocks be coded and decoded side by side.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
#: Ids in a word and bits for each, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code ids; returns the words and the index of each block's first word."""
    blocks = -(-len(ids) // BLOCK)
    if not blocks:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32)
    values = np.zeros((blocks, BLOCK + 60), np.uint64)
    padded = np.zeros(blocks * BLOCK, np.uint64)
    padded[: len(ids)] = ids
    values[:, :BLOCK] = padded.reshape(blocks, BLOCK)
    widest = np.frexp(values.astype(np.float64))[1].astype(np.int8).ravel()
    best, reach = np.full(values.size, len(COUNTS) - 1, np.int8), 1
    for selector in range(len(COUNTS) - 2, -1, -1):
        # The widest of n ids is the wider one of two overlapping shorter stretches.
        more = int(COUNTS[selector]) - reach
        widest = np.maximum(widest[: len(widest) - more], widest[more:])
        reach += more
        np.copyto(best[: len(widest)], selector, where=widest <= WIDTHS[selector])
    best = best.reshape(values.shape)
    sizes = np.full(blocks, BLOCK)
    sizes[-1] = len(ids) - BLOCK * (blocks - 1)
    at, lanes, taken = np.zeros(blocks, np.int64), np.arange(blocks), []
    while len(lanes):
        chosen = best[lanes, at[lanes]]
        taken.append((lanes, at[lanes], chosen))
        at[lanes] += COUNTS[chosen]
        lanes = lanes[at[lanes] < sizes[lanes]]
    lane, start, selector = (np.concatenate(x) for x in zip(*taken, strict=True))
    order = np.argsort(lane, kind="stable")
    lane, start, selector = lane[order], start[order], selector[order]
    words = selector.astype(np.uint64) << np.uint64(60)
    flat = values.ravel()
    first = lane * values.shape[1] + start
    for s in np.unique(selector):
        own = np.flatnonzero(selector == s)
        for j in range(COUNTS[s]):
            words[own] |= flat[first[own] + j] << np.uint64(j * WIDTHS[s])
    return words, np.searchsorted(lane, np.arange(blocks)).astype(np.int32)


def unpack(words: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids in ``words``, whose blocks begin at ``offsets``."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    before = np.cumsum(counts) - counts
    lane = np.repeat(np.arange(len(offsets)), np.diff(np.append(offsets, len(words))))
    within = before - before[offsets][lane] if len(words) else before
    ids = np.zeros((len(offsets), BLOCK + 60), np.uint32)
    flat, first = ids.ravel(), lane * ids.shape[1] + within
    for s in np.unique(selector):
        own = selector == s
        spots, coded, mask = first[own], words[own], np.uint64((1 << int(WIDTHS[s])) - 1)
        for j in range(COUNTS[s]):
            flat[spots + j] = (coded >> np.uint64(j * WIDTHS[s])) & mask
    return ids[:, :BLOCK].ravel()[:n]
