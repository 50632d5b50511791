"""Sorting suffixes by induction, with queues that overflow to disk.

Suffixes that start a rising stretch of the text (here: seeds) are ranked first,
by naming the stretches and doubling their length until all differ or ``depth``
is covered. Every other suffix is then put in order from its successor: one pass
over growing bytes for falling suffixes, one over shrinking bytes for rising
ones. Both passes take suffixes from one queue per byte. A suffix arrives there
in order, so a queue is a plain file that is written at one end and read at the
other. Each entry carries its common-prefix length with the entry before it.
"""

from __future__ import annotations

import tempfile

import numpy as np

ENTRY = np.dtype([("at", np.int64), ("common", np.int32)])


class SpillQueue:
    """First-in first-out entries; beyond ``limit`` waiting ones, the rest wait on disk."""

    def __init__(self, limit: int):
        self.limit, self.held, self.parts = limit, 0, []
        self.file, self.read, self.written = None, 0, 0

    def push(self, at: np.ndarray, common: np.ndarray) -> None:
        entries = np.empty(len(at), ENTRY)
        entries["at"], entries["common"] = at, common
        if self.written == self.read and self.held + len(entries) <= self.limit:
            self.parts.append(entries)
            self.held += len(entries)
            return
        if self.file is None:
            self.file = tempfile.TemporaryFile()
        self.file.seek(self.written)
        self.file.write(entries.tobytes())
        self.written += entries.nbytes

    def pop(self) -> np.ndarray | None:
        """The next entries in order, or None when nothing waits."""
        if self.parts:
            taken = np.concatenate(self.parts)
            self.parts, self.held = [], 0
            return taken
        if self.read == self.written:
            if self.file is not None:
                self.file.close()
                self.file, self.read, self.written = None, 0, 0
            return None
        self.file.seek(self.read)
        data = self.file.read(min(self.limit * ENTRY.itemsize, self.written - self.read))
        self.read += len(data)
        return np.frombuffer(data, ENTRY)


def rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it; the end counts as smallest."""
    change = np.flatnonzero(np.diff(text.astype(np.int16)))
    ends = np.append(change, len(text) - 1)
    up = np.append(text[change + 1] > text[change], False)
    return np.repeat(up, np.diff(ends, prepend=-1))


def common_prefix(text: np.ndarray, a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
    """Length of the common prefix of suffixes ``a[i]`` and ``b[i]``, up to ``depth``."""
    result = np.zeros(len(a), np.int32)
    padded = np.concatenate([text, np.zeros(depth + 8, np.uint8)])
    words = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    open_ = np.arange(len(a))
    for k in range(0, depth, 8):
        x = words[a[open_] + k] ^ words[b[open_] + k]
        low = x & (~x + np.uint64(1))
        differs = x != 0
        result[open_] = k + np.where(differs, np.log2(np.where(differs, low, 1).astype(np.float64)).astype(np.int32) // 8, 8)
        open_ = open_[~differs]
        if not len(open_):
            break
    return np.minimum(result, np.minimum(depth, len(text) - np.maximum(a, b)))


def names_of(keys: list[np.ndarray]) -> np.ndarray:
    """Replace tuples, given as columns, by their dense ranks."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for k in keys:
        s = k[order]
        new[1:] |= s[1:] != s[:-1]
    names = np.empty(len(order), np.int64)
    names[order] = np.cumsum(new)
    return names


def ranked_seeds(text: np.ndarray, seeds: np.ndarray, depth: int) -> np.ndarray:
    """The seeds in the order of their suffixes, exact to ``depth`` bytes."""
    padded = np.concatenate([text, np.zeros(16, np.uint8)])
    words = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
    limits = np.append(seeds[1:] + 1, len(text))
    # A stretch runs to the first byte of the next one, from where the text rises. A
    # longer stretch with the same bytes falls there, so it is smaller: pad with ones.
    # The last stretch meets the end of the text, which is smaller than any byte.
    ones = np.uint64(0xFFFFFFFFFFFFFFFF)
    padding = np.full(len(seeds), ones)
    padding[-1] = 0
    at, open_, names = seeds.copy(), np.arange(len(seeds)), np.zeros(len(seeds), np.int64)
    while len(open_):
        left = np.minimum(limits[open_] - at[open_], 8).astype(np.uint64)
        outside = np.where(left < 8, ones >> (np.uint64(8) * np.minimum(left, np.uint64(7))), np.uint64(0))
        column = padding.copy()
        column[open_] = words[at[open_]].astype(np.uint64) & ~outside | padding[open_] & outside
        names = names_of([names, column])
        at[open_] += 8
        open_ = open_[(limits[open_] > at[open_]) & (at[open_] - seeds[open_] < depth)]
    reach = 1
    while True:
        following = np.minimum(np.arange(len(seeds)) + reach, len(seeds))
        covered = np.append(seeds, len(text) + depth)[following] - seeds
        order = np.argsort(names, kind="stable")
        tied = np.zeros(len(seeds), bool)
        same = names[order][1:] == names[order][:-1]
        tied[order[1:][same]] = tied[order[:-1][same]] = True
        if not (tied & (covered < depth)).any():
            return order
        names = names_of([names, np.append(names + 1, 0)[following]])
        reach *= 2


def sorted_suffixes(text: np.ndarray, depth: int, queue_entries: int = 1 << 20):
    """Yield ``(starts, common)`` in suffix order, exact to ``depth`` bytes.

    ``text`` is an array of bytes. ``common`` is the length, up to ``depth``, of the
    prefix that a suffix shares with the one before it in that order. Suffixes
    that agree to ``depth`` may come in any order. Only the text, its types and
    the seeds are held whole; what waits for its turn lies in disk-backed queues.
    """
    if not len(text):
        return
    up = rising(text)
    seeds = np.flatnonzero(up[1:] & ~up[:-1]) + 1
    order = seeds[ranked_seeds(text, seeds, depth)] if len(seeds) else seeds
    between = np.zeros(len(order), np.int32)
    if len(order) > 1:
        between[1:] = common_prefix(text, order[1:], order[:-1], depth)
    seed_ends = np.searchsorted(text[order], np.arange(257))

    falling_done = [SpillQueue(queue_entries) for _ in range(256)]
    waiting = [SpillQueue(queue_entries) for _ in range(256)]
    gap, last = np.full(256, depth, np.int32), np.full(256, -1, np.int64)

    def hand_on(at: np.ndarray, common: np.ndarray, kind: bool) -> None:
        """Queue the predecessors, of the given kind, of suffixes that come next in order."""
        before = np.where(at > 0, at - 1, 0)
        chosen = np.flatnonzero((at > 0) & (up[before] == kind))
        letters = text[before[chosen]]
        whole = np.minimum(gap, common.min())
        for c in np.flatnonzero(np.bincount(letters, minlength=256)):
            spots = chosen[letters == c]
            least = np.minimum.reduceat(common[: spots[-1] + 1], np.concatenate([[0], spots[:-1] + 1]))
            least[0] = min(least[0], gap[c])
            shared = np.minimum(least + 1, depth)
            if last[c] < 0:
                shared[0] = 0
            waiting[c].push(before[spots], shared)
            last[c] = before[spots[-1]]
            whole[c] = common[spots[-1] + 1 :].min(initial=depth)
        gap[:] = whole

    # Falling suffixes, smallest first. The last suffix follows the empty one.
    waiting[text[-1]].push(np.array([len(text) - 1]), np.array([0]))
    last[text[-1]], gap[text[-1]] = len(text) - 1, 0
    for c in range(256):
        tail = -1
        while (part := waiting[c].pop()) is not None:
            falling_done[c].push(part["at"], part["common"])
            tail = part["at"][-1]
            hand_on(part["at"], part["common"], False)
        own = slice(seed_ends[c], seed_ends[c + 1])
        if own.stop > own.start:
            common = between[own].copy()
            common[0] = common_prefix(text, np.array([tail]), order[own][:1], depth)[0] if tail >= 0 else 0
            hand_on(order[own], common, False)

    # Rising suffixes, greatest first; within a byte they follow the falling ones.
    gap[:], last[:] = depth, -1
    for c in range(255, -1, -1):
        tail = -1
        while (part := waiting[c].pop()) is not None:
            yield part["at"], part["common"]
            tail = part["at"][-1]
            hand_on(part["at"], part["common"], True)
        parts = []
        while (part := falling_done[c].pop()) is not None:
            parts.append(part)
        if parts:
            done = np.concatenate(parts)[::-1]
            common = np.roll(done["common"], 1)
            common[0] = common_prefix(text, np.array([tail]), done["at"][:1], depth)[0] if tail >= 0 else 0
            yield done["at"], common
            hand_on(done["at"], common, True)
