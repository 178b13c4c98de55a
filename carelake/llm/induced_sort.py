"""Suffix sorting of one shard by induction, with queues that go to disk.

Suffixes whose first letter is larger than their second follow from the order
of the suffixes after them, and so do the others in the opposite direction, once
every local minimum is in place.  One queue for each first letter holds the
suffixes that are already known to belong there, in order, so the queues
together are a priority queue; they are worked off a whole front at a time and
move to a temporary file when they outgrow their share of memory.
"""

from __future__ import annotations

import tempfile

import numpy as np


class Queues:
    """Arrays queued by letter; beyond ``limit`` entries they are kept in a file that goes with the object."""

    def __init__(self, letters: int, limit: int):
        self.parts = [[] for _ in range(letters)]
        self.limit, self.held, self.file = limit, 0, None

    def push(self, letters: np.ndarray, values: np.ndarray) -> None:
        """Queue each value under its letter, in the order given."""
        order = np.argsort(letters, kind="stable")
        letters, values = letters[order], values[order]
        cuts = np.flatnonzero(np.diff(letters)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(letters)]):
            if a < b:
                self.parts[letters[a]].append(self._kept(values[a:b]))

    def _kept(self, values: np.ndarray) -> np.ndarray | tuple[int, int]:
        if self.held + len(values) <= self.limit:
            self.held += len(values)
            return values
        self.file = self.file or tempfile.TemporaryFile()
        place = self.file.seek(0, 2)
        self.file.write(values.tobytes())
        return place, len(values)

    def take(self, letter: int) -> np.ndarray:
        found, out = self.parts[letter], [np.zeros(0, np.int64)]
        for part in found:
            if isinstance(part, tuple):
                self.file.seek(part[0])
                out.append(np.frombuffer(self.file.read(8 * part[1]), np.int64))
            else:
                self.held -= len(part)
                out.append(part)
        self.parts[letter] = []
        return np.concatenate(out)


def _induce(text: np.ndarray, small: np.ndarray, minima: np.ndarray, letters: int, limit: int) -> np.ndarray:
    """The order of all suffixes from that of the local minima (sorted within each first letter)."""
    cuts = np.searchsorted(text[minima], np.arange(letters + 1))
    larger, queues = [], Queues(letters, limit)
    for c in range(letters):
        front, done = queues.take(c), []
        seeds = minima[cuts[c] : cuts[c + 1]]
        while len(front):
            done.append(front)
            before = front[front > 0] - 1
            before = before[~small[before]]
            same = text[before] == c
            queues.push(text[before[~same]], before[~same])
            front = before[same]
        before = seeds[seeds > 0] - 1
        before = before[~small[before]]
        queues.push(text[before], before)
        larger.append(np.concatenate(done) if done else front)
    out, queues = [], Queues(letters, limit)
    for c in range(letters - 1, -1, -1):  # from the largest down; each array is in descending order
        front, done = queues.take(c), []
        while len(front):
            done.append(front)
            before = front[front > 0] - 1
            before = before[small[before]]
            same = text[before] == c
            queues.push(text[before[~same]], before[~same])
            front = before[same]
        above = larger[c][::-1]
        before = above[above > 0] - 1
        before = before[small[before]]
        queues.push(text[before], before)
        out += [*done, above]
    return np.append(np.concatenate(out), len(text) - 1)[::-1]  # nothing follows the end, so nothing leads to it


def suffix_array(text: np.ndarray, limit: int = 1 << 24) -> np.ndarray:
    """Starts of all suffixes of ``text`` in order.

    ``text`` holds small whole numbers and ends with its only 0.  ``limit`` bounds
    the entries that the queues keep in memory.
    """
    n, letters = len(text), int(text.max()) + 1
    if n == 1:
        return np.zeros(1, np.int64)
    rising = text[:-1] < text[1:]
    change = np.append(np.flatnonzero(text[:-1] != text[1:]), n - 1)
    small = np.append(rising[np.minimum(change[np.searchsorted(change, np.arange(n - 1))], n - 2)], True)
    minima = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    # Order the pieces between minima by a first induction, then name them.
    first = _induce(text, small, minima[np.argsort(text[minima], kind="stable")], letters, limit)
    is_minimum = np.zeros(n, bool)
    is_minimum[minima] = True
    ordered = first[is_minimum[first]]
    ends = np.append(minima[1:], n - 1)
    length = ends[np.searchsorted(minima, ordered)] - ordered + 1
    equal = np.append(False, length[1:] == length[:-1])
    where, k = np.flatnonzero(equal), 0
    while len(where):  # neighbours of equal length, compared letter by letter
        same = text[ordered[where] + k] == text[ordered[where - 1] + k]
        equal[where[~same]] = False
        k += 1
        where = where[same & (k < length[where])]
    rank = np.zeros(n + 1, np.int64)
    rank[ordered] = np.cumsum(~equal)
    # The rest of their order: double the number of pieces compared until all differ.
    names, step = rank[minima], 1
    while names.max(initial=0) < len(names):
        after = np.append(names[step:], np.zeros(min(step, len(names)), np.int64))[: len(names)]
        key = names * (len(names) + 1) + after
        order = np.argsort(key, kind="stable")
        names[order] = np.cumsum(np.append(True, np.diff(key[order]) != 0))
        step *= 2
    seeds = minima[np.argsort(names, kind="stable")]
    return _induce(text, small, seeds, letters, limit)


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each start in ``order``, the bytes that ``data`` shares there with the one before it, up to ``most``."""
    padded = np.concatenate([data.astype(np.uint8), np.zeros(most + 8, np.uint8)])
    eights = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    out = np.zeros(len(order), np.int64)
    where = np.arange(1, len(order))
    for k in range(0, most, 8):
        if not len(where):
            break
        apart = eights[order[where] + k] ^ eights[order[where - 1] + k]
        lowest = apart & (~apart + np.uint64(1))
        out[where] = k + np.where(apart == 0, 8, np.log2(np.maximum(lowest, 1)).astype(np.int64) // 8)
        where = where[apart == 0]
    room = len(data) - order
    room[1:] = np.minimum(room[1:], room[:-1])
    return np.minimum(np.minimum(out, most), room)
