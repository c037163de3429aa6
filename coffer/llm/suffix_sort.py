"""Sort all suffixes of a text by external induced sorting.

A suffix is smaller (S) or larger (L) than the one after it. Once the suffixes
at the start of each S run are in order, all L suffixes follow from them in one
ascending scan and all S suffixes in one descending scan: the scanned suffix
hands the one before it to a priority queue. The S runs are ordered by naming
the substrings between their starts and sorting the text of names in the same
way, until it is short enough to be sorted in memory. Queued tuples carry a common-prefix length, so the result says how much
neighbouring suffixes share.

The queues take and return whole arrays and move to disk beyond a fixed size.
Memory then holds the text and a few bytes for each character.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator

import numpy as np

from coffer.llm.rolling_hash import rolling_hashes

#: Bytes of tuples that a queue holds in memory before it moves them to disk.
QUEUE_MEMORY = 64 << 20
#: Texts of names up to this length are sorted in memory.
MEMORY_NAMES = 1 << 21
_FAR = np.iinfo(np.int32).max
Batch = tuple[np.ndarray, np.ndarray]  # positions, shared


class SuffixQueue:
    """Rows of four int32 (key, position, shared, next key), taken by ascending ranges of keys and in order of arrival.

    The file behind it has no name and belongs to one task, like Spark's own spill files.
    """

    def __init__(self, n_keys: int):
        self.shift = max((n_keys - 1).bit_length() - 10, 0)
        self.parts: list[list[np.ndarray | tuple[int, int]]] = [[] for _ in range(((n_keys - 1) >> self.shift) + 1)]
        self.held, self.file = 0, None

    def push(self, rows: np.ndarray) -> None:
        part = (rows[:, 0] >> self.shift).astype(np.uint16)
        if len(part) > 1 and (part[1:] < part[:-1]).any():
            order = np.argsort(part, kind="stable")
            part, rows = part[order], rows[order]
        edges = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(part)]
        for a, b in zip(edges, edges[1:]):
            if a < b:
                self.parts[part[a]].append(rows[a:b])
        self.held += rows.nbytes
        if self.held > QUEUE_MEMORY:
            self._spill()

    def _spill(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        for part in self.parts:
            held = [i for i, piece in enumerate(part) if isinstance(piece, np.ndarray)]
            if held:  # pieces in memory are always the latest ones
                rows = np.concatenate(part[held[0]:])
                part[held[0]:] = [(self.file.seek(0, 2), len(rows))]
                self.file.write(rows.tobytes())
        self.held = 0

    def take(self, part: int) -> np.ndarray:
        """All rows of one range of keys, sorted by key."""
        pieces, self.parts[part] = self.parts[part], []
        if not pieces:
            return np.empty((0, 4), np.int32)
        read = []
        for piece in pieces:
            if isinstance(piece, tuple):
                self.file.seek(piece[0])
                piece = np.frombuffer(self.file.read(piece[1] * 16), np.int32).reshape(-1, 4)
            else:
                self.held -= piece.nbytes
            read.append(piece)
        return self.sort(np.concatenate(read))

    def sort(self, rows: np.ndarray) -> np.ndarray:
        if not self.shift:
            return rows
        low = rows[:, 0] & ((1 << self.shift) - 1)
        return rows[np.argsort(low.astype(np.uint16) if self.shift <= 16 else low, kind="stable")]


def _range_minimum(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Smallest of ``values[first..last]`` for each pair; far if the range is empty."""
    result = np.full(len(first), _FAR, np.int32)
    level = np.frexp(np.maximum(last - first + 1, 0))[1] - 1
    for k in range(int(level.max(initial=-1)) + 1):
        at = np.flatnonzero(level == k)
        result[at] = np.minimum(values[first[at]], values[last[at] - (1 << k) + 1])
        values = np.minimum(values[:-(1 << k)], values[1 << k:])
    return result


def _induce(chars: np.ndarray, n_chars: int, induced: np.ndarray, seeds: Iterable[Batch], runs: np.ndarray | None) -> Iterator[Batch]:
    """Scan seeds and induced suffixes in ascending order of ``chars``; yields positions and what each shares with the one before.

    ``induced`` marks the suffixes to be found from their successors. They
    come before the seeds that start with the same character. ``runs`` has
    the length of the run of equal characters from each position on; without
    it nothing is known of shared prefixes.
    """
    queue = SuffixQueue(2 * n_chars)
    found_as = np.where(induced, 2 * chars, 2 * n_chars).astype(np.int32)

    def rows(keys: np.ndarray, positions: np.ndarray, shared: np.ndarray) -> np.ndarray:
        table = np.empty((len(positions), 4), np.int32)
        table[:, 0], table[:, 1], table[:, 2] = keys, positions, shared
        table[:, 3] = found_as[positions - 1]  # -1 is the end mark, which is never induced
        return table

    for positions, shared in seeds:
        queue.push(rows(2 * chars[positions] + 1, positions, shared))
    since = np.full(n_chars, _FAR, np.int32)  # least shared since a suffix with that character was queued
    last = np.array([-2, 0], np.int32)
    for part in range(len(queue.parts)):
        front = queue.take(part)
        while len(front):
            # Take suffixes up to the first that one still to be queued would precede.
            late = front[1:, 0] > np.minimum.accumulate(front[:-1, 3])
            n = int(np.argmax(late)) + 1 if late.any() else len(front)
            scanned, front = front[:n], front[n:]
            key, at, shared, following = scanned.T
            if runs is not None:
                key_before, at_before = np.append(last[0], key[:-1]), np.append(last[1], at[:-1])
                shared = np.where(key == key_before, shared, np.where(
                    key >> 1 == key_before >> 1, np.minimum(runs[at], runs[at_before]), 0)).astype(np.int32)
                last = scanned[-1, :2]
            yield at, shared
            finds = np.flatnonzero(following < 2 * n_chars)
            carried = np.zeros(len(finds), np.int32)
            if runs is not None:
                order = finds[np.argsort(following[finds].astype(np.uint16), kind="stable")]
                char = following[order] >> 1
                opens = np.append(True, char[1:] != char[:-1])[:len(char)]
                least = _range_minimum(shared, np.where(opens, 0, np.append(0, order[:-1] + 1)[:len(order)]), order)
                least[opens] = np.minimum(least[opens], since[char[opens]])
                since = np.minimum(since, shared.min())
                closes = np.append(opens[1:], True)[:len(char)]
                since[char[closes]] = _range_minimum(shared, order[closes] + 1, np.full(closes.sum(), n - 1))
                finds, carried = order, np.minimum(least, _FAR - 1) + 1
            if len(finds):
                queue.push(rows(following[finds], at[finds] - 1, carried))
                if queue.parts[part]:
                    front = queue.sort(np.concatenate((front, queue.take(part))))


def _scan_twice(chars: np.ndarray, n_chars: int, smaller: np.ndarray, starts: Iterable[Batch], runs: np.ndarray | None) -> Iterator[Batch]:
    """All suffixes in descending order, from the sorted ``starts`` of the S runs; shares are with the suffix yielded before."""
    larger = SuffixQueue(n_chars)
    for at, shared in _induce(chars, n_chars, ~smaller, starts, runs):
        kept = ~smaller[at]
        larger.push(np.column_stack((chars[at], at, shared, shared))[kept].astype(np.int32, copy=False))

    def downwards() -> Iterator[Batch]:
        for part in reversed(range(len(larger.parts))):
            rows = larger.take(part)[::-1]
            # What a suffix shares with the one below it now belongs to that one.
            if len(rows):
                yield rows[:, 1], np.append(0, rows[:-1, 2])

    # The end mark has no successor to find it, and is the smallest of all.
    found = np.append(smaller[:-1], False)
    yield from _induce(n_chars - 1 - chars, n_chars, found, downwards(), runs)
    yield np.array([len(chars) - 1], np.int32), np.zeros(1, np.int32)


def _split(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which suffixes are smaller than the next, where runs of them start, and lengths of runs of equal characters."""
    ends = np.flatnonzero(np.append(chars[1:] != chars[:-1], True))
    sizes = np.diff(ends, prepend=-1)
    smaller = np.repeat(np.append(chars[ends[:-1]] < chars[ends[:-1] + 1], True), sizes)
    runs = np.repeat(ends + 1, sizes) - np.arange(len(chars))
    return smaller, np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1, runs.astype(np.int32)


def _sort_in_memory(names: np.ndarray) -> np.ndarray:
    """Suffixes of ``names`` in order, by ranks over prefixes of doubling length."""
    counts = np.bincount(names)
    ranks = (np.cumsum(counts) - counts)[names]  # the place of the first suffix with the same prefix
    tied, length = np.flatnonzero(counts[names] > 1), 1
    while len(tied):
        keys = ranks[tied] * len(names) + ranks[tied + length]
        order = np.argsort(keys)
        tied, keys = tied[order], keys[order]
        old = ranks[tied]
        opens = np.append(True, keys[1:] != keys[:-1])
        firsts, group = np.flatnonzero(opens), np.cumsum(opens) - 1
        ranks[tied] = old + firsts[group] - np.searchsorted(old, old[firsts])[group]
        tied = tied[np.diff(firsts, append=len(tied))[group] > 1]
        length *= 2
    return np.argsort(ranks)


def _sorted_starts(chars: np.ndarray, n_chars: int, smaller: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The starts of S runs in the order of their suffixes."""
    if len(starts) < 2:
        return starts
    none = np.zeros(len(starts), np.int32)
    is_start = np.zeros(len(chars), bool)
    is_start[starts] = True
    by_substring = np.concatenate([at[is_start[at]] for at, _ in _scan_twice(chars, n_chars, smaller, [(starts, none)], None)])[::-1]
    # Substrings reach to the next start and include it; equal ones get one name.
    sizes = np.diff(starts, append=len(chars))
    offset = np.arange(starts[0], len(chars)) - np.repeat(starts, sizes)
    weights = np.random.default_rng(1).integers(1, 1 << 63, int(sizes.max()) + 1, np.uint64) | np.uint64(1)
    mixed = (chars.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    hashes = np.add.reduceat(mixed[starts[0]:] * weights[offset], starts - starts[0])
    hashes[:-1] += mixed[starts[1:]] * weights[sizes[:-1]]
    place = np.searchsorted(starts, by_substring)
    differs = np.append(False, (hashes[place[1:]] != hashes[place[:-1]]) | (sizes[place[1:]] != sizes[place[:-1]]))
    names = np.empty(len(starts), np.int32)
    names[place] = np.cumsum(differs)
    n_names = int(names[place[-1]]) + 1
    if n_names == len(starts):
        return by_substring
    if len(names) <= MEMORY_NAMES:
        return starts[_sort_in_memory(names)]
    smaller, inner, _ = _split(names)
    inner = _sorted_starts(names, n_names, smaller, inner)
    order = _scan_twice(names, n_names, smaller, [(inner, np.zeros(len(inner), np.int32))], None)
    return starts[np.concatenate([at for at, _ in order])[::-1]]


def _shared_prefix(chars: np.ndarray, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``a`` and ``b``, exact below ``limit``, by hashes of halving sizes."""
    sizes = [1 << k for k in reversed(range(limit.bit_length()))]
    padded = np.append(chars, np.zeros(2 * sizes[0], chars.dtype))
    shared = np.zeros(len(a), np.int32)
    for size in sizes:
        hashes, = rolling_hashes(padded, (size,))
        shared += np.where(hashes[a + shared] == hashes[b + shared], size, 0).astype(np.int32)
    return shared


def sorted_suffixes(texts: list[bytes], limit: int) -> Iterator[Batch]:
    """Suffixes of the joined ``texts`` in descending order, with what each shares with the one yielded before.

    Positions count a mark after each text. Shared lengths are exact below
    ``limit`` and at least ``limit`` otherwise; a prefix may run over a mark.
    """
    chars = np.concatenate([np.append(np.frombuffer(t, np.uint8).astype(np.int32) + 2, 1) for t in texts] + [[0]]).astype(np.int32)
    smaller, starts, runs = _split(chars)
    starts = _sorted_starts(chars, 258, smaller, starts)
    shared = np.append(0, _shared_prefix(chars, starts[:-1], starts[1:], limit))[:len(starts)]
    return _scan_twice(chars, 258, smaller, [(starts, shared)], runs)
