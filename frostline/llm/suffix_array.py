"""Suffix arrays of byte strings by induced sorting, in numpy.

Suffixes are classified as smaller or larger than their successor.  The
leftmost-smaller ones are put in order first; all others follow by two linear
passes over the first-byte buckets.  A pass takes whole buckets at a time:
entries that a bucket induces into itself form its next wave.
"""

from __future__ import annotations

import numpy as np

BYTES_IN_WORD = 8


def _classify(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the next one; ``text`` ends with its only 0."""
    ends = np.append(np.flatnonzero(text[1:] != text[:-1]), len(text) - 1)
    smaller = np.append(text[ends[:-1]] < text[ends[:-1] + 1], True)
    return np.repeat(smaller, np.diff(np.append(-1, ends)))


def _deal(found: np.ndarray, text: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
    """Append positions to the buckets of their bytes, keeping their order."""
    if len(found):
        values = text[found]
        order = np.argsort(values, kind="stable")
        cuts = np.flatnonzero(np.diff(values[order])) + 1
        for part in np.split(found[order], cuts):
            buckets[text[part[0]]].append(part)


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost-smaller ones in order."""
    n_buckets = int(text.max()) + 1
    seeds: list[list[np.ndarray]] = [[] for _ in range(n_buckets)]
    _deal(leftmost, text, seeds)

    def sweep(kind: bool, first: list[list[np.ndarray]], order: range) -> list[list[np.ndarray]]:
        """Suffixes of one kind, bucket by bucket, induced by their successors."""
        into: list[list[np.ndarray]] = [[] for _ in range(n_buckets)]
        for bucket in order:
            done = 0
            while done < len(into[bucket]):  # what a wave adds to this bucket is the next wave
                wave = into[bucket][done:]
                done += len(wave)
                before = np.concatenate(wave) - 1
                before = before[before >= 0]
                _deal(before[smaller[before] == kind], text, into)
            for part in first[bucket]:
                before = part - 1
                before = before[before >= 0]
                _deal(before[smaller[before] == kind], text, into)
        return into

    larger = sweep(False, seeds, range(n_buckets))
    # From here everything runs from the largest suffix down.
    down = [[part[::-1] for part in reversed(parts)] for parts in larger]
    small = sweep(True, down, range(n_buckets - 1, -1, -1))
    small[0] = [np.array([len(text) - 1])]
    return np.concatenate([np.concatenate([*a, *[p[::-1] for p in reversed(b)], np.empty(0, np.int64)]) for a, b in zip(larger, small)]).astype(np.int64)


def _order_names(names: np.ndarray, least_names: int) -> np.ndarray:
    """Order of the suffixes of a string of names, by at least their first ``least_names`` names.

    The alphabet is too large for buckets here, so each round sorts by pairs
    of what the last one sorted.
    """
    ranks, reach = names.astype(np.int64), 1
    while reach < least_names and ranks.max(initial=0) < len(ranks) - 1:
        behind = np.append(ranks[reach:], np.full(min(reach, len(ranks)), -1)) + 1
        _, ranks = np.unique(ranks * (len(ranks) + 2) + behind, return_inverse=True)
        reach *= 2
    return np.argsort(ranks, kind="stable")


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``data`` (bytes) in the order of their suffixes, compared over ``depth`` bytes at least."""
    text = np.append(data.astype(np.int16) + 1, np.int16(0))
    smaller = _classify(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) > 1:
        # The first pass orders the substrings between leftmost-smaller positions.
        order = _induce(text, smaller, leftmost)
        is_leftmost = np.zeros(len(text), bool)
        is_leftmost[leftmost] = True
        order = order[is_leftmost[order]]
        ends = np.append(leftmost[1:], len(text) - 1)
        length_at = np.zeros(len(text), np.int64)
        length_at[leftmost] = ends - leftmost + 1
        a, b = order[:-1], order[1:]
        same = length_at[a] == length_at[b]
        a, b, lengths = a[same], b[same], length_at[a[same]]
        if len(a):
            starts = np.cumsum(lengths) - lengths
            inside = np.arange(lengths.sum()) - np.repeat(starts, lengths)
            equal = text[np.repeat(a, lengths) + inside] == text[np.repeat(b, lengths) + inside]
            same[same] = np.logical_and.reduceat(equal, starts)
        name_at = np.zeros(len(text), np.int64)
        name_at[order] = np.append(0, np.cumsum(~same))
        # Each name covers two bytes or more.
        leftmost = leftmost[_order_names(name_at[leftmost], depth // 2 + 1)]
    return _induce(text, smaller, leftmost)[1:]


def common_prefix_reaches(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each entry of ``order`` but the first, whether it shares ``length`` bytes with the entry before.

    Computed in text order (the permuted common prefixes), eight bytes at a
    time; every entry must have ``length`` bytes after it.
    """
    words = np.ndarray(max(0, len(data) - BYTES_IN_WORD + 1), "<u8", np.ascontiguousarray(data), strides=(1,))
    by_place = np.argsort(order[1:])
    here, there = order[1:][by_place], order[:-1][by_place]
    alive = np.arange(len(here))
    for at in [*range(0, length - BYTES_IN_WORD, BYTES_IN_WORD), length - BYTES_IN_WORD]:
        alive = alive[words[here[alive] + at] == words[there[alive] + at]]
    reaches = np.zeros(len(here), bool)
    reaches[by_place[alive]] = True
    return reaches
