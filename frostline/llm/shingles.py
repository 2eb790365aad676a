"""Hashed word shingles of whole texts, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_RANDOM = np.random.default_rng(20)
# A random number for each byte; A-Z count as a-z.
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_PLACE = np.uint64(0x9E3779B97F4A7C15)
TEXT_BYTES_AT_ONCE = 1 << 18  # hashing them takes about 40 times as much


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, _PLACE, np.uint64))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word; words are runs of bytes other than ASCII white space."""
    inside = ~_IS_SPACE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts
    lengths = ends - starts
    begins = np.append(0, starts)
    place = np.arange(len(data)) - np.repeat(begins, np.diff(np.append(begins, len(data))))
    values = np.where(inside, _BYTE[data] * _powers(int(place.max()) + 1)[place], np.uint64(0))
    return mix(np.add.reduceat(values, starts) + lengths.astype(np.uint64)), starts


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's ``size``-word shingles.

    A text with fewer words has one shingle, the whole sequence; one without
    words has none.
    """
    at = 0
    while at < len(texts):
        parts, held = [], 0
        while at < len(texts) and (not parts or held < TEXT_BYTES_AT_ONCE):
            parts.append((texts[at] or "").encode("utf-8"))
            held += len(parts[-1]) + 1
            at += 1
        words, starts = word_hashes(np.frombuffer(b"\n".join(parts), np.uint8))
        combined = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for k, power in enumerate(_powers(size)):
            combined += words[k:k + len(combined)] * power
        combined = mix(combined)
        bounds = np.searchsorted(starts, np.cumsum([0, *(len(p) + 1 for p in parts)]))
        for first, end in zip(bounds, bounds[1:]):
            if end - first >= size:
                yield np.unique(combined[first:end - size + 1])
            else:
                yield mix((words[first:end] * _powers(end - first)).sum(keepdims=True, dtype=np.uint64)) if end > first else np.empty(0, np.uint64)
