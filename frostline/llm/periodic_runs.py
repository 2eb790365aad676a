"""Find stretches of words that repeat with a period, and cut them to one period.

A run is a stretch of at least ``min_length`` words that holds its smallest
period three times or more and that no neighbouring word extends.  Looping
generators, tables of contents and scraped menus leave such runs.

In a run of period ``p`` the words equal those ``p`` places on, over at least
two periods.  Such a stretch covers a whole aligned block of ``size`` words for
the power of two with ``size <= p < 2 * size``.  So at each size every block is
matched with the words that follow it, by convolution: the sum of squared
differences of word numbers is zero where the block occurs again.  The sums are
taken modulo a prime with a number-theoretic transform, which is exact; each
distance found is then extended word by word, which also confirms it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

REPEATS = 3
MIN_LENGTH = 24
# A prime with transforms of up to 2**27 words, and a generator of its roots.
PRIME = 15 * 2**27 + 1
GENERATOR = 31
WORDS_AT_ONCE = 1 << 20
CELLS_AT_ONCE = 1 << 18

RUN_FIELDS = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed binary"


@lru_cache(maxsize=None)
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size * (-1 if inverse else 1), PRIME)
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), PRIME)) % PRIME])
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in bit-reversed order."""
    size, half = rows.shape[1], rows.shape[1] // 2
    while half:
        pairs = rows.reshape(-1, size // (2 * half), 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(a + b) % PRIME, (a + (PRIME - b)) * _roots(2 * half, False) % PRIME], axis=2).reshape(-1, size)
        half //= 2
    return rows


def inverse_transform(rows: np.ndarray) -> np.ndarray:
    """The rows whose :func:`transform` is given."""
    size, half = rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(-1, size // (2 * half), 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1] * _roots(2 * half, True) % PRIME
        rows = np.stack([(a + b) % PRIME, (a + (PRIME - b)) % PRIME], axis=2).reshape(-1, size)
        half *= 2
    return rows * np.uint64(pow(size, -1, PRIME)) % PRIME


def block_repeats(words: np.ndarray, squares: np.ndarray, starts: np.ndarray, size: int, near: int, far: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` words that occur again ``near`` to ``far - 1`` words on: their starts and distances.

    ``squares`` holds the running sum of the squared word numbers modulo the
    prime.  ``words`` must go on for ``size + far`` words after each start.
    """
    window = size + far - near - 1
    cells = 1 << (window - 1).bit_length()
    found = []
    for i in range(0, len(starts), max(1, CELLS_AT_ONCE // cells)):
        at = starts[i:i + max(1, CELLS_AT_ONCE // cells), None]
        block, ahead = np.zeros((2, len(at), cells), np.uint64)
        block[:, :size] = words[at + np.arange(size - 1, -1, -1)]
        ahead[:, :window] = words[at + near + np.arange(window)]
        products = inverse_transform(transform(block) * transform(ahead) % PRIME)[:, size - 1:window]
        distance = np.arange(near, far)
        own = squares[at + size] - squares[at]
        there = squares[at + distance + size] - squares[at + distance]
        row, column = np.nonzero((own + there + 2 * (PRIME - products)) % PRIME == 0)
        found.append((at[row, 0], distance[column]))
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (starts, starts)


def find_runs(words: np.ndarray, min_length: int = MIN_LENGTH) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a sequence of word numbers, in order."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    gap = np.full(n, n, np.int64)  # distance to the next equal word
    again = words[order[1:]] == words[order[:-1]]
    gap[order[:-1][again]] = (order[1:] - order[:-1])[again]
    period_at, end_at = np.ones(n, np.int64), np.zeros(n, np.int64)
    periods: dict[tuple[int, int], int] = {}
    size, near = 1 << ((2 * min_length + REPEATS) // (2 * REPEATS)).bit_length() - 1, 1
    padded = squares = None
    while REPEATS * near <= n and min_length <= n:
        # A block can only occur again in time if each of its words does, and
        # within a run already found it only does so at multiples of the period.
        blocks = np.arange(n // size)
        recurs = gap[:len(blocks) * size].reshape(-1, size).max(axis=1) < 2 * size
        blocks = blocks[recurs & (end_at[blocks * size] < (blocks + 3) * size)]
        if len(blocks):
            if padded is None or len(padded) < n + 3 * size:
                padded = np.concatenate([words, np.zeros(3 * size, words.dtype)]).astype(np.uint64)
                squares = np.concatenate([np.zeros(1, np.uint64), np.cumsum(padded * padded % PRIME, dtype=np.uint64)])
            start, distance = block_repeats(padded, squares, blocks * size, size, near, 2 * size)
            known = (start + distance + size <= end_at[start]) & (distance % period_at[start] == 0)
            new = (start + distance + size <= n) & ~known
            start, distance = start[new], distance[new]
            by_distance = np.lexsort((start, distance))
            start, distance = start[by_distance], distance[by_distance]
            first = np.flatnonzero(np.diff(distance, prepend=0).astype(bool) | (np.diff(start, prepend=-1) != size))
            for i, j in zip(first, [*first[1:], len(start)]):
                d = int(distance[i])
                # The blocks before and after this row of blocks differ somewhere.
                low, high = max(0, int(start[i]) - size), min(n - d, int(start[j - 1]) + 2 * size)
                edges = np.flatnonzero(np.diff(words[low:high] == words[low + d:high + d], prepend=False, append=False)) + low
                for s, e in zip(edges[::2].tolist(), edges[1::2].tolist()):
                    if e - s + d >= max(min_length, REPEATS * d):
                        periods[s, e - s + d] = min(d, periods.get((s, e - s + d), d))
            for (s, length), p in periods.items():
                if near <= p < 2 * size:
                    period_at[s:s + length], end_at[s:s + length] = p, s + length
        near = size = 2 * size
    return [(s, length, p) for (s, length), p in sorted(periods.items(), key=lambda run: (run[0][0], run[1]))]


def _numbered(texts: list[bytes | None]) -> Iterator[tuple[list[list[bytes]], np.ndarray]]:
    """The words of some texts at a time, and a number for each; equal words of different texts have different ones."""
    parts, held, numbers, new = [], 0, [], count(1)
    for text in texts:
        words = (text or b"").split()
        if parts and held + len(words) > WORDS_AT_ONCE:
            yield parts, np.array(numbers, np.int64)
            parts, held, numbers, new = [], 0, [], count(1)
        number = defaultdict(new.__next__)
        numbers.extend(map(number.__getitem__, words))
        parts.append(words)
        held += len(words)
    yield parts, np.array(numbers, np.int64)


def _collapsed(texts: list[bytes | None], min_length: int) -> Iterator[tuple[list[dict], bytes]]:
    for parts, numbers in _numbered(texts):
        runs = find_runs(numbers, min_length)
        first, at = 0, 0
        for words in parts:
            own = []
            while at < len(runs) and runs[at][0] < first + len(words):
                start, length, period = runs[at]
                own.append({"start": start - first, "length": length, "period": period})
                at += 1
            if own:
                kept = np.ones(len(words), bool)
                for run in own:
                    kept[run["start"] + run["period"]:run["start"] + run["length"]] = False
                words_left = [words[i] for i in np.flatnonzero(kept)]
            else:
                words_left = words
            yield own, b" ".join(words_left)
            first += len(words)


def collapse_runs(docs: DataFrame, keep: list[str] | None = None, min_length: int = MIN_LENGTH) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default) with ``runs`` and ``collapsed``.

    ``runs`` lists the runs of each text by start and period, in words counted
    from 0.  ``collapsed`` is the text's words joined by one space, without
    those that lie in a run after its first period.  A null or empty text has
    no runs and collapses to an empty one.  Rows are kept as they are, repeated
    ones too; columns already called runs or collapsed are replaced.
    """
    keep = [c for c in (keep or docs.columns) if c not in ("runs", "collapsed")]
    rows = docs.select(*keep, F.col("text").cast("binary").alias("_text"))
    added = StructType.fromDDL(RUN_FIELDS)

    def collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for batch in batches:
            runs, texts = zip(*_collapsed(batch["_text"].to_pylist(), min_length)) if len(batch) else ((), ())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(runs, run_type), pa.array(texts, pa.binary())], [*keep, "runs", "collapsed"])

    found = rows.mapInArrow(collapse, StructType([*rows.schema.fields[:-1], *added.fields]))
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def strongest_run(runs: Column) -> Column:
    """The run with the greatest length for its period; of equal ones that with the smallest start, then period."""
    longer = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    return F.aggregate(runs, F.get(runs, F.lit(-1)), lambda best, run: F.when(longer(best, run), run).otherwise(best))


def run_summary(found: DataFrame) -> DataFrame:
    """Per document: number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    best = found.withColumn("_best", strongest_run(F.col("runs")))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "_best.start", "_best.length", "_best.period",
        F.expr("_best.length * 1000 DIV _best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
