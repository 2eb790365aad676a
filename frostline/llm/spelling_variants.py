"""Group the spelling variants of words by one-letter edits.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  A rare word's form is its most frequent near word, if that is far
more frequent; following forms leads to the root of a group of variants.

Near words agree in their first or in their last half, so words are compared
within blocks of one length (and the next) that share a half.  In a block,
NumPy products of the words' letter counts (a Gram matrix) give the squared
distances between them.  One edit changes that distance by at most two; pairs
within two are then checked letter by letter.  Blocks of many words are cut
into tiles, each pair of which is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.session import materialize, sized_broadcast

# Letters of Latin-1, in which each is one byte.
LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FIRST, LAST = 0, 1
TILE_WORDS = 4096
ROWS_AT_ONCE = 1024
BLOCK = ["length", "side", "half", "low", "high"]


def word_counts(docs: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """``word, n``: words of at least ``min_length`` letters that occur ``min_count`` times or more.

    Only A-Z are lower-cased.  The texts are first counted as written, so that
    letters are changed once for each distinct word.
    """
    found = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    written = found.where(F.length("word") >= min_length).groupBy("word").count()
    words = written.groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.sum("count").alias("n"))
    return words.where(F.col("n") >= min_count)


def _half(length: Column, side: int) -> Column:
    k = F.floor(length / 2).cast("int")
    half = F.substring("word", F.lit(1), k) if side == FIRST else F.substring("word", F.length("word") - k + 1, k)
    return F.struct(length.alias("length"), F.lit(side).alias("side"), half.alias("half"))


def blocks(words: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """Each word once for every block that it is compared in.

    A block of ``length`` holds words of that length and the next.  Blocks of
    more than ``tile_words`` words are dealt to tiles by a hash of the word,
    and a word goes to every pair of tiles (``low``, ``high``) with its own.
    """
    length = F.length("word")
    keys = F.explode(F.array(*[_half(m, side) for m in (length, length - 1) for side in (FIRST, LAST)]))
    keyed = words.select("word", "n", keys.alias("_k")).select("word", "n", "_k.*")
    crowded = materialize(keyed.groupBy("length", "side", "half").count().where(F.col("count") > tile_words), "crowded-blocks")
    tiled = keyed.join(sized_broadcast(crowded), ["length", "side", "half"], "left")
    tiled = tiled.withColumn("_tiles", F.coalesce(F.ceil(F.col("count") / tile_words), F.lit(1)).cast("int"))
    tiled = tiled.withColumn("tile", F.pmod(F.xxhash64("word"), F.col("_tiles")).cast("int"))
    tiled = tiled.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)))
    return tiled.select("word", "n", "length", "side", "half", F.least("tile", "_other").alias("low"), F.greatest("tile", "_other").alias("high"), "tile")


def _letters(words: list[str]) -> np.ndarray:
    """One row of bytes for each word, filled up with zeros, and one more column of zeros."""
    coded = np.array([w.encode("latin-1") for w in words])
    width = coded.dtype.itemsize
    return np.pad(coded.view(np.uint8).reshape(len(words), width), ((0, 0), (0, 1)))


def _one_edit(a: np.ndarray, b: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by one edit; where ``longer``, ``b`` has one letter more than ``a``."""
    differs = a != b
    replaced = ~longer & (differs.sum(axis=1) == 1)
    first = differs.argmax(axis=1)
    shifted = np.zeros_like(differs)
    shifted[:, :-1] = a[:, :-1] != b[:, 1:]
    shifted &= np.arange(a.shape[1]) >= first[:, None]
    return replaced | (longer & ~shifted.any(axis=1))


def near_pairs(words: list[str], block: np.ndarray, length: np.ndarray, side: np.ndarray, tile: np.ndarray, across: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of near words within the same block.

    ``block`` numbers the blocks; ``across`` marks those that only compare
    words of different tiles.  Pairs that share both halves count on the first side.
    """
    letters = _letters(words)
    size = np.count_nonzero(letters, axis=1)
    used, column = np.unique(letters, return_inverse=True)
    column = column.reshape(letters.shape)
    counts = np.bincount((np.arange(len(words))[:, None] * len(used) + column).ravel(), minlength=len(words) * len(used))
    counts = counts.reshape(len(words), len(used)).astype(np.float32)[:, used > 0]
    squares = (counts * counts).sum(axis=1)
    found = []
    for i in range(0, len(words), ROWS_AT_ONCE):
        for j in range(i, len(words), ROWS_AT_ONCE):
            rows, others = slice(i, i + ROWS_AT_ONCE), slice(j, j + ROWS_AT_ONCE)
            if block[others][0] != block[rows][-1] and i != j:
                break  # rows are in order of their blocks
            distance = squares[rows, None] + squares[others] - 2 * (counts[rows] @ counts[others].T)
            a, b = np.nonzero((distance < 2.5) & (block[rows, None] == block[others]))
            a, b = a + i, b + j
            keep = (a < b) & ((size[a] == length[a]) | (size[b] == length[b])) & (~across[a] | (tile[a] != tile[b]))
            a, b = a[keep], b[keep]
            a, b = np.where(size[a] <= size[b], a, b), np.where(size[a] <= size[b], b, a)
            near = _one_edit(letters[a], letters[b], size[a] < size[b])
            a, b = a[near], b[near]
            in_half = np.arange(letters.shape[1]) < (length[a] // 2)[:, None]
            twice = (side[a] == LAST) & ~((letters[a] != letters[b]) & in_half).any(axis=1)
            found.append((a[~twice], b[~twice]))
    return tuple(np.concatenate(part) for part in zip(*found))


def _near_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of each block: its number of near words, and the most frequent of them."""

    def summary(rows: pa.Table) -> pa.RecordBatch:
        words, n = rows["word"].to_pylist(), rows["n"].to_numpy()
        a, b = near_pairs(words, rows["block"].to_numpy(), *(rows[c].to_numpy() for c in ("length", "side", "tile")), rows["low"].to_numpy() != rows["high"].to_numpy())
        word, near = np.concatenate([a, b]), np.concatenate([b, a])
        place = np.empty(len(words), np.int64)
        place[np.argsort(np.array([w.encode("latin-1") for w in words]), kind="stable")] = np.arange(len(words))
        order = np.lexsort((place[near], -n[near], word))
        word, near = word[order], near[order]
        first = np.flatnonzero(np.diff(word, prepend=-1))
        total = np.diff(np.append(first, len(word)))
        return pa.RecordBatch.from_arrays(
            [pa.array([words[i] for i in word[first]], pa.string()), pa.array(total, pa.int64()), pa.array(n[near[first]], pa.int64()),
             pa.array([words[i] for i in near[first]], pa.string())], ["word", "n_near", "form_n", "form"])

    held, last, blocks_before = [], None, 0
    for batch in batches:
        keys = list(zip(*(batch[c].to_pylist() for c in BLOCK)))
        new = np.fromiter((k != p for k, p in zip(keys, [last, *keys])), bool, len(keys))
        numbers = blocks_before + np.cumsum(new)
        rows = pa.Table.from_batches([batch]).append_column("block", pa.array(numbers, pa.int64()))
        at = 0
        for cut in np.flatnonzero(new).tolist():
            if sum(map(len, held)) + cut - at >= ROWS_AT_ONCE:
                yield summary(pa.concat_tables([*held, rows.slice(at, cut - at)]))
                held, at = [], cut
        held.append(rows.slice(at))
        if len(keys):
            last, blocks_before = keys[-1], int(numbers[-1])
    if sum(map(len, held)):
        yield summary(pa.concat_tables(held))


def near_words(words: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """``word, n_near, form_n, form``: how many near words a word has, and the most frequent (ties: the smallest)."""
    dealt = blocks(words, tile_words).repartition(*BLOCK).sortWithinPartitions(*BLOCK)
    parts = dealt.mapInArrow(_near_words, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form"))
    return parts.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("_best")).select(
        "word", "n_near", (-F.col("_best.rank")).alias("form_n"), "_best.form")


def _roots(links: DataFrame) -> DataFrame:
    """The last word that ``word -> form`` links lead to, by steps of doubling length.

    Each link leads to a far more frequent word, so that there are no cycles
    and a few steps reach every end.
    """
    reached = links.select("word", F.col("form").alias("root"))
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        longer = materialize(reached.join(ahead, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")), "roots")
        reached = longer.select("word", "root")
        if longer.where("_moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Every word of the texts with the more frequent word that it may be a variant of.

    A word is a run of Latin-1 letters, lower-cased in A-Z.  Its ``form`` is
    its near word of the largest ``n``, if that is at least ``ratio`` (2 or
    more) times its own; else null, as is ``form_n``.  ``root`` is where forms
    lead in the end, the word itself if it has none.  Null and empty texts have
    no words, repeated rows count each time, and other columns don't matter.
    """
    words = materialize(word_counts(docs, min_length, min_count), "word-counts")
    near = words.join(near_words(words), "word", "left")
    varies = F.col("form_n") >= F.col("n") * ratio
    formed = materialize(near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(varies, F.col("form")).alias("form"), F.when(varies, F.col("form_n")).alias("form_n")), "forms")
    roots = _roots(formed.where(F.col("form").isNotNull()))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
