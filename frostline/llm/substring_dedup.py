"""Remove byte strings that already occur in an earlier document, by sharded suffix arrays.

Equal strings must meet in one shard, wherever their documents are.  Each
string of ``length`` bytes therefore belongs to the smallest hash of the
16-byte grams inside it (its anchor), and neighbouring strings with the same
anchor travel as one stretch of text:

1. Find the anchors that two or more documents hold.  All other text is unique
   and goes no further.
2. Send the stretches of shared anchors to the shard of their anchor.
3. Sort each shard's suffixes.  Strings that agree over ``length`` bytes are
   neighbours there; those of later documents are repeats.
4. Join the repeated spans to the documents and cut them out.

Within a batch of documents, copies of an anchor or of a stretch are settled
on the spot, and only the one of the smallest doc_id travels.  A passage in a
third of all documents thus costs one row for each batch, not for each document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.suffix_array import common_prefix_reaches, suffix_array
from frostline.session import materialize

GRAM = 16
SHARD_BYTES = 2 << 20
TEXT_BYTES_AT_ONCE = 1 << 20
FIRST_OF_ALL = -(2**63)  # a null doc_id comes first
_ODD = np.random.default_rng(2).integers(1, 2**62, 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Texts:
    """Several texts in one array, with the anchor of each string of ``length`` bytes in them."""

    def __init__(self, row: np.ndarray, doc: np.ndarray, texts: list[bytes], length: int):
        self.row, self.doc, self.data = row, doc, np.frombuffer(b"".join(texts), np.uint8)
        sizes = np.array([len(t) for t in texts], np.int64)
        self.begins = np.cumsum(sizes) - sizes
        n_strings = np.maximum(sizes - length + 1, 0)
        strings = np.arange(n_strings.sum()) + np.repeat(self.begins - (np.cumsum(n_strings) - n_strings), n_strings)
        owner = np.repeat(np.arange(len(texts)), n_strings)
        anchors = self._anchors(length)[strings]
        opens = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1]))) if len(strings) else strings
        # A stretch: strings from ``start`` on that have the same anchor, up to the byte ``end``.
        self.anchor, self.owner, self.start = anchors[opens], owner[opens], strings[opens]
        self.end = strings[np.append(opens[1:], len(strings)) - 1] + length if len(strings) else strings

    def _anchors(self, length: int) -> np.ndarray:
        n = len(self.data) - GRAM + 1
        if len(self.data) < length:
            return np.empty(0, np.uint64)
        words = np.ndarray(len(self.data) - 7, "<u8", np.ascontiguousarray(self.data), strides=(1,))
        least = words[:n] * _ODD[0] + words[GRAM - 8:] * _ODD[1]
        least = (least ^ (least >> np.uint64(32))) * _ODD[0]
        window, reach = length - GRAM + 1, 1
        while reach * 2 <= window:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        return np.minimum(least[:len(least) - (window - reach)], least[window - reach:])


def _by_batch(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[tuple[Texts, list[int]]]:
    """The texts of all batches, about a megabyte at a time, with their positions in the batch."""
    for batch in batches:
        texts = batch["text"].to_pylist()
        row, doc = batch["row"].to_numpy(), batch["doc"].to_numpy()
        sizes = np.cumsum([len(t) for t in texts])
        for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(sizes // TEXT_BYTES_AT_ONCE)) + 1):
            yield Texts(row[part], doc[part], [texts[i] for i in part], length), part.tolist()


def _blobs(keys: np.ndarray, columns: list[np.ndarray]) -> Iterator[tuple]:
    """Rows of a key and, for each column, the bytes of its values under that key."""
    if len(keys):
        order = np.argsort(keys, kind="stable")
        cuts = np.flatnonzero(np.diff(keys[order])) + 1
        for part in np.split(order, cuts):
            yield (int(keys[part[0]]), *(c[part].tobytes() for c in columns))


def _batch(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in types]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))


ANCHOR_TYPES = {"shard": pa.int64(), "settled": pa.bool_(), "tags": pa.binary(), "rows": pa.binary()}
SPAN_TYPES = {"shard": pa.int64(), "row": pa.int64(), "starts": pa.binary(), "ends": pa.binary(), "docs": pa.binary(),
              "rows": pa.binary(), "tags": pa.binary(), "places": pa.binary(), "sizes": pa.binary(), "text": pa.binary()}
SQL_TYPES = {pa.int64(): "long", pa.bool_(): "boolean", pa.binary(): "binary"}


def _schema(types: dict[str, pa.DataType]) -> str:
    return ", ".join(f"{n} {SQL_TYPES[t]}" for n, t in types.items())


def _tags(anchors: np.ndarray) -> np.ndarray:
    """Half of an anchor: enough to tell those of a shard apart; a mistake only adds text to compare."""
    return (anchors >> np.uint64(32)).astype("<u4")


def _shared_anchors(texts: DataFrame, length: int, shards: int) -> DataFrame:
    """For each document the anchors that others hold as well: row, ``tags``."""

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t, _ in _by_batch(batches, length):
            order = np.lexsort((t.owner, t.anchor))
            anchor, row = t.anchor[order], t.row[t.owner[order]]
            starts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])[:len(anchor)])
            group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(anchor))))
            shared = np.logical_or.reduceat(row != row[starts][group], starts)[group] if len(starts) else np.empty(0, bool)
            # Copies inside the batch are settled here; one of them goes on to meet those of other batches.
            batch = []
            for settled, chosen in ((True, np.flatnonzero(shared)), (False, starts)):
                chosen = chosen[np.argsort(row[chosen], kind="stable")]
                shard = (anchor[chosen] % np.uint64(shards)).astype(np.int64)
                batch += [(s, settled, a, r) for s, a, r in _blobs(shard, [_tags(anchor[chosen]), row[chosen]])]
            yield _batch(batch, ANCHOR_TYPES)

    def meet(blobs: pd.DataFrame) -> pd.DataFrame:
        settled = blobs["settled"].to_numpy(bool)
        known, open_ = ((np.frombuffer(b"".join(part["tags"]), "<u4"), np.frombuffer(b"".join(part["rows"]), np.int64))
                        for part in (blobs[settled], blobs[~settled]))
        order = np.argsort(open_[0], kind="stable")
        tag, row = open_[0][order], open_[1][order]
        starts = np.flatnonzero(np.append(True, tag[1:] != tag[:-1])[:len(tag)])
        group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(tag))))
        shared = np.logical_or.reduceat(row != row[starts][group], starts)[group] if len(starts) else np.empty(0, bool)
        row, tag = np.append(known[1], row[shared]), np.append(known[0], tag[shared])
        return pd.DataFrame(list(_blobs(row, [tag])), columns=["row", "tags"])

    found = texts.mapInArrow(gather, _schema(ANCHOR_TYPES))
    return found.groupBy("shard").applyInPandas(meet, "row long, tags binary")


def _squeezed(texts: DataFrame) -> DataFrame:
    """The same rows with compressed texts, for a join that shuffles them."""

    def squeeze(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array([packer.compress(t) for t in batch["text"].to_pylist()], pa.binary()))

    return texts.mapInArrow(squeeze, texts.schema)


def _unsqueezed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches with their texts, a few thousand documents at a time."""
    unpacker = zstandard.ZstdDecompressor()
    for batch in batches:
        for at in range(0, batch.num_rows, 8192):
            part = batch.slice(at, 8192)
            texts = pa.array([unpacker.decompress(t) for t in part["text"].to_pylist()], pa.binary())
            yield part.set_column(part.schema.get_field_index("text"), "text", texts)


def _joined(owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans in order of owner and start, those that overlap made one."""
    if not len(owner):
        return owner, start, end
    opens = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (start[1:] > end[:-1])))
    return owner[opens], start[opens], end[np.append(opens[1:], len(owner)) - 1]


def _first_of_each(texts: list[bytes], docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of equal texts those of the smallest document, at all their places; and those of later documents."""
    first: dict[bytes, int] = {}
    least = np.zeros(len(docs), np.int64)
    for i in np.argsort(docs, kind="stable").tolist():
        least[i] = docs[first.setdefault(texts[i], i)]
    return np.flatnonzero(docs == least), np.flatnonzero(docs > least)


def _repeats_in_shard(blobs: pd.DataFrame, length: int) -> pd.DataFrame:
    """Spans of documents (row, starts, ends) whose strings an earlier document of the shard holds, and those known before."""
    settled, blobs = blobs[blobs["text"].isna()], blobs[blobs["text"].notna()]
    known = list(zip(settled["row"], settled["starts"], settled["ends"]))
    if blobs.empty:
        return pd.DataFrame(known, columns=["row", "starts", "ends"])
    doc, row = (np.frombuffer(b"".join(blobs[c]), np.int64) for c in ("docs", "rows"))
    place, size = (np.frombuffer(b"".join(blobs[c]), "<u4").astype(np.int64) for c in ("places", "sizes"))
    joined = b"".join(map(zstandard.ZstdDecompressor().decompress, blobs["text"]))
    ends = np.cumsum(size)
    texts = [joined[a:b] for a, b in zip(ends - size, ends)]
    first, again = _first_of_each(texts, doc)
    found = [(again, place[again], (place + size)[again])]

    # A text that is the only one of its anchor has no string in common with the others.
    tag = np.frombuffer(b"".join(blobs["tags"]), "<u4")[first]
    _, group, holders = np.unique(tag, return_inverse=True, return_counts=True)
    first = first[holders[group] > 1]
    data = np.frombuffer(b"".join([texts[i] for i in first]), np.uint8)
    begins = np.cumsum(size[first]) - size[first]
    owner = np.repeat(np.arange(len(first)), size[first])
    order = suffix_array(data, length)
    order = order[order + length <= (begins + size[first])[owner[order]]]
    starts = np.flatnonzero(np.append(True, ~common_prefix_reaches(data, order, length))[:len(order)])
    docs = doc[first][owner[order]]
    group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(order))))
    repeats = np.sort(order[docs > np.minimum.reduceat(docs, starts)[group]]) if len(order) else order
    held, start, end = _joined(owner[repeats], repeats, repeats + length)
    move = place[first][held] - begins[held]
    found.append((first[held], start + move, end + move))
    at, start, end = (np.concatenate(c) for c in zip(*found))
    return pd.DataFrame(known + list(_blobs(row[at], [start, end])), columns=["row", "starts", "ends"])


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs that the spans cover; spans that touch are one run."""
    order = np.argsort(starts, kind="stable")
    starts, reached = starts[order], np.maximum.accumulate(ends[order])
    opens = np.flatnonzero(np.append(True, starts[1:] > reached[:-1])) if len(starts) else np.empty(0, np.int64)
    return starts[opens], reached[np.append(opens[1:], len(starts)) - 1] if len(starts) else reached


def drop_repeated_bytes(docs: DataFrame, length: int = 50) -> DataFrame:
    """Documents (doc_id, text) without the bytes of repeated strings.

    A byte goes if it lies in a string of ``length`` bytes that also starts in
    a document with a smaller doc_id.  Returns doc_id, n_bytes, ``starts`` and
    ``ends`` of the removed runs, and the bytes ``kept``.  Null texts count as
    empty; a null doc_id comes before all others; rows that repeat an id don't
    remove from each other.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(FIRST_OF_ALL)).alias("doc"))
    rows = rows.withColumn("row", F.xxhash64("doc_id", "text"))
    total = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shards = total // SHARD_BYTES + 1
    texts = rows.select("row", "doc", "text").where(F.octet_length("text") >= length)

    def stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in _unsqueezed(batches):
            shared = batch["shared"].to_pylist()
            pieces, columns = [], []
            for t, part in _by_batch([batch], length):
                held = [np.frombuffer(b"".join(shared[i]), "<u4") for i in part]
                known = np.concatenate([h + (np.uint64(k) << np.uint64(32)) for k, h in enumerate(held)])
                chosen = np.flatnonzero(np.isin(_tags(t.anchor) + (t.owner.astype(np.uint64) << np.uint64(32)), known))
                owner, start, end = t.owner[chosen], t.start[chosen], t.end[chosen]
                pieces += [t.data[a:b].tobytes() for a, b in zip(start, end)]
                shard = (t.anchor[chosen] % np.uint64(shards)).astype(np.int64)
                columns.append((t.doc[owner], t.row[owner], _tags(t.anchor[chosen]), start - t.begins[owner], end - start, shard))
            doc, row, tag, place, size, shard = (np.concatenate(c) for c in zip(*columns))
            # Copies inside the batch are settled here.
            sent, again = _first_of_each(pieces, doc)
            again = again[np.lexsort((place[again], row[again]))]
            held, start, end = _joined(row[again], place[again], (place + size)[again])
            rows = [(r % shards, r, s, e, *[None] * 6) for r, s, e in _blobs(held, [start, end])]
            sent = sent[np.argsort(shard[sent], kind="stable")]
            for i in np.split(sent, np.flatnonzero(np.diff(shard[sent])) + 1) if len(sent) else []:
                rows.append((int(shard[i[0]]), 0, None, None, doc[i].tobytes(), row[i].tobytes(), tag[i].tobytes(), place[i].astype("<u4").tobytes(),
                             size[i].astype("<u4").tobytes(), packer.compress(b"".join([pieces[k] for k in i]))))
            yield _batch(rows, SPAN_TYPES)

    shared = _shared_anchors(texts, length, shards).groupBy("row").agg(F.collect_list("tags").alias("shared"))
    found = _squeezed(texts).join(shared, "row").mapInArrow(stretches, _schema(SPAN_TYPES))
    spans = found.groupBy("shard").applyInPandas(lambda blobs: _repeats_in_shard(blobs, length), "row long, starts binary, ends binary")
    spans = spans.groupBy("row").agg(F.collect_list("starts").alias("starts"), F.collect_list("ends").alias("ends"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _unsqueezed(batches):
            out = []
            for doc_id, text, starts, ends in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "starts", "ends"))):
                a, b = merge_spans(*(np.frombuffer(b"".join(x or []), np.int64) for x in (starts, ends)))
                kept = b"".join(text[i:j] for i, j in zip([0, *b.tolist()], [*a.tolist(), len(text)]))
                out.append((doc_id, len(text), a.tolist(), b.tolist(), kept))
            columns = zip(*out) if out else [[]] * 5
            types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "n_bytes", "starts", "ends", "kept"])

    return _squeezed(rows.select("doc_id", "row", "text")).join(materialize(spans, "spans"), "row", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, starts array<long>, ends array<long>, kept binary")


def removal_summary(cut: DataFrame) -> DataFrame:
    """Per document the counts of bytes and runs removed, and a checksum of what is left."""
    removed = F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda n, x: n + x)
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
