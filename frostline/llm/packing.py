"""Pack documents into training sequences by best fit over a length histogram.

Documents of equal length are interchangeable, so the plan is made over
counts: at most one histogram entry for each length up to the capacity,
however large the corpus.  Each document then takes the planned place that
belongs to its rank among the documents of its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.common import few_rows, running_total
from frostline.llm.tokens import word_encoder
from frostline.session import materialize

PLAN_SCHEMA = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, tokens binary"
PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "tokens"]
PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Rows of ``PLAN_SCHEMA``: where the documents of each length go.

    Longest first, each length goes to the open sequences with the least room
    that still holds it, as many to a sequence as fit, then to new ones.
    Sequences with the same content are planned as one run.
    """
    plan, n_sequences = [], 0
    room: list[int] = []  # the distinct amounts of room left, ascending
    runs: dict[int, list[tuple[int, int]]] = {}  # by room: first sequence and number of sequences

    def put(left: int, first: int, count: int) -> None:
        if left and count:
            if left not in runs:
                insort(room, left)
            runs.setdefault(left, []).append((first, count))

    for length in sorted(counts, reverse=True):
        rank, todo = 0, counts[length]
        while todo:
            at = bisect_left(room, length)
            if at < len(room):
                left = room[at]
                first, count = runs[left].pop()
                if not runs[left]:
                    del runs[left], room[at]
            else:
                left, first, count = capacity, n_sequences, -(-todo // (capacity // length))
                n_sequences += count
            each = left // length
            full, rest = min(count, todo // each), 0
            if full:
                plan.append((length, rank, rank + full * each, each, first, capacity - left))
                put(left - each * length, first, full)
                rank, todo = rank + full * each, todo - full * each
            if todo and full < count:  # fewer are left than one more sequence takes
                plan.append((length, rank, rank + todo, todo, first + full, capacity - left))
                put(left - todo * length, first + full, 1)
                rest, todo = 1, 0
            put(left, first + full + rest, count - full - rest)
    return plan


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1 to ``capacity``.

    Other columns pass through.  Only the counts by length reach the driver.
    """
    stored = materialize(pieces.withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()), "pieces")
    counts = {r["length"]: r["count"] for r in stored.groupBy("length").count().collect()}
    plan = stored.sparkSession.createDataFrame(plan_best_fit(counts, capacity), PLAN_SCHEMA)
    ranked = running_total(stored, ["length"], "_part", ["_row"], F.lit(1), "_rank")
    slot = F.col("_rank") - F.col("first_rank")
    return (
        ranked.join(F.broadcast(plan), "length").where("_rank >= first_rank AND _rank < end_rank")
        .withColumn("sequence_id", F.col("first_sequence") + F.floor(slot / F.col("per_sequence")))
        .withColumn("offset", F.col("first_offset") + slot % F.col("per_sequence") * F.col("length"))
        .drop("_part", "_row", "_rank", *[c.split()[0] for c in PLAN_SCHEMA.split(", ")[1:]])
    )


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Token ids of each document with ``end_id`` behind, cut only where they exceed ``capacity``.

    ``tokens`` holds little-endian unsigned 32-bit ids.  A null or empty text
    is one piece with the end id alone.
    """
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for batch in few_rows(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = encoder.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, part))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), PIECE_TYPES)] if rows else [pa.array([], t) for t in PIECE_TYPES]
            yield pa.RecordBatch.from_arrays(columns, PIECE_COLUMNS)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE_SCHEMA)
