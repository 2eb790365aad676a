"""Mix document sources to target weights with a low-discrepancy schedule.

Each source is shuffled and cut into blocks of equally many words.  Slot ``t``
of the mix takes the ``t``-th point of the golden-ratio sequence; the source
whose interval of cumulative shares holds the point fills the slot with its
next block.  Any stretch of the mix therefore stays close to the target
weights, and a rerun gives the same mix.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.llm.common import running_total, word_count
from frostline.session import materialize, numbered_rows, sized_broadcast

GOLDEN = (math.sqrt(5) - 1) / 2
LOW_BITS = 1 << 20  # slot numbers are split here, so that the points keep their precision
SLOTS_PER_PIECE = 1 << 16
WORDS_PER_PIECE = 1 << 18


class Mix(NamedTuple):
    """``documents``: row_no, doc_id, size, source_no, source_size, target.
    ``parts``: slot, source_no, block, epoch, row_no, doc_id, from_word, to_word
    (positions inside the document), in the order of ``slot``."""

    documents: DataFrame
    parts: DataFrame


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """Words that each source contributes, from rows of ``source`` and ``source_size``.

    Sources in code-point order (null last) take ``weights`` in turn and share
    the total of all sizes.  A target stops at ``max_repeats`` times its
    source's size, and what is above goes to the other sources by weight: with
    sources ordered by cap per weight, the final level is the highest that
    remains after capping any number of the first ones.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        sizes.withColumn("source_no", (F.row_number().over(by_name) - 1).cast("long"))
        .withColumn("weight", weight)
        .withColumn("cap", F.col("source_size").cast("double") * max_repeats)
        .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                    / F.sum("weight").over(onwards))
        .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_no", "source_size", "target")
    )


def _schedule(sources: DataFrame) -> DataFrame:
    """Slots with their source and the source's turn (0, 1, ...), each source exactly ``quota`` times."""
    spark = sources.sparkSession
    order = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    ranges = sources.withColumn("first", F.coalesce(F.sum("quota").over(order), F.lit(0)))
    n_slots, n_sources = ranges.agg(F.coalesce(F.sum("quota"), F.lit(0)), F.count("*")).first()
    cells = max(1024, n_sources)
    shares = (
        ranges.where("quota > 0")
        .withColumn("low", F.col("first") / F.lit(max(n_slots, 1)))
        .withColumn("high", (F.col("first") + F.col("quota")) / F.lit(max(n_slots, 1)))
        .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * cells), F.floor(F.col("high") * cells))))
        .select("source_no", "quota", "low", "high", "cell")
    )
    point = F.floor(F.col("slot") / LOW_BITS) * (GOLDEN * LOW_BITS % 1) + F.col("slot") % LOW_BITS * GOLDEN
    slots = (
        spark.range(n_slots).withColumnRenamed("id", "slot")
        .withColumn("point", point - F.floor(point))
        .withColumn("cell", F.floor(F.col("point") * cells))
        .join(shares, "cell").where("point >= low AND point < high")
        .select("slot", "source_no", "quota", F.floor(F.col("slot") / SLOTS_PER_PIECE).alias("piece"))
    )
    turns = running_total(slots, ["source_no"], "piece", ["slot"], F.lit(1), "turn").where("turn < quota")
    # The sequence misses a source's quota by a few slots at most; those follow at the end.
    late = (
        sources.where("quota > 0").join(turns.groupBy("source_no").agg(F.count("*").alias("had")), "source_no", "left")
        .withColumn("had", F.coalesce("had", F.lit(0))).where("had < quota")
        .withColumn("turn", F.explode(F.sequence("had", F.col("quota") - 1)))
        .withColumn("slot", F.lit(n_slots) - 1 + F.row_number().over(Window.orderBy("turn", "source_no")))
    )
    return turns.select("slot", "source_no", "turn").unionByName(late.select("slot", "source_no", "turn"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = 3,
                block_words: int = 4096, seed: int = 17, row_no: Column | None = None) -> Mix:
    """Mix ``docs`` (doc_id, text, source) to the target weights.

    Blocks hold ``block_words`` words, or a 256th of a small source.  A source
    whose target is above its size goes round again, no document more than
    ``max_repeats`` times.  Null and empty texts have no words and are never
    taken; a null source is a source of its own; repeated rows are separate
    documents; an empty table gives an empty mix.  ``row_no`` numbers the rows
    if the caller has to find them again.
    """
    sized = materialize(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                    (F.monotonically_increasing_id() if row_no is None else row_no).alias("row_no")), "mix-sizes")
    sources = materialize(
        source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
        .withColumn("block_size", F.greatest(F.lit(1), F.least(F.lit(block_words), F.floor(F.col("source_size") / 256))).cast("long"))
        .withColumn("n_blocks", F.ceil(F.col("source_size") / F.col("block_size")))
        .withColumn("quota", F.round(F.col("target") / F.col("block_size")).cast("long")), "mix-sources")
    shuffled = F.xxhash64("doc_id", F.lit(seed))
    pieces = F.ceil((F.col("source_size") + 1) / WORDS_PER_PIECE)
    documents = materialize(
        sized.join(sources, sized["source"].eqNullSafe(sources["source"]))
        .select("row_no", "doc_id", "size", "source_no", "source_size", "target", "block_size", shuffled.alias("place"))
        .withColumn("piece", F.floor((F.col("place") / F.lit(2.0**64) + 0.5) * pieces)), "mix-documents")
    blocks = (
        running_total(documents.where("size > 0"), ["source_no"], "piece", ["place", "doc_id", "row_no"], F.col("size"), "first_word")
        .withColumn("block", F.explode(F.sequence(
            F.floor(F.col("first_word") / F.col("block_size")),
            F.floor((F.col("first_word") + F.col("size") - 1) / F.col("block_size")))))
        .withColumn("from_word", F.greatest(F.lit(0), F.col("block") * F.col("block_size") - F.col("first_word")))
        .withColumn("to_word", F.least("size", (F.col("block") + 1) * F.col("block_size") - F.col("first_word")))
        .select("source_no", "block", "row_no", "doc_id", "from_word", "to_word")
    )
    slots = (
        _schedule(sources).join(sources.select("source_no", "n_blocks"), "source_no")
        .select("slot", "source_no", (F.col("turn") % F.col("n_blocks")).alias("block"),
                F.floor(F.col("turn") / F.col("n_blocks")).alias("epoch"))
    )
    return Mix(documents.drop("place", "piece", "block_size"), slots.join(blocks, ["source_no", "block"]))


def words_taken(mix: Mix) -> DataFrame:
    """``mix.documents`` with ``taken``: the words that the mix takes from each document, repeats counted."""
    taken = mix.parts.groupBy("row_no").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    return mix.documents.join(taken, "row_no", "left").withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs``, a stored table, as the mix takes them: each row as often as its share of words taken, up to ``max_repeats`` times.

    A fraction becomes a whole copy for as many of the rows, chosen by a hash
    of the id.  Rows that share an id, or lack one, are told apart by their
    place in the table.
    """
    rows = numbered_rows(docs, "_row")
    taken = words_taken(mix_sources(rows, row_no=F.col("_row"), **options)).where("taken > 0")
    taken = materialize(taken.select("row_no", "doc_id", (F.col("taken") / F.col("size")).alias("share")), "taken")
    repeated = materialize(taken.groupBy("doc_id").agg(F.count("*").alias("_rows")).where("_rows > 1").withColumnRenamed("doc_id", "_doc"), "repeated-ids")
    own = F.when(F.col("_rows").isNotNull(), F.col("row_no"))
    chance = F.pmod(F.xxhash64("doc_id", own, F.lit("copy")), F.lit(1 << 20)) / F.lit(1 << 20)
    copies = (
        taken.join(sized_broadcast(repeated), taken["doc_id"].eqNullSafe(F.col("_doc")), "left")
        .select(F.col("row_no").alias("_row"), F.floor(F.col("share") + chance).cast("int").alias("_copies")).where("_copies > 0")
    )
    return (
        rows.join(copies, "_row")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*docs.columns)
    )
