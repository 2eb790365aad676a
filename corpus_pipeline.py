"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, stored as Parquet in between:
documents of poor quality go, repeated runs of lines are cut out, one document
of each group of near-duplicates stays, sources are mixed to their weights,
and the token ids are packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm import line_dedup, mixing, packing, quality_model
from frostline.llm.common import ASCII_SPACES
from frostline.llm.near_duplicates import near_duplicates
from frostline.llm.queries import MIN_QUALITY, SEQUENCE_END, SEQUENCE_TOKENS, word_tokenizer
from frostline.session import materialize, numbered_rows, read_table, sized_broadcast


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality network, trained on the labelled ones, doesn't reject; all if none is labelled."""
    network = quality_model.train_on(docs, read_table(spark, data_dir, "labels"))
    if not network.trained:
        return docs
    scored = quality_model.score_quality(docs.withColumnRenamed("score", "_kept_score"), network)
    return scored.where(F.col("score") >= MIN_QUALITY).drop("score").withColumnRenamed("_kept_score", "score")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without runs of lines that occurred before; those left without a word go."""
    cut = line_dedup.drop_repeated_lines(docs)
    emptied = (F.col("n_lines_removed") > 0) & (F.length(F.translate("text", ASCII_SPACES, "")) == 0)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return cut.where(~emptied).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id.

    Rows are told apart by their place in the table: of several that share
    this id, or all lack one, the first stays.
    """
    rows = numbered_rows(docs, "_row")
    groups = materialize(near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id", "kept"), "groups")
    several = materialize(groups.where("NOT kept").select("component_id").distinct(), "several")
    members = groups.join(sized_broadcast(several), "component_id").select("_row", "component_id")
    members = materialize(rows.select("_row", "doc_id").join(sized_broadcast(members), "_row"), "members")
    chosen = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("_row"))
    dropped = materialize(members.select("_row").join(sized_broadcast(chosen.select("_row")), "_row", "left_anti"), "dropped")
    return rows.join(sized_broadcast(dropped), "_row", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out, so that each source has its share of the words."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, each piece with its place in a sequence."""
    return packing.place_pieces(packing.token_pieces(docs, word_tokenizer(), SEQUENCE_TOKENS, SEQUENCE_END), SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", cut_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
