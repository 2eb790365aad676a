"""The corpus jobs over a folder of stored tables, each a function of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm import line_dedup, mixing, packing, quality_model, secret_scan, substring_dedup, text_rules, token_store, vector_search, warc
from frostline.llm.near_duplicates import near_duplicates as near_duplicate_groups
from frostline.session import fresh_dir, read_table

DOCUMENT_END = 2
SEQUENCE_END = 1
SEQUENCE_TOKENS = 4096
MIN_QUALITY = 0.3


def word_tokenizer() -> str:
    """The word tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token files and read them back: position, length and checksum of each."""
    shards = token_store.write_store(read_table(spark, data_dir, "documents"), word_tokenizer(), DOCUMENT_END)
    return token_store.read_store(spark, shards).select(
        "doc_id", "start", F.floor(F.octet_length("tokens") / 4).alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mix = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mixing.words_taken(mix).select("doc_id", "size", "source_size", "target", "taken")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances from the language's usual writing and the verdict for each document."""
    return text_rules.judge_texts(read_table(spark, data_dir, "documents")).drop("lang")


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the runs of lines that occurred before."""
    return line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens."""
    pieces = packing.token_pieces(read_table(spark, data_dir, "documents"), word_tokenizer(), SEQUENCE_TOKENS, SEQUENCE_END)
    return packing.place_pieces(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"), SEQUENCE_TOKENS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The network's score of every document; a fifth of the ids is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    network = quality_model.train_on(docs, read_table(spark, data_dir, "labels"))
    return quality_model.score_quality(docs, network, ["doc_id"]).select(
        "doc_id", quality_model.held_out().alias("held_out"), "score", (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return vector_search.top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def web_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives and read the records back, with size and digest of the payloads as stored."""
    folder = fresh_dir(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder, payload=False, measured=True).select(
        warc.page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", warc.page_of("refers_to").alias("refers_to"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=4, percent=80)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without strings of 50 bytes that an earlier one holds."""
    return substring_dedup.removal_summary(substring_dedup.drop_repeated_bytes(read_table(spark, data_dir, "documents"), 50))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of the secrets in each document, by patterns and by how random their characters are."""
    docs = read_table(spark, data_dir, "documents")
    ratios = secret_scan.log_ratios(secret_scan.count_caught(docs))
    return secret_scan.secret_summary(secret_scan.find_secrets(docs, ratios, ["doc_id"]))
