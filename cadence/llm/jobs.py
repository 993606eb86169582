"""Jobs over the tables ``documents`` and ``pages``, one function of (spark, tables_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from cadence.llm import (byte_bpe, exact_copies, lexical_search, licenses, near_copies, packing, quality, repeated_passages,
                         repeated_wording, text_scores, token_files, url_filter)
from cadence.sources.tables import new_run_dir, read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that are a known licence text or hold one as a line or paragraph."""
    return licenses.scan(read_table(spark, tables_dir, "documents"), licenses.known_texts(spark))


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token-id files and list each document as read back from them."""
    files = token_files.write_token_files(read_table(spark, tables_dir, "documents"), new_run_dir(spark, "tokens"),
                                          tokenizer_file("word_bpe_49k.json"))
    return token_files.read_token_files(spark, files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the corpus into training sequences; one row for each piece of a document."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "sequence_length", "step_group")


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode the corpus with a multilingual byte-level vocabulary and decode it again."""
    texts = byte_bpe.encode_texts(read_table(spark, tables_dir, "documents"),
                                  tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return texts.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_copies.exact_copies(read_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block the URL of every page."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    judged = quality.judge(read_table(spark, tables_dir, "documents"), keep=["doc_id"])
    return judged.select("document.doc_id", *quality.COUNTS, "base_failed", "kept")


def shingle_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of every document."""
    return near_copies.near_copies(read_table(spark, tables_dir, "documents"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document."""
    return text_scores.text_scores(read_table(spark, tables_dir, "documents"))


def passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without passages that an earlier one holds."""
    return repeated_passages.repeated_passages(read_table(spark, tables_dir, "documents")).drop("kept_text")


def wording_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without runs of words that stand somewhere before."""
    return repeated_wording.repeated_wording(read_table(spark, tables_dir, "documents")).drop("kept_text")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that share most terms with each benchmark item, to find leaked ones."""
    return lexical_search.lexical_search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
