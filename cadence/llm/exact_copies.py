"""Exact duplicates: texts that are equal once white space is deleted.

Copies are combined in three stages, each comparing whole texts: inside every task before
its rows are shuffled, then inside salted parts of each digest's group, then across the
parts. A text with any number of copies reaches the last stage as one row for each salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cadence.llm.corpus import plain_spaces, text_or_empty
from cadence.sources.tables import saved


def without_space(text: Column) -> Column:
    """``text`` without ASCII white space."""
    return F.replace(plain_spaces(text, ""), F.lit(" "), F.lit(""))


def exact_copies(documents: DataFrame, salts: int = 32) -> DataFrame:
    """Which document stays of every group of equal texts.

    documents: columns ``doc_id`` and ``text``; others are ignored and a null text counts as
    empty. Of equal texts the longest original stays, then the smallest id (a null id last).
    Rows that repeat an id share its verdict. Returns one row per input row: doc_id, keep_id,
    group_size, kept, text_sha256 (of the text without white space).
    """
    content = without_space(text_or_empty())
    rows = documents.select(
        "doc_id", content.alias("content"), F.sha2(content, 256).alias("text_sha256"),
        F.struct(-F.length(text_or_empty()), F.col("doc_id").isNull(), "doc_id").alias("rank"))
    salted = rows.groupBy("text_sha256", "content", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"))
    parts = salted.agg(F.min("rank").alias("rank"), F.count(F.lit(1)).alias("n"))
    whole = parts.groupBy("text_sha256", "content").agg(F.min("rank").alias("rank"), F.sum("n").alias("group_size"))
    # From here on a text goes by its digest, length and a second hash instead of its content.
    text_key = [F.col("text_sha256"), F.length("content").alias("size"), F.xxhash64("content").alias("hash")]
    groups = saved(whole.select(*text_key, F.col("rank.doc_id").alias("keep_id"), "group_size"), "copies")
    members = rows.select("doc_id", *text_key)
    return members.join(groups, ["text_sha256", "size", "hash"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
