"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and all that the one before it kept. All but the
last return the columns of ``docs``. A row's id is ``doc_id``: rows that share one stay or go
together, and a row without one is never taken for a copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cadence.llm.exact_copies import exact_copies
from cadence.llm.jobs import tokenizer_file
from cadence.llm.near_copies import near_copies
from cadence.llm.packing import pack_documents
from cadence.llm.quality import judge
from cadence.llm.repeated_passages import repeated_passages
from cadence.operators.membership import without
from cadence.sources.tables import read_table, saved


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the fixed rules and the limits of their language and source."""
    return judge(docs).where("kept").select("document.*")


def exact_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of texts that are equal but for white space."""
    return without(docs, exact_copies(docs).where("NOT kept").select("doc_id"))


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    return without(docs, near_copies(docs).where("doc_id != component_id").select("doc_id"))


def passage_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without the passages that an earlier document holds; texts of nothing else go."""
    others = {c: f"c{k}" for k, c in enumerate(docs.columns)}  # names of their own, whatever the columns are called
    row = F.struct(docs["text"].isNull().alias("no_text"), *(docs[c].alias(k) for c, k in others.items() if c != "text"))
    cut = repeated_passages(docs, kept=row)
    changed = F.col("n_removed") > 0
    columns = {c: F.col(f"kept.{k}") for c, k in others.items()} | {"text": F.when(~F.col("kept.no_text"), F.col("kept_text"))}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(changed, F.length("kept_text").cast(docs.schema["n_chars"].dataType)).otherwise(columns["n_chars"])
    return cut.where(~changed | (F.col("kept_text") != "")).select(*(column.alias(c) for c, column in columns.items()))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of up to 1024 tokens, a row for each piece of a document."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near-copy dedup", near_dedup),
    ("passage dedup", passage_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
