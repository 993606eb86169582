"""The documents that match a set of search items best, ranked by the terms they share.

1. Each document is reduced to how often it holds each term of the items.
2. Documents with equal counts and an equal length class score alike for every item, so they
   become one: they are grouped by a hash, and within it by the counts themselves. A class
   keeps its smallest ids, as many as a result can hold.
3. Classes are scored once against all items. Each task keeps the best few of every item.
4. The classes that lead are expanded to documents, those with smaller ids first.

Items are answered in blocks of bounded size, each in a pass of its own over the documents.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from cadence.llm import hashing
from cadence.llm.corpus import binary_pieces, text_or_empty
from cadence.sources.tables import saved

#: Bytes that part terms: all of ASCII but digits and letters.
BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Bytes of item texts that are answered in one pass.
BLOCK_BYTES = 4 << 20
_ENTRY = np.dtype([("term", "<u4"), ("n", "<u4")])


def _item_terms(items: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of all items behind each other, and their number per item."""
    found = [hashing.word_hashes(texts, breaks=BREAKS) for texts in hashing.chunks(pa.array(items, pa.string()))]
    return np.concatenate([h for h, _ in found]), np.concatenate([n for _, n in found])


def _term_counts(documents: DataFrame, terms: np.ndarray) -> DataFrame:
    """doc_id, n (all terms of the text) and counts (how often it holds each of ``terms``)."""

    def run(batches):
        for batch in batches:
            for texts in hashing.chunks(batch["text"]):
                words, n = hashing.word_hashes(texts, breaks=BREAKS)
                place = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
                known = terms[place] == words
                text = np.repeat(np.arange(len(n)), n)[known]
                found, count = np.unique(text * len(terms) + place[known], return_counts=True)
                entries = np.empty(len(found), _ENTRY)
                entries["term"], entries["n"] = found % len(terms), count
                sizes = np.bincount(found // len(terms), minlength=len(n))
                ids = batch["doc_id"].slice(texts.first, len(n)).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([ids, pa.array(n, pa.int64()), binary_pieces(entries, sizes)], ["doc_id", "n", "counts"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, counts binary")


def _documents_with(counts: DataFrame, n_terms: int) -> np.ndarray:
    """For each term, the number of documents that hold it."""

    def run(batches):
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["counts"].to_pylist()), _ENTRY)["term"], minlength=n_terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "documents"])

    parts = counts.select("counts").mapInArrow(run, "term long, documents long")
    out = np.zeros(n_terms, np.int64)
    for r in parts.groupBy("term").agg(F.sum("documents").alias("n")).toLocalIterator():
        out[r["term"]] = r["n"]
    return out


def _leading_classes(classes: DataFrame, terms: np.ndarray, sizes: np.ndarray, weights: np.ndarray, limit: int) -> DataFrame:
    """The classes that lead in each task: item, score and ids. terms: those of all items behind
    each other; sizes: their number per item; weights: of each term, by its number."""
    asked = np.flatnonzero(sizes)
    first = np.cumsum(sizes[asked]) - sizes[asked]

    def best(item, score, ids):
        """The leading rows of each item, and the score of its last one if there are enough."""
        by = np.lexsort(([i[0] for i in ids], -score, item))
        rank = np.arange(len(by)) - np.searchsorted(item[by], item[by])
        least = np.ones(len(asked), np.int64)
        last = by[rank == limit - 1]
        least[item[last]] = score[last]
        by = by[rank < limit]
        return item[by], score[by], [ids[k] for k in by.tolist()], least

    def run(batches):
        item, score, ids, least = np.zeros(0, np.int64), np.zeros(0, np.int64), [], np.ones(len(asked), np.int64)
        for batch in batches:
            for at in range(0, len(batch), 128):
                rows = batch.slice(at, 128)
                data = rows["counts"].to_pylist()
                entries = np.frombuffer(b"".join(data), _ENTRY)
                of = np.repeat(np.arange(len(data)), [len(d) // _ENTRY.itemsize for d in data])
                term, n = entries["term"].astype(np.int64), entries["n"].astype(np.int64)
                # A row for each term, so that the terms of an item are gathered in one piece.
                table = np.zeros((len(weights), len(data)), np.int64)
                table[term, of] = weights[term] * (1_000_000_000 * n // (1000 * n + 12 * rows["m"].to_numpy()[of]))
                scores = np.add.reduceat(table[terms], first)
                hit, column = np.nonzero(scores >= least[:, None])
                members = rows["ids"].to_pylist()
                item, score = np.append(item, hit), np.append(score, scores[hit, column])
                ids += [members[c] for c in column.tolist()]
                if len(ids) > 8 * limit * len(asked):
                    item, score, ids, least = best(item, score, ids)
        item, score, ids, _ = best(item, score, ids)
        yield pa.RecordBatch.from_arrays([pa.array(asked[item]), pa.array(score), pa.array(ids, pa.list_(pa.int64()))], ["item", "score", "ids"])

    return classes.mapInArrow(run, "item long, score long, ids array<long>")


def _search(documents: DataFrame, items: list[str], limit: int) -> DataFrame:
    """The leading documents of each item: item (its place), rank, doc_id and score."""
    hashes, sizes = _item_terms(items)
    terms = np.unique(np.append(hashes, np.uint64(0)))
    counts = saved(_term_counts(documents, terms), "term-counts")
    held, total = counts.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.array([math.floor(1000 * math.log((2 * held + 2) / (2 * n + 1))) for n in _documents_with(counts, len(terms)).tolist()])
    length = F.expr(f"75 + (25 * n * {held}L) div {max(total, 1)}L")
    found = counts.where("octet_length(counts) > 0 AND doc_id IS NOT NULL").select("doc_id", length.alias("m"), "counts").withColumn(
        "hash", F.xxhash64("m", "counts"))
    alike = ["hash", "m", "counts"]
    place = F.row_number().over(Window.partitionBy(*alike).orderBy("doc_id"))
    classes = found.withColumn("place", place).where(F.col("place") <= limit).groupBy(*alike).agg(
        F.array_sort(F.collect_list("doc_id")).alias("ids")).select("m", "counts", "ids")
    leading = _leading_classes(classes, np.searchsorted(terms, hashes), sizes, weights, limit)

    def ranked(rows: DataFrame, order: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), order))
        return rows.withColumn("rank", rank).where(F.col("rank") <= limit)

    leading = ranked(leading.withColumn("first", F.col("ids")[0]), "first")
    return ranked(leading.select("item", "score", F.explode("ids").alias("doc_id")), "doc_id")


def lexical_search(documents: DataFrame, items: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` documents that match each item best, with a score above 0.

    documents: columns ``doc_id`` and ``text``; items: ``item_id`` and ``text``; others are ignored.
    Terms are runs of ASCII letters and digits and of all other characters beyond ASCII, A-Z
    lower-cased; a null text has none. A term weighs more the fewer documents hold it, and counts
    less with each repetition and in longer documents; repeated terms of an item count each time.
    Equal scores go by ascending doc_id. Each row of the documents ranks by itself; one without an id
    counts in the statistics but never ranks. Equal rows of the items are one; items that share an
    id but not the text are answered one by one.
    Returns item_id, rank (from 1), doc_id and score.
    """
    spark = documents.sparkSession
    asked = items.select("item_id", text_or_empty().alias("text")).distinct()
    blocks = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    asked = saved(asked.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))), "search-items")
    kind = asked.schema["item_id"].dataType.simpleString()
    out = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for block in range(blocks):
        rows = asked.where(F.col("block") == block).collect()
        if rows:
            names = spark.createDataFrame([(k, r["item_id"]) for k, r in enumerate(rows)], f"item long, item_id {kind}")
            found = _search(documents, [r["text"] for r in rows], limit).join(names, "item")
            out = out.unionByName(found.select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"))
    return out
