"""Runs of words that stand elsewhere before, removed from every later place.

A window is ``window`` consecutive words of one text; all words of a window that also starts
earlier go.

1. The words of each text are cut into reference blocks of half a window that do not overlap.
   However a window lies, it holds a whole block of its own text, so a window that repeats
   holds a run of words that equals a block elsewhere.
2. All blocks are indexed by hash and probed with every run of that length, in every text.
3. Hits are extended to both sides over all windows that hold them. Of equal windows the first one
   stays; neighbours that go make up a maximal repeat.

Texts are spread over buckets, and a bucket sends a window once however often it holds it, so that no
passage is too common for one task.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from cadence.llm import hashing
from cadence.llm.repeated_keys import Keys, Repeated, cut, in_buckets, joined, repeated, segment_of

def word_runs(texts: hashing.Texts, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and place in it (words before) of every run of ``n`` words, in order."""
    words, counts = hashing.word_hashes(texts, lower=False)
    runs = np.maximum(counts - n + 1, 0)
    text = np.repeat(np.arange(len(counts)), runs)
    start = np.arange(len(text)) - (np.cumsum(runs) - runs)[text]
    at = (np.cumsum(counts) - counts)[text] + start
    return hashing.range_hashes(hashing.range_sums(words), at, at + n), text, start


def _stands_before(window: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether an equal window starts in a smaller document, or earlier in the same one."""
    by = np.lexsort((start, doc, window))
    first = np.flatnonzero(np.concatenate([[True], window[by][1:] != window[by][:-1]]))[:len(by)]
    least = np.repeat(by[first], np.diff(np.append(first, len(by))))
    found = np.zeros(len(by), bool)
    found[by] = (doc[by] != doc[least]) | (start[by] != start[least])
    return found


_WINDOWS = ["bucket", "segment", "windows", "docs", "texts", "starts"]
_BLOBS = "windows binary, docs binary, texts binary, starts binary"


def _rows(bucket: pa.Array, segment: pa.Array, blobs: list[pa.Array]) -> pa.Table:
    return pa.Table.from_arrays([bucket, segment, *blobs], _WINDOWS)


def _repeats(texts: DataFrame, hits: DataFrame, segments: int, window: int) -> DataFrame:
    """For each bucket, the windows that go: ``docs``, ``texts`` (their hashes) and ``starts``."""
    block = window // 2

    def extend(texts: pa.Table, hits: pa.Table) -> pa.Table:
        """All windows around hits. Those that stand before in this bucket go, and have no segment."""
        known = Repeated(hits, segments)
        none = np.zeros(0, np.int64)
        found = [(none, none, none, none.astype(np.int32))]
        for batch in texts.filter(pc.is_valid(texts["doc_id"])).to_batches() if len(known) else []:
            ids, hashes = batch["doc_id"].to_numpy(), batch["text_hash"].to_numpy()
            for chunk in hashing.chunks(batch["text"]):
                run, text, _ = word_runs(chunk, block)
                hit, _ = known.find(run)
                whole, own, start = word_runs(chunk, window)
                at = np.searchsorted(text, own) + start
                before = np.concatenate([[0], np.cumsum(hit)])
                holds = before[at + window - block + 1] > before[at]
                row = chunk.first + own[holds]
                found.append((whole[holds].view(np.int64), ids[row], hashes[row], start[holds].astype(np.int32)))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)]
        later = _stands_before(columns[0], columns[1], columns[3])
        segment = segment_of(columns[0].view(np.uint64), segments)
        by = np.flatnonzero(~later)
        by = by[np.argsort(segment[by], kind="stable")]
        bucket = texts["bucket"][0].as_py() if len(texts) else hits["bucket"][0].as_py()
        used, blobs = cut(segment[by], *(c[by] for c in columns))
        gone, gone_blobs = cut(np.full(np.count_nonzero(later), bucket), *(c[later] for c in columns))
        return pa.concat_tables([_rows(pa.array(np.full(len(used), bucket)), used, blobs),
                                 _rows(gone, pa.nulls(len(gone), pa.int64()), gone_blobs)])

    def compare(table: pa.Table) -> pa.Table:
        if table["segment"][0].as_py() is None:
            return table.select(_WINDOWS)
        window, doc, text, start = (joined(table[c], k) for c, k in zip(_WINDOWS[2:], ("<i8", "<i8", "<i8", "<i4"), strict=True))
        bucket = np.repeat(table["bucket"].to_numpy(), [len(w) // 8 for w in table["windows"].to_pylist()])
        later = np.flatnonzero(_stands_before(window, doc, start))
        later = later[np.argsort(bucket[later], kind="stable")]
        used, blobs = cut(bucket[later], *(c[later] for c in (window, doc, text, start)))
        return _rows(used, pa.nulls(len(used), pa.int64()), blobs)

    found = texts.groupBy("bucket").cogroup(hits.groupBy("bucket")).applyInArrow(extend, f"bucket long, segment long, {_BLOBS}")
    group = F.coalesce(F.col("segment"), -1 - F.col("bucket"))  # what goes already passes through
    return found.withColumn("group", group).groupBy("group").applyInArrow(compare, f"bucket long, segment long, {_BLOBS}")


def _left_over(texts: DataFrame, repeats: DataFrame, window: int) -> DataFrame:
    """Each text without the words of its windows that go."""

    def leave(texts: pa.Table, repeats: pa.Table) -> pa.Table:
        doc, text = joined(repeats["docs"]), joined(repeats["texts"])
        start = joined(repeats["starts"], "<i4")
        by = np.lexsort((text, doc))
        doc, text, start = doc[by], text[by], start[by]
        new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (text[1:] != text[:-1])])[:len(doc)]
        first = np.flatnonzero(new)
        starts = dict(zip(zip(doc[first].tolist(), text[first].tolist(), strict=True),
                          np.split(start, first[1:]) if len(first) else [], strict=True))
        out = []
        for doc_id, text_hash, text in zip(*(texts[c].to_pylist() for c in ("doc_id", "text_hash", "text")), strict=True):
            words = text.encode().split()  # bytes split at ASCII white space
            n, here = len(words), starts.get((doc_id, text_hash))
            if here is not None:
                edges = np.zeros(n + 1, np.int64)
                edges[here] += 1
                edges += np.bincount(here + window, minlength=n + 1) * -1
                words = [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
            kept = b" ".join(words)
            out.append((doc_id, n, n - len(words), hashlib.sha256(kept).hexdigest(), None if here is None else kept.decode()))
        columns = zip(*out, strict=True) if out else [[]] * 5
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                    ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    return texts.groupBy("bucket").cogroup(repeats.groupBy("bucket")).applyInArrow(
        leave, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")


def repeated_wording(documents: DataFrame, window: int = 20, task_bytes: int = 32 << 20) -> DataFrame:
    """Removes from every text each word that a window of ``window`` words covers which also starts
    earlier: in a document with a smaller id, or earlier in the same one.

    documents: columns ``doc_id`` and ``text``; others are ignored. Words are runs of characters
    other than ASCII white space and compared as they are; a null text has none. Rows that share an
    id count as one document, in which windows that start at the same place don't repeat each other;
    a row without an id loses and takes nothing. task_bytes: about how much text a task holds.
    Returns a row for each row: doc_id, n_words, n_removed, kept_sha256 (of the words that stay,
    joined by single spaces) and kept_text (those words; null where nothing goes).
    """
    if window < 2:
        raise ValueError("a window has at least two words")
    texts, _, segments = in_buckets(documents, task_bytes)

    def blocks_and_runs(texts: hashing.Texts) -> Keys:
        run, text, start = word_runs(texts, window // 2)
        return run, text, start % (window // 2) == 0

    return _left_over(texts, _repeats(texts, repeated(texts, segments, blocks_and_runs), segments, window), window)
