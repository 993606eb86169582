"""Packing of documents into training sequences of several context sizes.

A document's ids are cut into windows of the largest size; what remains goes to the
smallest size (tier) that holds it. Each tier is packed by itself, longest pieces first,
and the gap in a window is filled with the largest pieces of the shorter tiers that fit,
then with a part cut from the next larger one. Every window is therefore full; the few
ids left at the end of a task go into sequences of smaller powers of two. Sequences are
dealt to step groups of equal token counts and nearly equal attention cost.

Packing needs no shuffle: each task packs the documents it reads, in bounded memory.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cadence.llm.corpus import binary_pieces, text_slices
from cadence.llm.word_cache import WordCacheEncoder

TIERS = (128, 256, 512, 1024)

SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
          "offset long, sequence_length long, step_group long")

#: A piece of a document: length, first id in the task's arrays, row of the document.
Piece = tuple[int, int, int]


def fill(size: int, pool: list[Piece]) -> list[Piece] | None:
    """Take pieces of exactly ``size`` ids in all from ``pool`` (sorted by length), the longest
    that fit first, cutting the last one; None if the pool holds fewer ids."""
    if size > sum(p[0] for p in pool[-size:]):
        return None
    taken, gap = [], size
    while gap:
        at = bisect_right(pool, (gap, np.inf, 0))
        if at:
            piece = pool.pop(at - 1)
        else:  # only longer pieces are left: cut the shortest of them
            length, first, row = pool.pop(0)
            piece = (gap, first, row)
            insort(pool, (length - gap, first + gap, row))
        taken.append(piece)
        gap -= piece[0]
    return taken


def pack(pieces: list[Piece], tiers: tuple[int, ...] = TIERS, last: bool = True) -> tuple[list[list[Piece]], list[Piece]]:
    """Full windows of the tiers' sizes from ``pieces``, and the pieces left over.

    With ``last``, nothing is left over: the rest fills sequences of falling powers of two.
    """
    windows = []
    pool: list[Piece] = []
    for length, first, row in pieces:
        while length >= tiers[-1]:
            windows.append([(tiers[-1], first, row)])
            length, first = length - tiers[-1], first + tiers[-1]
        if length:
            pool.append((length, first, row))
    pool.sort()
    for below, size in reversed(list(zip((0, *tiers), tiers))):
        while pool and pool[-1][0] > below and (window := fill(size, pool)):
            windows.append(window)
    if last:
        left = sum(p[0] for p in pool)
        for size in (1 << k for k in reversed(range(tiers[-1].bit_length()))):
            while left >= size:
                windows.append(fill(size, pool))
                left -= size
    return windows, pool


def step_groups(windows: list[list[Piece]], step_tokens: int) -> list[int]:
    """A step group for each window: groups get at most ``step_tokens`` ids, and the windows
    that cost most attention (squared piece lengths) go to the group that has least of it."""
    sizes = [sum(p[0] for p in w) for w in windows]
    costs = [sum(p[0] ** 2 for p in w) for w in windows]
    groups = [(0, g, 0) for g in range(-(-sum(sizes) // step_tokens) or 1)]
    out = [0] * len(windows)
    for i in sorted(range(len(windows)), key=lambda i: -costs[i]):
        passed = []
        while groups and groups[0][2] + sizes[i] > step_tokens:
            passed.append(heapq.heappop(groups))
        cost, group, tokens = heapq.heappop(groups) if groups else (0, len(passed), 0)
        out[i] = group
        for entry in (*passed, (cost + costs[i], group, tokens + sizes[i])):
            if entry[2] < step_tokens:
                heapq.heappush(groups, entry)
        if not groups:
            groups.append((0, max(out) + 1, 0))
    return out


@cache
def _encoder(path: str, spaces: str) -> WordCacheEncoder:
    return WordCacheEncoder(path, spaces)


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int = 0, spaces: str = "lead",
                   tiers: tuple[int, ...] = TIERS, step_tokens: int = 1 << 16) -> DataFrame:
    """Pack the ids of every text, each followed by ``end_id``, into sequences.

    documents: columns ``doc_id`` (kept as it is, null too) and ``text``; others are ignored,
    a null text counts as empty and gives the end id alone, and every row is packed, repeated
    ones too. tiers: sequence lengths, ascending powers of two.
    Returns a row for each piece: doc_id, start (ids of its document before it), length, ids
    (little-endian unsigned 32-bit integers), doc_tokens, sequence_id, offset (in the
    sequence), sequence_length and step_group. No sequence is padded.
    """
    if any(t & (t - 1) for t in tiers) or list(tiers) != sorted(set(tiers)):
        raise ValueError("tiers are ascending powers of two")

    def rows(windows, groups, ids, starts, docs, sizes, numbers) -> pa.RecordBatch:
        flat = np.array([p for w in windows for p in w], np.int64).reshape(-1, 3)
        length, first, row = flat.T
        counts = np.array([len(w) for w in windows], np.int64)
        ends = np.cumsum(length)
        firsts = np.cumsum(counts) - counts
        offset = ends - length
        offset = offset - np.repeat(offset[firsts], counts)
        total = np.add.reduceat(length, firsts)
        taken = ids[np.repeat(first - (ends - length), length) + np.arange(ends[-1])]
        columns = [docs.take(pa.array(row)), first - starts[row], length, binary_pieces(taken, length), sizes[row],
                   np.repeat(numbers, counts), offset, np.repeat(total, counts), np.repeat(groups, counts)]
        names = [c.split()[0] for c in SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file, spaces)
        number = group = TaskContext.get().partitionId() << 40  # unique, and the same when a task runs again
        left: list[Piece] = []
        ids, starts, sizes, docs = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64), None

        def emit(windows):
            nonlocal number, group
            groups = np.array(step_groups(windows, step_tokens), np.int64)
            out = rows(windows, groups + group, ids, starts, docs, sizes, np.arange(len(windows)) + number)
            number += len(windows)
            group += int(groups.max()) + 1
            return out

        for batch in text_slices(batches):
            found, counts = encoder.encode([text or "" for text in batch["text"].to_pylist()])
            found = np.insert(found, np.cumsum(counts), end_id)
            # What earlier batches left over comes first; only its documents are kept.
            kept = sorted({row for _, _, row in left})
            place = {row: i for i, row in enumerate(kept)}
            old = [ids[starts[r]:starts[r] + sizes[r]] for r in kept]
            shift = np.cumsum([0, *map(len, old)])
            left = [(n, first - int(starts[row]) + int(shift[place[row]]), place[row]) for n, first, row in left]
            old_docs = docs.take(pa.array(kept, pa.int64())) if docs is not None else pa.array([], pa.int64())
            docs = pa.concat_arrays([old_docs, batch["doc_id"].cast(pa.int64())])
            ids = np.concatenate([*old, found])
            sizes = np.concatenate([sizes[kept], counts + 1]).astype(np.int64)
            starts = np.cumsum(sizes) - sizes
            new = [(int(sizes[r]), int(starts[r]), r) for r in range(len(kept), len(sizes))]
            windows, left = pack(left + new, tiers, last=False)
            if windows:
                yield emit(windows)
        if left:
            yield emit(pack(left, tiers)[0])

    return documents.select("doc_id", "text").mapInArrow(run, SCHEMA)
