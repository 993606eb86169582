"""Passages that repeat across documents, removed from all but the first one.

1. Every window of ``length`` bytes is represented by the smallest hash of the short byte runs
   inside it, its anchor. Equal windows have equal anchors, and neighbours mostly share one,
   so a text has about one anchor for every 18 bytes.
2. Anchors that occur once only are done with. For the others, the stretches of text
   whose windows they represent are brought together by anchor.
3. There the windows are put in suffix order. Equal ones are then neighbours, found by the
   common prefix of adjacent suffixes, and are removed from all but the smallest document.
   Only the windows of an anchor too common for one task go by a hash of their own instead.

Texts are spread over buckets. A bucket sends equal stretches once, and nothing but stretches with
repeated anchors leaves it.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, types as T

from cadence.llm import hashing
from cadence.llm.corpus import binary_pieces
from cadence.llm.repeated_keys import Keys, Repeated, cut, in_buckets, joined, repeated
from cadence.llm.suffix_order import same_start, suffix_order

#: Bytes of the runs that are hashed for anchors.
RUN = 16
#: Parts of a group that are compared one after the other: suffixes are sorted fastest in a cache.
PARTS = 32


@dataclass
class Stretches:
    """Runs of neighbouring windows with one anchor: text (row), first window and number of
    windows (bytes from the start of the chunk), and the anchor's key."""

    text: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    key: np.ndarray


def stretches(texts: hashing.Texts, length: int) -> Stretches:
    n, span = len(texts.data), length - RUN + 1
    none = np.zeros(0, np.int64)
    if n < length:
        return Stretches(none, none, none, none.astype(np.uint64))
    at = np.arange(n - RUN + 1)
    low = hashing.range_hashes(hashing.range_sums(texts.data), at, at + RUN)
    hashes, place, have = low, at.astype(np.int32), 1
    while have < span:  # the smallest hash of twice as many runs, the first of equal ones
        step = min(have, span - have)
        later = low[step:] < low[:-step]
        low = np.where(later, low[step:], low[:-step])
        place = np.where(later, place[step:], place[:-step])
        have += step
    edges = np.zeros(n + 1, np.int64)
    long = texts.ends - texts.starts >= length
    edges[texts.starts[long]] += 1
    edges[texts.ends[long] - length + 1] -= 1
    inside = np.cumsum(edges)[:len(place)] > 0
    new = np.ones(len(place), bool)
    new[1:] = place[1:] != place[:-1]
    new[texts.starts[long]] = True
    first = np.flatnonzero(new & inside)
    stop = np.flatnonzero(np.concatenate([new | ~inside, [True]]))
    windows = stop[np.searchsorted(stop, first, "right")] - first
    text = np.searchsorted(texts.starts[long], first, "right") - 1
    key = hashing.mix(hashes[place[first]])  # anchors are small hashes; mixed again, they spread over all segments
    return Stretches(np.flatnonzero(long)[text], first, windows, key)


def bytes_of(column: pa.Array) -> np.ndarray:
    """The bytes of all values of a binary column without nulls."""
    offsets = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, column.offset * 4)
    return np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]


@dataclass
class Pieces:
    """Stretches of text to compare: group of their anchor, hash of their bytes, document, text
    hash, place in the document, and bytes."""

    group: np.ndarray
    content: np.ndarray
    doc: np.ndarray
    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    data: np.ndarray

    def take(self, rows: np.ndarray) -> Pieces:
        data = binary_pieces(self.data, self.size).take(pa.array(rows, pa.int64()))
        return Pieces(self.group[rows], self.content[rows], self.doc[rows], self.text[rows], self.start[rows], self.size[rows], bytes_of(data))


def settle_equal(pieces: Pieces) -> tuple[np.ndarray, Pieces]:
    """Of pieces equal as a whole, those outside the smallest document are repeats: returns their
    rows as spans (document, text hash, start, end), and the pieces that stay open."""
    if not len(pieces.doc):
        return np.zeros((0, 4), np.int64), pieces
    by = np.lexsort((pieces.doc, pieces.content))
    content = pieces.content[by]
    first = np.flatnonzero(np.concatenate([[True], content[1:] != content[:-1]]))
    least = np.repeat(pieces.doc[by][first], np.diff(np.append(first, len(by))))
    later = by[pieces.doc[by] > least]
    spans = np.stack([pieces.doc[later], pieces.text[later], pieces.start[later], pieces.start[later] + pieces.size[later]], 1)
    return spans, pieces.take(np.sort(by[pieces.doc[by] == least]))


def repeated_windows(pieces: Pieces, length: int) -> np.ndarray:
    """Spans of the windows that also occur in a piece of a smaller document."""
    if not len(pieces.doc):
        return np.zeros((0, 4), np.int64)
    # A zero byte parts the pieces, or those of one repeated character would form endless runs.
    ends = np.cumsum(pieces.size)
    data = np.insert(pieces.data, ends, 0)
    starts = ends - pieces.size + np.arange(len(ends))
    edges = np.bincount(starts, minlength=len(data) + 1) - np.bincount(
        starts + pieces.size - length + 1, minlength=len(data) + 1)
    order = suffix_order(data, np.cumsum(edges)[:-1] > 0)
    piece = np.searchsorted(starts, order, "right") - 1
    first = np.flatnonzero(np.concatenate([[True], ~same_start(data, order, length)]))
    least = np.minimum.reduceat(pieces.doc[piece], first)
    at = np.sort(order[pieces.doc[piece] > np.repeat(least, np.diff(np.append(first, len(order))))])
    piece = np.searchsorted(starts, at, "right") - 1
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) > 1) | (np.diff(piece) > 0)
    first, last = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(at))[:np.count_nonzero(new)] - 1
    own = piece[first]
    shift = pieces.start[own] - starts[own]
    return np.stack([pieces.doc[own], pieces.text[own], at[first] + shift, at[last] + shift + length], 1)


def common_windows(pieces: Pieces, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and span of each window of the pieces, and the spans of those that also occur in a
    smaller document here. Only the others are among the first."""
    if not len(pieces.doc):
        return np.zeros((0, 5), np.int64), np.zeros((0, 4), np.int64)
    ends = np.cumsum(pieces.size)
    count = pieces.size - length + 1
    piece = np.repeat(np.arange(len(count)), count)
    within = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
    at = (ends - pieces.size)[piece] + within
    window = hashing.range_hashes(hashing.range_sums(pieces.data), at, at + length).view(np.int64)
    doc, text, start = pieces.doc[piece], pieces.text[piece], pieces.start[piece] + within
    by = np.argsort(window, kind="stable")
    first = np.flatnonzero(np.concatenate([[True], np.diff(window[by]) != 0]))
    least = np.empty_like(doc)
    least[by] = np.repeat(np.minimum.reduceat(doc[by], first), np.diff(np.append(first, len(by))))
    rest, later = np.flatnonzero(doc == least), np.flatnonzero(doc > least)
    # Neighbouring windows of one piece make one span.
    new = np.ones(len(later), bool)
    new[1:] = (np.diff(later) > 1) | (np.diff(piece[later]) > 0)
    head, tail = later[new], later[np.append(new[1:], True)] if len(later) else later
    return (np.stack([window[rest], doc[rest], text[rest], start[rest], start[rest] + length], 1),
            np.stack([doc[head], text[head], start[head], start[tail] + length], 1))


#: What is sent for comparison. Kinds: spans that go already, pieces, and windows of common anchors.
_SPANS, _PIECES, _WINDOWS = range(3)
_ROWS = "bucket long, kind int, target long, docs binary, texts binary, starts binary, sizes binary, data binary"
_NAMES = [c.split()[0] for c in _ROWS.split(", ")]


def _rows(bucket, kind: int, target: pa.Array, blobs: list[pa.Array]) -> pa.Table:
    """Rows of blobs; a bucket for all of them, or one for each."""
    bucket = pa.array(np.broadcast_to(bucket, len(target)), pa.int64())
    blobs = blobs + [pa.array([b""] * len(target), pa.binary())] * (5 - len(blobs))
    return pa.Table.from_arrays([bucket, pa.array(np.full(len(target), kind), pa.int32()), target, *blobs], _NAMES)


def _span_rows(bucket: np.ndarray, spans: np.ndarray) -> pa.Table:
    """Spans (document, text hash, start, end) as a row for each bucket."""
    by = np.argsort(bucket, kind="stable")
    used, blobs = cut(bucket[by], *spans[by, :2].T, spans[by, 2].astype("<i4"), (spans[by, 3] - spans[by, 2]).astype("<i4"))
    return _rows(used.to_numpy(), _SPANS, used, blobs)


def _spans(texts: DataFrame, anchors: DataFrame, segments: int, groups: int, length: int) -> DataFrame:
    """For each bucket the spans that go: ``docs``, ``texts`` (their hashes), ``starts`` and ``sizes``."""

    def pieces_of(texts: pa.Table, known: Repeated) -> Pieces:
        none = np.zeros(0, np.int64)
        found = [Pieces(none, none.astype(np.uint64), none, none, none, none, none.astype(np.uint8))]
        for batch in texts.filter(pc.is_valid(texts["doc_id"])).to_batches() if len(known) else []:
            ids, hashes = batch["doc_id"].to_numpy(), batch["text_hash"].to_numpy()
            for chunk in hashing.chunks(batch["text"]):
                here = stretches(chunk, length)
                again, common = known.find(here.key)
                text, first, size = here.text[again], here.first[again], here.windows[again] + length - 1
                ends = np.cumsum(size)
                data = chunk.data[np.repeat(first - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)]
                group = np.where(common[again], -1, (here.key[again] % np.uint64(groups * PARTS)).astype(np.int64))
                content = hashing.range_hashes(hashing.range_sums(chunk.data), first, first + size)
                found.append(Pieces(group, content, ids[chunk.first + text], hashes[chunk.first + text], first - chunk.starts[text], size, data))
        return Pieces(*(np.concatenate([getattr(f, c) for f in found]) for c in Pieces.__annotations__))

    def send(texts: pa.Table, anchors: pa.Table) -> pa.Table:
        """What a bucket has to compare with others, after it has compared equal pieces itself."""
        bucket = (texts if len(texts) else anchors)["bucket"][0].as_py()
        gone, rest = settle_equal(pieces_of(texts, Repeated(anchors, segments)))
        windows, more = common_windows(rest.take(np.flatnonzero(rest.group < 0)), length)
        gone = np.concatenate([gone, more]).astype(np.int64)
        by = np.argsort(rest.group, kind="stable")
        rest = rest.take(by[np.count_nonzero(rest.group < 0):])
        # A piece is shorter than two windows, so that its part fits behind its size.
        sizes = (rest.size | rest.group % PARTS << 8).astype("<i4")
        target = rest.group // PARTS
        groups_used, blobs = cut(target, rest.doc, rest.text, rest.start.astype("<i4"), sizes)
        ends = np.append(0, np.cumsum(rest.size))[np.append(np.searchsorted(target, groups_used), len(target))]
        blobs.append(pa.array([rest.data[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary()))
        target = windows[:, 0] % groups
        by = np.argsort(target, kind="stable")
        targets, parts = cut(target[by], *(windows[by, c] for c in (1, 2)), windows[by, 3].astype("<i4"), windows[by, 0])
        parts.insert(3, pa.array([b""] * len(targets), pa.binary()))
        return pa.concat_tables([_span_rows(np.full(len(gone), bucket), gone), _rows(bucket, _PIECES, groups_used, blobs),
                                 _rows(bucket, _WINDOWS, targets, parts)])

    def compare(table: pa.Table) -> pa.Table:
        kind = table["kind"][0].as_py()
        if kind == _SPANS:
            return table
        doc, text, start = joined(table["docs"]), joined(table["texts"]), joined(table["starts"], "<i4").astype(np.int64)
        bucket = np.repeat(table["bucket"].to_numpy(), [len(d) // 8 for d in table["docs"].to_pylist()])
        row = np.arange(len(doc))  # spans carry the row that they come from in place of the text
        if kind == _WINDOWS:
            window = joined(table["data"])
            by = np.lexsort((doc, window))
            first = np.flatnonzero(np.concatenate([[True], np.diff(window[by]) != 0]))
            later = by[doc[by] > np.repeat(doc[by][first], np.diff(np.append(first, len(by))))]
            spans = np.stack([doc[later], later, start[later], start[later] + length], 1)
        else:
            part, size = np.divmod(joined(table["sizes"], "<i4").astype(np.int64), 256)
            pieces, spans = Pieces(part, row, doc, row, start, size, joined(table["data"], "u1")), []
            for k in np.unique(part):
                here = pieces.take(np.flatnonzero(part == k))
                ends = np.cumsum(here.size)
                here.content = hashing.range_hashes(hashing.range_sums(here.data), ends - here.size, ends)
                gone, rest = settle_equal(here)
                spans += [gone, repeated_windows(rest, length)]
            spans = np.concatenate(spans).astype(np.int64)
        row = spans[:, 1].copy()
        spans[:, 1] = text[row]
        return _span_rows(bucket[row], spans)

    sent = texts.groupBy("bucket").cogroup(anchors.groupBy("bucket")).applyInArrow(send, _ROWS)
    return sent.groupBy("kind", "target").applyInArrow(compare, _ROWS)


def _left_over(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Each text without its spans."""
    kept = [f for f in texts.schema if f.name == "kept"]

    def leave(texts: pa.Table, spans: pa.Table) -> pa.Table:
        doc, text, start, size = joined(spans["docs"]), joined(spans["texts"]), joined(spans["starts"], "<i4"), joined(spans["sizes"], "<i4")
        gone: dict[tuple, list] = {}
        by = np.argsort(start, kind="stable")
        for d, t, a, n in zip(*(c[by].tolist() for c in (doc, text, start, size)), strict=True):
            gone.setdefault((d, t), []).append((a, a + n))
        out = []
        for key, value in zip(zip(texts["doc_id"].to_pylist(), texts["text_hash"].to_pylist(), strict=True), texts["text"].to_pylist(), strict=True):
            data, left, at, runs = value.encode(), [], 0, 0
            for first, stop in gone.get(key, ()):
                if first > at or not runs:
                    left.append(data[at:first])
                    runs += 1
                at = max(at, stop)
            left = b"".join([*left, data[at:]]) if runs else data
            out.append((len(data), len(data) - len(left), runs, hashlib.sha256(left).hexdigest(), left.decode(errors="ignore")))
        columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True) if out else [[]] * 5, [pa.int64()] * 3 + [pa.string()] * 2, strict=True)]
        return pa.Table.from_arrays([texts["doc_id"], *columns, *(texts[f.name] for f in kept)],
                                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text", *(f.name for f in kept)])

    schema = T.StructType.fromDDL("doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")
    return texts.groupBy("bucket").cogroup(spans.groupBy("bucket")).applyInArrow(leave, T.StructType([*schema, *kept]))


def repeated_passages(documents: DataFrame, length: int = 50, kept: Column | None = None, task_bytes: int = 16 << 20,
                      common: int = 50_000) -> DataFrame:
    """Removes from every text each byte that a string of ``length`` bytes covers which also
    starts in a document with a smaller id.

    documents: columns ``doc_id`` and ``text``; others are ignored and a null text counts as
    empty. Texts are compared as UTF-8 bytes as they came in, and no match crosses from one
    to another. Rows with the same id count as one document; a row without an id loses and
    takes nothing. length: 24 to 56. kept: something else of each row to return with it.
    task_bytes: about how much text a task holds. common: how often an anchor occurs before its
    windows are spread over tasks.
    Returns doc_id, n_bytes, n_removed, n_spans (removed runs), kept_sha256 (of the bytes that
    stay), kept_text (a character that has lost some of its bytes goes as a whole) and kept, if
    given. Each row gives one row.
    """
    if not RUN + 8 <= length <= 56:
        raise ValueError("length is 24 to 56 bytes")
    texts, size, segments = in_buckets(documents, task_bytes, kept)

    def anchors_of(texts: hashing.Texts) -> Keys:
        here = stretches(texts, length)
        return here.key, here.text, np.ones(len(here.key), bool)

    anchors = repeated(texts, segments, anchors_of, common)
    return _left_over(texts, _spans(texts, anchors, segments, size // task_bytes + 1, length))
