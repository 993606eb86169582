"""Hashes that several places of a corpus share, found without sending texts around.

Texts are spread over buckets by a hash. Each task sends the short keys of its texts to segments
of the key space, a segment sees all keys of its part, and each bucket gets back those of its keys
that repeat. A segment or bucket stands for about ``task_bytes`` of text at any size of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from cadence.llm import hashing
from cadence.llm.corpus import text_or_empty

#: Keys that a task gathers before it sends them.
_GATHER = 1 << 20
_KEY_BITS = 31

#: Hash of each key of some texts, the text's number among them, and whether others are looked up in it.
Keys = tuple[np.ndarray, np.ndarray, np.ndarray]


def in_buckets(documents: DataFrame, task_bytes: int, kept: Column | None = None) -> tuple[DataFrame, int, int]:
    """Bucket, doc_id, text_hash, text and ``kept`` (if given) of each document; bytes of all texts;
    and the number of segments for :func:`repeated`."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    text = text_or_empty()
    bucket = F.pmod(F.xxhash64("doc_id", text), F.lit(size // task_bytes + 1))
    columns = [bucket.alias("bucket"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text")]
    texts = documents.select(*columns, *([] if kept is None else [kept.alias("kept")]))
    return texts, size, 1 << (size // (2 * task_bytes)).bit_length()


def segment_of(hashes: np.ndarray, segments: int) -> np.ndarray:
    return (hashes >> np.uint64(65 - segments.bit_length())).astype(np.int64) if segments > 1 else np.zeros(len(hashes), np.int64)


def _short(hashes: np.ndarray, segments: int) -> np.ndarray:
    """The bits of a hash that follow its segment, enough to tell most keys of a segment apart."""
    return (hashes >> np.uint64(65 - segments.bit_length() - _KEY_BITS)).astype(np.uint32) & np.uint32((1 << _KEY_BITS) - 1)


def cut(target: np.ndarray, *columns: np.ndarray) -> tuple[pa.Array, list[pa.Array]]:
    """Columns cut into one binary value for each target; rows are in order of target."""
    first = np.flatnonzero(np.concatenate([[True], target[1:] != target[:-1]])) if len(target) else np.zeros(0, np.int64)
    ends = np.append(first, len(target))[1:]
    return pa.array(target[first], pa.int64()), [
        pa.array([c[a:b].tobytes() for a, b in zip(first, ends, strict=True)], pa.binary()) for c in columns]


def joined(column: pa.ChunkedArray, kind: str = "<i8") -> np.ndarray:
    """The binary values of :func:`cut` as one array again."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def shared_keys(sent: pa.Table, common: int) -> tuple[pa.Array, pa.Array]:
    """Buckets, and for each the keys of a segment that repeat and are looked up at least once.

    Keys are sorted in place together with their buckets, as a segment has a key for every word.
    """
    rows = np.empty(sum(len(k.as_buffer()) // 4 for k in sent["keys"]), np.uint64)
    at = 0
    for keys, first, steps in zip(sent["keys"], sent["first"].to_pylist(), sent["steps"], strict=True):
        keys, steps = np.frombuffer(keys.as_buffer(), "<u4"), np.frombuffer(steps.as_buffer(), "<i4")
        part = rows[at:at + len(keys)]
        part[:] = keys
        part <<= np.uint64(32)
        part |= (first + np.cumsum(steps, dtype=np.int64) - steps[0]).view(np.uint64)
        at += len(keys)
    rows.sort()  # by key, those looked up last, then bucket
    key = (rows >> np.uint64(33)).astype(np.uint32)
    same = key[1:] == key[:-1]
    again = np.zeros(len(rows), bool)
    again[1:] |= same
    again[:-1] |= same
    rows, key = rows[again], key[again]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))[:len(key)]
    ends = np.append(first, len(key))[1:]
    sizes = ends - first
    wanted = np.repeat(rows[ends - 1] >> np.uint64(32) & np.uint64(1) == 1, sizes)
    marked = (key << np.uint32(1) | np.repeat(sizes > common, sizes))[wanted]
    bucket = (rows[wanted] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    used, (found,) = cut(bucket[order], marked[order].astype("<u4"))
    return used, found


def repeated(texts: DataFrame, segments: int, keys_of: Callable[[hashing.Texts], Keys], common: int = 1 << 62) -> DataFrame:
    """For each bucket of texts, by segment, its keys that occur twice or more, at least once among
    those that are looked up; to be read by :class:`Repeated`. Keys found more than ``common`` times
    are marked."""

    def gather(batches):
        found, size = [], 0

        def flush():
            key, indexed, bucket = (np.concatenate(c) for c in zip(*found, strict=True))
            segment = segment_of(key, segments)
            by = np.lexsort((bucket, segment))
            # Steps from bucket to bucket are mostly zero, which compresses well.
            steps = np.diff(bucket[by], prepend=0).astype("<i4")
            used, blobs = cut(segment[by], (_short(key, segments) << np.uint32(1) | indexed)[by], steps)
            first = np.cumsum([0, *(len(b) // 4 for b in blobs[1].to_pylist())])[:-1]
            return pa.RecordBatch.from_arrays([used, pa.array(bucket[by][first]), *blobs], ["segment", "first", "keys", "steps"])

        for batch in batches:
            in_bucket = batch["bucket"].to_numpy()
            for chunk in hashing.chunks(batch["text"]):
                key, text, indexed = keys_of(chunk)
                if len(key):
                    found.append((key, indexed, in_bucket[chunk.first + text]))
                size += len(key)
                if size >= _GATHER:
                    yield flush()
                    found, size = [], 0
        if found:
            yield flush()

    def probe(table: pa.Table) -> pa.Table:
        used, found = shared_keys(table, common)
        return pa.table({"bucket": used, "segment": pa.array(np.full(len(used), table["segment"][0].as_py())), "found": found})

    sent = texts.select("bucket", "text").mapInArrow(gather, "segment long, first long, keys binary, steps binary")
    return sent.groupBy("segment").applyInArrow(probe, "bucket long, segment long, found binary")


class Repeated:
    """The repeated keys of one bucket."""

    def __init__(self, rows: pa.Table, segments: int):
        keys = [np.frombuffer(k, "<u4").astype(np.int64) | s << _KEY_BITS + 1
                for s, k in zip(rows["segment"].to_pylist(), rows["found"].to_pylist(), strict=True)]
        self.segments = segments
        self.keys = np.unique(np.concatenate([np.zeros(0, np.int64), *keys]))

    def __len__(self) -> int:
        return len(self.keys)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes repeat, and which of them are common. A few others may be taken for repeated."""
        if not len(self.keys):
            return np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
        key = _short(hashes, self.segments).astype(np.int64) | segment_of(hashes, self.segments) << _KEY_BITS
        at = self.keys[np.minimum(np.searchsorted(self.keys, key << 1), len(self.keys) - 1)]
        return at >> 1 == key, (at >> 1 == key) & (at & 1 == 1)
