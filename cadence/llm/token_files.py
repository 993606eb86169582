"""Token-id files: independent zstandard frames with a seek table behind them.

A file holds the documents of one range of ids, in ascending order. Each frame holds some
whole documents: their number, ids, token counts, and then the tokens, all little-endian.
Behind the frames lie two skippable frames: an index with the first document id of each
frame, and a seek table as in the public zstandard seekable format (compressed and
decompressed size and a checksum of each frame, then a footer), so that any zstandard
reader can read the whole file and a reader of some documents decompresses only their
frames.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cadence.llm.corpus import binary_pieces, text_slices
from cadence.llm.word_cache import WordCacheEncoder

_INDEX_MAGIC, _SEEK_MAGIC, _FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
#: Stands for a missing document id, which sorts first.
NO_ID = -(1 << 63)
FRAME_BYTES = 1 << 20


def frame_bytes(doc_ids: np.ndarray, counts: np.ndarray, tokens: np.ndarray) -> bytes:
    header = np.concatenate([[len(doc_ids)], doc_ids, counts]).astype("<i8")
    return header.tobytes() + tokens.astype("<u4").tobytes()


def frame_documents(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, token counts and tokens of a decompressed frame."""
    n = int(np.frombuffer(data, "<i8", 1)[0])
    head = np.frombuffer(data, "<i8", 2 * n, 8)
    return head[:n], head[n:], np.frombuffer(data, "<u4", offset=8 * (2 * n + 1))


class TokenFileWriter:
    """Writes frames to an open binary file and the index and seek table at the end."""

    def __init__(self, out, level: int = 1):
        self.out = out
        self.compressor = zstandard.ZstdCompressor(level=level)
        self.entries: list[tuple[int, int, int]] = []
        self.first_ids: list[int] = []

    def add(self, doc_ids: np.ndarray, counts: np.ndarray, tokens: np.ndarray) -> None:
        """Write whole documents as one frame."""
        data = frame_bytes(doc_ids, counts, tokens)
        packed = self.compressor.compress(data)
        self.out.write(packed)
        self.entries.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.first_ids.append(int(doc_ids[0]))

    def close(self) -> None:
        def skippable(magic: int, content: bytes) -> bytes:
            return np.array([magic, len(content)], "<u4").tobytes() + content

        self.out.write(skippable(_INDEX_MAGIC, np.array(self.first_ids, "<i8").tobytes()))
        # Footer: number of frames, a byte whose top bit says that checksums follow sizes, magic number.
        footer = np.array([len(self.entries)], "<u4").tobytes() + b"\x80" + np.array([_FOOTER_MAGIC], "<u4").tobytes()
        self.out.write(skippable(_SEEK_MAGIC, np.array(self.entries, _ENTRY).tobytes() + footer))


class TokenFileReader:
    """Reads frames of a token-id file by number, checking their checksums."""

    def __init__(self, source):
        self.source = source
        end = source.seek(0, 2)
        n, magic = self._footer(end)
        if magic != _FOOTER_MAGIC:
            raise ValueError("the file has no seek table")
        table = end - 9 - n * _ENTRY.itemsize
        self.entries = np.frombuffer(self._read(table, n * _ENTRY.itemsize), _ENTRY)
        self.starts = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])
        self.first_ids = np.frombuffer(self._read(table - 8 - 8 * n, 8 * n), "<i8")

    def _read(self, at: int, size: int) -> bytes:
        self.source.seek(int(at))
        return self.source.read(int(size))

    def _footer(self, end: int) -> tuple[int, int]:
        data = self._read(end - 9, 9)
        return int.from_bytes(data[:4], "little"), int.from_bytes(data[5:], "little")

    def frame(self, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data = zstandard.ZstdDecompressor().decompress(self._read(self.starts[k], self.entries["packed"][k]))
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.entries["checksum"][k]:
            raise ValueError(f"frame {k} is damaged")
        return frame_documents(data)

    def document(self, doc_id: int) -> np.ndarray | None:
        """The tokens of one document (the first of its id), from the frames that can hold it."""
        k = max(0, int(np.searchsorted(self.first_ids, doc_id)) - 1)
        while k < len(self.entries) and self.first_ids[k] <= doc_id:
            ids, counts, tokens = self.frame(k)
            if len(at := np.flatnonzero(ids == doc_id)):
                end = int(counts[:at[0] + 1].sum())
                return tokens[end - int(counts[at[0]]):end]
            k += 1
        return None


@cache
def _encoder(path: str, spaces: str) -> WordCacheEncoder:
    return WordCacheEncoder(path, spaces)


def _file_system(path: str):
    return pa.fs.FileSystem.from_uri(path)


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1,
                      spaces: str = "drop") -> DataFrame:
    """Encode every text, append ``end_id`` to each and write token-id files below ``folder``.

    documents: columns ``doc_id`` and ``text``; others are ignored, a null text counts as
    empty and a null id sorts first. folder: shared by all workers, as a URI or path that
    Arrow's file systems open. Files have names of their own for each attempt of a task; only
    those in the returned table count. It has a row for each file: path, first_id, n_docs,
    n_tokens, start (tokens of all files before it).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in text_slices(batches, FRAME_BYTES):
            if writer is None:
                encoder = _encoder(tokenizer_file, spaces)
                store, root = _file_system(folder)
                store.create_dir(root, recursive=True)
                name = f"{uuid.uuid4().hex}.tokens.zst"
                out = store.open_output_stream(f"{root}/{name}", compression=None)
                writer, n_docs, n_tokens = TokenFileWriter(out), 0, 0
            ids, counts = encoder.encode([text or "" for text in batch["text"].to_pylist()])
            ids = np.insert(ids, np.cumsum(counts), end_id)
            doc_ids = batch["doc_id"].cast(pa.int64()).fill_null(NO_ID).to_numpy()
            writer.add(doc_ids, counts + 1, ids)
            n_docs, n_tokens = n_docs + len(batch), n_tokens + len(ids)
        if writer is not None:
            writer.close()
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "first_id": writer.first_ids[0],
                                               "n_docs": n_docs, "n_tokens": n_tokens}])

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInArrow(run, "path string, first_id long, n_docs long, n_tokens long")
    files.write.parquet(f"{folder}/files")
    files = documents.sparkSession.read.schema(files.schema).parquet(f"{folder}/files")
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """All documents of the files that :func:`write_token_files` lists, read frame by frame:
    doc_id, start (tokens of all documents before it), n_tokens and ids (little-endian
    unsigned 32-bit integers)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
                store, name = _file_system(path)
                with store.open_input_file(name) as source:
                    reader = TokenFileReader(source)
                    for k in range(len(reader.entries)):
                        ids, counts, tokens = reader.frame(k)
                        starts = start + np.cumsum(counts) - counts
                        start += len(tokens)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(ids, mask=ids == NO_ID), pa.array(starts), pa.array(counts),
                             binary_pieces(tokens, counts)], ["doc_id", "start", "n_tokens", "ids"])

    spread = files.select("path", "start").repartition("path")
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
