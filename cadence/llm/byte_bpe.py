"""Byte-level BPE: texts to token ids and back with a local rank file.

The split pattern never matches across a border between a character and white space
behind it, so a long text is cut at such borders and encoded piece by piece: the ids are
those of the whole text, and no single call works on an unbounded string.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cadence.llm.corpus import binary_pieces, text_slices

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_BORDER = re.compile(r"(?<=\S)(?=[ \n])")


@cache
def encoding(rank_file: str, pattern: str = SPLIT_PATTERN):
    """The tiktoken encoding of a rank file (lines of base64 token and rank)."""
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(rank_file, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def safe_pieces(text: str, piece_chars: int) -> Iterator[str]:
    """``text`` cut into pieces of at least ``piece_chars`` characters, only where the split
    pattern always has a border: before a space or line break behind another character."""
    at = 0
    while len(text) - at > piece_chars and (border := _BORDER.search(text, at + piece_chars)):
        yield text[at:border.start()]
        at = border.start()
    yield text[at:]


def encode(enc, text: str, piece_chars: int = 1 << 16) -> np.ndarray:
    """Ids of the whole ``text`` as unsigned 32-bit integers; nothing in it is a special token."""
    if len(text) <= piece_chars:
        return np.array(enc.encode_ordinary(text), np.uint32)
    return np.array([i for piece in safe_pieces(text, piece_chars) for i in enc.encode_ordinary(piece)], np.uint32)


def encode_texts(texts: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN,
                 piece_chars: int = 1 << 16) -> DataFrame:
    """Token ids of every text, and the bytes they decode to.

    texts: columns ``doc_id`` (kept as it is, null too) and ``text``; others are ignored, a
    null text counts as empty, and each row gives one row.
    rank_file: read where the tasks run; every worker needs the file under this path.
    Returns doc_id, n_tokens, ids (little-endian unsigned 32-bit integers) and decoded.
    """

    def run(batches):
        enc = encoding(rank_file, pattern)
        for batch in text_slices(batches):
            ids = [encode(enc, text or "", piece_chars) for text in batch["text"].to_pylist()]
            sizes = np.array([len(x) for x in ids], np.int64)
            decoded = pa.array([enc.decode_bytes(x.tolist()) for x in ids], pa.binary())
            flat = np.concatenate(ids) if ids else np.zeros(0, np.uint32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(sizes), binary_pieces(flat, sizes), decoded],
                ["doc_id", "n_tokens", "ids", "decoded"])

    return texts.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded binary")
