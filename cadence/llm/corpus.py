"""What the corpus operators share: task-side batches and intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession, functions as F

#: Inside a character class: the ASCII white space that separates words.
SPACE = r"\x20\x09-\x0D"


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def plain_spaces(text: Column, to: str = " ") -> Column:
    """``text`` with every other ASCII white-space character turned into ``to``.

    Replacing single characters is several times faster than a pattern.
    """
    for character in "\t\n\v\f\r":
        text = F.replace(text, F.lit(character), F.lit(to))
    return text


def bucket_count(spark: SparkSession) -> int:
    """Buckets for hashed values: two for each shuffle partition, a power of two."""
    return 1 << max(1, int(spark.conf.get("spark.sql.shuffle.partitions"))).bit_length()


def text_slices(batches: Iterator[pa.RecordBatch], most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` again, about ``most_bytes`` of the column ``text`` at a time."""
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(batch):
            before = size[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(size, before + most_bytes, "right")))
            yield batch.slice(at, to - at)
            at = to


def binary_pieces(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """An Arrow binary column that cuts ``values`` into consecutive pieces of ``sizes`` items."""
    ends = np.concatenate([[0], np.cumsum(sizes)]) * values.dtype.itemsize
    values = np.ascontiguousarray(values)
    buffers = [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(pa.binary())
