"""64-bit hashes of words, word runs and byte windows for whole batches of texts.

The texts of a batch lie behind each other in one byte array. A running sum of
``byte * B**position`` (mod 2**64, B odd) gives the hash of any byte range by one
subtraction and one multiplication with the inverse power, so words and windows of all
texts are hashed without a loop over them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_powers: dict[str, np.ndarray] = {}

#: Bytes of text hashed at once, so that working arrays fit in a processor cache; a longer
#: text makes a batch of its own.
CHUNK_BYTES = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(n: int, base: np.uint64, name: str) -> np.ndarray:
    if name not in _powers or len(_powers[name]) < n:
        table = np.full(max(n, 1), base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if n > 64 * CHUNK_BYTES:  # a single huge text; not worth keeping
            return table
        _powers[name] = table
    return _powers[name][:n]


@dataclass
class Texts:
    """Texts ``first`` to ``first + len(starts) - 1`` of a batch: their UTF-8 bytes and
    each text's first byte (``starts``) and end (``ends``) there."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow string column, about ``chunk_bytes`` at a time; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + chunk_bytes, "right")) - 1)
        to = min(to, len(column))
        base = offsets[at]
        yield Texts(at, data[base:offsets[to]], offsets[at:to] - base, offsets[at + 1:to + 1] - base)
        at = to


def range_sums(data: np.ndarray) -> np.ndarray:
    """Running sums for :func:`range_hashes`."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(len(data), _BASE, "up"), out=out[1:])
    return out


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges ``[start, end)``; equal for equal bytes wherever they lie."""
    down = _power(len(sums), _BASE_INVERSE, "down")
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(texts: Texts, lower: bool = True, breaks: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, A-Z lower-cased, and the number of words of each text. Words are runs of
    bytes for which ``breaks`` is false; by default, other than ASCII white space."""
    data = _LOWER[texts.data] if lower else texts.data
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(breaks[data], out=inside[:-1])
    edge = inside.copy()
    edge[1:] &= ~inside[:-1]
    border = texts.starts[texts.starts < len(data)]
    edge[border] = inside[border]  # a text starts a word even right behind another text
    starts = np.flatnonzero(edge)
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    border = texts.ends[texts.ends > texts.starts] - 1
    last[border] = inside[border]
    ends = np.flatnonzero(last) + 1
    counts = np.searchsorted(starts, texts.ends) - np.searchsorted(starts, texts.starts)
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    return range_hashes(range_sums(data), starts, ends), counts


def run_hashes(words: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words inside each text, and their number per text. A text
    with fewer words gives one run of all its words; one without words gives none."""
    ends = np.cumsum(counts)
    starts = ends - counts
    runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    at = np.repeat(starts - (np.cumsum(runs) - runs), runs) + np.arange(runs.sum())
    stop = np.repeat(ends, runs)
    out = np.zeros(len(at), np.uint64)
    for k in range(n):
        here = at + k
        inside = here < stop
        word = words[np.minimum(here, max(len(words) - 1, 0))] if len(words) else out
        out = mix(out * np.uint64(3) + np.where(inside, word, np.uint64(k + 1)))
    return out, runs
