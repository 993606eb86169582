"""Language-model scores of texts from a bigram model small enough for every worker.

Counts of words and word pairs are gathered over the whole corpus by hash. They are kept
in a log-frequency Bloom filter: a count's logarithm is rounded down to a level, and the
entry is stored once for each level up to it. A reader probes level after level until one
is missing, which gives the count back to within a factor of two. Words and pairs have half of
the room each. Pairs seen once, which are the most, stay in a table at any size of the corpus, as
do other small counts that do not fit; tokens that need them are sent there, in one shuffle.
Probabilities mix the pair with the word alone.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from cadence.llm import hashing
from cadence.llm.corpus import binary_pieces, bucket_count
from cadence.sources.tables import saved

#: Stands for the end of a text, and for what lies before its first word.
END = np.uint64(0x5851F42D4C957F2D)
_PROBES = 4
_LEVELS = np.uint64(0xFFF)
#: The bits that are kept of a pair's hash.
_PAIR = np.uint64(0xFFFFFFFFFFFF0000)
_BITS_EACH = 10
#: Words whose exact counts every worker holds, at most; rarer ones are joined.
COMMON_WORDS = 2_000_000


def tokens(texts: hashing.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words and the end of each text, those of the pairs that end in them, and
    the number of tokens of each text."""
    words, counts = hashing.word_hashes(texts)
    ends = np.cumsum(counts)
    words = np.insert(words, ends, END)
    before = np.concatenate([[END], words[:-1]])  # behind the end of a text the next one starts
    return words, hashing.mix(before * np.uint64(3) + hashing.mix(words)) & _PAIR, counts + 1


def _packed(pairs: np.ndarray) -> bytes:
    """Ascending pairs as small steps of their upper half, which compress well, and 2 further bytes each."""
    return np.diff(pairs >> np.uint64(32), prepend=np.uint64(0)).astype("<u4").tobytes() + (pairs >> np.uint64(16)).astype("<u2").tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    n = len(data) // 6
    upper, lower = np.frombuffer(data, "<u4", n), np.frombuffer(data, "<u2", n, 4 * n)
    return np.cumsum(upper, dtype=np.uint64) << np.uint64(32) | lower.astype(np.uint64) << np.uint64(16)


def levels(counts: np.ndarray) -> np.ndarray:
    """1 for a count of one, and one more with every doubling."""
    return np.frexp(counts.astype(np.float64))[1]


def usual_count(level: np.ndarray) -> np.ndarray:
    """The middle of the counts that share a level; 0 for level 0."""
    return np.where(level > 1, 0.75 * 2.0 ** level, level)


def _first_place(entries: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Where an entry's first bit for a level lies, and the step to the next ones."""
    mixed = hashing.mix(entries + np.uint64(level * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
    return mixed, (mixed >> np.uint64(32)) | np.uint64(1)


def filter_segment(entries: np.ndarray, level: np.ndarray, most_bits: int) -> tuple[np.ndarray, int]:
    """The bits of one segment, as bytes, and the lowest level in it. That is 0 unless all entries
    do not fit in ``most_bits`` at the intended error rate; then those of lower levels are left out."""
    needed = np.bincount(level, weights=level)[::-1].cumsum()[::-1] * _BITS_EACH  # by the lowest level kept
    lowest = int(np.argmax(needed <= most_bits)) if (needed <= most_bits).any() else len(needed)
    size = 1 << max(6, math.ceil(math.log2(max(1, needed[lowest] if lowest < len(needed) else 1))))
    size = min(size, most_bits)
    bits = np.zeros(size, bool)
    for k in range(1, int(level.max(initial=0)) + 1):
        at, step = _first_place(entries[(level >= lowest) & (level >= k)], k)
        for _ in range(_PROBES):
            bits[at & np.uint64(size - 1)] = True
            at = at + step
    return np.packbits(bits, bitorder="little"), lowest


@dataclass
class CountFilter:
    """Segments of the filter behind each other; an entry's first bits name its segment."""

    bits: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    lowest: np.ndarray

    def count(self, entries: np.ndarray) -> np.ndarray:
        """About how often each entry was counted; NaN if its count may be one that was left out."""
        segment = _segment(entries, len(self.starts))
        starts, masks = self.starts[segment], self.sizes[segment] - np.uint64(1)
        level = np.zeros(len(entries), np.int64)
        left, k = np.arange(len(entries)), 0
        while len(left):
            k += 1
            at, step = _first_place(entries[left], k)
            for _ in range(_PROBES):  # most entries that are missing fail the first probe
                place = (at & masks[left]) + starts[left]
                there = (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
                if not there.all():
                    left, at, step = left[there], at[there], step[there]
                at = at + step
            level[left] = k
        return np.where(level < self.lowest[segment], np.nan, usual_count(level))


def _segment(entries: np.ndarray, n: int) -> np.ndarray:
    return (entries >> np.uint64(65 - n.bit_length())).astype(np.int64)


def _counted(documents: DataFrame, buckets: int, gather_bytes: int = 48 << 20) -> DataFrame:
    """Counts of words (order 1) and pairs (order 2) of parts of the input, by bucket of hash."""
    names = ["segment", "order", "entries", "counts"]

    def blocks(order: int, found: list[np.ndarray]) -> pa.RecordBatch:
        entries, counts = np.unique(np.concatenate(found), return_counts=True)
        ends = np.searchsorted(_segment(entries, buckets), np.arange(buckets + 1))
        used = np.flatnonzero(np.diff(ends))
        cut = lambda x, pack=np.ndarray.tobytes: pa.array([pack(x[ends[b]:ends[b + 1]]) for b in used], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(np.full(len(used), order, np.int32)),
                                           cut(entries, _packed) if order == 2 else cut(entries), cut(counts.astype("<u4"))], names)

    def run(batches):
        words, pairs, size = [], [], 0
        for batch in batches:
            for texts in hashing.chunks(batch["text"]):
                word, pair, _ = tokens(texts)
                words.append(word)
                pairs.append(pair)
                size += len(texts.data)
                if size >= gather_bytes:
                    yield blocks(1, words)
                    yield blocks(2, pairs)
                    words, pairs, size = [], [], 0
        if words:
            yield blocks(1, words)
            yield blocks(2, pairs)

    return documents.select("text").mapInArrow(run, "segment int, order int, entries binary, counts binary")


def _merged(counted: DataFrame, most_bits: int) -> DataFrame:
    """Per segment: its part of the filter with the lowest level there, the exact counts of its
    words, and the entries that the filter leaves out with their levels."""

    def run(table: pa.Table) -> pa.Table:
        both, filters, out = {}, {}, []
        for order, name in ((1, "word"), (2, "pair")):
            rows = table.filter(pc.equal(table["order"], order))
            read = _unpacked if order == 2 else lambda data: np.frombuffer(data, np.uint64)
            entries = np.concatenate([np.zeros(0, np.uint64), *map(read, rows["entries"].to_pylist())])
            counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), "<u4")
            by = np.argsort(entries)
            entries, counts = entries[by], counts[by].astype(np.int64)
            first = np.flatnonzero(np.concatenate([[True], entries[1:] != entries[:-1]])) if len(entries) else by
            entries, counts = both[order] = entries[first], np.add.reduceat(counts, first) if len(first) else counts
            level = levels(counts)
            often = level >= order  # pairs seen once stay out
            bits, lowest = filter_segment(entries[often], level[often], most_bits // 2)
            lowest = max(lowest, order) if order == 2 else lowest
            filters |= {f"{name}_bits": pa.array([bits.tobytes()], pa.binary()), f"{name}_lowest": pa.array([lowest], pa.int32())}
            out.append((entries[level < lowest], level[level < lowest]))
        entries, level = (np.concatenate(c) for c in zip(*out, strict=True))
        return pa.table({"segment": table["segment"][:1], **filters,
                         "words": pa.array([both[1][0].view(np.int64)], pa.list_(pa.int64())),
                         "counts": pa.array([both[1][1]], pa.list_(pa.int64())),
                         "left_out": pa.array([entries.view(np.int64)], pa.list_(pa.int64())),
                         "levels": pa.array([level.astype(np.int8)], pa.list_(pa.int8()))})

    return counted.groupBy("segment").applyInArrow(
        run, "segment int, word_bits binary, word_lowest int, pair_bits binary, pair_lowest int, words array<long>, counts array<long>, "
             "left_out array<long>, levels array<tinyint>")


def _count_filter(merged: DataFrame, segments: int, name: str) -> CountFilter:
    parts, lowest = [np.zeros(8, np.uint8)] * segments, np.zeros(segments, np.int64)
    for r in merged.select("segment", F.col(f"{name}_bits").alias("bits"), F.col(f"{name}_lowest").alias("lowest")).toLocalIterator():
        parts[r["segment"]], lowest[r["segment"]] = np.frombuffer(r["bits"], np.uint8), r["lowest"]
    sizes = np.array([8 * len(p) for p in parts], np.uint64)
    return CountFilter(np.concatenate(parts), np.cumsum(sizes) - sizes, sizes, lowest)


def _chance(together, before, alone, pair_weight: float, total: float):
    """Probability of a word from the counts of the pair, of the word before and of the word alone."""
    return (together + pair_weight * (alone + 1) / 10 ** total) / (before + pair_weight)


def _open_scores(scored: DataFrame, merged: DataFrame, pair_weight: float, total: float) -> DataFrame:
    """Per row, the summed logarithms of the probabilities of its ``open`` tokens: those for which the
    filter lacks a word. All counts are looked up among those that it leaves out."""
    rare = merged.select(F.explode(F.arrays_zip("left_out", "levels")).alias("e")).select(
        F.col("e.left_out").alias("entry"), F.col("e.levels").alias("level"))
    usual = F.when(F.col("level") > 1, 0.75 * F.pow(F.lit(2.0), "level")).otherwise(F.coalesce("level", F.lit(0)).cast("double"))

    def looked_up(tokens: DataFrame, entry: str, count: str) -> DataFrame:
        # Tokens that know this count get a key of their own, or they would all meet in one task.
        key = F.coalesce(entry, F.xxhash64("row", "word", "previous", "pair"))
        return tokens.join(rare, key == F.col("entry"), "left").withColumn(
            count, F.when(F.col(entry).isNotNull(), usual).otherwise(F.col(count))).drop("entry", "level")

    tokens = scored.select("row", F.explode("open").alias("t")).select("row", "t.*")
    new_word = F.col("word").isNotNull() | F.col("previous").isNotNull()
    words = looked_up(looked_up(tokens.where(new_word), "word", "alone"), "previous", "before")
    whole = looked_up(words.unionByName(tokens.where(~new_word)), "pair", "together")
    together = F.least("together", "before", "alone")
    chance = _chance(together, F.col("before"), F.col("alone"), pair_weight, total)
    return whole.groupBy("row").agg(F.sum(F.log10(chance)).alias("more_score"))


def _pair_codes(pair: np.ndarray, alone: np.ndarray, before: np.ndarray) -> np.ndarray:
    """A pair and the levels of its word and of the word before, in 8 bytes: 52 bits of the hash, 6 each."""
    return pair & ~_LEVELS | (levels(alone) << 6 | levels(before)).astype(np.uint64)


def _pair_scores(scored: DataFrame, merged: DataFrame, segments: int, pair_weight: float, total: float) -> DataFrame:
    """Per row, the summed logarithms of the probabilities of its tokens in ``pairs``, for which the
    filter lacks just the pair. Each segment looks up its pairs of all texts at once."""

    def gather(batches):
        for batch in batches:
            values = batch["pairs"].to_pylist()
            codes = np.frombuffer(b"".join(values), np.uint64)
            row = np.repeat(batch["row"].to_numpy(), [len(v) // 8 for v in values])
            segment, part = _segment(codes, segments), row >> 40
            by = np.lexsort((row, part, segment))
            # Rows of one part and segment ascend in small steps, which compress well.
            steps = np.diff(row[by], prepend=0)
            new = np.flatnonzero(np.diff(segment[by], prepend=-1) | np.diff(part[by], prepend=-1))
            steps[new] = 0
            ends = np.append(new, len(by))[1:]
            blobs = [pa.array([c[a:b].tobytes() for a, b in zip(new, ends, strict=True)], pa.binary()) for c in (codes[by], steps.astype("<i4"))]
            yield pa.RecordBatch.from_arrays([pa.array(segment[by][new].astype(np.int32)), pa.array(row[by][new]), *blobs],
                                             ["segment", "first", "codes", "steps"])

    def look_up(sent: pa.Table, merged: pa.Table) -> pa.Table:
        entries, level = (merged[c].combine_chunks().flatten().to_numpy() for c in ("left_out", "levels"))
        entries = entries.view(np.uint64) & ~_LEVELS
        by = np.argsort(entries, kind="stable")
        entries, level = entries[by], level[by].astype(np.int64)
        rows = []
        for first, codes, steps in zip(*(sent[c].to_pylist() for c in ("first", "codes", "steps")), strict=True):
            codes, row = np.frombuffer(codes, np.uint64), first + np.cumsum(np.frombuffer(steps, "<i4"), dtype=np.int64)
            at = np.minimum(np.searchsorted(entries, codes & ~_LEVELS), max(len(entries) - 1, 0))
            found = np.where(entries[at] == codes & ~_LEVELS, level[at], 0) if len(entries) else np.zeros(len(codes), np.int64)
            alone, before = (usual_count((codes >> np.uint64(shift) & np.uint64(63)).astype(np.int64)) for shift in (6, 0))
            chance = _chance(np.minimum(usual_count(found), np.minimum(alone, before)), before, alone, pair_weight, total)
            new = np.flatnonzero(np.diff(row, prepend=-1))
            rows.append((first >> 40, row[new].tobytes(), np.add.reduceat(np.log10(chance), new).tobytes()))
        part, row, score = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.table({"part": pa.array(part, pa.int64()), "rows": pa.array(row, pa.binary()), "scores": pa.array(score, pa.binary())})

    def add_up(table: pa.Table) -> pa.Table:
        row, score = (np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in (("rows", np.int64), ("scores", np.float64)))
        found, place = np.unique(row, return_inverse=True)
        return pa.table({"row": found, "pair_score": np.bincount(place, score, len(found))})

    sent = scored.where("octet_length(pairs) > 0").select("row", "pairs").mapInArrow(gather, "segment int, first long, codes binary, steps binary")
    parts = sent.groupBy("segment").cogroup(merged.select("segment", "left_out", "levels").groupBy("segment")).applyInArrow(
        look_up, "part long, rows binary, scores binary")
    return parts.groupBy("part").applyInArrow(add_up, "row long, pair_score double")


def text_scores(documents: DataFrame, folds: int = 7, held_out_fold: int = 2, filter_bytes: int = 64 << 20,
                pair_weight: float = 500.0) -> DataFrame:
    """Log10 probability of every text.

    documents: columns ``doc_id`` and ``text`` (null: empty); others are ignored and each row
    gives one row. The model learns from all texts but those whose id has a CRC-32 that leaves
    ``held_out_fold`` modulo ``folds`` (a row without an id is learnt from). Tokens are words,
    A-Z lower-cased, and one end of each text. filter_bytes bounds the filter that is sent to
    the workers; counts beyond it are joined. pair_weight: how often a word must be seen before the pair behind it counts
    as much as the next word alone.
    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (add-one smoothed words, exact) and score (the bigram model).
    """
    spark = documents.sparkSession
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))
    rows = documents.select("doc_id", "text", F.coalesce(fold == held_out_fold, F.lit(False)).alias("held_out"))
    segments = bucket_count(spark)
    most_bits = 1 << int(math.log2(max(64, filter_bytes * 8 // segments)))
    merged = saved(_merged(_counted(rows.where(~F.col("held_out")), segments), most_bits), "ngram-counts")
    words = merged.select(F.explode(F.arrays_zip("words", "counts")).alias("w")).select(
        F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    sizes = words.groupBy(F.floor(F.log2("n")).alias("level")).agg(F.count(F.lit(1)).alias("words"), F.sum("n").alias("tokens")).collect()
    train_tokens, distinct = sum(r["tokens"] for r in sizes), sum(r["words"] for r in sizes)
    least, room = 1 << 62, COMMON_WORDS
    for r in sorted((r for r in sizes if r["level"] > 0), key=lambda r: -r["level"]):  # words seen once are joined at every size
        if (room := room - r["words"]) < 0:
            break
        least = 1 << r["level"]
    common = words.where(F.col("n") >= least).toArrow()
    known = common["word"].to_numpy().view(np.uint64)
    by = np.argsort(known)
    word_filter, pair_filter = (_count_filter(merged, segments, name) for name in ("word", "pair"))
    model = spark.sparkContext.broadcast((word_filter, pair_filter, known[by], common["n"].to_numpy()[by].astype(np.float64)))
    total = math.log10(train_tokens + distinct + 1)

    def run(batches):
        word_filter, pair_filter, known, seen = model.value
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for texts in hashing.chunks(batch["text"]):
                word, pair, counts = tokens(texts)
                ends = np.cumsum(counts)
                sums = lambda x: np.add.reduceat(x, ends - counts)
                distinct_words, place = np.unique(word, return_inverse=True)
                at = np.minimum(np.searchsorted(known, distinct_words), max(len(known) - 1, 0))
                found = known[at] == distinct_words if len(known) else np.zeros(len(at), bool)
                exact = np.where(found, seen[at], 0.0) if len(known) else np.zeros(len(at))
                alone = word_filter.count(distinct_words)
                alone = np.where(np.isnan(alone) & found, usual_count(levels(exact)), alone)[place]
                before = np.concatenate([[0.0], alone[:-1]])
                before[ends - counts] = alone[ends - 1]  # the end of a text also comes before its first word
                previous = np.concatenate([[END], word[:-1]])
                together = pair_filter.count(pair)
                chance = _chance(np.minimum(together, np.minimum(before, alone)), before, alone, pair_weight, total)
                rare, unsure = ~found[place], np.isnan(alone) | np.isnan(before)
                no_pair = np.isnan(together) & ~unsure
                codes = _pair_codes(pair[no_pair], alone[no_pair], before[no_pair])
                here = batch.slice(texts.first, len(counts))
                lists = lambda chosen, values: pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(sums(chosen.astype(np.int64)))]).astype(np.int32)), values)
                missing = [pa.array(entry[unsure].view(np.int64), mask=~np.isnan(count[unsure]))
                           for entry, count in ((word, alone), (previous, before), (pair, together))]
                counted = [pa.array(count[unsure]) for count in (alone, before, together)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(counts)) + number), here["doc_id"].cast(pa.int64()), here["held_out"],
                     pa.array(counts), pa.array(sums(found[place].astype(np.int64))),
                     pa.array(sums(np.log10(exact + 1)[place]) - counts * total), pa.array(sums(np.log10(np.where(unsure | no_pair, 1.0, chance)))),
                     lists(rare, pa.array(word[rare].view(np.int64))),
                     lists(unsure, pa.StructArray.from_arrays(missing + counted, ["word", "previous", "pair", "alone", "before", "together"])),
                     binary_pieces(codes, sums(no_pair.astype(np.int64)))],
                    ["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare", "open", "pairs"])
                number += len(counts)

    scored = saved(rows.mapInArrow(run, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, "
                                        "base_score double, score double, rare array<long>, open array<struct<word long, previous long, "
                                        "pair long, alone double, before double, together double>>, pairs binary"), "text-scores")
    rare = scored.select("row", F.explode("rare").alias("word")).join(words.where(F.col("n") < least), "word")
    more = rare.groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_base"))
    joined, score = scored.join(more, "row", "left"), F.col("score")
    if pair_filter.lowest.any():
        joined = joined.join(_pair_scores(scored, merged, segments, pair_weight, total), "row", "left")
        score = score + F.coalesce("pair_score", F.lit(0.0))
    if word_filter.lowest.any():
        joined = joined.join(_open_scores(scored, merged, pair_weight, total), "row", "left")
        score = score + F.coalesce("more_score", F.lit(0.0))
    return joined.select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"), score.alias("score"))
