"""Near copies: groups of documents linked by the Jaccard similarity of their word shingles.

1. Documents with the same set of shingles become one.
2. Each set emits keys, each made of the sets' smallest shingles in two random orders. Two linked
   sets have the same smallest shingle in one order with a chance of their similarity, and there
   are so many keys that the chance of none in common is below 1e-14, less than that of a
   collision of hashes. Texts that share a few phrases only, as most do in a large corpus, have
   hardly ever a key in common, so that whole sets are sent for likely copies alone.
3. The smallest document of each key is its hub. Documents go to the hubs of their keys,
   where a signature tree finds the links.
4. A large hub is split into parts. Each is searched by itself, together with a few sets of the
   whole hub, which mostly ties a large group of near copies together. Only the sets outside
   the hub's largest group are then compared with all its parts.
5. Groups are the connected components of the links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from cadence.llm import hashing, signature_tree
from cadence.operators.components import components
from cadence.operators.membership import with_likely
from cadence.sources.tables import saved

#: Odd factors that put shingle hashes into as many random orders.
_ORDERS = np.random.default_rng(20).integers(0, 1 << 63, 4096, np.uint64) << np.uint64(1) | np.uint64(1)
#: Sets of a hub that one task compares with as many others.
PART = 2048
#: About so many sets of a large hub go to all its parts at first, besides its smallest document.
BRIDGES = 32
#: Tasks over which the rows of one hub are spread when something is looked up by hub.
SALTS = 64


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for texts in hashing.chunks(column):
        hashes, counts = hashing.word_hashes(texts)
        runs, sizes = hashing.run_hashes(hashes, counts, words)
        at = 0
        for size in sizes.tolist():
            members = np.sort(runs[at:at + size])
            at += size
            yield members[np.concatenate([[True], members[1:] != members[:-1]])] if size > 1 else members


def keys_of(members: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of which two linked sets have at least one in common."""
    together = min(percent / 100, 0.99) ** 2
    orders = _ORDERS[:2 * int(np.ceil(np.log(1e-14) / np.log(1 - together)))]
    step = max(1, (1 << 15) // len(members))  # so many orders at once fit in a processor cache
    least = np.concatenate([np.multiply.outer(orders[k:k + step], members).min(axis=1) for k in range(0, len(orders), step)])
    least = least.reshape(-1, 2)
    return hashing.mix(hashing.mix(least[:, 0] + np.arange(len(least), dtype=np.uint64)) + least[:, 1])


def _sketches(documents: DataFrame, words: int, percent: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            out = [(len(s), xxhash.xxh3_128_digest(s) if len(s) else None, keys_of(s, percent).view(np.int64) if len(s) else [])
                   for s in shingle_sets(batch["text"], words)]
            sizes, digests, keys = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "keys"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, digest binary, keys array<long>")


def _hub_members(first: DataFrame) -> DataFrame:
    """The sets that share a key with others, each with the hubs of its keys."""
    keyed = first.select("rep", F.explode("keys").alias("key"))
    hubs = keyed.groupBy("key").agg(F.min("rep").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return saved(keyed.join(hubs, "key").select("hub", "rep").distinct(), "hub-members")


def _with_hubs(members: DataFrame, hubs: DataFrame, how: str = "inner") -> DataFrame:
    """Adds the columns of ``hubs``, a row for each large hub, to its members."""
    copies = hubs.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return members.withColumn("salt", F.pmod(F.hash("rep"), F.lit(SALTS))).join(copies, ["hub", "salt"], how).drop("salt")


def _open_members(members: DataFrame, large: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of large hubs that links may still tie together, with their parts.

    The sets outside the largest group of a hub have the parts from 0 on and meet all parts; those
    of the largest group have the parts after them and meet only the others' parts.
    """
    grouped = _with_hubs(members, large).join(groups, F.col("rep") == F.col("node"), "left").select(
        "hub", "rep", F.coalesce("component", "rep").alias("group"))
    grouped = saved(grouped, "large-hubs")
    sizes = grouped.groupBy("hub", "group").agg(F.count(F.lit(1)).alias("n")).groupBy("hub").agg(
        F.sum("n").alias("n"), F.max(F.struct("n", "group")).alias("main"))
    parts = lambda n: F.ceil(n / PART).cast("int")
    sizes = sizes.where("n > main.n").select("hub", F.col("main.group").alias("main"), parts(F.col("main.n")).alias("main_parts"),
                                             parts(F.col("n") - F.col("main.n")).alias("other_parts"))
    inside = F.col("group") == F.col("main")
    return _with_hubs(grouped, sizes).select(
        "hub", "rep", F.when(inside, F.col("other_parts")).otherwise(0).alias("from"),
        F.when(inside, F.col("main_parts")).otherwise(F.col("other_parts")).alias("parts"),
        F.when(inside, F.col("other_parts")).otherwise(F.col("other_parts") + F.col("main_parts")).alias("meets"))


def _own_part(own: int, hub: dict) -> list[tuple[int, int]]:
    """The part that a set with the hash ``own`` is searched in, or all parts for a few of the sets."""
    parts = hub["parts"]
    everywhere = hub["leads"] or (own >> 32) % (parts * PART) < BRIDGES
    return [(p, p) for p in (range(parts) if everywhere else [own % parts])]


def _pairs_of_parts(own: int, hub: dict) -> list[tuple[int, int]]:
    part = hub["from"] + own % hub["parts"]
    return [(min(part, other), max(part, other)) for other in range(hub["meets"])]


def _sets(documents: DataFrame, members: DataFrame, words: int, places: Callable[[int, dict], list[tuple[int, int]]]) -> DataFrame:
    """A row with the whole set for each place of each member."""

    def run(batches):
        for batch in batches:
            rows, size = [], 0
            routes = zip(batch["doc_id"].to_pylist(), batch["hubs"].to_pylist(), strict=True)
            for (doc_id, hubs), members in zip(routes, shingle_sets(batch["text"], words), strict=True):
                own, data = int(xxhash.xxh64_intdigest(str(doc_id))), members.tobytes()
                for hub in hubs:
                    for low, high in places(own, hub):
                        rows.append((hub["hub"], low, high, doc_id, data))
                        size += len(data)
                if size > 16 << 20:
                    yield _batch(rows)
                    rows, size = [], 0
            if rows:
                yield _batch(rows)

    hubs = F.collect_list(F.struct(*(c for c in members.columns if c != "rep")))
    routes = members.groupBy(F.col("rep").alias("doc_id")).agg(hubs.alias("hubs"))
    likely = with_likely(documents.select("doc_id", "text"), members.select(F.col("rep").alias("doc_id")).distinct())
    return likely.where("likely").select("row.*").join(routes, "doc_id").select("doc_id", "text", "hubs").mapInArrow(
        run, "hub long, low int, high int, doc_id long, members binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"hub": pa.int64(), "low": pa.int32(), "high": pa.int32(), "doc_id": pa.int64(), "members": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds.values(), strict=True)], list(kinds))


def _links(members: DataFrame, percent: int) -> DataFrame:
    def search(ids: list[int], sets: list[bytes]) -> list[tuple[int, int]]:
        found = signature_tree.links([np.frombuffer(s, np.uint64) for s in sets], percent)
        return [(ids[a], ids[b]) for a, b in found]

    def run(batches):
        key, ids, sets = None, [], []
        for batch in batches:
            found = []
            columns = [batch[c].to_pylist() for c in ("hub", "low", "high", "doc_id", "members")]
            for hub, low, high, doc_id, data in zip(*columns, strict=True):
                if key != (hub, low, high):
                    found += search(ids, sets) if len(ids) > 1 else []
                    key, ids, sets = (hub, low, high), [], []
                ids.append(doc_id)
                sets.append(data)
            yield _pairs(found)
        if len(ids) > 1:
            yield _pairs(search(ids, sets))

    block = ["hub", "low", "high"]
    return members.repartition(*block).sortWithinPartitions(*block).mapInArrow(run, "a long, b long")


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _groups(documents: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """The smallest set that links reach from each linked one."""
    large = members.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("parts")).where("parts > 1")
    large = saved(large, "hub-parts")
    placed = _with_hubs(members, large, "left").select(
        "hub", "rep", F.coalesce("parts", F.lit(1)).alias("parts"), (F.col("rep") == F.col("hub")).alias("leads"))
    groups = components(_links(_sets(documents, placed, words, _own_part), percent))
    if large.isEmpty():
        return groups
    rest = saved(_open_members(members, large, groups), "open-members")
    if rest.isEmpty():
        return groups
    found = _links(_sets(documents, rest, words, _pairs_of_parts), percent)
    return components(groups.union(found))


def near_copies(documents: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """The group of near copies of every document.

    documents: columns ``doc_id`` and ``text``; others are ignored. A text's set holds its
    distinct runs of ``words`` words (A-Z lower-cased); a shorter text gives one run of all its
    words; a null text or one without words has an empty set and links with nothing. Two
    documents link when their sets share at least ``percent`` of their union. Rows that repeat
    an id share one result for each distinct text; a row without an id links with nothing.
    Returns doc_id, n_shingles and component_id, the smallest id that links reach.
    """
    sketches = saved(_sketches(documents, words, percent), "shingle-sets")
    known = sketches.where(F.col("digest").isNotNull() & F.col("doc_id").isNotNull())
    best = known.groupBy("digest").agg(F.min(F.struct("doc_id", "keys")).alias("first"))
    first = saved(best.select("digest", F.col("first.doc_id").alias("rep"), F.col("first.keys").alias("keys")), "distinct-sets")
    groups = _groups(documents, _hub_members(first), words, percent)
    named = first.select("digest", "rep").join(groups, F.col("rep") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "rep").alias("component_id"))
    return sketches.join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
