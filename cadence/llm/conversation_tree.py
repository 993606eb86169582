"""A prefix tree of conversations: what they share from their first turn on, and where they part.

1. Every turn gets an id, the digest of its role and text, and its place in the conversation.
2. The ids of the first ``width`` turns stand in a column each. ROLLUP over these columns
   aggregates the conversations that agree in no turn, the first, the first two and so on; the
   grouping id tells how many, so each row is a node of the tree.
3. Conversations that go on and still share their node with others continue in a further block of
   columns, grouped below that node. One that is alone in its node is a chain from there on.
4. Sums over subtrees come from a ROLLUP over the nodes of a block, from the last block up.

A node is named by its depth and the smallest id among the conversations that pass through it.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from cadence.llm.corpus import SPACE, text_or_empty
from cadence.operators.ranking import number_within
from cadence.sources.tables import saved

_ID_BYTES = 16


def _nothing() -> Column:
    return F.lit(bytearray())


def _turns(turns: DataFrame) -> DataFrame:
    """conv_id, position (from 1), turn_id and words (of the text) of every turn."""
    role, text = text_or_empty("role"), text_or_empty("text")
    turn_id = F.unhex(F.md5(F.concat_ws(":", F.length(role).cast("string"), role, text).cast("binary")))
    known = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), turn_id.alias("turn_id"),
        F.regexp_count(text, F.lit(f"[^{SPACE}]+")).cast("long").alias("words"))
    stretch = F.coalesce(F.floor(F.col("turn") / 1024), F.lit(-1 << 62))  # a null turn comes first
    return number_within(known, "conv_id", stretch, ["turn", "turn_id"]).drop("turn")


def _path(width: int) -> Column:
    """The ids of the first turns of a block, behind each other."""
    return F.concat(*(F.coalesce(F.col(f"t{k}.id"), _nothing()) for k in range(1, width + 1)))


def _shorter(path: str) -> Column:
    """A path without its last turn."""
    return F.substring(path, F.lit(1), F.length(path) - _ID_BYTES)


def _levels(rows: DataFrame, width: int, *aggregates: Column) -> DataFrame:
    """A row for each node at or below a ``top``: level (turns below it), path (their ids), words
    (of the last one) and the aggregates. rows: top and a column for each turn (null: none)."""
    turns = [F.col(f"t{k}") for k in range(1, width + 1)]
    rolled = rows.rollup("top", *turns).agg(F.grouping_id().alias("grouping"), *aggregates)
    level = (width - F.bit_count("grouping")).cast("int")  # the grouping id has a bit for each column left out
    last = F.get(F.array(F.lit(None).cast("struct<id binary, words long>"), *turns), level)
    rows = rolled.select("top", level.alias("level"), _path(width).alias("path"), last["words"].alias("words"),
                         *rolled.columns[width + 2:])
    return rows.where((F.col("level") == 0) | F.col("words").isNotNull())  # else a conversation had ended before


def _descend(turns: DataFrame, conversations: DataFrame, width: int) -> tuple[list[DataFrame], DataFrame, DataFrame]:
    """The nodes of each block of turns, the conversations that end in one of them (``ends``), and
    those that go on alone below one (conv_id, length and depth of that node)."""
    smallest = conversations.agg(F.min("conv_id")).first()[0]
    going, blocks, ends, alone = conversations.withColumn("top", F.lit(smallest).cast("long")), [], [], []
    while not blocks or not going.isEmpty():
        above = len(blocks) * width
        own = [F.max(F.when(F.col("position") == above + k, F.struct(F.col("turn_id").alias("id"), "words"))).alias(f"t{k}")
               for k in range(1, width + 1)]
        here = turns.where(F.col("position").between(above + 1, above + width)).groupBy("conv_id").agg(*own)
        rows = going.join(here, "conv_id", "left")
        nodes = saved(_levels(rows, width, F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
                              F.max("length").alias("longest")).withColumn("depth", F.col("level") + above), "conversation-nodes")
        paths = rows.select("conv_id", "length", "top", _path(width).alias("path"))
        longer = F.col("length") > above + width
        last = nodes.where(F.col("level") == width).select("top", "path", F.col("conv_id").alias("node"), "n_convs")
        onward = saved(paths.where(longer).join(last, ["top", "path"]).select(
            "conv_id", "length", F.col("node").alias("top"), "n_convs"), "longer-conversations")
        ends.append(paths.where(~longer).select(F.lit(len(blocks)).alias("block"), "top", "path", "conv_id"))
        alone.append(onward.where("n_convs = 1").select("conv_id", "length", F.lit(above + width).alias("depth")))
        blocks.append(nodes)
        going = onward.where("n_convs > 1").drop("n_convs")
    return blocks, reduce(DataFrame.unionByName, ends), reduce(DataFrame.unionByName, alone)


def _named(nodes: DataFrame, first: bool) -> DataFrame:
    """The nodes of a block with parent_conv_id; its tops belong to the block above, if any."""
    inner = nodes.where("level > 0").select("top", F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = nodes.where("level > 0").withColumn("parent", _shorter("path"))
    # The parent of a first turn is the top itself.
    heads = below.where("level = 1").withColumn("parent_conv_id", F.col("top"))
    out = heads.unionByName(below.where("level > 1").join(inner, ["top", "parent"])).drop("parent")
    return out.unionByName(nodes.where("level = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))) if first else out


def _subtree_sums(blocks: list[DataFrame], width: int) -> list[DataFrame]:
    """top, path, n_leaves and saved_tokens of the nodes of each block."""
    sums, below = [], None
    for nodes in reversed(blocks):
        # Below a node without children in the blocks lies at most a chain, with one leaf.
        own = nodes.where("level > 0").select("top", "level", "path", "conv_id", F.col("children").isNull().cast("long").alias("leaves"),
                                              ((F.col("n_convs") - 1) * F.col("words")).alias("spared"))
        if below is not None:
            own = own.join(below, ["conv_id", "level"], "left").withColumns({
                c: F.col(c) + F.coalesce(more, F.lit(0)) for c, more in (("leaves", "n_leaves"), ("spared", "saved_tokens"))})
        turn = [F.when(F.col("level") >= k, F.struct(F.substring("path", _ID_BYTES * (k - 1) + 1, _ID_BYTES).alias("id"),
                                                     F.lit(0).cast("long").alias("words"))).alias(f"t{k}") for k in range(1, width + 1)]
        total = saved(_levels(own.select("top", *turn, "leaves", "spared"), width, F.sum("leaves").alias("n_leaves"),
                              F.sum("spared").alias("saved_tokens")), "subtree-sums")
        below = total.where("level = 0").select(F.col("top").alias("conv_id"), F.lit(width).alias("level"), "n_leaves", "saved_tokens")
        sums.insert(0, total.select("top", "path", "n_leaves", "saved_tokens"))
    return sums


def _end_digests(ends: DataFrame) -> DataFrame:
    """For each node, the SHA-256 of the ids of the conversations that end there, ascending and
    joined by commas. Pieces of the list are joined by many tasks; then one reads them in order."""
    kind = pa.struct([("block", pa.int32()), ("top", pa.int64()), ("path", pa.binary())])

    def digest(batches):
        last, total = None, None
        for batch in batches:
            nodes, digests = [], []
            for node, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if node == last:
                    total.update(b"," + ids.encode())
                    continue
                if last:
                    nodes.append(last)
                    digests.append(total.hexdigest())
                last, total = node, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, kind), pa.array(digests, pa.string())], ["node", "ends_sha256"])
        if last:
            yield pa.RecordBatch.from_arrays([pa.array([last], kind), pa.array([total.hexdigest()])], ["node", "ends_sha256"])

    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    pieces = ends.groupBy(F.struct("block", "top", "path").alias("node"), F.shiftright("conv_id", 14).alias("piece")).agg(ids.alias("ids"))
    done = pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids").mapInArrow(
        digest, "node struct<block int, top long, path binary>, ends_sha256 string")
    return done.select("node.*", "ends_sha256")


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, width: int = 8) -> DataFrame:
    """The nodes of the prefix tree of all conversations.

    turns: columns ``conv_id``, ``turn``, ``role`` and ``text``; others are ignored. Turns go in order
    of ``turn``, null first, equal ones in an order that depends on their content only; a null role or
    text is empty, and rows without a conversation are left out. conversations: a column ``conv_id`` of
    conversations that may have no turns. width: how many turns one ROLLUP takes.
    Returns a row for each distinct sequence of first turns, the empty one included: conv_id (the
    smallest that starts with it), depth, parent_conv_id (conv_id of the parent, null for the root),
    n_convs, n_children, n_leaves (childless nodes in the subtree, itself included), saved_tokens
    (words that need not be stored or read again where conversations share turns, over the subtree)
    and ends_sha256 (of the ascending ids, joined by commas, of those that end here).
    """
    turns = saved(_turns(turns), "conversation-turns")
    lengths = turns.select("conv_id", "position")
    if conversations is not None:
        lengths = lengths.unionByName(conversations.where("conv_id IS NOT NULL").select(
            F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).alias("position")))
    lengths = lengths.groupBy("conv_id").agg(F.max("position").alias("length"))
    blocks, ends, alone = _descend(turns, saved(lengths, "conversations"), width)
    named = reduce(DataFrame.unionByName, (_named(n, k == 0).withColumn("block", F.lit(k)) for k, n in enumerate(blocks)))
    named = saved(named, "named-nodes")
    children = named.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("children"))
    nodes = saved(named.join(children, ["conv_id", "depth"], "left"), "conversation-tree")
    sums = _subtree_sums([nodes.where(F.col("block") == k) for k in range(len(blocks))], width)
    sums = reduce(DataFrame.unionByName, (s.withColumn("block", F.lit(k)) for k, s in enumerate(sums)))
    goes_on = ((F.col("n_convs") == 1) & (F.col("longest") > F.col("depth"))).cast("long")
    nobody = F.sha2(_nothing(), 256)
    place = ["block", "top", "path"]
    shared = nodes.join(sums, place, "left").join(_end_digests(ends), place, "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", F.coalesce("children", goes_on).alias("n_children"),
        F.coalesce("n_leaves", F.lit(1).cast("long")).alias("n_leaves"), F.coalesce("saved_tokens", F.lit(0).cast("long")).alias("saved_tokens"),
        F.coalesce("ends_sha256", nobody).alias("ends_sha256"))
    one, at_end = F.lit(1).cast("long"), F.col("position") == F.col("length")
    chains = turns.join(alone, "conv_id").where("position > depth").select(
        "conv_id", F.col("position").cast("long").alias("depth"), F.col("conv_id").alias("parent_conv_id"), one.alias("n_convs"),
        (~at_end).cast("long").alias("n_children"), one.alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
        F.when(at_end, F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(nobody).alias("ends_sha256"))
    return shared.unionByName(chains)
