"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cadence.sources.tables import saved


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches.

    edges: two columns of comparable nodes, in any direction, repeated or not. Returns node
    and component for every node that has an edge to another one. Each round ties every
    node's larger neighbours, then its smaller ones, to the smallest neighbour, until all
    edges lead to the smallest node of their component.
    """
    a, b = (F.col(c) for c in edges.columns)
    links = saved(edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("low"))
        up = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("low").alias("to")).distinct()
        least = up.groupBy("node").agg(F.min("to").alias("low"))
        down = up.join(least, "node").where("to != low").select(F.col("to").alias("node"), F.col("low").alias("to"))
        links = saved(down.unionByName(least.withColumnRenamed("low", "to")).distinct(), "links")
        before, state = state, links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to"))).first()
        if state == before:
            return links.withColumnRenamed("to", "component")
