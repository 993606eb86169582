"""Finding the few rows of a wide table whose ids a list holds, without moving the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cadence.sources.tables import saved


def with_likely(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Each row as ``row``, with ``likely``: true where ``ids`` holds its id, and for about an eighth of the others.

    ids: one column, named as in ``rows``; read twice. A bitmap with eight bits for each id goes to
    all tasks.
    """
    (name,) = ids.columns
    kind = ids.schema[name].dataType
    bits = 8 * ids.count() + 1
    slot = F.pmod(F.xxhash64(F.col(name).cast(kind)), F.lit(bits))
    number, at = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    maps = ids.groupBy(number.alias("map")).agg(F.bitmap_construct_agg(at).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(F.col("at") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    likely = F.coalesce(F.getbit(byte, (F.col("at") % 8).cast("int")) == 1, F.lit(False))
    return rows.select(F.struct("*").alias("row"), number.alias("map"), at.alias("at")).join(
        F.broadcast(maps), "map", "left").select("row", likely.alias("likely"))


def without(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose id is not in ``ids``, one column named as in ``rows``; a row without an id stays."""
    ids = saved(ids.distinct(), "ids")
    marked = with_likely(rows, ids)
    some = marked.where("likely").select("row.*")
    return marked.where("NOT likely").select("row.*").unionByName(some.join(ids, ids.columns, "left_anti"))
