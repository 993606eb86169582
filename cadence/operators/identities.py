"""Which differently written records of a track mean the same one."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cadence.operators.components import components
from cadence.sources.tables import saved

RECORD = ["artist_id", "artist_name", "track_id", "track_name"]


def track_identities(plays: DataFrame) -> DataFrame:
    """Every distinct record of a track in ``plays``, with the main record of its track.

    Two records mean the same track when they share a track id, or when both their artist and track
    names agree but for case and outer spaces, or when a chain of such records leads from one to
    the other. Missing text is read as empty and links nothing. Returns the four fields of :data:`RECORD`,
    plays (rows with that record) and the fields of the track's most played record as ``main_`` columns.

    Records link to the first one with the same id or name, not to each other, so an id that
    millions of records share gives as many links and no more.
    """
    counted = plays.groupBy(*(F.coalesce(c, F.lit("")).alias(c) for c in RECORD)).agg(F.count(F.lit(1)).alias("plays"))
    records = saved(counted.withColumn("record", F.monotonically_increasing_id()), "track-records")

    def sign(kind: str, first: F.Column, second: F.Column) -> F.Column:
        return F.struct(F.lit(kind).alias("kind"), first.alias("first"), second.alias("second"))

    artist, track = (F.lower(F.trim(c)) for c in ("artist_name", "track_name"))
    signs = records.select("record", F.inline(F.array(
        sign("id", F.col("track_id"), F.col("track_id")), sign("name", artist, track)))).where("first != '' AND second != ''")
    shared = signs.groupBy("kind", "first", "second").agg(F.min("record").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = signs.join(shared, ["kind", "first", "second"]).select("record", "leader")
    tracks = records.join(components(links), F.col("record") == F.col("node"), "left").withColumn(
        "track", F.coalesce("component", "record"))
    order = F.struct((-F.col("plays")).alias("fewest"), "artist_name", "track_name", "artist_id", "track_id")
    main = tracks.groupBy("track").agg(F.min(order).alias("main"))
    return tracks.join(main, "track").select(*RECORD, "plays", *(F.col(f"main.{c}").alias(f"main_{c}") for c in RECORD))
