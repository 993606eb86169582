"""Leaderboards as they stood at the end of each day or micro-batch.

The board of day D holds the leading sessions closed by D's end (last play plus the
gap at or before the next midnight). Entries never age out, so board(D) is the top N
of every session closed on or before D.

Rather than pair every day with every earlier session, the days are covered by
dyadic blocks: level 0 holds each day's own top N, level j the top N of 2^j
consecutive days, built from the two halves of level j-1. The days up to D split into
at most log2(days) blocks, so each day's board is the top N of at most
N x log2(days) candidates. Work grows with days x log(days) x N, not with the
square of the days or the number of sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cadence.operators.ranking import rank_order
from cadence.settings import DAY_MS, SessionSettings
from cadence.sources.tables import checkpointed

_SESSION = ["user_id", "start_ms", "end_ms", "track_count"]


def _top_per(df: DataFrame, key: str, n: int) -> DataFrame:
    # row_number() <= n over a partition: Spark limits each partition before the shuffle.
    w = Window.partitionBy(key).orderBy(*rank_order())
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")


def running_boards(closed: DataFrame, slots: int, n: int) -> DataFrame:
    """The top ``n`` of all sessions closed in slot t or before, for each t: t, rank and the session.

    ``closed``: user_id, start_ms, end_ms, track_count and idx, the slot (0 to ``slots`` - 1) it closed in.
    """
    levels = max(1, slots.bit_length())
    # Each slot's own top N: at most N rows per slot, read by every level below.
    block = checkpointed(_top_per(closed, "idx", n))
    blocks = [block.withColumn("level", F.lit(0))]
    for level in range(1, levels):
        block = _top_per(block.withColumn("idx", F.shiftright("idx", 1)), "idx", n)
        blocks.append(block.withColumn("level", F.lit(level)))
    candidates = blocks[0]
    for b in blocks[1:]:
        candidates = candidates.unionByName(b)

    # The slots 0..t are covered by block (j, (t+1) >> (j+1) << 1) for every bit j set in t+1.
    times = closed.sparkSession.range(0, slots).withColumnRenamed("id", "t")
    covers = (
        times.select("t", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("level"))
        .where(F.expr("((t + 1) >> level) & 1") == 1)
        .select("t", "level", F.expr("((t + 1) >> (level + 1)) << 1").alias("idx"))
    )
    pooled = covers.join(candidates, ["level", "idx"], "inner")
    per_slot = Window.partitionBy("t").orderBy(*rank_order())
    ranked = pooled.withColumn("rank", F.row_number().over(per_slot)).where(F.col("rank") <= n)
    return ranked.select("t", F.col("rank").cast("int").alias("rank"), *_SESSION)


def board_changes(emitted: DataFrame, n: int) -> DataFrame:
    """Which sessions enter and leave the running top ``n``, and in which micro-batch.

    ``emitted``: user_id, start_ms, end_ms, track_count and batch, the micro-batch that closed the session.
    Returns batch, change (``enter`` or ``leave``) and the session. As the cut-off only rises, a session
    enters once, in its own batch, and leaves at most once.
    """
    # One row per micro-batch, so this window is bounded by the number of batches.
    batches = checkpointed(emitted.select("batch").distinct().withColumn(
        "idx", (F.row_number().over(Window.orderBy("batch")) - 1).cast("bigint")))
    boards = running_boards(emitted.join(batches, "batch").select(*_SESSION, "idx"), batches.count(), n)
    stays = boards.groupBy(*_SESSION).agg(F.min("t").alias("first"), F.max("t").alias("last"))
    step = lambda change, idx: F.struct(F.lit(change).alias("change"), idx.alias("idx"))
    steps = stays.select(*_SESSION, F.inline(F.array(step("enter", F.col("first")), step("leave", F.col("last") + 1))))
    return steps.join(batches, "idx").select("batch", "change", *_SESSION)


def daily_boards(sessions: DataFrame, span: DataFrame, settings: SessionSettings) -> DataFrame:
    """One row per (day, rank): the board at the end of each day in ``span``.

    ``sessions``: user_id, start_ms, end_ms, track_count. ``span``: one row with
    first_day and last_day (days since 1970-01-01, UTC).
    """
    n = settings.capacity
    bounds = span.first()
    if bounds is None or bounds["first_day"] is None or n == 0:
        return sessions.sparkSession.createDataFrame(
            [], "day date, rank int, user_id string, start_ms bigint, end_ms bigint, track_count bigint")
    first_day, last_day = int(bounds["first_day"]), int(bounds["last_day"])
    n_days = last_day - first_day + 1

    closing = F.floor((F.col("end_ms") + F.lit(settings.gap_ms - 1)) / F.lit(DAY_MS)).cast("bigint")
    closed = (sessions.select(*_SESSION, (closing - F.lit(first_day)).alias("idx"))
              .where(F.col("idx") < n_days))

    return running_boards(closed, n_days, n).select(
        F.date_from_unix_date((F.col("t") + F.lit(first_day)).cast("int")).alias("day"),
        "rank", *_SESSION)
