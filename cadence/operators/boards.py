"""Saved leaderboard snapshots: completeness, history and resuming from the last good one.

A streaming run writes one snapshot per micro-batch. A snapshot cut off while being
written holds fewer rows than it should; it is recognised because a board never
shrinks: a complete snapshot has the full capacity, or at least as many rows as the
snapshot before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cadence.operators.ranking import top_sessions


def board_history(snapshots: DataFrame, capacity: int = 50) -> DataFrame:
    """One row per batch_id: rows, complete, top_count (rank 1) and cutoff_count (smallest).

    A batch is compared with the one before it, whether or not ids are missing between them.
    The window runs over one summary row per saved snapshot.
    """
    # Copies of one (batch_id, rank) are one row of the board.
    stats = snapshots.groupBy("batch_id").agg(
        F.count_distinct("rank").alias("rows"),
        F.max(F.when(F.col("rank") == 1, F.col("track_count"))).alias("top_count"),
        F.min("track_count").alias("cutoff_count"),
    )
    joined = stats.withColumn("prev_rows", F.lag("rows").over(Window.orderBy("batch_id")))
    complete = (F.col("prev_rows").isNull() | (F.col("rows") == capacity) | (F.col("rows") >= F.col("prev_rows")))
    return joined.select("batch_id", "rows", complete.alias("complete"), "top_count", "cutoff_count")


def last_complete_snapshot(snapshots: DataFrame, capacity: int = 50) -> DataFrame:
    """Rows of the complete snapshot with the highest batch id (empty when none is complete)."""
    history = board_history(snapshots, capacity)
    newest = history.where("complete").agg(F.max("batch_id").alias("batch_id"))
    return snapshots.join(F.broadcast(newest), "batch_id", "inner")


def resume_board(snapshots: DataFrame, sessions: DataFrame, capacity: int = 50,
                 ties: str = "keep") -> DataFrame:
    """The next snapshot: the last complete board pooled with newly closed sessions.

    ``sessions``: user_id, start_ms, end_ms, track_count. Equal session ids count once
    (the largest count is kept). The new batch id is one more than any saved one.
    """
    base = last_complete_snapshot(snapshots, capacity).select("user_id", "start_ms", "end_ms", "track_count")
    pooled = base.unionByName(sessions.select("user_id", "start_ms", "end_ms", "track_count"))
    distinct = pooled.groupBy("user_id", "start_ms", "end_ms").agg(F.max("track_count").alias("track_count"))
    newest = snapshots.agg(F.max("batch_id").alias("b")).first()["b"]
    next_id = 0 if newest is None else int(newest) + 1
    ranked = top_sessions(distinct, capacity, ties)
    return ranked.select(F.lit(next_id).cast("bigint").alias("batch_id"), *ranked.columns)
