"""Ranking sessions by number of plays.

Order: track_count descending, then end_ms, then user_id (bytewise), then start_ms.
That is a total order on sessions and roughly the order in which they close.

Two tie rules:

* ``keep``: sessions with equal counts all compete; the order above decides.
* ``collapse``: only the first session per distinct track count competes, as a
  sorted set keyed on the count alone would hold them.

Every top-N here is a bounded top-k: each partition keeps its best N before one
task merges N rows per partition, so the shuffle is N x partitions rows at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cadence.schemas import RANKED_COLUMNS


def rank_order() -> list[Column]:
    """Sort keys of the ranking: most plays first, then earliest end, user, start."""
    return [F.desc("track_count"), F.asc("end_ms"), F.asc("user_id"), F.asc("start_ms")]


TIE_RULES = ("keep", "collapse")


def _check(n: int, ties: str):
    if n < 0:
        raise ValueError("the number of sessions to keep cannot be negative")
    if ties not in TIE_RULES:
        raise ValueError(f"ties must be one of {TIE_RULES}")


def first_per_count(sessions: DataFrame) -> DataFrame:
    """One session per distinct track count: the smallest (end_ms, user_id, start_ms).

    A hash aggregate of a struct minimum, so a count shared by most sessions is reduced
    map-side before the shuffle.
    """
    best = F.min(F.struct("end_ms", "user_id", "start_ms")).alias("best")
    return sessions.groupBy("track_count").agg(best).select(
        F.col("best.user_id").alias("user_id"), F.col("best.start_ms").alias("start_ms"),
        F.col("best.end_ms").alias("end_ms"), "track_count")


def top_sessions(sessions: DataFrame, n: int = 50, ties: str = "keep") -> DataFrame:
    """The ``n`` leading sessions with their rank (1 = most plays).

    Columns: rank, user_id, start_ms, end_ms, track_count, and any extra columns of
    ``sessions``.
    """
    _check(n, ties)
    pool = first_per_count(sessions) if ties == "collapse" else sessions
    if n == 0:
        return pool.limit(0).select(F.lit(0).alias("rank"), *pool.columns)
    leaders = pool.orderBy(*rank_order()).limit(n)
    # At most n rows remain, so numbering them in one partition is bounded.
    ranked = leaders.withColumn("rank", F.row_number().over(Window.orderBy(*rank_order())))
    extra = [c for c in sessions.columns if c not in RANKED_COLUMNS] if ties == "keep" else []
    return ranked.select(*RANKED_COLUMNS, *extra)


def leaderboard_value(ranked: DataFrame, capacity: int = 50) -> DataFrame:
    """Fold ranked sessions into one row: the capacity and the sessions in rank order."""
    entry = F.struct("rank", "user_id", "start_ms", "end_ms", "track_count")
    ordered = F.sort_array(F.collect_list(entry))
    sessions = F.transform(ordered, lambda e: F.struct(
        e["user_id"].alias("user_id"), e["start_ms"].alias("start_ms"),
        e["end_ms"].alias("end_ms"), e["track_count"].alias("track_count")))
    return ranked.agg(sessions.alias("sessions")).select(
        F.lit(capacity).cast("int").alias("capacity"), "sessions")


def leaderboard(sessions: DataFrame, n: int = 50, ties: str = "keep") -> DataFrame:
    """Pool all sessions into one bounded leaderboard value (capacity and ordered sessions)."""
    return leaderboard_value(top_sessions(sessions, n, ties), n)


def explode_leaderboard(board: DataFrame) -> DataFrame:
    """One row per leaderboard entry, with rank = position + 1."""
    return board.select(F.posexplode("sessions").alias("pos", "s")).select(
        (F.col("pos") + 1).cast("int").alias("rank"),
        "s.user_id", "s.start_ms", "s.end_ms", "s.track_count")


def number_within(df: DataFrame, group: str, coarse: Column, order: list[str],
                  name: str = "position") -> DataFrame:
    """Number rows 1, 2, ... within each ``group`` in ``order``, without putting a
    whole group into one task.

    ``coarse`` must be monotone in ``order`` (for example the second of a time
    column ordered first). Rows are counted per (group, coarse) bucket; a window over
    the buckets of a group gives each bucket its offset, and rows are numbered within
    their bucket. A group's window holds one row per bucket, so a huge group costs
    one row per distinct coarse value rather than one per row.
    """
    keyed = df.withColumn("_bucket", coarse)
    counts = keyed.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(group, "_bucket").orderBy(*order)
    return (
        keyed.join(offsets, [group, "_bucket"], "inner")
        .withColumn(name, (F.col("_offset") + F.row_number().over(within)).cast("int"))
        .drop("_bucket", "_offset")
    )
