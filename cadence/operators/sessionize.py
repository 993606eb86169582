"""Listening sessions: gaps-and-islands over plays, and merging of stored fragments.

A session is a maximal run of one user's plays in which each play starts at most
``gap`` after the previous one. Plays and stored fragments are both *spans*
(user, start, end, plays); a play is a span of zero length. Spans are merged per
user in (start, end) order: a span joins the current session when it starts at most
``gap`` after the largest end seen so far, otherwise it opens a new session.

Skew-safe plan
--------------
One user (a bot, say) may hold a large share of all plays, so no step may put all
of a user's rows into one task. The plan uses one fact: spans whose starts fall in
the same *tick* of width ``gap`` always belong to the same session (their starts are
less than ``gap`` apart, and each start is at most the running end). So:

1. aggregate spans per (user, tick): min start, max end, play count. This is a hash
   aggregate with map-side combine; a hot user's rows are reduced before the shuffle.
2. order each user's ticks by start with a window and mark where a new session
   begins. A user's window holds at most one row per occupied tick, a number bounded
   by the user's time span divided by the gap, not by the number of plays.
3. aggregate ticks into sessions, keyed by the session's first start.

Per-play labels (and track lists) come from joining spans to the tick-to-session map
on (user, tick); the map has one row per occupied tick, and adaptive execution
broadcasts it when it is small or splits a skewed tick partition when it is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cadence.operators.plays import track_struct, usable_plays
from cadence.settings import DEFAULT_SESSIONS, SessionSettings


def tick_of(ms: Column, gap_ms: int) -> Column:
    """Index of the ``gap_ms``-wide tick holding an epoch-millisecond value (floor division)."""
    gap = F.lit(gap_ms)
    return ((ms - F.pmod(ms, gap)) / gap).cast("bigint")


def session_map(spans: DataFrame, gap_ms: int) -> DataFrame:
    """(user_id, tick, session_start_ms, tick_end_ms, tick_plays) for every occupied tick.

    ``spans`` has user_id, start_ms, end_ms and plays.
    """
    ticks = (
        spans.withColumn("tick", tick_of(F.col("start_ms"), gap_ms))
        .groupBy("user_id", "tick")
        .agg(F.min("start_ms").alias("tick_start_ms"),
             F.max("end_ms").alias("tick_end_ms"),
             F.sum("plays").alias("tick_plays"))
    )
    by_start = Window.partitionBy("user_id").orderBy("tick")
    before = by_start.rowsBetween(Window.unboundedPreceding, -1)
    running = by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reach = F.max("tick_end_ms").over(before)
    opens = reach.isNull() | (F.col("tick_start_ms") > reach + F.lit(gap_ms))
    marked = ticks.withColumn("opens", opens)
    return marked.select(
        "user_id", "tick", "tick_end_ms", "tick_plays",
        F.max(F.when(F.col("opens"), F.col("tick_start_ms"))).over(running).alias("session_start_ms"),
    )


def merge_spans(spans: DataFrame, gap_ms: int) -> DataFrame:
    """Sessions (user_id, start_ms, end_ms, track_count) from spans, without track lists."""
    return (
        session_map(spans, gap_ms)
        .groupBy("user_id", "session_start_ms")
        .agg(F.max("tick_end_ms").alias("end_ms"), F.sum("tick_plays").cast("bigint").alias("track_count"))
        .select("user_id", F.col("session_start_ms").alias("start_ms"), "end_ms", "track_count")
    )


def play_spans(plays: DataFrame) -> DataFrame:
    """Each usable play as a zero-length span."""
    return plays.select("user_id", F.col("ts_ms").alias("start_ms"), F.col("ts_ms").alias("end_ms"),
                        F.lit(1).cast("bigint").alias("plays"))


def session_counts(plays: DataFrame, settings: SessionSettings = DEFAULT_SESSIONS) -> DataFrame:
    """Sessions of typed plays, one row each: user_id, start_ms, end_ms, track_count.

    Unusable plays (no user, no time, time before 1970) are dropped first. Only the
    user and time columns are read, so the scan is pruned to two columns.
    """
    plays = plays.select("user_id", "ts_ms").where(F.col("user_id").isNotNull() & (F.col("ts_ms") >= 0))
    return merge_spans(play_spans(plays), settings.gap_ms)


def label_plays(plays: DataFrame, settings: SessionSettings = DEFAULT_SESSIONS) -> DataFrame:
    """Usable plays with ``session_start_ms``, the first play time of their session."""
    clean = usable_plays(plays).withColumn("tick", tick_of(F.col("ts_ms"), settings.gap_ms))
    sessions = session_map(play_spans(clean), settings.gap_ms).select("user_id", "tick", "session_start_ms")
    return clean.join(sessions, ["user_id", "tick"], "inner").drop("tick")


def sessions_with_tracks(plays: DataFrame, settings: SessionSettings = DEFAULT_SESSIONS) -> DataFrame:
    """Sessions of typed plays with their sorted track lists.

    Columns: user_id, start_ms, end_ms, track_count, tracks. Tracks are sorted by time,
    then artist id, artist name, track id and track name (bytewise); repeats are kept.
    """
    labelled = label_plays(plays, settings)
    return (
        labelled.groupBy("user_id", "session_start_ms")
        .agg(F.max("ts_ms").alias("end_ms"),
             F.count(F.lit(1)).alias("track_count"),
             F.sort_array(F.collect_list(track_struct())).alias("tracks"))
        .select("user_id", F.col("session_start_ms").alias("start_ms"), "end_ms", "track_count", "tracks")
    )


def fragment_spans(fragments: DataFrame) -> DataFrame:
    """Stored fragments (user_id, start_ms, end_ms, tracks) as spans counting their plays."""
    return fragments.select("user_id", "start_ms", "end_ms", F.size("tracks").cast("bigint").alias("plays"))


def merge_fragments(fragments: DataFrame, settings: SessionSettings = DEFAULT_SESSIONS,
                    with_tracks: bool = True, plays: DataFrame | None = None) -> DataFrame:
    """Merge session fragments, and optionally new plays, that one session connects.

    ``fragments`` holds user_id, start_ms, end_ms and tracks (an array of track
    structs). Fragments are taken as given: drop repeated rows and null lists first.
    ``plays`` are usable typed plays, each a one-play fragment; they join the merge
    directly, without being wrapped in a list. The merged track list holds every play,
    sorted.
    """
    gap = settings.gap_ms
    spans = fragment_spans(fragments)
    if plays is not None:
        spans = spans.unionByName(play_spans(plays))
    if not with_tracks:
        return merge_spans(spans, gap)
    sessions = session_map(spans, gap).select("user_id", "tick", "session_start_ms")
    tracks = fragments.select("user_id", tick_of(F.col("start_ms"), gap).alias("tick"), "end_ms",
                              F.explode_outer("tracks").alias("t"))
    if plays is not None:
        tracks = tracks.unionByName(plays.select("user_id", tick_of(F.col("ts_ms"), gap).alias("tick"),
                                                 F.col("ts_ms").alias("end_ms"), track_struct().alias("t")))
    return (
        tracks.join(sessions, ["user_id", "tick"], "inner")
        .groupBy("user_id", "session_start_ms")
        .agg(F.max("end_ms").alias("end_ms"),
             F.count("t").alias("track_count"),
             F.sort_array(F.collect_list("t")).alias("tracks"))
        .select("user_id", F.col("session_start_ms").alias("start_ms"), "end_ms", "track_count", "tracks")
    )
