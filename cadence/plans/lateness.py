"""Late-data audits: what a streaming sessionizer drops and emits when the play hand-off
topic arrives hour by hour, for a given grace period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from cadence.operators.daily import board_changes
from cadence.operators.lateness import arrival_batch, batch_watermarks, emission_batches, hourly_sessions, late_plays
from cadence.operators.sessionize import session_counts
from cadence.settings import DEFAULT_SESSIONS, HOUR_MS, SessionSettings
from cadence.sources.broker import distinct_messages, message_id
from cadence.sources.handoff import parse_user_track_messages
from cadence.sources.tables import checkpointed, read_table

GRACE_15_MIN = SessionSettings(grace=15 * 60_000)
# Grace periods compared by the sweep, in milliseconds: none, 5 and 15 minutes, 1 and
# 6 hours, 1 and 5 days.
SWEEP_GRACES_MS = [0, 300_000, 900_000, 3_600_000, 21_600_000, 86_400_000, 432_000_000]


def arriving_plays(messages: DataFrame) -> DataFrame:
    """Valid plays of the hand-off topic with the hourly micro-batch they arrive in."""
    parsed = parse_user_track_messages(messages)
    valid = parsed.where(F.col("reason").isNull() & F.col("user_id").isNotNull())
    plays = valid.select(*message_id(messages), "user_id", "ts_ms", arrival_batch("timestamp").alias("batch"))
    return distinct_messages(plays).drop("topic")


def dropped_plays(plays: DataFrame, settings: SessionSettings) -> tuple[DataFrame, Observation]:
    """Plays dropped as too late, and an observation counting them once the frame runs."""
    metric = Observation("late_plays")
    dropped = late_plays(plays, settings).where("late").select("partition", "offset", "user_id", "ts_ms")
    return dropped.observe(metric, F.count(F.lit(1)).alias("dropped")), metric


def stream_late_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays a zero-grace streaming sessionizer drops when the hand-off arrives hourly."""
    plays = arriving_plays(read_table(spark, tables_dir, "user_track_msgs"))
    dropped, _ = dropped_plays(plays, DEFAULT_SESSIONS)
    return dropped


def stream_sessions_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions a zero-grace streaming sessionizer emits when the hand-off arrives hourly."""
    plays = arriving_plays(read_table(spark, tables_dir, "user_track_msgs"))
    return hourly_sessions(plays, DEFAULT_SESSIONS)


def stream_sessions_grace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same hourly sessionizer with a 15-minute grace period."""
    plays = arriving_plays(read_table(spark, tables_dir, "user_track_msgs"))
    return hourly_sessions(plays, GRACE_15_MIN)


def stream_board_changes(spark: SparkSession, tables_dir: str, settings: SessionSettings = DEFAULT_SESSIONS) -> DataFrame:
    """What the hourly stream changes on its running leaderboard, session by session."""
    plays = checkpointed(arriving_plays(read_table(spark, tables_dir, "user_track_msgs")).where("ts_ms >= 0"))
    emitted = emission_batches(hourly_sessions(plays, settings), batch_watermarks(plays, settings.grace_ms), settings)
    return board_changes(checkpointed(emitted), settings.capacity).select(
        (F.col("batch") * HOUR_MS).alias("hour_ms"), "change", "user_id", "start_ms", "end_ms", "track_count")


def session_corrections(published: DataFrame, complete: DataFrame) -> DataFrame:
    """What turns the ``published`` sessions into the ``complete`` ones: user_id, start_ms, end_ms, action
    (``add``, ``replace`` or ``withdraw``), published_count and true_count. Equal sessions need nothing."""
    sides = [frame.select("user_id", "start_ms", "end_ms", F.col("track_count").alias(name))
             for frame, name in ((published, "published_count"), (complete, "true_count"))]
    action = (F.when(F.col("true_count").isNull(), "withdraw").when(F.col("published_count").isNull(), "add").otherwise("replace"))
    both = sides[0].join(sides[1], ["user_id", "start_ms", "end_ms"], "full")
    return both.where(~F.col("published_count").eqNullSafe(F.col("true_count"))).select(
        "user_id", "start_ms", "end_ms", action.alias("action"), "published_count", "true_count")


def late_session_corrections(spark: SparkSession, tables_dir: str, settings: SessionSettings = DEFAULT_SESSIONS) -> DataFrame:
    """Corrections that bring the hourly stream's sessions in line with the complete history."""
    plays = checkpointed(arriving_plays(read_table(spark, tables_dir, "user_track_msgs")).where("ts_ms >= 0"))
    newest = plays.agg(F.max("ts_ms")).first()[0]
    closed = F.col("end_ms") + settings.gap_ms <= F.lit(newest)
    return session_corrections(hourly_sessions(plays, settings), session_counts(plays, settings).where(closed))


def grace_sweep(plays: DataFrame, graces_ms: list[int], gap_ms: int = DEFAULT_SESSIONS.gap_ms) -> DataFrame:
    """How many plays an hourly-arriving stream drops under each grace period.

    With grace g the watermark before batch b is ``M(b) - g``, where M(b) is the largest
    play time of the earlier batches, so a play is dropped exactly when
    ``g <= M(b) - ts - gap``. One pass computes that slack per play; each grace then
    counts the plays whose slack reaches it.
    """
    marks = batch_watermarks(plays, 0).select("batch", F.col("wm_start").alias("seen_max"))
    slack = plays.join(marks, "batch", "inner").select(
        (F.col("seen_max") - F.col("ts_ms") - F.lit(gap_ms)).alias("slack"))
    counts = [F.sum(F.when(F.col("slack") >= F.lit(g), 1).otherwise(0)).cast("bigint").alias(f"g{i}")
              for i, g in enumerate(graces_ms)]
    totals = slack.agg(*counts)
    stacked = F.explode(F.array(*[F.struct(F.lit(g).cast("bigint").alias("grace_ms"),
                                           F.col(f"g{i}").alias("dropped_plays"))
                                  for i, g in enumerate(graces_ms)]))
    return totals.select(stacked.alias("s")).select("s.grace_ms", "s.dropped_plays")


def grace_period_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays dropped as too late under each candidate grace period, hand-off arriving hourly."""
    plays = arriving_plays(read_table(spark, tables_dir, "user_track_msgs"))
    return grace_sweep(plays, SWEEP_GRACES_MS)
