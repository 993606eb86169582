"""Typed plays: cleaning, keying by user, event time and data-quality counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cadence.functions.playtime import event_time
from cadence.schemas import PLAY_COLUMNS, TEXT_FIELDS, TRACK_FIELDS

# Reasons a typed play cannot enter a session, checked in this order.
UNUSABLE_REASONS = ["null user", "null time", "negative time"]


def unusable_reason(df: DataFrame):
    """Column with the first reason a play is unusable, or null when it is usable."""
    return (
        F.when(F.col("user_id").isNull(), F.lit(UNUSABLE_REASONS[0]))
        .when(F.col("ts_ms").isNull(), F.lit(UNUSABLE_REASONS[1]))
        .when(F.col("ts_ms") < 0, F.lit(UNUSABLE_REASONS[2]))
    )


def fill_text(df: DataFrame) -> DataFrame:
    """Null artist and track fields read as empty strings."""
    return df.select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) if c in TEXT_FIELDS else F.col(c) for c in df.columns]
    )


def usable_plays(plays: DataFrame) -> DataFrame:
    """Plays that can enter sessions: a user, and a time at or after 1970.

    An empty user id is an ordinary user. Null names become empty strings.
    """
    kept = plays.where(F.col("user_id").isNotNull() & (F.col("ts_ms") >= 0))
    return fill_text(kept.select(*PLAY_COLUMNS))


def unusable_play_counts(plays: DataFrame) -> DataFrame:
    """How many plays cannot enter sessions, per reason (only reasons that occur)."""
    reason = unusable_reason(plays)
    return (
        plays.select(reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("plays"))
    )


def track_struct(prefix: str | None = None):
    """The five track fields of a play as one struct column."""
    cols = [F.col(f"{prefix}.{c}" if prefix else c).alias(c) for c in TRACK_FIELDS]
    return F.struct(*cols)


def to_user_tracks(plays: DataFrame) -> DataFrame:
    """Key plays by user and nest the other fields into one track value.

    Rows without a user are dropped; null names become empty strings; the time is
    kept as it is.
    """
    kept = fill_text(plays.where(F.col("user_id").isNotNull()).select(*PLAY_COLUMNS))
    return kept.select("user_id", track_struct().alias("track"))


def with_event_time(plays: DataFrame) -> DataFrame:
    """Usable plays stamped with their own play time as event time."""
    return usable_plays(plays).select("user_id", "ts_ms", event_time(F.col("ts_ms")).alias("event_time"))
