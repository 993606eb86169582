"""The JSON hand-off topics between stages: plays keyed by user, and closed sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cadence.functions.text import decode_payload
from cadence.functions.wire import (
    json_document, parse_session_key, parse_tracks, parse_user_track, session_key_json, tracks_json, user_track_json,
)
from cadence.operators.plays import to_user_tracks
from cadence.schemas import TEXT_FIELDS
from cadence.sources.broker import distinct_messages, message_id

# Why a play hand-off message cannot become a play, first match wins.
USER_TRACK_REASONS = ["null value", "not json", "bad timestamp"]

SESSION_COUNTS = ["user_id", "start_ms", "end_ms", "track_count"]


def accept_repeated_fields(messages: DataFrame) -> None:
    """Let the session read JSON objects that repeat a field name; the last value counts."""
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_user_track_messages(messages: DataFrame, charset: str = "UTF-8") -> DataFrame:
    """Each message with its id, user_id (the key), the play fields and
    ``reason`` (null for an accepted play). Duplicates are not removed here."""
    accept_repeated_fields(messages)
    ids = message_id(messages)
    text = decode_payload(F.col("value"), charset)
    # Generated as a row, each value is parsed once. As a plain expression the optimizer would copy
    # the parse into every column and filter that uses it.
    once = F.inline(F.array(F.struct(text.alias("text"), json_document(text).alias("doc"))))
    parsed = messages.select(*ids, "timestamp", "key", once)
    parts = parse_user_track(F.col("text"), F.col("doc"))
    reason = (
        F.when(F.col("text").isNull(), F.lit(USER_TRACK_REASONS[0]))
        .when(~parts["is_object"], F.lit(USER_TRACK_REASONS[1]))
        .when(parts["ts_ms"].isNull(), F.lit(USER_TRACK_REASONS[2]))
    )
    return parsed.select(
        *ids,
        decode_payload(F.col("key"), charset).alias("user_id"),
        parts["ts_ms"].alias("ts_ms"),
        *[parts[n].alias(n) for n in TEXT_FIELDS],
        reason.alias("reason"),
        "timestamp",
    )


def read_user_tracks(messages: DataFrame, charset: str = "UTF-8", columns: list[str] | None = None) -> DataFrame:
    """Accepted plays of the play hand-off topic, one per distinct message.

    Columns: partition, offset and ``columns``, by default user_id, ts_ms, artist_id,
    artist_name, track_id and track_name. Copies are dropped after parsing, so that only
    these are shuffled.
    """
    parsed = parse_user_track_messages(messages, charset).where(F.col("reason").isNull())
    plays = parsed.select(*message_id(messages), *(columns or ["user_id", "ts_ms", *TEXT_FIELDS]))
    return distinct_messages(plays).drop("topic")


def rejected_user_tracks(messages: DataFrame, charset: str = "UTF-8") -> DataFrame:
    """Distinct messages that cannot become plays: partition, offset, reason."""
    parsed = parse_user_track_messages(messages, charset).where(F.col("reason").isNotNull())
    return distinct_messages(parsed.select(*message_id(messages), "reason")).drop("topic")


def user_track_messages(plays: DataFrame) -> DataFrame:
    """Plays as hand-off messages: key = user id, value = JSON play (rows without a user dropped)."""
    keyed = to_user_tracks(plays)
    return keyed.select(F.col("user_id").alias("key"), user_track_json(F.col("user_id"), F.col("track")).alias("value"))


def parse_session_messages(messages: DataFrame, charset: str = "UTF-8") -> DataFrame:
    """Session messages with user_id, start_ms, end_ms from the key and the sorted
    track list from the value; ``valid`` is false for a merged-away (null) value or a
    message that does not parse."""
    accept_repeated_fields(messages)
    once = F.inline(F.array(F.struct(  # a generated row, as in parse_user_track_messages
        F.try_parse_json(decode_payload(F.col("key"), charset)).alias("id"),
        parse_tracks(decode_payload(F.col("value"), charset)).alias("tracks"))))
    key = parse_session_key(F.col("id"))
    parsed = messages.select(*message_id(messages), "timestamp", once).select(
        *message_id(messages), *(c.alias(name) for name, c in key.items()), "tracks", "timestamp")
    valid = (F.col("user_id").isNotNull() & F.col("start_ms").isNotNull() & F.col("end_ms").isNotNull()
             & F.col("tracks").isNotNull())
    return parsed.withColumn("valid", valid)


def read_session_records(messages: DataFrame, charset: str = "UTF-8", columns: list[str] | None = None) -> DataFrame:
    """Closed sessions from the session topic, one per distinct message.

    Columns: partition, offset and ``columns``, by default user_id, start_ms, end_ms,
    track_count and tracks (sorted). Merged-away windows (null values) are skipped.
    """
    parsed = parse_session_messages(messages, charset).where("valid")
    counted = parsed.withColumns({"track_count": F.size("tracks").cast("bigint"), "tracks": F.sort_array("tracks")})
    records = counted.select(*message_id(messages), *(columns or [*SESSION_COUNTS, "tracks"]))
    return distinct_messages(records).drop("topic")


def distinct_sessions(records: DataFrame) -> DataFrame:
    """One row per session id (user_id, start_ms, end_ms), keeping the largest count."""
    return records.groupBy("user_id", "start_ms", "end_ms").agg(F.max("track_count").alias("track_count"))


def session_messages(sessions: DataFrame) -> DataFrame:
    """Sessions as messages: key = JSON session id, value = JSON array of its plays."""
    return sessions.select(
        session_key_json(F.col("user_id"), F.col("start_ms"), F.col("end_ms")).alias("key"),
        tracks_json(F.col("tracks")).alias("value"),
    )


def write_messages(frame: DataFrame, path: str, batch_id: int | None = None) -> str:
    """Write (key, value[, ...]) messages to a folder topic as parquet.

    With ``batch_id`` the messages form one complete snapshot under ``batch_id=<id>``,
    overwritten on a replay, so readers that wait for the commit marker see it whole.
    """
    if batch_id is None:
        frame.write.mode("append").parquet(path)
        return path
    target = f"{path}/batch_id={batch_id}"
    frame.write.mode("overwrite").parquet(target)
    return target


def write_top_sessions(ranked_with_tracks: DataFrame, path: str, batch_id: int) -> str:
    """Publish leading sessions as (rank, key = session id JSON, value = JSON track list)
    snapshot ``batch_id``."""
    keyed = ranked_with_tracks.select(
        "rank",
        session_key_json(F.col("user_id"), F.col("start_ms"), F.col("end_ms")).alias("key"),
        tracks_json(F.col("tracks")).alias("value"),
    )
    return write_messages(keyed, path, batch_id)
