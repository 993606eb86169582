"""Every job with reference SQL, compared with DuckDB over the same tables; the broker
and JSON jobs compared with plain-Python decoding."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from cadence.plans import history, logs
from cadence.sources import playlog
from cadence.operators.plays import unusable_play_counts
from conftest import duck, rows, sql_rows

import brute

# (module, job, reference SQL constant): the job's result must equal the SQL's.
WITH_SQL = [
    (logs, "parse_play_time", "PARSE_PLAY_TIME_SQL"),
    (logs, "split_play_fields", "SPLIT_PLAY_FIELDS_SQL"),
    (logs, "rejected_lines", "REJECTED_LINES_SQL"),
    (logs, "ingest_play_log", "INGEST_PLAY_LOG_SQL"),
    (logs, "sessions_from_log", "SESSIONS_FROM_LOG_SQL"),
    (logs, "top_sessions_from_log", "TOP_SESSIONS_FROM_LOG_SQL"),
    (logs, "export_play_log", "EXPORT_PLAY_LOG_SQL"),
    (logs, "format_play_time", "FORMAT_PLAY_TIME_SQL"),
    (history, "user_tracks", "USER_TRACKS_SQL"),
    (history, "event_time", "EVENT_TIME_SQL"),
    (history, "unusable_plays", "UNUSABLE_PLAYS_SQL"),
    (history, "batch_sessions", "BATCH_SESSIONS_SQL"),
    (history, "batch_top_sessions", "BATCH_TOP_SESSIONS_SQL"),
    (history, "top_session_tracks", "TOP_SESSION_TRACKS_SQL"),
    (history, "session_plays", "SESSION_PLAYS_SQL"),
    (history, "sessions_wide_gap", "SESSIONS_WIDE_GAP_SQL"),
    (history, "top_sessions_wide_gap", "TOP_SESSIONS_WIDE_GAP_SQL"),
    (history, "top_sessions_distinct_size", "TOP_SESSIONS_DISTINCT_SIZE_SQL"),
    (history, "daily_leaderboard_snapshots", "DAILY_LEADERBOARD_SNAPSHOTS_SQL"),
    (history, "session_size_distribution", "SESSION_SIZE_DISTRIBUTION_SQL"),
    (history, "user_session_summary", "USER_SESSION_SUMMARY_SQL"),
    (history, "top_session_artists", "TOP_SESSION_ARTISTS_SQL"),
]


@pytest.mark.parametrize("module, job, sql", WITH_SQL, ids=[j for _, j, _ in WITH_SQL])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_job_equals_reference_sql(spark, request, which, module, job, sql):
    tables = request.getfixturevalue(which)
    got = rows(getattr(module, job)(spark, tables))
    assert got == sql_rows(duck(tables), getattr(module, sql))


def _counts(df):
    return sorted(tuple(r) for r in df.select("user_id", "start_ms", "end_ms", "track_count").collect())


def _messages(tables, name):
    import pyarrow.parquet as pq

    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def test_leaderboard_value_holds_the_top_sessions(spark, sf01):
    board = history.leaderboard_value(spark, sf01).first()
    top = [tuple(r)[1:] for r in history.batch_top_sessions(spark, sf01).orderBy("rank").collect()]
    assert board["capacity"] == 50
    assert [tuple(s) for s in board["sessions"]] == top


def test_batch_sessions_report_unusable_plays(spark, odd, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("sessions"))
    plays = spark.read.parquet(f"{odd}/track_plays.parquet")
    table = history.write_sessions_table(spark, plays, f"{out}/run")
    expect = {r["reason"]: r["plays"] for r in unusable_play_counts(plays).collect()}
    assert table.dropped == expect and sum(expect.values()) > 0
    valid = plays.where("user_id IS NOT NULL AND ts_ms >= 0").count()
    assert spark.read.parquet(table.sessions_path).agg(F.sum("track_count")).first()[0] == valid


def test_ingest_accounts_for_every_line(spark, odd, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("ingest"))
    lines = spark.read.parquet(f"{odd}/play_lines.parquet")
    result = logs.ingest_lines(spark, lines, f"{out}/run")
    assert result.lines == lines.count() == result.plays + result.rejected
    assert result.rejected == logs.rejected_lines(spark, odd).count()
    rejected = logs.read_rejected(spark, result.rejected_path)
    assert rejected.where("reason IS NULL").count() == 0


def test_ingest_fail_mode_stops(spark, odd, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("ingest_fail"))
    lines = spark.read.parquet(f"{odd}/play_lines.parquet")
    with pytest.raises(Exception, match="rejected play line"):
        logs.ingest_lines(spark, lines, f"{out}/run", on_error="fail")


def test_export_then_ingest_round_trip(spark, odd):
    """Exported lines parse back to the same plays when no field holds a TAB or a line
    break (the log cannot escape them)."""
    plays = spark.read.parquet(f"{odd}/track_plays.parquet").where("ts_ms IS NOT NULL")
    clean = plays
    for c in ["user_id", "artist_id", "artist_name", "track_id", "track_name"]:
        clean = clean.where(~F.coalesce(F.col(c), F.lit("")).rlike("[\\t\\n\\r]"))
    lines = logs.export_lines(clean)
    back = playlog.plays_from_lines(lines)
    expect = clean.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) if c != "ts_ms" else F.col(c)
                            for c in ["user_id", "ts_ms", "artist_id", "artist_name", "track_id", "track_name"]])
    assert rows(back) == rows(expect)
    assert clean.count() > 0.9 * plays.count()
