"""Jobs over a history of typed plays (the ``track_plays`` table).

Each function takes a folder of tables and returns the job's result as a DataFrame.
The ``*_SQL`` constants state the same results in plain SQL over tables registered
under their names; the tests compare the two.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from cadence.operators import ranking, sessionize
from cadence.operators.daily import daily_boards
from cadence.operators.plays import to_user_tracks, unusable_play_counts, usable_plays, with_event_time
from cadence.settings import DAY_MS, DEFAULT_SESSIONS, WIDE_GAP_SESSIONS, SessionSettings
from cadence.sources.tables import new_run_dir, read_table


def _plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "track_plays")


def user_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays keyed by user with the other five fields nested in one track value."""
    return to_user_tracks(_plays(spark, tables_dir))


def event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable plays stamped with their own play time as event time."""
    return with_event_time(_plays(spark, tables_dir))


def unusable_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality side output: how many plays cannot enter sessions, per reason."""
    return unusable_play_counts(_plays(spark, tables_dir))


@dataclass(frozen=True)
class SessionsTable:
    """Where a sessionizing run wrote its sessions, and the plays it could not use."""

    sessions_path: str
    dropped_path: str
    dropped: dict


def write_sessions_table(spark: SparkSession, plays: DataFrame, out_dir: str,
                         settings: SessionSettings = DEFAULT_SESSIONS) -> SessionsTable:
    """Sessionize a play history into ``<out_dir>/sessions`` (with track lists) and report
    the unusable plays per reason in ``<out_dir>/dropped``."""
    sessionize.sessions_with_tracks(plays, settings).write.mode("errorifexists").parquet(f"{out_dir}/sessions")
    unusable_play_counts(plays).coalesce(1).write.mode("errorifexists").parquet(f"{out_dir}/dropped")
    dropped = {r["reason"]: r["plays"] for r in spark.read.parquet(f"{out_dir}/dropped").collect()}
    return SessionsTable(f"{out_dir}/sessions", f"{out_dir}/dropped", dropped)


def batch_sessions(spark: SparkSession, tables_dir: str, settings: SessionSettings = DEFAULT_SESSIONS) -> DataFrame:
    """Every listening session of the history with its sorted track list.

    Writes the sessions table and the count of unusable plays per reason to a run
    folder, and returns the written sessions.
    """
    table = write_sessions_table(spark, _plays(spark, tables_dir), new_run_dir(spark, "batch_sessions"), settings)
    return spark.read.parquet(table.sessions_path)


def sessions_wide_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions under a 12-hour inactivity gap (user, first and last play, plays)."""
    return sessionize.session_counts(_plays(spark, tables_dir), WIDE_GAP_SESSIONS)


def session_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable play labelled with the first play time of its session."""
    labelled = sessionize.label_plays(_plays(spark, tables_dir), DEFAULT_SESSIONS)
    return labelled.select("user_id", "ts_ms", "track_id", "session_start_ms")


def batch_top_sessions(spark: SparkSession, tables_dir: str, settings: SessionSettings = DEFAULT_SESSIONS) -> DataFrame:
    """The sessions with the most plays over the whole history, ties kept.

    Ranks on counts only: track lists are never built for the losing sessions.
    """
    counts = sessionize.session_counts(_plays(spark, tables_dir), settings)
    return ranking.top_sessions(counts, settings.capacity, ties="keep")


def top_sessions_wide_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading sessions under a 12-hour gap, where sessions are long enough to rank."""
    return batch_top_sessions(spark, tables_dir, WIDE_GAP_SESSIONS)


def top_sessions_distinct_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leading sessions with at most one session per track count (the first to close)."""
    counts = sessionize.session_counts(_plays(spark, tables_dir), DEFAULT_SESSIONS)
    return ranking.top_sessions(counts, DEFAULT_SESSIONS.capacity, ties="collapse")


def leaderboard_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the capacity and the leading sessions in rank order."""
    top = batch_top_sessions(spark, tables_dir)
    return ranking.leaderboard_value(top, DEFAULT_SESSIONS.capacity)


def leading_session_plays(plays: DataFrame, top: DataFrame) -> DataFrame:
    """Plays of the ranked sessions in ``top``, each with its session's rank.

    ``top`` holds at most the leaderboard capacity, a fixed bound, so it is broadcast
    and the plays are matched by user and time range without a shuffle.
    """
    usable = usable_plays(plays)
    leaders = F.broadcast(top.select("rank", F.col("user_id").alias("leader"), "start_ms", "end_ms"))
    cond = ((usable["user_id"] == leaders["leader"]) & (usable["ts_ms"] >= leaders["start_ms"])
            & (usable["ts_ms"] <= leaders["end_ms"]))
    return usable.join(leaders, cond, "inner").drop("leader", "start_ms", "end_ms")


def top_session_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plays of the leading sessions, numbered by position within their session."""
    plays = _plays(spark, tables_dir)
    top = batch_top_sessions(spark, tables_dir)
    matched = leading_session_plays(plays, top)
    order = ["ts_ms", "artist_id", "artist_name", "track_id", "track_name"]
    numbered = ranking.number_within(matched, "rank", F.floor(F.col("ts_ms") / 1000), order)
    return numbered.select("rank", "position", "user_id", *order)


def top_session_artists(spark: SparkSession, tables_dir: str,
                        settings: SessionSettings = DEFAULT_SESSIONS) -> DataFrame:
    """Artists heard in the leading sessions: plays and the number of leading sessions
    each appears in (artist id and name as played, empty when unknown)."""
    plays = _plays(spark, tables_dir)
    matched = leading_session_plays(plays, batch_top_sessions(spark, tables_dir, settings))
    return matched.groupBy("artist_id", "artist_name").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("rank").alias("sessions"))


def session_size_distribution(spark: SparkSession, tables_dir: str,
                              settings: SessionSettings = DEFAULT_SESSIONS) -> DataFrame:
    """How many sessions hold each number of plays, and how many plays they hold.

    Shows how crowded each count is, which decides how many sessions tie at the
    leaderboard's cut-off and how much the distinct-size rule discards.
    """
    counts = sessionize.session_counts(_plays(spark, tables_dir), settings)
    return counts.groupBy("track_count").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("track_count").cast("bigint").alias("plays"),
        F.max(F.col("end_ms") - F.col("start_ms")).alias("longest_ms"),
    )


def user_session_summary(spark: SparkSession, tables_dir: str,
                         settings: SessionSettings = DEFAULT_SESSIONS) -> DataFrame:
    """Per user: sessions, plays, the largest session's plays, first and last play time."""
    counts = sessionize.session_counts(_plays(spark, tables_dir), settings)
    return counts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("track_count").cast("bigint").alias("plays"),
        F.max("track_count").alias("largest_session"),
        F.min("start_ms").alias("first_ms"),
        F.max("end_ms").alias("last_ms"),
    )


def daily_leaderboard_snapshots(spark: SparkSession, tables_dir: str,
                                settings: SessionSettings = DEFAULT_SESSIONS) -> DataFrame:
    """The leaderboard as it stood at the end of each UTC day of the history."""
    plays = _plays(spark, tables_dir)
    counts = sessionize.session_counts(plays, settings)
    valid = plays.where(F.col("user_id").isNotNull() & (F.col("ts_ms") >= 0))
    span = valid.agg(F.floor(F.min("ts_ms") / DAY_MS).alias("first_day"),
                     F.floor(F.max("ts_ms") / DAY_MS).alias("last_day"))
    return daily_boards(counts, span, settings)


_USABLE_PLAYS_SQL = """
  SELECT user_id, ts_ms,
         coalesce(artist_id, '') AS artist_id, coalesce(artist_name, '') AS artist_name,
         coalesce(track_id, '') AS track_id, coalesce(track_name, '') AS track_name
  FROM track_plays WHERE user_id IS NOT NULL AND ts_ms >= 0
"""


def sessions_sql(gap_ms: int = DEFAULT_SESSIONS.gap_ms, source: str = _USABLE_PLAYS_SQL) -> str:
    """Gaps-and-islands sessions (user_id, start_ms, end_ms, track_count) in SQL."""
    return f"""
WITH plays AS ({source}),
marked AS (
  SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms) <= {gap_ms}
                 THEN 0 ELSE 1 END AS opens
  FROM plays
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts_ms ROWS UNBOUNDED PRECEDING) AS n
  FROM marked
)
SELECT user_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS track_count
FROM numbered GROUP BY user_id, n
"""


def top_sessions_sql(sessions: str, n: int = 50) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY track_count DESC, end_ms, user_id, start_ms) AS INTEGER) AS rank,
       user_id, start_ms, end_ms, track_count
FROM ({sessions}) s
ORDER BY track_count DESC, end_ms, user_id, start_ms
LIMIT {n}
"""


# The leading 50 sessions of the history, ties kept.
BATCH_TOP_SESSIONS_SQL = top_sessions_sql(sessions_sql())
# Sessions under a 12-hour gap.
SESSIONS_WIDE_GAP_SQL = sessions_sql(WIDE_GAP_SESSIONS.gap_ms)
# The leading 50 sessions under a 12-hour gap.
TOP_SESSIONS_WIDE_GAP_SQL = top_sessions_sql(sessions_sql(WIDE_GAP_SESSIONS.gap_ms))
# One session per distinct count (smallest end, then user), the 50 largest counts.
TOP_SESSIONS_DISTINCT_SIZE_SQL = f"""
WITH s AS ({sessions_sql()}),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY track_count ORDER BY end_ms, user_id, start_ms) AS k FROM s
)
SELECT CAST(row_number() OVER (ORDER BY track_count DESC) AS INTEGER) AS rank,
       user_id, start_ms, end_ms, track_count
FROM firsts WHERE k = 1 ORDER BY track_count DESC LIMIT 50
"""
# Plays keyed by user with nested track values.
USER_TRACKS_SQL = """
SELECT user_id, {'ts_ms': ts_ms, 'artist_id': coalesce(artist_id, ''), 'artist_name': coalesce(artist_name, ''),
                 'track_id': coalesce(track_id, ''), 'track_name': coalesce(track_name, '')} AS track
FROM track_plays WHERE user_id IS NOT NULL
"""
# Usable plays with event time.
EVENT_TIME_SQL = """
SELECT user_id, ts_ms, make_timestamp(ts_ms * 1000) AS event_time
FROM track_plays WHERE user_id IS NOT NULL AND ts_ms >= 0
"""
# Counts of unusable plays per reason.
UNUSABLE_PLAYS_SQL = """
SELECT reason, count(*) AS plays FROM (
  SELECT CASE WHEN user_id IS NULL THEN 'null user' WHEN ts_ms IS NULL THEN 'null time'
              WHEN ts_ms < 0 THEN 'negative time' END AS reason
  FROM track_plays) WHERE reason IS NOT NULL GROUP BY reason
"""
# Sessions with their sorted track lists.
BATCH_SESSIONS_SQL = f"""
WITH plays AS ({_USABLE_PLAYS_SQL}),
marked AS (
  SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms) <= 1200000
                 THEN 0 ELSE 1 END AS opens
  FROM plays
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts_ms ROWS UNBOUNDED PRECEDING) AS n FROM marked
)
SELECT user_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS track_count,
       list({{'ts_ms': ts_ms, 'artist_id': artist_id, 'artist_name': artist_name, 'track_id': track_id,
              'track_name': track_name}}
            ORDER BY ts_ms, artist_id, artist_name, track_id, track_name) AS tracks
FROM numbered GROUP BY user_id, n
"""
# Every usable play with its session's first play time.
SESSION_PLAYS_SQL = f"""
WITH plays AS ({_USABLE_PLAYS_SQL}),
marked AS (
  SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms) <= 1200000
                 THEN 0 ELSE 1 END AS opens
  FROM plays
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts_ms ROWS UNBOUNDED PRECEDING) AS n FROM marked
)
SELECT user_id, ts_ms, track_id, min(ts_ms) OVER (PARTITION BY user_id, n) AS session_start_ms FROM numbered
"""
# Plays of the 50 leading sessions with their positions.
TOP_SESSION_TRACKS_SQL = f"""
WITH top AS ({BATCH_TOP_SESSIONS_SQL}),
plays AS ({_USABLE_PLAYS_SQL})
SELECT top.rank,
       CAST(row_number() OVER (PARTITION BY top.rank
            ORDER BY p.ts_ms, p.artist_id, p.artist_name, p.track_id, p.track_name) AS INTEGER) AS position,
       p.user_id, p.ts_ms, p.artist_id, p.artist_name, p.track_id, p.track_name
FROM top JOIN plays p ON p.user_id = top.user_id AND p.ts_ms BETWEEN top.start_ms AND top.end_ms
"""
# The leaderboard as of the end of each day.
DAILY_LEADERBOARD_SNAPSHOTS_SQL = f"""
WITH s AS ({sessions_sql()}),
bounds AS (
  SELECT min(ts_ms) // 86400000 AS d0, max(ts_ms) // 86400000 AS d1
  FROM track_plays WHERE user_id IS NOT NULL AND ts_ms >= 0
), days AS (SELECT unnest(range(d0, d1 + 1)) AS d FROM bounds),
closed AS (
  SELECT days.d, s.* FROM days JOIN s ON s.end_ms + 1200000 <= (days.d + 1) * 86400000
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY d ORDER BY track_count DESC, end_ms, user_id, start_ms) AS rank
  FROM closed
)
SELECT CAST(to_timestamp(d * 86400) AS DATE) AS day, CAST(rank AS INTEGER) AS rank,
       user_id, start_ms, end_ms, track_count
FROM ranked WHERE rank <= 50
"""
# Sessions and plays per session size.
SESSION_SIZE_DISTRIBUTION_SQL = f"""
SELECT track_count, count(*) AS sessions, sum(track_count)::BIGINT AS plays, max(end_ms - start_ms) AS longest_ms
FROM ({sessions_sql()}) GROUP BY track_count
"""
# Per-user session summary.
USER_SESSION_SUMMARY_SQL = f"""
SELECT user_id, count(*) AS sessions, sum(track_count)::BIGINT AS plays, max(track_count) AS largest_session,
       min(start_ms) AS first_ms, max(end_ms) AS last_ms
FROM ({sessions_sql()}) GROUP BY user_id
"""
# Artists of the plays in the 50 leading sessions.
TOP_SESSION_ARTISTS_SQL = f"""
WITH top AS ({BATCH_TOP_SESSIONS_SQL}),
plays AS ({_USABLE_PLAYS_SQL})
SELECT p.artist_id, p.artist_name, count(*) AS plays, count(DISTINCT top.rank) AS sessions
FROM top JOIN plays p ON p.user_id = top.user_id AND p.ts_ms BETWEEN top.start_ms AND top.end_ms
GROUP BY p.artist_id, p.artist_name
"""
