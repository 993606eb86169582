"""Jobs over the raw delimited play log (the ``play_lines`` table) and the export back to it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F, types as T

from cadence.functions.fields import join_fields
from cadence.functions.playtime import format_play_time as format_time
from cadence.operators import ranking, sessionize
from cadence.schemas import PLAY_COLUMNS, PLAYS
from cadence.settings import DEFAULT_LOG_FORMAT, DEFAULT_SESSIONS, LogFormat, SessionSettings
from cadence.plans.history import sessions_sql, top_sessions_sql
from cadence.sources import playlog
from cadence.sources.tables import new_run_dir, read_table

OUTCOME = "outcome"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "play_lines")


def parse_play_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with the UTC epoch milliseconds of its time field (null when invalid)."""
    return playlog.play_times(_lines(spark, tables_dir))


def split_play_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line split into its six positional fields."""
    return playlog.split_play_fields(_lines(spark, tables_dir))


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: lines that cannot become plays, with the reason."""
    return playlog.rejected_lines(_lines(spark, tables_dir))


@dataclass(frozen=True)
class IngestResult:
    """Where an ingest run wrote its plays and rejected lines, and how many of each."""

    plays_path: str
    rejected_path: str
    lines: int
    plays: int
    rejected: int


def write_ingest(parsed: DataFrame, out_dir: str, on_error: str = "quarantine",
                 observation: Observation | None = None) -> tuple[str, str]:
    """Write parsed lines in one pass: plays under ``outcome=play``, rejected lines
    under ``outcome=rejected``.

    One scan of the input feeds both outputs. ``on_error="fail"`` stops the job at the
    first rejected line. An ``observation`` counts the lines read during that same pass.
    """
    if on_error not in ("fail", "quarantine"):
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    if on_error == "fail":
        guard = F.when(F.col("reason").isNotNull(),
                       F.raise_error(F.concat(F.lit("rejected play line ("), F.col("reason"), F.lit(")"))))
        parsed = parsed.where(guard.isNull())
    outcome = F.when(F.col("reason").isNull(), F.lit("play")).otherwise(F.lit("rejected"))
    tagged = parsed.select(
        *[F.when(F.col("reason").isNull(), F.col(c)).alias(c) if c in PLAY_COLUMNS else F.col(c)
          for c in parsed.columns if c not in ("value", "reason")],
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        "reason", outcome.alias(OUTCOME))
    if observation is not None:
        tagged = tagged.observe(observation, F.count(F.lit(1)).alias("lines"))
    tagged.write.mode("errorifexists").partitionBy(OUTCOME).parquet(out_dir)
    return f"{out_dir}/{OUTCOME}=play", f"{out_dir}/{OUTCOME}=rejected"


def read_outcome(spark: SparkSession, path: str, schema) -> DataFrame:
    """One side of an ingest's output, ``<folder>/outcome=<name>``; empty if no row went there."""
    folder, _, name = path.rpartition(f"/{OUTCOME}=")
    fields = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    tagged = T.StructType([*fields.fields, T.StructField(OUTCOME, T.StringType())])
    return spark.read.schema(tagged).parquet(folder).where(F.col(OUTCOME) == name).drop(OUTCOME)


def read_ingested_plays(spark: SparkSession, plays_path: str) -> DataFrame:
    return read_outcome(spark, plays_path, PLAYS).select(*PLAY_COLUMNS)


def read_rejected(spark: SparkSession, rejected_path: str) -> DataFrame:
    return read_outcome(spark, rejected_path, "value string, reason string").select("value", "reason")


def ingest_lines(spark: SparkSession, lines: DataFrame, out_dir: str,
                 fmt: LogFormat = DEFAULT_LOG_FORMAT, on_error: str = "quarantine") -> IngestResult:
    """Parse play-log lines into the plays table and the quarantine, and account for
    every line: lines read = plays written + lines rejected.

    The lines are counted while they are written, so the input is scanned once; the
    written counts come from the parquet footers.
    """
    read = Observation("ingest")
    plays_path, rejected_path = write_ingest(playlog.parse_lines(lines, fmt), out_dir, on_error, read)
    result = IngestResult(plays_path, rejected_path, read.get["lines"],
                          read_ingested_plays(spark, plays_path).count(), read_rejected(spark, rejected_path).count())
    if result.lines != result.plays + result.rejected:
        raise RuntimeError(f"ingest lost lines: {result}")
    return result


def ingest_play_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the play log into a fresh run folder and return the written plays table."""
    result = ingest_lines(spark, _lines(spark, tables_dir), new_run_dir(spark, "ingest_play_log"))
    return read_ingested_plays(spark, result.plays_path)


def sessions_from_log(spark: SparkSession, tables_dir: str,
                      settings: SessionSettings = DEFAULT_SESSIONS) -> DataFrame:
    """Backfill: sessions of every play parsed from the log, as one complete history."""
    plays = playlog.plays_from_lines(_lines(spark, tables_dir))
    return sessionize.session_counts(plays, settings)


def top_sessions_from_log(spark: SparkSession, tables_dir: str,
                          settings: SessionSettings = DEFAULT_SESSIONS) -> DataFrame:
    """End-to-end batch job: log lines in, leading sessions out.

    Writes the plays and the quarantine, then the sessions table, then the ranked
    result, each to the run folder; reading back the written sessions cuts the lineage
    so the ranking does not recompute the parse.
    """
    run = new_run_dir(spark, "top_sessions_from_log")
    ingest = ingest_lines(spark, _lines(spark, tables_dir), f"{run}/ingest")
    sessions = sessionize.session_counts(read_ingested_plays(spark, ingest.plays_path), settings)
    sessions.write.parquet(f"{run}/sessions")
    top = ranking.top_sessions(spark.read.parquet(f"{run}/sessions"), settings.capacity, "keep")
    top.write.parquet(f"{run}/top_sessions")
    return spark.read.parquet(f"{run}/top_sessions")


def export_lines(plays: DataFrame, fmt: LogFormat = DEFAULT_LOG_FORMAT) -> DataFrame:
    """Plays as delimited log lines (``value``); rows without a time are skipped."""
    timed = plays.where(F.col("ts_ms").isNotNull())
    fields = [F.col("user_id"), format_time(F.col("ts_ms")), F.col("artist_id"), F.col("artist_name"),
              F.col("track_id"), F.col("track_name")]
    return timed.select(join_fields(fields, fmt.separator).alias("value"))


def export_play_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed plays as a tab-delimited log; return one line per play.

    Values may hold line breaks, which the log does not escape, so the returned frame is
    the lines as formatted rather than the text files split at line breaks.
    """
    lines = export_lines(read_table(spark, tables_dir, "track_plays"))
    playlog.write_play_lines(lines, new_run_dir(spark, "export_play_log"))
    return lines


def exchange_play_log(spark: SparkSession, plays: DataFrame, out_dir: str, fmt: LogFormat) -> IngestResult:
    """Write plays as log files in the charset of ``fmt`` (``<out_dir>/files``), as another system takes
    them, and ingest these files again; lines that no longer parse go to the quarantine."""
    playlog.write_play_lines(export_lines(plays, fmt), f"{out_dir}/files", fmt.encoding)
    return ingest_lines(spark, playlog.read_play_lines(spark, f"{out_dir}/files", encoding=fmt.encoding), f"{out_dir}/ingest", fmt)


def play_log_charset_exchange(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The play history after a round trip through ISO-8859-1 log files."""
    result = exchange_play_log(spark, read_table(spark, tables_dir, "track_plays"), new_run_dir(spark, "play_log_charset_exchange"),
                               LogFormat(encoding="ISO-8859-1"))
    return read_ingested_plays(spark, result.plays_path)


def format_play_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct play time with the UTC ISO-8601 text the export writes."""
    times = read_table(spark, tables_dir, "track_plays").select("ts_ms").where(F.col("ts_ms").isNotNull())
    return times.distinct().select("ts_ms", format_time(F.col("ts_ms")).alias("time_text"))


# Shape of an accepted time text, as a DuckDB regex (same rule as the Spark parser).
_TIME_RE = (r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?"
            r"(Z|[+-]\d{2}:\d{2})(?:\[[A-Za-z][A-Za-z0-9~/._+-]*\])?$")


def play_time_sql(text: str) -> str:
    """SQL expression: epoch ms of a time text, or null."""

    def g(i: int) -> str:
        return f"regexp_extract({text}, '{_TIME_RE}', {i})"

    offset = f"CASE WHEN {g(4)} = 'Z' THEN '+00:00' ELSE {g(4)} END"
    secs = f"CASE WHEN {g(2)} = '' THEN '00' ELSE {g(2)} END"
    whole = f"{g(1)} || ':' || {secs} || {offset}"
    frac = f"CAST(rpad(substr({g(3)}, 1, 3), 3, '0') AS BIGINT)"
    parsed = f"try_strptime({whole}, '%Y-%m-%dT%H:%M:%S%z')"
    return (f"CASE WHEN regexp_matches({text}, '{_TIME_RE}') AND {parsed} IS NOT NULL "
            f"AND CAST(substr({g(4)}, 2, 2) AS VARCHAR) <= '18' "
            f"THEN epoch_ms({parsed}) + {frac} END")


def _field_sql(i: int) -> str:
    # Field i (0-based) of a line split into at most six parts, padded with ''.
    parts = "string_split(value, chr(9))"
    if i < 5:
        return f"coalesce({parts}[{i + 1}], '')"
    return f"coalesce(array_to_string({parts}[6:], chr(9)), '')"


_TIME_FIELD = "string_split(value, chr(9))[2]"
_LINE_REASON = (f"CASE WHEN value IS NULL THEN 'null value' WHEN value = '' THEN 'empty' "
                f"WHEN strpos(value, chr(9)) = 0 THEN 'no time field' "
                f"WHEN ({play_time_sql(_TIME_FIELD)}) IS NULL THEN 'bad time' END")

# Every line's time field as epoch ms.
PARSE_PLAY_TIME_SQL = f"SELECT value, {play_time_sql(_TIME_FIELD)} AS ts_ms FROM play_lines"
# Every line split into six fields.
SPLIT_PLAY_FIELDS_SQL = f"""
SELECT {_field_sql(0)} AS user_id, {_field_sql(1)} AS time_text, {_field_sql(2)} AS artist_id,
       {_field_sql(3)} AS artist_name, {_field_sql(4)} AS track_id, {_field_sql(5)} AS track_name
FROM play_lines
"""
# Lines that cannot become plays.
REJECTED_LINES_SQL = f"SELECT value, reason FROM (SELECT value, {_LINE_REASON} AS reason FROM play_lines) WHERE reason IS NOT NULL"
# Plays parsed from the log.
LOG_PLAYS_SQL = f"""
SELECT {_field_sql(0)} AS user_id, {play_time_sql(_TIME_FIELD)} AS ts_ms, {_field_sql(2)} AS artist_id,
       {_field_sql(3)} AS artist_name, {_field_sql(4)} AS track_id, {_field_sql(5)} AS track_name
FROM play_lines WHERE ({_LINE_REASON}) IS NULL
"""
INGEST_PLAY_LOG_SQL = LOG_PLAYS_SQL
# Distinct play times with their export text.
FORMAT_PLAY_TIME_SQL = """
SELECT ts_ms,
       CASE WHEN ts_ms % 60000 = 0 THEN strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%dT%H:%MZ')
            WHEN ts_ms % 1000 = 0 THEN strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%dT%H:%M:%SZ')
            ELSE strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%dT%H:%M:%S.%gZ') END AS time_text
FROM (SELECT DISTINCT ts_ms FROM track_plays WHERE ts_ms IS NOT NULL)
"""

_LOG_SESSION_SOURCE = f"SELECT * FROM ({LOG_PLAYS_SQL}) WHERE ts_ms >= 0"
# Sessions of the plays parsed from the log.
SESSIONS_FROM_LOG_SQL = sessions_sql(source=_LOG_SESSION_SOURCE)
# The leading 50 sessions of the plays parsed from the log.
TOP_SESSIONS_FROM_LOG_SQL = top_sessions_sql(SESSIONS_FROM_LOG_SQL)
# The exported log lines.
EXPORT_PLAY_LOG_SQL = f"""
SELECT concat_ws(chr(9), coalesce(user_id, ''), time_text, coalesce(artist_id, ''), coalesce(artist_name, ''),
                 coalesce(track_id, ''), coalesce(track_name, '')) AS value
FROM track_plays JOIN ({FORMAT_PLAY_TIME_SQL}) t USING (ts_ms)
"""
