"""The delimited play log: lines in, typed plays and rejected lines out.

A line is ``user_id SEP time SEP artist_id SEP artist_name SEP track_id SEP
track_name``. There is no header, no quoting and no type inference: the schema is
fixed. A line becomes a play when its time field parses; otherwise it is rejected
with a reason, so every line gives exactly one play or one rejection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cadence.functions.fields import LINE_FIELDS, split_fields, time_field
from cadence.functions.playtime import parse_play_time
from cadence.functions.text import LINE_CHARSETS, decode_payload, encode_text
from cadence.schemas import PLAY_COLUMNS
from cadence.settings import DEFAULT_LOG_FORMAT, LogFormat

# Why a line cannot become a play, checked in this order.
LINE_REASONS = ["null value", "empty", "no time field", "bad time"]


def _line_charset(encoding: str) -> str:
    if encoding.lower() not in LINE_CHARSETS:
        raise ValueError(f"log files cannot be in charset {encoding!r}")
    return encoding


def read_play_lines(spark: SparkSession, path: str, file_format: str = "text",
                    streaming: bool = False, encoding: str = DEFAULT_LOG_FORMAT.encoding) -> DataFrame:
    """Play-log lines as one ``value`` column, from text files in the charset ``encoding`` or a table
    with a ``value`` column; ``streaming=True`` reads each new file of the folder once."""
    reader = spark.readStream if streaming else spark.read
    if file_format == "text":
        # The reader passes a line's bytes on as they are, to be decoded here.
        lines = reader.format("text").option("lineSep", "\n").load(path)
        return lines.select(decode_payload(F.col("value").cast("binary"), _line_charset(encoding)).alias("value"))
    return reader.format(file_format).schema("value string").load(path).select("value")


def write_play_lines(lines: DataFrame, path: str, encoding: str = DEFAULT_LOG_FORMAT.encoding) -> None:
    """Write lines (``value``) as text files in a charset, each with a line feed at its end."""
    encoded = encode_text(F.col("value"), _line_charset(encoding)).cast("string")  # the writer copies these bytes
    lines.select(encoded.alias("value")).write.mode("errorifexists").option("lineSep", "\n").text(path)


def split_play_fields(lines: DataFrame, fmt: LogFormat = DEFAULT_LOG_FORMAT) -> DataFrame:
    """The six positional fields of every line, as strings (never null)."""
    fields = split_fields(F.col("value"), fmt.separator, fmt.n_columns)
    return lines.select(*[c.alias(n) for c, n in zip(fields, LINE_FIELDS)])


def line_reason(value: Column, ts_ms: Column, fmt: LogFormat = DEFAULT_LOG_FORMAT) -> Column:
    """The first reason a line cannot become a play, or null."""
    return (
        F.when(value.isNull(), F.lit(LINE_REASONS[0]))
        .when(value == "", F.lit(LINE_REASONS[1]))
        .when(~value.contains(fmt.separator), F.lit(LINE_REASONS[2]))
        .when(ts_ms.isNull(), F.lit(LINE_REASONS[3]))
    )


def parse_lines(lines: DataFrame, fmt: LogFormat = DEFAULT_LOG_FORMAT, keep: list[str] | None = None) -> DataFrame:
    """Every line with its play fields, ``ts_ms`` and ``reason`` (null for a play).

    ``keep`` names extra input columns to carry along (such as partition and offset).
    """
    value = F.col("value")
    fields = split_fields(value, fmt.separator, fmt.n_columns)
    ts_ms = parse_play_time(time_field(value, fmt.separator))
    parsed = lines.select(
        *(keep or []), "value",
        *[c.alias(n) for c, n in zip(fields, LINE_FIELDS) if n != "time_text"],
        ts_ms.alias("ts_ms"),
    )
    return parsed.withColumn("reason", line_reason(F.col("value"), F.col("ts_ms"), fmt))


def plays_from_lines(lines: DataFrame, fmt: LogFormat = DEFAULT_LOG_FORMAT,
                     on_error: str = "quarantine") -> DataFrame:
    """Typed plays of the lines that parse.

    ``on_error="fail"`` stops the job at the first rejected line instead of skipping it.
    """
    parsed = parse_lines(lines, fmt)
    if on_error == "fail":
        guard = F.when(F.col("reason").isNotNull(),
                       F.raise_error(F.concat(F.lit("rejected play line ("), F.col("reason"), F.lit(")"))))
        return parsed.where(guard.isNull()).select(*PLAY_COLUMNS)
    if on_error != "quarantine":
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    return parsed.where(F.col("reason").isNull()).select(*PLAY_COLUMNS)


def rejected_lines(lines: DataFrame, fmt: LogFormat = DEFAULT_LOG_FORMAT) -> DataFrame:
    """Lines that cannot become plays, with the reason."""
    return parse_lines(lines, fmt).where(F.col("reason").isNotNull()).select("value", "reason")


def play_times(lines: DataFrame, fmt: LogFormat = DEFAULT_LOG_FORMAT) -> DataFrame:
    """Each line with the epoch milliseconds of its time field (null when it does not parse)."""
    return lines.select("value", parse_play_time(time_field(F.col("value"), fmt.separator)).alias("ts_ms"))
