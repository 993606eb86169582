"""Play-time text <-> epoch milliseconds, as JVM-side column expressions.

Accepted text: ``yyyy-MM-ddTHH:mm``, optional ``:ss``, an optional 1-9 digit
fraction after the seconds, then ``Z`` or ``+hh:mm`` / ``-hh:mm``, then an optional
``[Region]``. The date must exist. Digits below the millisecond are dropped. The
region is not checked against the zone database; the written offset decides the
instant. Nothing is trimmed.
"""

from pyspark.sql import Column, functions as F

from cadence.settings import DAY_MS

# A trailing zone region such as [Europe/Berlin]; it is dropped before parsing.
REGION_SUFFIX = r"\[[A-Za-z][A-Za-z0-9~/._+-]*\]$"
# Strict layout with optional seconds and a 1-9 digit fraction; XXX reads Z or +hh:mm.
PLAY_TIME_LAYOUT = "yyyy-MM-dd'T'HH:mm[:ss[.SSSSSSSSS]]XXX"


def parse_play_time(text: Column) -> Column:
    """Epoch milliseconds (UTC) of an ISO-8601 play time, or null when it does not parse.

    One strict pattern parse: it rejects impossible dates (February 30, hour 24),
    offsets without a colon, missing offsets and trailing text. The pattern reader
    ignores case, so the ``T`` separator and the ``Z`` offset are checked separately.
    """
    bare = F.when(text.endswith("]"), F.regexp_replace(text, REGION_SUFFIX, "")).otherwise(text)
    instant = F.try_to_timestamp(bare, F.lit(PLAY_TIME_LAYOUT))
    exact_case = (F.substring(bare, 11, 1) == "T") & ~bare.endswith("z")
    return F.when(exact_case, F.unix_millis(instant))


def _two(n: Column) -> Column:
    return F.lpad(n.cast("string"), 2, "0")


def format_play_time(ts_ms: Column) -> Column:
    """UTC ISO-8601 text: minutes only on a whole minute, seconds on a whole second,
    else three fraction digits; always ending in ``Z``.

    Built from integer arithmetic on the epoch milliseconds, so the session time zone
    (and its daylight-saving gaps) cannot shift the text.
    """
    day = F.floor(ts_ms / F.lit(DAY_MS)).cast("int")
    of_day = F.pmod(ts_ms, F.lit(DAY_MS))
    hours = (of_day / F.lit(3_600_000)).cast("int")
    minutes = (F.pmod(of_day, F.lit(3_600_000)) / F.lit(60_000)).cast("int")
    seconds = (F.pmod(of_day, F.lit(60_000)) / F.lit(1_000)).cast("int")
    millis = F.pmod(of_day, F.lit(1_000))
    minute_text = F.concat(F.date_format(F.date_from_unix_date(day), "yyyy-MM-dd"), F.lit("T"),
                           _two(hours), F.lit(":"), _two(minutes))
    return (
        F.when(ts_ms.isNull(), F.lit(None).cast("string"))
        .when(F.pmod(ts_ms, F.lit(60_000)) == 0, F.concat(minute_text, F.lit("Z")))
        .when(millis == 0, F.concat(minute_text, F.lit(":"), _two(seconds), F.lit("Z")))
        .otherwise(F.concat(minute_text, F.lit(":"), _two(seconds), F.lit("."),
                            F.lpad(millis.cast("string"), 3, "0"), F.lit("Z")))
    )


def event_time(ts_ms: Column) -> Column:
    """The play's own time as a TIMESTAMP, used for windows and watermarks."""
    return F.timestamp_millis(ts_ms)

