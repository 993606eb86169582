"""Job settings: inactivity gap, grace period, leaderboard capacity and log format.

Durations are validated in Python because Spark silently accepts some malformed
interval strings (an ISO text such as ``PT20M`` passed to ``session_window`` yields
no rows and no error).
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from datetime import timedelta

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_ISO_DURATION = re.compile(
    r"^P(?:(?P<d>\d+)D)?(?:T(?:(?P<h>\d+)H)?(?:(?P<m>\d+)M)?(?:(?P<s>\d+(?:\.\d{1,3})?)S)?)?$"
)
_UNIT_DURATION = re.compile(
    r"^(?P<n>\d+)\s*(?P<u>ms|milliseconds?|s|seconds?|m|min|minutes?|h|hours?|d|days?)$"
)
_UNIT_MS = {
    "ms": 1, "millisecond": 1, "milliseconds": 1,
    "s": 1000, "second": 1000, "seconds": 1000,
    "m": MINUTE_MS, "min": MINUTE_MS, "minute": MINUTE_MS, "minutes": MINUTE_MS,
    "h": HOUR_MS, "hour": HOUR_MS, "hours": HOUR_MS,
    "d": DAY_MS, "day": DAY_MS, "days": DAY_MS,
}


def duration_ms(value: int | timedelta | str) -> int:
    """Return a duration in whole milliseconds.

    Accepts an int (milliseconds), a ``timedelta``, an ISO-8601 duration such as
    ``PT20M`` or a unit string such as ``"20 minutes"``.
    """
    if isinstance(value, bool):
        raise TypeError("a duration cannot be a bool")
    if isinstance(value, int):
        return value
    if isinstance(value, timedelta):
        return int(value / timedelta(milliseconds=1))
    text = str(value).strip()
    iso = _ISO_DURATION.match(text.upper())
    if iso and text.upper() not in ("P", "PT"):
        d, h, m, s = (iso.group(k) for k in "dhms")
        total = (int(d or 0) * DAY_MS + int(h or 0) * HOUR_MS + int(m or 0) * MINUTE_MS
                 + round(float(s or 0) * 1000))
        return total
    unit = _UNIT_DURATION.match(text.lower())
    if unit:
        return int(unit.group("n")) * _UNIT_MS[unit.group("u")]
    raise ValueError(f"cannot read {value!r} as a duration")


@dataclass(frozen=True)
class SessionSettings:
    """How plays become sessions and how sessions are ranked.

    gap: the longest pause between two plays of one session (inclusive).
    grace: how long a streaming job waits for out-of-order plays.
    capacity: how many sessions the leaderboard keeps.
    """

    gap: int | timedelta | str = 20 * MINUTE_MS
    grace: int | timedelta | str = 0
    capacity: int = 50
    gap_ms: int = field(init=False)
    grace_ms: int = field(init=False)

    def __post_init__(self):
        gap_ms = duration_ms(self.gap)
        grace_ms = duration_ms(self.grace)
        if gap_ms <= 0:
            raise ValueError("the inactivity gap must be positive")
        if grace_ms < 0:
            raise ValueError("the grace period cannot be negative")
        if self.capacity < 0:
            raise ValueError("the leaderboard capacity cannot be negative")
        object.__setattr__(self, "gap_ms", gap_ms)
        object.__setattr__(self, "grace_ms", grace_ms)


@dataclass(frozen=True)
class LogFormat:
    """Layout of the delimited play log: separator, charset and column count."""

    separator: str = "\t"
    encoding: str = "UTF-8"
    n_columns: int = 6

    def __post_init__(self):
        if not self.separator:
            raise ValueError("the column separator cannot be empty")
        if self.n_columns < 6:
            raise ValueError("a play line has at least six columns")


DEFAULT_SESSIONS = SessionSettings()
WIDE_GAP_SESSIONS = SessionSettings(gap=12 * HOUR_MS)
DEFAULT_LOG_FORMAT = LogFormat()
