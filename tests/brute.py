"""Plain-Python statements of what the jobs compute, for checking them on small inputs."""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta, timezone

GAP = 1_200_000

_TIME = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?"
                   r"(Z|[+-]\d{2}:\d{2})(?:\[[A-Za-z][A-Za-z0-9~/._+-]*\])?$")


def parse_time(text):
    if text is None:
        return None
    m = _TIME.match(text)
    if not m:
        return None
    y, mo, d, h, mi = (int(m.group(i)) for i in range(1, 6))
    s = int(m.group(6) or 0)
    frac = (m.group(7) or "")[:3].ljust(3, "0")
    off = m.group(8)
    if off == "Z":
        delta = timedelta(0)
    else:
        oh, om = int(off[1:3]), int(off[4:6])
        if om >= 60 or (oh, om) > (18, 0):
            return None
        delta = timedelta(hours=oh, minutes=om) * (1 if off[0] == "+" else -1)
    try:
        local = datetime(y, mo, d, h, mi, s, tzinfo=timezone.utc)
    except ValueError:
        return None
    instant = local - delta
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (instant - epoch) // timedelta(milliseconds=1) + int(frac)


def split6(line):
    parts = line.split("\t", 5)
    return parts + [""] * (6 - len(parts))


def line_reason(value):
    if value is None:
        return "null value"
    if value == "":
        return "empty"
    if "\t" not in value:
        return "no time field"
    if parse_time(value.split("\t")[1]) is None:
        return "bad time"
    return None


def parse_line(value):
    """A play tuple (user, ts, artist_id, artist_name, track_id, track_name) or None."""
    if line_reason(value) is not None:
        return None
    f = split6(value)
    return (f[0], parse_time(f[1]), f[2], f[3], f[4], f[5])


def user_track_reason(value: bytes | None):
    if value is None:
        return "null value"
    try:
        doc = json.loads(value.decode("utf-8", "replace"))
    except ValueError:
        return "not json"
    if not isinstance(doc, dict):
        return "not json"
    track = doc.get("track")
    stamp = track.get("timestamp") if isinstance(track, dict) else None
    if isinstance(stamp, bool) or stamp is None:
        return "bad timestamp"
    if isinstance(stamp, int):
        return None if 0 <= stamp < 2 ** 63 else "bad timestamp"
    if isinstance(stamp, str) and re.fullmatch(r"[0-9]+", stamp) and int(stamp) < 2 ** 63:
        return None
    return "bad timestamp"


def user_track_play(key: bytes, value: bytes):
    doc = json.loads(value.decode("utf-8", "replace"))
    track = doc["track"]

    def text(name):
        v = track.get(name)
        return "" if v is None else v if isinstance(v, str) else json.dumps(v)

    return (key.decode("utf-8", "replace"), int(track["timestamp"]), text("artistId"), text("artistName"),
            text("trackId"), text("trackName"))


def sessions(plays, gap=GAP):
    """(user, start, end, count) for (user, ts) plays by the gap rule."""
    by_user = {}
    for user, ts in plays:
        by_user.setdefault(user, []).append(ts)
    out = []
    for user, times in by_user.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev > gap:
                out.append((user, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((user, start, prev, n))
    return sorted(out)


def merge(fragments, gap=GAP):
    """(user, start, end, count) from (user, start, end, count) fragments."""
    by_user = {}
    for frag in fragments:
        by_user.setdefault(frag[0], []).append(frag[1:])
    out = []
    for user, frags in by_user.items():
        frags.sort()
        s, e, n = frags[0]
        for fs, fe, fn in frags[1:]:
            if fs > e + gap:
                out.append((user, s, e, n))
                s, e, n = fs, fe, fn
            else:
                e, n = max(e, fe), n + fn
        out.append((user, s, e, n))
    return sorted(out)


def top(sessions_, n=50, ties="keep"):
    """Ranked (rank, user, start, end, count)."""
    pool = sorted(sessions_, key=lambda s: (-s[3], s[2], s[0], s[1]))
    if ties == "collapse":
        seen, kept = set(), []
        for s in sorted(sessions_, key=lambda s: (s[2], s[0], s[1])):
            if s[3] not in seen:
                seen.add(s[3])
                kept.append(s)
        pool = sorted(kept, key=lambda s: -s[3])
    return [(i + 1, *s) for i, s in enumerate(pool[:n])]


def streamed_sessions(batches, gap=GAP, grace=0):
    """Sessions a watermarked streaming sessionizer emits, simulated batch by batch.

    ``batches`` is a list of micro-batches of (user, ts). Before a batch, plays with
    ts + gap at or below the watermark are dropped; kept plays merge into the user's
    open sessions by the gap rule; after the batch the watermark becomes the largest
    play time so far minus grace, and open sessions with end + gap at or below it are
    emitted and closed.
    """
    watermark = None
    largest = None
    open_sessions = {}
    emitted = []
    for batch in batches:
        for user, ts in batch:
            if watermark is not None and ts + gap <= watermark:
                continue
            pieces = sorted(open_sessions.get(user, []) + [[ts, ts, 1]])
            merged = []
            for start, end, n in pieces:
                if merged and start <= merged[-1][1] + gap:
                    merged[-1][1] = max(merged[-1][1], end)
                    merged[-1][2] += n
                else:
                    merged.append([start, end, n])
            open_sessions[user] = merged
        for _, ts in batch:
            largest = ts if largest is None else max(largest, ts)
        if largest is not None:
            watermark = largest - grace
        for user, pieces in open_sessions.items():
            still_open = []
            for start, end, n in pieces:
                if end + gap <= watermark:
                    emitted.append((user, start, end, n))
                else:
                    still_open.append([start, end, n])
            open_sessions[user] = still_open
    return sorted(emitted)
