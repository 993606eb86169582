"""Analyses of sessions on made-up plays, and the jobs that exchange or correct data."""

from __future__ import annotations

import re
import tempfile
from collections import Counter

import pytest
from cadence.plans import lateness, logs
from cadence.schemas import PLAY_COLUMNS, PLAYS
from cadence.settings import LogFormat, SessionSettings
from cadence.sources import playlog
from conftest import rows

MINUTE = 60_000


def test_a_log_in_another_charset_comes_back(spark):
    # Made-up plays: one that fits the charset, one that does not, a line break and a time before 1970.
    plays = [("é", 0, "a", "Ünder\rground", None, "ÿ"), ("u", 1500, "", "日本 🎵", "t", "x"), ("v", 60_000, "", "a\nb", "t", "x"), ("w", None, "", "", "", ""),
             ("x", -1, "", "", "", "")]
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    result = logs.exchange_play_log(spark, spark.createDataFrame(plays, PLAYS), f"{out}/latin", LogFormat(encoding="ISO-8859-1"))
    assert rows(logs.read_ingested_plays(spark, result.plays_path)) == sorted([
        ("é", 0, "a", "Ünder\rground", "", "ÿ"), ("u", 1500, "", "?? ?", "t", "x"), ("v", 60_000, "", "a", "", ""), ("x", -1, "", "", "", "")], key=repr)
    assert rows(logs.read_rejected(spark, result.rejected_path)) == [("b\tt\tx", "bad time")]
    raw = spark.read.format("binaryFile").load(f"{out}/latin/files").where("length > 0").collect()
    assert "Ünder\rground".encode("latin-1") in b"".join(bytes(r.content) for r in raw)
    with pytest.raises(ValueError):
        playlog.read_play_lines(spark, f"{out}/latin/files", encoding="klingon")
    with pytest.raises(ValueError):
        playlog.write_play_lines(spark.createDataFrame([("x",)], "value string"), f"{out}/wide", "UTF-16")


def test_the_exchange_keeps_latin_plays(spark, sf001):
    before = spark.read.parquet(f"{sf001}/track_plays.parquet").select(*PLAY_COLUMNS).where("ts_ms IS NOT NULL").na.fill("").collect()
    fits = lambda r: all(c <= "\xff" and c not in "\t\n" for v in r[:1] + r[2:] for c in v)
    after = Counter(map(tuple, logs.play_log_charset_exchange(spark, sf001).collect()))
    kept = Counter(tuple(r) for r in before if fits(tuple(r)))
    assert kept and not kept - after


@pytest.mark.parametrize("which, capacity", [("sf001", 50), ("sf001", 3), ("odd", 7)])
def test_board_changes_rebuild_the_board_of_every_hour(spark, request, which, capacity):
    tables, settings = request.getfixturevalue(which), SessionSettings(capacity=capacity)
    plays = lateness.arriving_plays(spark.read.parquet(f"{tables}/user_track_msgs.parquet")).where("ts_ms >= 0").collect()
    newest, reached = 0, []
    for batch, times in sorted({b: max(p.ts_ms for p in plays if p.batch == b) for b in {p.batch for p in plays}}.items()):
        newest = max(newest, times)
        reached.append((batch, newest))
    sessions = {}
    for s in lateness.stream_sessions_late(spark, tables).collect():
        batch = next(b for b, mark in reached if mark >= s.end_ms + 20 * MINUTE)
        sessions.setdefault(batch, []).append((-s.track_count, s.end_ms, s.user_id.encode(), s.start_ms))
    board, expect = [], set()
    for batch in sorted(sessions):
        new = sorted(board + sessions[batch])[:capacity]
        expect |= {(batch * 60 * MINUTE, "enter", *s) for s in set(new) - set(board)} | {(batch * 60 * MINUTE, "leave", *s) for s in set(board) - set(new)}
        board = new
    found = [(r.hour_ms, r.change, -r.track_count, r.end_ms, r.user_id.encode(), r.start_ms)
             for r in lateness.stream_board_changes(spark, tables, settings).collect()]
    assert len(found) == len(expect) and set(found) == expect
