"""Play-line parsing, time text and export formatting on hand-written edge cases."""

from __future__ import annotations

from datetime import timedelta

import pytest
from hypothesis import given, settings as hsettings, strategies as st
from pyspark.sql import functions as F

from cadence.functions.fields import join_fields
from cadence.functions.playtime import format_play_time, parse_play_time
from cadence.settings import LogFormat, SessionSettings, duration_ms
from cadence.sources import playlog

from brute import parse_line, parse_time

# Each case: a raw line and the play it must give, or None when it is rejected.
INGEST_CASES = [
    ("u1\t2009-05-04T23:08:57Z\ta1\tArtist\tt1\tSong", ("u1", 1241478537000, "a1", "Artist", "t1", "Song")),
    ("u1\t2009-05-04T23:08:57Z\t\tArtist\t\tSong", ("u1", 1241478537000, "", "Artist", "", "Song")),
    ("u1\t2009-05-04T23:08:57Z", ("u1", 1241478537000, "", "", "", "")),
    ("u1\t2009-05-04T23:08:57Z\ta1\tArtist\tt1\tSong\tLive", ("u1", 1241478537000, "a1", "Artist", "t1", "Song\tLive")),
    ("u1\t2009-05-04T23:08:57Z\ta1\tArtist\tSong", ("u1", 1241478537000, "a1", "Artist", "Song", "")),
    ("u1\t2009-05-04T23:08:57Z\ta1\t\"Żółw\tt1\t 歌 ", ("u1", 1241478537000, "a1", "\"Żółw", "t1", " 歌 ")),
    ("u1\t2009-05-05T01:08:57+02:00[Europe/Paris]", ("u1", 1241478537000, "", "", "", "")),
    ("u1\t2009-05-04T23:08Z", ("u1", 1241478480000, "", "", "", "")),
    ("u1\t2009-05-04T23:08:57.5Z", ("u1", 1241478537500, "", "", "", "")),
    ("u1\t2009-05-04T23:08:57.123999999Z", ("u1", 1241478537123, "", "", "", "")),
    ("\t2009-05-04T23:08:57Z", ("", 1241478537000, "", "", "", "")),
    ("u1\t2009-05-04T18:08:57-05:00\ta\tb\tc\td\r", ("u1", 1241478537000, "a", "b", "c", "d\r")),
    ("u1\t2009-05-04T23:08:57", None),
    ("u1\t2009-02-30T00:00:00Z", None),
    ("u1\t2009-05-04 23:08:57Z", None),
    ("u1\t1241478537", None),
    ("u1\t", None),
    ("user\ttimestamp\tartist_id\tartist\ttrack_id\ttrack", None),
    ("u1", None),
    ("   ", None),
    ("", None),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([(c[0],) for c in INGEST_CASES], "value string")


def test_ingest_cases(spark, lines):
    parsed = {r["value"]: r for r in playlog.parse_lines(lines).collect()}
    for line, expect in INGEST_CASES:
        row = parsed[line]
        if expect is None:
            assert row["reason"] is not None, line
        else:
            assert row["reason"] is None, line
            got = (row["user_id"], row["ts_ms"], row["artist_id"], row["artist_name"], row["track_id"],
                   row["track_name"])
            assert got == expect, line
        assert parse_line(line) == expect


def test_rejection_reasons(spark, lines):
    reasons = {r["value"]: r["reason"] for r in playlog.rejected_lines(lines).collect()}
    assert reasons[""] == "empty"
    assert reasons["u1"] == "no time field"
    assert reasons["   "] == "no time field"
    assert reasons["u1\t"] == "bad time"
    assert reasons["u1\t2009-02-30T00:00:00Z"] == "bad time"
    assert len(reasons) == sum(1 for _, e in INGEST_CASES if e is None)


def test_plays_and_rejects_account_for_every_line(spark, lines):
    plays = playlog.plays_from_lines(lines).count()
    rejected = playlog.rejected_lines(lines).count()
    assert plays + rejected == lines.count()


def test_fail_mode_stops_on_a_rejected_line(spark, lines):
    with pytest.raises(Exception, match="rejected play line"):
        playlog.plays_from_lines(lines, on_error="fail").collect()


def test_split_keeps_surplus_and_pads(spark):
    df = spark.createDataFrame([("a\tb\tc\td\te\tf\tg\th",), ("",), ("x\ty",)], "value string")
    got = [tuple(r) for r in playlog.split_play_fields(df).collect()]
    assert got == [("a", "b", "c", "d", "e", "f\tg\th"), ("", "", "", "", "", ""), ("x", "y", "", "", "", "")]


def test_time_parse_matches_plain_python_on_the_log(spark, sf01):
    lines = spark.read.parquet(f"{sf01}/play_lines.parquet")
    got = playlog.play_times(lines).collect()
    for r in got:
        assert r["ts_ms"] == parse_time(r["value"].split("\t")[1] if "\t" in r["value"] else None), r["value"]


# Each case: epoch milliseconds and the text the export writes.
EXPORT_CASES = [
    (1241478537000, "2009-05-04T23:08:57Z"),
    (1241478480000, "2009-05-04T23:08Z"),
    (1241478537120, "2009-05-04T23:08:57.120Z"),
    (1241478480005, "2009-05-04T23:08:00.005Z"),
    (-1, "1969-12-31T23:59:59.999Z"),
    (0, "1970-01-01T00:00Z"),
]


def test_format_play_time(spark):
    df = spark.createDataFrame([(c[0],) for c in EXPORT_CASES], "ts bigint")
    got = [r[0] for r in df.select(format_play_time(F.col("ts"))).collect()]
    assert got == [c[1] for c in EXPORT_CASES]


def test_format_then_parse_round_trips(spark):
    values = [0, 1, 999, 59_999, 60_000, 1241478537123, 1711700000000, 1711700000500]
    df = spark.createDataFrame([(v,) for v in values], "ts bigint")
    back = df.select(parse_play_time(format_play_time(F.col("ts"))).alias("t")).collect()
    assert [r["t"] for r in back] == values


def test_export_line_writes_nulls_as_empty(spark):
    df = spark.createDataFrame([("u1", 1241478537000, None, "Artist", None, "Song")],
                               "user_id string, ts_ms bigint, artist_id string, artist_name string, "
                               "track_id string, track_name string")
    fields = [F.col("user_id"), format_play_time(F.col("ts_ms")), F.col("artist_id"), F.col("artist_name"),
              F.col("track_id"), F.col("track_name")]
    assert df.select(join_fields(fields)).first()[0] == "u1\t2009-05-04T23:08:57Z\t\tArtist\t\tSong"


def test_settings_validate():
    assert duration_ms("PT20M") == 1_200_000
    assert duration_ms("20 minutes") == 1_200_000
    assert duration_ms(timedelta(hours=12)) == 43_200_000
    assert SessionSettings(gap="PT12H").gap_ms == 43_200_000
    with pytest.raises(ValueError):
        SessionSettings(gap=0)
    with pytest.raises(ValueError):
        SessionSettings(grace=-1)
    with pytest.raises(ValueError):
        LogFormat(separator="")
    with pytest.raises(ValueError):
        LogFormat(n_columns=5)
    with pytest.raises(ValueError):
        duration_ms("soon")


def test_text_does_not_depend_on_the_session_time_zone(spark):
    """Times inside a daylight-saving jump of the session zone format and parse as UTC."""
    values = [1710037222000, 1710036009526, 1711846800000, -1]
    df = spark.createDataFrame([(v,) for v in values], "ts bigint")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        texts = [r[0] for r in df.select(format_play_time(F.col("ts"))).collect()]
        back = [r[0] for r in df.select(parse_play_time(format_play_time(F.col("ts")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert texts == ["2024-03-10T02:20:22Z", "2024-03-10T02:00:09.526Z", "2024-03-31T01:00Z",
                     "1969-12-31T23:59:59.999Z"]
    assert back == values


def test_read_play_lines_from_text_files(spark):
    import tempfile

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/log.txt", "w", encoding="utf-8") as out:
        out.write("u1\t2009-05-04T23:08:57Z\ta1\tArtist\tt1\tSong\n\nu2\tnot a time\n")
    lines = playlog.read_play_lines(spark, folder)
    assert [r["value"] for r in lines.collect()] == ["u1\t2009-05-04T23:08:57Z\ta1\tArtist\tt1\tSong", "",
                                                     "u2\tnot a time"]
    assert playlog.plays_from_lines(lines).count() == 1
    streamed = playlog.read_play_lines(spark, folder, streaming=True)
    assert streamed.isStreaming


@st.composite
def time_texts(draw):
    """ISO-like texts from components on both sides of the valid ranges."""
    text = (f"{draw(st.integers(1890, 2110)):04d}-{draw(st.integers(0, 13)):02d}-{draw(st.integers(0, 32)):02d}"
            f"{draw(st.sampled_from(['T', 't', ' ']))}{draw(st.integers(0, 25)):02d}:{draw(st.integers(0, 61)):02d}")
    if draw(st.booleans()):
        text += f":{draw(st.integers(0, 61)):02d}"
        if draw(st.booleans()):
            text += "." + "".join(str(draw(st.integers(0, 9))) for _ in range(draw(st.integers(0, 10))))
    offset = draw(st.sampled_from(["Z", "z", "", "+", "-", "+0200"]))
    if offset in ("+", "-"):
        offset += f"{draw(st.integers(0, 19)):02d}:{draw(st.integers(0, 61)):02d}"
    text += offset
    if draw(st.booleans()):
        text += draw(st.sampled_from(["[Europe/Berlin]", "[UTC]", "[]", "[1x]"]))
    return text


@hsettings(max_examples=30, deadline=None)
@given(st.lists(time_texts(), min_size=1, max_size=40))
def test_time_parse_matches_plain_python_on_generated_texts(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_play_time(F.col("t"))).collect()]
    assert got == [parse_time(t) for t in texts]
