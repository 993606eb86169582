"""Plays that arrive over several micro-batches, folder tables, and ingests with an empty side."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cadence.functions.wire import json_document, parse_tracks, parse_user_track
from cadence.operators.boards import board_history
from cadence.plans import logs
from cadence.sources import handoff

MINUTE = 60_000
PLAYS = "partition int, offset long, user_id string, ts_ms long"


@pytest.mark.parametrize("lines, plays, rejected", [(["junk"], 0, 1), (["u\t2024-03-01T00:00:00Z\ta\tb\tc\td"], 1, 0), ([], 0, 0)])
def test_an_ingest_may_have_an_empty_side(spark, lines, plays, rejected):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    result = logs.ingest_lines(spark, spark.createDataFrame([(x,) for x in lines], "value string"), out)
    assert logs.read_ingested_plays(spark, result.plays_path).count() == plays
    assert logs.read_rejected(spark, result.rejected_path).count() == rejected


def test_json_with_text_behind_it_is_refused(spark):
    # Made-up messages: whole, with text behind the object, and with a line break in the digits.
    track = '{"userId": "u", "track": {"timestamp": %s}}'
    rows = [(track % "5",), (track % "5" + " x",), (track % "5" + ", 1",), (track % '"5\\n"',)]
    parts = parse_user_track(F.col("v"), F.col("doc"))
    found = spark.createDataFrame(rows, "v string").withColumn("doc", json_document(F.col("v"))).select(parts["is_object"].alias("o"), parts["ts_ms"].alias("t")).collect()
    assert [(bool(r.o), r.t if r.o else None) for r in found] == [(True, 5), (False, None), (False, None), (True, None)]
    lists = spark.createDataFrame([('[{"timestamp": 1}]',), ('[{"timestamp": 1}] x',)], "v string")
    assert [r.t is not None for r in lists.select(parse_tracks(F.col("v")).alias("t")).collect()] == [True, False]


def test_a_snapshot_is_compared_across_missing_ids(spark):
    rows = [(b, r, 9) for b, n in ((1, 10), (3, 3)) for r in range(1, n + 1)]
    history = board_history(spark.createDataFrame(rows, "batch_id long, rank int, track_count long"))
    assert {r.batch_id: r.complete for r in history.collect()} == {1: True, 3: False}


def test_repeated_field_names_in_a_play_message(spark):
    # An invented message.
    value = b'{"userId": "a", "track": {"timestamp": 1, "timestamp": 7, "artistId": "x"}}'
    messages = spark.createDataFrame([(b"a", value, "t", 0, 1, None)] * 2,
                                     "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    assert [(r.user_id, r.ts_ms, r.artist_id) for r in handoff.read_user_tracks(messages).collect()] == [("a", 7, "x")]
