"""Streaming stages: late-data rules on real micro-batches, restarts, snapshot replay and
the hourly-arrival audit against a live stream."""

from __future__ import annotations

import os
import tempfile
import time
import uuid

import pytest
from hypothesis import given, settings as hsettings, strategies as st
from pyspark.sql import functions as F

from cadence.operators import sessionize
from cadence.operators.lateness import hourly_sessions
from cadence.plans import lateness
from cadence.settings import MINUTE_MS, SessionSettings

from conftest import rows

import brute

T0 = 1_704_067_200_000  # 2024-01-01T00:00Z
PLAY_SCHEMA = "user_id string, ts_ms bigint, artist_id string, artist_name string, track_id string, track_name string"

# Each case: grace in minutes, successive micro-batches of (user, minute) plays and the
# sessions emitted as (user, first minute, last minute, plays). User z only moves time on.
STREAM_CASES = [
    ("open session is withheld", 0, [[("a", 0), ("a", 10)], [("z", 29)]], []),
    ("another user closes it", 0, [[("a", 0)], [("a", 20)], [("z", 40)]], [("a", 0, 20, 2)]),
    ("expired play is dropped", 0, [[("a", 30)], [("b", 5), ("d", 11)], [("z", 500)]],
     [("a", 30, 30, 1), ("d", 11, 11, 1)]),
    ("grace lets a late play bridge", 15, [[("a", 0), ("a", 30)], [("a", 15)], [("z", 500)]], [("a", 0, 30, 3)]),
    ("emitted session is never reopened", 0, [[("a", 0), ("a", 30)], [("a", 15)], [("z", 500)]],
     [("a", 0, 0, 1), ("a", 15, 30, 2)]),
    ("old play inside an open session is dropped", 0, [[("a", 0), ("a", 15), ("a", 30)], [("a", 5)], [("z", 500)]],
     [("a", 0, 30, 3)]),
    ("play exactly one gap behind is dropped", 0, [[("a", 30)], [("c", 10)], [("z", 500)]], [("a", 30, 30, 1)]),
]


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _play_rows(batch):
    return [(u, T0 + m * MINUTE_MS, "", "", "", "") for u, m in batch]


def _minutes(sessions):
    return sorted((u, (s - T0) // MINUTE_MS, (e - T0) // MINUTE_MS, n) for u, s, e, n in sessions)


def _closed_batch_sessions(plays, gap=1_200_000):
    plays = plays.where("user_id IS NOT NULL AND ts_ms >= 0")
    last = plays.agg(F.max("ts_ms")).first()[0]
    sessions = sessionize.session_counts(plays)
    return sessions.where(F.col("end_ms") + gap <= F.lit(last))


def test_late_play_metric_counts_the_rows(spark, sf01):
    plays = lateness.arriving_plays(spark.read.parquet(f"{sf01}/user_track_msgs.parquet"))
    dropped, metric = lateness.dropped_plays(plays, SessionSettings())
    n = dropped.count()
    assert metric.get["dropped"] == n
    assert n > 0


def test_grace_sweep_matches_one_run_per_grace(spark, sf01):
    plays = lateness.arriving_plays(spark.read.parquet(f"{sf01}/user_track_msgs.parquet"))
    graces = [0, 900_000, 3_600_000, 86_400_000]
    sweep = {r["grace_ms"]: r["dropped_plays"] for r in lateness.grace_sweep(plays, graces).collect()}
    for g in graces:
        assert sweep[g] == lateness.dropped_plays(plays, SessionSettings(grace=g))[0].count(), g
    assert sweep[0] >= sweep[86_400_000]


def _busy_user(spark, n: int):
    """A stream of made-up plays: one user plays every second for ``n`` seconds, every tenth message
    arrives twice, and another user closes the session."""
    land = f"{_scratch()}/land"
    sent = spark.range(n + 1, numPartitions=4).select(
        F.lit(0).alias("partition"), F.col("id").alias("offset"), F.when(F.col("id") < n, "busy").otherwise("z").alias("user_id"),
        (F.lit(T0) + F.col("id") * 1000 + F.when(F.col("id") < n, 0).otherwise(10 ** 8)).alias("ts_ms"),
        *(F.lit("").alias(c) for c in ("artist_id", "artist_name", "track_id", "track_name")))
    sent.unionByName(sent.where("offset % 10 = 0")).write.parquet(land)
    return spark.readStream.schema(sent.schema).parquet(land)


def test_far_future_play_does_not_blow_up_the_audit(spark):
    """A made-up play stamped far in the future moves the watermark past everything; the
    audit stays a handful of rows per batch."""
    far = 10 ** 15
    plays = spark.createDataFrame(
        [("a", T0, 0), ("a", T0 + 5 * MINUTE_MS, 0), ("z", far, 1), ("a", T0 + 10 * MINUTE_MS, 2)],
        "user_id string, ts_ms bigint, batch bigint")
    emitted = [tuple(r) for r in hourly_sessions(plays, SessionSettings()).collect()]
    assert _minutes(emitted) == [("a", 0, 5, 2)]
    dropped, _ = lateness.dropped_plays(plays.withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0)),
                                        SessionSettings())
    assert [r["ts_ms"] for r in dropped.collect()] == [T0 + 10 * MINUTE_MS]


@hsettings(max_examples=40, deadline=None)
@given(st.lists(st.lists(st.tuples(st.sampled_from("ab"), st.integers(0, 240)), max_size=6), min_size=1, max_size=7),
       st.sampled_from([0, 15]))
def test_hourly_audit_matches_a_batch_by_batch_simulation(spark, batches, grace_minutes):
    """Disordered arrival in arbitrary batches: the audit emits what the stream would."""
    settings = SessionSettings(grace=grace_minutes * MINUTE_MS)
    rows_ = [(u, T0 + m * MINUTE_MS, i) for i, batch in enumerate(batches) for u, m in batch]
    if not rows_:
        return
    plays = spark.createDataFrame(rows_, "user_id string, ts_ms bigint, batch bigint")
    audited = sorted(tuple(r) for r in hourly_sessions(plays, settings).collect())
    simulated = brute.streamed_sessions(
        [[(u, T0 + m * MINUTE_MS) for u, m in batch] for batch in batches], grace=settings.grace_ms)
    assert audited == simulated
