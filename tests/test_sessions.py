"""Sessionizing, fragment merging and ranking against plain-Python statements."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings as hsettings, strategies as st

from cadence.operators import ranking, sessionize
from cadence.settings import SessionSettings

import brute

PLAYS_SCHEMA = ("user_id string, ts_ms bigint, artist_id string, artist_name string, track_id string, "
                "track_name string")


def plays_frame(spark, plays):
    return spark.createDataFrame([(u, t, "a", "n", "t", "s") for u, t in plays], PLAYS_SCHEMA)


def counts(df):
    return sorted(tuple(r) for r in df.select("user_id", "start_ms", "end_ms", "track_count").collect())


@pytest.mark.parametrize("plays, expect", [
    ([("a", 7)], [("a", 7, 7, 1)]),
    ([("a", 0), ("a", 1200000), ("a", 2400001)], [("a", 0, 1200000, 2), ("a", 2400001, 2400001, 1)]),
    ([("a", 5), ("a", 5)], [("a", 5, 5, 2)]),
    ([("a", 0), ("b", 900000), ("a", 1800000)], [("a", 0, 0, 1), ("a", 1800000, 1800000, 1), ("b", 900000, 900000, 1)]),
    ([("a", 0), ("a", 1800000), ("a", 900000)], [("a", 0, 1800000, 3)]),
    ([(None, 5), ("a", None), ("a", -5), ("", 9)], [("", 9, 9, 1)]),
])
def test_session_cases(spark, plays, expect):
    df = plays_frame(spark, plays)
    assert counts(sessionize.session_counts(df)) == expect
    assert counts(sessionize.sessions_with_tracks(df)) == expect


@pytest.mark.parametrize("fragments, expect", [
    ([("a", 0, 0, 1), ("a", 1800000, 1800000, 1), ("a", 900000, 900000, 1)], [("a", 0, 1800000, 3)]),
    ([("a", 0, 6000000, 6), ("a", 600000, 1200000, 2), ("a", 6900000, 6900000, 1), ("a", 8100001, 8100001, 1)],
     [("a", 0, 6900000, 9), ("a", 8100001, 8100001, 1)]),
])
def test_merge_cases(spark, fragments, expect):
    track = ("t", "a", "n", "t", "s")
    rows = [(u, s, e, [(s, *track[1:])] * n) for u, s, e, n in fragments]
    df = spark.createDataFrame(rows, "user_id string, start_ms bigint, end_ms bigint, "
                                     "tracks array<struct<ts_ms:bigint,artist_id:string,artist_name:string,"
                                     "track_id:string,track_name:string>>")
    assert counts(sessionize.merge_fragments(df)) == expect
    assert counts(sessionize.merge_fragments(df, with_tracks=False)) == expect


user_ids = st.sampled_from(["a", "b", "", " a", "A"])
times = st.integers(min_value=0, max_value=20_000_000)


@hsettings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(user_ids, times), min_size=1, max_size=60))
def test_sessions_match_plain_python(spark, plays):
    df = plays_frame(spark, plays)
    assert counts(sessionize.session_counts(df)) == brute.sessions(plays)


@hsettings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(user_ids, times), min_size=1, max_size=60), st.integers(0, 3))
def test_merge_spans_matches_plain_python(spark, plays, seed):
    """Arbitrary spans (built from random subsets of plays) merge as the plain rule says."""
    rng = random.Random(seed)
    buckets = {}
    for user, ts in plays:
        buckets.setdefault((user, rng.randrange(3)), []).append(ts)
    fragments = [(user, min(t), max(t), len(t)) for (user, _), t in buckets.items()]
    spans = spark.createDataFrame(fragments, "user_id string, start_ms bigint, end_ms bigint, plays bigint")
    assert counts(sessionize.merge_spans(spans, 1_200_000)) == brute.merge(fragments)


@hsettings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(user_ids, times), min_size=1, max_size=60), st.integers(0, 3))
def test_merging_sessions_of_parts_equals_sessions_of_all(spark, plays, seed):
    """Sessionize interleaved random parts of the plays separately; merging those
    sessions as fragments gives the sessions of all plays."""
    rng = random.Random(seed)
    parts = [[], [], []]
    for play in plays:
        parts[rng.randrange(3)].append(play)
    fragments = [s for part in parts if part for s in brute.sessions(part)]
    spans = spark.createDataFrame(fragments, "user_id string, start_ms bigint, end_ms bigint, plays bigint")
    assert counts(sessionize.merge_spans(spans, 1_200_000)) == brute.sessions(plays)


def test_input_order_does_not_matter(spark):
    rng = random.Random(7)
    plays = [(rng.choice("abc"), rng.randrange(0, 10_000_000)) for _ in range(300)]
    first = counts(sessionize.session_counts(plays_frame(spark, plays)))
    rng.shuffle(plays)
    assert counts(sessionize.session_counts(plays_frame(spark, plays).repartition(7))) == first


def test_track_counts_sum_to_valid_plays(spark, sf01):
    plays = spark.read.parquet(f"{sf01}/track_plays.parquet")
    valid = plays.where("user_id IS NOT NULL AND ts_ms >= 0").count()
    total = sessionize.session_counts(plays).agg({"track_count": "sum"}).first()[0]
    assert total == valid


RANK_CASES = [
    ("keep", 3, [("b", 2, 5), ("a", 1, 5), ("c", 3, 4), ("d", 4, 3), ("e", 5, 3)], ["a", "b", "c"]),
    ("collapse", 3, [("b", 2, 5), ("a", 1, 5), ("c", 3, 4), ("d", 4, 3), ("e", 5, 3)], ["a", "c", "d"]),
    ("keep", 50, [("b", 1, 2), ("a", 1, 2), ("c", 0, 2)], ["c", "a", "b"]),
    ("collapse", 50, [("b", 1, 2), ("a", 1, 2), ("c", 0, 2)], ["c"]),
    ("collapse", 2, [("a", 1, 9), ("a", 9000000, 8), ("b", 2, 7)], ["a", "a"]),
    ("keep", 0, [("a", 1, 2)], []),
]


@pytest.mark.parametrize("ties, n, sessions, expect", RANK_CASES)
def test_rank_cases(spark, ties, n, sessions, expect):
    df = spark.createDataFrame([(u, e, e, c) for u, e, c in sessions],
                               "user_id string, start_ms bigint, end_ms bigint, track_count bigint")
    got = [r["user_id"] for r in ranking.top_sessions(df, n, ties).orderBy("rank").collect()]
    assert got == expect


@hsettings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(user_ids, st.integers(0, 50), st.integers(1, 6)), min_size=0, max_size=80),
       st.integers(0, 10), st.sampled_from(["keep", "collapse"]))
def test_ranking_matches_plain_python(spark, raw, n, ties):
    sessions = sorted({(u, e * 1000, e * 1000 + 5, c) for u, e, c in raw})
    df = spark.createDataFrame(sessions, "user_id string, start_ms bigint, end_ms bigint, track_count bigint")
    got = [tuple(r) for r in ranking.top_sessions(df, n, ties).orderBy("rank").collect()]
    assert got == brute.top(sessions, n, ties)


def test_leaderboard_value_round_trips(spark, sf01):
    from cadence.plans import history

    top = history.batch_top_sessions(spark, sf01)
    board = ranking.leaderboard_value(top)
    assert board.count() == 1
    assert board.first()["capacity"] == 50
    back = [tuple(r) for r in ranking.explode_leaderboard(board).orderBy("rank").collect()]
    assert back == [tuple(r) for r in top.orderBy("rank").collect()]


def test_number_within_matches_row_number(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(3), rng.randrange(0, 5000), rng.choice("xyz")) for _ in range(400)]
    df = spark.createDataFrame(rows, "g int, t bigint, s string")
    from pyspark.sql import functions as F
    numbered = ranking.number_within(df, "g", F.floor(F.col("t") / 1000), ["t", "s"])
    got = sorted((r["g"], r["position"], r["t"], r["s"]) for r in numbered.collect())
    expect = []
    for g in range(3):
        members = sorted((t, s) for gg, t, s in rows if gg == g)
        expect += [(g, i + 1, t, s) for i, (t, s) in enumerate(members)]
    assert got == sorted(expect)


def test_wide_gap_setting(spark):
    plays = [("a", 0), ("a", 43_200_000), ("a", 86_400_001)]
    wide = SessionSettings(gap=43_200_000)
    assert counts(sessionize.session_counts(plays_frame(spark, plays), wide)) == [
        ("a", 0, 43_200_000, 2), ("a", 86_400_001, 86_400_001, 1)]


@hsettings(max_examples=12, deadline=None)
@given(st.integers(1, 40), st.lists(st.tuples(st.sampled_from("abc"), st.integers(0, 40 * 24), st.integers(1, 9)),
                                     min_size=1, max_size=60), st.integers(1, 5))
def test_daily_boards_match_plain_python(spark, n_days, raw, n):
    """Boards at each day's end from dyadic blocks equal ranking every closed session."""
    from cadence.operators.daily import daily_boards
    from cadence.settings import DAY_MS, HOUR_MS

    gap = 1_200_000
    sessions = sorted({(u, h * HOUR_MS, h * HOUR_MS + 60_000, c) for u, h, c in raw if h < n_days * 24})
    if not sessions:
        return
    df = spark.createDataFrame(sessions, "user_id string, start_ms bigint, end_ms bigint, track_count bigint")
    span = spark.createDataFrame([(0, n_days - 1)], "first_day bigint, last_day bigint")
    got = sorted((r["day"].toordinal(), r["rank"], r["user_id"], r["start_ms"], r["end_ms"], r["track_count"])
                 for r in daily_boards(df, span, SessionSettings(capacity=n)).collect())
    import datetime
    epoch = datetime.date(1970, 1, 1).toordinal()
    expect = []
    for d in range(n_days):
        closed = [s for s in sessions if s[2] + gap <= (d + 1) * DAY_MS]
        expect += [(epoch + d, *row) for row in brute.top(closed, n)]
    assert got == sorted(expect)
