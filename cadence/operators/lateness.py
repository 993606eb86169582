"""What a streaming sessionizer does with data that arrives in hourly micro-batches.

Replaying a backlog through a live stream one hour at a time costs a micro-batch per
hour; this computes the same outcome as one batch job, to choose a grace period or to
audit late data. The rules are those of a Structured Streaming session window with
a watermark:

* micro-batch ``b`` holds the messages whose broker time falls in hour ``b``;
* after each batch the watermark becomes the largest valid play time seen so far minus
  the grace period (minus infinity before the first batch);
* a play is dropped when ``ts + gap`` is at or below the watermark at the start of its
  batch;
* after each batch every open session whose last play plus the gap is at or below the
  watermark is emitted and closed; later plays never join it.

Splitting rule
--------------
Take a user's kept plays in time order, with equal times merged into one *point*
(they always share a session). A later play can never land inside a closed session,
so sessions stay contiguous runs. Between a point ``p`` and the next point, a session
boundary falls exactly when

* no kept point lies in ``(p, p + gap]`` (the ordinary gap rule), or
* ``p``'s session closes before the first such point arrives: with ``f`` the earliest
  batch among points in ``(p, p + gap]``, the boundary falls when ``f`` is later than
  ``p``'s own first batch and the watermark at the start of ``f`` already reaches
  ``p + gap`` (the watermark only rises, so it was reached after some batch between the
  two arrivals, and the session, still ending at ``p``, was emitted then).

Both tests look at most one gap ahead: over the rest of the point's tick (ticks are one
gap wide) and the start of the next. Two running minimums cover these, one backwards
through the tick and one forwards through the next, which each point joins as a probe at
its time plus the gap. The work is linear in the points. Runs are stitched per user over
ticks, as in :mod:`cadence.operators.sessionize`; no step holds all of one user's plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cadence.operators.sessionize import tick_of
from cadence.settings import HOUR_MS, SessionSettings


def arrival_batch(timestamp: str = "timestamp") -> F.Column:
    """Index of the UTC hour of a broker timestamp: the micro-batch it arrives in."""
    return F.floor(F.unix_millis(F.col(timestamp)) / F.lit(HOUR_MS)).cast("bigint")


def batch_watermarks(plays: DataFrame, grace_ms: int) -> DataFrame:
    """Per arrival batch: ``wm_start`` (watermark when it starts) and ``wm_end`` (after it).

    One row per batch that holds a valid play, so the running maximum runs over a table
    whose size is bounded by the number of hours in the data, not by the plays.
    """
    per_batch = plays.groupBy("batch").agg(F.max("ts_ms").alias("batch_max"))
    in_order = Window.orderBy("batch")
    upto = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select(
        "batch",
        (F.max("batch_max").over(before) - F.lit(grace_ms)).alias("wm_start"),
        (F.max("batch_max").over(upto) - F.lit(grace_ms)).alias("wm_end"),
        (F.max("batch_max").over(Window.partitionBy()) - F.lit(grace_ms)).alias("final_wm"),
    )


def late_plays(plays: DataFrame, settings: SessionSettings, marks: DataFrame | None = None) -> DataFrame:
    """Plays with ``late`` set when the sessionizer drops them, with the watermark at the
    start of their batch and the final watermark (``wm_start``, ``final_wm``).

    ``plays`` has user_id, ts_ms and batch (plus any other columns, kept). The batch
    table has one row per hour, so the join broadcasts it once it is measured small.
    """
    if marks is None:
        marks = batch_watermarks(plays, settings.grace_ms)
    joined = plays.join(marks.select("batch", "wm_start", "final_wm"), "batch", "inner")
    late = F.coalesce(F.col("ts_ms") + F.lit(settings.gap_ms) <= F.col("wm_start"), F.lit(False))
    return joined.withColumn("late", late)


def hourly_sessions(plays: DataFrame, settings: SessionSettings) -> DataFrame:
    """Sessions a watermarked streaming sessionizer emits when ``plays`` arrive in hourly
    micro-batches: user_id, start_ms, end_ms, track_count.

    ``plays`` has user_id, ts_ms and batch; only valid plays (user set, ts >= 0).
    """
    gap = settings.gap_ms
    marks = batch_watermarks(plays, settings.grace_ms)
    kept = late_plays(plays, settings, marks).where(~F.col("late"))

    # Plays at one time always share a session, so they are one point that first arrived in
    # the earliest of their batches. arrival_wm: the watermark when that batch started
    # (minus infinity, read as -1, in the first batch); it only rises from batch to batch.
    points = kept.groupBy("user_id", "ts_ms").agg(
        F.min("batch").alias("first_batch"), F.min(F.coalesce("wm_start", F.lit(-1))).alias("arrival_wm"),
        F.count(F.lit(1)).alias("n"), F.max("final_wm").alias("final_wm"),
    ).withColumn("tick", tick_of(F.col("ts_ms"), gap))
    rest_of_tick = Window.partitionBy("user_id", "tick").orderBy(F.desc("ts_ms")).rowsBetween(
        Window.unboundedPreceding, -1)
    points = points.select("*", F.min("first_batch").over(rest_of_tick).alias("rest_batch"),
                           F.min("arrival_wm").over(rest_of_tick).alias("rest_wm"))

    # Each point stands in its own tick to be seen, and in the next one as a probe that sees
    # the points up to one gap after it; those at the probe's own time come before it.
    def place(**columns: F.Column) -> F.Column:
        return F.struct(*(c.alias(name) for name, c in columns.items()))

    nothing = F.lit(None).cast("bigint")
    placed = points.select("*", F.inline(F.array(
        place(group=F.col("tick"), at=F.col("ts_ms"), probe=F.lit(False),
              seen_batch=F.col("first_batch"), seen_wm=F.col("arrival_wm")),
        place(group=F.col("tick") + 1, at=F.col("ts_ms") + F.lit(gap), probe=F.lit(True),
              seen_batch=nothing, seen_wm=nothing))))
    up_to_probe = Window.partitionBy("user_id", "group").orderBy("at", "probe").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    probes = placed.select(
        "*", F.least("rest_batch", F.min("seen_batch").over(up_to_probe)).alias("next_batch"),
        F.least("rest_wm", F.min("seen_wm").over(up_to_probe)).alias("next_wm")).where("probe")
    # The session closed before the next point's arrival exactly when that is in a later
    # batch, at whose start the watermark already reaches the end of the gap.
    closed_before = (F.col("next_batch") > F.col("first_batch")) & (F.col("next_wm") >= F.col("at"))
    ends = F.when(F.col("next_batch").isNull() | closed_before, F.col("ts_ms"))

    # A point belongs to the session that ends at the first boundary at or after it, in its
    # own tick or else in a later one.
    onwards = Window.partitionBy("user_id", "group").orderBy(F.desc("at")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    own = probes.withColumn("ends", ends).withColumn("own_end", F.min("ends").over(onwards))
    ticks = own.groupBy("user_id", "group").agg(F.min("ends").alias("first_end"))
    later = Window.partitionBy("user_id").orderBy(F.desc("group")).rowsBetween(Window.unboundedPreceding, -1)
    carry = ticks.select("user_id", "group", F.min("first_end").over(later).alias("later_end"))
    labelled = own.join(carry, ["user_id", "group"]).withColumn("end_ms", F.coalesce("own_end", "later_end"))
    sessions = labelled.groupBy("user_id", "end_ms").agg(
        F.min("ts_ms").alias("start_ms"), F.sum("n").cast("bigint").alias("track_count"),
        F.max("final_wm").alias("final_wm"))
    # Sessions still open after the last batch are never emitted.
    return sessions.where(F.col("end_ms") + F.lit(gap) <= F.col("final_wm")).select(
        "user_id", "start_ms", "end_ms", "track_count")


def emission_batches(sessions: DataFrame, marks: DataFrame, settings: SessionSettings) -> DataFrame:
    """Adds ``batch``, the micro-batch after which each session of :func:`hourly_sessions` is emitted:
    the first whose watermark reaches the session's last play plus the gap.

    ``marks``: the table of :func:`batch_watermarks`. It is looked up by hour of event time: a rise of the
    watermark later in the same hour, or else the first one after that hour.
    """
    hour = lambda ms: F.floor(ms / F.lit(HOUR_MS))
    closing = sessions.withColumn("closes", F.col("end_ms") + F.lit(settings.gap_ms)).withColumn("hour", hour(F.col("closes")))
    rises = marks.groupBy(F.col("wm_end").alias("at")).agg(F.min("batch").alias("batch"))
    by_hour = rises.groupBy(hour(F.col("at")).alias("hour")).agg(
        F.sort_array(F.collect_list(F.struct("at", "batch"))).alias("rises"), F.min("batch").alias("first"))
    after = Window.orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)  # a row per hour
    hours = closing.select("hour").distinct().join(by_hour, "hour", "full").select("hour", "rises", F.min("first").over(after).alias("later"))
    reached = F.get(F.filter("rises", lambda r: r["at"] >= F.col("closes")), F.lit(0))["batch"]
    return closing.join(hours, "hour").select(*sessions.columns, F.coalesce(reached, "later").alias("batch"))
