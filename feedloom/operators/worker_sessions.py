"""What the sessions of workers did with their task attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.operators.heartbeats import HOUR


def sessions(beats: DataFrame) -> DataFrame:
    """Sessions of each worker: ``session_start``, ``session_end``, ``ended`` (``offline`` or ``lost``) and ``next_start``.

    A session begins at each time of an ``online`` beat and at a worker's first beat, and holds the beats
    before the next one.
    """
    times = beats.groupBy("worker", "ts").agg(F.max(F.col("kind") == "online").alias("online"), F.max(F.col("kind") == "offline").alias("offline"))
    order = Window.partitionBy("worker").orderBy("ts")
    starts = F.when(F.col("online") | (F.row_number().over(order) == 1), F.col("ts"))
    times = times.withColumn("start", starts).withColumn("session_start", F.last("start", ignorenulls=True).over(order))
    found = times.groupBy("worker", "session_start").agg(F.max(F.struct("ts", "offline")).alias("last"))
    return found.select(
        "worker",
        "session_start",
        F.col("last.ts").alias("session_end"),
        F.when(F.col("last.offline"), "offline").otherwise("lost").alias("ended"),
        F.lead("session_start").over(Window.partitionBy("worker").orderBy("session_start")).alias("next_start"),
    )


def attempts(events: DataFrame) -> DataFrame:
    """Started attempts of tasks: ``worker`` and ``started`` of the first start, and ``outcome``."""
    def seen(*states: str):
        return F.max(F.col("state").isin(*states))

    found = events.groupBy("task_id", "retries").agg(
        F.min(F.when(F.col("state") == "STARTED", F.struct("ts", "event_id", "worker"))).alias("first"),
        F.when(seen("SUCCESS"), "succeeded").when(seen("FAILURE", "RETRY"), "failed").otherwise("unfinished").alias("outcome"),
    )
    return found.where("first IS NOT NULL").select(F.col("first.worker").alias("worker"), F.col("first.ts").alias("started"), "outcome")


def session_outcomes(beats: DataFrame, events: DataFrame, seconds: int = HOUR) -> DataFrame:
    """Attempts per session, by outcome; attempts before a worker's first session form a row of their own.

    An attempt belongs to the latest session of its worker that had begun. Sessions are laid over the
    hours that they reach into, so attempts meet them by worker and hour and a busy worker is split by time.
    """
    step, known = seconds * 1_000_000, sessions(beats)
    tried = attempts(events).withColumn("hour", F.expr(f"unix_micros(started) div {step}"))
    end = F.coalesce(F.unix_micros("next_start"), F.greatest(F.unix_micros("session_start"), events.select(F.max(F.unix_micros("ts"))).scalar()))
    hours = F.explode(F.sequence(F.expr(f"unix_micros(session_start) div {step}"), F.floor(end / F.lit(step))))
    spread = known.select("worker", "session_start", "next_start", hours.alias("hour"))
    within = (tried["worker"] == spread["worker"]) & (tried["hour"] == spread["hour"]) & (tried["started"] >= spread["session_start"])
    within = within & (spread["next_start"].isNull() | (tried["started"] < spread["next_start"]))

    def count(outcome: str):
        return F.count_if(F.col("outcome") == outcome).alias(outcome)

    done = tried.join(spread, within, "left").groupBy(tried["worker"], "session_start").agg(
        F.count("*").alias("attempts"), count("succeeded"), count("failed"), count("unfinished"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("attempts", "succeeded", "failed", "unfinished")]
    with_session = known.join(done, ["worker", "session_start"], "left").select("worker", "session_start", "session_end", "ended", *counts)
    without = done.where("session_start IS NULL").select("worker", "session_start", *[c for c in counts])
    return with_session.unionByName(without, allowMissingColumns=True)
