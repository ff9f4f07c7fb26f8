"""Worker presence metrics from heartbeat events (online, heartbeat, offline).

Beats are ordered per worker by (ts, beat_id). The per-worker windows below sort one worker's
beats, whose number is bounded by the observed time span divided by the worker's heartbeat
interval, not by fleet size; counts are then grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.time import bucket_start, seconds_between

HOUR = 3600


def dedup_beats(beats: DataFrame) -> DataFrame:
    """One row per beat_id (redelivered beats are exact copies)."""
    return beats.dropDuplicates(["beat_id"])


def _ordered(worker: str = "worker") -> Window:
    return Window.partitionBy(worker).orderBy("ts", "beat_id")


def uptime_sessions(beats: DataFrame) -> DataFrame:
    """Sessions from an ``online`` beat (or a worker's first beat) to the next start.

    ``ended`` is ``offline`` when the last beat is an offline beat, else ``lost``.
    """
    w = _ordered()
    starts = beats.select(
        "*",
        ((F.col("kind") == "online") | F.lag("beat_id").over(w).isNull()).cast("int").alias("_start"),
    )
    sess = starts.withColumn("_sid", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    ev = F.struct("ts", "beat_id", "kind")
    agg = sess.groupBy("worker", "_sid").agg(
        F.min(ev).alias("_first"),
        F.max(ev).alias("_last"),
        F.count(F.lit(1)).alias("beats"),
        F.max("processed").alias("max_processed"),
    )
    return agg.select(
        "worker",
        F.col("_first.ts").alias("session_start"),
        F.col("_last.ts").alias("session_end"),
        F.when(F.col("_last.kind") == "offline", "offline").otherwise("lost").alias("ended"),
        "beats",
        "max_processed",
        seconds_between("_last.ts", "_first.ts").alias("uptime_s"),
    )


def alive_workers_by_hour(beats: DataFrame, misses: int = 3, seconds: int = HOUR) -> DataFrame:
    """Live workers at each whole hour H from the first to the last beat's hour.

    A worker is alive at H when its latest beat at or before H is ``online`` or ``heartbeat``
    and no older than ``misses`` heartbeat intervals. Each beat is expanded only to the hours it
    can keep alive (before the next beat and within ``misses * freq``), so the expansion is
    bounded per beat; hours without a live worker come from a generated hour range.
    """
    step = seconds * 1_000_000
    w = _ordered()
    nxt = beats.select(
        "worker", "ts", "kind", "freq",
        F.lead("ts").over(w).alias("_next"),
    ).where(F.col("kind").isin("online", "heartbeat"))
    ts_us = F.unix_micros("ts")
    first_h = F.ceil(ts_us / F.lit(step))
    until = F.floor((ts_us + (F.lit(misses) * F.col("freq") * F.lit(1_000_000)).cast("long")) / F.lit(step))
    before_next = F.when(F.col("_next").isNull(), until).otherwise(
        F.ceil(F.unix_micros("_next") / F.lit(step)) - 1
    )
    last_h = F.least(until, before_next)
    covered = nxt.select(
        "worker", first_h.alias("_a"), last_h.alias("_b")
    ).where(F.col("_b") >= F.col("_a")).select("worker", F.explode(F.sequence("_a", "_b")).alias("_h"))
    counts = covered.groupBy("_h").agg(F.count_distinct("worker").alias("alive_workers"))
    span = beats.agg(
        F.floor(F.min(ts_us) / F.lit(step)).alias("_lo"), F.floor(F.max(ts_us) / F.lit(step)).alias("_hi")
    )
    hours = span.select(F.explode(F.sequence("_lo", "_hi")).alias("_h"))
    return hours.join(counts, "_h", "left").select(
        F.timestamp_micros(F.col("_h") * F.lit(step)).alias("hour_start"),
        F.coalesce("alive_workers", F.lit(0)).cast("long").alias("alive_workers"),
    )


def load_hourly(beats: DataFrame, seconds: int = HOUR) -> DataFrame:
    return beats.groupBy("worker", bucket_start("ts", seconds).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("beats"),
        F.avg("load_1m").alias("avg_load"),
        F.max("active").alias("max_active"),
        F.count_if(F.col("kind") == "offline").alias("offline_beats"),
    )


def processed_rate(beats: DataFrame, seconds: int = HOUR) -> DataFrame:
    """Tasks processed per worker and hour from a counter that resets to 0 at start-up."""
    prev = F.lag("processed").over(_ordered())
    inc = beats.select(
        "worker", "ts",
        F.when(prev.isNull(), None).when(F.col("processed") - prev >= 0, F.col("processed") - prev)
        .otherwise(F.col("processed")).alias("_inc"),
    ).where(F.col("_inc").isNotNull())
    return inc.groupBy("worker", bucket_start("ts", seconds).alias("hour_start")).agg(
        F.sum("_inc").cast("long").alias("processed_delta")
    ).withColumn("rate_per_s", F.col("processed_delta") / F.lit(float(seconds)))
