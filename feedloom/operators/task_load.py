"""How many task attempts wait and run at the same time.

Attempts are spans of time that overlap. The number of open spans is a running total of starts and
ends, and its greatest value is wanted. Running totals and their peaks can be combined, so the log is
never sorted in one place: they are built for every second, then for every window, and only the
windows themselves, whose number depends on the period alone, are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.operators.task_events import WINDOW_SECONDS

SECOND = 1_000_000


def attempt_spans(events: DataFrame) -> DataFrame:
    """When each attempt of a task waited and ran: ``kind`` (``waiting`` or ``running``), ``begin`` and ``end`` in microseconds.

    An attempt waits from RECEIVED to STARTED or REVOKED, or to the last event of the log if it has
    neither. It runs from STARTED to its outcome; one without an outcome is lost and left out.
    """

    def first(*states: str):
        return F.min(F.when(F.col("state").isin(*states), F.unix_micros("ts")))

    latest = events.select(F.max(F.unix_micros("ts"))).scalar()
    attempts = events.groupBy("task_id", "retries").agg(
        first("RECEIVED").alias("received"),
        first("STARTED").alias("started"),
        first("STARTED", "REVOKED").alias("taken"),
        first("SUCCESS", "FAILURE", "RETRY", "REVOKED").alias("ended"),
    )
    waiting = F.struct(F.lit("waiting").alias("kind"), F.col("received").alias("begin"), F.coalesce("taken", latest).alias("end"))
    running = F.struct(F.lit("running").alias("kind"), F.col("started").alias("begin"), F.col("ended").alias("end"))
    return attempts.select(F.inline(F.array(waiting, running))).where("begin < end")


def peak_open_spans(spans: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """The most spans of each ``kind`` open at one moment of a window, where that is above 0.

    Spans include their begin and exclude their end. Returns ``kind``, ``window`` (its number since
    1970) and ``peak``.
    """
    step = seconds * SECOND
    turns = F.array(F.struct(F.col("begin").alias("at"), F.lit(1).alias("turn")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("turn")))
    moments = spans.select("kind", F.inline(turns)).groupBy("kind", "at").agg(F.sum("turn").alias("net"))
    # a second has a million moments at most
    moments = moments.withColumn("second", F.expr(f"at div {SECOND}"))
    inside = Window.partitionBy("kind", "second").orderBy("at")
    by_second = moments.withColumn("open", F.sum("net").over(inside)).groupBy("kind", "second").agg(
        F.sum("net").alias("net"), F.max("open").alias("peak"), F.min("at").alias("at"))
    by_second = by_second.withColumn("window", F.expr(f"second div {seconds}"))
    earlier = Window.partitionBy("kind", "window").orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    by_second = by_second.withColumn("peak", F.col("peak") + F.coalesce(F.sum("net").over(earlier), F.lit(0)))
    windows = by_second.groupBy("kind", "window").agg(F.sum("net").alias("net"), F.max("peak").alias("peak"), F.min("at").alias("at"))

    order = Window.partitionBy("kind").orderBy("window")
    carried = F.coalesce(F.sum("net").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # what was open before also counts, unless something changes in the window's first moment
    peak = carried + F.when(F.col("at") > F.col("window") * step, F.greatest("peak", F.lit(0))).otherwise(F.col("peak"))
    windows = windows.select("kind", "window", peak.alias("peak"), (carried + F.col("net")).alias("left"), F.lead("window").over(order).alias("next"))
    quiet = windows.where("left > 0 AND next > window + 1").select("kind", F.explode(F.sequence(F.col("window") + 1, F.col("next") - 1)).alias("window"), F.col("left").alias("peak"))
    return windows.select("kind", "window", "peak").unionByName(quiet).where("peak > 0")


def queue_backlog(events: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per window, the most attempts waiting and the most running at any one moment."""
    peaks = peak_open_spans(attempt_spans(events), seconds)

    def most(kind: str):
        return F.coalesce(F.max(F.when(F.col("kind") == kind, F.col("peak"))), F.lit(0)).cast("long").alias(f"peak_{kind}")

    start = F.timestamp_micros(F.col("window") * F.lit(seconds * SECOND)).alias("window_start")
    return peaks.groupBy("window").agg(most("waiting"), most("running")).select(start, "peak_waiting", "peak_running")
