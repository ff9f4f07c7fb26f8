"""Live task-event metrics as restartable Structured Streaming queries.

Two stages, each with its own checkpoint:

1. :func:`start_event_dedup` reads the collector's event stream and passes every event exactly
   once: per ``event_id`` it emits the earliest-received copy the first time the id is seen and
   drops later copies, however late. The deduplicated events are appended to a table, one folder
   per batch, which is also what later copies are looked up in.
2. Metric streams read that table as a file stream, in order, and use Spark's windowed
   aggregation with a watermark on ``ts``: window state is dropped once no on-time event can
   still reach it. Events arriving more than ``late_seconds`` after their event time are
   left out of the windows and written to a quarantine table. Results leave in update mode
   through ``foreachBatch`` into a changelog table; :func:`latest_rows` reads the current value
   of each key from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.functions.time import seconds_between
from feedloom.operators.task_events import BUCKET_BOUNDS, OUTCOME_STATES, WINDOW_SECONDS, dedup_events
from feedloom.session import path_exists

EVENT_COLUMNS = ("event_id", "task_id", "ts", "received_at", "name", "worker", "state", "runtime_s", "latency_s",
                 "retries", "exception")
EVENT_SCHEMA = ("event_id long, task_id string, ts timestamp, received_at timestamp, name string, worker string, "
                "state string, runtime_s double, latency_s double, retries int, exception string")


def in_received_order(events: DataFrame) -> DataFrame:
    """The events as one sorted partition.

    They are shuffled into it: coalescing would also run the steps before it in that one task,
    which then holds the memory of all their partitions.
    """
    return events.repartition(1).sortWithinPartitions("received_at")


def start_event_dedup(events: DataFrame, output: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Append each event of the ``events`` stream once (earliest-received copy) to ``output``.

    Inside a micro-batch the earliest copy of each event id comes from a grouped minimum. Ids passed
    by earlier batches are removed with an anti-join against the output itself. Copies share their
    event time, so only output within the batch's range of event times is read; the statistics of
    the Parquet files skip the rest. A copy is therefore dropped however late it arrives.

    A batch looks only at the folders of earlier batches, so a replayed one writes the same output.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = dedup_events(batch.select(*EVENT_COLUMNS)).persist()
        span = first.agg(F.min("ts").alias("low"), F.max("ts").alias("high")).first()
        fresh = first
        if span["low"] is not None and batch_id > 0 and path_exists(spark, output):
            passed = spark.read.schema(EVENT_SCHEMA + ", batch int").parquet(output)
            passed = passed.where((F.col("batch") < batch_id) & F.col("ts").between(span["low"], span["high"]))
            fresh = first.join(passed.select("event_id"), "event_id", "left_anti")
        # One file per micro-batch, in received order: downstream metric streams read one file per
        # trigger, so each of their triggers holds one whole, contiguous range of arrivals and an
        # event-time watermark never overtakes on-time events of the next trigger. Bound the
        # source's trigger size (maxFilesPerTrigger) so that this one writer stays small.
        in_received_order(fresh).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")
        first.unpersist()

    w = events.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_deduped(spark: SparkSession, output: str, *, stream: bool = True, max_files_per_trigger: int = 1) -> DataFrame:
    """The deduplicated events, as a stream in emission order (or as a batch table)."""
    if not stream:
        return spark.read.schema(EVENT_SCHEMA).parquet(output)
    return (
        spark.readStream.schema(EVENT_SCHEMA + ", batch int")
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .parquet(output)
        .drop("batch")
    )


def _late(late_seconds: int):
    return seconds_between("received_at", "ts") > F.lit(float(late_seconds))


def _changelog_sink(query_frame: DataFrame, changelog: str, checkpoint: str, mode: str,
                    available_now: bool) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{changelog}/b={batch_id}")

    w = query_frame.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def latest_rows(spark: SparkSession, changelog: str, keys: Sequence[str]) -> DataFrame:
    """Current value per key of an update-mode changelog: the row of the latest batch."""
    log = spark.read.parquet(changelog)
    cols = [c for c in log.columns if c not in ("_batch", "b")]
    rest = [c for c in cols if c not in keys]
    picked = log.groupBy(*keys).agg(F.max(F.struct(F.col("_batch"), *[F.col(c) for c in rest])).alias("_r"))
    return picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest])


def start_late_quarantine(deduped: DataFrame, output: str, checkpoint: str, *, late_seconds: int = 1800,
                          available_now: bool = True) -> StreamingQuery:
    """Append events whose earliest copy arrived more than ``late_seconds`` after ``ts``."""
    late = deduped.where(_late(late_seconds)).select(
        "event_id", "task_id", "state", "ts", "received_at", seconds_between("received_at", "ts").alias("delay_s")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    w = late.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def _on_time_windows(deduped: DataFrame, late_seconds: int, seconds: int) -> DataFrame:
    return (
        deduped.where(~_late(late_seconds))
        .withWatermark("ts", f"{late_seconds} seconds")
        .withColumn("_w", F.window("ts", f"{seconds} seconds"))
    )


def start_rate_by_state(deduped: DataFrame, changelog: str, checkpoint: str, *, late_seconds: int = 1800,
                        seconds: int = WINDOW_SECONDS, available_now: bool = True) -> StreamingQuery:
    """Per-window, per-state counts of on-time events (update mode into ``changelog``)."""
    agg = _on_time_windows(deduped, late_seconds, seconds).groupBy("_w", "state").agg(
        F.count(F.lit(1)).alias("events")
    ).select(F.col("_w.start").alias("window_start"), "state", "events",
             (F.col("events") / F.lit(float(seconds))).alias("rate"))
    return _changelog_sink(agg, changelog, checkpoint, "update", available_now)


def start_worker_count(deduped: DataFrame, changelog: str, checkpoint: str, *, late_seconds: int = 1800,
                       seconds: int = WINDOW_SECONDS, nominal_entries_log2: int = 14,
                       available_now: bool = True) -> StreamingQuery:
    """Approximate distinct workers per window from theta sketches (exact below 16384 workers,
    relative standard error about 0.8% above)."""
    agg = _on_time_windows(deduped, late_seconds, seconds).groupBy("_w").agg(
        F.theta_sketch_agg("worker", nominal_entries_log2).alias("_sk")
    ).select(F.col("_w.start").alias("window_start"), F.theta_sketch_estimate("_sk").alias("workers_approx"))
    return _changelog_sink(agg, changelog, checkpoint, "update", available_now)


def start_runtime_buckets(deduped: DataFrame, changelog: str, checkpoint: str, *, late_seconds: int = 1800,
                          seconds: int = WINDOW_SECONDS, bounds: Sequence[float] = BUCKET_BOUNDS,
                          available_now: bool = True) -> StreamingQuery:
    """Cumulative run-time bucket counts per window (one row per window; see ``explode_buckets``)."""
    agg = _on_time_windows(deduped.where(F.col("runtime_s").isNotNull()), late_seconds, seconds).groupBy("_w").agg(
        *[F.count_if(F.col("runtime_s") <= F.lit(b)).alias(f"b{i}") for i, b in enumerate(bounds)]
    ).select(F.col("_w.start").alias("window_start"), *[f"b{i}" for i in range(len(bounds))])
    return _changelog_sink(agg, changelog, checkpoint, "update", available_now)


def explode_buckets(per_window: DataFrame, bounds: Sequence[float] = BUCKET_BOUNDS,
                    seconds: int = WINDOW_SECONDS) -> DataFrame:
    cells = F.explode(F.array(*[
        F.struct(F.lit(b).cast("double").alias("le"), F.col(f"b{i}").alias("bucket_events")) for i, b in enumerate(bounds)
    ]))
    return per_window.select("window_start", cells.alias("c")).select(
        "window_start", "c.le", "c.bucket_events", (F.col("c.bucket_events") / F.lit(float(seconds))).alias("bucket_rate")
    )


def start_failure_counts(deduped: DataFrame, changelog: str, checkpoint: str, *,
                         available_now: bool = True) -> StreamingQuery:
    """Running failures per task name and the latest failure time, republished every batch."""
    agg = deduped.where(F.col("state") == "FAILURE").groupBy("name").agg(
        F.count(F.lit(1)).alias("failures"), F.max("ts").alias("last_failure_at")
    )
    return _changelog_sink(agg, changelog, checkpoint, "update", available_now)


def start_task_lifecycle(deduped: DataFrame, summaries: str, checkpoint: str, *,
                         available_now: bool = True) -> StreamingQuery:
    """Summarise the tasks of every micro-batch in the table ``summaries``.

    Summaries of one task can be merged in any order, so no state is kept in memory and no watermark
    drops an event, however late it comes. :func:`task_lifecycles` reads the tasks with an outcome; a task
    is there as soon as the batch with its outcome is written. A replayed batch replaces its own summaries.
    """
    ended = F.col("state").isin(*OUTCOME_STATES)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("task_id").agg(
            F.max(F.when(ended, F.struct("ts", "event_id", "state", "name"))).alias("outcome"),
            F.max("retries").alias("retries"),
            F.min(F.when(F.col("state") == "RECEIVED", F.col("ts"))).alias("first_received"),
        ).write.mode("overwrite").parquet(f"{summaries}/b={batch_id}")

    w = deduped.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def task_lifecycles(spark: SparkSession, summaries: str) -> DataFrame:
    """One row per task with an outcome: the last one, its time, the attempts and when the task was first received."""
    tasks = spark.read.parquet(summaries).groupBy("task_id").agg(
        F.max("outcome").alias("last"), F.max("retries").alias("retries"), F.min("first_received").alias("first_received"))
    return tasks.where("last IS NOT NULL").select(
        "task_id",
        F.col("last.name").alias("name"),
        F.col("last.state").alias("outcome"),
        F.col("last.ts").alias("finished_at"),
        (F.col("retries") + 1).cast("int").alias("attempts"),
        "first_received",
    )


__all__ = [
    "in_received_order",
    "start_event_dedup",
    "read_deduped",
    "start_late_quarantine",
    "start_rate_by_state",
    "start_worker_count",
    "start_runtime_buckets",
    "explode_buckets",
    "start_failure_counts",
    "start_task_lifecycle",
    "task_lifecycles",
    "latest_rows",
]
