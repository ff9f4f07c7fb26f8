"""Named monitoring queries over the task event log and worker heartbeats.

Each function takes ``(spark, root)`` where ``root`` holds ``task_state_log`` and
``worker_beats`` as ``<name>.parquet``. Event metrics first reduce the at-least-once log to one
row per event (the earliest-received copy); heartbeat metrics first drop redelivered beats.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.time import seconds_between
from feedloom.operators import heartbeats as hb
from feedloom.operators import task_events as te
from feedloom.operators import task_load, worker_sessions
from feedloom.session import fresh_dir
from feedloom.sources.event_log import last_event, read_events, store_events


def task_log(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/task_state_log.parquet")


def events(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """These columns of the task event log, one row per event (earliest-received copy).

    Naming the columns keeps the long exception and argument texts out of the scan and shuffle.
    """
    return te.dedup_events(task_log(spark, root).select("event_id", "received_at", *columns))


def beats(spark: SparkSession, root: str) -> DataFrame:
    return hb.dedup_beats(spark.read.parquet(f"{root}/worker_beats.parquet"))


def task_event_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per event with its delivery delay and number of copies."""
    out = te.dedup_events(task_log(spark, root), with_copies=True)
    return out.select(
        *[c for c in out.columns if c != "copies"], seconds_between("received_at", "ts").alias("delay_s"), "copies"
    )


def event_rate_by_state(spark: SparkSession, root: str) -> DataFrame:
    return te.event_rate(events(spark, root, "ts", "state"), ["state"])


def event_rate_total(spark: SparkSession, root: str) -> DataFrame:
    return te.event_rate(events(spark, root, "ts"))


def event_rate_by_task(spark: SparkSession, root: str) -> DataFrame:
    return te.event_rate(events(spark, root, "ts", "name"), ["name"])


def runtime_bucket_rate(spark: SparkSession, root: str) -> DataFrame:
    return te.bucket_rate(events(spark, root, "ts", "runtime_s"), "runtime_s")


def latency_bucket_rate(spark: SparkSession, root: str) -> DataFrame:
    return te.bucket_rate(events(spark, root, "ts", "latency_s"), "latency_s")


def worker_count(spark: SparkSession, root: str) -> DataFrame:
    return te.worker_count(events(spark, root, "ts", "worker"))


def worker_count_current(spark: SparkSession, root: str) -> DataFrame:
    return te.worker_count_current(events(spark, root, "ts", "worker"))


def top_tasks_by_state(spark: SparkSession, root: str) -> DataFrame:
    return te.top_tasks_by_state(events(spark, root, "state", "name"))


def failure_ratio_by_task(spark: SparkSession, root: str) -> DataFrame:
    return te.failure_ratio_by_task(events(spark, root, "name", "state"))


def task_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return te.task_lifecycle(events(spark, root, "task_id", "ts", "state", "name", "retries", "runtime_s", "latency_s"))


def retry_chains(spark: SparkSession, root: str) -> DataFrame:
    return te.retry_chains(events(spark, root, "task_id", "ts", "state", "name", "retries", "exception"))


def stuck_tasks(spark: SparkSession, root: str) -> DataFrame:
    return te.stuck_tasks(events(spark, root, "task_id", "ts", "state", "name", "worker", "retries"))


def worker_utilization(spark: SparkSession, root: str) -> DataFrame:
    return te.worker_utilization(events(spark, root, "task_id", "ts", "worker", "state", "retries"))


def runtime_percentiles_by_task(spark: SparkSession, root: str) -> DataFrame:
    ev = events(spark, root, "state", "name", "runtime_s").where(F.col("state") == "SUCCESS")
    return te.exact_percentiles(ev, "runtime_s", "name")


def approx_runtime_percentiles(spark: SparkSession, root: str) -> DataFrame:
    ev = events(spark, root, "state", "name", "runtime_s").where(F.col("state") == "SUCCESS")
    return te.approx_percentiles(ev, "runtime_s", "name")


def runtime_quantiles_from_buckets(spark: SparkSession, root: str) -> DataFrame:
    return te.quantile_from_buckets(events(spark, root, "ts", "name", "state", "runtime_s"), "runtime_s", "name", 0.95)


def exception_top_messages(spark: SparkSession, root: str) -> DataFrame:
    return te.top_error_classes(events(spark, root, "state", "name", "exception"), 5)


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    return te.late_event_report(events(spark, root, "ts", "state"))


def chunk_task_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return te.chunk_task_outcomes(events(spark, root, "name", "task_id", "state", "kwargs"))


def worker_count_from_heartbeats(spark: SparkSession, root: str) -> DataFrame:
    return hb.alive_workers_by_hour(beats(spark, root))


def worker_uptime_sessions(spark: SparkSession, root: str) -> DataFrame:
    return hb.uptime_sessions(beats(spark, root))


def worker_load_hourly(spark: SparkSession, root: str) -> DataFrame:
    return hb.load_hourly(beats(spark, root))


def processed_rate_from_counters(spark: SparkSession, root: str) -> DataFrame:
    return hb.processed_rate(beats(spark, root))


def scraped_counter_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per-state rates as the dashboard's metric store computes them from 5-second scrapes."""
    return te.scraped_counter_rate(events(spark, root, "ts", "name", "state"))


def task_queue_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Per 5-minute window, the most task attempts waiting and the most running at any one moment."""
    return task_load.queue_backlog(events(spark, root, "task_id", "ts", "state", "retries"))


def worker_session_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Task attempts per worker session, by how they ended."""
    return worker_sessions.session_outcomes(beats(spark, root), events(spark, root, "task_id", "ts", "worker", "state", "retries"))


PANEL_COLUMNS = ("event_id", "received_at", "ts", "name", "worker", "state", "runtime_s", "latency_s")


def dashboard_of_period(spark: SparkSession, path: str, start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    """All dashboard panels for a period of the stored event log at ``path``.

    By default the period is the three hours up to the end of the 5-minute window with the last event.
    The events of the period are deduplicated once and kept for all panels.
    """
    if end is None:
        last = last_event(spark, path) or datetime(1970, 1, 1)
        end = last.replace(minute=last.minute // 5 * 5, second=0, microsecond=0) + timedelta(minutes=5)
    kept = fresh_dir(spark, "panel-events")
    period = read_events(spark, path, start or end - timedelta(hours=3), end).select(*PANEL_COLUMNS)
    te.dedup_events(period).write.parquet(kept)
    return te.dashboard(spark.read.parquet(kept))


def dashboard_time_range(spark: SparkSession, root: str) -> DataFrame:
    """Store the event log by time and draw the dashboard's last three hours from it."""
    path = fresh_dir(spark, "event-log")
    store_events(task_log(spark, root), path)
    return dashboard_of_period(spark, path)
