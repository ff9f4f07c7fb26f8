"""Task-monitoring metrics over the worker fleet's task state events.

The event log is delivered at least once, so every metric starts from :func:`dedup_events`
(one row per ``event_id``, the earliest-received copy). Rates are events per second over
5-minute tumbling windows of event time (``ts``) aligned to whole hours, UTC; histogram
metrics count cumulative buckets, as the monitoring dashboard's metric store does.

All metrics are grouped aggregates with map-side partial aggregation; rankings keep the top
rows per group with a window over already-aggregated counts, never over raw events.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.text import error_class, first_line
from feedloom.functions.time import bucket_start, seconds_between

WINDOW_SECONDS = 300

# Cumulative histogram bucket bounds (seconds) of the task run-time and queue-latency metrics.
BUCKET_BOUNDS: tuple[float, ...] = (
    0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, float("inf"),
)

OUTCOME_STATES = ("SUCCESS", "FAILURE", "REVOKED")
TOP_STATES = ("STARTED", "SUCCESS", "FAILURE", "RETRY")


def dedup_events(log: DataFrame, key: str = "event_id", arrival: str = "received_at",
                 with_copies: bool = False) -> DataFrame:
    """One row per event: the copy received first, optionally with its number of copies.

    Copies carry equal payloads, so ties on the arrival time may pick any of them; the
    aggregate takes the smallest struct, which makes the choice deterministic.
    """
    others = [c for c in log.columns if c not in (key, arrival)]
    aggs = [F.min(F.struct(F.col(arrival), *[F.col(c) for c in others])).alias("_e")]
    if with_copies:
        aggs.append(F.count(F.lit(1)).alias("copies"))
    out = log.groupBy(key).agg(*aggs)
    cols = [F.col(key)] + [F.col(f"_e.{c}").alias(c) for c in log.columns if c != key]
    if with_copies:
        cols.append(F.col("copies"))
    return out.select(*cols).select(*log.columns, *(["copies"] if with_copies else []))


def with_window(events: DataFrame, seconds: int = WINDOW_SECONDS, ts: str = "ts") -> DataFrame:
    return events.withColumn("window_start", bucket_start(F.col(ts), seconds))


def event_rate(events: DataFrame, by: Sequence[str] = (), seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Events and events per second per window (and per ``by`` columns)."""
    return (
        with_window(events, seconds)
        .groupBy("window_start", *by)
        .agg(F.count(F.lit(1)).alias("events"))
        .withColumn("rate", F.col("events") / F.lit(float(seconds)))
    )


def _le_label(le: float) -> Column:
    return F.lit(le).cast("double")


def bucket_rate(events: DataFrame, value: str, bounds: Sequence[float] = BUCKET_BOUNDS,
                seconds: int = WINDOW_SECONDS, with_average: bool = True) -> DataFrame:
    """Cumulative histogram buckets of ``value`` per window.

    One aggregate computes every bucket count of a window at once; the result is then unpivoted
    to one row per bound with ``bucket_events``, ``bucket_rate`` and (optionally) ``avg_rate``,
    the mean rate over the window's bounds.
    """
    counted = with_window(events.where(F.col(value).isNotNull()), seconds)
    per_window = counted.groupBy("window_start").agg(
        *[F.count_if(F.col(value) <= F.lit(b)).alias(f"_b{i}") for i, b in enumerate(bounds)]
    )
    cells = F.explode(
        F.array(*[F.struct(_le_label(b).alias("le"), F.col(f"_b{i}").alias("bucket_events")) for i, b in enumerate(bounds)])
    )
    total = None
    for i in range(len(bounds)):
        total = F.col(f"_b{i}") if total is None else total + F.col(f"_b{i}")
    avg = total / F.lit(float(len(bounds) * seconds))
    out = per_window.select("window_start", avg.alias("avg_rate"), cells.alias("c")).select(
        "window_start", "c.le", "c.bucket_events",
        (F.col("c.bucket_events") / F.lit(float(seconds))).alias("bucket_rate"), "avg_rate",
    )
    return out if with_average else out.drop("avg_rate")


def worker_count(events: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Distinct workers emitting events per window (exact)."""
    return with_window(events, seconds).groupBy("window_start").agg(F.count_distinct("worker").alias("workers"))


def worker_count_current(events: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """The panel's single figure: mean per-window worker count and the latest window's count."""
    return worker_count(events, seconds).agg(
        F.avg("workers").alias("avg_workers"),
        F.max("window_start").alias("last_window_start"),
        F.max_by("workers", "window_start").alias("last_workers"),
    )


def top_per_group(counts: DataFrame, group: str, item: str, measure: str, n: int) -> DataFrame:
    """Top ``n`` items per group by ``measure`` descending, ties by item; adds ``rank``."""
    w = Window.partitionBy(group).orderBy(F.col(measure).desc(), F.col(item).asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select(
        group, F.col("rank").cast("int").alias("rank"), item, measure
    )


def top_tasks_by_state(events: DataFrame, states: Sequence[str] = TOP_STATES, n: int = 15) -> DataFrame:
    counts = events.where(F.col("state").isin(list(states))).groupBy("state", "name").agg(
        F.count(F.lit(1)).alias("events")
    )
    return top_per_group(counts, "state", "name", "events", n)


def failure_ratio_by_task(events: DataFrame) -> DataFrame:
    finished = events.where(F.col("state").isin("SUCCESS", "FAILURE", "RETRY"))
    agg = finished.groupBy("name").agg(
        F.count_if(F.col("state") == "SUCCESS").alias("successes"),
        F.count_if(F.col("state") == "FAILURE").alias("failures"),
        F.count_if(F.col("state") == "RETRY").alias("retries"),
    )
    done = F.col("successes") + F.col("failures")
    return agg.select(
        "name", "successes", "failures", "retries",
        F.when(done > 0, F.col("failures") / done).alias("failure_ratio"),
        (F.col("retries") / (done + F.col("retries"))).alias("retry_ratio"),
    )


def _last_event(*more: str) -> Column:
    """Struct ordering of a task's events by (ts, event_id), with ``more`` columns; use with max/min."""
    return F.struct("ts", "event_id", "state", "name", *more)


def task_lifecycle(events: DataFrame) -> DataFrame:
    """One row per task invocation: received, started, finished, attempts and totals."""
    ev = _last_event()
    agg = events.groupBy("task_id").agg(
        F.min(ev).alias("_first"),
        F.max(ev).alias("_last"),
        F.min(F.when(F.col("state") == "RECEIVED", F.col("ts"))).alias("first_received"),
        F.min(F.when(F.col("state") == "STARTED", F.col("ts"))).alias("first_started"),
        (F.max("retries") + 1).cast("int").alias("attempts"),
        F.sum("runtime_s").alias("total_runtime_s"),
        F.sum("latency_s").alias("total_wait_s"),
    )
    return agg.select(
        "task_id",
        F.col("_first.name").alias("name"),
        "first_received",
        "first_started",
        F.when(F.col("_last.state").isin(*OUTCOME_STATES), F.col("_last.ts")).alias("finished_at"),
        F.col("_last.state").alias("final_state"),
        "attempts",
        "total_runtime_s",
        "total_wait_s",
    )


def retry_chains(events: DataFrame) -> DataFrame:
    """Retried tasks: attempts, final state, and the error line of the first retry."""
    ev = _last_event("exception")
    retry = F.when(F.col("state") == "RETRY", ev)
    agg = events.groupBy("task_id").agg(
        F.max("retries").alias("_max_retries"),
        F.max(ev).alias("_last"),
        F.min(retry).alias("_first_retry"),
    )
    return agg.where(F.col("_max_retries") >= 1).select(
        "task_id",
        F.col("_first_retry.name").alias("name"),
        (F.col("_max_retries") + 1).cast("int").alias("attempts"),
        F.col("_last.state").alias("final_state"),
        first_line(F.col("_first_retry.exception")).alias("first_error"),
    )


def stuck_tasks(events: DataFrame, silence_seconds: int = 3600) -> DataFrame:
    """Tasks whose last event is STARTED, more than ``silence_seconds`` before the log's end.

    The log's latest event time is computed once as a scalar subquery.
    """
    latest = events.select(F.max(F.unix_micros("ts"))).scalar()
    last = events.groupBy("task_id").agg(F.max(_last_event("worker", "retries")).alias("_last"))
    cutoff = latest - F.lit(silence_seconds * 1_000_000)
    return last.where((F.col("_last.state") == "STARTED") & (F.unix_micros("_last.ts") < cutoff)).select(
        "task_id",
        F.col("_last.name").alias("name"),
        F.col("_last.worker").alias("worker"),
        F.col("_last.ts").alias("started_at"),
        F.col("_last.retries").alias("retries"),
    )


def worker_utilization(events: DataFrame, seconds: int = 3600) -> DataFrame:
    """Busy seconds per worker and hour from attempt intervals (start to first end event).

    An attempt spanning several hours is split at hour boundaries: it is expanded to the hours
    it touches, a number bounded by its own duration.
    """
    starts = events.where(F.col("state") == "STARTED").groupBy("task_id", "retries").agg(
        F.min(F.struct("ts", "worker")).alias("_s")
    )
    ends = events.where(F.col("state").isin("SUCCESS", "FAILURE", "RETRY")).groupBy("task_id", "retries").agg(
        F.min("ts").alias("end_ts")
    )
    attempts = starts.join(ends, ["task_id", "retries"]).select(
        F.col("_s.worker").alias("worker"), F.col("_s.ts").alias("start_ts"), "end_ts"
    )
    step = seconds * 1_000_000
    first_h = F.floor(F.unix_micros("start_ts") / F.lit(step))
    last_h = F.floor(F.unix_micros(F.greatest("end_ts", "start_ts")) / F.lit(step))
    hours = attempts.select(
        "worker", "start_ts", "end_ts", F.explode(F.sequence(first_h, last_h)).alias("_h")
    ).withColumn("hour_start", F.timestamp_micros(F.col("_h") * F.lit(step)))
    hour_end = F.timestamp_micros((F.col("_h") + 1) * F.lit(step))
    overlap = seconds_between(F.least("end_ts", hour_end), F.greatest("start_ts", "hour_start"))
    per = hours.select(
        "worker", "hour_start",
        F.greatest(overlap, F.lit(0.0)).alias("_busy"),
        (bucket_start("start_ts", seconds) == F.col("hour_start")).cast("long").alias("_started"),
    )
    return (
        per.groupBy("worker", "hour_start")
        .agg(F.sum("_busy").alias("busy_s"), F.sum("_started").alias("attempts_started"))
        .where((F.col("busy_s") > 0) | (F.col("attempts_started") > 0))
    )


def exact_percentiles(events: DataFrame, value: str = "runtime_s", group: str = "name",
                      quantiles: Sequence[int] = (50, 95, 99), accuracy: int = 10_000) -> DataFrame:
    """Exact nearest-rank percentiles per group: the smallest v with at least q% of values <= v.

    No group is ever sorted whole, so a group holding most of the data costs no more than others:

    1. One aggregate per group gives ``n``, the extremes and, from mergeable quantile sketches
       with rank error at most ``n / accuracy``, a value bracket ``[lo, hi]`` around each target
       rank ``k = ceil(q * n / 100)``.
    2. A second aggregate counts the values below each ``lo``.
    3. Only the values inside a bracket (about ``4 n / accuracy`` per group and quantile) are
       ranked; the value whose rank below-count plus in-bracket position equals ``k`` is the
       answer.
    """
    qs = list(quantiles)
    vals = events.where(F.col(value).isNotNull()).select(F.col(group), F.col(value).alias("_v"))
    d = 2.0 / accuracy
    probs = [max(0.0, q / 100 - d) for q in qs] + [min(1.0, q / 100 + d) for q in qs]
    stats = vals.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("_v").alias("min_s"),
        F.max("_v").alias("max_s"),
        F.percentile_approx("_v", probs, accuracy).alias("_b"),
    )
    m = len(qs)
    stats = stats.select(
        group, "n", "min_s", "max_s",
        *[F.col("_b")[i].alias(f"_lo{i}") for i in range(m)],
        *[F.col("_b")[m + i].alias(f"_hi{i}") for i in range(m)],
        *[F.ceil(F.col("n") * F.lit(q) / F.lit(100)).alias(f"_k{i}") for i, q in enumerate(qs)],
    )
    joined = vals.join(stats.select(group, *[f"_lo{i}" for i in range(m)], *[f"_hi{i}" for i in range(m)]), group)
    below = joined.groupBy(group).agg(
        *[F.count_if(F.col("_v") < F.col(f"_lo{i}")).alias(f"_below{i}") for i in range(m)]
    )
    bands = None
    for i in range(m):
        band = joined.where((F.col("_v") >= F.col(f"_lo{i}")) & (F.col("_v") <= F.col(f"_hi{i}"))).select(
            group, F.lit(i).alias("_q"), "_v"
        )
        bands = band if bands is None else bands.unionByName(band)
    w = Window.partitionBy(group, "_q").orderBy("_v")
    ranked = bands.select(group, "_q", "_v", F.row_number().over(w).alias("_pos"))
    targets = stats.join(below, group).select(
        group,
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("_q"), (F.col(f"_k{i}") - F.col(f"_below{i}")).alias("_pos")) for i in range(m)
        ])).alias("_t"),
    ).select(group, "_t._q", "_t._pos")
    picked = ranked.join(targets, [group, "_q", "_pos"]).groupBy(group).agg(
        *[F.max(F.when(F.col("_q") == i, F.col("_v"))).alias(f"p{q}") for i, q in enumerate(qs)]
    )
    return stats.join(picked, group, "left").select(group, "n", *[f"p{q}" for q in qs], "min_s", "max_s")


def approx_percentiles(events: DataFrame, value: str = "runtime_s", group: str = "name",
                       quantiles: Sequence[int] = (50, 95, 99), accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles per group from mergeable quantile sketches.

    Each result is one of the group's values whose rank is within ``n / accuracy`` of the
    exact position; the sketches aggregate map-side, so a hot group costs no more than others.
    """
    vals = events.where(F.col(value).isNotNull())
    probs = [q / 100 for q in quantiles]
    agg = vals.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value, probs, accuracy).alias("_p")
    )
    return agg.select(group, "n", *[F.col("_p")[i].alias(f"p{q}") for i, q in enumerate(quantiles)])


def quantile_from_buckets(events: DataFrame, value: str = "runtime_s", group: str = "name", q: float = 0.95,
                          bounds: Sequence[float] = BUCKET_BOUNDS) -> DataFrame:
    """Quantile estimate from cumulative bucket counts only, interpolating inside the bucket.

    The bucket is the first whose cumulative count reaches ``q * n``; the estimate interpolates
    linearly between its lower bound (0 for the first) and its upper bound, and is the largest
    finite bound when the bucket is +Infinity.
    """
    vals = events.where(F.col(value).isNotNull())
    agg = vals.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col(value) <= F.lit(b)).alias(f"_b{i}") for i, b in enumerate(bounds)],
    )
    rank = F.col("n") * F.lit(q)
    cells = F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(b).cast("double").alias("le"),
                 F.lit(bounds[i - 1] if i else 0.0).cast("double").alias("lo"),
                 F.col(f"_b{i}").alias("cum"), (F.col(f"_b{i - 1}") if i else F.lit(0)).alias("prev"))
        for i, b in enumerate(bounds)
    ])
    hit = F.filter(cells, lambda c: c["cum"] >= rank)[0]
    finite_max = max(b for b in bounds if b != float("inf"))
    est = F.when(hit["le"] == F.lit(float("inf")), F.lit(finite_max)).otherwise(
        hit["lo"] + (hit["le"] - hit["lo"]) * (rank - hit["prev"]) / (hit["cum"] - hit["prev"])
    )
    return agg.select(group, "n", hit["le"].alias("bucket_le"), est.alias(f"p{int(round(q * 100))}_estimate"))


def top_error_classes(events: DataFrame, n: int = 5) -> DataFrame:
    counted = events.where(F.col("state").isin("FAILURE", "RETRY") & F.col("exception").isNotNull())
    counts = counted.groupBy("name", error_class(F.col("exception")).alias("error_class")).agg(
        F.count(F.lit(1)).alias("events")
    )
    return top_per_group(counts, "name", "error_class", "events", n)


def late_event_report(events: DataFrame, late_seconds: int = 1800, seconds: int = 3600) -> DataFrame:
    delay = seconds_between("received_at", "ts")
    return (
        events.select(bucket_start("ts", seconds).alias("hour_start"), delay.alias("delay_s"))
        .groupBy("hour_start")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("delay_s") > late_seconds).alias("late_events"),
            F.max("delay_s").alias("max_delay_s"),
        )
    )


def chunk_task_outcomes(events: DataFrame) -> DataFrame:
    """Per (task name, source file, offset) named in task arguments: tasks run and outcomes."""
    args = F.from_json("kwargs", "source STRING, offset BIGINT, limit BIGINT")
    parsed = events.where(F.col("kwargs").isNotNull()).select("name", "task_id", "state", args.alias("a"))
    ok = parsed.where(F.col("a.source").isNotNull() & F.col("a.offset").isNotNull())
    per_task = ok.groupBy("name", F.col("a.source").alias("source"), F.col("a.offset").alias("offset"), "task_id").agg(
        F.max(F.col("a.limit")).alias("_limit"),
        F.max((F.col("state") == "SUCCESS").cast("int")).alias("_ok"),
        F.max((F.col("state") == "FAILURE").cast("int")).alias("_fail"),
    )
    return per_task.groupBy("name", "source", "offset").agg(
        F.max("_limit").alias("limit"),
        F.count(F.lit(1)).alias("tasks"),
        F.sum("_ok").cast("long").alias("succeeded"),
        F.sum(F.when(F.col("_ok") == 0, F.col("_fail")).otherwise(0)).cast("long").alias("failed"),
    )


def scraped_counter_rate(events: DataFrame, *, scrape_seconds: int = 5, range_seconds: int = 300,
                         step_seconds: int = 60, series: Sequence[str] = ("name", "state"),
                         by: Sequence[str] = ("state",)) -> DataFrame:
    """Per-state event rates as a metric store computes ``sum(rate(counter[range])) by (state)``.

    The task counter of each ``series`` (task name and state) is sampled every
    ``scrape_seconds``: a sample at instant ``s`` holds the number of events with ``ts <= s``,
    and a series has samples from the first scrape after its first event to the end of the log.
    At every evaluation time ``T`` (a multiple of ``step_seconds``), the samples in
    ``(T - range_seconds, T]`` give a per-series rate with the metric store's extrapolation: the
    increase between first and last sample is extended to the range boundaries when the
    samples reach within 1.1 sample intervals of them, else by half an interval, and at the
    start never past the counter's extrapolated zero. Series with fewer than two samples give
    no rate. Rates are then summed over ``by``.

    The counter value at an instant is an as-of lookup into per-series cumulative counts; it is
    done with one window per series over its scrape buckets and evaluation points, whose number
    is bounded by the time span, not by the number of events.
    """
    step_us = scrape_seconds * 1_000_000
    per_range = range_seconds // scrape_seconds
    bucket = F.ceil(F.unix_micros("ts") / F.lit(step_us)).cast("long")
    counts = events.groupBy(*series, bucket.alias("inst")).agg(F.count(F.lit(1)).alias("_n"))
    last_bucket = events.select(F.max(F.ceil(F.unix_micros("ts") / F.lit(step_us)))).scalar()
    per_eval = step_seconds // scrape_seconds
    grid = counts.groupBy(*series).agg(F.min("inst").alias("b0")).select(
        *series, "b0",
        F.explode(F.sequence(F.ceil(F.col("b0") / F.lit(per_eval)), F.ceil(last_bucket / F.lit(per_eval))))
        .alias("t"),
    ).select(*series, "b0", (F.col("t") * F.lit(per_eval)).alias("l"))
    grid = grid.select(*series, "l", F.greatest(F.col("l") - F.lit(per_range - 1), F.col("b0")).alias("f")).where(
        F.col("l") - F.col("f") >= 1)
    lookups = grid.select(*series, "l", F.col("f").alias("inst"), F.lit(1).alias("_q"), F.lit("f").alias("_kind")) \
        .unionByName(grid.select(*series, "l", F.col("l").alias("inst"), F.lit(1).alias("_q"), F.lit("l").alias("_kind")))
    samples = counts.select(*series, F.lit(None).cast("long").alias("l"), "inst", F.lit(0).alias("_q"),
                            F.lit(None).cast("string").alias("_kind"), "_n")
    both = lookups.withColumn("_n", F.lit(None).cast("long")).unionByName(samples)
    w = Window.partitionBy(*series).orderBy("inst", "_q").rowsBetween(Window.unboundedPreceding, 0)
    valued = both.select(*series, "l", "inst", "_q", "_kind", F.sum("_n").over(w).alias("_c")).where(F.col("_q") == 1)
    pairs = valued.groupBy(*series, "l").agg(
        F.max(F.when(F.col("_kind") == "f", F.col("inst"))).alias("f"),
        F.max(F.when(F.col("_kind") == "f", F.col("_c"))).alias("cf"),
        F.max(F.when(F.col("_kind") == "l", F.col("_c"))).alias("cl"),
    )
    interval = float(scrape_seconds)
    sampled = (F.col("l") - F.col("f")) * F.lit(interval)
    increase = (F.col("cl") - F.col("cf")).cast("double")
    to_start = (F.col("f") - (F.col("l") - F.lit(per_range))) * F.lit(interval)
    threshold = F.lit(interval * 1.1)
    to_start = F.when(to_start >= threshold, F.lit(interval / 2)).otherwise(to_start)
    to_zero = sampled * F.col("cf") / increase
    to_start = F.when((increase > 0) & (to_zero < to_start), to_zero).otherwise(to_start)
    to_end = F.lit(0.0)
    rate = increase * (sampled + to_start + to_end) / sampled / F.lit(float(range_seconds))
    per_series = pairs.select(*series, F.timestamp_micros(F.col("l") * F.lit(step_us)).alias("eval_time"),
                              rate.alias("_rate"))
    return per_series.groupBy("eval_time", *by).agg(F.sum("_rate").alias("rate"))


def dashboard(events: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """All panels of the monitoring dashboard as rows of ``panel``, ``window_start``, ``series`` and ``value``.

    ``events`` is read by every panel: give a stored table of the period, one row per event.
    """
    def rows(figures: DataFrame, panel: str | Column, value: str, series: str | None = None, timed: bool = True) -> DataFrame:
        return figures.select(
            (F.lit(panel) if isinstance(panel, str) else panel).alias("panel"),
            (F.col("window_start") if timed else F.lit(None).cast("timestamp")).alias("window_start"),
            (F.col(series) if series else F.lit(None).cast("string")).alias("series"),
            F.col(value).cast("double").alias("value"),
        )

    def average(value: str) -> DataFrame:
        return bucket_rate(events, value, seconds=seconds).where(F.col("le") == float("inf"))

    panels = [
        rows(event_rate(events, ["state"], seconds), "state_rate", "rate", "state"),
        rows(event_rate(events, (), seconds), "rate", "rate"),
        rows(average("runtime_s"), "runtime", "avg_rate"),
        rows(average("latency_s"), "latency", "avg_rate"),
        rows(worker_count(events, seconds), "workers", "workers"),
        rows(top_tasks_by_state(events), F.col("state"), "events", "name", timed=False),
    ]
    return reduce(DataFrame.unionByName, panels)
