"""Periods of the stored event log."""

from datetime import datetime

from pyspark.sql import functions as F

from feedloom.operators import task_events as te
from feedloom.plans import monitoring_queries as mq
from feedloom.sources.event_log import read_events, store_events


def test_a_period_reads_only_its_hours(spark, data_dir, scratch):
    log = mq.task_log(spark, f"{data_dir}/sf0.01")
    store_events(log, f"{scratch}/log")
    start, end = datetime(2026, 11, 5, 10, 20), datetime(2026, 11, 5, 14, 0)
    events = te.dedup_events(read_events(spark, f"{scratch}/log", start, end).select("event_id", "received_at", "ts", "state"))
    found = te.event_rate(events, ["state"])
    files = {path.split("hour=")[1].split("/")[0] for path in read_events(spark, f"{scratch}/log", start, end).select("_metadata.file_path").distinct().toPandas()["file_path"]}
    first = int(datetime(2026, 11, 5, 10).timestamp()) // 3600
    assert files == {str(first + i) for i in range(4)}
    plan = events._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Filter") and "hour#" in plan[plan.index("Filter"):]
    whole = te.event_rate(te.dedup_events(log.select("event_id", "received_at", "ts", "state")), ["state"])
    inside = (F.col("window_start") >= F.lit("2026-11-05 10:20:00")) & (F.col("window_start") < F.lit("2026-11-05 14:00:00"))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, whole.where(inside).collect())) != []
