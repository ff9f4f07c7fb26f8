"""Streams that stop at a bad moment or get events very late."""

import os

import pytest

from feedloom.operators.dedup import split_marked
from feedloom.operators.feeds import mark_repeats, update_counts
from feedloom.plans.jobs import write_rejects
from feedloom.sources.csv import bind_headers, positional_schema, with_positions
from feedloom.sources.tables import create_table
from feedloom.streaming import task_events


def run(query):
    query.awaitTermination()


def put(folder, name, text, mtime):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as f:
        f.write(text)
    os.utime(f"{folder}/{name}", (mtime, mtime))


def test_an_event_that_is_days_late_changes_its_task(spark, scratch):
    fields = "event_id long, task_id string, ts timestamp, name string, state string, retries int, batch int"

    def add(n, *events):
        rows = spark.createDataFrame([(*e, n) for e in events], "event_id long, task_id string, ts string, name string, state string, retries int, batch int")
        rows.withColumn("ts", rows.ts.cast("timestamp")).coalesce(1).write.parquet(f"{scratch}/events/{n}")

    def stream():
        events = spark.readStream.schema(fields).parquet(f"{scratch}/events/*").drop("batch")
        return task_events.start_task_lifecycle(events, f"{scratch}/summaries", f"{scratch}/checkpoint")

    add(1, (1, "t1", "2026-11-05 10:00:00", "load", "SUCCESS", 0), (2, "t2", "2026-11-05 10:00:00", "load", "STARTED", 0))
    run(stream())
    add(2, (3, "t3", "2026-11-09 10:00:00", "load", "FAILURE", 0))
    run(stream())
    add(3, (4, "t1", "2026-11-05 09:00:00", "load", "RECEIVED", 0), (5, "t1", "2026-11-05 12:00:00", "load", "FAILURE", 5),
        (6, "t2", "2026-11-04 10:00:00", "load", "REVOKED", 1))
    run(stream())
    found = {r.task_id: (r.outcome, r.attempts, r.first_received and r.first_received.hour) for r in task_events.task_lifecycles(spark, f"{scratch}/summaries").collect()}
    assert found == {"t1": ("FAILURE", 6, 9), "t2": ("REVOKED", 2, None), "t3": ("FAILURE", 1, None)}


def test_steps_before_the_one_sorted_file_keep_their_own_tasks(spark):
    events = spark.range(0, 100, 1, 7).selectExpr("100 - id AS received_at", "spark_partition_id() AS task")
    rows = task_events.in_received_order(events).selectExpr("*", "spark_partition_id() AS writer").collect()
    assert [r.received_at for r in rows] == list(range(1, 101))
    assert {r.writer for r in rows} == {0}
    assert "coalesce" not in task_events.in_received_order(events)._jdf.queryExecution().executedPlan().toString().lower()


def test_a_batch_reads_its_file_table_without_parsing_again(spark, scratch):
    put(f"{scratch}/land", "a.csv", "sku,name,description\ns1,Anvil,heavy\ns2,Bolt,\n", 1_000)
    put(f"{scratch}/land", "b.csv", "name,sku\nCog,s3\n", 1_000)
    raw = with_positions(spark.read.schema(positional_schema(5)).csv(f"{scratch}/land"), 5)
    scan = bind_headers(raw, ("sku", "name", "description"), 5)
    assert "Exchange" not in scan.files._jdf.queryExecution().executedPlan().toString()
    assert sorted((f.file_name, f.header, f.records, f.widest) for f in scan.files.collect()) == [
        ("a.csv", ["sku", "name", "description"], 2, 3), ("b.csv", ["name", "sku"], 1, 2)]
    assert sorted(tuple(r)[1:] for r in scan.records.collect()) == [
        ("a.csv", 1, "s1", "Anvil", "heavy"), ("a.csv", 2, "s2", "Bolt", None), ("b.csv", 1, "s3", "Cog", None)]
    scan.release()


def test_repeats_are_marked_once_for_both_parts(spark):
    rows = [("a", 0, 1, "s1", None), ("a", 0, 2, "s1", None), ("a", 0, 3, "s2", "Bolt"), ("b", 0, 1, "s1", None)]
    records = spark.createDataFrame(rows, "file_name string, chunk long, row_no long, sku string, name string")
    marked = mark_repeats(records).persist()
    kept, rejected = split_marked(marked)
    for part in (kept, rejected):
        assert "Join" not in part._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
    assert sorted((r.file_name, r.row_no) for r in kept.collect()) == [("a", 1), ("a", 3), ("b", 1)]
    assert [(r.file_name, r.row_no) for r in rejected.collect()] == [("a", 2)]
    marked.unpersist()


def test_counts_group_only_the_stored_rows_that_a_feed_touches(spark):
    catalog = spark.createDataFrame([(f"s{i}", None, "old") for i in range(50)], "sku string, name string, description string")
    fields = "file_name string, arrived_at timestamp, chunk long, sku string, name string, description string"
    kept = spark.createDataFrame([("a", None, 0, "s1", None, "new"), ("a", None, 0, "s2", None, "old"), ("a", None, 0, "x", None, "new")], fields)
    files = spark.createDataFrame([("a", "ok", 3)], "file_name string, status string, records long")
    counts = update_counts(files, catalog, kept, kept.where("false"), null_safe=True)
    assert "LeftSemi" in counts._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r) for r in counts.collect()] == [("a", "loaded", 3, 0, 1, 2, 1)]


def test_rejects_from_many_tasks_make_one_file_for_each_source(spark, scratch):
    rows = [(f"{source}.csv", i, f"s{i}") for source in "ab" for i in range(40)]
    rejected = spark.createDataFrame(rows, "file_name string, row_no long, sku string").selectExpr("*", "0 AS chunk", "now() AS arrived_at")
    path = write_rejects(rejected.repartition(20), f"{scratch}/rejects", "r")
    for source in "ab":
        assert len([f for f in os.listdir(f"{path}/source={source}") if f.endswith(".csv")]) == 1
    assert spark.read.option("header", True).csv(path).count() == 80
