"""Properties: split-independent scans, safe replacement, idempotent NULL-safe merges, partitions."""

import os
import random

import pytest
from pyspark.sql import functions as F
from feedloom.operators.dedup import key_violations
from feedloom.operators.merge import matched_rows, new_rows, upsert
from feedloom.sources.csv import scan_feed
from feedloom.sources.tables import create_table, replace_table


def test_positions_do_not_depend_on_splits(spark, scratch):
    land = os.path.join(scratch, "land")
    os.makedirs(land)
    rng = random.Random(5)
    lines = ["sku,name,description"] + [f"s{i},n{rng.randint(0, 50)},d{i} {'x' * rng.randint(0, 80)}" for i in range(1, 3001)]
    with open(os.path.join(land, "one.csv"), "w") as f:
        f.write("\n".join(lines) + "\n")
    with open(os.path.join(land, "two.csv"), "w") as f:
        f.write("name,sku\n" + "\n".join(f"m{i},t{i}" for i in range(1, 1001)) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.text(os.path.join(land, "one.csv")).rdd.getNumPartitions() > 10
        scan = scan_feed(spark, land, multiline=False)
        got = {(r.file_name, r.row_no): (r.sku, r.name) for r in scan.records.collect()}
        files = {r.file_name: r.records for r in scan.files.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert files == {"one.csv": 3000, "two.csv": 1000}
    assert len(got) == 4000
    assert all(got[("one.csv", i)][0] == f"s{i}" for i in range(1, 3001))
    assert all(got[("two.csv", i)] == (f"t{i}", f"m{i}") for i in range(1, 1001))


def test_failed_replace_keeps_old_table(spark, scratch):
    path = os.path.join(scratch, "t")
    create_table(spark.createDataFrame([(1,)], "x int"), path)
    bad = spark.range(3).select(F.assert_true(F.col("id") < 2).alias("x"))
    with pytest.raises(Exception):
        replace_table(spark, bad, path)
    assert [r.x for r in spark.read.parquet(path).collect()] == [1]


CAT = "sku string, name string, description string"


def test_null_safe_upsert_is_idempotent(spark):
    target = spark.createDataFrame([("a", "x", "1"), (None, "y", "2"), ("b", None, None)], CAT)
    source = spark.createDataFrame([("a", "x", "9"), (None, "y", None), ("c", "z", "3"), (None, None, "4")], CAT)
    once = upsert(target, source, null_safe=True)
    twice = upsert(once, source, null_safe=True)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert key_violations(once).count() == 0


def test_new_and_matched_rows_partition_the_feed(spark):
    target = spark.createDataFrame([("a", "x", "1"), ("a", "x", "2"), (None, "y", "3")], CAT)
    source = spark.createDataFrame([("a", "x", "n"), (None, "y", "m"), ("b", "z", "k"), ("a", None, "j")], CAT)
    n, m = new_rows(source, target), matched_rows(source, target)
    assert n.count() + m.count() == source.count()
    assert n.intersect(m).count() == 0
