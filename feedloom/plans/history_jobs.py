"""Jobs that keep tables current from the records of feed files, and take a file back out.

Records come with their file (see :func:`feedloom.operators.history.value_history`). The tables are
split by key, and a run rewrites only the parts in which something changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedloom.operators.dedup import DEFAULT_KEYS
from feedloom.operators.history import count_changes, value_history
from feedloom.session import path_exists
from feedloom.sources.parts import read_parts, settle_parts, stage_parts, touched_parts
from feedloom.sources.tables import append_table, create_table, new_run_id


def build_catalog(records: DataFrame, path: str, keys: Sequence[str] = DEFAULT_KEYS, value: str = "description") -> None:
    """Write the catalog that all files leave as a new table, split by key."""
    current = value_history(records, keys, value).where("valid_to IS NULL").select(*keys, value)
    stage_parts(current, path, keys, new_run_id())
    settle_parts(records.sparkSession, path)


def roll_back_file(records: DataFrame, path: str, file_id: int, keys: Sequence[str] = DEFAULT_KEYS, value: str = "description") -> DataFrame:
    """Take a file back out of the catalog at ``path``, as if it had never been loaded.

    ``records`` are those of all files that the catalog was built from. Only products of this file are
    computed again, and only parts with a product that differs are written. A second run finds nothing
    to change. Returns the products that differ: ``keys``, ``change`` (``removed`` or ``restored``),
    ``old_<value>`` and ``new_<value>``.
    """
    spark, run_id = records.sparkSession, new_run_id()
    settle_parts(spark, path)
    fields = StructType([f for f in records.schema if f.name in (*keys, value)])
    touched = records.where(F.col("file_id") == file_id).na.drop(subset=list(keys)).select(*keys).distinct()
    others = records.where(F.col("file_id") != file_id).join(touched, list(keys), "left_semi")
    # a product without a version has NULL in all of these
    right = value_history(others, keys, value).where("valid_to IS NULL").select(*keys, F.col(value).alias("new"), F.lit(True).alias("stays"))
    stored = read_parts(spark, path, fields, touched_parts(touched, keys)).select(*keys, F.col(value).alias("old"))
    both = stored.join(touched, list(keys), "left_semi").join(right, list(keys), "left")
    differs = both.where("stays IS NULL OR NOT old <=> new")
    change = F.when(F.col("stays"), "restored").otherwise("removed").alias("change")
    log = f"{path}_rollbacks/run={run_id}"
    create_table(differs.select(*keys, change, F.col("old").alias(f"old_{value}"), F.col("new").alias(f"new_{value}")), log)

    changed = spark.read.parquet(log)
    names = touched_parts(changed, keys)
    if names:
        fixed = changed.select(*keys, "change", F.col(f"new_{value}").alias("new"))
        whole = read_parts(spark, path, fields, names).join(fixed, list(keys), "left").where("change IS NULL OR change = 'restored'")
        rows = whole.select(*keys, F.when(F.col("change").isNull(), F.col(value)).otherwise(F.col("new")).alias(value))
        stage_parts(rows, path, keys, run_id)
        settle_parts(spark, path)
    return changed


def refresh_counts(records: DataFrame, path: str, key: str = "sku", group: str = "name") -> None:
    """Apply files to the number of products per ``group`` at ``path``; a file applied before is skipped.

    Reads and writes only the parts of the counts, and of the products in ``<path>_products``, that the
    files change. Each change of a count is logged in ``<path>_changes``, and the files in
    ``<path>_applied``, which decides that a run counts.
    """
    spark, run_id, counts = records.sparkSession, new_run_id(), "no_of_products"
    log, products = f"{path}_applied", f"{path}_products"
    done = spark.read.parquet(log).select("file_id", "run_id") if path_exists(spark, log) else None
    runs = {row[0] for row in done.select("run_id").distinct().collect()} if done else set()
    for table in (path, products):
        settle_parts(spark, table, runs)
    if done:
        records = records.join(done, "file_id", "left_anti")
    kinds = {f.name: f for f in records.schema}
    product, count = StructType([kinds[key], kinds[group]]), StructType([kinds[group]]).add(counts, "long")

    stored = read_parts(spark, products, product, touched_parts(records.select(key), [key]), runs)
    changes, settled = count_changes(records, stored, key, group)
    staged = f"{path}.changes-{run_id}"
    changes.write.parquet(staged)
    changes = spark.read.parquet(staged)
    before = read_parts(spark, path, count, touched_parts(changes.select(group), [group]), runs)
    known = before.select(F.col(group).alias("_group"), F.col(counts).alias("_before"))
    logged = changes.join(known, F.col(group).eqNullSafe(F.col("_group")), "left").withColumn(
        counts, F.col("total") + F.coalesce("_before", F.lit(0)))
    create_table(logged.select("file_id", group, "change", counts), f"{path}_changes/run={run_id}")

    sums = changes.groupBy(group).agg(F.sum("change").alias(counts))
    stage_parts(before.unionByName(sums).groupBy(group).agg(F.sum(counts).alias(counts)), path, [group], run_id)
    same = stored.join(settled.select(key), key, "left_anti")
    stage_parts(same.unionByName(settled), products, [key], run_id)
    append_table(records.select("file_id").distinct().withColumn("run_id", F.lit(run_id)).coalesce(1), log)
    for table in (path, products):
        settle_parts(spark, table, [run_id])


def read_count_changes(spark: SparkSession, path: str) -> DataFrame:
    """The logged changes of all runs that count."""
    runs = spark.read.parquet(f"{path}_applied").select(F.col("run_id").alias("run")).distinct()
    return spark.read.parquet(f"{path}_changes").join(runs, "run", "left_semi").drop("run")
