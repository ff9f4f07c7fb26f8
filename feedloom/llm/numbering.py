"""Numbering the rows of a table within groups, without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.session import fresh_dir


def running_totals(rows: DataFrame, groups: Sequence[str], order: Sequence[str], amount: str | None = None) -> DataFrame:
    """Add ``before`` and ``whole``: the sum of ``amount`` over the earlier rows and over all rows of the group.

    Without ``amount`` rows are counted, so ``before`` is a rank from 0. The rows are written sorted
    over the whole table, in as many parts as Spark makes; only the totals of the parts are ordered
    in one place. ``groups`` must not be NULL. Give narrow rows that are cheap to read twice.
    """
    spark, keys = rows.sparkSession, [*groups, "_part"]
    path = fresh_dir(spark, "ordered")
    size = F.col(amount) if amount else F.lit(1)
    placed = rows.repartitionByRange(*groups, *order).sortWithinPartitions(*groups, *order)
    placed.select("*", size.cast("long").alias("_size"), F.spark_partition_id().alias("_part"),
                  F.monotonically_increasing_id().alias("_at")).write.parquet(path)
    placed = spark.read.parquet(path)
    group = Window.partitionBy(*groups)
    parts = placed.groupBy(*keys).agg(F.sum("_size").alias("_sum"))
    parts = parts.select(*keys, _earlier("_sum", group.orderBy("_part")).alias("_earlier"), F.sum("_sum").over(group).alias("whole"))
    inside = _earlier("_size", Window.partitionBy(*keys).orderBy("_at"))
    placed = placed.select(*rows.columns, "_part", inside.alias("_inside"))
    return placed.join(parts, keys).select(*rows.columns, (F.col("_earlier") + F.col("_inside")).alias("before"), "whole")


def _earlier(size: str, order: Window):
    return F.coalesce(F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
