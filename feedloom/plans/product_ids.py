"""Permanent product numbers, kept as a table that only grows.

The registry at ``path`` has ``sku``, ``name``, ``product_id`` and ``first_file_id``, in one folder
for each run. A run is written aside and moved in by one rename, so a stopped run leaves nothing
behind that counts, and can be started again. Run one at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.session import fresh_dir, names_beside, rename_path
from feedloom.sources.tables import create_table, new_run_id

_SCHEMA = "sku string, name string, product_id long, first_file_id long"
_PLACE_BITS = 33  # bits of monotonically_increasing_id that count rows inside a partition


def read_product_ids(spark: SparkSession, path: str) -> DataFrame:
    """All numbers given so far; none if no run has finished."""
    runs = [f"{path}/{name}" for name in names_beside(spark, f"{path}/x") if name.startswith("run-")]
    return spark.read.schema(_SCHEMA).parquet(*runs) if runs else spark.createDataFrame([], _SCHEMA)


def number_products(spark: SparkSession, products: DataFrame, path: str, order: Sequence[str]) -> None:
    """Give the ``products`` that the registry lacks the next numbers, in ascending ``order``.

    ``products`` has one row for each complete key, with ``first_file_id`` and the columns of
    ``order``, which must tell all rows apart. Numbers given before stay, and none is left out. The
    new products are sorted over all tasks; only the row counts of the partitions come together.
    """
    known = read_product_ids(spark, path)
    last = known.agg(F.coalesce(F.max("product_id"), F.lit(0))).first()[0]
    new = products.join(known.select("sku", "name"), ["sku", "name"], "left_anti")
    new = new.repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_path = fresh_dir(spark, "new-products")
    new.select("sku", "name", "first_file_id", F.monotonically_increasing_id().alias("at")).write.parquet(sorted_path)

    new = spark.read.parquet(sorted_path).withColumn("part", F.shiftright("at", _PLACE_BITS))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = new.groupBy("part").agg(F.count("*").alias("rows"))
    parts = parts.select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("earlier"))
    place = F.col("at").bitwiseAND((1 << _PLACE_BITS) - 1)
    numbered = new.join(parts, "part").select("sku", "name", (place + F.col("earlier") + last + 1).alias("product_id"), "first_file_id")

    run = new_run_id()
    create_table(numbered, f"{path}/.next-{run}")
    rename_path(spark, f"{path}/.next-{run}", f"{path}/run-{run}")
