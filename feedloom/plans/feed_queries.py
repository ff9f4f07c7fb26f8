"""Named queries over the whole history of feed files, ingests and updates in one order.

Each function takes ``(spark, root)`` where ``root`` holds ``feed_files``, ``product_feed`` and
``product_updates`` as ``<name>.parquet``, and writes what it builds as a table of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.nulls import null_token_to_null
from feedloom.operators.history import value_history
from feedloom.plans import history_jobs, product_ids
from feedloom.plans.catalog_queries import table
from feedloom.session import fresh_dir
from feedloom.sources.tables import create_table


def file_records(spark: SparkSession, root: str, required: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Records of all files whose header has the ``required`` columns, null markers as NULL.

    Adds the file's ``kind``, ``file_name``, ``arrived_at`` and ``header`` (an array).
    """
    files = table(spark, root, "feed_files").select("file_id", "kind", "file_name", "arrived_at", F.split("header", ",").alias("header"))
    for name in required:
        files = files.where(F.array_contains("header", name))

    def records(name: str, kind: str) -> DataFrame:
        fields = [null_token_to_null(F.col(c)).alias(c) for c in columns]
        return table(spark, root, name).select("file_id", "row_no", *fields).join(files.where(F.col("kind") == kind), "file_id")

    return records("product_feed", "ingest").unionByName(records("product_updates", "update"))


def catalog_history_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Every description that a product ever had, and when; the current catalog has no ``valid_to``."""
    columns = ("sku", "name", "description")
    path = fresh_dir(spark, "catalog-history")
    create_table(value_history(file_records(spark, root, columns, columns)), path)
    return spark.read.parquet(path)


def product_count_changes(spark: SparkSession, root: str) -> DataFrame:
    """How each feed file changed the number of products per name, products being told apart by sku.

    Keeps the counts as a table and applies the files to it, then reads the log of changes.
    """
    path = fresh_dir(spark, "product-counts")
    history_jobs.refresh_counts(file_records(spark, root, ["sku"], ["sku", "name"]), path)
    return history_jobs.read_count_changes(spark, path)


def feed_file_rollback(spark: SparkSession, root: str, file_id: int | None = None) -> DataFrame:
    """Products that change when an update file is taken back out of the catalog.

    By default that is the valid update file with the most records.
    """
    columns = ("sku", "name", "description")
    records = file_records(spark, root, columns, columns)
    if file_id is None:
        sizes = records.where("kind = 'update'").groupBy("file_id").agg(F.count_distinct("row_no").alias("records"))
        largest = sizes.orderBy(F.desc("records"), "file_id").first()
        file_id = largest["file_id"] if largest else -1
    path = fresh_dir(spark, "catalog-by-key")
    history_jobs.build_catalog(records, path)
    return history_jobs.roll_back_file(records, path, file_id)


def product_id_registry(spark: SparkSession, root: str) -> DataFrame:
    """A permanent number for every product: first those of the stored catalog, then new ones as files bring them."""
    path, keys = fresh_dir(spark, "product-ids"), ["sku", "name"]
    stored = table(spark, root, "catalog_base").select(*keys).dropna().distinct()
    product_ids.number_products(spark, stored.withColumn("first_file_id", F.lit(None).cast("long")), path, keys)
    register_files(spark, file_records(spark, root, keys, keys), path)
    return product_ids.read_product_ids(spark, path)


def register_files(spark: SparkSession, records: DataFrame, path: str) -> None:
    """Number the products that are new in these :func:`file_records`, in the order of their first record."""
    seen = F.min(F.struct("arrived_at", "file_name", "file_id", "row_no")).alias("seen")
    first = records.dropna(subset=["sku", "name"]).groupBy("sku", "name").agg(seen)
    product_ids.number_products(spark, first.withColumn("first_file_id", F.col("seen.file_id")), path, ["seen", "sku", "name"])
