"""Named catalog and feed queries over a folder of Parquet tables.

Each function takes ``(spark, root)`` where ``root`` holds ``feed_files``, ``product_feed``,
``product_updates`` and ``catalog_base`` as ``<name>.parquet``, and returns a DataFrame. Feed
records here are the stored rows of the feed files (raw field text); the CSV-reading jobs live
in :mod:`feedloom.plans.jobs`.

Feed order is file arrival (``arrived_at``), then file name, then record position; a later file
is one that arrived later (ties: larger file name).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.nulls import null_token_to_null, normalize_nulls
from feedloom.functions.text import file_stem
from feedloom.operators import aggregates, merge
from feedloom.operators.components import key_families
from feedloom.operators.dedup import DEFAULT_KEYS, duplicates_with_first, key_violations, pick_per_key
from feedloom.operators.feeds import quality_report

FEED_FIELDS = ("name", "sku", "description", "category")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def feed_records(spark: SparkSession, root: str, name: str = "product_feed") -> DataFrame:
    """Feed records with null markers as NULL and their file's name and arrival time."""
    files = table(spark, root, "feed_files").select("file_id", "file_name", "arrived_at")
    recs = table(spark, root, name)
    return recs.join(files, "file_id").select(
        "file_id", "file_name", "arrived_at", "row_no", *[null_token_to_null(F.col(c)).alias(c) for c in FEED_FIELDS]
    )


FEED_ORDER = ("arrived_at", "file_name", "row_no")


def _first_records(spark: SparkSession, root: str) -> DataFrame:
    recs = feed_records(spark, root).select("file_id", "file_name", "arrived_at", "row_no", "sku", "name", "description")
    return pick_per_key(recs, DEFAULT_KEYS, FEED_ORDER, ["file_id", "row_no", "description"])


def _latest_updates(spark: SparkSession, root: str) -> DataFrame:
    """One update record per key: from the latest file holding it, lowest position within it."""
    recs = feed_records(spark, root, "product_updates")
    return pick_per_key(
        recs, DEFAULT_KEYS, [F.col("arrived_at"), F.col("file_name"), -F.col("row_no")],
        ["file_id", "row_no", "description"], latest=True,
    )


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "catalog_base").select("sku", "name", "description")


def normalize_nulls_query(spark: SparkSession, root: str) -> DataFrame:
    """Feed records with textual null markers replaced by NULL."""
    return normalize_nulls(table(spark, root, "product_feed"), FEED_FIELDS).select(
        "file_id", "row_no", *FEED_FIELDS
    )


def source_stems(spark: SparkSession, root: str) -> DataFrame:
    """Each feed file's source name: its file name without the last extension."""
    return table(spark, root, "feed_files").select("file_id", file_stem(F.col("file_name")).alias("stem"))


def dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """The first record of each (sku, name) in feed order, NULL key parts equal."""
    return _first_records(spark, root).select("file_id", "row_no", "sku", "name", "description")


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every record repeating an earlier key in feed order, with the key's first record."""
    recs = feed_records(spark, root).select("file_id", "file_name", "arrived_at", "row_no", "sku", "name", "description")
    dups = duplicates_with_first(recs, DEFAULT_KEYS, FEED_ORDER, ["file_id", "row_no"])
    return dups.select("file_id", "row_no", "sku", "name", "description", "first_file_id", "first_row_no")


def dedup_latest_batch(spark: SparkSession, root: str) -> DataFrame:
    """One update record per key: the latest file wins, the first record inside it."""
    return _latest_updates(spark, root).select("file_id", "row_no", "sku", "name", "description")


def count_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Distinct products per name in the ingest feed (first record per key, then count)."""
    return aggregates.count_by(_first_records(spark, root), ["name"])


def count_by_sku(spark: SparkSession, root: str) -> DataFrame:
    """Stored catalog rows per sku: the aggregate with a caller-chosen grouping column."""
    return aggregates.count_by(_catalog(spark, root), "sku")


def count_rollup_name_sku(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows per (name, sku), per name and in total."""
    return aggregates.count_rollup(_catalog(spark, root), ["name", "sku"])


def top_names(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` names with the most stored rows."""
    return aggregates.top_by_count(_catalog(spark, root), "name", n).select(
        F.col("rank").cast("int").alias("rank"), "name", "no_of_products"
    )


def sku_shared_across_names(spark: SparkSession, root: str) -> DataFrame:
    """Skus carrying more than one product name."""
    return aggregates.shared_keys(_catalog(spark, root), "sku", "name")


def name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Stored names that differ only by blanks, case or Unicode composition."""
    return aggregates.name_variants(_catalog(spark, root), "name")


def sku_name_components(spark: SparkSession, root: str) -> DataFrame:
    """Families of (sku, name) keys linked by shared skus or names."""
    return key_families(_catalog(spark, root), "sku", "name")


def unique_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Complete (sku, name) keys held by more than one stored row."""
    return key_violations(_catalog(spark, root), DEFAULT_KEYS, "description")


def _update_source(spark: SparkSession, root: str) -> DataFrame:
    return feed_records(spark, root, "product_updates").select("file_id", "row_no", "sku", "name", "description")


def join_right_outer(spark: SparkSession, root: str) -> DataFrame:
    """Each update record with every stored row of its key, if any."""
    return merge.pair_with_stored(_update_source(spark, root), _catalog(spark, root))


def new_rows(spark: SparkSession, root: str) -> DataFrame:
    """Update records whose key the catalog lacks."""
    return merge.new_rows(_update_source(spark, root), _catalog(spark, root))


def matched_rows(spark: SparkSession, root: str) -> DataFrame:
    """Update records whose key is stored."""
    return merge.matched_rows(_update_source(spark, root), _catalog(spark, root))


def insert_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """The catalog plus the first ingest record of every key it lacks."""
    src = _first_records(spark, root).select("sku", "name", "description")
    return merge.insert_if_absent(_catalog(spark, root), src)


def update_matched(spark: SparkSession, root: str) -> DataFrame:
    """The catalog with descriptions of keys in the update feed overwritten."""
    src = _latest_updates(spark, root).select("sku", "name", "description")
    return merge.update_matched(_catalog(spark, root), src)


def upsert(spark: SparkSession, root: str) -> DataFrame:
    """The catalog after upserting the update feed."""
    src = _latest_updates(spark, root).select("sku", "name", "description")
    return merge.upsert(_catalog(spark, root), src)


def upsert_whole_row(spark: SparkSession, root: str) -> DataFrame:
    """The catalog with whole rows replaced by update records on key conflicts."""
    src = _latest_updates(spark, root).select("sku", "name", "description")
    return merge.upsert_whole_row(_catalog(spark, root), src)


def null_safe_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upsert where NULL key parts match NULL, so reapplying the feed changes nothing."""
    src = _latest_updates(spark, root).select("sku", "name", "description")
    return merge.upsert(_catalog(spark, root), src, null_safe=True)


def update_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Inserted keys and really changed stored rows of an upsert, with old and new values."""
    src = _latest_updates(spark, root).select("sku", "name", "description")
    return merge.change_log(_catalog(spark, root), src)


def _all_feed_records(spark: SparkSession, root: str) -> DataFrame:
    return feed_records(spark, root, "product_feed").unionByName(feed_records(spark, root, "product_updates"))


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed file: records, NULL fields, repeated keys, exact repeats, distinct names."""
    return quality_report(_all_feed_records(spark, root), "file_name")


def approx_distinct_names_by_file(spark: SparkSession, root: str, nominal_entries: int = 16384) -> DataFrame:
    """Estimated distinct names and skus per feed file, from mergeable theta sketches.

    A theta sketch is exact until it holds ``nominal_entries`` values and then keeps a relative
    standard error near ``1 / sqrt(nominal_entries)`` (about 0.8% at 16384, so a 5% error is
    more than six standard errors away).
    """
    lg = max(4, (nominal_entries - 1).bit_length())
    recs = _all_feed_records(spark, root)
    return recs.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.theta_sketch_estimate(F.theta_sketch_agg("name", lg)).alias("approx_names"),
        F.theta_sketch_estimate(F.theta_sketch_agg("sku", lg)).alias("approx_skus"),
    )


def update_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Keys that several update files set to different descriptions, and the file that wins.

    Only files an update job would apply count (the header has name, sku and description);
    inside a file the first record of a key counts. For every complete (sku, name) key carried
    by two or more such files with two or more distinct descriptions (NULL is a value), returns
    ``n_files``, ``n_values``, and the winning (latest) file and description.
    """
    files = table(spark, root, "feed_files").where(F.col("kind") == "update")
    header = F.split(F.col("header"), ",")
    valid = files.where(F.array_contains(header, "name") & F.array_contains(header, "sku")
                        & F.array_contains(header, "description")).select("file_id")
    recs = feed_records(spark, root, "product_updates").join(valid, "file_id", "left_semi").where(
        F.col("sku").isNotNull() & F.col("name").isNotNull())
    per_file = pick_per_key(recs, ["file_id", "sku", "name"], ["row_no"], ["file_name", "arrived_at", "description"])
    order = F.struct("arrived_at", "file_name", "description")
    return (
        per_file.groupBy("sku", "name")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            (F.count_distinct("description") + F.max(F.col("description").isNull().cast("int"))).alias("n_values"),
            F.max(order).alias("_w"),
        )
        .where((F.col("n_files") >= 2) & (F.col("n_values") >= 2))
        .select("sku", "name", "n_files", F.col("n_values").cast("long").alias("n_values"),
                F.col("_w.file_name").alias("winning_file"), F.col("_w.description").alias("winning_description"))
    )


def late_files_report(spark: SparkSession, root: str) -> DataFrame:
    """How late each feed file landed after its export, and whether a later export overtook it."""
    from feedloom.operators.feed_files import arrival_report

    return arrival_report(table(spark, root, "feed_files"))

