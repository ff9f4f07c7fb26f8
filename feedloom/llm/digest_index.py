"""Exact deduplication against a persistent index of text digests.

The index is a table with one row per distinct text ever kept: its SHA-256 digest and the id of the
document that stays. It is bucketed and sorted by digest. A new batch is reduced to one row per
digest first, so a text with any number of copies is one row in the sort-merge anti-join that finds
the new digests, and the index side of that join needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.session import fresh_dir


def open_index(spark: SparkSession, name: str, path: str, buckets: int = 64) -> str:
    """Register the index kept at ``path`` under ``name``; an unused folder becomes an empty index.

    ``buckets`` must stay the same for the life of an index. Choose it so that one bucket of the
    grown index fits a task, for instance 10,000 for 100 billion texts.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return name


def deduplicate(docs: DataFrame, index: str, buckets: int = 64) -> DataFrame:
    """Decide for each row of ``docs`` (``doc_id``, ``text``) whether it stays, and extend ``index``.

    Texts are equal when their characters are; NULL counts as empty. A text that the index knows
    keeps its earlier document. Of the rows with a new text, the one with the largest ``doc_id``
    stays (a NULL id only where there is no other), and of rows that repeat id and text just one.
    Running a batch again gives the same answer, since its own digests point to the same documents.

    Returns ``doc_id``, ``keep_id``, ``group_size`` (rows of this batch with the text), ``kept`` and
    ``text_sha256``. Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    where = fresh_dir(spark, "digests")
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")
    docs.select("doc_id", digest).groupBy("digest", "doc_id").agg(F.count("*").alias("copies")).write.parquet(where)
    rows = spark.read.parquet(where)

    texts = rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    new = texts.join(spark.table(index).hint("merge"), "digest", "left_anti").select("digest", "keep_id")
    new.repartition(buckets, "digest").sortWithinPartitions("digest").write.insertInto(index)

    decided = texts.drop("keep_id").join(spark.table(index).hint("merge"), "digest")
    copy = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")
    return (
        rows.join(decided, "digest")
        .select("digest", "doc_id", "keep_id", "group_size", copy)
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )
