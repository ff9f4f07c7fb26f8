"""Every description that a product ever had, rebuilt from the feed files alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.operators.dedup import DEFAULT_KEYS, pick_per_key

FILE_ORDER = ("arrived_at", "file_name", "file_id")


def value_history(records: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, value: str = "description") -> DataFrame:
    """One row for each key and unbroken period of one ``value``.

    ``records`` has ``keys``, ``value``, ``kind``, ``row_no`` and the columns of ``FILE_ORDER``. Inside a
    file the first record of a key counts. An ``ingest`` record sets the value of a key that is not
    stored yet, an ``update`` record sets that of any key, even to NULL. Keys with a NULL part are left out.

    Returns ``keys``, ``version`` (from 1), ``value``, ``file_id`` and ``valid_from`` of the file that began
    the period, and ``valid_to``, NULL for the current value. A key has one record per file at most by
    then, so all windows share one partitioning of bounded groups.
    """
    first = pick_per_key(records.na.drop(subset=list(keys)), ["file_id", *keys], ["row_no"], ["arrived_at", "file_name", "kind", value])
    files = Window.partitionBy(*keys).orderBy(*FILE_ORDER)
    inserts = F.row_number().over(files) == 1
    settings = first.withColumn("_inserts", inserts).where("_inserts OR kind = 'update'")
    same = F.lag(value).over(files).eqNullSafe(F.col(value))
    periods = settings.withColumn("_same", same & ~F.col("_inserts")).where("NOT _same")
    return periods.select(
        *keys,
        F.row_number().over(files).cast("long").alias("version"),
        value,
        "file_id",
        F.col("arrived_at").alias("valid_from"),
        F.lead("arrived_at").over(files).alias("valid_to"),
    )


def count_changes(records: DataFrame, stored: DataFrame, key: str = "sku", group: str = "name") -> tuple[DataFrame, DataFrame]:
    """How each file changes the number of keys per value of ``group``.

    ``records`` is as for :func:`value_history`, with ``header``, an array; ``stored`` holds ``key`` and
    ``group`` of the keys known before. All ``ingest`` files come first, then all ``update`` files. Inside
    a file the last record of a key counts. It adds a key not stored yet; a stored key changes its
    ``group`` only by an ``update`` record whose file has that column, even to NULL, which is a value too.

    Returns the changes that aren't 0 (``file_id``, ``group``, ``change`` and ``total``, their sum so
    far), and the keys that the files add or change, with their new ``group``.
    """
    kind = F.array_position(F.array(F.lit("ingest"), F.lit("update")), F.col("kind"))
    order = F.struct(kind.alias("kind"), "arrived_at", "file_name", "file_id")
    sets = F.array_contains("header", group) & (F.col("kind") == "update")
    records = records.where(F.col(key).isNotNull()).select(key, group, "row_no", order.alias("file"), sets.alias("sets"))
    last = pick_per_key(records, ["file", key], ["row_no"], [group, "sets"], latest=True)
    known = stored.select(F.lit(None).cast(last.schema["file"].dataType).alias("file"), key, group, F.lit(False).alias("sets"))
    files = Window.partitionBy(key).orderBy("file")  # what is stored comes first
    moves = last.select("file", key, group, "sets").unionByName(known).withColumn("first", F.row_number().over(files) == 1).where("first OR sets")
    moves = moves.withColumn("before", F.lag(group).over(files)).withColumn("latest", F.lead("file").over(files).isNull())
    settled = moves.where("latest AND file IS NOT NULL").select(key, group)
    moves = moves.where(F.col("file").isNotNull() & (F.col("first") | ~F.col("before").eqNullSafe(F.col(group))))
    added = F.struct(F.col(group).alias(group), F.lit(1).alias("change"))
    removed = F.when(~F.col("first"), F.struct(F.col("before").alias(group), F.lit(-1).alias("change")))
    changes = moves.select("file", F.inline(F.filter(F.array(added, removed), lambda x: x.isNotNull())))
    changes = changes.groupBy("file", group).agg(F.sum("change").alias("change")).where("change <> 0")
    total = F.sum("change").over(Window.partitionBy(group).orderBy("file"))
    return changes.select("file.file_id", group, "change", total.alias("total")), settled
