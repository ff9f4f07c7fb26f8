"""Feed-level operators: file checks, per-file deduplication and the effect of applying files.

A feed is a set of files applied in order of arrival (then file name); inside a file, the
record with the lowest position wins among records sharing a key. Applying files one by one
has a closed form, so the jobs compute the final result in one set-based pass instead of a
loop of small jobs:

* insert-only load (ingest): a key with no NULL part is inserted once, by the first file holding
  it, unless the table already has it; a kept record whose key has a NULL part never matches, so
  every file inserts it again.
* upsert (update): a stored key takes the value from the last file holding it; a new key is
  inserted once with that value; NULL-part keys are inserted by every file.
* with ``null_safe`` matching, NULL equals NULL and NULL-part keys behave like any other key.

``batch`` columns (file, optional chunk) generalise "file" to chunks of a file applied in order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.nulls import NULL_TOKENS, null_token_to_null
from feedloom.functions.text import file_stem
from feedloom.operators.dedup import DEFAULT_KEYS, mark_first, pick_per_key, split_marked
from feedloom.operators.merge import matched_rows, new_rows, overwrite, upsert, with_incoming

REQUIRED_COLUMNS: tuple[str, ...] = ("name", "sku", "description")


def any_null(keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = F.col(k).isNull()
        cond = c if cond is None else cond | c
    return cond


def classify_files(files: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Add ``missing``, ``extra`` and ``status`` to a table of files with ``header`` and ``records``.

    ``missing``: required columns absent from the header, in the order of ``required``;
    ``extra``: other header columns in header order; both comma-joined, empty text if none.
    ``status``: ``invalid`` if anything is missing, else ``empty`` without records, else ``ok``.
    """
    req = F.array(*[F.lit(c) for c in required])
    missing = F.array_join(F.filter(req, lambda c: ~F.array_contains(F.col("header"), c)), ",")
    extra = F.array_join(F.filter(F.col("header"), lambda c: (c != "") & ~F.array_contains(req, c)), ",")
    return files.withColumn("missing", missing).withColumn("extra", extra).withColumn(
        "status",
        F.when(F.col("missing") != "", "invalid").when(F.col("records") == 0, "empty").otherwise("ok"),
    )


def prepare_records(records: DataFrame, files: DataFrame, file_col: str = "file_name",
                    columns: Sequence[str] = ("name", "sku", "description"),
                    chunk_size: int | None = None, tokens: Sequence[str] = NULL_TOKENS,
                    optional: Sequence[str] = ()) -> DataFrame:
    """Records of valid files with null markers as NULL and the feed order attached.

    ``files`` needs ``file_col``, ``arrived_at`` and ``status``. Adds ``arrived_at`` and ``chunk``
    (position block of ``chunk_size`` records, 0 when files are not chunked), and for each column in
    ``optional`` whether the file has it, as ``has_<column>``.
    """
    has = [F.array_contains("header", c).alias(f"has_{c}") for c in optional]
    ok = files.where(F.col("status") != "invalid").select(file_col, "arrived_at", *has)
    chunk = F.lit(0).cast("long") if not chunk_size else F.floor((F.col("row_no") - 1) / F.lit(chunk_size)).cast("long")
    return records.join(ok, file_col).select(
        file_col,
        "arrived_at",
        chunk.alias("chunk"),
        "row_no",
        *[null_token_to_null(F.col(c), tokens).alias(c) for c in columns],
        *[f"has_{c}" for c in optional],
    )


def split_per_batch(records: DataFrame, file_col: str = "file_name",
                    keys: Sequence[str] = DEFAULT_KEYS, keep: str | None = "first") -> tuple[DataFrame, DataFrame]:
    """(kept, rejected) records of :func:`mark_repeats`."""
    return split_marked(mark_repeats(records, file_col, keys, keep))


def mark_repeats(records: DataFrame, file_col: str = "file_name",
                 keys: Sequence[str] = DEFAULT_KEYS, keep: str | None = "first") -> DataFrame:
    """The records with ``_stays``: per file and chunk, one record of each key stays.

    ``keep`` says which: the ``first`` or the ``last`` by position. With None nothing is rejected,
    and a complete key that repeats inside a file and chunk raises ValueError.
    """
    batch_keys = [file_col, "chunk", *keys]
    if keep is None:
        if twice := records.where(~any_null(keys)).groupBy(*batch_keys).count().where("count > 1").first():
            raise ValueError(f"{twice[file_col]} holds the key {[twice[k] for k in keys]} {twice['count']} times")
        return records.withColumn("_stays", F.lit(True))
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first', 'last' or None")
    return mark_first(records, batch_keys, ["row_no"], [file_col, "row_no"], latest=keep == "last")


def batch_order(file_col: str = "file_name") -> list[str]:
    return ["arrived_at", file_col, "chunk"]


def inserted_by_ingest(catalog: DataFrame, kept: DataFrame, file_col: str = "file_name",
                       keys: Sequence[str] = DEFAULT_KEYS, null_safe: bool = False) -> DataFrame:
    """Kept records an in-order insert-only load adds to ``catalog``.

    Returns the kept records' columns (file, position, keys, value).
    """
    cols = kept.columns
    order = [*batch_order(file_col), "row_no"]
    if null_safe:
        firsts = pick_per_key(kept, keys, order, [c for c in cols if c not in keys]).select(*cols)
        return new_rows(firsts, catalog, keys, null_safe=True)
    complete = kept.where(~any_null(keys))
    firsts = pick_per_key(complete, keys, order, [c for c in cols if c not in keys]).select(*cols)
    return new_rows(firsts, catalog, keys).unionByName(kept.where(any_null(keys)))


def latest_per_key(kept: DataFrame, file_col: str = "file_name", keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """The record of the last batch holding each key (NULL key parts equal)."""
    cols = kept.columns
    return pick_per_key(kept, keys, batch_order(file_col), [c for c in cols if c not in keys], latest=True).select(*cols)


def apply_updates(catalog: DataFrame, kept: DataFrame, file_col: str = "file_name",
                  keys: Sequence[str] = DEFAULT_KEYS, value: str = "description",
                  null_safe: bool = False) -> DataFrame:
    """The catalog after applying the kept records batch by batch as upserts."""
    latest = final_updates(kept, catalog.columns, file_col, keys, null_safe)
    updated = upsert(catalog, latest, keys, [value], null_safe)
    return updated if null_safe else updated.unionByName(kept.where(any_null(keys)).select(*catalog.columns))


def final_updates(kept: DataFrame, columns: Sequence[str], file_col: str = "file_name",
                  keys: Sequence[str] = DEFAULT_KEYS, null_safe: bool = False) -> DataFrame:
    """What the kept records leave in each key that can match a stored one: ``columns`` of its last batch."""
    return latest_per_key(kept if null_safe else kept.where(~any_null(keys)), file_col, keys).select(*columns)


def updates_and_counts(files: DataFrame, catalog: DataFrame, kept: DataFrame, rejected: DataFrame,
                       file_col: str = "file_name", keys: Sequence[str] = DEFAULT_KEYS, value: str = "description",
                       null_safe: bool = False) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """Results of :func:`apply_updates` and :func:`update_counts` from one join of the catalog with the feed.

    The third item lists the frames that are kept for both; unpersist them once both are written.
    """
    latest = final_updates(kept, catalog.columns, file_col, keys, null_safe).persist()
    paired = with_incoming(catalog, latest, keys, [value], null_safe).persist()
    touched = paired.where("_hit").select(*catalog.columns)
    updated = overwrite(paired, catalog.columns, [value]).unionByName(new_rows(latest, touched, keys, null_safe))
    if not null_safe:
        updated = updated.unionByName(kept.where(any_null(keys)).select(*catalog.columns))
    return updated, update_counts(files, touched, kept, rejected, file_col, keys, value, null_safe), [paired, latest]


def ingest_counts(files: DataFrame, rejected: DataFrame, inserted: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Per file: status, rows_read, rows_rejected, rows_inserted."""
    rej = rejected.groupBy(file_col).agg(F.count(F.lit(1)).alias("rows_rejected"))
    ins = inserted.groupBy(file_col).agg(F.count(F.lit(1)).alias("rows_inserted"))
    st = F.when(F.col("status") == "ok", "loaded").otherwise(F.col("status"))
    return files.join(rej, file_col, "left").join(ins, file_col, "left").select(
        file_col,
        st.alias("status"),
        F.col("records").alias("rows_read"),
        F.coalesce("rows_rejected", F.lit(0)).alias("rows_rejected"),
        F.coalesce("rows_inserted", F.lit(0)).alias("rows_inserted"),
    )


def update_counts(files: DataFrame, catalog: DataFrame, kept: DataFrame, rejected: DataFrame,
                  file_col: str = "file_name", keys: Sequence[str] = DEFAULT_KEYS,
                  value: str = "description", null_safe: bool = False) -> DataFrame:
    """Per file: status, rows_read, rows_rejected, rows_inserted, rows_matched, rows_changed.

    A kept record with a complete key (any key if ``null_safe``) matches when the catalog holds its key or an earlier batch
    inserted it; it changes something when its value differs from a matched stored value (the
    previous batch's value, else any of the catalog's values for the key).
    """
    partial = F.lit(False) if null_safe else any_null(keys)
    touched = matched_rows(catalog.where(~partial), kept, keys, null_safe)  # a small feed leaves most of the catalog alone
    stored = touched.groupBy(*[F.col(k).alias(f"_key_{k}") for k in keys]).agg(
        F.lit(True).alias("_in_catalog"),
        F.max(F.col(value).isNull()).alias("_has_null"),
        F.max(F.col(value).isNotNull()).alias("_has_text"),
        F.min(value).alias("_lo"),
        F.max(value).alias("_hi"),
    )
    # without null_safe all keys are complete, and plain equality keeps the partitioning of the window below
    pairs = [(F.col(k), F.col(f"_key_{k}")) for k in keys]
    same_key = reduce(and_, [a.eqNullSafe(b) if null_safe else a == b for a, b in pairs])
    complete = kept.where(~partial)
    w = Window.partitionBy(*keys).orderBy(*batch_order(file_col))
    seq = complete.select(
        file_col, *keys, value,
        F.lag(F.lit(True)).over(w).alias("_seen"),
        F.lag(F.col(value)).over(w).alias("_prev"),
    ).join(stored, same_key, "left")
    v = F.col(value)
    all_equal = F.when(v.isNull(), ~F.col("_has_text")).otherwise(
        ~F.col("_has_null") & (F.col("_lo") == v) & (F.col("_hi") == v)
    )
    matched = F.col("_seen").isNotNull() | F.col("_in_catalog").isNotNull()
    changed = F.when(F.col("_seen").isNotNull(), ~F.col("_prev").eqNullSafe(v)).otherwise(~all_equal)
    per_record = seq.select(file_col, matched.alias("_m"), (matched & changed).alias("_c"))
    complete_counts = per_record.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("_k"),
        F.count_if(F.col("_m")).alias("rows_matched"),
        F.count_if(F.col("_c")).alias("rows_changed"),
    )
    partial_counts = kept.where(partial).groupBy(file_col).agg(F.count(F.lit(1)).alias("_np"))
    rej = rejected.groupBy(file_col).agg(F.count(F.lit(1)).alias("rows_rejected"))
    zero = F.lit(0).cast("long")
    st = F.when(F.col("status") == "ok", "loaded").otherwise(F.col("status"))
    return (
        files.join(rej, file_col, "left")
        .join(complete_counts, file_col, "left")
        .join(partial_counts, file_col, "left")
        .select(
            file_col,
            st.alias("status"),
            F.col("records").alias("rows_read"),
            F.coalesce("rows_rejected", zero).alias("rows_rejected"),
            (F.coalesce("_k", zero) - F.coalesce("rows_matched", zero) + F.coalesce("_np", zero)).alias("rows_inserted"),
            F.coalesce("rows_matched", zero).alias("rows_matched"),
            F.coalesce("rows_changed", zero).alias("rows_changed"),
        )
    )


def fold_columns(catalog: DataFrame, kept: DataFrame, keys: Sequence[str], columns: Sequence[str],
                 file_col: str = "file_name") -> DataFrame:
    """The catalog after upserts by files that may lack some of ``columns``.

    Each column takes the value of the last file that has it (``has_<column>``), even NULL. A new key has
    NULL in columns that no file gave it. ``kept`` has complete keys, once in a file.
    """
    def last(c: str) -> Column:
        return F.max(F.when(F.col(f"has_{c}"), F.struct(*batch_order(file_col), c))).alias(f"_new_{c}")

    folded = kept.groupBy(*keys).agg(*[last(c) for c in columns])
    merged = catalog.join(folded, list(keys), "full")
    values = {c: F.when(F.col(f"_new_{c}").isNotNull(), F.col(f"_new_{c}.{c}")).otherwise(F.col(c)).alias(c) for c in columns}
    return merged.select(*[values.get(c, c) for c in catalog.columns])


def fold_counts(files: DataFrame, catalog: DataFrame, kept: DataFrame, rejected: DataFrame, keys: Sequence[str],
                columns: Sequence[str], file_col: str = "file_name") -> DataFrame:
    """Per file what :func:`fold_columns` does, as in :func:`update_counts`.

    A record changes something if one of its file's columns differs from what the key had before.
    """
    stored = catalog.groupBy(*keys).agg(F.first(F.struct(*columns)).alias("_stored"))
    seen = kept.join(stored, list(keys), "left")
    earlier = Window.partitionBy(*keys).orderBy(*batch_order(file_col)).rowsBetween(Window.unboundedPreceding, -1)
    changed = F.lit(False)
    for c in columns:
        before = F.last(F.when(F.col(f"has_{c}"), F.struct(c)), ignorenulls=True).over(earlier)
        value = F.when(before.isNotNull(), before[c]).otherwise(F.col(f"_stored.{c}"))
        changed = changed | (F.col(f"has_{c}") & ~value.eqNullSafe(F.col(c)))
    matched = F.col("_stored").isNotNull() | (F.count("*").over(earlier) > 0)
    records = seen.select(file_col, matched.alias("_matched"), (matched & changed).alias("_changed"))
    done = records.groupBy(file_col).agg(
        F.count_if(~F.col("_matched")).alias("rows_inserted"),
        F.count_if("_matched").alias("rows_matched"),
        F.count_if("_changed").alias("rows_changed"),
    )
    out = rejected.groupBy(file_col).agg(F.count("*").alias("rows_rejected"))
    status = F.when(F.col("status") == "ok", "loaded").otherwise(F.col("status")).alias("status")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("rows_rejected", "rows_inserted", "rows_matched", "rows_changed")]
    return files.join(out, file_col, "left").join(done, file_col, "left").select(
        file_col, status, F.col("records").alias("rows_read"), *counts)


def quality_report(records: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Per file with records: counts of records, NULL fields, repeated keys and exact repeats.

    Repeats are counted as records minus distinct values per file, which needs no ordering and
    no window; ``records`` must already have null markers replaced.
    """
    fields = ["name", "sku", "description", "category"]
    base = records.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("name").isNull()).alias("null_names"),
        F.count_if(F.col("sku").isNull()).alias("null_skus"),
        F.count_if(F.col("description").isNull()).alias("null_descriptions"),
    )
    keys = records.groupBy(file_col, "sku", "name").agg(F.count(F.lit(1)).alias("_n")).groupBy(file_col).agg(
        F.sum(F.col("_n") - 1).alias("repeated_keys"),
        F.count(F.col("name")).alias("_named_keys"),
    )
    names = records.where(F.col("name").isNotNull()).groupBy(file_col, "name").agg(F.lit(1).alias("_x")).groupBy(
        file_col).agg(F.count(F.lit(1)).alias("distinct_names"))
    exact = records.groupBy(file_col, *fields).agg(F.count(F.lit(1)).alias("_n")).groupBy(file_col).agg(
        F.sum(F.col("_n") - 1).alias("exact_repeats")
    )
    return (
        base.join(keys, file_col)
        .join(exact, file_col)
        .join(names, file_col, "left")
        .select(
            file_col, "records", "null_names", "null_skus", "null_descriptions",
            F.col("repeated_keys").cast("long").alias("repeated_keys"),
            F.col("exact_repeats").cast("long").alias("exact_repeats"),
            F.coalesce("distinct_names", F.lit(0).cast("long")).alias("distinct_names"),
        )
    )


def rejects_for_dump(rejected: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Rejected records labelled with their source (the file stem) for the reject dump."""
    return rejected.select(file_stem(F.col(file_col)).alias("source"), *[c for c in rejected.columns if c != file_col])
