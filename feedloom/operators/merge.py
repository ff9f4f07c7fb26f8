"""Keyed merges of an incoming feed into a stored table.

All functions are pure: they take the stored rows (``target``) and the incoming rows
(``source``) and return DataFrames; writing is the caller's job. Keys match by plain equality
unless ``null_safe`` is set: then NULL equals NULL, which makes replays of the same feed
idempotent. Under plain equality a key with a NULL part never matches, as in SQL.

Join shapes. The stored table is the large side. Every merge is written so that the source can
be the build side of a hash join (left outer, left semi, left anti from the target's or the
source's side), which lets Spark broadcast a small feed after checking its size
(``spark.sql.autoBroadcastJoinThreshold``, re-checked at runtime by adaptive execution) and
fall back to a sort-merge join otherwise; adaptive skew handling splits hot keys of the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.operators.dedup import DEFAULT_KEYS


def project_to_target(source: DataFrame, target_columns: Sequence[str]) -> DataFrame:
    """The target's columns of ``source``, by name: any order works, extra columns are dropped and
    a missing one is an error."""
    missing = [c for c in target_columns if c not in source.columns]
    if missing:
        raise ValueError(f"source lacks target column(s) {missing}")
    return source.select(*target_columns)


def rows_with_null_keys(df: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Rows whose key columns are all NULL (after an outer join: the unmatched rows)."""
    cond = None
    for k in keys:
        c = F.col(k).isNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows in which every column is non-NULL (a whole-row ``IS NOT NULL`` test)."""
    return df.na.drop(how="any")


def key_condition(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool = False) -> Column:
    """Join condition on ``keys``: plain equality, or NULL-equals-NULL when ``null_safe``."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k]
        cond = c if cond is None else cond & c
    return cond


def pair_with_stored(source: DataFrame, target: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                     value: str = "description") -> DataFrame:
    """Each incoming row with every stored row of its key (right outer join from the target).

    Adds ``stored_<value>`` and ``matched``; an unmatched row appears once with ``matched``
    false, a row matching several stored rows once per stored row.
    """
    t = target.select(*[F.col(k).alias(f"_t_{k}") for k in keys], F.col(value).alias(f"stored_{value}"))
    cond = None
    for k in keys:
        c = source[k] == t[f"_t_{k}"]
        cond = c if cond is None else cond & c
    return source.join(t, cond, "left").select(
        *source.columns, F.col(f"stored_{value}"), F.col(f"_t_{keys[0]}").isNotNull().alias("matched")
    )


def new_rows(source: DataFrame, target: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
             null_safe: bool = False) -> DataFrame:
    """Incoming rows whose key is not stored (anti-join)."""
    t = target.select(*keys)
    return source.join(t, key_condition(source, t, keys, null_safe), "left_anti")


def matched_rows(source: DataFrame, target: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                 null_safe: bool = False) -> DataFrame:
    """Incoming rows whose key is stored, once each however many stored rows match (semi-join)."""
    t = target.select(*keys)
    return source.join(t, key_condition(source, t, keys, null_safe), "left_semi")


def insert_if_absent(target: DataFrame, source: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                     null_safe: bool = False) -> DataFrame:
    """Stored rows unchanged plus the incoming rows with a new key."""
    fresh = new_rows(source.select(*target.columns), target, keys, null_safe)
    return target.unionByName(fresh)


def update_matched(target: DataFrame, source: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                   columns: Sequence[str] = ("description",), null_safe: bool = False) -> DataFrame:
    """Stored rows, with ``columns`` overwritten on keys present in ``source`` (NULL included).

    ``source`` must hold at most one row per key. A match marker, not ``coalesce``, decides, so
    an incoming NULL does overwrite.
    """
    return overwrite(with_incoming(target, source, keys, columns, null_safe), target.columns, columns)


def with_incoming(target: DataFrame, source: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                  columns: Sequence[str] = ("description",), null_safe: bool = False) -> DataFrame:
    """Stored rows with ``_hit``, true if ``source`` has their key, and its ``columns`` as ``_s_<column>``."""
    s = source.select(*[F.col(k).alias(f"_s_{k}") for k in keys], *[F.col(c).alias(f"_s_{c}") for c in columns],
                      F.lit(True).alias("_hit"))
    cond = None
    for k in keys:
        c = target[k].eqNullSafe(s[f"_s_{k}"]) if null_safe else target[k] == s[f"_s_{k}"]
        cond = c if cond is None else cond & c
    return target.join(s, cond, "left").select(*target.columns, "_hit", *[f"_s_{c}" for c in columns])


def overwrite(paired: DataFrame, target_columns: Sequence[str], columns: Sequence[str] = ("description",)) -> DataFrame:
    """The stored rows of :func:`with_incoming` with the incoming values of ``columns`` where there are any."""
    hit = F.col("_hit").isNotNull()
    return paired.select(*[F.when(hit, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) if c in columns else c for c in target_columns])


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
           columns: Sequence[str] = ("description",), null_safe: bool = False) -> DataFrame:
    """Insert new keys and overwrite ``columns`` of stored keys; ``source`` one row per key."""
    src = source.select(*target.columns)
    return update_matched(target, src, keys, columns, null_safe).unionByName(
        new_rows(src, target, keys, null_safe)
    )


def upsert_whole_row(target: DataFrame, source: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                     null_safe: bool = False) -> DataFrame:
    """Replace stored rows of incoming keys by the incoming row; any column set.

    Stored rows without an incoming key stay, every incoming row is written. Columns missing on
    one side are NULL.
    """
    kept = target.join(source.select(*keys), key_condition(target, source.select(*keys), keys, null_safe),
                       "left_anti")
    return kept.unionByName(source, allowMissingColumns=True)


def change_log(target: DataFrame, source: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
               value: str = "description", null_safe: bool = False) -> DataFrame:
    """What an upsert changes: one ``insert`` per new key, one ``update`` per stored row whose
    value really changes (NULL versus text is a change, NULL versus NULL is not)."""
    inserts = new_rows(source, target, keys, null_safe).select(
        *keys, F.lit("insert").alias("change"), F.lit(None).cast("string").alias(f"old_{value}"),
        F.col(value).alias(f"new_{value}"),
    )
    s = source.select(*[F.col(k).alias(f"_s_{k}") for k in keys], F.col(value).alias(f"new_{value}"))
    cond = None
    for k in keys:
        c = target[k].eqNullSafe(s[f"_s_{k}"]) if null_safe else target[k] == s[f"_s_{k}"]
        cond = c if cond is None else cond & c
    updates = (
        target.join(s, cond, "inner")
        .where(~target[value].eqNullSafe(F.col(f"new_{value}")))
        .select(*[target[k] for k in keys], F.lit("update").alias("change"),
                target[value].alias(f"old_{value}"), F.col(f"new_{value}"))
    )
    return inserts.unionByName(updates)
