"""Deterministic deduplication on a composite key.

Keys compare exactly, and NULL key parts compare equal, as in a GROUP BY. The surviving record of
each key is chosen by an explicit order (file arrival, file name, position), never by the
physical order of the data.

Plans are skew-tolerant. The winner of each key comes from one aggregate (``min``/``max`` of a
struct whose leading fields are the order), so a hot key is reduced map-side before the shuffle.
Losers are found by an anti-join on the record id, which is unique, so no single task ever
receives all records of a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_KEYS: tuple[str, ...] = ("sku", "name")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    carry: Sequence[str],
    *,
    latest: bool = False,
) -> DataFrame:
    """One row per key (NULLs equal): the row smallest in ``order`` (largest if ``latest``).

    ``order`` must identify a row within its key. Returns ``keys`` plus ``carry`` columns of the
    chosen row.
    """
    carry = [c for c in carry if c not in keys]
    agg = F.max if latest else F.min
    if len(order) == 1 and isinstance(order[0], str) and set(carry) <= {order[0]}:
        # The order column is all that is carried (a position inside a group): a plain minimum
        # keeps the buffer fixed-width, so Spark plans a hash aggregate instead of a sort.
        return df.groupBy(*keys).agg(*[agg(c).alias(c) for c in carry])
    # A column of the order that is also carried is in the struct once.
    places = {c: f"_o{order.index(c)}" for c in carry if c in [o for o in order if isinstance(o, str)]}
    fields = [_col(o).alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(c) for c in carry if c not in places]
    return df.groupBy(*keys).agg(agg(F.struct(*fields)).alias("_w")).select(
        *keys, *[F.col(f"_w.{places.get(c, c)}").alias(c) for c in carry]
    )


def mark_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    record_id: Sequence[str],
    *,
    latest: bool = False,
) -> DataFrame:
    """``df`` with ``_stays``: true for the first record of each key (the last if ``latest``), else NULL.

    The records are shuffled once for both parts; persist the result when both are used.
    """
    winners = pick_per_key(df, keys, order, list(record_id), latest=latest)
    ids = winners.select(*record_id).distinct().withColumn("_stays", F.lit(True))
    return df.join(ids, list(record_id), "left")


def split_marked(marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, rejected) records of :func:`mark_first`."""
    return marked.where("_stays").drop("_stays"), marked.where("_stays IS NULL").drop("_stays")


def split_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    record_id: Sequence[str],
    *,
    latest: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (kept, rejected): the first record of each key (the last if ``latest``) and the others.

    ``record_id`` names columns that identify a record (for feeds: file and position).
    Together the two outputs partition the input exactly.
    """
    winners = pick_per_key(df, keys, order, list(record_id), latest=latest)
    ids = winners.select(*record_id)
    kept = df.join(ids, list(record_id), "left_semi")
    rejected = df.join(ids, list(record_id), "left_anti")
    return kept, rejected


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Every column of the first record of each key (NULL key parts equal)."""
    carry = [c for c in df.columns if c not in keys]
    return pick_per_key(df, keys, order, carry).select(*df.columns)


def duplicates_with_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    record_id: Sequence[str],
) -> DataFrame:
    """Every record that repeats an earlier key, with the id of that key's first record.

    The first record's id columns come back prefixed with ``first_``.
    """
    winners = pick_per_key(df, keys, order, list(record_id)).select(
        *[F.col(k).alias(f"_w_{k}") for k in keys], *[F.col(c).alias(f"first_{c}") for c in record_id]
    )
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_w_{k}"))
        cond = c if cond is None else cond & c
    joined = df.join(winners, cond, "inner")
    same = F.lit(True)
    for c in record_id:
        same = same & (F.col(c) == F.col(f"first_{c}"))
    return joined.where(~same).select(*df.columns, *[F.col(f"first_{c}") for c in record_id])


def key_violations(df: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, value: str | None = "description") -> DataFrame:
    """Keys (every part non-NULL) held by more than one row, as a unique constraint sees them.

    ``n_rows`` counts the rows; with ``value`` set, ``n_<value>s`` counts its distinct values
    among them, NULL counted as one value.
    """
    complete = df.na.drop(how="any", subset=list(keys))
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    if value:
        aggs.append(
            (F.count_distinct(F.col(value)) + F.max(F.col(value).isNull().cast("int"))).alias(f"n_{value}s")
        )
    return complete.groupBy(*keys).agg(*aggs).where(F.col("n_rows") > 1)
