"""Connected families of composite keys.

Two (sku, name) keys are linked when they share a sku or a name; a family is a connected group
under this link. Families are found by contracting the bipartite sku/name graph:

* skus and names are numbered once, so the rounds work on integers;
* each round gives every number a new random rank, and every sku is merged into the lowest-ranked
  sku among those it shares a name with;
* names that are left with one sku link nothing and drop out, so every round has fewer links;
* rounds repeat until no name links two skus, so the result is exact. Ranks are random, so long chains of
  links take a number of rounds that grows with the logarithm of their length.

The merges of all rounds, read backwards, lead every sku to its family. Its label is its smallest sku.
Links and merges are checkpointed in every round, so the lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _numbered(pairs: DataFrame, column: str, number: str) -> DataFrame:
    """The distinct values of ``column``, each with a number; written, so that the numbers stay the same."""
    return pairs.select(column).distinct().withColumn(number, F.monotonically_increasing_id()).checkpoint(eager=True)


def _merge_linked(links: DataFrame, rounds: int) -> DataFrame | None:
    """For each ``_left`` that shares a ``_right`` with others, the one it is merged ``_into``; None without any."""

    def lowest(c: str) -> Column:
        return F.min_by(c, F.xxhash64(F.col(c), F.lit(rounds)))

    by_right = links.groupBy("_right").agg(lowest("_left").alias("_low"))
    merges = links.join(by_right, "_right").groupBy("_left").agg(lowest("_low").alias("_into")).checkpoint(eager=True)
    return None if merges.isEmpty() else merges


def _linking(links: DataFrame) -> DataFrame:
    """Links of those ``_right`` that have more than one ``_left``."""
    several = links.groupBy("_right").agg(F.min("_left").alias("_a"), F.max("_left").alias("_b")).where("_a < _b")
    return links.join(several.select("_right"), "_right", "left_semi").checkpoint(eager=True)


def key_families(df: DataFrame, left: str = "sku", right: str = "name") -> DataFrame:
    """One row per distinct complete (left, right) pair with ``component`` and ``component_size``.

    ``component`` is the smallest ``left`` value of the pair's family (binary order).
    """
    from feedloom.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    pairs = (
        df.where(F.col(left).isNotNull() & F.col(right).isNotNull())
        .select(left, right)
        .distinct()
        .checkpoint(eager=True)
    )
    lefts = _numbered(pairs, left, "_left")
    links = _linking(pairs.join(lefts, left).join(_numbered(pairs, right, "_right"), right).select("_left", "_right"))
    steps: list[DataFrame] = []
    while (merges := _merge_linked(links, len(steps))) is not None:
        steps.append(merges)
        links = _linking(links.join(merges, "_left").select(F.col("_into").alias("_left"), "_right").distinct())

    family = lefts.select("_left").limit(0).withColumn("_family", F.col("_left"))
    for merges in reversed(steps):  # what a sku was merged into may have been merged later
        later = family.select(F.col("_left").alias("_into"), "_family")
        family = merges.join(later, "_into", "left").select("_left", F.coalesce("_family", "_into").alias("_family"))
    found = lefts.join(family.checkpoint(eager=True), "_left", "left").select(left, F.coalesce("_family", "_left").alias("_family"))
    keyed = pairs.join(found, left)
    families = keyed.groupBy("_family").agg(F.min(left).alias("component"), F.count(F.lit(1)).alias("component_size"))
    return keyed.join(families, "_family").select(left, right, "component", "component_size")
