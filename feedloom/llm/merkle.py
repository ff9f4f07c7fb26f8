"""A Merkle tree over the rows of a table, with a proof for every row.

The rows of a group (such as a language) are the leaves of a tree, in a given order; the roots of
the groups are the leaves of one more tree, whose root stands for the whole table. At every level,
each ``FANOUT`` consecutive nodes are hashed to one, until a single node remains.

A row's rank within its group is written in digits. Rows are spread by group and block, where a
block holds ``FANOUT ** LEVELS`` consecutive leaves. Inside a block, grouping by ever fewer digits
nests the nodes in their parents, until one row holds the block's part of the tree. The roots of the
blocks are the leaves of the next tier, a table that is smaller by the size of a block. A block takes
its path above it from there by its number, then its nested nodes are turned into a proof for each leaf.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.numbering import running_totals
from feedloom.session import fresh_dir

FANOUT = 2
LEVELS = 8  # digits of a rank that are grouped away within a block
_STEPS = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of these texts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as ``-`` if NULL, else its length in bytes, a colon and its text."""
    texts = [value.cast("string") for value in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def siblings(path: Column) -> Column:
    """All sibling digests of a path as one text, from the leaf up and from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def prove_rows(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """Add to every row ``subroot`` (of its group), ``root`` and ``path``, for :func:`fold`.

    ``leaf`` names the column with the row's digest. Groups are ordered bytewise, NULL first; rows of
    a group by ``order``, NULL first, then by digest, so that equal rows may swap places. Rows keep all
    their columns. An empty table gives an empty result. ``rows`` is read once.
    """
    spark = rows.sparkSession
    where = fresh_dir(spark, "merkle")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    leaves = rows.select(F.struct("*").alias("row"), tree.alias("tree"), F.col(order).alias("place"), F.col(leaf).alias("hash"))
    leaves.write.parquet(f"{where}/leaves")
    ranked = running_totals(spark.read.parquet(f"{where}/leaves"), ["tree"], ["place", "hash"])
    blocks = _blocks(ranked.select("tree", "row", "hash", F.col("before").alias("rank"), F.col("whole").alias("n")), f"{where}/0")
    above = _paths(blocks, where, 1)

    # the groups' roots are the leaves of the last tree
    roots = above.groupBy("tree").agg(F.first("top").alias("hash"))
    roots.write.parquet(f"{where}/roots")
    ranked = running_totals(spark.read.parquet(f"{where}/roots"), [], ["tree"])
    ranked = ranked.select(F.lit("").alias("tree"), F.col("tree").alias("row"), "hash", F.col("before").alias("rank"), F.col("whole").alias("n"))
    last = _blocks(ranked, f"{where}/last-0")
    last = _leaf_paths(last, _paths(last, f"{where}/last", 1))
    last = last.select(F.col("row").alias("tree"), F.col("path").alias("end"), F.col("top").alias("root"))
    above = above.join(last, "tree").select("tree", "block", F.concat("path", "end").alias("path"), F.struct("top", "root").alias("top"))
    proved = _leaf_paths(blocks, above)
    return proved.select("row.*", F.col("top.top").alias("subroot"), F.col("top.root").alias("root"), "path")


def _blocks(nodes: DataFrame, path: str) -> DataFrame:
    """One row for each block of ``nodes`` (``tree``, ``n``, ``rank``, ``hash``, ``row``), with its nodes nested in ``node``."""
    digits = [F.expr(f"rank div {FANOUT**level} % {FANOUT}").alias(f"digit_{level}") for level in range(LEVELS)]
    block = F.expr(f"rank div {FANOUT**LEVELS}").alias("block")
    nested = nodes.select("tree", "n", block, *digits, F.struct("hash", "row").alias("node")).repartition("tree", "block")
    for level in range(LEVELS):
        keys = ["tree", "n", "block", *[f"digit_{above}" for above in range(level + 1, LEVELS)]]
        nested = nested.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(f"digit_{level}", "node"))).alias("run"))
        run = F.transform("run", lambda child: child["node"])
        hashes = F.array_join(F.transform(run, lambda node: node["hash"]), "")
        # a tree that has a single node at this level ends below it
        parent = F.when(F.col("n") > FANOUT**level, digest(hashes)).otherwise(hashes)
        nested = nested.select(*keys, F.struct(parent.alias("hash"), run.alias("run")).alias("node"))
    nested.write.parquet(path)
    return nodes.sparkSession.read.parquet(path)


def _paths(blocks: DataFrame, where: str, tier: int) -> DataFrame:
    """For each block, the ``path`` from its root to the ``top`` of its tree."""
    most = blocks.agg(F.max("n")).first()[0] or 0
    if most <= FANOUT**LEVELS:
        return blocks.select("tree", "block", F.array().cast(_STEPS).alias("path"), F.col("node.hash").alias("top"))
    n = F.ceil(F.col("n") / FANOUT**LEVELS).alias("n")
    roots = blocks.select("tree", n, F.col("block").alias("rank"), F.col("node.hash").alias("hash"), F.col("block").alias("row"))
    upper = _blocks(roots, f"{where}/{tier}")
    return _leaf_paths(upper, _paths(upper, where, tier + 1)).select("tree", F.col("row").alias("block"), "path", "top")


def _leaf_paths(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """The leaves of ``blocks`` with their whole path: ``tree``, ``row``, ``path`` and ``top``."""

    def leaves(node: Column, level: int) -> Column:
        if level == 0:
            return F.array(F.struct(node["row"].alias("row"), F.array().cast(_STEPS).alias("path")))
        hashes = F.transform(node["run"], lambda child: child["hash"])

        def climb(child: Column, i: Column) -> Column:
            step = F.struct(F.array_join(F.slice(hashes, 1, i), "").alias("before"),
                            F.array_join(F.slice(hashes, i + 2, FANOUT), "").alias("after"))
            steps = F.when(F.col("n") > FANOUT ** (level - 1), F.array(step)).otherwise(F.array().cast(_STEPS))
            return F.transform(leaves(child, level - 1), lambda leaf: F.struct(
                leaf["row"].alias("row"), F.concat(leaf["path"], steps).alias("path")))

        return F.flatten(F.transform(node["run"], climb))

    joined = blocks.join(above, ["tree", "block"])
    joined = joined.select("tree", F.col("path").alias("above"), "top", F.explode(leaves(F.col("node"), LEVELS)).alias("leaf"))
    return joined.select("tree", "leaf.row", F.concat("leaf.path", "above").alias("path"), "top")
