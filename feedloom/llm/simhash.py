"""Near-duplicate groups by SimHash, with pigeonring filtering.

A fingerprint has 64 bits. It is cut into seven segments that form a ring. If two fingerprints
differ in at most four bits, at least three segments are equal, so the pair meets under one of the
35 choices of three segments. Before the full comparison, the ring filter looks for a chain of
consecutive segments whose summed differences stay within the chain's share of the four bits for
every length; a pair without such a chain cannot be close.

Groups are found without listing all pairs of a dense group. Copies with one fingerprint count
once. Then each fingerprint is linked to the smallest one under the same key. Only pairs whose two
sides this left apart are compared afterwards, and at least one side of each of them stands outside
the largest part of its key, so only those outsiders are joined with the rest.

Every table here has up to a row for each fingerprint, and compresses well. Spark would judge some by
their size on disk and broadcast them through the driver, so all joins ask for a merge join.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.batches import text_function
from feedloom.session import fresh_dir

_BITS = 64
_BLOCK = 1 << 16  # shingles hashed at a time, so that a long text needs little memory


def fingerprint(text: bytes | None, shingle: int = 4, seed: int = 42) -> int:
    """SimHash of the text's word shingles (unsigned); 0 when it has no words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(shingle, len(words))
    begins = np.concatenate(([0], ends[: len(words) - width] + 1)).tolist()
    ends = ends[width - 1 :].tolist()
    counts = np.zeros(_BITS, np.int64)
    for i in range(0, len(ends), _BLOCK):
        part = zip(begins[i : i + _BLOCK], ends[i : i + _BLOCK])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in part], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * counts > len(ends), bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle: int = 4) -> Column:
    """Fingerprint of each text as a (signed) long. NULL counts as a text without words."""

    def start():
        def work(texts):
            prints = np.fromiter((fingerprint(text, shingle) for text in texts), np.uint64, len(texts))
            return {"fingerprint": prints.view(np.int64)}

        return work

    return text_function("fingerprint long", start)(text.cast("binary"))["fingerprint"]


def _mask(bits: range) -> int:
    """These bits as a signed 64-bit number."""
    value = sum(1 << b for b in bits)
    return value - (1 << _BITS) if value >> (_BITS - 1) else value


def _segments(distance: int) -> list[range]:
    """Ring segments: three more than the bits that may differ."""
    n = distance + 3
    return [range(_BITS * i // n, _BITS * (i + 1) // n) for i in range(n)]


def on_ring(differing: Column, distance: int, chain: int = 3) -> Column:
    """True if some chain of segments keeps to its budget at each length up to ``chain``."""
    ring = _segments(distance)
    starts = []
    for first in range(len(ring)):
        mask, within = 0, F.lit(True)
        for n in range(1, chain + 1):
            mask |= _mask(ring[(first + n - 1) % len(ring)])
            within &= F.bit_count(differing.bitwiseAND(F.lit(mask))) <= distance * n // len(ring)
        starts.append(within)
    found = starts[0]
    for other in starts[1:]:
        found |= other
    return found


def _close(a: str, b: str, distance: int) -> Column:
    differing = F.col(a).bitwiseXOR(F.col(b))
    return on_ring(differing, distance) & (F.bit_count(differing) <= distance)


def _merge(left: DataFrame, right: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join without sending either side through the driver."""
    return left.join(right.hint("merge"), on, how)


def connect(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for each node of ``links`` (``a``, ``b``): the smallest node reachable.

    Every round gives a node the smallest root among its neighbours and then its root's root, so
    the number of rounds grows with the logarithm of the longest chain.
    """
    spark = links.sparkSession
    where = fresh_dir(spark, "connect")
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    both.union(both.select("other", "node")).distinct().write.parquet(f"{where}/links")
    both = spark.read.parquet(f"{where}/links")
    first = both.groupBy("node").agg(F.min("other").alias("root"))
    first.select("node", F.least("node", "root").alias("root"), F.lit(True).alias("moved")).write.parquet(f"{where}/0")
    step = 0
    while (roots := spark.read.parquet(f"{where}/{step}")).where("moved").limit(1).count():
        near = _merge(both, roots.select(F.col("node").alias("other"), "root"), "other").groupBy("node")
        near = near.agg(F.min("root").alias("near"))
        nearer = _merge(roots, near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("via"))
        above = roots.select(F.col("node").alias("via"), F.col("root").alias("up"))
        after = _merge(nearer, above, "via").select("node", F.least("via", "up").alias("root"), "old")
        step += 1
        after.select("node", "root", (F.col("root") != F.col("old")).alias("moved")).write.parquet(f"{where}/{step}")
    return roots.select("node", "root")


def group_fingerprints(prints: DataFrame, distance: int = 4) -> DataFrame:
    """``fingerprint``, ``root`` for each distinct fingerprint that has a close neighbour.

    ``root`` is the smallest fingerprint that a chain of links reaches; a link joins fingerprints
    that differ in at most ``distance`` bits. No partner is left out, however many there are.
    """
    spark = prints.sparkSession
    where = fresh_dir(spark, "simhash")
    ring = _segments(distance)
    keys = [
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(sum(_mask(s) for s in chosen))))
        for i, chosen in enumerate(combinations(ring, 3))
    ]
    keyed = prints.select("fingerprint").distinct().select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    hubs = (
        keyed.groupBy("key")
        .agg(F.min("fingerprint").alias("hub"), F.max("fingerprint").alias("last"))
        .where("hub < last")
    )
    _merge(keyed, hubs.drop("last"), "key").write.parquet(f"{where}/met")
    met = spark.read.parquet(f"{where}/met")

    to_hub = met.where("fingerprint <> hub").where(_close("fingerprint", "hub", distance))
    to_hub.select(F.col("fingerprint").alias("a"), F.col("hub").alias("b")).distinct().write.parquet(f"{where}/hub")
    to_hub = spark.read.parquet(f"{where}/hub")
    parts = connect(to_hub).select(F.col("node").alias("fingerprint"), "root")
    met = _merge(met.select("key", "fingerprint"), parts, "fingerprint", "left")
    met = met.select("key", "fingerprint", F.coalesce("root", "fingerprint").alias("part"))

    shares = met.groupBy("key", "part").count().groupBy("key")
    largest = shares.agg(F.max_by("part", F.struct("count", "part")).alias("largest"), F.count("*").alias("parts"))
    split = _merge(met, largest.where("parts > 1").drop("parts"), "key")
    outside = split.where("part <> largest").select("key", F.col("fingerprint").alias("other"), F.col("part").alias("own"))
    across = _merge(split, outside, "key").where("part <> own").where(_close("fingerprint", "other", distance))
    links = across.select(F.col("fingerprint").alias("a"), F.col("other").alias("b")).union(to_hub)
    return connect(links).select(F.col("node").alias("fingerprint"), "root")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links reach, the row's own included. Texts
    without words, NULL ones too, have fingerprint zero and are linked like any other. Repeated
    rows stay; a NULL ``doc_id`` never names a group that has another. Other columns are ignored.
    """
    spark = docs.sparkSession
    where = fresh_dir(spark, "fingerprints")
    docs.select("doc_id", simhash(F.col("text"), shingle).alias("fingerprint")).write.parquet(where)
    return name_groups(spark.read.parquet(where), distance).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def name_groups(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Add ``component_id`` and ``root`` to rows with ``doc_id`` and ``fingerprint`` (a long).

    ``root``, the smallest fingerprint of the group, tells groups apart whatever their ids are.
    """
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    roots = _merge(smallest, group_fingerprints(prints, distance), "fingerprint", "left")
    roots = roots.select("fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root"))
    names = roots.groupBy("root").agg(F.min("smallest").alias("component_id"))
    named = _merge(roots, names, "root").select("fingerprint", "component_id", "root")
    return _merge(prints, named, "fingerprint")
