"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled into one stream of words and cut into blocks of equal length.
The schedule maps the points ``k * golden ratio (mod 1)`` through the cumulative shares of the
sources, so that every stretch of the mix holds the sources close to their shares. The slots of a
source are ranked, and the slot of rank ``r`` takes the block ``r`` of its stream, which starts
again when it ends. The last block of a source is cut where its target is reached.

Streams and ranks need running totals inside a source. They are built in two steps, within parts of
a source and over the totals of the parts, so that a source with most of the rows is spread out.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.session import fresh_dir

_GOLDEN = (math.sqrt(5) - 1) / 2
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def share_out(sizes: list[int], weights: tuple[float, ...], total: float, most: float) -> list[float]:
    """Split ``total`` times all sizes by the repeating weights, no share above ``most`` times its size.

    What a full source cannot take is split again among the others by weight.
    """
    left, shares = total * sum(sizes), [0.0] * len(sizes)
    open_ = set(range(len(sizes)))
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    while open_:
        unit = left / sum(weight[i] for i in open_)
        full = {i for i in open_ if weight[i] * unit > most * sizes[i]}
        for i in full or open_:
            shares[i] = most * sizes[i] if full else weight[i] * unit
            left -= shares[i]
        open_ = open_ - full if full else set()
    return shares


def _before(rows: DataFrame, part: str, order: list[str], amount: str) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over the earlier rows of the same ``source_no``.

    ``part`` must not fall along the order; each part of a source is sorted on its own.
    """
    inside = Window.partitionBy("source_no", part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy("source_no").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("source_no", part).agg(F.sum(amount).alias("whole"))
    earlier = totals.select("source_no", part, F.coalesce(F.sum("whole").over(across), F.lit(0)).alias("earlier"))
    return rows.join(earlier, ["source_no", part]).withColumn(
        "before", F.col("earlier") + F.coalesce(F.sum(amount).over(inside), F.lit(0))
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    total: float = 1.5,
    most: float = 2.0,
    block: int = 2048,
    part_rows: int = 20_000,
) -> DataFrame:
    """How many words of each row of ``docs`` (``doc_id``, ``text``, ``source``) the mix takes.

    Writes the pieces of :func:`schedule_pieces`, which has the same parameters, and sums them.

    Returns ``doc_id``, ``text_hash``, ``size``, ``source_size``, ``target`` (of the source) and
    ``taken``. Texts without words, NULL ones too, have size 0 and are never taken. Repeated rows
    are taken each on their own.
    """
    spark = docs.sparkSession
    where = fresh_dir(spark, "mix-pieces")
    documents, pieces = schedule_pieces(docs, weights, total, most, block, part_rows)
    pieces.write.parquet(where)
    words = F.sum(F.col("last_word") - F.col("first_word") + 1)
    taken = spark.read.parquet(where).groupBy("row").agg(words.alias("taken"))
    return documents.join(taken, "row", "left").select(
        "doc_id", "text_hash", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def schedule_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix in whole documents: ``doc_id``, ``slot`` and ``place``, one row for each time it comes.

    A document comes once for each turn in which the mix takes half of its words or more, and stands
    where its first piece does. Rows that share an id stand together. ``options`` are those of
    :func:`schedule_pieces`.
    """
    where = fresh_dir(docs.sparkSession, "mix-pieces")
    schedule_pieces(docs, **options)[1].write.parquet(where)
    pieces = docs.sparkSession.read.parquet(where).groupBy("doc_id", "row", "turn", "size")
    copies = pieces.agg(F.sum(F.expr("last_word - first_word + 1")).alias("words"), F.min(F.struct("slot", "place")).alias("at"))
    return copies.where("2 * words >= size").groupBy("doc_id", "turn").agg(F.min("at").alias("at")).select("doc_id", "at.*")


def schedule_pieces(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    total: float = 1.5,
    most: float = 2.0,
    block: int = 2048,
    part_rows: int = 20_000,
) -> tuple[DataFrame, DataFrame]:
    """The mix itself: which words of which rows of ``docs`` follow each other.

    Sources are ordered by code point, NULL last, and given ``weights`` in turn. The mix holds
    ``total`` times all words; no source gives more than ``most`` times its own. ``block`` is the
    length of a block in words. Reruns take the same words: the shuffle is a hash of id and text.
    The sources' names and totals pass through Spark's driver.

    Returns two tables, linked by ``row``. The first has one line per row of ``docs``: ``row``,
    ``doc_id``, ``text_hash``, ``size``, ``source_size`` and ``target``. The second has the pieces:
    ``slot``, ``place``, ``source``, ``row``, ``doc_id``, ``text_hash``, ``size``, ``turn`` (0 when
    the stream of the source runs for the first time), ``first_word`` and ``last_word`` (from 0, both
    included). Sorted by ``slot`` and ``place``, the word of the slot
    at which a piece begins, the pieces are the mix.
    """
    spark = docs.sparkSession
    where = fresh_dir(spark, "mix")
    text_hash = F.xxhash64("doc_id", "text").alias("text_hash")
    sized = docs.select("doc_id", "source", text_hash, word_count(F.col("text")).alias("size"))
    sized.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{where}/sized")
    sized = spark.read.parquet(f"{where}/sized")

    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    sources = sources.orderBy(F.col("source").asc_nulls_last()).collect()
    targets = share_out([s["source_size"] for s in sources], weights, total, most)
    plan = spark.createDataFrame(
        [(i, s["source"], s["source_size"], t, int(t)) for i, (s, t) in enumerate(zip(sources, targets))],
        "source_no int, name string, source_size long, target double, words long",
    )
    bits = max(1, math.ceil(math.log2(max((s["rows"] for s in sources), default=0) / part_rows + 1)))

    # each document's place in the stream of its source
    known = sized.join(plan, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    part = F.shiftrightunsigned(F.col("text_hash").bitwiseXOR(F.lit(-(1 << 63))), 64 - bits).alias("part")
    stream = _before(known.select("*", part), "part", ["text_hash", "row"], "size").where("size > 0")
    again = F.explode(F.sequence(F.lit(0), F.lit(math.ceil(most) - 1))).alias("turn")
    begins = (F.col("before") + F.col("turn") * F.col("source_size")).alias("begins")
    of_row = ["source", "row", "doc_id", "text_hash", "size", "turn"]
    pieces = stream.select("*", again).select(*of_row, "source_no", "words", begins).where("begins < words")
    ends = F.least(F.col("begins") + F.col("size"), F.col("words"))
    pieces = pieces.select(*of_row, "source_no", "begins", ends.alias("ends"))
    first, last = F.expr(f"begins div {block}"), F.expr(f"(ends - 1) div {block}")
    pieces = pieces.select("*", F.explode(F.sequence(first, last)).alias("rank"))

    # the slot of a block gives the block its place in the mix
    pieces = pieces.join(_schedule(spark, [int(t) for t in targets], block), ["source_no", "rank"])
    start = F.greatest("begins", F.col("rank") * block)
    end = F.least("ends", (F.col("rank") + 1) * block)
    pieces = pieces.select(
        "slot",
        (start - F.col("rank") * block).alias("place"),
        *of_row,
        (start - F.col("begins")).alias("first_word"),
        (end - F.col("begins") - 1).alias("last_word"),
    )
    return known.select("row", "doc_id", "text_hash", "size", "source_size", "target"), pieces


def _schedule(spark, words: list[int], block: int) -> DataFrame:
    """The slots of the mix: ``slot`` (its order), ``source_no`` and ``rank`` within the source."""
    need = [-(-w // block) for w in words]
    # an interval that should hold n of the points holds n of the first 3 * sum(need) at the latest
    slots = spark.range(3 * sum(need)).withColumnRenamed("id", "slot")
    point = F.pmod((F.col("slot") + 1) * F.lit(_GOLDEN), F.lit(1.0))
    ends, reached = [], 0
    for n in need:
        reached += n
        ends.append(reached / max(1, sum(need)))
    passed = F.size(F.filter(F.array(*map(F.lit, ends[:-1])), lambda end: end <= point)) if ends[:-1] else F.lit(0)
    slots = slots.select("slot", passed.alias("source_no"), F.expr("slot div 65536").alias("part"), F.lit(1).alias("one"))
    ranked = _before(slots, "part", ["slot"], "one")
    wanted = F.array(*map(F.lit, need or [0]))
    return ranked.where(F.col("before") < F.get(wanted, F.col("source_no"))).select(
        "slot", "source_no", F.col("before").alias("rank")
    )
