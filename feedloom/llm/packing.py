"""Packing tokenized documents into windows: whole where possible, and without padding.

Documents are cut into chunks of one window; the last chunk of a document is shorter. A histogram of
the lengths of chunks is enough to plan. All combinations of two lengths, and of three on a grid of
lengths, that fill a window (or a half, a quarter or an eighth of one) are enumerated, and
non-negative least squares tells how often to use each so that the histogram is met. Repeats are
rounded up as long as chunks last. The remaining chunks are laid end to end and cut where a window
ends. What is in the last window is cut into sequences whose lengths are powers of two.

All windows form one line of tokens: the combinations by falling size, so that none crosses the end of
a window, then the rest. The place of a piece on this line gives its sequence.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.numbering import running_totals
from feedloom.llm.token_files import text_encoder
from feedloom.session import fresh_dir

_PARTS = 4  # windows of full size down to an eighth
_GRID = 1 << 19  # the square of a window's size over this is the step of the grid


_KNOWN_WORDS = 800_000  # words that a Python worker remembers from one task to the next, in about 200 MB


@lru_cache(1)
def _encoder(tokenizer_file: str):
    return text_encoder(tokenizer_file, drops_blanks=True, most_known=_KNOWN_WORDS)


def combinations(counts: np.ndarray, window: int) -> np.ndarray:
    """Rows of up to three lengths (0: none) that fill a window or a part of it exactly."""
    there, found = counts > 0, []
    lengths = np.flatnonzero(there)
    for size in (window >> part for part in range(_PARTS)):
        if size < 2:
            break
        a = lengths[lengths <= size]
        rest = size - a
        pairs = (rest <= a) & (there[rest] | (rest == 0))
        found.append(np.stack([a[pairs], rest[pairs], 0 * a[pairs]], axis=1))
        step = max(1, size * size // _GRID)
        for b in range(step, size // 2 + 1, step):
            near = lengths[(lengths > b - step) & (lengths <= b)]
            if not len(near):
                continue
            b = int(near[np.argmax(counts[near])])  # the commonest length of this step
            rest = size - b - a
            threes = (rest > 0) & (rest <= a)
            threes[threes] = there[rest[threes]]
            found.append(np.stack([a[threes], rest[threes], np.full(threes.sum(), b)], axis=1))
    return np.unique(np.concatenate([np.sort(f, axis=1)[:, ::-1] for f in found] or [np.zeros((0, 3), int)]), axis=0)


def solve_repeats(combos: np.ndarray, counts: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative repeats of the combinations whose lengths come closest to ``counts`` in squares.

    Accelerated projected gradient: the least squares have one row for each length, and a column for
    each combination with three entries at most.
    """
    used = (combos > 0).astype(float)
    weight = 1 / np.sqrt(np.maximum(counts, 1.0))  # a missing document weighs more for a rare length
    reach = np.bincount(combos.ravel(), (used * weight[combos] ** 2).ravel(), len(counts))
    curve = max(1e-9, float((used * reach[combos]).sum(axis=1).max(initial=0)) )
    repeats = ahead = np.zeros(len(combos))
    pace = 1.0
    for _ in range(steps):
        excess = np.bincount(combos.ravel(), (used * ahead[:, None]).ravel(), len(counts)) - counts
        excess = excess * weight**2
        new = np.maximum(0, ahead - (used * excess[combos]).sum(axis=1) / curve)
        pace, before = (1 + (1 + 4 * pace * pace) ** 0.5) / 2, pace
        ahead = new + (before - 1) / pace * (new - repeats)
        repeats = new
    return repeats


def round_repeats(combos: np.ndarray, repeats: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Whole repeats, the largest first and rounded up, as long as ``counts`` last."""
    left, whole = counts.tolist(), np.zeros(len(combos), np.int64)
    wanted = np.ceil(repeats).astype(np.int64).tolist()
    lengths = combos.tolist()
    for at in np.argsort(-repeats, kind="stable").tolist():
        if repeats[at] <= 1e-3:
            break
        own = [x for x in lengths[at] if x]
        n = min([wanted[at], *(left[x] // own.count(x) for x in own)])
        if n:
            whole[at] = n
            for x in own:
                left[x] -= n
    return whole


def _planned_place(combos: np.ndarray, repeats: np.ndarray):
    """A function of a chunk's length and its rank among equal ones: its place on the line, or NULL if it is not planned."""
    order = np.argsort(-combos.sum(axis=1), kind="stable")
    combos, repeats = combos[order], repeats[order]
    sizes = combos.sum(axis=1)
    begins = np.cumsum(sizes * repeats) - sizes * repeats
    offsets = np.cumsum(combos, axis=1) - combos
    # a slot holds all chunks at one position of a combination; the slots of a length take its ranks in turn
    length, repeat = combos.ravel(), np.repeat(repeats, combos.shape[1])
    begin, step = (begins[:, None] + offsets).ravel(), np.repeat(sizes, combos.shape[1])
    slots = np.flatnonzero((length > 0) & (repeat > 0))
    slots = slots[np.argsort(length[slots], kind="stable")]
    length, repeat, begin, step = length[slots], repeat[slots], begin[slots], step[slots]
    passed = np.cumsum(repeat) - repeat
    first = passed - passed[np.searchsorted(length, length)] if len(slots) else passed
    keys = (length << 48) + first

    @F.arrow_udf("long")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        own, rank = lengths.to_numpy(zero_copy_only=False).astype(np.int64), ranks.to_numpy(zero_copy_only=False)
        if not len(keys):
            return pa.nulls(len(own), pa.int64())
        slot = np.maximum(np.searchsorted(keys, (own << 48) + rank, side="right") - 1, 0)
        turn = rank - first[slot]
        planned = (length[slot] == own) & (turn >= 0) & (turn < repeat[slot])
        return pa.array(begin[slot] + turn * step[slot], mask=~planned)

    return place


def write_chunks(docs: DataFrame, path: str, tokenizer_file: str, window: int, end_id: int) -> None:
    """Tokenize ``docs`` and write their ids in chunks: ``doc_id``, ``doc_tokens``, ``start``, ``ids`` and ``chunk``, a number."""
    fields = pa.schema([("doc_id", pa.int64()), ("doc_tokens", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer_file)
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for i in range(0, len(texts), 500):
                rows = []
                for doc_id, own in zip(doc_ids[i : i + 500], encode(texts[i : i + 500])):
                    own = np.append(own, np.uint32(end_id)).astype("<u4")
                    rows += [(doc_id, len(own), at, own[at : at + window].tobytes()) for at in range(0, len(own), window)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), fields)], schema=fields)

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    chunks = texts.mapInArrow(run, "doc_id long, doc_tokens long, start long, ids binary")
    chunks.withColumn("chunk", F.monotonically_increasing_id()).write.parquet(path)


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of at most ``window`` tokens, a power of two from 8 to 32,768.

    ``end_id`` closes every document; NULL counts as an empty text. The tokenizer must drop white
    space, and its file must be readable on every executor. Other columns are ignored, and repeated
    rows are packed like others.

    Returns the pieces: ``doc_id``, ``doc_tokens``, ``start`` (ids of the document before it), ``ids``
    (little-endian 32-bit integers), ``sequence_id`` and ``offset`` in the sequence. Sequences have no gaps.
    Only the last few are shorter than ``window``, and their lengths are powers of two.
    """
    if window not in [1 << bits for bits in range(3, 16)]:
        raise ValueError("window must be a power of two from 8 to 32768")
    spark = docs.sparkSession
    where = fresh_dir(spark, "packing")
    write_chunks(docs, f"{where}/chunks", tokenizer_file, window, end_id)
    chunks = spark.read.parquet(f"{where}/chunks")
    lengths = chunks.select("chunk", F.expr("octet_length(ids) div 4").alias("length"))
    counts = np.zeros(window + 1, np.int64)
    for row in lengths.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    combos = combinations(counts, window)
    repeats = round_repeats(combos, solve_repeats(combos, counts), counts)

    ranked = running_totals(lengths, ["length"], ["chunk"]).select("chunk", "length", F.col("before").alias("rank"))
    ranked.select("chunk", "length", _planned_place(combos, repeats)("length", "rank").alias("place")).write.parquet(f"{where}/places")
    placed = spark.read.parquet(f"{where}/places")
    rest = running_totals(placed.where("place IS NULL").select("chunk", "length"), [], ["chunk"], "length")
    planned, total = int((combos.sum(axis=1) * repeats).sum()), int((counts * np.arange(window + 1)).sum())
    rest = rest.select("chunk", "length", (F.col("before") + planned).alias("place"))
    placed = placed.where("place IS NOT NULL").unionByName(rest)

    # where the sequences of the last, partly filled window begin: its size in binary
    begins, size = [total - total % window], total % window
    while size:
        begins.append(begins[-1] + (1 << size.bit_length() - 1))
        size -= 1 << size.bit_length() - 1
    last = F.array(*[F.lit(x).cast("long") for x in begins])
    end, next_window = F.col("place") + F.col("length"), (F.expr(f"place div {window}") + 1) * window
    inside = F.filter(F.array_union(F.array(next_window), last), lambda x: (x > F.col("place")) & (x < end))
    placed = placed.select("chunk", "place", F.array_sort(F.concat(F.array("place"), inside, F.array(end))).alias("cuts"))
    pieces = chunks.join(placed, "chunk").select("*", F.posexplode(F.slice("cuts", 1, F.size("cuts") - 1)).alias("cut", "begin"))
    skipped, length = F.col("begin") - F.col("place"), F.get("cuts", F.col("cut") + 1) - F.col("begin")
    own = F.filter(last, lambda x: x <= F.col("begin"))
    in_last = F.size(own) > 0
    return pieces.select(
        "doc_id",
        "doc_tokens",
        (F.col("start") + skipped).alias("start"),
        F.substring("ids", (skipped * 4 + 1).cast("int"), (length * 4).cast("int")).alias("ids"),
        (F.expr(f"begin div {window}") + F.when(in_last, F.size(own) - 1).otherwise(0)).alias("sequence_id"),
        F.when(in_last, F.col("begin") - F.array_max(own)).otherwise(F.col("begin") % window).alias("offset"),
    )
