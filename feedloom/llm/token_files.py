"""Tokenized corpora as files of range-coded token ids.

Documents are sorted by id over the whole corpus and written as frames. A frame is one row of a
Parquet file, which gives atomic writes on any storage: the shard and frame numbers, the ids and
token counts of its documents, and the odds and coded blocks of :mod:`feedloom.llm.token_coder`. A document
never spans two frames, so every frame can be read on its own.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from feedloom.llm import token_coder

FRAME_IDS = 1 << 22  # a frame is closed once it has this many ids
_KNOWN_WORDS = 300_000  # a task starts afresh once it knows more
_FRAME = "shard int, frame int, doc_ids array<long>, tokens array<int>, odds binary, blocks array<binary>"
_SIGNS = bytes(b for b in range(128) if not chr(b).isalnum() and b != ord("'"))


def text_encoder(tokenizer_file: str, drops_blanks: bool, most_known: int = _KNOWN_WORDS) -> Callable[[list[bytes]], list[np.ndarray]]:
    """A function from texts to arrays of token ids, without special tokens of its own.

    It remembers up to about ``most_known`` words.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)

    def ids(texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    if not drops_blanks:
        return lambda texts: ids([t.decode("utf-8", "replace") for t in texts])

    known: dict[bytes, bytes] = {b"": b""}
    ignores_case = "Lowercase" in repr(tokenizer.normalizer)
    mark = np.array(tokenizer.encode("\x01", add_special_tokens=False).ids, np.uint32)

    def learn(words: list[bytes]) -> None:
        """Tokenize many words as one text, with a mark after each, and cut the ids at the marks."""
        text = b" \x01 ".join([*words, b""]).decode("utf-8", "replace")
        found = ids([text])[0]
        ends, raw = (np.flatnonzero(found == mark[0]) * 4).tolist() if len(mark) == 1 else [], found.tobytes()
        if len(ends) == len(words):
            known.update(zip(words, [raw[a:b] for a, b in zip([0, *(end + 4 for end in ends)], ends)]))
        else:  # a word holds the mark itself
            known.update(zip(words, [x.tobytes() for x in ids([w.decode("utf-8", "replace") for w in words])]))

    def texts_to_ids(texts: list[bytes]) -> list[np.ndarray]:
        # the tokenizer ignores case, but for the names of special tokens
        split = [(text.lower() if ignores_case and b"<|" not in text else text).split() for text in texts]
        if len(known) > most_known:
            known.clear()
            known[b""] = b""
        new = set().union(*split).difference(known)
        # signs after a letter or digit are tokens of their own, so such a word is put together from two
        stems = {w: stem for w in new if (stem := w.rstrip(_SIGNS)) != w and stem[-1:].isalnum() and b"<|" not in w}
        pairs = {w: (stem, w[len(stem) :]) for w, stem in stems.items()}
        parts = list(new.difference(pairs).union(*pairs.values()).difference(known))
        for i in range(0, len(parts), 500):
            learn(parts[i : i + 500])
        known.update({w: known[stem] + known[signs] for w, (stem, signs) in pairs.items()})
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), np.uint32) for words in split]

    return texts_to_ids


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 2,
    drops_blanks: bool = True,
    block: int = 4096,
    order: Sequence[str] = ("doc_id",),
) -> None:
    """Tokenize ``docs`` (``doc_id``, ``text``) and write the ids to ``path``, in ascending ``order`` of these columns.

    ``end_id`` closes every document. NULL counts as an empty text. Rows that are equal in ``order``
    are ordered by a hash of their text, and NULL comes first. Set ``drops_blanks`` to False for tokenizers
    whose tokens contain white space; with it, each distinct word is tokenized once. The tokenizer
    file must be readable on every executor. Other columns of ``docs`` are ignored.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    fields = to_arrow_schema(StructType.fromDDL(_FRAME))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer_file, drops_blanks)
        shard, frame, ids, held, size = TaskContext.get().partitionId(), 0, [], [], 0

        def close() -> pa.RecordBatch:
            odds, blocks = token_coder.encode(np.concatenate(held), block)
            row = {"shard": shard, "frame": frame, "doc_ids": ids, "tokens": list(map(len, held)), "odds": odds, "blocks": blocks}
            return pa.RecordBatch.from_pylist([row], schema=fields)

        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for i in range(0, len(texts), 500):
                for doc_id, own in zip(doc_ids[i : i + 500], encode(texts[i : i + 500])):
                    ids.append(doc_id)
                    held.append(np.append(own, np.uint32(end_id)))
                    size += len(held[-1])
                    if size >= FRAME_IDS:
                        yield close()
                        frame, ids, held, size = frame + 1, [], [], 0
        if held:
            yield close()

    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.cast("binary").alias("text"), F.struct(*order, F.xxhash64(text)).alias("place"))
    texts = texts.repartitionByRange("place").sortWithinPartitions("place")
    texts.drop("place").mapInArrow(run, _FRAME).write.parquet(path)


def _earlier(order: WindowSpec) -> Column:
    """The sum of ``size`` over the rows before this one."""
    return F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def read_tokens(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """The documents of a tokenized corpus: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens``, ``ids_crc32`` (of the ids as little-endian 32-bit integers) and, if asked for,
    ``ids``. A damaged block raises an error."""
    frames = spark.read.schema(_FRAME).parquet(path)
    fields = "shard int, frame int, doc_id long, skipped long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                ends = np.cumsum(row["tokens"])
                own = np.split(token_coder.decode(row["odds"], row["blocks"]), ends[:-1])
                out = {
                    "shard": pa.array([row["shard"]] * len(own), pa.int32()),
                    "frame": pa.array([row["frame"]] * len(own), pa.int32()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "skipped": pa.array(ends - row["tokens"], pa.int64()),
                    "n_tokens": pa.array(row["tokens"], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in own], pa.int64()),
                }
                if with_ids:
                    out["ids"] = pa.array([x.astype(np.int32) for x in own], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(out)

    sizes = frames.select("shard", "frame", F.expr("aggregate(tokens, 0L, (n, x) -> n + x)").alias("size"))
    shards = sizes.groupBy("shard").agg(F.sum("size").alias("size"))
    shards = shards.select("shard", _earlier(Window.orderBy("shard")).alias("shard_start"))
    starts = sizes.select("shard", "frame", _earlier(Window.partitionBy("shard").orderBy("frame")).alias("frame_start"))
    return (
        frames.mapInArrow(run, fields)
        .join(starts.join(shards, "shard"), ["shard", "frame"])
        .select(
            "doc_id",
            (F.col("shard_start") + F.col("frame_start") + F.col("skipped")).alias("start"),
            "n_tokens",
            "ids_crc32",
            *["ids"] * with_ids,
        )
    )
