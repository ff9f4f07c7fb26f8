"""Packed sequences hold every token once, without gaps or padding."""

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedloom.llm import packing, queries

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TOKENIZER = Tokenizer.from_file(FILE)


def token_ids(text):
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2]


def sequences(pieces):
    """Joins pieces (doc_id, doc_tokens, start, ids, sequence_id, offset) and checks that none overlaps."""
    lines = defaultdict(list)
    for p in pieces:
        lines[p.sequence_id].append((p.offset, np.frombuffer(p.ids, "<u4").tolist()))
    assert sorted(lines) == list(range(len(lines)))
    for line in lines.values():
        end = 0
        for offset, ids in sorted(line):
            assert offset == end and ids
            end += len(ids)
    return [[x for _, ids in sorted(lines[n]) for x in ids] for n in sorted(lines)]


@pytest.mark.parametrize("window", [8, 64, 1024])
def test_every_token_is_packed_once(spark, odd_docs, window):
    draw = random.Random(window)
    rows = [(100 + i, "red fox " * draw.randrange(60)) for i in range(150)]
    docs = odd_docs.select("doc_id", "text", odd_docs.score.alias("place")).unionByName(
        spark.createDataFrame(rows, "doc_id long, text string"), allowMissingColumns=True)
    pieces = packing.pack_documents(docs, FILE, window).collect()
    lengths = [len(s) for s in sequences(pieces)]
    short = [n for n in lengths if n != window]
    assert short == sorted(set(short), reverse=True) and all(n & (n - 1) == 0 for n in lengths)

    found = defaultdict(list)
    for p in pieces:
        found[p.doc_id].append((p.start, p.doc_tokens, np.frombuffer(p.ids, "<u4").tolist()))
    for doc_id, text in {(r.doc_id, r.text) for r in docs.collect()}:
        want = token_ids(text)
        copies = 2 if doc_id == 6 else 1
        own = [(start + i, x) for start, n, ids in found[doc_id] for i, x in enumerate(ids) if n == len(want)]
        assert sorted(own) == sorted([*enumerate(want)] * copies)


def test_query(spark, odd_docs, no_docs, scratch):
    odd_docs.write.parquet(f"{scratch}/documents.parquet")
    rows = queries.packed_documents(spark, scratch).collect()
    word = token_ids("word " * 5000)
    long = sorted((r for r in rows if r.doc_id == 7), key=lambda r: r.start)
    assert [r.start for r in long][:2] == [0, 4096] and sum(r.length for r in long) == 5001 == long[0].doc_tokens
    for r in long:
        assert r.ids_crc32 == crc32(np.array(word[r.start : r.start + r.length], "<u4").tobytes())
    no_docs.write.parquet(f"{scratch}/none/documents.parquet")
    assert queries.packed_documents(spark, f"{scratch}/none").collect() == []


def test_plan_keeps_most_documents_whole():
    draw = np.random.default_rng(1)
    lengths = (draw.lognormal(6.5, 0.9, 20_000).astype(int) + 5) % 4096
    counts = np.bincount(lengths, minlength=4097)
    counts[0] = 0
    combos = packing.combinations(counts, 4096)
    assert set(combos.sum(axis=1).tolist()) <= {4096, 2048, 1024, 512}
    repeats = packing.round_repeats(combos, packing.solve_repeats(combos, counts), counts)
    used = np.bincount(combos.ravel(), np.repeat(repeats, 3), 4097)[1:]
    assert (used <= counts[1:]).all() and used.sum() > 0.85 * counts.sum()
