"""Coded token files must round-trip; URL cascades must agree with the rules."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedloom.llm import token_coder, token_files, url_filter
from feedloom.session import fresh_dir


@pytest.mark.parametrize("size", [0, 1, 15, 4097])
@pytest.mark.parametrize("kind", ["random", "repeated", "skewed"])
def test_blocks_round_trip(size, kind):
    draw = np.random.default_rng(size)
    ids = {"random": draw.integers(0, token_coder.MOST_ID + 1, size), "repeated": np.arange(size) % 3,
           "skewed": draw.zipf(1.3, size) % 50_000}[kind]
    odds, blocks = token_coder.encode(ids, 1000)
    assert token_coder.decode(odds, blocks).tolist() == ids.tolist()
    if len(blocks) > 1:  # blocks do not depend on each other
        assert token_coder.decode(odds, blocks[1:2]).tolist() == ids[1000:2000].tolist()


def test_damage_is_noticed():
    odds, blocks = token_coder.encode(np.arange(500))
    block = bytearray(blocks[0])
    block[40] ^= 1  # deliberately corrupted
    with pytest.raises(ValueError):
        token_coder.decode(odds, [bytes(block)])
    with pytest.raises(ValueError):
        token_coder.decode(odds[:-9], blocks)


def test_coding_beats_plain_frequencies_and_zlib(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet").orderBy("doc_id")
    encode = token_files.text_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), drops_blanks=True)
    ids = np.concatenate(encode([(row.text or "").encode() for row in docs.select("text").collect()]))
    odds, blocks = token_coder.encode(ids)
    shares = np.bincount(ids)[np.unique(ids)] / len(ids)
    coded = len(odds) + sum(map(len, blocks))
    assert coded < -(shares * np.log2(shares)).sum() * len(ids) / 8
    assert coded < len(zlib.compress(ids.astype("<u2").tobytes()))


def test_token_files_hold_the_tokenizer_ids_in_order(spark, odd_docs, no_docs):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = fresh_dir(spark, "tokens")
    token_files.write_tokens(odd_docs, path, file)
    rows = sorted(token_files.read_tokens(spark, path, with_ids=True).collect(), key=lambda r: r.start)
    tokenizer, start = Tokenizer.from_file(file), 0
    texts = sorted(((r.doc_id, r.text or "") for r in odd_docs.collect()), key=lambda r: (r[0] is not None, r[0]))
    for row, (doc_id, text) in zip(rows, texts, strict=True):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc_id, start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    token_files.write_tokens(no_docs, path + "-none", file)
    assert token_files.read_tokens(spark, path + "-none").count() == 0


def test_cascade_is_exact_for_its_universe(spark):
    draw = random.Random(6)
    keys = sorted({f"k{draw.randrange(10**6)}" for _ in range(3000)})
    listed = set(draw.sample(keys, 700))
    def frame(rows):
        return spark.createDataFrame([(k,) for k in rows], "key string")

    cascade = url_filter.BloomCascade(frame(listed), frame(keys), bits=3, hashes=2)
    assert len(cascade.levels) > 2
    assert {r.key for r in frame(keys).where(cascade.holds(F.col("key"))).collect()} == listed


def test_rules(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    urls = {"http://A.Example.net/en/1?x": ("example.net/en/", "allow"), "http://a.example.net/de": ("net/", "block"),
            "https://x.org/": (None, "allow"), "http://b.net": (None, "allow"), "b.net/": (None, "allow"), None: (None, "allow"),
            "ftp://q.net/#://z.org/": ("net/", "block")}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.filter_urls(pages, rules).collect()}
    assert got == dict(enumerate(urls.values()))
    assert url_filter.filter_urls(pages.where("false"), rules).count() == 0
