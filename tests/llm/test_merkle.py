"""Proofs of rows against a plain Merkle tree."""

import hashlib
import random
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from feedloom.llm import merkle, queries


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The root of a tree and the siblings on every leaf's path, as (digests before, digests after)."""
    paths, where = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, where):
            run = at // 2 * 2
            path.append(("".join(nodes[run:at]), "".join(nodes[at + 1 : run + 2])))
        nodes, where = [sha("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)], [at // 2 for at in where]
    return nodes[0], paths


def manifest(docs):
    """The expected rows for (doc_id, source, lang, n_chars, text)."""
    groups, found = {}, []
    if not docs:
        return found
    for doc in docs:
        groups.setdefault(doc[2], []).append((doc[0] is not None, doc[0], row_digest(*doc), doc))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: climb([g[2] for g in sorted(groups[lang], key=lambda g: g[:3])]) for lang in order}
    root, ends = climb([trees[lang][0] for lang in order])

    for lang, end in zip(order, ends):
        for (_, doc_id, leaf, doc), path in zip(sorted(groups[lang], key=lambda g: g[:3]), trees[lang][1]):
            path, node = path + end, leaf
            if doc_id is not None and crc32(str(doc_id).encode()) % 7 == 0 and doc[3] is not None:
                node = row_digest(*doc[:3], doc[3] + 1, doc[4])
            for before, after in path:
                node = sha(before + node + after)
            found.append((doc_id, leaf, trees[lang][0], root, sha("".join(a + b for a, b in path)), node, node == root))
    return found


def odd_rows(n):
    draw = random.Random(n)
    langs = ["en"] * 12 + ["de", "fr", None, "", "é", "-"]
    docs = [(i * 3, draw.choice(["web", None]), draw.choice(langs), draw.choice([None, 5, 900]), draw.choice(["", None, "é" * i])) for i in range(n)]
    return docs + docs[:2] + [(None, "web", "en", 3, "no id")] * 2 if n else docs


@pytest.mark.parametrize("n, levels", [(0, 8), (1, 8), (70, 8), (70, 2), (70, 1)])
def test_manifest_equals_a_plain_tree(spark, scratch, monkeypatch, n, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)  # small blocks need several tiers
    docs = odd_rows(n)
    table = spark.createDataFrame(docs, "doc_id long, source string, lang string, n_chars long, text string")
    table.withColumn("tree", F.lit("x")).withColumn("rank", F.lit(0)).write.parquet(f"{scratch}/documents.parquet")
    found = [tuple(row) for row in queries.document_manifest(spark, scratch).collect()]
    assert sorted(found, key=str) == sorted(manifest(docs), key=str)
