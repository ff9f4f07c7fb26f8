"""Operators on documents against plain Python versions, on small made-up rows."""

import hashlib
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from feedloom.llm import (
    digest_index,
    language_parse,
    license_scan,
    mixing,
    phrase_index,
    quality_model,
    simhash,
    unigram_counts,
)
from feedloom.llm.suffix_automaton import SuffixAutomaton
from feedloom.session import fresh_dir


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "a b c d e f b c d e".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert simhash.fingerprint(b"A b c  d e f B c d\te") == want
    assert simhash.fingerprint(b"a b") == xxhash.xxh64_intdigest("a b", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0


def test_groups_of_fingerprints_equal_brute_force(spark):
    draw = random.Random(1)
    prints = [0]
    for _ in range(40):  # clusters and chains around random values, some far beyond one link
        value = draw.getrandbits(64)
        for _ in range(draw.randrange(1, 12)):
            prints.append(value)
            for bit in draw.sample(range(64), draw.randrange(1, 6)):
                value ^= 1 << bit
    root = {p: p for p in prints}

    def top(p):
        return p if root[p] == p else top(root[p])

    for a in prints:
        for b in prints:
            if bin(a ^ b).count("1") <= 4:
                root[top(a)] = top(b)
    rows = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in enumerate(prints)], "doc_id long, fingerprint long")
    got = {r.doc_id: r.component_id for r in simhash.name_groups(rows).collect()}
    smallest = {}
    for i, p in enumerate(prints):
        smallest.setdefault(top(p), i)
    assert got == {i: smallest[top(p)] for i, p in enumerate(prints)}


def test_fingerprints_are_not_broadcast(spark, capsys):
    rows = spark.createDataFrame([(i, i) for i in range(8)], "doc_id long, fingerprint long")
    simhash.name_groups(rows).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    got = {(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicates(odd_docs).collect()}
    assert {(i, c) for i, _, c in got} >= {(1, 1), (2, 1), (3, 3), (4, 3), (6, 6), (7, 7)}
    assert (3, "0" * 16, 3) in got
    assert simhash.near_duplicates(no_docs).count() == 0


def test_exact_duplicates_keep_the_largest_id_and_earlier_batches(spark, odd_docs, no_docs):
    index = digest_index.open_index(spark, "digests_for_test", fresh_dir(spark, "index"), 2)
    for _ in range(2):  # the second run finds its own digests
        rows = digest_index.deduplicate(odd_docs, index, 2).collect()
        assert len(rows) == 9
        assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows if r.doc_id in (3, 4, 6)) == [
            (3, 4, 2, False), (4, 4, 2, True), (6, 6, 2, False), (6, 6, 2, True)]
        assert {r.text_sha256 for r in rows if r.doc_id == 4} == {hashlib.sha256(b"").hexdigest()}
    later = spark.createDataFrame([(99, "")], "doc_id long, text string")
    assert digest_index.deduplicate(later, index, 2).first().keep_id == 4
    assert digest_index.deduplicate(no_docs, index, 2).count() == 0


def test_benchmark_passages(spark, odd_docs):
    passage = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    altered = passage.replace("five", "5")
    docs = spark.createDataFrame(
        [(1, f"x {passage.upper()} y"), (2, passage.replace("seven", "7th")), (3, None), (4, f"{altered} one"), (5, "tiny item tiny")],
        "doc_id long, text string")
    items = spark.createDataFrame([(10, passage), (9, "tiny"), (8, None), (7, passage)], "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.n_near > 0) for r in phrase_index.find_passages(docs, items).collect()}
    assert got == {1: (16, 14, ["10", "7"], False), 2: (14, 0, [], True), 3: (0, 0, [], False),
                   4: (15, 0, [], True), 5: (3, 2, ["9"], False)}
    assert phrase_index.find_passages(odd_docs, items.where("false")).where("n_hit > 0").count() == 0


def test_suffix_automaton_accepts_exactly_the_substrings():
    words = ["abcbc", "bcbcd", "aab"]
    automaton = SuffixAutomaton()
    for word in words:
        automaton.add(word, word)
    automaton.spread_ends()
    draw = random.Random(2)
    for _ in range(500):
        text = "".join(draw.choices("abcd", k=draw.randrange(1, 6)))
        state = 0
        for x in text:
            state = automaton.edges[state].get(x) if state is not None else None
        holders = {w for w in words if text in w}
        assert (set(automaton.ends[state]) if state is not None else set()) == holders


def test_licence_notices(spark, odd_docs):
    texts = ["All rights reserved. CC-BY all rights reserved", "licensed under the apache licence version 2 0", "cc all by", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in license_scan.license_summary(license_scan.scan_licenses(docs)).collect()}
    assert (got[0].n_base, got[0].first_word, got[0].last_word, got[0].base_labels) == (3, 0, 5, "cc-by,reserved")
    assert got[1].labels == "apache-2.0" and 0.6 <= got[1].score < 1
    assert (got[2].labels, got[2].score, got[2].first_word) == ("", 0.0, None)
    assert got[3].n_words == 0
    assert license_scan.scan_licenses(odd_docs).count() == 9


@pytest.mark.parametrize(("text", "labels"), [
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", ["cc-by-4.0"]),
    ("Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", ["cc-by-nc-4.0"]),
    ("under the Creative Commons Attribution-Non-Commercial-ShareAlike 3.0 Unported License", ["cc-by-nc-sa-3.0"]),
    ("Photo: CC BY-SA 4.0", ["cc-by-sa-4.0"]),
    ("This work is licensed under the GNU General Public License, version 2.", ["gpl-2.0"]),
    ("This work is licensed under the GNU General Public License, version 3.", ["gpl-3.0"]),
    ("This work is licensed under the GNU General Public License.", ["gpl"]),
    ("you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
     "the Free Software Foundation; either version 2.1 of the License, or any later version", ["lgpl-2.1"]),
    ("GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007", ["agpl-3.0"]),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice appears in all copies", ["isc"]),
    ("Released under the BSD License.", ["bsd"]),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the Software), to deal in the Software without restriction", ["mit"]),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
     "the following conditions are met:", ["bsd"]),
    ("Released under the Foo License.", []),
    ("Licensed under the MIT License or the Apache License, Version 2.0", ["apache-2.0", "mit"]),
    ("SPDX-License-Identifier: GPL-2.0-or-later", ["gpl-2.0"]),
])
def test_related_licences_are_told_apart(text, labels):
    scanner = license_scan.LicenseScanner(license_scan.PHRASES, license_scan.TEMPLATES, 3, 8, 0.6)
    assert [span[0] for span in scanner.scan(f"Some words before. {text} And more words after.".encode())[2]] == labels


def test_languages(odd_docs, no_docs):
    learnt = language_parse.learn_samples(odd_docs, F.lit(True), documents=10**6)
    found = odd_docs.select("doc_id", language_parse.identify_language(F.col("text"), learnt).alias("f")).collect()
    got = {r.doc_id: r.f.lang_pred for r in found}
    assert got == {1: "en", 2: "en", 3: "und", 4: "und", 5: "und", 6: "de", 7: "en", None: "en"}
    assert language_parse.learn_samples(no_docs, F.lit(True)) == {}
    nothing = odd_docs.select(language_parse.identify_language(F.col("text"), {})["lang_pred"]).distinct().collect()
    assert [r[0] for r in nothing] == ["und"]


def test_language_samples_come_from_all_texts_and_places(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    copies = [(f"copy {x}", x) for x in ("xa", "xb", "xc", "xd", "xe") for _ in range(200)]  # one text per language
    pairs = " ".join(x + y for x in letters for y in letters)
    docs = spark.createDataFrame([*copies, ("long", "alpha " * 5000 + "omega " * 5000), ("pairs", pairs)], "lang string, text string")
    learnt = language_parse.learn_samples(docs, F.lit(True), documents=1, characters=400)
    assert learnt["copy xa"] == [" xa "] and len(learnt) == 7
    assert {" alpha ", " omega "} <= set(learnt["long"])
    assert len({word[1] for word in learnt["pairs"]}) > 13


def test_phrase_counts_equal_a_greedy_parse():
    samples = {"x": [" abab ", " bca "], "y": [" ccc "]}
    parser = language_parse.CrossParser(samples)
    draw = random.Random(3)
    words = [" " + "".join(draw.choices("abcz", k=draw.randrange(1, 9))) + " " for _ in range(200)]

    def greedy(word, sample):
        n = 0
        while word:
            size = max([k for k in range(1, len(word) + 1) if any(word[:k] in s for s in sample)], default=1)
            word, n = word[size:], n + 1
        return n

    assert parser.phrases(words).tolist() == [[greedy(w, samples["x"]), greedy(w, samples["y"])] for w in words]


def test_mix_reaches_its_targets(spark, odd_docs, no_docs):
    docs = spark.createDataFrame(
        [(i, "w " * (1 + i * 7 % 90), "abc"[min(i % 7, 2)]) for i in range(900)], "doc_id long, text string, source string")
    rows = mixing.mix_sources(docs, block=50, part_rows=40).collect()
    sizes = {r.source_size: r.target for r in rows}
    assert len(rows) == 900 and len(sizes) == 3
    for size, target in sizes.items():
        assert abs(sum(r.taken for r in rows if r.source_size == size) - target) <= 1
    assert all(r.taken <= 2 * r.size for r in rows)
    assert sorted(rows) == sorted(mixing.mix_sources(docs, block=50, part_rows=40).collect())
    assert mixing.mix_sources(odd_docs).count() == 9 and mixing.mix_sources(no_docs).count() == 0


def test_mix_interleaves_its_sources(spark):
    docs = spark.createDataFrame(
        [(i, "w " * (1 + i * 7 % 90), "abc"[min(i % 7, 2)]) for i in range(900)], "doc_id long, text string, source string")
    documents, pieces = mixing.schedule_pieces(docs, block=50, part_rows=40)
    size = {r.doc_id: r.size for r in documents.collect()}
    pieces = pieces.orderBy("slot", "place").collect()
    words = {}  # of the pieces of each slot, without gaps or overlaps
    for p in pieces:
        assert p.place == words.get(p.slot, 0) and 0 <= p.first_word <= p.last_word < size[p.doc_id]
        words[p.slot] = p.place + p.last_word - p.first_word + 1
    assert sum(n < 50 for n in words.values()) <= 3 and max(words.values()) == 50
    slots = sorted({(p.slot, p.source) for p in pieces})
    assert len(slots) == len(words)
    for source in "abc":
        share = sum(s == source for _, s in slots) / len(slots)
        for i in range(0, len(slots) // 2, 40):  # every stretch has the sources near their shares
            assert abs(sum(s == source for _, s in slots[i : i + 40]) - 40 * share) <= 4


def test_shares_stop_at_the_limit():
    assert mixing.share_out([100, 100, 100], (5, 2, 1), 1.5, 2) == pytest.approx([200, 500 / 3, 250 / 3])


def test_quality_is_learnt_from_good_and_unlabelled_text(spark, odd_docs):
    draw = random.Random(4)
    words = "the house of a friend stands near this river and its garden".split()
    good = [" ".join(draw.choices(words, k=60)) for _ in range(400)]
    bad = [" ".join(w.upper() + "!!" for w in draw.choices(words, k=60)) for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    measured = docs.select("doc_id", quality_model.measures(F.col("text")).alias("measures")).persist()
    # prior: 8 of 10 labelled documents are good
    labels = docs.where("doc_id % 5 = 0").select("doc_id", (F.col("doc_id") < 400).cast("int").alias("quality"))
    model = quality_model.learn_quality(measured, labels, F.col("doc_id") % 3 != 1)
    rows = measured.where("doc_id % 3 = 1").select("doc_id", quality_model.quality(F.col("measures"), model).alias("s")).collect()
    assert sum((r.s >= 0.5) == (r.doc_id < 400) for r in rows) / len(rows) > 0.95
    odd = odd_docs.select(quality_model.quality(quality_model.measures(F.col("text")), model).alias("s")).collect()
    assert len(odd) == 9 and all(0 <= r.s <= 1 for r in odd)
    assert quality_model.learn_quality(measured, labels.where("false"), F.lit(True)) is None


def test_unigram_counts_equal_the_tokenizer(odd_docs):
    from tokenizers import Tokenizer, models

    vocabulary = {"▁": -2.0, "a": -1.0, "b": -1.0, "ab": -2.0, "▁a": -3.0, "ba": -1.5, "aba": -3.0, "bb": -2.5}
    tokenizer = Tokenizer(models.Unigram([("<unk>", -3.0), *vocabulary.items()], 0, False))
    counter, draw = unigram_counts.UnigramCounter(vocabulary), random.Random(5)
    for _ in range(500):
        word = "▁" + "".join(draw.choices("aabbxé", k=draw.randrange(0, 12)))
        assert counter.count(word) == len(tokenizer.encode(word).ids), word
    counts = odd_docs.select("doc_id", unigram_counts.count_tokens(F.col("text"), vocabulary).alias("n")).collect()
    assert {r.doc_id: r.n for r in counts if r.doc_id in (3, 4)} == {3: 0, 4: 0}


def test_words_are_lower_cased_runs():
    from feedloom.llm.batches import alphanumeric_words

    text = "Één Two_3 \x00x`É~"
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    assert [w.decode() for w in alphanumeric_words(text.encode())] == re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_numbers_are_no_letters():
    assert [language_parse._pieces(text) for text in ("½", "² ³ 7", "Ⅷ ①", "_!")] == [[]] * 4
    assert language_parse._pieces("Ab½ñ 三") == [" ab ", " ñ ", " 三 "]
