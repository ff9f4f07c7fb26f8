"""Stages of the corpus pipeline on small made-up rows."""

import corpus_pipeline
from feedloom.session import fresh_dir


def test_unlabelled_texts_pass_the_language_stage(spark, odd_docs):
    unlabelled = odd_docs.selectExpr("doc_id", "text", "source", "CAST(NULL AS STRING) AS lang")
    kept = corpus_pipeline.keep_known_languages(spark, unlabelled, "")
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "2", "6", "6", "7", "None"]


def test_groups_with_null_or_shared_ids_keep_a_text_each(spark):
    texts = ["a red fox ran over the hill", "my blue boat lies at the old pier", "we bake bread each morning at six"]
    rows = [(i, text) for i in (None, 5) for text in texts[:2]] + [(None, texts[2])] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [(texts[0], 5), (texts[1], 5), (texts[2], None)]


def test_groups_to_keep_are_not_broadcast(spark, odd_docs, capsys):
    corpus_pipeline.drop_near_duplicates(spark, odd_docs, "").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_stages_keep_columns_of_any_name(spark, odd_docs, no_docs, scratch):
    passage = "the quick brown fox jumps over the lazy dog near the old river bank today"
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    names = ["doc", "key", "digest", "text_hash", "copies", "a.b", "_row", "_digest"]
    kept = {}
    for source in (odd_docs, no_docs):
        docs = source.select("*", *[source.source.alias(name) for name in names])
        for name, stage in corpus_pipeline.STAGES[:4]:
            found = stage(spark, docs, scratch)
            assert found.columns == docs.columns
            kept.setdefault(name, sorted({str(r.doc_id) for r in found.collect()}))
    everything = ["1", "2", "3", "4", "5", "6", "7", "None"]
    assert kept["language"] == ["1", "2", "6", "7", "None"]
    assert kept["near_duplicates"] == ["1", "3", "5", "6", "7", "None"]
    assert kept["decontamination"] == [x for x in everything if x not in "12"]
    assert set(kept["mixing"]) <= {"1", "2", "5", "6", "7", "None"}


def test_tokens_are_written_in_the_order_of_the_mix(spark):
    rows = [(i, f"{'rare' if i % 4 else 'common'} text {i} " + "of some words " * 900, "ab"[i % 4 == 0]) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    where = fresh_dir(spark, "mixed")
    corpus_pipeline.mix_sources(spark, docs, "").write.parquet(where)
    found = corpus_pipeline.write_tokens(spark, spark.read.parquet(where), "").orderBy("start").collect()
    written = [r.doc_id for r in found]
    assert written != sorted(written)
    sources = [rows[i][2] for i in written]
    share = sources.count("b") / len(sources)
    for end in range(10, len(sources)):  # every beginning of the corpus holds the sources close to their shares
        assert abs(sources[:end].count("b") - share * end) < 4
    unstored = corpus_pipeline.write_tokens(spark, docs, "").orderBy("start").collect()
    assert [r.doc_id for r in unstored] == list(range(80))


def test_whole_run_takes_odd_and_no_rows(spark, odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        folder = fresh_dir(spark, "tables")
        docs.write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([("b1", "one two three")], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
        found = corpus_pipeline.run(spark, folder).collect()
        assert bool(found) == (docs is odd_docs)
        assert {r.doc_id for r in found} <= {1, 6, 7, None}
