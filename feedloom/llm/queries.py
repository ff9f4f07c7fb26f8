"""The training-data operators applied to a folder of Parquet tables.

Each function takes the session and the folder, works on every row of its table, and returns one row
per document or page. Labels and languages that a model may learn from are chosen by a checksum of
the document id, so the remaining documents can be used to judge it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import (
    digest_index,
    language_parse,
    license_scan,
    merkle,
    mixing,
    packing,
    phrase_index,
    quality_model,
    simhash,
    token_files,
    unigram_counts,
    url_filter,
    whitening,
)
from feedloom.session import fresh_dir

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(folds: int, doc_id: str = "doc_id") -> Column:
    """The document's part of the corpus, from 0 to ``folds`` - 1."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), F.lit(folds))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; documents in part 1 of 3 are held out from learning."""
    where = fresh_dir(spark, "measures")
    docs = _table(spark, root, "documents")
    docs.select("doc_id", quality_model.measures(F.col("text")).alias("measures")).write.parquet(where)
    measured, held_out = spark.read.parquet(where), _fold(3) == 1
    model = quality_model.learn_quality(measured, _table(spark, root, "labels"), ~held_out)
    scored = measured.select("doc_id", held_out.alias("held_out"), quality_model.quality(F.col("measures"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints of four-word shingles differ in at most 4 bits."""
    return simhash.near_duplicates(_table(spark, root, "documents"), shingle=4, distance=4)


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group of equal texts, starting from an empty digest index."""
    path = fresh_dir(spark, "digest-index")
    index = digest_index.open_index(spark, f"digests_{path[-12:]}", path)
    return digest_index.deduplicate(_table(spark, root, "documents"), index)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages of 13 words in every document; 5% of its words make it contaminated."""
    found = phrase_index.find_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"), length=13)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
        "n_near",
    )


def contaminated() -> Column:
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def tokenized_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as coded token ids and report what the files hold.

    ``tokenizers`` is the folder with ``word_bpe_49k.json``, by default ``$TOKENIZER_DIR``.
    """
    path = fresh_dir(spark, "tokens")
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(_table(spark, root, "documents"), path, file, end_id=2)
    return token_files.read_tokens(spark, path)


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Unigram token count of every document, with the pieces of ``piece_bpe_32k.model``."""
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = unigram_counts.ranked_vocabulary(file)
    counts = unigram_counts.count_tokens(F.col("text"), vocabulary)
    return _table(spark, root, "documents").select("doc_id", counts.alias("n_tokens"))


def filtered_pages(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the URL rules on every page."""
    return url_filter.filter_urls(_table(spark, root, "pages"), URL_RULES)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_scan.license_summary(license_scan.scan_licenses(_table(spark, root, "documents")))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; documents in part 0 of 5 are held out from learning."""
    docs, held_out = _table(spark, root, "documents"), _fold(5) == 0
    found = language_parse.identify_language(F.col("text"), language_parse.learn_samples(docs, ~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Write a mix of 150% of the corpus by source weights 5, 2, 1; report the words taken from every document."""
    mixed = mixing.mix_sources(_table(spark, root, "documents"), weights=(5, 2, 1), total=1.5, most=2.0)
    return mixed.drop("text_hash")


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Merkle tree of all documents by language, and a check of a copy in which some rows were changed.

    In every seventh document, by a checksum of its id, the copy has one character more in
    ``n_chars``. The proofs of these must lead to another root.
    """
    doc_id, text, n_chars = F.col("doc_id"), F.col("text"), F.col("n_chars")
    leaf = merkle.row_digest(doc_id, F.col("source"), F.col("lang"), n_chars, text)
    other = merkle.row_digest(doc_id, F.col("source"), F.col("lang"), n_chars + 1, text)
    changed = n_chars.isNotNull() & (F.crc32(doc_id.cast("string")) % 7 == 0)
    leaves = _table(spark, root, "documents").select("doc_id", "lang", leaf.alias("leaf"), F.when(changed, other).alias("other"))
    proved = merkle.prove_rows(leaves, "lang", "doc_id", "leaf")
    folded = merkle.fold(F.coalesce("other", "leaf"), F.col("path")).alias("folded_root")
    proved = proved.select("doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("path")), 256).alias("proof_sha256"), folded)
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on the 32 strongest components of their covariance, a row for each component."""
    vectors = _table(spark, root, "embeddings").where(whitening.finite(F.col("embedding")))
    vectors = vectors.select("vec_id", whitening.fixed_point(F.col("embedding"), 64, 1_000_000).alias("x"))
    model = whitening.fit_whitening(vectors, "x", most=32)
    if model is None or not len(model.variances):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    error = whitening.identity_error(vectors, "x", model)
    found = vectors.select("vec_id", whitening.whiten(F.col("x"), model).alias("found"))
    found = found.select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("place", "whitened"))
    return found.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*map(F.lit, model.explained)), F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents in sequences of 4096 tokens, with the place and checksum of every piece.

    ``tokenizers`` is the folder with ``word_bpe_49k.json``, by default ``$TOKENIZER_DIR``.
    """
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(_table(spark, root, "documents"), file, window=4096, end_id=2)
    length = F.expr("octet_length(ids) div 4").alias("length")
    return pieces.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
