"""From raw documents to a deduplicated, decontaminated and mixed corpus of token ids.

Every stage takes the session, the documents its predecessor kept, and the folder of tables. Its
result is written as Parquet and read again for the next stage. All stages but the last return rows
with the columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import language_parse, mixing, phrase_index, queries, simhash, token_files
from feedloom.session import fresh_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: NULL, empty or without a letter.

    If no document has a language to learn from, every text with a letter stays.
    """
    samples = language_parse.learn_samples(docs, F.lit(True))
    if not samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    language = language_parse.identify_language(F.col("text"), samples)["lang_pred"]
    return docs.where(language != language_parse.UNDETERMINED)


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents as one struct, ``doc``, beside a 128-bit ``key`` of id and text: no column of theirs can clash then."""
    parts = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("-")) for c in ("doc_id", "text")]
    return docs.select(F.struct("*").alias("doc"), F.unhex(F.md5(F.concat_ws("\n", *parts))).alias("key"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Of rows that repeat id and text, one stays. Groups stay apart if their ids are NULL or shared.
    Texts without words, NULL and empty ones too, are one group.
    """
    where = fresh_dir(spark, "fingerprints")
    prints = _keyed(docs).select("doc.doc_id", "key", simhash.simhash(F.col("doc.text"), 4).alias("fingerprint"))
    prints.write.parquet(where)
    grouped = simhash.name_groups(spark.read.parquet(where), distance=4)
    first = grouped.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("root")
    first.agg(F.min("key").alias("key"), F.count("*").alias("rows")).write.parquet(f"{where}-kept")
    first = spark.read.parquet(f"{where}-kept")
    # a key for each group: too many for the driver, which a broadcast would take them through
    kept = _keyed(docs).join(first.select("key").hint("merge"), "key", "left_semi")
    if first.where("rows > 1").limit(1).count():
        kept = kept.dropDuplicates(["key"])
    return kept.select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up 5% or more; NULL and empty texts stay."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = phrase_index.find_passages(docs, benchmark, length=13)
    digest = F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("digest")
    dirty = found.where(queries.contaminated()).select("digest").distinct()
    return docs.select(F.struct("*").alias("doc"), digest).join(dirty, "digest", "left_anti").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights.

    A document comes as often as the mix takes its words, rounded to whole documents. Texts without
    words, NULL and empty ones too, are left out. Rows are sorted by their place in the mix, so the
    written files hold the sources close to their shares in every stretch.
    """
    keyed = _keyed(docs)
    sources = keyed.select(F.col("key").alias("doc_id"), "doc.text", "doc.source")
    mix = mixing.schedule_documents(sources, weights=(5, 2, 1), total=1.5, most=2.0).withColumnRenamed("doc_id", "key")
    return keyed.join(mix, "key").repartitionByRange("slot", "place").sortWithinPartitions("slot", "place").select("doc.*")


def _in_stored_order(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """Ids and texts with the columns that tell where each row stands in the Parquet files it comes from.

    Rows that come from no file are told apart by their ids.
    """
    try:
        stored = docs.metadataColumn("_metadata")
        part = F.regexp_extract(stored["file_name"], r"^part-(\d+)", 1).cast("int").alias("part")
        placed = docs.select("doc_id", "text", part, stored["file_name"].alias("file"), stored["row_index"].alias("row"))
        return placed, ["part", "file", "row"]
    except AnalysisException:
        return docs, ["doc_id"]


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the corpus as coded token ids; returns where each document stands in the files.

    Documents keep the order of the files they are read from, which is that of the mix. NULL and
    empty texts are a closing id each.
    """
    path = fresh_dir(spark, "corpus-tokens")
    placed, order = _in_stored_order(docs)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(placed, path, tokenizer, end_id=2, order=order)
    return token_files.read_tokens(spark, path)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir`` and return the last one's result."""
    work = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
