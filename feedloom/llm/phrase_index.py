"""Finding benchmark passages in training text with a positional inverted index.

Every benchmark item is cut into windows of consecutive words. The index stores where the words of
these windows stand in the training texts, one list of positions per word and text. It leaves out
places that no window can cover because too few of the words around them follow each other in any.

A window is looked up from its rarest words: the positions of a word, less its offset in the window,
are possible starts. Starts on which the lists of two words meet are compared word by word. All words
equal is a phrase match; up to ``slack`` different words is a proximity match. With the ``slack + 2``
rarest words looked up, two of them are in place in any such match, so none is missed.
"""

from __future__ import annotations

from functools import reduce
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.batches import alphanumeric_words, text_function
from feedloom.session import fresh_dir

#: Distinct benchmark words that a task holds; a larger benchmark is searched in several passes.
MOST_TERMS = 500_000


def _words(text: Column) -> Column:
    def start():
        return lambda texts: {"words": [[w.decode() for w in alphanumeric_words(text)] for text in texts]}

    return text_function("words array<string>", start)(text.cast("binary"))["words"]


def make_windows(items: DataFrame, length: int = 13) -> DataFrame:
    """Distinct windows: ``words``, ``width``, and ``items``, the ids of the items that hold them.

    An item shorter than ``length`` is one window; one without words has none.
    """
    split = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), _words(F.col("text")).alias("all"))
    last = F.greatest(F.size("all") - length, F.lit(0))
    starts = F.explode(F.sequence(F.lit(1), last + 1)).alias("start")
    windows = split.where(F.size("all") > 0).select("item", "all", starts)
    windows = windows.select("item", F.slice("all", F.col("start"), F.lit(length)).alias("words"))
    return windows.groupBy("words").agg(F.collect_set("item").alias("items")).withColumn("width", F.size("words"))


def _covered(known: np.ndarray, width: int, least: int) -> np.ndarray:
    """Places inside some run of ``width`` words of which at least ``least`` are known."""
    if len(known) < width:
        return np.zeros(len(known), bool)
    sums = np.concatenate(([0], np.cumsum(known)))
    begins = np.flatnonzero(sums[width:] - sums[:-width] >= least)
    edges = np.zeros(len(known) + 1, np.int64)
    np.add.at(edges, begins, 1)
    np.add.at(edges, begins + width, -1)
    return np.cumsum(edges[:-1]) > 0


def _neighbours(windows: DataFrame) -> dict[int, set[tuple[bytes, bytes]]]:
    """By width of the window, which words follow each other; a window of one word has (word, empty)."""
    pairs = F.expr("transform(sequence(1, greatest(width - 1, 1)), i -> struct(words[i - 1] AS a, get(words, i) AS b))")
    found: dict[int, set[tuple[bytes, bytes]]] = {}
    for row in windows.select("width", F.explode(pairs).alias("p")).distinct().toLocalIterator():
        found.setdefault(row["width"], set()).add((row["p"]["a"].encode(), (row["p"]["b"] or "").encode()))
    return found


def _passages(neighbours: dict[int, set[tuple[bytes, bytes]]], slack: int):
    """For each text the number of words and the stretches that some window could match.

    A stretch must hold as many pairs of neighbours from the windows as a match has at least: each
    differing word breaks two pairs.
    """

    def start():
        number = {b"": 0}
        for pairs in neighbours.values():
            for pair in pairs:
                for word in pair:
                    number.setdefault(word, len(number))
        known = {
            width: np.unique([number[x] * len(number) + number[y] for x, y in pairs])
            for width, pairs in neighbours.items()
        }

        def find(text):
            words = alphanumeric_words(text)
            codes = np.fromiter(map(number.get, words, repeat(0)), np.int64, len(words))
            pairs = codes[:-1] * len(number) + codes[1:]
            useful = np.zeros(len(words), bool)
            for width, own in known.items():
                if width == 1:
                    useful |= np.isin(codes * len(number), own)
                    continue
                held = own[np.minimum(np.searchsorted(own, pairs), len(own) - 1)] == pairs
                inside = _covered(held, width - 1, width - 1 - 2 * _allowed(width, slack))
                useful[:-1] |= inside
                useful[1:] |= inside
            edges = np.flatnonzero(np.diff(useful, prepend=False, append=False)).tolist()
            passages = [
                {"first": a, "words": [w.decode("utf-8", "replace") for w in words[a:b]]}
                for a, b in zip(edges[::2], edges[1::2])
            ]
            return len(words), passages

        def work(texts):
            n, passages = zip(*map(find, texts)) if texts else ((), ())
            return {"n_words": n, "passages": passages}

        return work

    return text_function("n_words long, passages array<struct<first:int,words:array<string>>>", start)


def _allowed(width: int, slack: int) -> int:
    """Words that may differ in a proximity match; short windows must match in full."""
    return slack if width > 4 * slack else 0


def _search(texts: DataFrame, windows: DataFrame, where: str, slack: int) -> DataFrame:
    """Match windows with ``texts`` (``digest``, ``passages``): ``digest``, ``items``, ``width``, and the start
    positions of phrase and of proximity matches."""
    spark = texts.sparkSession
    passage = texts.select("digest", F.explode("passages").alias("p"))
    word = passage.select("digest", "p.first", F.posexplode("p.words").alias("at", "term"))
    wanted = windows.select(F.explode("words").alias("term")).distinct()
    postings = word.join(wanted, "term", "left_semi").groupBy("term", "digest")
    postings = postings.agg(F.collect_list(F.col("first") + F.col("at")).alias("positions"))
    postings.write.parquet(f"{where}/postings")
    postings = spark.read.parquet(f"{where}/postings")

    common = postings.groupBy("term").agg(F.sum(F.size("positions")).alias("n"))
    terms = windows.select("words", F.posexplode("words").alias("offset", "term")).join(common, "term")
    ranked = terms.groupBy("words").agg(F.array_sort(F.collect_list(F.struct("n", "offset", "term"))).alias("by_n"))
    rare = ranked.select("words", F.explode(F.slice("by_n", 1, slack + 2)).alias("rare"))
    lists = rare.join(postings, F.col("rare.term") == F.col("term")).groupBy("digest", "words")
    starts = lists.agg(F.flatten(F.collect_list(F.expr("transform(positions, p -> p - rare.offset)"))).alias("all"))
    # a start that two lists share stands twice in a row once all are sorted
    meeting = F.expr(
        """array_distinct(IF(size(words) = 1, all,
             flatten(transform(array(array_sort(all)), a -> filter(a, (s, i) -> s = get(a, i - 1))))))"""
    )
    both = starts.select("digest", "words", meeting.alias("starts")).join(windows, "words")
    # how many words differ at each start; a start outside the stored passages has no answer
    compared = F.expr(
        """flatten(transform(passages, p -> transform(
             filter(starts, s -> s >= p.first AND s + width <= p.first + size(p.words)),
             s -> struct(s AS start, size(filter(
               zip_with(slice(p.words, s - p.first + 1, width), words, (x, y) -> x = y), same -> NOT same)) AS other))))"""
    )
    near = both.where(F.size("starts") > 0).join(texts, "digest").select("digest", "items", "width", compared.alias("found"))
    return near.select(
        "digest", "items", "width",
        F.expr("filter(found, f -> f.other = 0).start").alias("phrases"),
        F.expr(f"filter(found, f -> f.other BETWEEN 1 AND {slack} AND width > {4 * slack}).start").alias("near"),
    ).where("size(phrases) + size(near) > 0")


def find_passages(docs: DataFrame, items: DataFrame, length: int = 13, slack: int = 2) -> DataFrame:
    """Benchmark passages in each row of ``docs`` (``doc_id``, ``text``); ``items`` has ``item_id``, ``text``.

    Returns ``doc_id``, ``digest`` (MD5 of the text), ``n_words``, ``n_hit`` (words inside phrase
    matches), ``items`` (ids of the items with phrase matches, sorted as strings) and ``n_near``
    (proximity matches). A NULL or empty text has no words. Equal texts are searched once and
    every row of them gets the result. Other columns are ignored.
    """
    spark = docs.sparkSession
    where = fresh_dir(spark, "phrases")
    make_windows(items, length).write.parquet(f"{where}/windows")
    windows = spark.read.parquet(f"{where}/windows")
    passes = 1 + windows.agg(F.coalesce(F.sum("width"), F.lit(0))).first()[0] // (length * MOST_TERMS)

    found = []
    for i in range(passes):
        part = windows.where(F.pmod(F.xxhash64("words"), F.lit(passes)) == i)
        digest = F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("digest")
        scanned = docs.select("doc_id", digest, _passages(_neighbours(part), slack)(F.col("text").cast("binary")).alias("own"))
        scanned.select("doc_id", "digest", "own.*").write.parquet(f"{where}/{i}/texts")
        texts = spark.read.parquet(f"{where}/{i}/texts")
        useful = texts.where(F.size("passages") > 0).select("digest", "passages").dropDuplicates(["digest"])
        found.append(_search(useful, part, f"{where}/{i}", slack))

    hits = reduce(DataFrame.unionByName, found).groupBy("digest").agg(
        F.flatten(F.collect_list(F.expr("transform(phrases, s -> struct(s AS a, s + width AS b))"))).alias("spans"),
        F.flatten(F.collect_list(F.when(F.size("phrases") > 0, F.col("items")))).alias("items"),
        F.sum(F.size("near")).alias("n_near"),
    )
    union = F.expr(
        """aggregate(array_sort(spans), struct(0 AS n, 0 AS upto),
             (had, s) -> struct(had.n + greatest(0, s.b - greatest(s.a, had.upto)) AS n, greatest(had.upto, s.b) AS upto),
             had -> had.n)"""
    )
    hits = hits.select("digest", union.alias("n_hit"), F.array_sort(F.array_distinct("items")).alias("items"), "n_near")
    rows = spark.read.parquet(f"{where}/0/texts").select("doc_id", "digest", "n_words")
    return rows.join(hits, "digest", "left").select(
        "doc_id", "digest", "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
    )
