"""URL filter lists as Bloom filter cascades: exact membership without a join.

A rule is a host and a path, written together (``example.com/de/``). It fits its host and all
subdomains if the path of the URL starts with the rule's. The keys that can match are therefore
known from the URL alone: its last one, two, ... host labels with the first characters of its path,
in the few shapes that the rules have.

The first Bloom filter of a cascade encodes the listed keys, the second the keys of the corpus that
the first takes for listed, the third the listed keys that the second catches, and so on until
nothing is mistaken. For every key of that corpus, the first filter that lacks it settles the
answer, so membership is exact. The filters are small and reach the tasks as scalar subqueries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 2)


class BloomCascade:
    """Exact test of string keys against ``listed``, for all keys of ``universe``.

    Both are DataFrames with one column ``key``. ``bits`` a key and ``hashes`` set the share of
    false positives that each level leaves to the next.
    """

    def __init__(self, listed: DataFrame, universe: DataFrame, bits: int = 10, hashes: int = 4):
        self.hashes = hashes
        self.levels: list[tuple[Column, int]] = []
        inside = listed.distinct().checkpoint()
        encoded, other = inside, universe.distinct().join(inside, "key", "left_anti")
        while size := encoded.count():
            self.levels.append(self._filter(encoded, len(self.levels), -(-size * bits // 64) * 64))
            mistaken = other.where(self._holds(F.col("key"), len(self.levels) - 1)).checkpoint()
            encoded, other = mistaken, encoded

    def _places(self, key: Column, level: int, bits: int) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(level * self.hashes + i), key), F.lit(bits)) for i in range(self.hashes)]

    def _filter(self, keys: DataFrame, level: int, bits: int) -> tuple[Column, int]:
        """The filter's 64-bit words as an array, and its number of bits."""
        place = F.explode(F.array(*self._places(F.col("key"), level, bits))).alias("place")
        one = F.expr("bit_or(shiftleft(1L, cast(place % 64 AS int)))").alias("bits")
        words = keys.select(place).groupBy(F.expr("place div 64").alias("word")).agg(one)
        every = keys.sparkSession.range(bits // 64).withColumnRenamed("id", "word").join(words, "word", "left")
        row = every.agg(F.array_sort(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("x"))
        return row.select("x.bits").checkpoint().scalar(), bits

    def _holds(self, key: Column, level: int) -> Column:
        words, bits = self.levels[level]
        tests = [
            F.getbit(F.get(words, F.floor(place / 64).cast("int")), (place % 64).cast("int")) == 1
            for place in self._places(key, level, bits)
        ]
        return reduce(Column.__and__, tests)

    def holds(self, key: Column) -> Column:
        """True for listed keys, false for all other keys of the universe."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(self._holds(key, level), answer).otherwise(level % 2 == 1)
        return answer


def filter_urls(pages: DataFrame, rules: dict[str, str], otherwise: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages``.

    ``rules`` maps rules to verdicts. The longest rule that fits decides; a URL that no rule fits
    gets ``otherwise`` and a NULL rule. A NULL URL or one without ``://`` has an empty host and path.
    Repeated rows are judged each on their own; other columns are ignored.
    """
    spark = pages.sparkSession
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    shapes = sorted({(rule.partition("/")[0].count(".") + 1, len(rule) - len(rule.partition("/")[0])) for rule in rules})
    keys = [F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, n)) for labels, n in shapes]
    if not keys:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    universe = urls.select(F.explode(F.array(*keys)).alias("key"))
    found = []
    for verdict in sorted(set(rules.values())):
        listed = spark.createDataFrame([(rule,) for rule, v in rules.items() if v == verdict], "key string")
        cascade = BloomCascade(listed, universe)
        found += [
            F.when(cascade.holds(key), F.struct(F.length(key).alias("n"), key.alias("rule"), F.lit(verdict).alias("verdict")))
            for key in keys
        ]
    best = F.greatest(*found) if len(found) > 1 else found[0]
    return urls.select("*", best.alias("best")).select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )
