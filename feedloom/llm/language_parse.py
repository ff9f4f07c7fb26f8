"""Language identification by cross-parsing: which language's text explains a text in fewest phrases?

For every language, a suffix automaton holds sample words of labelled text. A text is cut greedily
into the longest phrases that occur in the sample. A text of the same language needs few, long
phrases; with ``c`` phrases over ``n`` characters and a sample of ``m`` characters, the
cross-parsing entropy is ``c * log2(m) / n`` bits per character. The smallest one wins.

Phrases end at word ends, so the phrase counts of a text are the sums over its words, and each
distinct word is parsed once. All new words of a batch walk through an automaton side by side.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.batches import WordTable, text_function
from feedloom.llm.suffix_automaton import SuffixAutomaton

UNDETERMINED = "und"
_LETTERS = re.compile(r"[^\W\d_]+")
_SPOTS = 1_000_000_000  # a text's hash puts it on one of them
_LONGEST = 48  # longer runs of letters are parsed in pieces of this length


def _pieces(text: str) -> list[str]:
    """Lower-case runs of letters, each between blanks that mark its ends."""
    runs = _LETTERS.findall(text.lower())
    if not all(map(str.isalpha, runs)):  # signs such as a half or a Roman eight count as word characters
        runs = "".join(x if x.isalpha() else " " for x in " ".join(runs)).split()
    runs = (f" {run} " for run in runs)
    return [run[i : i + _LONGEST] for run in runs for i in range(0, len(run), _LONGEST)]


class CrossParser:
    """Counts phrases of words against one sample per language."""

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        letters = sorted({x for words in samples.values() for word in words for x in word})
        self.symbol = np.zeros(0x110000, np.int16)  # 0: occurs in no sample
        self.symbol[[ord(x) for x in letters]] = np.arange(1, len(letters) + 1)
        self.tables, self.bits = [], []
        for language in self.languages:
            automaton = SuffixAutomaton()
            for word in samples[language]:
                automaton.add(self._symbols(word).tolist())
            table = np.zeros((len(automaton.length), len(letters) + 1), np.int32)
            for state, edges in enumerate(automaton.edges):
                table[state, list(edges)] = list(edges.values())
            self.tables.append(table)
            self.bits.append(math.log2(max(2, sum(map(len, samples[language])))))

    def _symbols(self, text: str) -> np.ndarray:
        return self.symbol[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]

    def phrases(self, pieces: list[str]) -> np.ndarray:
        """Phrases that each piece needs, one column per language."""
        counts = np.zeros((len(pieces), len(self.languages)), np.int32)
        if not pieces:
            return counts
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        order = np.argsort(-sizes, kind="stable")
        first = (np.cumsum(sizes) - sizes)[order]
        symbols = self._symbols("".join(pieces))
        open_at = np.searchsorted(-sizes[order], -np.arange(sizes.max()), side="left")  # pieces longer than i
        for column, table in enumerate(self.tables):
            state, found = np.zeros(len(pieces), np.int32), np.zeros(len(pieces), np.int32)
            for i, n in enumerate(open_at.tolist()):
                symbol = symbols[first[:n] + i]
                before = state[:n]
                after = table[before, symbol]
                found[:n] += (before == 0) | (after == 0)  # a phrase begins here
                state[:n] = np.where(after == 0, table[0, symbol], after)
            counts[order, column] = found
        return counts


def _of_words(parser: CrossParser):
    """For WordTable: characters and phrases of each whitespace-separated word."""

    def compute(words: list[str]) -> list[np.ndarray]:
        pieces = [_pieces(word) for word in words]
        owner = np.repeat(np.arange(len(words)), [len(p) for p in pieces])
        flat = [x for own in pieces for x in own]
        rows = np.zeros((len(words), 1 + len(parser.languages)), np.int32)
        np.add.at(rows, owner, np.column_stack([np.fromiter(map(len, flat), np.int32, len(flat)), parser.phrases(flat)]))
        return list(rows)

    return compute


def _stretches(longest: int, parts: int = 4) -> Column:
    """The whole ``text``, or if it is too long, a stretch of each quarter at a place given by ``hash``."""
    size = longest // parts
    quarter = F.floor(F.length("text") / parts)
    begin = F.pmod("hash", quarter - size + 1)
    cut = [F.col("text").substr((begin + i * quarter + 1).cast("int"), F.lit(size)) for i in range(parts)]
    return F.when(F.length("text") <= longest, F.col("text")).otherwise(F.concat_ws(" ", *cut))


def learn_samples(
    docs: DataFrame, learn: Column, documents: int = 300, characters: int = 20_000, longest: int = 20_000
) -> dict[str, list[str]]:
    """Sample words per value of ``lang``, from the rows where ``learn`` holds.

    The sample is bounded: about ``documents`` different texts per language, at least one, chosen
    by a hash of the text. Of a text longer than ``longest`` characters, as many are read, in
    stretches from all over it. The words of these texts are taken by falling frequency until they
    hold ``characters`` characters, the same for all languages; a hash orders equally frequent ones.
    """
    known = docs.where(learn & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    known = known.select("lang", "text", F.xxhash64("text").alias("hash"))
    spot = F.pmod("hash", F.lit(_SPOTS))
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts"), F.min(spot).alias("first")).collect()
    if not sizes:
        return {}
    last = {r["lang"]: max(r["first"], int(documents / r["texts"] * _SPOTS)) for r in sizes}
    chosen = known.where(spot <= F.create_map(*[F.lit(x) for pair in last.items() for x in pair])[F.col("lang")])
    chosen = chosen.select("lang", _stretches(longest).alias("text")).distinct()
    counts: dict[str, Counter] = {lang: Counter() for lang in last}
    for row in chosen.toLocalIterator():
        counts[row["lang"]].update(_pieces(row["text"]))
    samples = {}
    for lang, words in counts.items():
        room, taken = characters, []
        for word, _ in sorted(words.items(), key=lambda x: (-x[1], crc32(x[0].encode()), x[0])):
            if room < len(word):
                break
            taken.append(word)
            room -= len(word)
        if taken:
            samples[lang] = taken
    return samples


_parsers: dict[int, CrossParser] = {}


def identify_language(text: Column, samples: dict[str, list[str]]) -> Column:
    """A struct of ``lang_pred`` and ``score`` for each text.

    ``score`` is 1 when the second-best language needs infinitely more bits than the best and 0.5
    at a tie, which goes to the language that sorts first. A text that is NULL or has no letter
    gets ``und`` and score 0, and so does every text when there are no samples.
    """
    languages = sorted(samples)

    def start():
        key = hash(tuple((k, tuple(samples[k])) for k in languages))
        if key not in _parsers:  # kept for the next tasks of this worker process
            _parsers.clear()
            _parsers[key] = CrossParser(samples)
        parser = _parsers[key]
        table, bits = WordTable(_of_words(parser), limit=200_000), np.array(parser.bits)

        def work(texts):
            best, score = [], []
            found = table.look_up(text.split() if text else [] for text in texts)
            values = np.array(table.values, np.int32).reshape(-1, 1 + len(languages))
            for own in found:
                total = values[own].sum(axis=0, dtype=np.int64)
                if not total[0] or not languages:
                    best.append(UNDETERMINED)
                    score.append(0.0)
                    continue
                entropy = total[1:] * bits / total[0]
                first = int(entropy.argmin())
                rest = np.delete(entropy, first)
                best.append(languages[first])
                score.append(float(rest.min() / (rest.min() + entropy[first])) if len(rest) else 1.0)
            return {"lang_pred": best, "score": score}

        return work

    return text_function("lang_pred string, score double", start)(text)
