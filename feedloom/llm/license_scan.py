"""Finding licence notices, whole or partly quoted, in texts.

The words of all licence templates form one suffix automaton. Each text streams through it once,
which gives its matching statistics: for every word, the longest run of words ending there that
some template holds. Long matches near each other form a region, and only regions are compared
with single templates: matches that follow each other both in the region and in a template are
chained into one span. A template is reported when a span covers enough of its words and holds
those that tell the licence from its relatives, unless a longer notice holds them as well. A
notice with a few other words changed is therefore still found.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.batches import alphanumeric_words, text_function
from feedloom.llm.license_templates import common_templates
from feedloom.llm.suffix_automaton import SuffixAutomaton

#: Short phrases that are reported wherever they stand.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

TEMPLATES = common_templates()

SPANS = (
    "n_words long, places array<struct<word:int,label:string>>, "
    "spans array<struct<label:string,first_word:int,last_word:int,covered:double>>"
)


class _Template:
    """The words of one template, and where its telling passages (in braces) begin and end."""

    def __init__(self, label: str, text: str):
        self.label, self.words, self.telling = label, [], []
        for i, part in enumerate(re.split("[{}]", text)):
            begin = len(self.words)
            self.words += alphanumeric_words(part.encode())
            if i % 2:
                self.telling.append((begin, len(self.words)))
        self.telling = self.telling or [(0, 0)]
        self.needed = {w for begin, end in self.telling for w in self.words[begin:end]}
        self.automaton = SuffixAutomaton()
        self.automaton.add(self.words, label)
        self.automaton.spread_ends()

    def matches(self, words: tuple, min_match: int) -> list[tuple[int, int, int]]:
        """Longest common runs: first word in ``words``, first word in the template, length."""
        edges, suffix, length = self.automaton.edges, self.automaton.suffix, self.automaton.length
        found, state, matched = [], 0, 0
        for at, word in enumerate((*words, None)):
            if word not in edges[state]:
                if matched >= min_match:
                    found.append((at - matched, self.automaton.ends[state][self.label] + 1 - matched, matched))
                while state and word not in edges[state]:
                    state = suffix[state]
                matched = length[state]
            if word in edges[state]:
                state, matched = edges[state][word], matched + 1
        return found


class LicenseScanner:
    """Scans the words of one text after the other; see :func:`scan_licenses` for the parameters."""

    def __init__(self, phrases: dict, templates: dict, min_match: int, max_gap: int, min_cover: float):
        self.min_match, self.max_gap, self.min_cover = min_match, max_gap, min_cover
        self.templates = [
            _Template(label, text)
            for label, texts in templates.items()
            for text in ([texts] if isinstance(texts, str) else texts)
        ]
        short = {phrase: alphanumeric_words(phrase.encode()) for phrase in phrases}
        self.number: dict[bytes, int] = {}
        self.automaton = SuffixAutomaton()
        for sequence in [*(t.words for t in self.templates), *short.values()]:
            self.automaton.add([self.number.setdefault(w, len(self.number)) for w in sequence])
        self.spans_of = lru_cache(10_000)(self._spans)  # notices repeat
        # for each state, the phrases that end there: (words in the phrase, label)
        self.closing: list[list[tuple[int, str]]] = [[] for _ in self.automaton.length]
        for phrase, sequence in short.items():
            state = 0
            for w in sequence:
                state = self.automaton.edges[state][self.number[w]]
            self.closing[state].append((len(sequence), phrases[phrase]))
        for state in sorted(range(1, len(self.closing)), key=self.automaton.length.__getitem__):
            self.closing[state] = self.closing[state] + self.closing[self.automaton.suffix[state]]
        self.shortest = min([min_match, *map(len, short.values())])

    def scan(self, text: bytes | None) -> tuple[int, list, list]:
        """Number of words, phrase places (first word, label), and template spans of one text."""
        words = alphanumeric_words(text)
        known = np.fromiter((w in self.number for w in words), bool, len(words))
        edge = np.flatnonzero(np.diff(known, prepend=False, append=False))
        places: list[tuple[int, str]] = []
        matches: list[tuple[int, int]] = []
        for begin, end in zip(edge[::2].tolist(), edge[1::2].tolist()):
            if end - begin >= self.shortest:  # no other run of template words can hold a match
                self._stream(words, begin, end, places, matches)
        return len(words), sorted(places), self._regions(words, matches)

    def _stream(self, words: list, begin: int, end: int, places: list, matches: list) -> None:
        edges, suffix, length = self.automaton.edges, self.automaton.suffix, self.automaton.length
        state = matched = 0
        for at in range(begin, end):
            symbol = self.number[words[at]]
            if symbol not in edges[state]:
                if matched >= self.min_match:
                    matches.append((at - matched, at))
                while state and symbol not in edges[state]:
                    state = suffix[state]
                matched = length[state]
            if symbol in edges[state]:
                state, matched = edges[state][symbol], matched + 1
            places += [(at - n + 1, label) for n, label in self.closing[state] if n <= matched]
        if matched >= self.min_match:
            matches.append((end - matched, end))

    def _regions(self, words: list, matches: list[tuple[int, int]]) -> list[tuple[str, int, int, float]]:
        regions: list[list[int]] = []
        for start, end in matches:
            if regions and start - regions[-1][1] <= self.max_gap:
                regions[-1][1] = end
            else:
                regions.append([start, end])
        return sorted(
            (label, begin + first, begin + last, covered)
            for begin, end in regions
            for label, first, last, covered in self.spans_of(tuple(words[begin:end]))
        )

    def _spans(self, words: tuple) -> list[tuple[str, int, int, float]]:
        """Label, first word, last word and covered share of the notices in a region."""
        present, found = set(words), []
        for template in self.templates:
            if template.needed <= present:
                found += self._chain(template, template.matches(words, self.min_match))
        spans, held = [], []
        for covered, share, label, places, telling in sorted(found, key=lambda x: (-x[0], -x[1], x[2])):
            if not any(telling <= other for other in held):
                held.append(places)
                spans.append((label, min(places), max(places), share))
        return spans

    def _chain(self, template: _Template, matches: list[tuple[int, int, int]]) -> list[tuple]:
        """Spans of one template: words covered, their share, label, matched places, telling places."""
        chains: list[list[tuple[int, int, int]]] = []
        for start, begin, n in matches:
            if chains:
                before, begun, length = chains[-1][-1]
                if start - before - length <= self.max_gap and begin + n > begun + length:
                    chains[-1].append((start, begin, n))
                    continue
            chains.append([(start, begin, n)])
        found = []
        for chain in chains:
            covered = len({begin + i for _, begin, n in chain for i in range(n)})
            telling = [
                next((range(start + a - begin, start + b - begin) for start, begin, n in chain if begin <= a and b <= begin + n), None)
                for a, b in template.telling
                if b
            ]
            if covered >= self.min_cover * len(template.words) and None not in telling:
                places = frozenset(start + i for start, _, n in chain for i in range(n))
                own = frozenset(i for part in telling for i in part) or places
                found.append((covered, covered / len(template.words), template.label, places, own))
        return found


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    templates: dict[str, str | list[str]] = TEMPLATES,
    min_match: int = 3,
    max_gap: int = 8,
    min_cover: float = 0.6,
) -> DataFrame:
    """Licence phrases and template spans of each row of ``docs`` (``doc_id``, ``text``).

    Matches of at least ``min_match`` words are chained when at most ``max_gap`` words lie between
    them. A span counts when it covers ``min_cover`` of its template and has the words that stand in
    braces there. Rows with a NULL or empty
    text have no words, places or spans. Repeated rows are scanned each on their own; other
    columns of ``docs`` are ignored. Word positions start at 0.
    """

    def start():
        scanner = LicenseScanner(phrases, templates, min_match, max_gap, min_cover)

        def work(texts):
            n, places, spans = zip(*map(scanner.scan, texts)) if texts else ((), (), ())
            return {
                "n_words": n,
                "places": [[{"word": w, "label": x} for w, x in own] for own in places],
                "spans": [
                    [{"label": x, "first_word": a, "last_word": b, "covered": c} for x, a, b, c in own] for own in spans
                ],
            }

        return work

    found = text_function(SPANS, start)(F.col("text").cast("binary"))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def license_summary(spans: DataFrame) -> DataFrame:
    """One line per text: phrase places, their labels, all labels, and the best coverage.

    ``score`` is the largest covered share of a template; a text with a whole phrase scores 1.
    """
    own = F.array_distinct(F.col("places.label"))
    every = F.array_distinct(F.concat(own, F.col("spans.label")))
    return spans.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").cast("long").alias("first_word"),
        F.array_max("places.word").cast("long").alias("last_word"),
        F.array_join(F.array_sort(own), ",").alias("base_labels"),
        F.array_join(F.array_sort(every), ",").alias("labels"),
        F.when(F.size("places") > 0, F.lit(1.0))
        .otherwise(F.least(F.coalesce(F.array_max("spans.covered"), F.lit(0.0)), F.lit(1.0)))
        .alias("score"),
    )
