"""Generalised suffix automaton: accepts every substring of every sequence added to it."""

from __future__ import annotations

from collections.abc import Hashable, Iterable


class SuffixAutomaton:
    """States are numbered from 0, the root.

    ``edges[s]`` maps a symbol to the next state, ``suffix[s]`` is the state of the longest suffix
    that occurs in more places, and ``length[s]`` is the length of the longest string of ``s``.
    ``ends[s]`` maps the name of a sequence to one end position of the strings of ``s`` in it; it
    is complete after :meth:`spread_ends`.
    """

    def __init__(self) -> None:
        self.edges: list[dict] = [{}]
        self.suffix = [-1]
        self.length = [0]
        self.ends: list[dict] = [{}]

    def _state(self, length: int, edges: dict, suffix: int) -> int:
        self.edges.append(edges)
        self.suffix.append(suffix)
        self.length.append(length)
        self.ends.append({})
        return len(self.length) - 1

    def _split(self, source: int, symbol: Hashable) -> int:
        """The state that ``source`` reaches by ``symbol``, holding no string longer than that path."""
        target = self.edges[source][symbol]
        if self.length[target] == self.length[source] + 1:
            return target
        part = self._state(self.length[source] + 1, dict(self.edges[target]), self.suffix[target])
        self.suffix[target] = part
        while source >= 0 and self.edges[source].get(symbol) == target:
            self.edges[source][symbol] = part
            source = self.suffix[source]
        return part

    def add(self, sequence: Iterable[Hashable], name: Hashable = None) -> None:
        last = 0
        for position, symbol in enumerate(sequence):
            if symbol in self.edges[last]:
                last = self._split(last, symbol)
            else:
                new, at = self._state(self.length[last] + 1, {}, 0), last
                while at >= 0 and symbol not in self.edges[at]:
                    self.edges[at][symbol] = new
                    at = self.suffix[at]
                if at >= 0:
                    self.suffix[new] = self._split(at, symbol)
                last = new
            self.ends[last].setdefault(name, position)

    def spread_ends(self) -> None:
        """A string ends wherever a longer string that it closes ends."""
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            for name, position in self.ends[state].items():
                self.ends[self.suffix[state]].setdefault(name, position)
