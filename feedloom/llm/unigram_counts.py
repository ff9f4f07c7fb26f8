"""Counting unigram tokens without building them.

An Aho-Corasick automaton finds every vocabulary piece in a word. Going through the ends of these
matches, dynamic programming carries the best score so far and the number of pieces that reach it.
Of equal scores, the path whose last piece starts first wins, as in the tokenizers library. No token
list is ever made, and each distinct word of a task is counted once.
"""

from __future__ import annotations

import math

import ahocorasick
import numpy as np
from pyspark.sql import Column

from feedloom.llm.batches import WordTable, text_function

_BLANK = "▁"
_UNKNOWN_PENALTY = 10.0  # an unknown character scores this much less than the worst piece


def ranked_vocabulary(model_file: str) -> dict[str, float]:
    """The pieces of a SentencePiece model with log-probabilities by Zipf's law.

    BPE models list their pieces from the most to the least common but hold no probabilities, so
    the piece of rank ``r`` gets ``-log(r)``. Control, unknown and byte pieces are left out.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    usual = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return {model.id_to_piece(i): -math.log(rank) for rank, i in enumerate(usual, 1)}


class UnigramCounter:
    def __init__(self, vocabulary: dict[str, float]):
        self.unknown = min(vocabulary.values(), default=0.0) - _UNKNOWN_PENALTY
        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()

    def count(self, word: str) -> int:
        """Tokens of one word. Neighbouring unknown characters form one token."""
        best, pieces, strange = [0.0], [0], [False]
        found = self.matches.iter(word) if len(self.matches) else iter(())
        end, match = next(found, (-1, None))
        for at in range(len(word)):
            score, tokens, unknown, single = -math.inf, 0, False, False
            while end == at:  # the longest match comes first
                length, own = match
                single |= length == 1
                start = at + 1 - length
                if best[start] + own > score:
                    score, tokens = best[start] + own, pieces[start] + 1
                end, match = next(found, (-1, None))
            if not single and best[at] + self.unknown > score:
                score, tokens, unknown = best[at] + self.unknown, pieces[at] + (not strange[at]), True
            best.append(score)
            pieces.append(tokens)
            strange.append(unknown)
        return pieces[-1]


def count_tokens(text: Column, vocabulary: dict[str, float]) -> Column:
    """Number of unigram tokens of each text; 0 for NULL and for texts without words.

    Words are split at ASCII white space, which is dropped, and start with the blank sign.
    """

    def start():
        counter = UnigramCounter(vocabulary)
        table = WordTable(lambda words: [counter.count(_BLANK + w.decode("utf-8", "replace")) for w in words])

        def work(texts):
            found = table.look_up(text.split() if text else [] for text in texts)
            counts = np.array(table.values, np.int64)
            return {"tokens": [int(counts[own].sum()) for own in found]}

        return work

    return text_function("tokens long", start)(text.cast("binary"))["tokens"]
