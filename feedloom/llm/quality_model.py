"""A text quality classifier learned from good examples and unlabelled text.

Only texts marked as good are trusted; everything else is unlabelled and holds good and bad texts in
an unknown mix. With the share ``prior`` of good texts, the risk of a classifier on bad texts is its
risk on unlabelled text minus ``prior`` times its risk on good texts. This difference is kept from
falling below zero, which stops the model from memorising the unlabelled texts (non-negative risk).

The model is a sum of one step function per measure of a text, so a measure may be suspicious at
both ends. Measures do not depend on the language.
"""

from __future__ import annotations

from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.batches import text_function

MEASURES = (
    "letters", "capitals", "digits", "blanks", "line_breaks", "stops", "other_signs", "word_length",
    "distinct_words", "repeated_words", "distinct_lines", "words_a_line", "signs_a_word", "byte_entropy", "log_words",
)
_CLASS = np.zeros(256, np.int64)  # 0: other signs
_CLASS[[*range(97, 123), *range(128, 256)]] = 1
_CLASS[65:91] = 2
_CLASS[48:58] = 3
_CLASS[[9, 11, 12, 32]] = 4
_CLASS[[10, 13]] = 5
_CLASS[[*b".,;:'\"-?()"]] = 6


def measure(text: bytes | None) -> list[float]:
    """One number for each of :data:`MEASURES`; all 0 for NULL and for texts without words."""
    words = text.split() if text else []
    if not words:
        return [0.0] * len(MEASURES)
    bytes_ = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    kinds = np.bincount(_CLASS, weights=bytes_, minlength=7)
    used = bytes_[bytes_ > 0] / len(text)
    lines = text.split(b"\n")
    n = len(words)
    return [
        *((kinds[[1, 2, 3, 4, 5, 6, 0]]) / len(text)).tolist(),
        (len(text) - kinds[4] - kinds[5]) / n,
        len(set(words)) / n**0.8,  # longer texts of equal quality repeat more
        sum(map(eq, words, words[1:])) / n,
        len(set(lines)) / len(lines),
        min(n / len(lines), 1000.0),
        float(kinds[0] + kinds[6]) / n,
        float(-(used * np.log2(used)).sum()),
        float(np.log1p(n)),
    ]


def measures(text: Column) -> Column:
    """An array with the :data:`MEASURES` of each text."""

    def start():
        return lambda texts: {"measures": [measure(text) for text in texts]}

    return text_function("measures array<double>", start)(text.cast("binary"))["measures"]


class QualityModel:
    """``cuts``: per measure, the steps' borders. ``weights``: per measure, the height of each step."""

    def __init__(self, cuts: np.ndarray, weights: np.ndarray, bias: float):
        self.cuts, self.weights, self.bias = cuts, weights, bias

    @staticmethod
    def steps(cuts: np.ndarray, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, x[:, i], side="right") for i, c in enumerate(cuts)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability that a text is good, for each row of measures."""
        chosen = np.take_along_axis(self.weights, self.steps(self.cuts, x).T, axis=1)
        return 1 / (1 + np.exp(-(chosen.sum(axis=0) + self.bias)))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 12, rounds: int = 1000) -> QualityModel:
    """Minimise the non-negative risk under the logistic loss; rows are texts, columns measures."""
    cuts = np.quantile(unlabelled, np.linspace(0, 1, steps + 1)[1:-1], axis=0).T
    width, n = steps, len(cuts)
    places = [QualityModel.steps(cuts, x) + np.arange(n) * width for x in (good, unlabelled)]
    weights, slope, curve = np.zeros(n * width + 1), np.zeros(n * width + 1), np.zeros(n * width + 1)

    def gradient(rows: np.ndarray, pull: np.ndarray) -> np.ndarray:
        each = np.bincount(rows.ravel(), weights=np.repeat(pull, n), minlength=n * width)
        return np.append(each, pull.sum()) / len(rows)

    for t in range(1, rounds + 1):
        p_good, p_all = (1 / (1 + np.exp(-(weights[x].sum(axis=1) + weights[-1]))) for x in places)
        bad_risk = -np.log(1 - p_all + 1e-12).mean() + prior * np.log(1 - p_good + 1e-12).mean()
        towards_bad = gradient(places[1], p_all) - prior * gradient(places[0], p_good)
        towards_good = prior * gradient(places[0], p_good - 1)
        step = towards_good + towards_bad if bad_risk >= 0 else -towards_bad
        step[:-1] += 1e-4 * weights[:-1]
        slope, curve = 0.9 * slope + 0.1 * step, 0.99 * curve + 0.01 * step**2
        weights -= 0.05 * (slope / (1 - 0.9**t)) / (np.sqrt(curve / (1 - 0.99**t)) + 1e-8)
    return QualityModel(cuts, weights[:-1].reshape(n, width), weights[-1])


def _sample(rows: DataFrame, size: int) -> np.ndarray:
    """The measures of about ``size`` rows, the same ones at every run."""
    share = min(1.0, size / max(1, rows.count()))
    chosen = rows.where(F.pmod(F.xxhash64("doc_id", "measures"), F.lit(1_000_000)) < share * 1_000_000)
    return np.array([r["measures"] for r in chosen.select("measures").toLocalIterator()]).reshape(-1, len(MEASURES))


def learn_quality(measured: DataFrame, labels: DataFrame, learn: Column, sample: int = 20_000) -> QualityModel | None:
    """Fit the model to ``measured`` (``doc_id``, ``measures``) and ``labels`` (``doc_id``, ``quality``).

    Labels count only where ``learn`` holds. Documents marked 1, and never 0, are the good examples;
    all other documents that ``learn`` admits are unlabelled text. The prior is the share of good
    ones among the labelled documents. At most about ``sample`` rows of each kind are used. Without
    a good example there is no model (None).
    """
    marked = labels.where(learn & F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = marked.agg(F.count("*").alias("n"), F.avg("quality").alias("prior")).first()
    if not known["n"] or not known["prior"]:
        return None
    open_ = measured.where(learn)
    good = _sample(open_.join(marked.where("quality = 1"), "doc_id", "left_semi"), sample)
    unlabelled = _sample(open_, sample)
    return fit(good, unlabelled, min(known["prior"], 0.99)) if len(good) else None


def quality(measures_: Column, model: QualityModel | None) -> Column:
    """Score between 0 and 1, higher for better texts; 0.5 without a model."""
    if model is None:
        return F.lit(0.5)

    def start():
        return lambda rows: {"score": model.score(np.array(rows).reshape(-1, len(MEASURES)))}

    return text_function("score double", start)(measures_)["score"]
