"""Toxicity scores from confirmed toxic examples and unlabelled text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.common import text_of
from roadflow.llm.linear import BUCKETS, Features, bucket, descend, sampled_texts, sigmoid

WORDS = regex.compile(r"\p{L}+")
STEMS = (5, 7)
STEP = 50  # texts are scored in stretches of twice as many words, each half over the next


def stem_features(stems: Counter[str]) -> set[int]:
    """Feature numbers of word beginnings and of how often they occur; a beginning that only goes with a longer one adds nothing."""
    for longer in [s for s in stems if len(s) == STEMS[1]]:
        if stems[longer] == stems[longer[: STEMS[0]]]:
            del stems[longer[: STEMS[0]]]
    return {bucket(f"{stem}-" if n == 1 else f"{stem}--") for stem, n in stems.items()}


def bag(text: str) -> np.ndarray:
    """Feature numbers of a text: its words, their beginnings, and beginnings that several of its words share."""
    words = set(WORDS.findall(text.lower()))
    stems = Counter(word[:n] for n in STEMS for word in words if len(word) >= n)
    found = {bucket(w) for w in words}
    found |= stem_features(stems)
    return np.fromiter(found, np.int64, len(found))


def telling(positive: Features, mixed: Features, most: int = 2000, least: int = 3) -> np.ndarray:
    """The features that set the toxic examples apart most clearly from the unlabelled text, as a mask.

    All others say little about one document but add up to noise over a long one.
    """
    p, u = positive.counts(), mixed.counts()
    n, m = max(len(positive.sizes), 1), max(len(mixed.sizes), 1)
    share = (p + u) / (n + m)
    contrast = (p / n - u / m) / np.sqrt(np.maximum(share * (1 - share) * (1 / n + 1 / m), 1e-12))
    contrast[p < least] = 0
    mask = np.zeros(BUCKETS, bool)
    top = np.argsort(-contrast)[:most]
    mask[top[contrast[top] > 5]] = True
    return mask


def fit(toxic: list[str], unlabelled: list[str], prior: float, steps: int = 150, rate: float = 0.05,
        keep: float = 1e-4) -> tuple[np.ndarray, float]:
    """A linear classifier trained with the non-negative positive-unlabelled risk.

    With sigmoid loss, the risk of calling unlabelled text toxic is corrected
    by the share ``prior`` of toxic text in it: prior * R(toxic as clean) +
    max(0, R(unlabelled as toxic) - prior * R(toxic as toxic)).  Where the
    corrected part is below zero, which only overfitting can bring about, its
    gradient is reversed.  ``keep`` is the weight of the L2 penalty.
    """
    positive, mixed = Features(map(bag, toxic)), Features(map(bag, unlabelled))
    kept = telling(positive, mixed)
    positive, mixed = positive.only(kept), mixed.only(kept)

    def slope(weights, bias):
        p, u = sigmoid(positive.scores(weights, bias)), sigmoid(mixed.scores(weights, bias))
        dp, du = p * (1 - p) / max(len(p), 1), u * (1 - u) / max(len(u), 1)
        negative = u.mean() - prior * p.mean()
        if negative >= 0:
            on_p, on_u = -2 * prior * dp, du
        else:
            on_p, on_u = prior * dp, -du
        return positive.gradient(on_p) + mixed.gradient(on_u) + keep * weights, on_p.sum() + on_u.sum()

    return descend(slope, steps, rate)


class Scorer(dict):
    """Scores texts with few weighted features; remembers for each word which of them it brings."""

    def __init__(self, weights: dict[int, float], bias: float, most: int = 1 << 19):
        super().__init__()
        self.weights, self.bias, self.most = weights, bias, most

    def __missing__(self, word: str):
        if len(self) >= self.most:
            self.clear()
        stems = [word[:n] for n in STEMS if len(word) >= n]
        stems = tuple(s for s in stems if bucket(f"{s}-") in self.weights or bucket(f"{s}--") in self.weights)
        own = bucket(word)
        brought = self[word] = (own, stems) if own in self.weights or stems else None
        return brought

    def stretch(self, brought: set) -> float:
        """Log-odds of a stretch of text from what its distinct words bring."""
        found = {word for word, _ in brought}
        stems = Counter(stem for _, own in brought for stem in own)
        found |= stem_features(stems)
        return self.bias + sum(self.weights.get(f, 0.0) for f in found)

    def score(self, text: str) -> float:
        """The score of the most toxic stretch of a text.

        The best of very many clean stretches rises by chance, so from 100
        stretches on each has to be the clearer the more there are.
        """
        words = WORDS.findall(text.lower())
        last = max(0, -(-len(words) // STEP) - 2)
        stretches: dict[int, set] = {}
        for at, brought in enumerate(map(self.__getitem__, words)):
            if brought:
                for n in {min(at // STEP, last), min(max(at // STEP - 1, 0), last)}:
                    stretches.setdefault(n, set()).add(brought)
        best = max(map(self.stretch, stretches.values()), default=self.bias)
        if len(stretches) <= last:
            best = max(best, self.bias)
        return float(sigmoid(best - 0.4 * np.log(max(1.0, (last + 1) / 100))))


def score_column(text: Column, weights: np.ndarray, bias: float) -> Column:
    used = {int(f): float(weights[f]) for f in np.flatnonzero(weights)}

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(used, bias)
        for texts in batches:
            yield pd.Series([scorer.score(t) for t in texts], dtype="float64")

    return score(text)


def score_toxicity(
    docs: DataFrame, labels: DataFrame, learn_from: Column, most_toxic: int = 3000, most_unlabelled: int = 6000, seed: int = 0
) -> DataFrame:
    """Score every document (``doc_id``, ``text``) from 0 to 1, higher where it is likelier toxic.

    ``labels`` has ``doc_id`` and ``toxic``.  ``learn_from`` is a condition on
    ``doc_id``: other rows give neither labels nor text to the classifier.  It
    is trained on stretches of at most ``most_toxic`` confirmed toxic texts and
    ``most_unlabelled`` texts drawn from all; only their number and the share
    of toxic labels, counted over all labels, enter besides.  Returns ``doc_id,
    score`` for each row; null texts are read as empty, repeated rows are
    scored alike.  Whole texts are scored, stretch by stretch, so a text of any
    length is toxic if part of it is and not because it is long.  Without toxic
    examples every score is 0, to rounding; an empty table gives an empty result.
    """
    known = labels.where(learn_from & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    pool = docs.where(learn_from)
    toxic = sampled_texts(pool, known.where("toxic = 1"), most_toxic, seed)["text"]
    if len(toxic):
        weights, bias = fit(list(toxic), list(sampled_texts(pool, pool, most_unlabelled, seed)["text"]), prior)
    else:
        weights, bias = np.zeros(BUCKETS), -np.inf
    return docs.select("doc_id", score_column(text_of("text"), weights, bias).alias("score"))
