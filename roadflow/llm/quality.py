"""Text quality from heuristic labellers that vote, and a classifier that learns from their agreement."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.llm.common import materialize, text_of
from roadflow.llm.linear import Features, bucket, descend, sigmoid, thinned

_ASCII = np.arange(256)
_UPPER = (_ASCII >= 65) & (_ASCII <= 90)
_LOWER = (_ASCII >= 97) & (_ASCII <= 122)
_DIGIT = (_ASCII >= 48) & (_ASCII <= 57)
_PLAIN = np.isin(_ASCII, np.frombuffer(b" \n\r\t.,;:'\"-()?", np.uint8)) | (_ASCII >= 128)
_SYMBOL = ~(_UPPER | _LOWER | _DIGIT | _PLAIN)

_STRETCH = 1000  # words among which repetition is measured; in a longer stretch, any text repeats itself more

# Each labeller: the measure it looks at, and the level from which it calls a text bad.
LABELLERS = [("symbols", 0.03), ("upper", 0.4), ("marks", 0.1), ("echo", 0.1), ("sameness", 0.85), ("marked", 0.2)]


def measures(text: str) -> dict[str, float]:
    """What the labellers look at, each from 0 to 1."""
    words = text.split()
    n = max(len(words), 1)
    kinds = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    letters = kinds[_UPPER | _LOWER].sum()
    ends = Counter(w[-1] for w in words)
    return {
        "symbols": kinds[_SYMBOL].sum() / max(len(text), 1),
        "upper": kinds[_UPPER].sum() / max(letters, 1),
        "marks": sum(len(w) == 1 and not w.isalnum() for w in words) / n,
        "echo": sum(map(str.__eq__, words, words[1:])) / n,
        "sameness": 1 - sum(len(set(words[at : at + _STRETCH])) for at in range(0, len(words), _STRETCH)) / n,
        "marked": sum(m for c, m in ends.items() if not c.isalnum() and c not in ".,;:'\"-)?") / n,
    }


def votes(found: dict[str, float], n_words: int) -> str:
    """One letter per labeller: x where it calls the text bad, else a dot.  Texts of under five words are let be."""
    return "".join("x" if n_words >= 5 and found[m] >= level else "." for m, level in LABELLERS)


def shape(word: str) -> str:
    """A word's form: a, A or 0 for its first character and for the rest, and its last mark if it has one."""
    def kind(part: str) -> str:
        return "A" if part.isupper() else "a" if part.islower() else "0" if part.isdigit() else "."

    return kind(word[:1]) + kind(word[1:]) + ("" if word[-1].isalnum() else word[-1])


def profile(text: str, shapes: dict[str, str]) -> tuple[str, list[int]]:
    """The labellers' votes on a text and the features of the linear scorer: word forms by how common they are."""
    words = text.split()
    found = measures(text)
    forms: Counter[str] = Counter()
    for word, n in Counter(words).items():
        form = shapes.get(word)
        if form is None:
            if len(shapes) >= 1 << 18:
                shapes.clear()
            form = shapes[word] = shape(word)
        forms[form] += n
    bag = {bucket(f"{form} {int(np.log2(n / len(words)))}") for form, n in forms.items() if 16 * n >= len(words)}
    bag.update(bucket(f"{m} {int(np.ceil(20 * value))}") for m, value in found.items())
    return votes(found, len(words)), sorted(bag)


@F.pandas_udf(T.StructType([T.StructField("votes", T.StringType()), T.StructField("bag", T.ArrayType(T.IntegerType()))]))
def profiles(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    shapes: dict[str, str] = {}
    for texts in batches:
        yield pd.DataFrame([profile(t, shapes) for t in texts], columns=["votes", "bag"])


def agreement(counts: dict[str, int], rounds: int = 100, share: float = 0.8) -> dict[str, float]:
    """The probability that a text is good, for each pattern of votes, from how often the patterns occur.

    Expectation-maximisation over a hidden quality.  Each labeller has a
    chance of its own to object to a bad text and to a good one.  They start
    at 0.5 and 0.05 and follow from where the labellers agree, so one that
    objects where no other does comes to count for little.  Silence is no
    evidence: bad text has many kinds, and each concerns few labellers.  A
    text without objections keeps the belief ``share`` that it is good.
    """
    if not counts:
        return {}
    patterns = sorted(counts)
    number = np.array([counts[p] for p in patterns], float)
    objects = np.array([[v == "x" for v in p] for p in patterns], float)
    chance = np.repeat([[0.5], [0.05]], objects.shape[1], axis=1)  # on bad, on good
    for _ in range(rounds):
        joint = np.log([1 - share, share]) + objects @ np.log(chance).T
        belief = np.exp(joint - np.logaddexp.reduce(joint, axis=1, keepdims=True))
        weight = belief * number[:, None]
        chance = (weight.T @ objects + [[1], [0.1]]) / (weight.sum(0)[:, None] + 2)
    return dict(zip(patterns, belief[:, 1].tolist(), strict=True))


def fit(bags: list, good: np.ndarray, steps: int = 200, rate: float = 0.1, keep: float = 1e-3) -> tuple[np.ndarray, float]:
    """Logistic regression of the probabilities ``good`` on hashed features."""
    rows = Features(bags)

    def slope(weights, bias):
        off = (sigmoid(rows.scores(weights, bias)) - good) / max(len(good), 1)
        return rows.gradient(off) + keep * weights, off.sum()

    return descend(slope, steps, rate)


def train(profiled: DataFrame, most: int = 20_000, seed: int = 0) -> tuple[np.ndarray, float]:
    """The scorer's weights, from a table of ``doc_id``, ``votes`` and ``bag``.

    The votes of all rows enter the agreement of the labellers; the linear
    scorer learns the resulting probabilities on at most ``most`` drawn rows.
    """
    counts = {r.votes: r.n for r in profiled.groupBy("votes").agg(F.count("*").alias("n")).collect()}
    good = agreement(counts)
    key = F.xxhash64(F.lit(seed), "doc_id", "bag")
    sample = thinned(profiled.select("doc_id", "votes", "bag"), key, sum(counts.values()), most).distinct()
    sample = sample.orderBy(key, "doc_id").limit(most).select("votes", "bag").toPandas()
    return fit(list(sample["bag"]), sample["votes"].map(good).to_numpy(float))


def _score_bags(bags: Column, weights: np.ndarray, bias: float) -> Column:
    used = {int(f): float(weights[f]) for f in np.flatnonzero(weights)}

    @F.pandas_udf("double")
    def score(batch: pd.Series) -> pd.Series:
        return pd.Series([float(sigmoid(bias + sum(used.get(int(f), 0.0) for f in bag))) for bag in batch], dtype="float64")

    return score(bags)


def score_quality(docs: DataFrame, most: int = 20_000, seed: int = 0) -> DataFrame:
    """``doc_id``, ``votes`` and ``score`` (0 to 1, higher is better) of every document (``doc_id``, ``text``).

    No labels are used.  Null texts are read as empty; texts of a few words
    get no votes and are taken for what most texts are; all measures are shares,
    so length alone makes no text worse; repeated rows are scored alike; other
    columns are ignored; an empty table gives an empty result.
    """
    profiled = materialize(docs.select("doc_id", profiles(text_of("text")).alias("of")).select("doc_id", "of.*"), "profiles")
    weights, bias = train(profiled, most, seed)
    return profiled.select("doc_id", "votes", _score_bags(F.col("bag"), weights, bias).alias("score"))


def keep_good(docs: DataFrame, least: float = 0.5, most: int = 20_000, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` that score at least ``least``, with all their columns.

    Rows are stored with their features, so that each text is read by Python
    once and only the features are scored.
    """
    profiled = docs.select(F.struct("*").alias("row"), "doc_id", profiles(text_of("text")).alias("of"))
    profiled = materialize(profiled.select("row", "doc_id", "of.*"), "profiled-documents")
    weights, bias = train(profiled, most, seed)
    return profiled.where(_score_bags(F.col("bag"), weights, bias) >= least).select("row.*")
