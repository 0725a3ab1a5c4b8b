"""Hashed linear classifiers in numpy, and samples of documents to train them on."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.common import text_of

BUCKETS = 1 << 18


class Features:
    """Bags of feature numbers of many documents, end to end."""

    def __init__(self, bags: Iterable[np.ndarray]):
        bags = [np.asarray(b, np.int32) for b in bags]
        self.sizes = np.array([len(b) for b in bags], np.int64)
        self.flat = np.concatenate([*bags, np.empty(0, np.int32)])
        self.rows = np.repeat(np.arange(len(bags), dtype=np.int32), self.sizes)

    def only(self, mask: np.ndarray) -> Features:
        """The same documents with the features of ``mask`` alone."""
        kept, out = mask[self.flat], Features([])
        out.flat, out.rows = self.flat[kept], self.rows[kept]
        out.sizes = np.bincount(out.rows, minlength=len(self.sizes))
        return out

    def counts(self) -> np.ndarray:
        return np.bincount(self.flat, minlength=BUCKETS)

    def scores(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return np.bincount(self.rows, weights[self.flat], len(self.sizes)) + bias

    def gradient(self, by_row: np.ndarray) -> np.ndarray:
        return np.bincount(self.flat, by_row[self.rows], BUCKETS)


def bucket(feature: str) -> int:
    return crc32(feature.encode()) % BUCKETS


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -700, 700)))


def descend(slope: Callable[[np.ndarray, float], tuple[np.ndarray, float]], steps: int, rate: float) -> tuple[np.ndarray, float]:
    """Weights and bias after ``steps`` Adam steps along ``slope(weights, bias)``."""
    at, mean, square = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    for step in range(1, steps + 1):
        weights, bias = slope(at[:-1], at[-1])
        g = np.append(weights, bias)
        mean += 0.1 * (g - mean)
        square += 0.01 * (g * g - square)
        at -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return at[:-1], float(at[-1])


def thinned(rows: DataFrame, key: Column, total: int, most: int) -> DataFrame:
    """``rows`` thinned out by their hash ``key`` to little more than ``most`` of ``total``, however many partitions they are in."""
    share = min(1.0, 1.2 * most / max(total, 1) + 50 / max(total, 1))
    return rows.where(F.pmod(key, F.lit(1 << 32)) < int(share * (1 << 32)))


def sampled_texts(docs: DataFrame, ids: DataFrame, most: int, seed: int = 0, most_chars: int = 8000, around: str | None = None) -> pd.DataFrame:
    """Stretches of up to ``most`` documents (``doc_id``, ``text``) whose id is in ``ids``, drawn by a seeded hash of the id.

    A text longer than ``most_chars`` characters gives one stretch of that
    length from a drawn place, or from where the pattern ``around`` first
    occurs.  The ids are drawn first, so texts are read once and only the
    drawn stretches move.  An id with several texts gives one of them.
    """
    key = F.xxhash64(F.lit(seed), "doc_id")
    ids = ids.select("doc_id").where("doc_id is not null")
    total = ids.agg(F.approx_count_distinct("doc_id")).first()[0]
    chosen = thinned(ids, key, total, most).distinct().orderBy(key, "doc_id").limit(most)
    text = text_of("text")
    spare = F.greatest(F.length(text) - most_chars, F.lit(0))
    at = F.regexp_instr(text, F.lit(around)) - most_chars // 2 if around else F.pmod(F.xxhash64(F.lit(seed), text), spare + 1) + 1
    start = F.greatest(F.lit(1), F.least(at, spare + 1)).cast("int")
    stretches = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("doc_id", F.substring(text, start, F.lit(most_chars)).alias("text"))
    return stretches.groupBy("doc_id").agg(F.min("text").alias("text")).orderBy(key, "doc_id").toPandas()
