"""Personal data in texts: exact patterns, and a tagger that learns their surroundings and finds variants."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.llm import tagger
from roadflow.llm.common import text_of
from roadflow.llm.linear import sampled_texts

KINDS = ["email", "ip", "card", "phone"]
WINDOW, STRIDE = 64, 32
# What the text around personal data looks like to Spark: an address, an international number, or many digits.
LIKELY = r"[A-Za-z0-9]@[A-Za-z0-9-]+\.[A-Za-z0-9]|\+[0-9][ ().0-9-]{6}|[0-9]\.[0-9]+\.[0-9]+\.[0-9]|[0-9](?:[ -]?[0-9]){15}"
_TRIGGER = re.compile(r"[0-9@]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A number is tried from its first digit only: if it fails there, it fails from every later one.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")
SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
    T.StructField("base", T.BooleanType())]))


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the exact patterns by kind, then start; each kind is matched from left to right without overlaps."""
    if not _TRIGGER.search(text):
        return []
    spans, end = [], 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < domain.start():
            end = domain.end()
            spans.append(("email", start, end))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _NO_DIGIT.sub("", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_NO_DIGIT.sub("", m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def windows(text: str) -> list[int]:
    """Starts of the overlapping windows that hold a digit or an at sign; no personal data of these kinds is elsewhere."""
    starts = {at for m in _TRIGGER.finditer(text) for at in (m.start() // STRIDE - 1, m.start() // STRIDE)}
    return [max(0, at) * STRIDE for at in sorted({max(0, a) for a in starts})]


def window_codes(text: str, starts: list[int]) -> np.ndarray:
    codes = np.full((len(starts), WINDOW), tagger.PAD)
    for row, at in enumerate(starts):
        part = tagger.encode(text[at : at + WINDOW])
        codes[row, : len(part)] = part
    return codes


def examples(texts: list[str], most: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Windows and their tags (0: none, else the kind) from texts labelled by the exact patterns.

    Up to half of the ``most`` windows hold personal data, however rare it is; the others are drawn from the rest.
    """
    codes, truth = [], []
    for text in texts:
        tags = np.zeros(len(text) + WINDOW + STRIDE, np.int64)
        for kind, start, end in reversed(pattern_spans(text)):
            tags[start:end] = KINDS.index(kind) + 1
        starts = windows(text)
        codes.append(window_codes(text, starts))
        truth += [tags[at : at + WINDOW] for at in starts]
    codes = np.concatenate([*codes, np.empty((0, WINDOW), np.int64)])
    truth = np.array(truth, np.int64).reshape(-1, WINDOW)
    order = np.random.default_rng(seed).permutation(len(codes))
    tagged = truth[order].any(axis=1)
    some = order[tagged][: most // 2]
    chosen = np.concatenate([some, order[~tagged][: most - len(some)]])
    return codes[chosen], truth[chosen]


def tagged_spans(texts: list[str], model: dict, chunk: int = 512) -> list[list[tuple[str, int, int]]]:
    """Spans that the tagger sees in each text.

    Every window is decoded on its own.  A character takes the tag of the
    window in whose middle half it lies; where windows begin or end, the first
    and the last one speak up to their edge.  Spans are read off the whole
    text's tags, so one that crosses windows comes out in one piece.
    """
    starts = [windows(t) for t in texts]
    codes = [window_codes(t, s) for t, s in zip(texts, starts, strict=True) if s]
    paths = np.concatenate([*codes, np.empty((0, WINDOW), np.int64)])
    for at in range(0, len(paths), chunk):
        paths[at : at + chunk] = tagger.decode(model, paths[at : at + chunk])
    out, row, edge = [], 0, (WINDOW - STRIDE) // 2
    for text, own in zip(texts, starts, strict=True):
        spans = []
        seen: dict[int, int] = {}
        beside = set(own)
        for at in own:
            low = edge if at - STRIDE in beside else 0
            high = edge + STRIDE if at + STRIDE in beside else WINDOW
            for i in np.flatnonzero(paths[row]):
                if low <= i < high:
                    seen[at + int(i)] = int(paths[row][i])
            row += 1
        for i in sorted(k for k in seen if k < len(text)):
            if spans and spans[-1][2] == i and spans[-1][0] == KINDS[seen[i] - 1]:
                spans[-1] = (*spans[-1][:2], i + 1)
            else:
                spans.append((KINDS[seen[i] - 1], i, i + 1))
        out.append(spans)
    return out


def plausible(kind: str, found: str) -> bool:
    """Whether a tagged span holds enough to identify someone: an address with both sides, or the digits of a number."""
    digits = len(_NO_DIGIT.sub("", found))
    return {"email": re.fullmatch(r"[^@\s]+@[^@\s]+", found) is not None, "ip": 4 <= digits <= 12 and found.count(".") == 3,
            "card": 16 <= digits <= 19 and luhn(_NO_DIGIT.sub("", found)), "phone": 8 <= digits <= 15}[kind]


def all_spans(texts: list[str], model: dict | None) -> list[list[tuple[str, int, int, bool]]]:
    """The spans of the exact patterns and, beside them, plausible ones of the tagger."""
    out = []
    for text, seen in zip(texts, tagged_spans(texts, model) if model else [[]] * len(texts), strict=True):
        spans = [(*s, True) for s in pattern_spans(text)]
        for kind, start, end in seen:
            found = text[start:end]
            start, end = start + len(found) - len(found.lstrip()), end - len(found) + len(found.rstrip())
            if plausible(kind, text[start:end]) and not any(s < end and start < e for _, s, e, _ in spans):
                spans.append((kind, start, end, False))
        out.append(sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))
    return out


def spans_column(text: Column, model: dict | None) -> Column:
    @F.pandas_udf(SPANS)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end", "base"), s, strict=True)) for s in spans]
                             for spans in all_spans(list(texts), model)])

    return find(text)


def find_personal_data(docs: DataFrame, most_texts: int = 2000, most_windows: int = 4000, seed: int = 0) -> DataFrame:
    """``doc_id`` and ``spans`` (``kind, start, end, base``) of every document (``doc_id``, ``text``).

    Spans are in characters, end exclusive, by kind, then start.  Those with
    ``base`` match a pattern exactly.  The others come from a tagger trained on
    the pattern spans of at most ``most_texts`` drawn texts (``most_windows``
    windows of them), half of which look as if they held personal data; they
    are kept where they hold enough digits and overlap no pattern span.  Null
    texts are read as empty; texts may have any length; null ids and repeated
    rows stay; other columns are ignored; an empty table gives an empty result;
    without any examples only the patterns count.
    """
    likely = sampled_texts(docs, docs.where(F.col("text").rlike(LIKELY)), most_texts // 2, seed, around=LIKELY)
    others = sampled_texts(docs, docs.where(F.col("text").rlike("[0-9@]")), most_texts - len(likely), seed)
    codes, truth = examples([*likely["text"], *others["text"]], most_windows, seed)
    model = tagger.train(codes, truth, len(KINDS) + 1, seed=seed) if truth.any() else None
    return docs.select("doc_id", spans_column(text_of("text"), model).alias("spans"))
