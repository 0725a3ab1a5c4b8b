"""Packing tokenized documents into sequences of a fixed length by best fit."""

from __future__ import annotations

import base64
import bisect
import os
import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.llm.common import materialize, text_of

# How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"  # in a text, this string is one token: the vocabulary's last
_DOCS = 500  # documents whose ids a task holds at a time
PIECES = T.StructType([
    T.StructField("doc_id", T.StringType()),  # as text, so that ids beside a null one stay whole
    T.StructField("piece", T.IntegerType(), False),
    T.StructField("start", T.LongType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("ids_crc32", T.LongType(), False),
    T.StructField("task", T.IntegerType(), False),
    T.StructField("place", T.LongType(), False),
])


def load_encoding(ranks_path: str):
    """A byte-level BPE encoder from a rank file (one base64 token and its id a line)."""
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


class Encoder:
    """Token ids of texts.  The fast encoder gives up on very long runs of white space; those texts go to the slower one."""

    def __init__(self, ranks_path: str):
        self.fast, self.slow_path, self.slow = load_encoding(ranks_path), f"{os.path.splitext(ranks_path)[0]}.json", None

    def encode(self, text: str) -> list[int]:
        try:
            return self.fast.encode(text, allowed_special="all")
        except ValueError:
            from tokenizers import Tokenizer

            self.slow = self.slow or Tokenizer.from_file(self.slow_path)
            return self.slow.encode(text, add_special_tokens=False).ids


def tokenize(docs: DataFrame, ranks_path: str, end_id: int, size: int, keep_ids: bool = False) -> DataFrame:
    """Token pieces of every document, one row each, with the columns of ``PIECES``.

    A document's ids end with ``end_id``.  One longer than ``size`` is cut into
    pieces of ``size``, of which only the first may be shorter.  ``place``
    numbers the pieces of one length within a task, so that all pieces of a
    length can be ranked from per-task counts without sorting them.
    ``keep_ids`` adds the ids themselves.
    """
    schema = T.StructType([*PIECES.fields, T.StructField("ids", T.ArrayType(T.IntegerType()), False)]) if keep_ids else PIECES

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import numpy as np
        from pyspark import TaskContext

        encoder, task, seen = Encoder(ranks_path), TaskContext.get().partitionId(), Counter()
        parts = (batch.iloc[at : at + _DOCS] for batch in batches for at in range(0, len(batch), _DOCS))
        for batch in parts:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.array([*encoder.encode(text), end_id], "<u4")
                start, number = 0, 0
                while start < len(ids):
                    part = ids[start : start + ((len(ids) - start) % size or size)]
                    row = (doc_id, number, start, len(part), zlib.crc32(part.tobytes()), task, seen[len(part)])
                    rows.append((*row, part.astype("int32")) if keep_ids else row)
                    seen[len(part)] += 1
                    start, number = start + len(part), number + 1
            yield pd.DataFrame(rows, columns=schema.names)

    slim = docs.select(F.col("doc_id").cast("string").alias("doc_id"), text_of("text").alias("text"))
    return slim.mapInPandas(cut, schema).withColumn("doc_id", F.col("doc_id").cast("long"))


def best_fit(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, as ranges of ranks.

    One superstep per length, longest first.  All pieces of that length are
    matched at once: the sorted gaps are swept from the smallest one that
    fits, the pieces take places in the order of their ranks until the gap
    class is used up, and the changed gaps are sorted back in.  Pieces that
    fit no gap open new sequences.  This gives the same packing as placing
    piece after piece into the tightest gap.

    Returns rows ``(length, first_rank, end_rank, first_sequence, per_sequence,
    offset)``: the piece of rank r is number ``(r - first_rank) % per_sequence``
    of its length in sequence ``first_sequence + (r - first_rank) //
    per_sequence``, counted from ``offset``.  Work and result depend on
    ``size`` alone, not on how many pieces there are.
    """
    placed: list[tuple[int, int, int, int, int, int]] = []
    gaps: list[tuple[int, int, int]] = []  # sorted runs (gap, first sequence, number of sequences)
    opened = 0
    for length in sorted((n for n in counts if counts[n]), reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(gaps, (length, -1, 0))
            if at < len(gaps):
                gap, first, run = gaps.pop(at)
            else:
                gap, first, run = size, opened, -(-left // (size // length))
                opened += run
            each = gap // length
            full = min(run, left // each)
            if full:
                placed.append((length, rank, rank + full * each, first, each, size - gap))
                bisect.insort(gaps, (gap - each * length, first, full))
                rank, left = rank + full * each, left - full * each
            if full < run and left and left < each:
                placed.append((length, rank, rank + left, first + full, left, size - gap))
                bisect.insort(gaps, (gap - left * length, first + full, 1))
                rank, left, full = rank + left, 0, full + 1
            if full < run:
                bisect.insort(gaps, (gap, first + full, run - full))
    return placed


def pack(
    docs: DataFrame,
    ranks_path: str | None = None,
    end_id: int = 2,
    size: int = 1024,
    keep_ids: bool = False,
) -> DataFrame:
    """Pack documents (``doc_id``, ``text``) into as few sequences of at most ``size`` tokens as best fit finds.

    Returns one row per piece of a document: ``doc_id, piece, start, length,
    ids_crc32, sequence_id, offset`` and, with ``keep_ids``, ``ids``.  Null and
    empty texts are documents of one end token; repeated rows are packed as
    often as they occur; null ids are kept; texts may have any length; other
    columns are ignored; an empty table gives an empty result.  ``ranks_path``
    defaults to the byte-level vocabulary in the folder that TOKENIZER_DIR
    names; the same vocabulary as ``.json`` has to lie beside it.

    Pieces are ranked within their length from counts per task.  Only the
    number of pieces of each length (``size`` numbers) comes to the driver,
    where the gaps are matched; the placement goes back as ranges of ranks,
    a table whose length is bounded by ``size``, and is joined to the pieces.
    """
    spark = docs.sparkSession
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = materialize(tokenize(docs, ranks_path, end_id, size, keep_ids), "pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = {r.length: r.n for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    ranges = spark.createDataFrame(
        best_fit(counts, size),
        "length long, first_rank long, end_rank long, first_sequence long, per_sequence long, base long",
    )
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    starts = per_task.select("length", "task", before.alias("before"))
    ranked = pieces.join(starts, ["length", "task"]).withColumn("rank", F.col("before") + F.col("place"))
    placed = ranked.join(F.broadcast(ranges), "length").where("rank >= first_rank and rank < end_rank")
    nth = F.col("rank") - F.col("first_rank")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("first_sequence") + (nth - nth % F.col("per_sequence")) / F.col("per_sequence")).cast("long").alias("sequence_id"),
        (F.col("base") + nth % F.col("per_sequence") * F.col("length")).alias("offset"),
        *(["ids"] if keep_ids else []),
    )
