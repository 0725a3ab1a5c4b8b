"""Exact top-k search by inner product, with cutoffs from partial scores."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.common import materialize

_BLOCK_BYTES = 1 << 20
BLOCKS = "width int, ids binary, vectors binary, cutoffs binary"
ENTRIES = "query_id long, vec_id long, score long"
_NONE = np.iinfo(np.int64).min + 1


def pack_blocks(vectors: DataFrame, scale: float) -> DataFrame:
    """Rows ``id, vector, cutoff`` packed into blocks of about a megabyte; every component x becomes floor(scale * x).

    Vectors that are null or have null or non-finite components are left out,
    and so are rows without an id; a row repeated within a block counts once.
    """
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[batch["vector"].notna() & batch["id"].notna()]
            for width, rows in batch.groupby(batch["vector"].map(len)):
                if not width:
                    continue
                with np.errstate(invalid="ignore"):
                    matrix = np.floor(scale * np.array([np.asarray(v, float) for v in rows["vector"]]))
                finite = np.isfinite(matrix).all(axis=1)
                numbers = rows[["id", "cutoff"]].to_numpy("int64")
                table = np.hstack([numbers[finite], matrix[finite].astype("int64")])
                table = np.unique(table, axis=0)
                size = max(16, _BLOCK_BYTES // (8 * width))
                for at in range(0, len(table), size):
                    part = table[at : at + size]
                    yield pd.DataFrame({"width": [width], "ids": [part[:, 0].tobytes()], "vectors": [part[:, 2:].tobytes()],
                                        "cutoffs": [part[:, 1].tobytes()]})

    return vectors.mapInPandas(blocks, BLOCKS)


def products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices."""
    bound = float(np.abs(one).max(initial=0)) * float(np.abs(other).max(initial=0)) * one.shape[1]
    kind = np.float64 if bound < 2**53 else np.int64  # floating-point products are exact below that, and much faster
    return (one.astype(kind) @ other.astype(kind).T).astype(np.int64)


def resolved(queries: np.ndarray, rows: np.ndarray, pairs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Exact inner products of chosen pairs of a query and a row."""
    out = np.empty(len(pairs[0]), np.int64)
    for at in range(0, len(out), 1 << 16):
        out[at : at + (1 << 16)] = (queries[pairs[0][at : at + (1 << 16)]] * rows[pairs[1][at : at + (1 << 16)]]).sum(axis=1)
    return out


def local_list(queries: np.ndarray, rows: np.ndarray, other: np.ndarray, k: int, head: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the ``k`` rows with the highest partial score over the first ``head`` components."""
    partial = np.where(other, products(queries[:, :head], rows[:, :head]), _NONE)
    top = np.argpartition(-partial, min(k, len(rows)) - 1, axis=1)[:, :k]
    asked = np.repeat(np.arange(len(queries)), top.shape[1])
    return asked, top.ravel()


def sufficient(queries: np.ndarray, rows: np.ndarray, cutoffs: np.ndarray, head: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs whose partial score still lets them reach the query's cutoff.

    The other components can add no more than the product of their lengths.
    """
    partial = products(queries[:, :head], rows[:, :head])
    lengths = [np.sqrt((m[:, head:].astype(float) ** 2).sum(axis=1)) for m in (queries, rows)]
    most = partial + np.outer(*lengths) * (1 + 1e-9) + np.abs(partial) * 1e-12
    return np.nonzero(most >= cutoffs[:, None] - np.abs(cutoffs[:, None]) * 1e-12)


def _block_pairs(queries: DataFrame, rows: DataFrame, slots: int) -> DataFrame:
    """Every block of queries beside every block of rows: rows are dealt into slots, and queries go to each slot."""
    asked = queries.select(*(F.col(c).alias(f"q_{c}") for c in queries.columns), F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"))
    held = rows.select("*", F.pmod(F.xxhash64("ids"), F.lit(slots)).cast("int").alias("slot"))
    return asked.join(held, "slot").where("q_width = width").drop("slot", "q_width", "cutoffs")


def _search(pairs: DataFrame, k: int, head: float, gather: bool) -> DataFrame:
    """At most ``k`` entries that each block of rows offers to each query: its local list when gathering, else what reaches the cutoff."""
    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples(index=False):
                ids, own = np.frombuffer(pair.ids, np.int64), np.frombuffer(pair.q_ids, np.int64)
                rows = np.frombuffer(pair.vectors, np.int64).reshape(len(ids), -1)
                asked = np.frombuffer(pair.q_vectors, np.int64).reshape(len(own), -1)
                cut = max(1, round(head * rows.shape[1]))
                if gather:
                    q, r = local_list(asked, rows, own[:, None] != ids, k, cut)
                else:
                    q, r = sufficient(asked, rows, np.frombuffer(pair.q_cutoffs, np.int64), cut)
                q, r = (x[own[q] != ids[r]] for x in (q, r))
                found = pd.DataFrame({"query_id": own[q], "vec_id": ids[r], "score": resolved(asked, rows, (q, r))}).drop_duplicates()
                found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
                yield found.groupby("query_id").head(k)

    return pairs.mapInPandas(entries, ENTRIES)


def _best(entries: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return entries.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(
    vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
    scale: float = 256.0, head: float = 0.75,
) -> DataFrame:
    """For each row where ``is_query`` holds, the ``k`` other rows with the highest inner product.

    Components are first turned into integers, floor(``scale`` * x), so scores
    are exact.  Returns ``query_id, rank`` (from 1), ``vec_id, score``, ties in
    favour of the smaller id, and fewer rows where there are fewer candidates.
    Rows without an id, with a null vector or with null or non-finite
    components take no part; vectors are compared with those of their length.
    Rows with the query's id are its own and no candidates; repeated rows
    count once; an id with several vectors asks with all of them.

    Three phases: every block of rows lists, for each query, the rows with the
    highest partial score over the ``head`` share of the components, and the
    k-th best total among all listed rows becomes the query's cutoff, which no
    result can miss.  With the cutoff, the blocks collect the entries whose
    partial score is sufficient: the rest of the components could still lift
    them to it.  Only those are resolved exactly, and the best k of what all
    blocks offer are the result.  Queries and rows meet in blocks of about a
    megabyte.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    vectors = vectors.where(F.col(id_col).isNotNull())  # in pandas, a null would turn the ids beside it into floating-point numbers
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    asking = vectors.where(is_query).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    none = F.lit(_NONE // 4).alias("cutoff")
    held = materialize(pack_blocks(rows.select("*", none), scale), "vector-blocks")
    first = _search(_block_pairs(pack_blocks(asking.select("*", none), scale), held, slots), k, head, gather=True)
    cutoffs = materialize(_best(first, k).where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("cutoff")), "cutoffs")
    asking = asking.join(cutoffs, "id", "left").select("id", "vector", F.coalesce("cutoff", none).alias("cutoff"))
    found = _search(_block_pairs(pack_blocks(asking, scale), held, slots), k, head, gather=False)
    return _best(found, k).select("query_id", "rank", "vec_id", "score")
