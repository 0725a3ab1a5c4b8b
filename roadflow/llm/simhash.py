"""Near-duplicate documents: SimHash fingerprints linked through shared bit blocks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.common import materialize, text_of
from roadflow.operators.components import connected_components

SEED = 42
_CHUNK = 1 << 16


def simhash(text: str, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    Words are runs of non-white-space (ASCII), with A-Z lower-cased.  A bit is
    set when over half of the shingles' XXH64 values have it set.  A text with
    fewer words than a shingle has one shingle of all its words; a text
    without words has fingerprint zero.
    """
    import xxhash

    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, grams), repeat(SEED)), np.dtype("<u8"), n)
    octets = hashes.view(np.uint8).reshape(n, 8)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _CHUNK):
        ones += np.unpackbits(octets[at : at + _CHUNK], axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.dtype("<i8"))[0])


def simhash_column(text: Column, shingle: int = 3) -> Column:
    @F.pandas_udf("long")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return fingerprint(text)


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 3,
    max_bits: int = 2,
    blocks: int = 4,
    max_block: int = 64,
) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_bits`` (0 to 2) differing bits.

    Returns one row per row of ``docs``: ``id_col``, ``text_hash`` (XXH64 of
    the text), ``fingerprint`` and ``component_id``, the smallest id that can
    be reached over links.  Equal fingerprints are always linked, those of
    empty and null texts included.  Null ids keep their row; a component that
    has only null ids has a null ``component_id``.  Other columns are ignored.

    Copies collapse to one row per distinct fingerprint before anything is
    joined.  Fingerprints are cut into ``blocks`` blocks; two that differ in
    ``max_bits`` bits agree on at least ``blocks - max_bits`` of them, so the
    join is on every such choice of blocks, followed by a check of the Hamming
    distance.  Block values shared by more than ``max_block`` fingerprints are
    linked through common neighbours instead (see ``_neighbour_links``), which
    finds the same groups without listing all pairs.
    """
    if not 0 <= max_bits <= 2 or blocks <= max_bits:
        raise ValueError("max_bits must be 0, 1 or 2, and blocks more than max_bits")
    text = text_of(text_col)
    marked = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), simhash_column(text, shingle).alias("fingerprint")
    )
    marked = materialize(marked, "fingerprints")
    groups = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    if max_bits:
        links = fingerprint_links(groups.select("fingerprint"), max_bits, blocks, max_block)
        roots = connected_components(links).withColumnRenamed("node", "fingerprint")
        groups = groups.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
        firsts = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
        groups = groups.join(firsts, "root").select("fingerprint", "component_id")
    else:
        groups = groups.withColumnRenamed("first_id", "component_id")
    return marked.join(groups, "fingerprint").select(
        F.col("id").alias(id_col), "text_hash", "fingerprint", "component_id"
    )


def fingerprint_links(fingerprints: DataFrame, max_bits: int, blocks: int, max_block: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within ``max_bits`` bits of each other."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:], strict=False) if lo in kept)
             for kept in combinations(edges[:-1], blocks - max_bits)]
    keys = F.array(*(
        F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("bits"))
        for i, m in enumerate(masks)
    ))
    keyed = materialize(fingerprints.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*"),
                        "blocks")
    shared = keyed.groupBy("choice", "bits").agg(F.count("*").alias("size")).where("size > 1")
    keyed = materialize(keyed.join(shared, ["choice", "bits"]), "shared-blocks")
    small = keyed.where(F.col("size") <= max_block).drop("size")
    left = small.withColumnRenamed("fingerprint", "a")
    right = small.withColumnRenamed("fingerprint", "b")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    pairs = left.join(right, ["choice", "bits"]).where((F.col("a") < F.col("b")) & near).select("a", "b")
    crowded = keyed.where(F.col("size") > max_block).select("fingerprint").distinct()
    return pairs.unionByName(_neighbour_links(crowded, max_bits)).distinct()


def _neighbour_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """The links of a crowded block, in proportion to its fingerprints.

    Two fingerprints differ in at most two bits exactly when flipping at most
    one bit of each can make them equal, and in at most one bit exactly when
    clearing one common position can.  Every fingerprint names all such
    neighbours, and those that share a neighbour are linked to its least one.
    """
    own = F.col("fingerprint")
    bits = [F.lit(_signed(1 << i)) for i in range(64)]
    if max_bits == 2:
        around = [F.struct(F.lit(0).alias("place"), own.alias("value"))]
        around += [F.struct(F.lit(0).alias("place"), own.bitwiseXOR(b).alias("value")) for b in bits]
    else:
        around = [F.struct(F.lit(i).alias("place"), own.bitwiseOR(b).alias("value")) for i, b in enumerate(bits)]
    named = fingerprints.select("fingerprint", F.explode(F.array(*around)).alias("near")).select("fingerprint", "near.*")
    least = named.groupBy("place", "value").agg(F.min("fingerprint").alias("a"), F.count("*").alias("n")).where("n > 1")
    return named.join(least, ["place", "value"]).where("a < fingerprint").select("a", F.col("fingerprint").alias("b"))


def _signed(bits: int) -> int:
    """A 64-bit pattern as the signed integer that Spark stores."""
    return bits - (1 << 64) if bits >> 63 else bits


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    All columns are kept, whatever their names.  Of rows that repeat both the
    id and the text of the kept document, one stays.
    """
    groups = near_duplicates(docs, id_col, text_col, **options)
    group = F.coalesce("component_id", "fingerprint")
    first = F.min(F.struct(F.col(id_col).isNull(), F.col(id_col).alias("id"), F.col("text_hash").alias("text_hash")))
    chosen = groups.groupBy(group, F.col("component_id").isNull()).agg(first.alias("first")).select("first.id", "first.text_hash")
    rows = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_of(text_col)).alias("text_hash"), F.struct("*").alias("row")
    )
    kept = rows.alias("r").join(
        chosen.alias("c"), F.col("r.id").eqNullSafe(F.col("c.id")) & (F.col("r.text_hash") == F.col("c.text_hash")), "left_semi"
    )
    return kept.dropDuplicates(["id", "text_hash"]).select("row.*")
