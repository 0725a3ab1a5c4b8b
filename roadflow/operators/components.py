"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.sinks.tables import store


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Label every node of ``edges`` (long columns ``a``, ``b``) with the smallest node it reaches.

    Returns ``node, root``.  Alternates large-star and small-star steps: each
    node links its larger, then its smaller neighbours to the least node it
    sees, which turns every component into a star around its least node in
    a logarithmic number of rounds.  The least neighbour is found by a
    grouped minimum, so a node with very many links is reduced before the
    shuffle, and no component is ever gathered in one task.  An empty table
    gives an empty result; self-links and repeated links are ignored.
    """
    links = store(_downward(edges.select(F.col("a").alias("u"), F.col("b").alias("v"))), "links")
    seen = _state(links)
    for _ in range(max_rounds):
        if seen[0] == 0:
            break
        links = store(_small_star(_large_star(links)), "links")
        now = _state(links)
        if now == seen:
            break
        seen = now
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node ``u`` to the smaller node ``v``."""
    return links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _state(links: DataFrame) -> tuple[int, int]:
    """Size and order-free checksum of a link table; equal when a round changed nothing."""
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
    return row[0], row[1]


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return _downward(both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _downward(moved.unionByName(least.select("u", F.col("m").alias("v"))))
