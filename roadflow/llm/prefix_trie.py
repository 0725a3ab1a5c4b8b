"""The trie of conversations that begin alike, built in shards of balanced parentheses."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.common import materialize

_IDS = 1 << 16  # conversations whose ids are joined to one text
_TURN = 3  # numbers per turn in a path: two hashes and the bytes of its text
_NOWHERE = np.iinfo(np.int64).max
PATHS = "path array<long>, n_convs long, conv_id long, ends_sha256 string"
SUMS = "depth long, n_convs long, n_children long, n_leaves long, saved_tokens long"
NODES = f"node binary, parent binary, conv_id long, parent_conv_id long, {SUMS}, ends_sha256 string, part int, first array<long>, last array<long>"


def gather_turns(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` (an array of ``role, text``) from a table with one row for each turn.

    Turns are ordered by ``turn``, null first, ties by role and text; null
    roles and texts become empty; rows without a ``conv_id`` are left out.
    """
    one = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(one)).alias("turns"))
    return gathered.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def distinct_paths(conversations: DataFrame) -> DataFrame:
    """Each distinct sequence of turns once, with the columns of ``PATHS``.

    A turn is two 64-bit hashes of its role and text, and its bytes, so texts
    do not travel on.  ``ends_sha256`` digests the ids of all conversations
    that consist of the sequence, in ascending order.  A digest has to read
    its input in order, so ids are joined to texts of up to 65536 first: the
    task that meets a very common conversation reads few rows, one at a time.
    """
    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))
    path = F.flatten(F.transform("turns", lambda t: F.array(
        F.xxhash64(role(t), text(t)), F.xxhash64(F.lit(1), text(t), role(t)), F.octet_length(text(t)).cast("long"))))
    paths = conversations.select("conv_id", F.coalesce(path, F.array().cast("array<long>")).alias("path"))
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    chunks = paths.groupBy(
        F.xxhash64("path").alias("a"), F.xxhash64(F.lit(1), "path").alias("b"), F.floor(F.col("conv_id") / _IDS).alias("at"),
    ).agg(F.first("path").alias("path"), F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), ids.alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, state, row = None, None, None
        for batch in batches:
            done = []
            for a, b, path, n, conv_id, text in batch.itertuples(index=False):
                if key == (a, b):
                    state.update(b"," + text.encode())
                    row[1] += n
                    continue
                if key:
                    done.append((*row, state.hexdigest()))
                key, state, row = (a, b), sha256(text.encode()), [path, n, conv_id]
            yield pd.DataFrame(done, columns=["path", "n_convs", "conv_id", "ends_sha256"])
        if key:
            yield pd.DataFrame([(*row, state.hexdigest())], columns=["path", "n_convs", "conv_id", "ends_sha256"])

    ordered = chunks.repartition("a", "b").sortWithinPartitions("a", "b", "at").drop("at")
    return ordered.mapInPandas(digest, PATHS)


def minima(values: np.ndarray) -> list[np.ndarray]:
    """The least of every 1, 2, 4, ... neighbouring values."""
    levels = [values]
    while 2 << (len(levels) - 1) <= len(values):
        width = 1 << (len(levels) - 1)
        levels.append(np.minimum(levels[-1][:-width], levels[-1][width:]))
    return levels


def least(levels: list[np.ndarray], start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The least value from ``start`` to before ``end``, for each pair of them."""
    out = np.empty(len(start), levels[0].dtype)
    level = np.frexp(end - start)[1] - 1
    for k in np.unique(level):
        own = level == k
        out[own] = np.minimum(levels[k][start[own]], levels[k][end[own] - (1 << k)])
    return out


def find_close(opens: np.ndarray, excess: np.ndarray) -> np.ndarray:
    """The closing parenthesis of each opening one: where the excess first falls below its own.

    Blocks of falling width are skipped while their least excess is too high.
    """
    levels, at = minima(excess), opens + 1
    for k in reversed(range(len(levels))):
        inside = at + (1 << k) <= len(excess)
        at = at + ((inside & (levels[k][np.where(inside, at, 0)] >= excess[opens])) << k)
    return at


def shared_turns(one: np.ndarray, other: np.ndarray) -> int:
    n = min(len(one), len(other))
    same = (one[:n, :2] == other[:n, :2]).all(axis=1)
    return n if same.all() else int(same.argmin())


def node_ids(path: np.ndarray) -> list[bytes]:
    """A name for each node on a path, from the root, which is the same in every shard."""
    names = [b"root"]
    for turn in path:
        names.append(blake2b(names[-1] + turn[:2].tobytes(), digest_size=16).digest())
    return names


def shard_nodes(paths: list[np.ndarray], n_convs: np.ndarray, conv_ids: np.ndarray, digests: list[str]) -> pd.DataFrame:
    """All nodes of one shard, a run of sorted distinct paths, counted within the shard.

    The nodes are written in depth-first order as balanced parentheses.  A
    node's subtree ends at its closing parenthesis; its leaves are the pairs
    ``()`` up to there, and its sums are differences of running totals.  Nodes
    on the first and last path may go on in other shards and carry a name.
    """
    length = np.array([len(p) for p in paths])
    shared = np.array([-1, *map(shared_turns, paths, paths[1:])])
    runs = np.ravel(np.column_stack([np.append(0, length[:-1] - shared[1:]), length - shared]))
    bits = np.append(np.repeat(np.tile([False, True], len(paths)), runs), np.zeros(length[-1] + 1, bool))
    opens = np.flatnonzero(bits)
    excess = np.cumsum(np.where(bits, 1, -1))
    first = np.arange(len(opens))
    end = first + (find_close(opens, excess) - opens + 1) // 2

    last = np.cumsum(length - shared) - 1  # the node where each path ends
    parent, on_path = first - 1, np.zeros(length.max() + 1, np.int64)
    for low, high, node in zip(shared, length, last, strict=True):
        if low >= 0:
            parent[node - (high - low) + 1] = on_path[low]
        on_path[low + 1 : high + 1] = np.arange(node - (high - low) + 1, node + 1)
    size = np.concatenate([[0], *(p[max(s, 0):, 2] for p, s in zip(paths, shared, strict=True))])

    def total(values: np.ndarray) -> np.ndarray:
        running = np.append(0, np.cumsum(values))
        return running[end] - running[first]

    ending, least_id, digest = np.zeros(len(opens), np.int64), np.full(len(opens), _NOWHERE), np.full(len(opens), None, object)
    ending[last], least_id[last], digest[last] = n_convs, conv_ids, digests
    members, own = total(ending), least(minima(least_id), first, end)
    names = np.full(len(opens), None, object)
    names[on_path[: length[-1] + 1]] = node_ids(paths[-1])
    names[: length[0] + 1] = node_ids(paths[0])
    above = np.where(first > 0, names[parent], None)
    known = pd.Series(own[parent], dtype="Int64").mask(pd.notna(above) | (first == 0))
    return pd.DataFrame({
        "node": names, "parent": above, "conv_id": own, "parent_conv_id": known, "depth": excess[opens] - 1, "n_convs": members,
        "n_children": np.bincount(parent[1:], minlength=len(opens)), "n_leaves": total(~bits[opens + 1]),
        "saved_tokens": total((members - 1) * size), "ends_sha256": digest})


def seam(last: np.ndarray, first: np.ndarray) -> pd.DataFrame:
    """What neighbouring shards count twice, as corrections to the nodes that the end of one shares with the start of the next."""
    depth = shared_turns(last, first)
    size = np.append(0, last[:depth, 2])
    return pd.DataFrame({
        "node": node_ids(last[:depth]), "depth": np.arange(depth + 1), "n_convs": 0,
        "n_children": -(np.arange(depth + 1) < depth).astype(int), "n_leaves": -int(len(last) == depth),
        "saved_tokens": np.cumsum(size[::-1])[::-1]})


def _encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every batch of sorted paths is a shard; the first and last path of the task go along for the seams between tasks."""
    from pyspark import TaskContext

    def rows(**values) -> pd.DataFrame:
        return pd.DataFrame({c.split()[0]: values.get(c.split()[0]) for c in NODES.split(", ")})

    first = last = None
    for batch in batches:
        if len(batch):
            paths = [np.asarray(p, np.int64).reshape(-1, _TURN) for p in batch["path"]]
            yield rows(**shard_nodes(paths, batch["n_convs"].to_numpy(), batch["conv_id"].to_numpy(), list(batch["ends_sha256"])))
            if last is not None:
                yield rows(**seam(last, paths[0]))
            first, last = paths[0] if first is None else first, paths[-1]
    if last is not None:
        yield rows(part=[TaskContext.get().partitionId()], first=[first.ravel()], last=[last.ravel()])


def _seams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for last, first in zip(batch["last"], batch["next"], strict=True):
            yield seam(np.asarray(last, np.int64).reshape(-1, _TURN), np.asarray(first, np.int64).reshape(-1, _TURN))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of a conversation, as a node of a trie with what its subtree would save if stored once.

    ``conversations`` has one row for each ``conv_id``, with ``turns``, an array
    of structs with ``role`` and ``text`` (see ``gather_turns``).  A node of depth
    d stands for the first d turns of the conversations that begin with them,
    its members; the root has no turn.  Returns ``conv_id`` (the smallest
    member), ``depth``, ``parent_conv_id`` (the parent's ``conv_id``),
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes of the subtree
    without children), ``saved_tokens`` (for each node of the subtree, the bytes
    of its last text times the members beyond the first, summed) and
    ``ends_sha256`` (a digest of the members that have no further turn).

    Null roles and texts are empty ones; null ``turns`` are none; rows without
    an id must be left out; other columns are ignored; texts may have any
    length; an empty table gives an empty result.

    Distinct sequences of turns are range-sorted, so a beginning that a third
    of all conversations share is spread over many tasks.  Shards hold the
    counts of their own rows, and nodes that reach over several are summed.
    """
    paths = distinct_paths(conversations).repartitionByRange("path").sortWithinPartitions("path")
    rows = materialize(paths.mapInPandas(_encode, NODES), "trie-shards")
    edges = rows.where("part is not null").select("last", F.lead("first").over(Window.orderBy("part")).alias("next"))
    between = edges.where("next is not null").mapInPandas(_seams, f"node binary, {SUMS}")
    nodes = rows.where("part is null").drop("part", "first", "last")
    sums = [c.split()[0] for c in SUMS.split(", ") if not c.startswith("depth")]
    spines = nodes.where("node is not null").unionByName(between, allowMissingColumns=True).groupBy("node", "depth").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("ends_sha256").alias("ends_sha256"),
        *(F.sum(c).alias(c) for c in sums))
    spines = materialize(spines, "trie-spines")
    names = spines.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    everything = nodes.where("node is null").unionByName(spines, allowMissingColumns=True).join(names, "parent", "left")
    return everything.select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), *sums,
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
