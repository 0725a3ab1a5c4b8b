"""The trie of conversation beginnings equals one built by listing every beginning."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from roadflow.llm.prefix_trie import find_close, gather_turns, prefix_trie


def brute_force(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv_id)
        ends[turns].append(conv_id)
    out = []
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in members)]
        out.append((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
            sum(len(m) == len(node) + 1 for m in below), len(leaves),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()))
    return sorted(out)


def made_up(seed, n=120):
    # Made-up chat turns from few texts, so that many conversations begin alike.
    rng = random.Random(seed)
    turns = {i * 70_000: tuple(("user", rng.choice(["a", "bé", ""])) for _ in range(rng.randrange(6))) for i in range(n)}
    turns |= {i: (("user", "a"), ("", "c"), ("user", "a")) for i in range(1, 60)}
    return turns | {2**60: (("user", "x"),) * 300}


@pytest.mark.parametrize("batch", ["10000", "3", "1"])
def test_trie_equals_brute_force_over_many_shards(spark, batch):
    chats = made_up(int(batch))
    df = spark.createDataFrame([(c, [*t] or None, "x") for c, t in chats.items()],
                               "conv_id long, turns array<struct<role string, text string>>, path string").repartition(5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = prefix_trie(df)
        assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
        assert sorted(map(tuple, got.collect())) == brute_force(chats)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_turns_are_gathered_in_order_and_odd_rows_have_their_place(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, None), (1, 1, "user", "a"), (1, 1, "user", "a"), (None, 1, "user", "lost"), (2, 0, "", "é")]
    got = gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in got.collect()} == {
        1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b")], 2: [("", "é")]}
    assert prefix_trie(got.where("false")).count() == 0


def test_closing_parentheses_are_found():
    bits = np.array([c == "(" for c in "((()())(()))"])
    excess = np.cumsum(np.where(bits, 1, -1))
    assert find_close(np.flatnonzero(bits), excess).tolist() == [11, 6, 3, 5, 10, 9]
