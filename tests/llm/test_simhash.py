from itertools import combinations

import pytest
from pyspark.sql import functions as F

from roadflow.llm import simhash
from roadflow.operators.components import connected_components


def brute_groups(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in combinations(sorted(nodes), 2):
        if linked(a, b):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("max_bits", [1, 2])
@pytest.mark.parametrize("max_block", [1, 64])
def test_links_find_every_group(spark, max_bits, max_block):
    flips = [0, 1, 3, 7, 15, 1 << 63, (1 << 63) | (1 << 20), 0b11 << 40, 0b1111 << 40, 0b111111 << 40, 0xFFFF << 8]
    prints = [simhash._signed(f) for f in flips]
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), max_bits, 4, max_block)
    got = {r.node: r.root for r in connected_components(links).collect()}
    want = brute_groups(prints, lambda a, b: bin((a ^ b) & (2**64 - 1)).count("1") <= max_bits)
    assert {p: got.get(p, p) for p in prints} == want


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 200), (7, 6)], "a long, b long")
    assert {(r.node, r.root) for r in connected_components(links).collect()} == {(i, 0) for i in range(101)}


def test_hash_is_that_of_the_sql_function(spark):
    value = spark.range(1).select(F.xxhash64(F.lit("ab c d"))).first()[0]
    assert simhash.simhash("AB\tc  d") == value
    assert simhash.simhash("") == simhash.simhash(" \n") == 0
    assert simhash.simhash("one") == simhash.simhash("ONE") != 0


def test_groups_and_survivors(docs, no_docs):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    group = {r.doc_id: r.component_id for r in rows}
    assert group[1] == group[2] == 1 and group[4] == group[5] == 4 and group[7] == group[10] == 7 and group[8] == 8
    kept = simhash.keep_one_per_group(docs)
    ids = sorted((r.doc_id for r in kept.collect()), key=str)
    assert kept.columns == docs.columns
    assert len(ids) == len({(r.component_id, r.fingerprint if r.component_id is None else 0) for r in rows})
    assert {1, 4, 7, 8, None} <= set(ids) and not {2, 5, 10} & set(ids)
    assert simhash.near_duplicates(no_docs).count() == 0 and simhash.keep_one_per_group(no_docs).count() == 0
