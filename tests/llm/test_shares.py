"""Mixing and sharding."""

import re
from collections import Counter, defaultdict

from roadflow.llm import mixing, ring


def shared_out(sizes, weights, most=3):
    free, total = set(sizes), sum(sizes.values())
    while True:
        left, weight = total - sum(most * sizes[s] for s in sizes.keys() - free), sum(weights[s] for s in free)
        over = {s for s in free if left * weights[s] / weight > most * sizes[s]}
        if not over:
            return {s: left * weights[s] / weight if s in free else most * sizes[s] for s in sizes}
        free -= over


def test_seats_go_to_the_highest_quotients(spark):
    votes = {"a": 53, "b": 24, "c": 23, "d": 1, "e": 0}
    got = mixing.apportion(spark.createDataFrame(list(votes.items()), "name string, votes long"), "votes", mixing.F.lit(17), [], ["name"])
    best = sorted(((-v / (2 * k - 1), n) for n, v in votes.items() for k in range(1, 40) if v), key=lambda x: x)[:17]
    assert {r.name: r.quota for r in got.collect()} == {n: Counter(x for _, x in best)[n] for n in votes}


def test_mix_comes_near_its_targets(docs, no_docs):
    rows = mixing.mix_shares(docs, block_words=1).collect()
    sizes, taken, target = Counter(), Counter(), {}
    source = {(d.doc_id, len(re.findall(r"\S+", d.text or ""))): d.source for d in docs.collect()}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        s = source[r.doc_id, r.size]
        sizes[s] += r.size
        taken[s] += r.taken
        target[s] = r.target
    want = shared_out({s: sizes[s] for s in "abcd"} | {None: sizes[None]}, dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2], strict=True)))
    assert all(abs(target[s] - want[s]) < 1e-6 and abs(taken[s] - want[s]) <= 2 for s in want)
    assert sorted(rows, key=str) == sorted(mixing.mix_shares(docs.repartition(5), block_words=1).collect(), key=str)
    texts = mixing.mix_documents(docs, block_words=1)
    assert texts.columns == docs.columns
    assert sum(len(re.findall(r"\S+", r.text)) for r in texts.collect()) == sum(taken.values())
    assert mixing.mix_shares(no_docs).count() == 0 and mixing.mix_documents(no_docs).count() == 0


def test_ordinary_documents_are_mixed_whole(spark):
    table = spark.range(900).selectExpr("id doc_id", "concat_ws(' ', sequence(id, id + id % 30)) text", "if(id % 3 = 0, 'a', 'b') source")
    given = {r.doc_id: r.text for r in table.collect()}
    mixed = mixing.mix_documents(table).collect()
    assert mixed and all(r.text == given[r.doc_id] for r in mixed)
    words = Counter()
    for r in mixed:
        words[r.source] += len(r.text.split())
    target = {r.doc_id % 3 == 0: r.target for r in mixing.mix_shares(table).collect()}
    assert abs(words["a"] - target[True]) < 60 and abs(words["b"] - target[False]) < 60


def test_shards_are_even_and_few_documents_move(spark, docs, no_docs):
    many = spark.range(3000).selectExpr("if(id < 1000, 5, id) doc_id", "cast(id as string) text", "id as row")  # one id holds a third
    shard = {r.text_crc32: r for r in ring.assign_shards(many, 7).collect()}
    slots = defaultdict(list)
    for r in shard.values():
        slots[r.shard].append(r.slot)
    assert len(shard) == 3000 and {len(s) for s in slots.values()} <= {428, 429}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    even = spark.range(3000).selectExpr("id doc_id", "'' text")
    before, after = ({r.doc_id: r.shard for r in ring.assign_shards(even, n).collect()} for n in (16, 17))
    assert sum(before[i] != after[i] for i in before) < 0.25 * len(before)
    assert ring.assign_shards(docs, 4).count() == docs.count() and ring.assign_shards(no_docs, 4).count() == 0
