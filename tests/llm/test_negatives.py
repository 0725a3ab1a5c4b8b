"""Hard negatives equal a brute-force search, and zone maps spare blocks that cannot matter."""

from __future__ import annotations

import numpy as np
import pytest

from roadflow.llm import hard_negatives as hn
from roadflow.llm.common import materialize


def brute_force(rows, positives, negatives, low, high):
    rows = {r for r in rows if None not in r[:3] and None not in r[1] and np.isfinite(r[1]).all() and len(r[1])}
    whole = [(i, np.floor(256 * np.array(v, float)).astype(int), lab) for i, v, lab in rows]
    out = []
    for anchor, a, label in whole:
        if anchor % 10:
            continue
        scored = sorted((-int(a @ v), i, lab) for i, v, lab in whole if i != anchor and len(v) == len(a))
        for s, i, _ in [x for x in scored if x[2] == label][:positives]:
            fit = [x for x in scored if x[2] != label and low * -s <= 100 * -x[0] <= high * -s][:negatives]
            out += [(anchor, i, n, j, -s, -t) for n, (t, j, _) in enumerate(fit, 1)]
    return sorted(out)


def clustered(seed, n=700, width=6):
    rng = np.random.default_rng(seed)
    middles = rng.normal(0, 0.5, (9, width))
    return [(i, tuple(float(x) for x in middles[i % 9] + rng.normal(0, 0.02, width)), int(rng.integers(3))) for i in range(n)]


@pytest.mark.parametrize("window", [(30, 90), (-50, 120)])
def test_negatives_equal_brute_force(spark, window, monkeypatch):
    same = tuple([0.25] * 6)
    rows = clustered(0) + [(1000 + i, same, i % 2) for i in range(300)] + [(1000, same, 0)] * 3
    rows += [(2000, None, 1), (2010, same, None), (None, same, 1), (2020, (0.1, None), 1), (2030, (float("nan"),) * 6, 1), (2040, (), 1),
             (2050, (0.5, 0.5), 1), (2051, (0.5, 0.4), 1), (2052, (0.2, 0.2), 2), (2060, (-1.0,) * 6, 7), (2070, (float("inf"),) * 6, 0)]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<float>, label int, id string, block int").repartition(3)
    small = [(i, None if v is None else tuple(None if x is None else float(np.float32(x)) for x in v), lab) for i, v, lab in rows]
    got = hn.hard_negatives(df, df.vec_id % 10 == 0, 5, 10, window)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == brute_force(small, 5, 10, *window)
    assert hn.hard_negatives(df.where("false"), df.vec_id % 10 == 0).count() == 0


def test_few_blocks_are_read_where_vectors_are_clustered(spark):
    df = spark.createDataFrame([(i, list(v), lab, i % 100 == 0) for i, v, lab in clustered(1, 20_000)], "id long, vector array<double>, label long, anchor boolean")
    blocks = hn.write_blocks(hn.place_on_curve(df, 256.0)).cache()
    anchors = hn.read_anchors(blocks, 5).cache()
    cutoffs = anchors.selectExpr("*", "array(cutoff) floors", "array(9223372036854775807) ceilings").limit(20)
    pairs = hn.blocks_to_read(hn.pack_anchors(cutoffs), blocks, same=True).count()
    assert 0 < pairs < blocks.count() / 4


def test_anchors_and_blocks_are_never_broadcast(spark, capsys):
    df = spark.createDataFrame([(i, list(v), lab, i % 100 == 0) for i, v, lab in clustered(2)], "id long, vector array<double>, label long, anchor boolean")
    blocks = materialize(hn.write_blocks(hn.place_on_curve(df, 256.0)), "vector-blocks")
    asking = hn.read_anchors(blocks, 5).selectExpr("*", "array(cutoff) floors", "array(9223372036854775807) ceilings")
    hn.search(materialize(hn.pack_anchors(asking), "anchor-chunks"), blocks, same=True, k=5).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_neighbours_on_the_curve_are_neighbours_in_space():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    walk = points[np.argsort(hn.hilbert(points, 3))]
    assert sorted(hn.hilbert(points, 3)) == list(range(512))
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()
