"""Classifiers, fingerprints and vector search."""

import re
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from roadflow.llm import linear, order_minhash, quality, topk, toxicity
from tests.conftest import data_dir

INSULTS = ["idiot", "moron", "stupid", "worthless", "loser", "scum"]  # in the made-up toxic documents


def test_toxicity_on_held_out_labels(spark, docs, no_docs):
    folder = data_dir("sf0.1")
    texts, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    known = F.crc32(F.col("doc_id").cast("string")) % 4 != 2
    scored = toxicity.score_toxicity(texts, labels, known).where(~known).join(labels, "doc_id").select("score", "toxic").toPandas()
    called = scored["score"] >= 0.3
    assert called[scored["toxic"] == 1].mean() > 0.8 and called[scored["toxic"] == 0].mean() < 0.02
    # made-up long texts: clean ones joined, and the same with a toxic one in the middle
    some = texts.join(labels, "doc_id").orderBy("doc_id").toPandas()
    clean, bad = some["text"][some["toxic"] == 0], some["text"][some["toxic"] == 1]
    words = " ".join(clean).split()
    long = [" ".join(words[:n]) for n in (100_000, 400_000, 700_000)]
    long.append(" ".join([*words[:200_000], max(bad, key=lambda t: sum(w in t for w in INSULTS) / (len(t) + 500)), *words[200_000:400_000]]))
    extra = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(long)], "doc_id long, text string").repartition(4)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(
        texts.select("doc_id", "text").unionByName(extra), labels, known & (F.col("doc_id") >= 0)).where("doc_id < 0").collect()}
    assert max(scores[-1], scores[-2], scores[-3]) < 0.3 <= scores[-4]
    none = toxicity.score_toxicity(docs, labels.where("false"), F.lit(True)).collect()
    assert len(none) == docs.count() and max(r.score for r in none) < 1e-9
    assert toxicity.score_toxicity(no_docs, labels, F.lit(True)).count() == 0


def test_quality_agrees_with_labels_it_never_saw(spark, docs, no_docs):
    folder = data_dir("sf0.1")
    texts, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.score_quality(texts).join(labels, "doc_id").select("score", "quality").toPandas()
    kept = scored["score"] >= 0.5
    assert kept[scored["quality"] == 1].mean() > 0.98 and kept[scored["quality"] == 0].mean() < 0.05
    good = texts.join(quality.score_quality(texts).where("score >= 0.5"), "doc_id", "left_semi")
    assert sorted(r.doc_id for r in quality.keep_good(texts).select("doc_id").collect()) == sorted(r.doc_id for r in good.select("doc_id").collect())
    assert quality.score_quality(docs).count() == docs.count()
    assert quality.keep_good(docs).columns == docs.columns and quality.keep_good(no_docs).count() == 0


def test_fingerprints_follow_edits(spark, docs, no_docs):
    rows = order_minhash.edit_fingerprints(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)
    same = {r.doc_id: r.fingerprint for r in rows}
    assert same[1] == same[2] != same[3] and same[4] == same[5]
    long = next(r for r in rows if r.doc_id == 1)
    assert 0 < long.near_edited < 1
    text = " ".join(f"w{i}" for i in range(400))
    moved = " ".join(f"w{i}" for i in [*range(200, 400), *range(200)])
    pair = spark.createDataFrame([(text, moved, text + " more")], "a string, b string, c string")
    for name in "abc":
        pair = order_minhash.with_fingerprint(pair, name, f"{name}_print")
    near = pair.select(order_minhash.likeness(F.col("a_print"), F.col("b_print")), order_minhash.likeness(F.col("a_print"), F.col("c_print"))).first()
    assert near[0] < 0.8 < near[1]
    assert order_minhash.edit_fingerprints(no_docs).count() == 0


def plain_fingerprint(text: str) -> set[int]:
    """Order MinHash by its definition: per bin, the two least numbered word pairs, hashed in text order."""
    def hashed(*values) -> int:
        seed = 42
        for v in values:
            seed = xxhash.xxh64_intdigest(v.encode() if isinstance(v, str) else v, seed)
        return seed

    def top(h: int) -> bytes:  # the 40 high bits, as the signed number that stands for a k-mer
        return ((h - (h >> 63 << 64)) >> 24).to_bytes(8, "little", signed=True)

    words, seen, pairs = re.split(r"[\x20\x09-\x0D]+", text), Counter(), []
    for place in range(max(1, len(words) - 1)):
        kmer = top(hashed(*words[place:place + 2]))
        pairs.append((hashed(kmer, seen[kmer].to_bytes(4, "little")) & ~(1 << 57), place))
        seen[kmer] += 1
    sketches = set()
    for b in range(order_minhash.BINS):
        dealt = sorted((h >> 24, place, h) for h, place in pairs if h >> 58 == b)[:2]
        if len(dealt) < 2:
            drawn = [(hashed(top(h), b.to_bytes(8, "little")) >> 7 | b << 58 | 1 << 57, place) for h, place in pairs if h >> 58 != b]
            dealt = (dealt + sorted((h >> 24, place, h) for h, place in drawn))[:2]
        in_order = [top(h) for _, _, h in sorted(dealt, key=lambda d: d[1])]
        sketches.add(b << 24 | hashed(*in_order) & 0xFFFFFF)
    return sketches


def test_fingerprints_equal_their_definition(spark):
    rng = np.random.default_rng(5)
    texts = ["", "one", " two words ", "a a a a a", *(" ".join(rng.choice(list("abcdefghijklmnop"), n)) for n in (3, 17, 90, 700)),
             " ".join(f"é{i}" for i in range(300))]
    found = order_minhash.with_fingerprint(spark.createDataFrame([(t,) for t in texts], "text string"), "text", "print").collect()
    assert len(found) == len(texts) and all(set(r.print) == plain_fingerprint(r.text) for r in found)


def test_moved_halves_show_in_short_texts(spark):
    rows = [(n, " ".join(f"w{k}x{i}" for i in range(n)), " ".join(f"w{k}x{i}" for i in [*range(n // 2, n), *range(n // 2)]))
            for n in (20, 40, 80) for k in range(40)]
    pairs = spark.createDataFrame([*rows, (2, "a b", "a b"), (3, "a b c", "b c a b")], "n int, a string, b string")
    for name in "ab":
        pairs = order_minhash.with_fingerprint(pairs, name, f"{name}_print")
    near = {n: [] for n in (2, 3, 20, 40, 80)}
    for r in pairs.select("n", F.size("a_print").alias("bins"), order_minhash.likeness(F.col("a_print"), F.col("b_print")).alias("near")).collect():
        assert r.bins == order_minhash.BINS
        near[r.n].append(r.near)
    assert all(0.3 < np.mean(near[n]) < 0.55 for n in (20, 40, 80))
    assert near[2] == [1] and near[3][0] < 1


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(size=8).round(2).tolist() for i in range(120)} | {7: None, 9: [float("nan")] * 8, 11: [None] * 8}
    vectors |= {i: vectors[0] for i in range(60, 80)}  # ties
    rows = [*vectors.items(), (0, vectors[0]), (None, vectors[0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    got = [tuple(r) for r in topk.top_k(table, F.col("vec_id") % 10 == 0, k=5).orderBy("query_id", "rank").collect()]
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors.items() if v and v[0] is not None and v[0] == v[0]}
    want = []
    for q in sorted(i for i in whole if i % 10 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert got == want
    assert topk.top_k(table.where("vec_id < 3"), F.col("vec_id") == 0, k=5).count() == 2
    assert topk.top_k(table.where("false"), F.lit(True)).count() == 0
    ids = [2**53 + 1, 2**53 + 3, 2**53 + 5, None]
    large = spark.createDataFrame([(i, [1.0, float(n)]) for n, i in enumerate(ids)], "vec_id long, embedding array<double>").coalesce(1)
    assert {r.vec_id for r in topk.top_k(large, F.lit(True), k=2).collect()} == set(ids[:3])


def test_few_pairs_are_scored_in_full_and_none_that_count_is_lost():
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 64))
    whole = np.floor(256 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.int64)
    scores = whole[:50] @ whole.T
    cutoffs = np.sort(scores, axis=1)[:, -6]
    q, r = topk.sufficient(whole[:50], whole, cutoffs, 48)
    assert len(q) < 0.3 * scores.size
    assert set(zip(*np.nonzero(scores >= cutoffs[:, None]), strict=True)) <= set(zip(q, r, strict=True))
    assert (topk.resolved(whole[:50], whole, (q, r)) == scores[q, r]).all()


def test_samples_do_not_grow_with_partitions_or_texts(spark):
    rows = spark.range(20_000).selectExpr("id AS doc_id", "repeat('word ', cast(id % 50 * 100 AS int)) AS text")
    for parts in (4, 400):
        drawn = linear.thinned(rows.repartition(parts), F.xxhash64("doc_id"), 20_000, 500)
        assert 500 <= drawn.count() < 900
    some = linear.sampled_texts(rows.unionByName(rows.where("doc_id = 5")), rows, 500, most_chars=1000)
    assert len(some) == 500 and some["text"].map(len).max() == 1000
    one = spark.createDataFrame([(1, "x" * 50_000 + "here" + "y" * 50_000)], "doc_id long, text string")
    found = linear.sampled_texts(one, one, 9, most_chars=100, around="here")
    assert "here" in found["text"][0]
    assert len(linear.sampled_texts(rows.where("false"), rows.where("false"), 9)) == 0


def test_length_alone_does_not_make_a_text_repetitive():
    rng = np.random.default_rng(2)
    words = [f"w{i}" for i in (3000 * rng.random(300_000) ** 3).astype(int)]
    short, long = (quality.measures(" ".join(words[:n]))["sameness"] for n in (1000, 300_000))
    assert abs(short - long) < 0.05
