"""The operators of this package applied to whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm import (
    credentials, line_runs, mixing, order_minhash, packing, personal, quality, ring, simhash, topk, toxicity,
)
from roadflow.llm.common import table


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document (3-word shingles, at most 2 bits apart)."""
    groups = simhash.near_duplicates(table(spark, data_dir, "documents"), shingle=3, max_bits=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces with their place in sequences of at most 1024 tokens."""
    return packing.pack(table(spark, data_dir, "documents"), end_id=2, size=1024)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix by source weights takes of every document, sources weighing 5, 2, 1, repeating."""
    return mixing.mix_shares(table(spark, data_dir, "documents"), weights=(5, 2, 1), most=3)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 16 and place in it; row counts of shards are at most one apart (law ``rows``)."""
    placed = ring.assign_shards(table(spark, data_dir, "documents"), shards=16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order MinHash fingerprints of every document and of a half-replaced copy of it, with their likeness."""
    return order_minhash.edit_fingerprints(table(spark, data_dir, "documents"))


def count_of(kind: str, spans: Column) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the plain patterns' spans, and all spans with linked parts."""
    found = credentials.find_secrets(table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["base"])
    counts = [count_of(kind, base) for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts,
                        F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labels; ``held_out`` marks the rest."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    scored = toxicity.score_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), learn_from=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document and whether it is good enough to train on."""
    scored = quality.score_quality(table(spark, data_dir, "documents"))
    return scored.select("doc_id", "votes", "score", (F.col("score") >= 0.5).alias("keep"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five other vectors with the highest integer inner product, for every vector whose id is divisible by 50."""
    return topk.top_k(table(spark, data_dir, "embeddings"), is_query=F.col("vec_id") % 50 == 0, k=5, scale=256.0)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the exact patterns' spans, and all spans with the tagger's."""
    found = personal.find_personal_data(table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["base"])
    return found.select("doc_id", *(count_of(kind, base) for kind in personal.KINDS),
                        F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because at least ten documents share them, and a digest of what stays."""
    kept = line_runs.drop_common_lines(table(spark, data_dir, "documents"), least=10, shortest=1)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
