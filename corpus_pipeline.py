"""From raw documents to packed training sequences.

Each stage works on the documents that the one before it kept, written as
Parquet and read again:

1. quality: documents that the quality classifier rejects go.
2. near duplicates: one document of each group stays.
3. secrets: credentials in the texts are masked.
4. mixing: sources are brought to their target weights; documents are repeated or cut to what the mix takes.
5. packing: texts are tokenized and packed into sequences of at most 1024 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.llm import credentials, mixing, packing, quality, simhash
from roadflow.llm.common import materialize, table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.keep_one_per_group(docs, shingle=3, max_bits=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return credentials.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix_documents(docs, weights=(5, 2, 1), most=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The last stage: token pieces with their ids and their place in the sequences."""
    return packing.pack(docs, end_id=2, size=1024, keep_ids=True)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("simhash near-dedup", drop_near_duplicates),
    ("secret scans", mask_secrets),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns the packed sequences."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
