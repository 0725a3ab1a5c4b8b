"""Helpers shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.session import run_dir

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def materialize(df: DataFrame, purpose: str, *parts: str) -> DataFrame:
    """``df`` written once as Parquet in the session's shared folder and read back, with a subfolder for each value of ``parts``.

    Later steps reread the stored rows instead of recomputing them, so results
    that are used several times agree with each other, and a lost executor
    costs a reread.  The files stay in the shared folder with the run's other
    scratch data, since the returned plan reads them lazily.
    """
    spark = df.sparkSession
    path = run_dir(spark, purpose)
    df.write.partitionBy(*parts).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_of(name: str) -> Column:
    """The text column, with null read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
