"""Dropping lines that many documents share, with document counts of lines kept in levelled sorted runs."""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.common import ascii_lower, materialize, text_of

SPACE = " \t\n\v\f\r"


class LineRuns:
    """How many documents hold each line, as sorted runs that grow batch by batch.

    A run is a table ``line_hash, documents``, bucketed and sorted by hash, so
    runs are joined bucket by bucket without a shuffle.  A new batch drops the
    lines that a run already knows from ``least`` documents (they are settled)
    and adds the others as its own run.  Whenever the two newest runs cover
    equally many batches, they are merged into one of the next level, so there
    are never more runs than the logarithm of the number of batches.

    Runs are catalog tables called ``name_first_last_id`` after the batches they
    hold, so a later session with the same catalog goes on where this one stopped.
    A run that lies within a wider one was merged into it and no longer counts.
    Only runs written by this object are ever removed.
    """

    def __init__(self, spark: SparkSession, name: str, least: int):
        self.spark, self.name, self.least = spark, name, least
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.own: set[str] = set()

    def runs(self) -> list[tuple[int, int, str]]:
        """First batch, last batch and table of each live run, oldest first."""
        tables = [t.name for t in self.spark.catalog.listTables(pattern=f"{self.name}_*")]
        spans = [(*map(int, t.removeprefix(f"{self.name}_").split("_")[:2]), t) for t in tables]
        live: list[tuple[int, int, str]] = []
        for first, last, table in sorted(spans, key=lambda s: (s[0], -s[1], s[2])):
            if not live or last > live[-1][1]:
                live.append((first, last, table))
        return live

    def add(self, batch: int, lines: DataFrame) -> None:
        """Add the documents' lines of a batch: ``line_hash``, once for each document that has it.

        Batches are numbered from 0, in order; one that is already held changes nothing.
        """
        live = self.runs()
        if live and batch <= live[-1][1]:
            return
        fresh = lines.groupBy("line_hash").agg(F.count("*").alias("documents"))
        for *_, table in live:
            settled = self.spark.table(table).where(F.col("documents") >= self.least)
            fresh = fresh.join(settled, "line_hash", "left_anti")
        self._write(batch, batch, fresh)
        live = self.runs()
        while len(live) > 1 and live[-1][1] - live[-1][0] >= live[-2][1] - live[-2][0]:
            self._merge(*live[-2:])
            live = self.runs()

    def common(self) -> DataFrame:
        """``line_hash`` of every line found in at least ``least`` documents."""
        everything = reduce(merged, [self.spark.table(table) for *_, table in self.runs()])
        return everything.where(F.col("documents") >= self.least).select("line_hash")

    def remove(self) -> None:
        """Remove the runs that this object wrote."""
        for table in sorted(self.own):
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.own.clear()

    def _write(self, first: int, last: int, run: DataFrame) -> None:
        table = f"{self.name}_{first}_{last}_{uuid4().hex[:8]}"
        run.write.format("parquet").bucketBy(self.buckets, "line_hash").sortBy("line_hash").saveAsTable(table)
        self.own.add(table)

    def _merge(self, old: tuple[int, int, str], new: tuple[int, int, str]) -> None:
        self._write(old[0], new[1], merged(self.spark.table(old[2]), self.spark.table(new[2])))
        for table in {old[2], new[2]} & self.own:
            self.spark.sql(f"DROP TABLE {table}")
            self.own.remove(table)


def merged(left: DataFrame, right: DataFrame) -> DataFrame:
    """Two runs as one, joined bucket by bucket."""
    right = right.withColumnRenamed("documents", "more")
    total = F.coalesce("documents", F.lit(0)) + F.coalesce("more", F.lit(0))
    return left.join(right, "line_hash", "full").select("line_hash", total.alias("documents"))


def line_hash(line: Column, shortest: int) -> Column:
    """Hash of a line without outer white space and with A-Z lower-cased; null where fewer than ``shortest`` characters are left."""
    key = F.btrim(ascii_lower(line), F.lit(SPACE))
    return F.when(F.length(key) >= shortest, F.xxhash64(key))


def drop_common_lines(docs: DataFrame, least: int = 10, shortest: int = 1, batches: int = 4) -> DataFrame:
    """The documents (``doc_id``, ``text``) without the lines that at least ``least`` of them share.

    Lines are equal if they differ only in outer ASCII white space and in the
    case of A-Z; those with fewer than ``shortest`` characters always stay.
    Returns for every row ``doc_id``, ``text`` (the lines that stay, joined by
    line feeds), ``n_lines`` (before) and ``n_dropped``.

    Every row is a document of its own, repeated rows included.  Null and empty
    texts are one empty line; null ids stay; a text may have any number of
    lines; other columns are ignored; an empty table gives an empty result.
    Lines are told apart by 64-bit hashes.

    Documents enter the runs (see ``LineRuns``) in ``batches`` batches.  The
    places of common lines then go back to their documents, which are split
    again.
    """
    text = text_of("text")
    key = [F.xxhash64("doc_id").alias("id_hash"), F.xxhash64(text).alias("text_hash")]
    hashes = F.transform(F.split(text, "\n"), lambda line: line_hash(line, shortest))
    hashed = docs.select(*key, hashes.alias("hashes"))
    hashed = materialize(hashed.withColumn("batch", F.pmod("id_hash", F.lit(batches))), "line-hashes", "batch")
    runs = LineRuns(docs.sparkSession, f"line_runs_{uuid4().hex[:8]}", least)
    for batch in range(batches):
        once = hashed.where(F.col("batch") == batch).select(F.explode(F.array_distinct("hashes")).alias("line_hash"))
        runs.add(batch, once.where("line_hash is not null"))
    common = materialize(runs.common(), "common-lines")
    runs.remove()

    places = hashed.select("id_hash", "text_hash", F.posexplode("hashes").alias("place", "line_hash")).join(common, "line_hash")
    places = materialize(places.groupBy("id_hash", "text_hash").agg(F.collect_set("place").alias("places")), "common-places")
    rows = docs.select("doc_id", *key, text.alias("text")).join(places, ["id_hash", "text_hash"], "left")
    rows = rows.select("doc_id", F.split("text", "\n").alias("lines"), F.coalesce("places", F.array().cast("array<int>")).alias("places"))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "places")
    return rows.select(
        "doc_id", F.array_join(F.transform(stay, lambda at: F.get("lines", at)), "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"), F.size("places").cast("long").alias("n_dropped"))
