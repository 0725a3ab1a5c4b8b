"""Mixing sources to target weights with Sainte-Laguë quotas of equal-sized word blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.common import WORD, materialize, text_of

CYCLE = (5, 2, 1)


def source_targets(sources: DataFrame, weights: tuple[int, ...] = CYCLE, most: int = 3) -> DataFrame:
    """Add ``target`` words to a table of ``source, source_size``.

    Sources in code-point order, null last, weigh ``weights``, repeating, and
    share the sum of all sizes.  A source's target stops at ``most`` times its
    size; what is above goes to the others by weight until none is above.
    That fixed point is found in one pass over the sources sorted by how soon
    they reach their limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    limited = sources.select("*", weight.alias("weight"), (most * F.col("source_size")).alias("limit"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    levelled = limited.select("*", (left / F.sum("weight").over(after)).alias("level"), F.row_number().over(order).alias("at"))
    free = F.when(F.col("limit") > F.col("level") * F.col("weight"), F.struct("at", "level"))
    level = F.coalesce(F.min(free).over(everything)["level"], F.lit(0.0))
    return levelled.select(
        *sources.columns, F.least(F.col("limit").cast("double"), level * F.col("weight")).alias("target")
    )


def apportion(items: DataFrame, weight: str, seats: Column, within: list[str], order: list[str]) -> DataFrame:
    """Add ``quota``: ``seats`` whole seats dealt to items by the highest quotients weight / (1, 3, 5, ...).

    ``seats`` is the same for all items of a group ``within``.  An item's
    share lies within a known distance of its exact proportion, so only the
    seats near that boundary are listed and compared; the others are certain.
    """
    group = Window.partitionBy(*within)
    dealt = items.withColumn("_seats", seats).withColumn("_exact", F.when(
        F.sum(weight).over(group) > 0, F.col("_seats") * F.col(weight) / F.sum(weight).over(group)).otherwise(0.0))
    reach = F.when(F.col("_seats") > 0, F.ceil(F.col("_exact") * F.count("*").over(group) / (2 * F.col("_seats")))).otherwise(0) + 1
    dealt = dealt.withColumn("_reach", reach).withColumn("_sure", F.greatest(F.lit(0), F.floor("_exact") - F.col("_reach")))
    open_seats = F.col("_seats") - F.sum("_sure").over(group)
    listed = dealt.withColumn("_open", open_seats).withColumn(
        "_seat", F.explode(F.sequence(F.col("_sure") + 1, F.floor("_exact") + F.col("_reach") + 1)))
    quotient = F.col(weight) / (2 * F.col("_seat") - 1)
    rank = F.row_number().over(group.orderBy(quotient.desc(), *(F.col(c).asc_nulls_last() for c in order), "_seat"))
    won = listed.withColumn("_won", ((rank <= F.col("_open")) & (F.col(weight) > 0)).cast("long"))
    return won.groupBy(*items.columns).agg((F.first("_sure") + F.sum("_won")).alias("quota"))


def mixing_plan(
    sizes: DataFrame, weights: tuple[int, ...] = CYCLE, most: int = 3, block_words: int = 32, shard_rows: int = 4096
) -> tuple[DataFrame, DataFrame]:
    """How much of what to take: the source table and the shard table.

    ``sizes`` has ``source``, ``size`` and ``draw`` (a seeded hash of the row).
    Every source is dealt into shards of about ``shard_rows`` rows.  Blocks of
    ``block_words`` words go to the sources, then to the shards of each source,
    by highest quotients.  A shard lays its documents out in the order of
    ``draw`` and takes that many blocks from the front, starting anew when it
    is through.  A shard row says how many whole passes that makes
    (``passes``) and at which document (``stop``) the last one ends.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    sources = source_targets(sources, weights, most).withColumn("shards", F.ceil(F.col("rows") / shard_rows))
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words)
    sources = materialize(apportion(sources, "target", blocks, [], ["source"]), "source-quotas")

    units = _with_source(sizes, sources.select("source", "shards", "quota")).groupBy(
        "source", "quota", _shard().alias("shard"), "draw", "size").agg(F.count("*").alias("copies"))
    words = F.col("size") * F.col("copies")
    laid = Window.partitionBy("source", "shard")
    units = units.withColumn("length", F.sum(words).over(laid)).withColumn(
        "start", F.sum(words).over(laid.orderBy("draw", "size")) - words)
    units = materialize(units, "mixing-units")
    shards = units.groupBy("source", "shard", "quota").agg(F.first("length").alias("length"))
    shards = apportion(shards.withColumnRenamed("quota", "_source_quota"), "length", F.col("_source_quota"), ["source"], ["shard"])
    taken = F.least(F.col("quota") * block_words, F.col("length") * most)
    passes = F.when(F.col("length") > 0, F.floor(taken / F.col("length"))).otherwise(0)
    shards = shards.withColumn("passes", passes).select(
        "source", "shard", "passes", (taken - F.col("passes") * F.col("length")).alias("rest"))
    ends = _with_source(units, shards, "shard").where("start <= rest and rest < start + size * copies").select(
        "source", "shard", F.struct("draw", "size").alias("stop"),
        F.round((F.col("rest") - F.col("start")) / F.col("copies")).cast("long").alias("part"))
    plan = _with_source(shards, ends, "shard", how="left").select("source", "shard", "passes", "stop", "part")
    return sources, materialize(plan, "mixing-plan")


def _shard() -> Column:
    return F.pmod(F.xxhash64("draw"), F.col("shards"))


def _with_source(left: DataFrame, right: DataFrame, *keys: str, how: str = "inner") -> DataFrame:
    """Join on ``source``, where null is a source like any other, and ``keys``."""
    right = right.select(*(F.col(c).alias(f"_right_{c}") if c in ("source", *keys) else F.col(c) for c in right.columns))
    same = F.col("source").eqNullSafe(F.col("_right_source"))
    for key in keys:
        same = same & (F.col(key) == F.col(f"_right_{key}"))
    return left.join(right, same, how).drop("_right_source", *(f"_right_{k}" for k in keys))


def _drawn(docs: DataFrame, seed: int, *columns: Column) -> DataFrame:
    text = text_of("text")
    return docs.select(
        *columns, F.col("source").alias("source"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col("doc_id"), text).alias("draw"),
    )


def _placed(rows: DataFrame, sources: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows with ``whole``, how often all of it is taken, and ``part``, how many words more."""
    rows = _with_source(rows, sources.select("source", "shards", "source_size", "target")).withColumn("shard", _shard())
    rows = _with_source(rows, plan, "shard")
    own = F.struct("draw", "size")
    return rows.withColumn("whole", F.col("passes") + F.coalesce((own < F.col("stop")).cast("long"), F.lit(0))).withColumn(
        "part", F.when(own == F.col("stop"), F.col("part")).otherwise(0))


def mix_shares(docs: DataFrame, seed: int = 0, **options) -> DataFrame:
    """How many words of every document the mix takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are
    ignored.  Returns per row ``doc_id, size`` (words; null text: 0),
    ``source_size, target, taken``.  No document is taken more than ``most``
    (3) times; a document at the end of a shard's last block is taken in part.
    Rows that repeat another row in id, text and source are taken alike.  The
    same rows and seed give the same mix.  Nulls in any column are values
    like others, and an empty table gives an empty result.
    """
    sizes = materialize(_drawn(docs, seed, F.col("doc_id")), "mixing-sizes")
    sources, plan = mixing_plan(sizes, **options)
    return _placed(sizes, sources, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("whole") * F.col("size") + F.col("part")).alias("taken"))


def mix_documents(docs: DataFrame, seed: int = 0, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken, with all their columns.

    A document at the end of a shard's last block is taken or left whole,
    whichever is nearer.  Only one that makes up over a hundredth of its
    source's target comes with its first words alone, and ``n_chars``, where
    there is such a column, is set to the new length.  Documents without words
    are not part of a mix; an empty table gives an empty result.
    """
    sizes = materialize(_drawn(docs, seed, F.col("doc_id")), "mixing-sizes")
    sources, plan = mixing_plan(sizes, **options)
    rows = _placed(_drawn(docs, seed, F.struct("*").alias("row")), sources, plan)
    small = 100 * F.col("size") <= F.col("target")
    rows = rows.withColumn("whole", F.col("whole") + (small & (F.col("part") > 0) & (2 * F.col("part") >= F.col("size"))).cast("long"))
    rows = rows.withColumn("part", F.when(small, 0).otherwise(F.col("part")))
    words = F.regexp_extract_all(F.col("row.text"), F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    texts = F.concat(
        F.array_repeat(F.col("row.text"), F.col("whole").cast("int")),
        F.when(F.col("part") > 0, F.array(F.array_join(F.slice(words, 1, F.col("part").cast("int")), ""))).otherwise(F.array().cast("array<string>")),
    )
    taken = rows.where("size > 0").select("row", F.explode(texts).alias("taken_text"))
    changed = {"text": F.col("taken_text"), "n_chars": F.length("taken_text").cast("long")}
    return taken.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
