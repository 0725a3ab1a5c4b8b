"""Sharding by a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadflow.llm.common import materialize

CELL_BITS = 12


def ring_cells(spark: SparkSession, shards: int, virtual_nodes: int) -> DataFrame:
    """The ring as ``2 ** CELL_BITS`` cells: ``cell, shard`` (its owner) and ``nodes``, the shards with a node in it.

    Every shard has ``virtual_nodes`` nodes at hashed places.  A cell belongs to
    the next node clockwise, its own included.  A further shard takes cells
    from others and changes no other cell.
    """
    place = F.shiftrightunsigned(F.xxhash64(F.lit("node"), "owner", "copy"), 64 - CELL_BITS)
    nodes = spark.range(shards).select(F.col("id").cast("int").alias("owner")).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(virtual_nodes - 1))))
    nodes = nodes.select("owner", "copy", place.alias("cell")).groupBy("cell").agg(
        F.sort_array(F.collect_list("owner")).alias("nodes"))
    ahead = Window.orderBy("cell").rowsBetween(0, Window.unboundedFollowing)
    found = spark.range(1 << CELL_BITS).withColumnRenamed("id", "cell").join(nodes, "cell", "left")
    first = F.first(F.col("nodes")[0], ignorenulls=True)
    around = F.min(F.when(F.col("nodes").isNotNull(), F.struct("cell", F.col("nodes")[0].alias("owner")))).over(Window.partitionBy())
    return found.select("cell", F.coalesce(first.over(ahead), around["owner"]).alias("shard"), "nodes")


def place_keys(counts: DataFrame, shards: int, virtual_nodes: int) -> DataFrame:
    """Which keys of each ring cell go to which shard, for a table of ``cell, n``.

    Returns ranges ``cell, first_rank, end_rank, shard, first_slot``.  A shard
    holds at most its equal part of all keys.  Its own keys take its places in
    ring order; those that find it full continue clockwise from their cell to
    the next node whose shard has room.  The room of a shard is shared evenly
    by its nodes.  Keys on their way and free places are numbered around the
    ring from a cell that no key passes, so the k-th key takes the k-th place.
    All tables here have at most a few rows per cell of the ring, however many
    keys there are.
    """
    everything, ring = Window.partitionBy(), Window.orderBy("cell")
    cells = ring_cells(counts.sparkSession, shards, virtual_nodes).join(counts, "cell", "left").fillna(0, ["n"])
    own = Window.partitionBy("shard")
    total = F.sum("n").over(everything)
    cells = materialize(cells.select(
        "cell", "shard", "nodes", "n", (F.sum("n").over(own.orderBy("cell")) - F.col("n")).alias("before"),
        total.alias("total")), "ring-cells")

    def part(shard):  # equal parts: the first shards have one key more
        return F.floor(F.col("total") / shards) + (shard < F.col("total") % shards).cast("long")

    kept = F.greatest(F.lit(0), F.least("n", part(F.col("shard")) - F.col("before")))
    cells = cells.withColumn("kept", kept)
    at_home = cells.where("kept > 0").select(
        "cell", F.lit(0).cast("long").alias("first_rank"), F.col("kept").alias("end_rank"), "shard", F.col("before").alias("first_slot"))

    # Free places by node: (cell, shard, first slot, how many).
    held = cells.groupBy(F.col("shard").alias("owner")).agg(F.sum("n").alias("held"))
    nodes = cells.where("nodes is not null").select("cell", "total", F.posexplode("nodes").alias("twin", "owner"))
    nodes = nodes.join(held, "owner", "left").fillna(0, ["held"])
    free = F.greatest(F.lit(0), part(F.col("owner")) - F.col("held"))
    nth = F.row_number().over(Window.partitionBy("owner").orderBy("cell", "twin"))
    nodes = nodes.select("cell", "twin", F.col("owner").alias("shard"), "held", free.alias("free"), nth.alias("nth"))
    begin = F.floor(F.col("free") * (F.col("nth") - 1) / virtual_nodes)
    room = F.floor(F.col("free") * F.col("nth") / virtual_nodes) - begin
    places = nodes.select("cell", "twin", room.alias("size"), F.struct("shard", (F.col("held") + begin).alias("slot")).alias("place"),
                          F.lit(None).cast("struct<cell:bigint,rank:bigint>").alias("keys"))
    moving = cells.select("cell", F.lit(-1).alias("twin"), (F.col("n") - F.col("kept")).alias("size"),
                          F.lit(None).cast("struct<shard:int,slot:bigint>").alias("place"), F.struct("cell", F.col("kept").alias("rank")).alias("keys"))
    events = materialize(moving.unionByName(places).where("size > 0"), "ring-moves")

    waiting = F.sum(F.when(F.col("keys").isNotNull(), F.col("size")).otherwise(-F.col("size"))).over(ring.orderBy("cell", "twin"))
    events = events.withColumn("waiting", waiting)
    idle = F.min(F.struct("waiting", "cell", "twin")).over(everything)
    late = F.struct("cell", "twin") <= F.struct(idle["cell"].alias("cell"), idle["twin"].alias("twin"))
    events = events.withColumn("late", late)
    kind = F.col("keys").isNull()
    number = F.sum("size").over(Window.partitionBy(kind).orderBy("late", "cell", "twin")) - F.col("size")
    events = events.withColumn("number", number)
    # Cut both numberings at every start; between two cuts keys of one cell go to one node.
    upto = Window.orderBy("number", "kind").rowsBetween(Window.unboundedPreceding, 0)
    ends = F.coalesce(F.lead("number").over(Window.orderBy("number", "kind")), F.sum(F.when(F.col("keys").isNotNull(), F.col("size"))).over(everything))
    cut = events.withColumn("kind", kind).select(
        "number", (ends - F.col("number")).alias("length"),
        F.last(F.when(F.col("keys").isNotNull(), F.struct("keys", "number")), True).over(upto).alias("key"),
        F.last(F.when(F.col("place").isNotNull(), F.struct("place", "number")), True).over(upto).alias("to"),
    ).where("length > 0")
    rank = F.col("key.keys.rank") + F.col("number") - F.col("key.number")
    moved = cut.select(
        F.col("key.keys.cell").alias("cell"), rank.alias("first_rank"), (rank + F.col("length")).alias("end_rank"),
        F.col("to.place.shard").alias("shard"), (F.col("to.place.slot") + F.col("number") - F.col("to.number")).alias("first_slot"))
    return materialize(at_home.unionByName(moved), "ring-ranges")


def assign_shards(docs: DataFrame, shards: int = 16, virtual_nodes: int = 64) -> DataFrame:
    """Put every document in one of ``shards`` shards whose row counts differ by one at most.

    Returns per row ``doc_id, size`` (UTF-8 bytes of the text and 1; null
    text: 1), ``text_crc32`` (of those bytes), ``shard`` and ``slot``, its
    place in the shard, without gaps from 0.  A document's place on the ring is
    a hash of its id, null included; keys that find their shard full move on
    clockwise, so a change of the shard count moves few documents.  An id
    shared by very many rows fills its shard and spreads over the next ones.
    Other columns are ignored; an empty table gives an empty result.

    Keys are ranked within their cell from counts per stored partition, so no
    cell or shard is gathered in one task.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = materialize(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - CELL_BITS).alias("cell"),
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "ring-keys")
    counts = materialize(rows.groupBy("cell", "part").agg(F.count("*").alias("m")), "ring-counts")
    ranges = place_keys(counts.groupBy("cell").agg(F.sum("m").alias("n")), shards, virtual_nodes)
    starts = counts.select("cell", "part", (F.sum("m").over(Window.partitionBy("cell").orderBy("part")) - F.col("m")).alias("ahead"))
    nth = F.row_number().over(Window.partitionBy("cell", "part").orderBy("row")) - 1
    ranked = rows.withColumn("nth", nth).join(starts, ["cell", "part"]).withColumn("rank", F.col("ahead") + F.col("nth"))
    return ranked.join(F.broadcast(ranges), "cell").where("first_rank <= rank and rank < end_rank").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("rank") - F.col("first_rank")).alias("slot"))
