"""Hard negatives for contrastive training, found through zone maps over blocks in Hilbert-curve order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.common import materialize
from roadflow.llm.topk import products

ROWS = 256  # vectors in a block, and anchors that ask together
_PAGE = 9  # 2^9 zone maps are looked at in one go
_READ = 32  # blocks that a copy of a chunk meets, at least
_NONE = np.iinfo(np.int64).min + 1
CURVED = "id long, label long, width int, at long, vector binary, anchor boolean"
BLOCKS = "block long, label long, width int, ids binary, vectors binary, lows binary, highs binary, anchors binary"
ANCHORS = "id long, label long, width int, at long, vector binary, cutoff long"
CHUNKS = "chunk long, width int, ids binary, labels binary, vectors binary, floors binary, ceilings binary"
ENTRIES = "anchor_id long, part int, vec_id long, score long"


def hilbert(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on a Hilbert curve of points with whole coordinates of ``bits`` bits, points x dimensions."""
    x = cells.T.astype(np.int64)
    top = 1 << (bits - 1)
    q = top
    while q > 1:
        for i in range(len(x)):
            high = (x[i] & q) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = top
    while q > 1:
        flip ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= flip
    place = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for axis in x:
            place = place << 1 | axis >> bit & 1
    return place


def score_range(asking: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the highest score that vectors between ``lows`` and ``highs`` can have, anchors x blocks."""
    up, down = np.maximum(asking, 0), np.minimum(asking, 0)
    return products(up, lows) + products(down, highs), products(up, highs) + products(down, lows)


def reached(asking: dict, labels: np.ndarray, lows: np.ndarray, highs: np.ndarray, same: bool) -> np.ndarray:
    """Which blocks can hold a row for one of the anchor's windows, anchors x blocks."""
    least, most = score_range(asking["vectors"], lows, highs)
    meets = (least[:, :, None] <= asking["ceilings"][:, None]) & (most[:, :, None] >= asking["floors"][:, None])
    return meets.any(axis=2) & ((asking["labels"][:, None] == labels[None]) == same)


def _numbers(blob: bytes, rows: int | None = None) -> np.ndarray:
    flat = np.frombuffer(blob, np.int64)
    return flat if rows is None else flat.reshape(rows, -1)


def _anchors(row) -> dict[str, np.ndarray]:
    ids = _numbers(row.ids)
    return {"ids": ids, "labels": _numbers(row.labels)} | {
        c: _numbers(getattr(row, c), len(ids)) for c in ("vectors", "floors", "ceilings")}


def place_on_curve(vectors: DataFrame, scale: float, axes: int = 10, bits: int = 6) -> DataFrame:
    """Rows ``id, label, vector, anchor`` with whole components and their place on the curve.

    The curve runs through the ``axes`` components that vary most, each cut
    into cells over two standard deviations around its mean.
    """
    spread = vectors.select(F.posexplode("vector").alias("axis", "x")).where(F.abs("x") < float("inf")).groupBy("axis").agg(
        F.avg("x").alias("mean"), F.stddev_pop("x").alias("deviation")).orderBy(F.desc("deviation"), "axis").limit(axes).collect()

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, rows in batch.groupby(batch["vector"].map(len)):
                if not width:
                    continue
                given = np.array([np.asarray(v, float) for v in rows["vector"]])
                with np.errstate(invalid="ignore"):
                    whole = np.floor(scale * given)
                finite = np.isfinite(whole).all(axis=1)
                given, whole, rows = given[finite], whole[finite].astype(np.int64), rows[finite]
                cells = np.zeros((len(rows), axes), np.int64)
                for i, s in enumerate(s for s in spread if s.axis < width and s.deviation):
                    cells[:, i] = np.clip((given[:, s.axis] - s.mean) / s.deviation / 4 + 0.5, 0, 1 - 1e-9) * (1 << bits)
                yield pd.DataFrame({"id": rows["id"], "label": rows["label"], "width": width, "at": hilbert(cells, bits),
                                    "vector": [v.tobytes() for v in whole], "anchor": rows["anchor"]})

    return vectors.mapInPandas(place, CURVED)


def write_blocks(curved: DataFrame) -> DataFrame:
    """The rows in curve order, label by label, in blocks with the least and highest value of each component.

    Rows of one place are ordered by id, so a vector that very many rows share
    is spread over tasks as well.  A repeated row is kept once.
    """
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        number, before, held = TaskContext.get().partitionId() << 32, None, []

        def block() -> pd.DataFrame:
            nonlocal number
            number += 1
            ids, labels, widths, vectors, anchors = zip(*held, strict=True)
            whole = _numbers(b"".join(vectors), len(ids))
            return pd.DataFrame({
                "block": [number], "label": labels[:1], "width": widths[:1], "ids": [np.array(ids, np.int64).tobytes()],
                "vectors": [whole.tobytes()], "lows": [whole.min(axis=0).tobytes()], "highs": [whole.max(axis=0).tobytes()],
                "anchors": [np.array(anchors, bool).tobytes()]})

        for batch in batches:
            for row in batch[["id", "label", "width", "vector", "anchor"]].itertuples(index=False, name=None):
                if row == before:
                    continue
                if held and (len(held) == ROWS or row[1:3] != held[0][1:3]):
                    yield block()
                    held = []
                held.append(row)
                before = row
        if held:
            yield block()

    order = ["width", "label", "at", "id"]
    return curved.repartitionByRange(*order).sortWithinPartitions(*order, "vector").mapInPandas(blocks, BLOCKS)


def read_anchors(blocks: DataFrame, k: int) -> DataFrame:
    """The anchors in the blocks, each with a score that ``k`` others of its label are known to reach.

    That cutoff comes from the anchor's own block, where its neighbours are.
    """
    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples(index=False):
                own, ids = np.flatnonzero(np.frombuffer(b.anchors, bool)), _numbers(b.ids)
                if len(own):
                    vectors = _numbers(b.vectors, len(ids))
                    scores = np.where(ids[own][:, None] == ids, _NONE, products(vectors[own], vectors))
                    cutoff = -np.sort(-scores, axis=1)[:, k - 1] if len(ids) >= k else np.full(len(own), _NONE)
                    yield pd.DataFrame({"id": ids[own], "label": b.label, "width": b.width, "at": b.block,
                                        "vector": [v.tobytes() for v in vectors[own]], "cutoff": cutoff})

    return blocks.select("block", "label", "width", "ids", "vectors", "anchors").mapInPandas(anchors, ANCHORS)


def pack_anchors(anchors: DataFrame) -> DataFrame:
    """Neighbouring anchors with their windows (``floors``, ``ceilings``: arrays of scores) in chunks that ask together."""
    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for width, rows in batch.groupby("width"):
                for at in range(0, len(rows), ROWS):
                    part, number = rows[at : at + ROWS], number + 1
                    most = max(map(len, part["floors"]))

                    def even(windows, fill, most=most):
                        return np.array([[*w, *[fill] * (most - len(w))] for w in windows], np.int64).tobytes()

                    yield pd.DataFrame({
                        "chunk": [number], "width": [width], "ids": [part["id"].to_numpy("int64").tobytes()],
                        "labels": [part["label"].to_numpy("int64").tobytes()], "vectors": [b"".join(part["vector"])],
                        "floors": [even(part["floors"], -_NONE)], "ceilings": [even(part["ceilings"], _NONE)]})

    return anchors.repartitionByRange("at", "id").sortWithinPartitions("at", "id").mapInPandas(chunks, CHUNKS)


def slots_for(blocks: DataFrame, each: int) -> int:
    """Into how many slots to deal the blocks: with ``each`` or more in a slot, and no more slots than shuffle partitions.

    A chunk of anchors is copied to every slot, so there should be few.
    """
    return max(1, min(int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")), blocks.count() // each))


def blocks_to_read(chunks: DataFrame, blocks: DataFrame, same: bool) -> DataFrame:
    """``chunk, block`` wherever the zone map of a block allows a row for a window of the chunk.  Reads zone maps only.

    Chunks are much larger than their files, and copied to all slots.  They are
    merged with the zone maps, since a broadcast would gather all copies in one place.
    """
    zone = F.struct("block", "label", "lows", "highs")
    pages = blocks.groupBy("width", F.shiftright("block", _PAGE).alias("page")).agg(F.collect_list(zone).alias("zones"))
    slots = slots_for(blocks, 1 << _PAGE)
    pages = pages.withColumn("slot", F.pmod(F.hash("page"), F.lit(slots)))
    asking = chunks.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                numbers, labels = (np.array([z[c] for z in row.zones]) for c in ("block", "label"))
                lows, highs = (_numbers(b"".join(z[c] for z in row.zones), len(numbers)) for c in ("lows", "highs"))
                found = numbers[reached(_anchors(row), labels, lows, highs, same).any(axis=0)]
                yield pd.DataFrame({"chunk": row.chunk, "block": found})

    return asking.hint("merge").join(pages, ["slot", "width"]).drop("slot", "page").mapInPandas(choose, "chunk long, block long")


def keep_best(best: tuple[np.ndarray, np.ndarray], scores: np.ndarray, ids: np.ndarray) -> None:
    """Put better entries into ``best`` (scores and ids, anchors x k); ties go to the smaller id."""
    some = np.flatnonzero((scores >= np.maximum(best[0][:, -1:], _NONE + 1)).any(axis=1))
    if len(some):
        every = np.hstack([best[0][some], scores[some]])
        named = np.hstack([best[1][some], np.broadcast_to(ids, (len(some), len(ids)))])
        order = np.lexsort((named, -every.astype(float) if abs(every).max(initial=0) < 2**53 else ~every), axis=1)[:, : best[0].shape[1]]
        best[0][some], best[1][some] = np.take_along_axis(every, order, 1), np.take_along_axis(named, order, 1)


def search(chunks: DataFrame, blocks: DataFrame, same: bool, k: int) -> DataFrame:
    """The ``k`` best rows for each window (``part``) of each anchor, from the blocks that have to be read.

    Blocks are dealt into slots, and a chunk of anchors goes to each slot that
    holds a block for it.  There the best entries are kept while blocks pass.
    """
    slots = slots_for(blocks, _READ)
    slot = F.pmod(F.hash("block"), F.lit(slots)).alias("slot")
    wanted = blocks_to_read(chunks, blocks, same).groupBy("chunk", slot).agg(F.collect_set("block").alias("wanted"))
    asking = chunks.hint("merge").join(wanted, "chunk").drop("width")
    held = blocks.select(slot, "block", F.col("label").alias("b_label"), *(F.col(c).alias(f"b_{c}") for c in ("ids", "vectors", "lows", "highs")))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk, best, asked = None, [], {}

        def entries() -> pd.DataFrame:
            out = []
            for part, (scores, ids) in enumerate(best):
                row, nth = np.nonzero(scores != _NONE)
                out.append(pd.DataFrame({"anchor_id": asked["ids"][row], "part": part, "vec_id": ids[row, nth], "score": scores[row, nth]}))
            return pd.concat(out)

        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.chunk != chunk:
                    if chunk is not None:
                        yield entries()
                    chunk, asked = row.chunk, _anchors(row)
                    shape = (len(asked["ids"]), k)
                    best = [(np.full(shape, _NONE), np.zeros(shape, np.int64)) for _ in range(asked["floors"].shape[1])]
                ids, lows, highs = _numbers(row.b_ids), _numbers(row.b_lows, 1), _numbers(row.b_highs, 1)
                some = np.flatnonzero(reached(asked, np.array([row.b_label]), lows, highs, same)[:, 0])
                scores = products(asked["vectors"][some], _numbers(row.b_vectors, len(ids)))
                other = asked["ids"][some][:, None] != ids
                for part, (top, named) in enumerate(best):
                    inside = other & (scores >= asked["floors"][some, part, None]) & (scores <= asked["ceilings"][some, part, None])
                    own = top[some], named[some]
                    keep_best(own, np.where(inside, scores, _NONE), ids)
                    top[some], named[some] = own
        if chunk is not None:
            yield entries()

    met = asking.hint("merge").join(held, "slot").where(F.array_contains("wanted", F.col("block"))).drop("wanted", "slot", "block")
    order = Window.partitionBy("anchor_id", "part").orderBy(F.desc("score"), "vec_id")
    return met.mapInPandas(find, ENTRIES).distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90),
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", scale: float = 256.0,
) -> DataFrame:
    """Rows of other labels that are nearly as close to an anchor as its positives are, but not too close.

    Components become whole numbers, floor(``scale`` * x), and a score is an
    exact inner product; ties go to the smaller id.  The positives of a row
    where ``is_anchor`` holds are the ``positives`` other rows of its label
    with the highest scores.  For each, the ``negatives`` highest rows of other
    labels are returned whose score is from ``window[0]`` to ``window[1]``
    percent of the positive's: ``anchor_id, positive_id, rank`` (from 1),
    ``negative_id, positive_score, negative_score``.

    Rows without an id or label, with a null vector, or with null or non-finite
    components take no part; vectors meet those of their length; repeated rows
    count once; other columns are ignored; an empty table gives an empty result.

    Candidates lie in Parquet blocks along a Hilbert curve, so rows of a block
    are alike.  From each block's least and highest components follow bounds
    for the scores of all its rows; only blocks whose bounds meet a window of
    an anchor are read for it.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    rows = rows.where("id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)")
    blocks = materialize(write_blocks(place_on_curve(rows, scale)), "vector-blocks")
    anchors = materialize(read_anchors(blocks, positives), "anchors")
    top = F.lit(-_NONE)
    chunks = materialize(pack_anchors(anchors.select("*", F.array("cutoff").alias("floors"), F.array(top).alias("ceilings"))), "anchor-chunks")
    near = search(chunks, blocks, same=True, k=positives).select(
        F.col("anchor_id").alias("id"), F.col("rank"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    near = materialize(near, "positives")

    low, high = window

    def percent(share: int) -> Column:  # rounded down
        return F.expr(f"(({share}) * positive_score - pmod(({share}) * positive_score, 100)) div 100")

    bounds = near.select("id", F.struct("rank", (-percent(-low)).alias("floor"), percent(high).alias("ceiling")).alias("bound"))
    bounds = bounds.groupBy("id").agg(F.sort_array(F.collect_list("bound")).alias("bounds"))
    asking = anchors.hint("merge").join(bounds, "id").select("*", F.col("bounds.floor").alias("floors"), F.col("bounds.ceiling").alias("ceilings"))
    found = search(materialize(pack_anchors(asking), "anchor-chunks"), blocks, same=False, k=negatives)
    found = found.select(F.col("anchor_id").alias("id"), (F.col("part") + 1).alias("positive"), F.col("rank").alias("nth"),
                         F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return found.hint("merge").join(near.withColumnRenamed("rank", "positive"), ["id", "positive"]).select(
        F.col("id").alias("anchor_id"), "positive_id", F.col("nth").alias("rank"), "negative_id", "positive_score", "negative_score")
