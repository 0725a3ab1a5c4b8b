"""Document fingerprints that notice moved text: order MinHash over word k-mers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.common import text_of

_PLACE_BITS = 24
_PLACE = (1 << _PLACE_BITS) - 1
_BIN_BITS = 6
BINS = 1 << _BIN_BITS
_AGAIN = 1 << 57  # the bit below the bin: set in second draws, which so come after the first
MAX_CELLS = 4096


def with_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``, the order MinHash fingerprint of the string column ``text``.

    The k-mers are pairs of neighbouring words (a text of one word has that
    word alone); repeats of a k-mer are numbered, so each occurrence counts on
    its own.  A hash deals the occurrences into ``BINS`` bins, and every bin
    keeps its two smallest.  A bin that was dealt fewer, as most are in a short
    text, fills up from all occurrences by a hash of its own; so each bin ranks
    all k-mers in one fixed order, whatever the length of the text.  The hash of
    the two in text order is the bin's sketch: it survives only where both
    k-mers and their order do, which is what ties the fingerprint to edit
    distance.  The result is an array of ``BINS`` numbers, the bin in the high
    bits.  Equal texts have equal fingerprints.

    Hash and place of a k-mer share one number, so that plain sorts of numbers
    do the selection; places are told apart up to 16 million words.
    """
    kept = [F.col(f"`{c}`") for c in rows.columns]
    words = rows.select(*kept, F.split(F.col(text), r"[\x20\x09-\x0D]+").alias("_words"))

    def packed(hashed: Column, place: Column) -> Column:
        return hashed.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(place.cast("long").bitwiseAND(F.lit(_PLACE)))

    pairs = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("_words") - 2, F.lit(0))),
        lambda i: packed(F.xxhash64(F.get("_words", i), F.get("_words", i + 1)), i),
    )
    grams = words.select(*kept, F.sort_array(pairs).alias("_grams"))

    def kmer(i: Column) -> Column:
        return F.shiftright(F.get("_grams", i), _PLACE_BITS)

    every = F.sequence(F.lit(0), F.size("_grams") - 1)
    runs = grams.select(*kept, "_grams", F.filter(every, lambda i: (i == 0) | (kmer(i - 1) != kmer(i))).alias("_runs"))

    def numbered(gram: Column, occurrence: Column) -> Column:
        return packed(F.xxhash64(F.shiftright(gram, _PLACE_BITS), occurrence).bitwiseAND(F.lit(~_AGAIN)), gram)

    with_repeats = F.flatten(F.transform("_runs", lambda start, k: F.transform(
        F.slice("_grams", start + 1, F.coalesce(F.get("_runs", k + 1), F.size("_grams")) - start), numbered)))
    single = F.transform("_grams", lambda gram: numbered(gram, F.lit(0)))
    occurrences = F.when(F.size("_runs") == F.size("_grams"), single).otherwise(with_repeats)
    drawn = runs.select(*kept, F.sort_array(occurrences).alias("_drawn"))

    def bin_of(value: Column) -> Column:
        return F.shiftrightunsigned(value, 64 - _BIN_BITS)

    smallest = F.filter("_drawn", lambda x, i: (i < 2) | (bin_of(F.get("_drawn", i - 2)) != bin_of(x)))
    dealt = drawn.select(*kept, "_drawn", smallest.alias("_dealt"))

    def ranked(value: Column, lacking: Column) -> Column:
        """The rank of an occurrence in a bin that lacks one: as dealt if it is there, else by the bin's own hash."""
        own = F.shiftrightunsigned(F.xxhash64(F.shiftright(value, _PLACE_BITS), lacking), _BIN_BITS + 1)
        again = packed(own.bitwiseOR(F.shiftleft(lacking, 64 - _BIN_BITS)).bitwiseOR(F.lit(_AGAIN)), value)
        return F.when(bin_of(value) == lacking, value).otherwise(again)

    full = F.transform(F.filter("_dealt", lambda x, i: bin_of(F.get("_dealt", i - 1)) == bin_of(x)), bin_of)
    lacking = F.array_except(F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long")), full)
    filled = F.flatten(F.transform(lacking, lambda b: F.slice(F.sort_array(F.transform("_drawn", lambda x: ranked(x, b))), 1, 2)))
    least = dealt.select(*kept, F.sort_array(F.array_union("_dealt", filled)).alias("_least"))

    def sketch(i: Column) -> Column:
        one, two = F.get("_least", i), F.get("_least", i + 1)
        paired = F.coalesce(bin_of(two) == bin_of(one), F.lit(False))
        ordered = one.bitwiseAND(F.lit(_PLACE)) < two.bitwiseAND(F.lit(_PLACE))
        a, b = F.shiftright(one, _PLACE_BITS), F.shiftright(two, _PLACE_BITS)
        value = F.when(~paired, F.xxhash64(a)).when(ordered, F.xxhash64(a, b)).otherwise(F.xxhash64(b, a))
        return F.shiftleft(bin_of(one), 24).bitwiseOR(value.bitwiseAND(F.lit(0xFFFFFF)))

    firsts = F.filter(F.sequence(F.lit(0), F.size("_least") - 1),
                      lambda i: (i == 0) | (bin_of(F.get("_least", i - 1)) != bin_of(F.get("_least", i))))
    return least.select(*kept, F.transform(firsts, sketch).alias(name))


def likeness(a: Column, b: Column) -> Column:
    """Share of the bins whose sketches agree, 0 to 1."""
    return F.size(F.array_intersect(a, b)) / BINS


def as_text(fingerprint: Column) -> Column:
    return F.array_join(F.transform(fingerprint, lambda v: F.lpad(F.lower(F.hex(v)), 8, "0")), "")


def with_next(rows: DataFrame, id_col: str, order: Column, columns: list[str], per_cell: int = 1000) -> DataFrame:
    """Add ``next_...`` for each of ``columns``, from the row that follows by descending ``id_col``; the first follows the last.

    Rows are dealt into ranges of ids of about ``per_cell`` rows (at most
    ``MAX_CELLS`` ranges), and each range also gets the top row of the range
    below it, so every row moves once and no range is wide.  Ids are expected
    to be nearly unique; rows of one id are put in ``order``; null ids come last.
    """
    ids = rows.select(F.col(id_col).alias("id"))
    cells = min(MAX_CELLS, max(1, ids.count() // per_cell))
    cuts = [i / cells for i in range(1, cells)]
    bounds = ids.agg(F.percentile_approx("id", cuts, 100 * cells)).first()[0] if cuts else []
    bounds = F.array(*map(F.lit, sorted(set(bounds or [])))).cast("array<bigint>")

    def cell(value: Column) -> Column:
        return F.when(value.isNull(), -1).otherwise(F.size(F.filter(bounds, lambda b: b < value)))

    falling = Window.orderBy(F.col("cell").desc())
    tops = ids.groupBy(cell(F.col("id")).alias("cell")).agg(F.max("id").alias("top"))
    above = F.coalesce(F.lag("cell").over(falling), F.min("cell").over(Window.partitionBy()))
    tops = tops.select("top", above.alias("also"))  # at most MAX_CELLS + 1 rows
    own = rows.select("*", cell(F.col(id_col)).alias("_cell"))
    sent = own.join(F.broadcast(tops), F.col(id_col).eqNullSafe(F.col("top")), "left")
    places = F.when(F.col("also").isNull(), F.array(F.struct(F.col("_cell").alias("at"), F.lit(False).alias("guest")))).otherwise(
        F.array(F.struct(F.col("_cell").alias("at"), F.lit(False).alias("guest")), F.struct(F.col("also").alias("at"), F.lit(True).alias("guest"))))
    sent = sent.select(*rows.columns, F.explode(places).alias("_place"))
    by = Window.partitionBy("_place.at").orderBy("_place.guest", F.col(id_col).desc_nulls_last(), order)
    return sent.select("*", *(F.lead(c).over(by).alias(f"next_{c}") for c in columns)).where("not _place.guest").drop("_place")


def edit_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every document (``doc_id``, ``text``) and a half-replaced copy of it, and compare them.

    The copy's last half is replaced by the beginning of the next document in
    descending ``doc_id`` (after the last: the first).  Returns per row
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``: the likeness of the text's fingerprint to that of
    its edited copy and to that of the next document.  Null texts are read as
    empty; empty texts share one fingerprint; repeated rows are documents of
    their own; other columns are ignored; an empty table gives an empty result.
    """
    rows = with_fingerprint(docs.select("doc_id", text_of("text").alias("text")), "text", "print")
    rows = with_next(rows, "doc_id", F.xxhash64("text"), ["text", "print"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half), F.substring(F.col("next_text"), F.lit(1), half))
    rows = rows.select("doc_id", F.length("text").cast("long").alias("n_chars"), "print", "next_print",
                       edited.alias("edited"))
    rows = with_fingerprint(rows, "edited", "edited_print")
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text(F.col("print")).alias("fingerprint"),
        as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"))
