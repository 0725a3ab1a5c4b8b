"""Secrets in texts: plain patterns, and credentials whose parts are told by standing together."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.common import materialize, text_of

class Kind(NamedTuple):
    name: str
    role: str  # in a credential
    base: bool  # counts on its own
    needs: tuple[str, ...]  # a text has one of these strings, or matches the regular expression ``shape``
    pattern: str  # the value is group 2
    least: int  # smallest length of the value
    shape: str = ""


# In reporting order.  Runs are matched possessively from their first character, so a long run is read once;
# ``needs`` and ``shape`` are cheap to test and true of every text with a match.
KINDS = [
    Kind("assign", "secret", True, (":", "="),
         r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    Kind("access", "identifier", True, ("AKIA",), r"()(AKIA[A-Z0-9]+)", 20),
    Kind("hex", "secret", True, (), r"()(?<![0-9a-f])([0-9a-f]{24,}+)", 24, "[0-9a-f]{24}"),
    Kind("secret", "secret", False, (),
         r"()(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])([A-Za-z0-9+/_-]{20,}+)",
         20, "[0-9]"),
    Kind("identifier", "identifier", False, (":", "="),
         r"""(?i:\b(client_?id|user_?name|user|account|login))["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]+)""", 3),
    Kind("endpoint", "endpoint", False, ("://",),
         r"""()(?i:\b(?:https?|ftp|postgres(?:ql)?|mysql|mongodb|redis|amqps?|s3)://)([^\x00-\x20"'<>|]+)""", 3),
    # The name and the password inside an address.
    Kind("user", "identifier", False, ("://",), r"""(://)([^\x00-\x20"'<>|/?#@:]++)(?=:[^\x00-\x20"'<>|/?#]+@)""", 1),
    Kind("password", "secret", False, ("://",), r"""(://[^\x00-\x20"'<>|/?#@:]*+:)([^\x00-\x20"'<>|/?#]+)(?=@)""", 1),
]
# How many of which roles must stand near a weak part of each role before it is reported.
NEEDS = {"secret": (1, ["identifier", "endpoint"]), "identifier": (1, ["secret"]), "endpoint": (2, ["identifier", "secret"])}


def _matches(text: Column, kind: Kind) -> Column:
    """Matches from left to right: characters up to the match's end, its own characters, and whether it is long enough."""
    ends = F.regexp_extract_all(text, F.lit(f"\\G(?s:.*?)(?:{kind.pattern})"), F.lit(0))
    whole = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(2))
    found = F.transform(F.arrays_zip(ends.alias("e"), whole.alias("w"), values.alias("v")), lambda m: F.struct(
        F.length(m["e"]).alias("upto"), F.length(m["w"]).alias("length"), (F.length(m["v"]) >= kind.least).alias("valid")))
    possible = text.rlike(kind.shape) if kind.shape else reduce(Column.__or__, (text.contains(x) for x in kind.needs))
    return F.when(possible, found)


def text_key(text: Column) -> Column:
    """128 bits that name a text."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def secret_spans(keyed: DataFrame, reach: int = 256) -> DataFrame:
    """The secrets of each text that has any, from a table of ``key`` and ``found`` (see ``scan``).

    Returns ``key, kind, order, base, start, end``, offsets in characters, end
    exclusive.  Weak parts are kept where a complementary part starts within
    ``reach`` characters: a random-looking string near an account or an address,
    an account near a secret, an address near both.  A random-looking string
    inside an address is mostly a path, so only an account completes it.  Parts of one role are summed up per
    stretch of ``reach`` characters, so a candidate is compared with three
    stretches, not with every part of its text.
    """
    texts = keyed.where("found is not null").groupBy("key").agg(F.any_value("found").alias("found"))
    hits = texts.select("key", F.explode("found").alias("of")).select("key", "of.order", F.posexplode("of.hits").alias("nth", "hit"))
    so_far = Window.partitionBy("key", "order").orderBy("nth")
    end = F.sum("hit.upto").over(so_far)
    about = F.array(*(F.struct(F.lit(k.name).alias("kind"), F.lit(k.role).alias("role"), F.lit(k.base).alias("base")) for k in KINDS))
    parts = hits.select("key", "order", "hit", end.alias("end")).where("hit.valid").select(
        "key", "order", F.get(about, F.col("order")).alias("about"), (F.col("end") - F.col("hit.length")).alias("start"), "end"
    ).select("key", "order", "about.*", "start", "end")
    by_start = Window.partitionBy("key").orderBy("start", "order")
    before = F.max(F.when(F.col("base"), F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(F.col("base"), F.col("start"))).over(by_start.rowsBetween(1, Window.unboundedFollowing))
    covered = F.coalesce(before > F.col("start"), F.lit(False)) | F.coalesce(after < F.col("end"), F.lit(False))
    address = F.max(F.when(F.col("role") == "endpoint", F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    path = (F.col("kind") == "secret") & F.coalesce(address > F.col("start"), F.lit(False))
    parts = materialize(parts.withColumn("covered", covered).withColumn("path", path).where("base or not covered").drop("covered"), "secret-parts")

    stretch = F.floor(F.col("start") / reach)
    present = parts.groupBy("key", "role", stretch.alias("stretch")).agg(F.min("start").alias("first"), F.max("start").alias("last"))
    needs = F.create_map(*(x for role, (least, near) in NEEDS.items() for x in (
        F.lit(role), F.struct(F.lit(least).alias("least"), F.array(*map(F.lit, near)).alias("roles")))))
    weak = parts.where("not base").withColumn("needs", needs[F.col("role")])
    asked = weak.select("*", F.explode("needs.roles").alias("other")).where("not path or other != 'endpoint'").select("*", F.explode(F.array(stretch - 1, stretch, stretch + 1)).alias("near"))
    met = asked.alias("w").join(present.alias("p"), (F.col("w.key") == F.col("p.key")) & (F.col("w.other") == F.col("p.role"))
                                & (F.col("w.near") == F.col("p.stretch"))).where(
        (F.col("p.last") >= F.col("w.start") - reach) & (F.col("p.first") <= F.col("w.start") + reach))
    linked = met.select("w.*").groupBy("key", "kind", "order", "base", "start", "end", F.col("needs.least").alias("wanted")).agg(
        F.count_distinct("other").alias("got")).where("got >= wanted")
    columns = ["key", "kind", "order", "base", "start", "end"]
    return parts.where("base").select(columns).unionByName(linked.select(columns))


def scan(docs: DataFrame, *columns: Column) -> DataFrame:
    """``columns``, the ``key`` of the text, and ``found``, its matches of every kind (null if there are none), stored."""
    text = text_of("text")
    hits = F.array(*(F.struct(F.lit(i).alias("order"), _matches(text, kind).alias("hits")) for i, kind in enumerate(KINDS)))
    rows = docs.select(*columns, text_key(text).alias("key"), hits.alias("found"))
    some = F.filter("found", lambda kind: F.coalesce(F.size(kind["hits"]) > 0, F.lit(False)))
    return materialize(rows.withColumn("found", F.nullif(some, F.array().cast(rows.schema["found"].dataType))), "secret-matches")


def find_secrets(docs: DataFrame, reach: int = 256) -> DataFrame:
    """The secrets of every document (``doc_id``, ``text``).

    Returns per row ``doc_id`` and ``spans``, an array of ``start, order, end,
    kind, base`` sorted by start, then kind in the order of ``KINDS``.  Null and
    empty texts have no spans; equal texts have equal spans and are searched
    for links once; null ids and repeated rows stay; other columns are ignored.
    """
    found = scan(docs, F.col("doc_id"))
    spans = _by_text(secret_spans(found, reach))
    return found.select("doc_id", "key").join(spans, "key", "left").select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def _by_text(spans: DataFrame) -> DataFrame:
    return spans.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "order", "end", "kind", "base"))).alias("spans"))


def redact_secrets(docs: DataFrame, mask: str = "[SECRET]", reach: int = 256) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping spans give one mask.

    Rows and columns stay as they are, except that ``n_chars``, where there is
    such a column, follows the new text.
    """
    spans = secret_spans(scan(docs), reach)
    ahead = Window.partitionBy("key").orderBy("start", "order").rowsBetween(Window.unboundedPreceding, -1)
    cuts = spans.withColumn("done", F.coalesce(F.max("end").over(ahead), F.lit(0))).groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("start", "order", "end", "done"))).alias("cuts"), F.max("end").alias("rest"))
    rows = docs.select(F.struct("*").alias("row"), text_key(text_of("text")).alias("key")).join(cuts, "key", "left")

    def part(start: Column, end: Column) -> Column:
        return F.substring(F.col("row.text"), (start + 1).cast("int"), F.greatest(end - start, F.lit(0)).cast("int"))

    kept = F.transform("cuts", lambda c: F.concat(
        part(c["done"], c["start"]), F.when((c["start"] >= c["done"]), F.lit(mask)).otherwise("")))
    clean = F.concat(F.array_join(kept, ""), part(F.col("rest"), F.length("row.text").cast("long")))
    rows = rows.select("row", F.when(F.col("cuts").isNotNull(), clean).otherwise(F.col("row.text")).alias("clean"), F.col("cuts").isNotNull().alias("changed"))
    changed = {"text": F.col("clean"), "n_chars": F.when(F.col("changed"), F.length("clean").cast("long")).otherwise(F.col("row")["n_chars"])
               if "n_chars" in docs.columns else None}
    return rows.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
