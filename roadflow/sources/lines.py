"""Delivered JSON lines: typing, quarantine and shape checks.

A line is parsed once into Spark's semi-structured VARIANT type; the JSON
type of every value is then known without a Python round trip, so typing
and shape checks stay in the JVM and scale with the line count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.schemas import LINE_META, LINES, READING_FIELDS

# JSON type each field must have to be read.
TEXT_KEYS = ["camera_id", "timestamp", "zone", "status"]
INTEGER_KEYS = ["vehicle_count"]
NUMBER_KEYS = ["avg_speed", "congestion_index"]

# A JSON object may repeat a key; the last value counts.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Delivered lines from Parquet files, with the declared schema."""
    return spark.read.schema(LINES).parquet(path)


def _variant(line: Column) -> Column:
    """The line's JSON value, or null if the line is not exactly one value that ends with a brace.

    The parser stops after the first value and ignores what follows, so the
    line is read as the only element of an array, where a second value or
    stray text is an error.
    """
    elements = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    single = F.rtrim(line, F.lit(" \t\r\n")).endswith("}") & F.try_variant_get(elements, "$[1]", "variant").isNull()
    return F.when(single, F.try_variant_get(elements, "$[0]", "variant"))


def is_object(variant: Column) -> Column:
    """True when the parsed line is a JSON object (not empty, cut short, scalar or array)."""
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT<"), F.lit(False))


def value_type(variant: Column, key: str) -> Column:
    """JSON type of ``key`` as Spark names it (STRING, BIGINT, DECIMAL(..), DOUBLE, VOID for null);
    null when the key is absent."""
    path = "$." + key if key.isidentifier() else f"$['{key}']"
    return F.schema_of_variant(F.try_variant_get(variant, path, "variant"))


def is_integer_type(t: Column) -> Column:
    return t.isin(*INTEGER_TYPES)


def is_number_type(t: Column) -> Column:
    return is_integer_type(t) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")


def _typed_field(variant: Column, key: str, spark_type: str) -> Column:
    t = value_type(variant, key)
    path = "$." + key
    if key in TEXT_KEYS:
        ok = t == "STRING"
    elif key in INTEGER_KEYS:
        ok = is_integer_type(t)
    else:
        ok = is_number_type(t)
    return F.when(ok, F.try_variant_get(variant, path, spark_type))


def with_variant(lines: DataFrame) -> DataFrame:
    """Attach the parsed line (``_v``) and whether it is a JSON object (``_is_object``).

    The parsed line comes out of an array of one, because later filters stay
    behind an explode.  Otherwise they would parse the line again for each use.
    """
    lines.sparkSession.conf.set(REPEATED_KEYS, "true")
    return lines.select("*", F.explode(F.array(_variant(F.col("line")))).alias("_v")).withColumn("_is_object", is_object(F.col("_v")))


def typed_fields() -> list[Column]:
    """The reading's fields from the parsed line, each null where its JSON type does not fit."""
    v = F.col("_v")
    return [
        _typed_field(v, f.name, f.dataType.simpleString()).cast(f.dataType).alias(f.name)
        for f in READING_FIELDS
    ]


def typed_readings(parsed: DataFrame) -> DataFrame:
    """Typed reading rows from lines that are JSON objects.

    A field is read by its exact key and only when its JSON type fits the
    column: a quoted number in a numeric field gives null, an integer in a
    double field is read as that number.  Extra keys are ignored, and
    strings are decoded but never trimmed or normalized.
    """
    return parsed.where(F.col("_is_object")).select(*[F.col(c) for c in LINE_META], *typed_fields())


def signs_of_life(lines: DataFrame) -> DataFrame:
    """``camera_id, landed_at`` of every line that shows a camera at work: a JSON object with its id, or its heartbeat."""
    heartbeat = F.regexp_extract("line", r"\AHEARTBEAT (\S+)\z", 1)
    camera = F.when(F.col("_is_object"), _typed_field(F.col("_v"), "camera_id", "string")).otherwise(F.nullif(heartbeat, F.lit("")))
    return with_variant(lines).select(camera.alias("camera_id"), "landed_at").where("camera_id is not null")


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Lines that are not JSON objects, with where they came from."""
    return parsed.where(~F.col("_is_object")).select(
        "source_file", "line_no", "record_seq", "landed_at", F.col("line").alias("text")
    )


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split delivered lines into typed readings and a quarantine of non-objects."""
    parsed = with_variant(lines)
    return typed_readings(parsed), quarantined_lines(parsed)


def shape_issues(lines: DataFrame) -> DataFrame:
    """One row per (line, issue) for lines that break the expected record shape.

    Issues: ``not_object``; per expected key ``missing:k``, ``null:k`` or
    ``wrong_type:k``; and ``extra:k`` for any other key.
    """
    parsed = with_variant(lines)
    v = F.col("_v")
    expected = [f.name for f in READING_FIELDS]
    per_key = []
    for key in expected:
        t = value_type(v, key)
        if key in TEXT_KEYS:
            fits = t == "STRING"
        elif key in INTEGER_KEYS:
            fits = is_integer_type(t)
        else:
            fits = is_number_type(t)
        per_key.append(
            F.when(t.isNull(), F.lit(f"missing:{key}"))
            .when(t == "VOID", F.lit(f"null:{key}"))
            .when(~fits, F.lit(f"wrong_type:{key}"))
        )
    keys = F.json_object_keys(F.col("line"))
    extras = F.transform(F.array_except(keys, F.array(*[F.lit(k) for k in expected])),
                         lambda k: F.concat(F.lit("extra:"), k))
    issues = F.when(
        ~F.col("_is_object"), F.array(F.lit("not_object"))
    ).otherwise(F.concat(F.filter(F.array(*per_key), lambda x: x.isNotNull()), F.coalesce(extras, F.array())))
    return parsed.select(*[F.col(c) for c in LINE_META], F.explode(F.array_distinct(issues)).alias("issue"))


def read_landed_readings(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Typed readings and quarantined lines from landed JSON-lines files (one record per line).

    The files are read as text and typed with the same rules as delivered
    lines, so a quoted number or a cut-short record never shifts other
    fields.  The source file of each line is kept; line numbers and
    sequence numbers are not known for plain files and stay null.
    """
    text = spark.read.text(path).select(
        F.lit(None).cast("long").alias("record_seq"),
        F.col("_metadata.file_path").alias("source_file"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("line"),
    )
    return parse_lines(text)
