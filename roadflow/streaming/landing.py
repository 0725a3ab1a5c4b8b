"""Landing delivered lines in the raw zone, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.schemas import LINE_META, LINES, READING_FIELDS
from roadflow.sources.catalog import register_files
from roadflow.sources.lines import INTEGER_KEYS, INTEGER_TYPES, REPEATED_KEYS, TEXT_KEYS

# Arrival times keep their microseconds in the landed JSON.
LANDED_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def land_lines(lines: DataFrame, raw_path: str, checkpoint: str):
    """Writer that appends every delivered line, unchanged, to JSON-lines files in ``raw_path``.

    The file sink records each micro-batch in its metadata log and the
    checkpoint tracks source progress, so after a stop the stream resumes
    where it left off and no line is lost or written twice.  Redelivered,
    empty and malformed lines are landed like any other: the raw zone keeps
    what arrived.
    """
    return (
        lines.writeStream.format("json")
        .option("path", raw_path)
        .option("checkpointLocation", checkpoint)
        .option("timestampFormat", LANDED_TIME_FORMAT)
        .option("ignoreNullFields", False)
        .outputMode("append")
    )


def read_landed(spark: SparkSession, raw_path: str) -> DataFrame:
    """The landed raw zone (committed files only), with the declared schema."""
    return spark.read.schema(LINES).option("timestampFormat", LANDED_TIME_FORMAT).json(raw_path)


def readings_sql(lines_table: str) -> str:
    """SQL for the typed readings in a table of delivered lines, by the rules of ``parse_lines``."""
    fields = []
    for field in READING_FIELDS:
        kind, value = field.dataType.simpleString(), f"try_variant_get(v, '$.{field.name}', 'variant')"
        numbers = f"regexp_like(schema_of_variant({value}), '^({'|'.join(INTEGER_TYPES)}{'' if field.name in INTEGER_KEYS else '|DECIMAL.*|DOUBLE|FLOAT'})$')"
        fits = f"schema_of_variant({value}) = 'STRING'" if field.name in TEXT_KEYS else numbers
        fields.append(f"CAST(CASE WHEN {fits} THEN try_variant_get(v, '$.{field.name}', '{kind}') END AS {kind}) AS `{field.name}`")
    parsed = f"SELECT *, try_parse_json(concat('[', line, ']')) AS elements FROM {lines_table} WHERE endswith(trim(TRAILING ' \\t\\r\\n' FROM line), '}}')"
    single = f"SELECT *, try_variant_get(elements, '$[0]', 'variant') AS v FROM ({parsed}) WHERE try_variant_get(elements, '$[1]', 'variant') IS NULL"
    return f"SELECT {', '.join([*LINE_META, *fields])} FROM ({single}) WHERE startswith(schema_of_variant(v), 'OBJECT<')"


def register_landed_readings(spark: SparkSession, name: str, raw_path: str) -> DataFrame:
    """Register the landed raw zone as a typed raw table: one row per landed line that is a JSON object.

    ``name_lines`` is a catalog table over the landed files and ``name`` a
    catalog view that types its lines, so any later session that shares the
    catalog reads both by name.  They show what has been landed when a session
    first reads them, or refreshes the table; other lines give no row.
    """
    spark.conf.set(REPEATED_KEYS, "true")  # the view keeps this setting
    register_files(spark, f"{name}_lines", raw_path, source="json", schema=LINES, timestampFormat=LANDED_TIME_FORMAT)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {readings_sql(f'{name}_lines')}")
    return spark.table(name)
