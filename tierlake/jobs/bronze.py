"""Jobs over the stored bronze layer (``bronze_lines``).

``bronze_lines`` is the bronze layer as written: one JSON text line per
record with its day-folder labels.  Jobs that must read bronze as files
first store the lines under ``year=/month=/day=`` folders of a fresh lake;
reports that only need the parsed lines parse the table directly with the
same declared schema.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlake.functions.json import json_field_types, json_type_name, parsed_object, well_formed_object
from tierlake.jobs.tables import bronze_lines
from tierlake.plans.lake import LakeLayout
from tierlake.schemas import DAY_LABELS, RAW_SCHEMA
from tierlake.sources.compaction import compact_folders
from tierlake.sources.jsonl import jsonl_date_range_scan, parse_lines, read_lines
from tierlake.sources.jsonl import jsonl_partitioned_append as append_lines
from tierlake.sources.jsonl import jsonl_schema_scan as scan_bronze
from tierlake.workspace import new_run_dir

NUMERIC_FIELDS = ("longitude", "latitude")


def store_bronze(spark: SparkSession, tables_dir: str, label: str) -> LakeLayout:
    """Write every bronze line under its day folder of a fresh lake; return the lake."""
    layout = LakeLayout(new_run_dir(spark, label))
    lines = bronze_lines(spark, tables_dir).select(F.col("line").alias("value"), *DAY_LABELS)
    append_lines(lines, layout.bronze, DAY_LABELS)
    return layout


def jsonl_schema_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored bronze lines parsed with the sixteen-field raw schema, day labels as integers."""
    layout = store_bronze(spark, tables_dir, "bronze-scan")
    return scan_bronze(spark, layout.bronze, RAW_SCHEMA)


def bronze_date_range_scan(
    spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2024, 1, 1), end: dt.date = dt.date(2024, 3, 31)
) -> DataFrame:
    """Bronze records of one quarter, reading only the day folders inside it."""
    layout = store_bronze(spark, tables_dir, "bronze-range")
    return jsonl_date_range_scan(spark, layout.bronze, RAW_SCHEMA, start, end)


def jsonl_partitioned_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze lines appended twice to a new root, read back with their folder labels as text."""
    root = LakeLayout(new_run_dir(spark, "bronze-append")).bronze
    lines = bronze_lines(spark, tables_dir).select(F.col("line").alias("value"), *DAY_LABELS)
    append_lines(lines, root, DAY_LABELS)
    append_lines(lines, root, DAY_LABELS)
    return read_lines(spark, root, DAY_LABELS).select(*DAY_LABELS, F.col("value").alias("line"))


def bronze_compact_days(spark: SparkSession, tables_dir: str, runs: int = 5) -> DataFrame:
    """Append the lines in several runs, as daily work does, then merge every day folder into one file."""
    bronze = LakeLayout(new_run_dir(spark, "bronze-compact")).bronze
    lines = bronze_lines(spark, tables_dir).select("line_id", F.col("line").alias("value"), *DAY_LABELS)
    cuts = lines.select(F.percentile_approx("line_id", [n / runs for n in range(1, runs)])).first()[0] or []
    for low, high in zip([None, *cuts], [*cuts, None], strict=True):
        part = lines if low is None else lines.where(F.col("line_id") > low)
        append_lines(part if high is None else part.where(F.col("line_id") <= high), bronze, DAY_LABELS)
    return compact_folders(spark, bronze).select(*DAY_LABELS, "lines", "files_before", "files_after")


def bronze_day_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and distinct parsed ids per day folder."""
    lines = bronze_lines(spark, tables_dir).select(
        F.col("line").alias("value"), *[F.col(c).cast("int").alias(c) for c in DAY_LABELS]
    )
    ids = parse_lines(lines, T.StructType([RAW_SCHEMA["id"]]))
    per_id = ids.groupBy(*DAY_LABELS, "id").agg(F.count(F.lit(1)).alias("_n"))
    return per_id.groupBy(*DAY_LABELS).agg(
        F.sum("_n").cast("bigint").alias("lines"), F.count("id").alias("distinct_ids")
    )


def bronze_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines stored more than once (a rerun appended the same record again).

    One row per repeated line text: the first line number holding it, how
    many copies bronze holds and in how many day folders.  Exact repeats
    are harmless to silver (deduplication) but show reruns and their cost.
    """
    lines = bronze_lines(spark, tables_dir).select("line_id", *DAY_LABELS, F.sha2("line", 256).alias("line"))
    per_day = lines.groupBy("line", *DAY_LABELS).agg(
        F.count(F.lit(1)).alias("_n"), F.min("line_id").alias("_first")
    )
    return (
        per_day.groupBy("line")
        .agg(
            F.min("_first").alias("first_line_id"),
            F.sum("_n").cast("bigint").alias("copies"),
            F.count(F.lit(1)).alias("day_folders"),
        )
        .where(F.col("copies") >= 2)
        .select("first_line_id", "copies", "day_folders")
    )


def malformed_bronze_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that are not exactly one complete JSON object, with their length in characters."""
    df = bronze_lines(spark, tables_dir)
    return df.where(~well_formed_object("line")).select(
        "line_id", *DAY_LABELS, F.length("line").cast("int").alias("chars")
    )


def _fields_of_objects(df: DataFrame, *keep: str) -> DataFrame:
    obj = parsed_object("line")
    return (
        df.select("line_id", *keep, obj.alias("_obj"))
        .where(F.col("_obj").isNotNull())
        .select("line_id", *keep, F.explode(json_field_types(F.col("_obj"))).alias("field", "_value"))
    )


def schema_drift_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level field names the raw schema does not declare, with line counts."""
    declared = list(RAW_SCHEMA.fieldNames())
    fields = _fields_of_objects(bronze_lines(spark, tables_dir))
    return (
        fields.where(~F.col("field").isin(declared))
        .groupBy("field")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("line_id").alias("first_line_id"))
    )


def brewery_extra_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per brewery, the fields that the raw schema does not declare, each with its value in the last line that holds it."""
    lines = bronze_lines(spark, tables_dir).select("line_id", "line", F.col("line").alias("value"))
    known = parse_lines(lines, T.StructType([RAW_SCHEMA["id"]])).where("id != ''")
    extra = _fields_of_objects(known, "id").where(~F.col("field").isin(RAW_SCHEMA.fieldNames()))
    value = F.struct(
        F.coalesce(F.to_json("_value"), F.lit("null")).alias("value"),
        F.coalesce(json_type_name(F.col("_value")), F.lit("null")).alias("json_type"),
    )
    return (
        extra.select("id", "line_id", "field", value.alias("_value"))
        .groupBy("id", "field")
        .agg(F.count("*").alias("lines"), F.max("line_id").alias("last_line_id"), F.max_by("_value", "line_id").alias("_last"))
        .select("id", "field", "lines", "last_line_id", "_last.*")
    )


def type_mismatch_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared fields whose JSON value has the wrong type, counted per field and JSON type."""
    declared = list(RAW_SCHEMA.fieldNames())
    fields = _fields_of_objects(bronze_lines(spark, tables_dir)).where(F.col("field").isin(declared))
    typed = fields.select("field", json_type_name(F.col("_value")).alias("json_type"))
    expected = F.when(F.col("field").isin(list(NUMERIC_FIELDS)), F.lit("number")).otherwise(F.lit("string"))
    return (
        typed.where((F.col("json_type") != "null") & (F.col("json_type") != expected))
        .groupBy("field", "json_type")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


# DuckDB SQL stating the expected rows of the bronze reports.
_OBJECT_LINES_SQL = "SELECT * FROM bronze_lines WHERE coalesce(try(json_type(line)) = 'OBJECT', false)"

DAY_FOLDER_VOLUME_SQL = """
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(day AS INTEGER) AS day,
       count(*) AS lines,
       count(DISTINCT CASE WHEN coalesce(try(json_type(line)) = 'OBJECT', false)
                           THEN try(json_extract_string(line, '$.id')) END) AS distinct_ids
FROM bronze_lines GROUP BY ALL
"""

REPEATED_LINES_SQL = """
SELECT min(line_id) AS first_line_id, count(*) AS copies,
       count(DISTINCT (year, month, day)) AS day_folders
FROM bronze_lines GROUP BY line HAVING count(*) >= 2
"""

MALFORMED_LINES_SQL = """
SELECT line_id, year, month, day, length(line) AS chars FROM bronze_lines
WHERE NOT coalesce(try(json_type(line)) = 'OBJECT', false)
"""

UNDECLARED_FIELDS_SQL = f"""
SELECT field, count(*) AS lines, min(line_id) AS first_line_id FROM (
  SELECT line_id, unnest(list_distinct(json_keys(line))) AS field FROM ({_OBJECT_LINES_SQL})
) WHERE field NOT IN ({", ".join(f"'{c}'" for c in RAW_SCHEMA.fieldNames())})
GROUP BY field
"""

WRONG_TYPE_VALUES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS field, t AS json_type, count(*) AS lines FROM (
  SELECT CASE WHEN jt IS NULL THEN NULL WHEN jt = 'VARCHAR' THEN 'string' WHEN jt = 'BOOLEAN' THEN 'boolean'
         WHEN jt = 'OBJECT' THEN 'object' WHEN jt = 'ARRAY' THEN 'array' WHEN jt = 'NULL' THEN 'null'
         ELSE 'number' END AS t
  FROM (SELECT json_type(line, '$.{c}') AS jt FROM ({_OBJECT_LINES_SQL}))
) WHERE t IS NOT NULL AND t <> 'null' AND t <> '{'number' if c in NUMERIC_FIELDS else 'string'}' GROUP BY t"""
    for c in RAW_SCHEMA.fieldNames()
)
