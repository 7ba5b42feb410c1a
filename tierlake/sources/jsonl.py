"""Bronze storage: JSON lines under ``year=YYYY/month=MM/day=DD`` folders.

Lines are stored as plain text, one record per line, exactly as received.
Reading parses each line on its own with a declared schema, so one stored
line is always one row: a bare array, a scalar or a cut-off line reads as a
row of nulls instead of several rows or none.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlake.functions.json import json_record, well_formed_object

LINE_SEP = "\n"


def jsonl_partitioned_append(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    line_col: str = "value",
    written: Observation | None = None,
    order_by: Sequence[str] = (),
) -> None:
    """Append ``line_col`` as UTF-8 text lines under ``path``, one folder per label tuple.

    Earlier files are kept: a rerun adds its lines again.  Rows are rebalanced
    on the folder labels so each folder gets few files; a folder holding a
    large share of the rows is split over several tasks rather than one.  A
    failed write raises.  ``written`` gets the number of lines as ``records``,
    counted by the writing tasks.  Each file holds its lines in the order of
    ``order_by``, if given.
    """
    cols = list(partition_cols)
    lines = df.select(F.col(line_col).alias("value"), *cols, *order_by).hint("rebalance", *cols)
    if order_by:
        lines = lines.sortWithinPartitions(*cols, *order_by).drop(*order_by)
    if written is not None:
        lines = lines.observe(written, F.count(F.lit(1)).alias("records"))
    (
        lines.write.mode("append")
        .option("lineSep", LINE_SEP)
        .partitionBy(*cols)
        .text(path)
    )


def read_lines(
    spark: SparkSession, path: str, label_cols: Sequence[str] = ("year", "month", "day"), *, labels_as_text: bool = True
) -> DataFrame:
    """Stored lines with their folder labels (text, zero padding kept, by default)."""
    label_type = "string" if labels_as_text else "int"
    schema = ", ".join(["value string", *[f"{c} {label_type}" for c in label_cols]])
    return spark.read.schema(schema).option("lineSep", LINE_SEP).text(path)


def parse_lines(lines: DataFrame, schema: T.StructType, mode: str = "PERMISSIVE", line_col: str = "value") -> DataFrame:
    """Parse each line with ``schema``; other columns are kept after the fields.

    PERMISSIVE: an absent field or JSON null gives null, unknown fields are
    ignored, a number or object in a string field gives its JSON text, a
    wrongly typed value in a numeric field gives null, and a line that is not
    a JSON object gives a row of nulls (text after the closing brace
    included).  FAILFAST raises on the first bad line.
    """
    text = F.col(line_col)
    parsed = json_record(text, schema)
    if mode.upper() == "FAILFAST":
        bad = F.raise_error(F.concat(F.lit("[MALFORMED_LINE] malformed bronze line: "), F.substring(text, 1, 200))).cast("boolean")
        lines = lines.where(F.when(text.isNotNull() & ~well_formed_object(text), bad).otherwise(F.lit(True)))
    rest = [c for c in lines.columns if c != line_col]
    return lines.select(*[parsed[f.name].alias(f.name) for f in schema.fields], *rest)


def jsonl_schema_scan(
    spark: SparkSession, path: str, schema: T.StructType, mode: str = "PERMISSIVE"
) -> DataFrame:
    """All bronze lines parsed with ``schema``, plus integer ``year``, ``month``, ``day``."""
    lines = spark.read.schema("value string").option("lineSep", LINE_SEP).text(path)
    return parse_lines(lines, schema, mode)


def _day_folder_globs(start: dt.date, end: dt.date) -> str:
    """One path glob naming exactly the day folders from ``start`` to ``end``.

    Whole months use ``day=*``; the first and last month list their days.
    """
    parts = []
    first = dt.date(start.year, start.month, 1)
    while first <= end:
        nxt = dt.date(first.year + (first.month == 12), first.month % 12 + 1, 1)
        lo, hi = max(first, start), min(nxt - dt.timedelta(days=1), end)
        whole = lo == first and hi == nxt - dt.timedelta(days=1)
        days = "*" if whole else "{" + ",".join(f"{d:02d}" for d in range(lo.day, hi.day + 1)) + "}"
        parts.append(f"year={first.year}/month={first.month:02d}/day={days}")
        first = nxt
    return parts[0] if len(parts) == 1 else "{" + ",".join(parts) + "}"


def jsonl_date_range_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    start: dt.date,
    end: dt.date,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Bronze records whose day folder lies in ``start`` .. ``end`` (both inclusive).

    A path glob names exactly the day folders of the range, so no other
    folder is listed or read; the day bound is also kept as a partition
    filter.
    """
    if start > end:
        raise ValueError(f"start {start} is after end {end}")
    root = path.rstrip("/")
    pattern = f"{root}/{_day_folder_globs(start, end)}"
    reader = spark.read.schema("value string").option("lineSep", LINE_SEP).option("basePath", root)
    try:
        lines = reader.text(pattern)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        empty = spark.createDataFrame([], "value string, year int, month int, day int")
        return parse_lines(empty, schema, mode)
    day = F.make_date("year", "month", "day")
    in_range = (day >= F.lit(start)) & (day <= F.lit(end))
    return parse_lines(lines.where(in_range), schema, mode)
