"""Merging the many small files that appends leave in bronze day folders."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.schemas import DAY_LABELS
from tierlake.sources.jsonl import LINE_SEP, jsonl_partitioned_append, read_lines
from tierlake.sources.parquet import parquet_scan_or_empty
from tierlake.workspace import staged


def _lines_with_files(spark: SparkSession, bronze: str, labels: Sequence[str]) -> DataFrame:
    return read_lines(spark, bronze, labels).select(*labels, "value", F.col("_metadata.file_name").alias("file"))


def _fingerprints(lines: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Per folder, its number of lines and a sum of their hashes: equal for equal lines in any order."""
    total = F.sum(F.xxhash64("value").cast("decimal(38,0)"))
    return lines.groupBy(*labels).agg(F.count("*").alias("lines"), total.alias("hashes"))


def folder_sizes(spark: SparkSession, bronze: str, labels: Sequence[str] = DAY_LABELS) -> DataFrame:
    """Lines and data files of every day folder."""
    per_file = _lines_with_files(spark, bronze, labels).groupBy(*labels, "file").agg(F.count("*").alias("n"))
    return per_file.groupBy(*labels).agg(F.sum("n").alias("lines"), F.count("*").alias("files"))


def _swap(merged: DataFrame, bronze: str, labels: Sequence[str]) -> None:
    """Put one new file in place of all files of each folder in ``merged``."""
    (
        merged.repartition(*labels)
        .write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", lineSep=LINE_SEP)
        .partitionBy(*labels)
        .text(bronze)
    )


def _restore(spark: SparkSession, copy: DataFrame, bronze: str, labels: Sequence[str]) -> None:
    """Append what a stopped merge took away: folders of ``copy`` whose lines bronze lacks.

    Spark replaces a folder by deleting it and then moving the new one there,
    so a stop leaves a folder whole or takes all its lines.
    """
    counted = [*labels, F.xxhash64("value").alias("line")]
    then = copy.select(*counted).groupBy(*labels, "line").agg(F.count("*").alias("n"))
    now = read_lines(spark, bronze, labels).select(*counted).groupBy(*labels, "line").agg(F.count("*").alias("m"))
    missing = then.join(now, [*labels, "line"], "left").where("m is null or m < n").select(*labels).distinct()
    lost = copy.join(missing, list(labels), "left_semi")
    if not lost.isEmpty():
        jsonl_partitioned_append(lost, bronze, labels)


def compact_folders(
    spark: SparkSession,
    bronze: str,
    labels: Sequence[str] = DAY_LABELS,
    *,
    swap: Callable[[DataFrame, str, Sequence[str]], None] = _swap,
) -> DataFrame:
    """Leave one data file in every day folder of ``bronze``; return how many there were.

    Returns ``lines, files_before, files_after`` for each folder.  Folders
    with one file are not touched.  The lines of the others are first written
    beside bronze, to ``<bronze>_merge``, and compared with those in bronze;
    only then do the merged files take the place of the old ones.  A merge
    that stops part way is put right by the next one from that copy: no line
    is lost or doubled.  Nothing else may append while a merge runs; a folder
    that changed meanwhile raises ``RuntimeError`` before any file is replaced.
    """
    labels, beside = list(labels), f"{bronze.rstrip('/')}_merge"
    nothing = spark.createDataFrame([], ", ".join([*(f"{c} string" for c in labels), "value string"]))
    _restore(spark, parquet_scan_or_empty(spark, beside, nothing.schema), bronze, labels)

    before = staged(folder_sizes(spark, bronze, labels).withColumnRenamed("files", "files_before"), "folder-sizes")
    many = before.where("files_before > 1").select(*labels)
    if many.isEmpty():
        return before.withColumn("files_after", F.col("files_before"))

    def lines() -> DataFrame:
        return read_lines(spark, bronze, labels).join(many, labels, "left_semi").select(*labels, "value")

    lines().write.mode("overwrite").parquet(beside)
    copy = spark.read.schema(nothing.schema).parquet(beside)
    old, new = (_fingerprints(x, labels) for x in (lines(), copy))
    if not old.exceptAll(new).isEmpty() or not new.exceptAll(old).isEmpty():
        raise RuntimeError(f"{bronze} changed while its files were merged; nothing was replaced")
    swap(copy, bronze, labels)
    nothing.write.mode("overwrite").parquet(beside)
    after = folder_sizes(spark, bronze, labels).select(*labels, F.col("files").alias("files_after"))
    return before.join(after, labels)
