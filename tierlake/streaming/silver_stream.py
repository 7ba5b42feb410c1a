"""Keeping silver current as bronze lines arrive.

Lines are parsed with the declared raw schema; the first record seen for
each key is kept (streaming deduplication, with the keys seen so far as
checkpointed state), cleaned and validated as in the batch rebuild, and
appended to a partitioned Parquet silver table through an exactly-once file
sink.  A key is emitted at most once, so counts built downstream count each
brewery once however often it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierlake.operators.clean import clean_records, validity
from tierlake.plans.spec import BREWERIES, LakeSpec
from tierlake.sources.jsonl import parse_lines
from tierlake.sources.parquet import parquet_scan_or_empty


# A key's copies are dealt to so many tasks at first, and a silver folder's new rows to so many.
_READERS, _WRITERS = 32, 4


def incremental_silver_rows(lines: DataFrame, spec: LakeSpec = BREWERIES, line_col: str = "line") -> DataFrame:
    """Streaming silver rows from a stream of JSON text lines."""
    parsed = parse_lines(lines.select(F.col(line_col).alias("value")), spec.raw_schema)
    # A key with very many copies first loses those read by the same task: else all would meet in one.
    dealt = parsed.withColumn("_reader", F.pmod(F.spark_partition_id(), F.lit(_READERS)))
    first_per_reader = dealt.dropDuplicates([*spec.key, "_reader"]).drop("_reader")
    cleaned = clean_records(first_per_reader.dropDuplicates(list(spec.key)), spec)
    return cleaned.where(validity(spec)).select(*spec.silver_schema.fieldNames())


def start_silver_stream(
    lines: DataFrame,
    silver_path: str,
    checkpoint: str,
    spec: LakeSpec = BREWERIES,
    *,
    line_col: str = "line",
    available_now: bool = False,
) -> StreamingQuery:
    """Append new silver rows to ``silver_path``, partitioned by the spec's partition columns.

    Rows are hash-partitioned on the partition columns first, so each
    micro-batch writes few files per silver folder instead of one per state
    partition and folder.  A folder's rows are dealt to several tasks by their
    keys, so that a folder holding most of them doesn't wait for one.
    """
    writer = (
        incremental_silver_rows(lines, spec, line_col)
        .repartition(*spec.partition_cols, F.pmod(F.xxhash64(*spec.key), F.lit(_WRITERS)))
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy(*spec.partition_cols)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(silver_path)


def read_stream_silver(spark: SparkSession, silver_path: str, spec: LakeSpec = BREWERIES) -> DataFrame:
    """The silver rows committed so far (only files the sink committed are read)."""
    return parquet_scan_or_empty(spark, silver_path, spec.silver_schema)
