"""Streaming jobs: the source tables are read as streams of files.

Each job runs its queries until everything available has been processed
(``availableNow``), then returns the final state of what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierlake.jobs.tables import fetch_requests
from tierlake.plans.bronze import BRONZE_RECORD_COLUMNS
from tierlake.plans.lake import LakeLayout
from tierlake.plans.spec import BREWERIES
from tierlake.sources.parquet import parquet_scan_or_empty
from tierlake.streaming.bronze_stream import run_bronze_ingest_stream, stream_failures, stream_records
from tierlake.streaming.gold_stream import start_gold_stream
from tierlake.streaming.silver_stream import read_stream_silver, start_silver_stream
from tierlake.workspace import new_run_dir

SPEC = BREWERIES


def table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table read as a file stream of the tables folder, one file per micro-batch.

    Files named like the table that land in the folder later are picked up
    as new input.
    """
    root = tables_dir.rstrip("/")
    schema = spark.read.parquet(f"{root}/{name}.parquet").schema
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", f"{name}*.parquet")
        .option("maxFilesPerTrigger", 1)
        .parquet(root)
    )


def bronze_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze records appended by the streaming ingest of the recorded answers.

    Answers to calls that were not planned are ignored.  Failed calls, and
    planned calls without a deciding answer, go to ``failed_calls`` beside bronze.
    """
    root = new_run_dir(spark, "bronze-stream")
    planned = fetch_requests(spark, tables_dir).select("request_no").distinct()
    answers = table_stream(spark, tables_dir, "api_responses").join(planned, "request_no", "left_semi")
    paths = run_bronze_ingest_stream(spark, answers, root)
    stream_failures(spark, paths, planned).write.parquet(f"{root}/failed_calls")
    return stream_records(spark, paths).select(*BRONZE_RECORD_COLUMNS)


def _silver_stream(spark: SparkSession, tables_dir: str, label: str) -> LakeLayout:
    layout = LakeLayout(new_run_dir(spark, label))
    query = start_silver_stream(
        table_stream(spark, tables_dir, "bronze_lines"),
        layout.silver,
        f"{layout.root}/_stream/checkpoints/silver",
        SPEC,
        available_now=True,
    )
    query.awaitTermination()
    return layout


def silver_incremental_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver kept current from streamed bronze lines: one row per valid id."""
    layout = _silver_stream(spark, tables_dir, "silver-stream")
    return read_stream_silver(spark, layout.silver, SPEC)


def gold_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold counts kept current from the streaming silver rows."""
    layout = _silver_stream(spark, tables_dir, "gold-stream")
    query = start_gold_stream(
        spark, layout.silver, layout.gold, f"{layout.root}/_stream/checkpoints/gold", SPEC, available_now=True
    )
    query.awaitTermination()
    return parquet_scan_or_empty(spark, layout.gold, SPEC.gold_schema)
