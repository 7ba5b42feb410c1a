"""A bronze run that can stop at any time and go on where it left off.

Calls to a rate-limited API are slow, so an answer once received must not be
asked for again.  The run makes its calls in batches.  Each batch's answers
are stored before anything is done with them, then its records are appended
to bronze.  Started again under the same ``run_id``, the run skips every call
whose answer is stored and appends the records that the stop kept from bronze.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.plans.bronze import dated_records
from tierlake.schemas import DAY_LABELS
from tierlake.sources.http import RESULT_COLUMNS, RESULT_STRUCT
from tierlake.sources.jsonl import jsonl_partitioned_append, read_lines
from tierlake.sources.parquet import parquet_scan_or_empty
from tierlake.workspace import staged

_FILE = "_metadata.file_path AS file", "_metadata.file_modification_time AS written"


def stored_answers(spark: SparkSession, lake_root: str, run_id: str) -> DataFrame:
    """The answers that a run has stored so far, failed calls with their error included."""
    return parquet_scan_or_empty(spark, f"{lake_root.rstrip('/')}/_runs/{run_id}/answers", RESULT_STRUCT).select(*RESULT_COLUMNS)


def _files(spark: SparkSession, bronze: str) -> DataFrame:
    """Names and times of the files in bronze, without reading them."""
    try:
        return spark.read.format("binaryFile").load(bronze).selectExpr(*_FILE)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], "file string, written timestamp")


def _missing_lines(records: DataFrame, bronze: str, before: DataFrame) -> DataFrame:
    """Lines of ``records`` that no file written since ``before`` holds; repeated ones count one by one."""
    spark, line = records.sparkSession, ["value", *DAY_LABELS]
    if _files(spark, bronze).isEmpty():
        return records.select(*line)
    lines = read_lines(spark, bronze).selectExpr(*line, *_FILE)
    # Older files are passed over by their time; an hour is left for clocks that differ.
    latest = before.agg(F.max("written")).scalar()
    since = lines.where(F.coalesce(F.col("written") >= latest - F.expr("INTERVAL 1 HOUR"), F.lit(True)))
    return records.select(*line).exceptAll(since.join(before, "file", "left_anti").select(*line))


def resumable_bronze_run(
    spark: SparkSession,
    calls: DataFrame,
    fetch: Callable[[DataFrame], DataFrame],
    lake_root: str,
    run_id: str,
    *,
    batches: int = 4,
    start_year: int = 2023,
    end_year: int = 2025,
    seed: int = 42,
) -> DataFrame:
    """Make ``calls`` and append their records to ``<lake_root>/bronze``; return all answers of the run.

    ``calls`` have a unique ``request_no``; ``fetch`` turns some of them into
    answers with the columns of :data:`tierlake.sources.http.RESULT_SCHEMA`,
    such as :func:`tierlake.sources.http.http_json_source`.  More batches lose
    fewer answers to a stop, but leave more small files in bronze.

    Whatever the number of stops, every record is in bronze once, in the day
    folder of an unbroken run, and no call with a stored answer is made again.
    Starting a finished run again makes no call and adds no line.  Nothing
    else may append to this bronze or merge its files between the first start
    of a run and its end.
    """
    root = lake_root.rstrip("/")
    bronze, own = f"{root}/bronze", f"{root}/_runs/{run_id}"

    def append(records: DataFrame) -> None:
        jsonl_partitioned_append(records, bronze, DAY_LABELS)

    done = stored_answers(spark, root, run_id)
    if done.isEmpty():  # then this run hasn't written to bronze yet
        _files(spark, bronze).write.mode("overwrite").parquet(f"{own}/files_before")
    else:
        before = spark.read.parquet(f"{own}/files_before")
        missing = staged(_missing_lines(dated_records(done, start_year, end_year, seed), bronze, before), "missing-lines")
        if not missing.isEmpty():
            append(missing)

    batch = F.pmod(F.xxhash64("request_no"), F.lit(batches)).alias("batch")
    left = staged(calls.join(done, "request_no", "left_anti").select("*", batch), "calls-left")
    for n in sorted(r.batch for r in left.select("batch").distinct().collect()):
        path = f"{own}/answers/batch={n}-{uuid4().hex[:12]}"
        fetch(left.where(F.col("batch") == n).drop("batch")).select(*RESULT_COLUMNS).write.parquet(path)
        append(dated_records(spark.read.schema(RESULT_STRUCT).parquet(path), start_year, end_year, seed))
    return stored_answers(spark, root, run_id)
