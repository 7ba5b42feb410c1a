"""Bronze: fetched API answers to dated JSON lines.

Steps: stage the fetch results once as Parquet (so no later step, retry or
second action calls the API again), flatten each successful JSON array into
one record per element, give each record an ingest day drawn reproducibly
from the configured years, and append the records as JSON lines under
``bronze/year=YYYY/month=MM/day=DD/``.  The number of records written is
counted by the write itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlake.operators.dates import assign_ingest_date, date_partition_columns
from tierlake.operators.json_records import explode_json_array, to_json_lines
from tierlake.sources.http import RESULT_STRUCT
from tierlake.sources.jsonl import jsonl_partitioned_append

BRONZE_RECORD_COLUMNS = ("request_no", "pos", "year", "month", "day", "value")


@dataclass
class BronzeRun:
    """What one bronze run did."""

    records: DataFrame
    """``request_no, pos, year, month, day, value`` of every appended line."""
    calls: DataFrame
    """Fetch results of all calls."""
    failures: DataFrame
    """Fetch results of the calls that failed, with their error."""
    records_written: int
    failed_requests: int


def dated_records(
    fetched: DataFrame, start_year: int, end_year: int, seed: int | Column, call_cols: Sequence[str] = ()
) -> DataFrame:
    """Records of successful answers with their ingest-day labels and JSON text, then ``call_cols`` of their call."""
    records = explode_json_array(
        fetched.where(F.col("body").isNotNull()).select("request_no", "body", *call_cols), "body", "value"
    )
    dated = assign_ingest_date(records, ["request_no", "pos"], start_year, end_year, seed, "_day")
    return date_partition_columns(dated, "_day").select(*BRONZE_RECORD_COLUMNS, *call_cols)


def stage_fetch_results(
    spark: SparkSession, fetched: DataFrame, stage_path: str, observation: Observation, call_cols: Sequence[str] = ()
) -> DataFrame:
    """Write fetch results once, with ``call_cols``, and read them back; counts failed calls while writing."""
    schema = T.StructType([*RESULT_STRUCT, *fetched.select(*call_cols).schema])
    (
        fetched.select(*schema.fieldNames())
        .observe(observation, F.count_if(F.col("error").isNotNull()).alias("failed"))
        .write.mode("errorifexists")
        .parquet(stage_path)
    )
    return spark.read.schema(schema).parquet(stage_path)


def append_records(
    records: DataFrame,
    lake_root: str,
    cols: Sequence[str],
    key_cols: Sequence[str],
    *,
    start_year: int = 2023,
    end_year: int = 2025,
    seed: int = 42,
) -> int:
    """Append typed records of any table to ``<lake_root>/bronze`` as dated JSON lines.

    Each row becomes one JSON object of ``cols`` (nulls written as ``null``),
    dated by a hash of ``key_cols``.  Returns the number of lines written,
    counted by the write.
    """
    lines = to_json_lines(records, cols, "value")
    dated = date_partition_columns(
        assign_ingest_date(lines, key_cols, start_year, end_year, seed, "_day"), "_day"
    )
    obs = Observation(f"records-{uuid.uuid4().hex}")
    jsonl_partitioned_append(
        dated, f"{lake_root.rstrip('/')}/bronze", ("year", "month", "day"), written=obs
    )
    return int(obs.get["records"])


def bronze_pipeline(
    spark: SparkSession,
    fetched: DataFrame,
    lake_root: str,
    *,
    start_year: int = 2023,
    end_year: int = 2025,
    seed: int | Column = 42,
    run_id: str | None = None,
    call_cols: Sequence[str] = (),
    order_by: Sequence[str] = (),
) -> BronzeRun:
    """Append one run's fetched records to ``<lake_root>/bronze``.

    ``fetched`` has the columns of :data:`tierlake.sources.http.RESULT_SCHEMA`
    (from the live client or a log replay).  Staged answers go to
    ``<lake_root>/_runs/<run_id>/responses``.  A failed write raises.

    More columns of ``fetched``, named in ``call_cols``, stay with the calls
    and their records; ``seed`` may be computed from them, and the lines of a
    file are stored in the order of ``order_by``.
    """
    if start_year > end_year:
        raise ValueError(f"start_year {start_year} is after end_year {end_year}")
    run_id = run_id or uuid.uuid4().hex
    root = lake_root.rstrip("/")
    fetch_obs = Observation(f"fetch-{run_id}")
    staged = stage_fetch_results(spark, fetched, f"{root}/_runs/{run_id}/responses", fetch_obs, call_cols)
    records = dated_records(staged, start_year, end_year, seed, call_cols)
    write_obs = Observation(f"bronze-{run_id}")
    jsonl_partitioned_append(records, f"{root}/bronze", ("year", "month", "day"), written=write_obs, order_by=order_by)
    return BronzeRun(
        records=records,
        calls=staged,
        failures=staged.where(F.col("error").isNotNull()),
        records_written=int(write_obs.get["records"]),
        failed_requests=int(fetch_obs.get["failed"]),
    )
