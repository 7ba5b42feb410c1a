"""Continuous bronze ingestion from a stream of attempt results.

Attempt rows (``request_no, attempt, status, retry_after, body, error``)
arrive in response-time order.  A call is decided once its deciding attempt
has arrived: the first success or give-up, or the last allowed attempt.  An
attempt number skipped before a later one arrived is a timeout.  Per call
only a few integers are kept as state, and a decided call ignores later
rows (duplicate log rows, answers past the give-up point).

Two queries run, each exactly-once through its checkpoint and file sink:
decided calls go to a Parquet results table, and the records of successful
calls are appended from there to bronze as dated JSON lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tierlake.operators.fetch import attempt_outcome
from tierlake.plans.bronze import dated_records
from tierlake.sources import retry_policy as policy
from tierlake.sources.http import RESULT_SCHEMA, RESULT_STRUCT
from tierlake.sources.parquet import parquet_scan_or_empty
from tierlake.workspace import ship_to_executors

STATE_SCHEMA = "decided boolean, last_attempt int"


def _decide(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Advance one call's decision with the attempt rows of this micro-batch.

    State is ``(decided, last_attempt)``.  Rows at or below the last attempt
    seen, beyond the attempt limit, or for an already decided call are
    ignored.  The first attempt that succeeds or gives up, or the last
    allowed attempt, decides the call and emits its result row once.
    """
    (request_no,) = key
    decided, last = (state.get if state.exists else (False, 0))
    if decided:
        for _ in batches:
            pass
        return
    rows = pd.concat(list(batches), ignore_index=True).drop_duplicates("attempt")
    rows = rows[(rows["attempt"] > last) & (rows["attempt"] <= policy.MAX_ATTEMPTS)].sort_values("attempt")
    for r in rows.itertuples(index=False):
        status = None if pd.isna(r.status) else int(r.status)
        outcome = r.outcome
        last = int(r.attempt)
        final = outcome != policy.RETRY or last == policy.MAX_ATTEMPTS
        if not final:
            continue
        error = None
        if outcome != policy.SUCCESS:
            text = None if r.error is None or (isinstance(r.error, float) and pd.isna(r.error)) else r.error
            error = policy.describe_failure(status, text, last)
        state.update((True, last))
        yield pd.DataFrame(
            {
                "request_no": [int(request_no)],
                "status": pd.array([status], dtype="Int32"),
                "attempts": pd.array([last], dtype="int32"),
                "body": [r.body if outcome == policy.SUCCESS else None],
                "error": [error],
            }
        )
        return
    state.update((False, last))


def decided_calls(attempts: DataFrame) -> DataFrame:
    """Streaming result rows of decided calls, emitted once per call."""
    ship_to_executors(attempts.sparkSession)
    outcome = attempt_outcome(F.col("status"), F.col("body"))
    body = F.when(outcome == policy.SUCCESS, F.col("body"))
    cols = attempts.select("request_no", "attempt", "status", "error", outcome.alias("outcome"), body.alias("body"))
    return cols.groupBy("request_no").applyInPandasWithState(
        _decide, RESULT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


@dataclass
class BronzeStreamPaths:
    root: str

    @property
    def results(self) -> str:
        return f"{self.root}/_stream/calls"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_stream/checkpoints/{name}"


def start_bronze_ingest_stream(
    spark: SparkSession,
    attempts: DataFrame,
    lake_root: str,
    *,
    start_year: int = 2023,
    end_year: int = 2025,
    seed: int = 42,
    available_now: bool = False,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the two queries; returns (calls query, bronze query).

    With ``available_now`` each query processes what is available and stops
    (the bronze query should then be started after the calls query ended;
    :func:`run_bronze_ingest_stream` does that).
    """
    paths = BronzeStreamPaths(lake_root.rstrip("/"))
    calls = _start_calls(attempts, paths, available_now)
    if available_now:
        calls.awaitTermination()
    bronze = _start_bronze(spark, paths, start_year, end_year, seed, available_now)
    return calls, bronze


def _start_calls(attempts: DataFrame, paths: BronzeStreamPaths, available_now: bool) -> StreamingQuery:
    writer = (
        decided_calls(attempts)
        .writeStream.format("parquet")
        .option("checkpointLocation", paths.checkpoint("calls"))
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(paths.results)


def _start_bronze(
    spark: SparkSession, paths: BronzeStreamPaths, start_year: int, end_year: int, seed: int, available_now: bool
) -> StreamingQuery:
    calls = spark.readStream.schema(RESULT_SCHEMA).parquet(paths.results)
    records = dated_records(calls, start_year, end_year, seed)
    writer = (
        records.select("value", "year", "month", "day")
        .writeStream.format("text")
        .option("checkpointLocation", paths.checkpoint("bronze"))
        .partitionBy("year", "month", "day")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(paths.bronze)


def run_bronze_ingest_stream(
    spark: SparkSession, attempts: DataFrame, lake_root: str, **kwargs
) -> BronzeStreamPaths:
    """Process every attempt available now through both queries, then return the paths."""
    calls, bronze = start_bronze_ingest_stream(spark, attempts, lake_root, available_now=True, **kwargs)
    calls.awaitTermination()
    bronze.awaitTermination()
    return BronzeStreamPaths(lake_root.rstrip("/"))


def stream_records(spark: SparkSession, paths: BronzeStreamPaths, start_year: int = 2023,
                   end_year: int = 2025, seed: int = 42) -> DataFrame:
    """The records the stream appended: ``request_no, pos, year, month, day, value``."""
    calls = parquet_scan_or_empty(spark, paths.results, RESULT_STRUCT)
    return dated_records(calls, start_year, end_year, seed)


def stream_failures(
    spark: SparkSession, paths: BronzeStreamPaths, planned: DataFrame | None = None
) -> DataFrame:
    """Calls that failed, with their error.

    With ``planned`` (the planned calls, ``request_no``), calls that have no
    deciding answer yet are reported too, with a null status and attempt
    count: their remaining attempts never arrived.
    """
    calls = parquet_scan_or_empty(spark, paths.results, RESULT_STRUCT)
    failed = calls.where(F.col("error").isNotNull())
    if planned is None:
        return failed
    undecided = planned.select("request_no").join(calls.select("request_no"), "request_no", "left_anti")
    return failed.unionByName(
        undecided.select(
            "request_no",
            F.lit(None).cast("int").alias("status"),
            F.lit(None).cast("int").alias("attempts"),
            F.lit(None).cast("string").alias("body"),
            F.lit("no deciding answer received").alias("error"),
        )
    )
