"""Fetching JSON arrays over HTTP from Spark executors.

Each planned call is one row ``(request_no, url)``.  Calls are spread over
``max_concurrency`` partitions; each partition performs its calls one after
another with a pause between them, so at most ``max_concurrency`` calls are
in flight.  The retry policy (:mod:`tierlake.sources.retry_policy`) is the
same one :func:`tierlake.operators.fetch.replay_responses` applies to a
recorded transport log.

A task retry repeats that task's calls, so callers write the result once
(the bronze pipeline stages it as Parquet) before using it more than once.
:func:`tierlake.plans.resume.resumable_bronze_run` makes the calls in batches
and stores each, so that a stop or a failed task costs one batch at most.
"""

from __future__ import annotations

import json
import random
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tierlake.sources import retry_policy as policy
from tierlake.workspace import ship_to_executors

RESULT_SCHEMA = "request_no bigint, status int, attempts int, body string, error string"
RESULT_COLUMNS = ("request_no", "status", "attempts", "body", "error")
RESULT_STRUCT = T.StructType(
    [
        T.StructField("request_no", T.LongType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Response:
    status: int
    body: str
    headers: Mapping[str, str] = field(default_factory=dict)


class TransportError(Exception):
    """No HTTP response: a timeout, refused connection or broken stream."""


Transport = Callable[[str, float], Response]


def urllib_transport(url: str, timeout_s: float) -> Response:
    """GET ``url`` with the standard library; HTTP error statuses are returned, not raised."""
    req = urllib.request.Request(url, headers={"Accept": "application/json"})
    try:
        with urllib.request.urlopen(req, timeout=timeout_s) as resp:
            body = resp.read().decode("utf-8", errors="replace")
            return Response(resp.status, body, dict(resp.headers.items()))
    except urllib.error.HTTPError as err:
        body = err.read().decode("utf-8", errors="replace") if err.fp else ""
        return Response(err.code, body, dict(err.headers.items()) if err.headers else {})
    except (urllib.error.URLError, TimeoutError, OSError) as err:
        raise TransportError(str(err)) from err


def is_json_array(body: str | None) -> bool:
    """The body parses as strict JSON (no NaN) and is an array; ``[]`` counts."""
    if body is None:
        return False

    def reject(token: str) -> None:
        raise ValueError(token)

    try:
        return isinstance(json.loads(body, parse_constant=reject), list)
    except ValueError:
        return False


def fetch_one(
    transport: Transport,
    url: str,
    *,
    timeout_s: float = policy.TIMEOUT_S,
    max_attempts: int = policy.MAX_ATTEMPTS,
    sleep: Callable[[float], None] = time.sleep,
    jitter: Callable[[], float] = random.random,
) -> tuple[int | None, int, str | None, str | None]:
    """Perform one call under the retry policy: ``(status, attempts, body, error)``."""
    status: int | None = None
    error = "no attempt made"
    for attempt in range(1, max_attempts + 1):
        retry_after = None
        try:
            resp = transport(url, timeout_s)
            status, body = resp.status, resp.body
            retry_after = {k.lower(): v for k, v in resp.headers.items()}.get("retry-after")
            outcome = policy.classify(status, is_json_array(body))
            error = policy.describe_failure(status, None, attempt)
        except TransportError as err:
            status, body, outcome = None, None, policy.RETRY
            error = policy.describe_failure(None, str(err), attempt)
        if outcome == policy.SUCCESS:
            return status, attempt, body, None
        if outcome == policy.GIVE_UP or attempt == max_attempts:
            return status, attempt, None, error
        sleep(policy.wait_seconds(attempt, status, retry_after) + jitter())
    return status, max_attempts, None, error


def http_json_source(
    requests_df: DataFrame,
    transport: Transport | None = None,
    *,
    max_concurrency: int = 1,
    pause_s: float = 15.0,
    timeout_s: float = policy.TIMEOUT_S,
    sleep: Callable[[float], None] = time.sleep,
    jitter: Callable[[], float] = random.random,
    url_col: str = "url",
) -> DataFrame:
    """One result row per planned call: ``request_no, status, attempts, body, error``.

    ``transport`` defaults to a standard-library GET.  Failed calls become
    rows with an error and never stop the others.
    """
    send = transport or urllib_transport

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = True
        for pdf in batches:
            for request_no, url in zip(pdf["request_no"], pdf[url_col]):
                if not first and pause_s > 0:
                    sleep(pause_s)
                first = False
                answer = fetch_one(send, url, timeout_s=timeout_s, sleep=sleep, jitter=jitter)
                # One by one, so that a task never holds more than one answer.
                out = pd.DataFrame([(int(request_no), *answer)], columns=list(RESULT_COLUMNS))
                yield out.astype({"request_no": "int64", "status": "Int32", "attempts": "int32"})

    ship_to_executors(requests_df.sparkSession)
    planned = requests_df.select("request_no", url_col).repartition(max(1, int(max_concurrency)))
    return planned.mapInPandas(run, RESULT_SCHEMA)
