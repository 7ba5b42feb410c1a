"""The live HTTP client under a scripted transport, and the log replay of the same script.

Every response here is made up for the test; no network is used.
"""

from __future__ import annotations

import json
import sys

import pytest
from pyspark import cloudpickle
from tierlake.sources.http import Response, TransportError, fetch_one, http_json_source

TIMEOUT = "timeout"


def _records(request_no: int, n: int) -> str:
    return json.dumps([{"id": f"r{request_no}-{i}", "name": f"n{i}"} for i in range(n)])


# Answers per call, in attempt order; TIMEOUT stands for no response.
SCRIPT: dict[int, list] = {
    1: [(200, _records(1, 2), None)],
    2: [(200, "[]", None)],
    3: [(503, "down", None), (500, "oops", None), (200, _records(3, 1), None)],
    4: [(429, "slow", "7"), (200, _records(4, 1), None)],
    5: [(429, "slow", None), (200, _records(5, 1), None)],
    6: [(200, '[{"id": "cut"', None), (200, _records(6, 1), None)],
    7: [(404, "missing", None), (200, _records(7, 1), None)],
    8: [TIMEOUT] * 5,
    9: [(503, "down", None)] * 5,
    10: [(429, "slow", "soon"), TIMEOUT, (200, _records(10, 3), None)],
}

EXPECTED = {
    1: (200, 1, True), 2: (200, 1, True), 3: (200, 3, True), 4: (200, 2, True), 5: (200, 2, True),
    6: (200, 2, True), 7: (404, 1, False), 8: (None, 5, False), 9: (503, 5, False), 10: (200, 3, True),
}

EXPECTED_WAITS = {
    (3, 1): ("server_error", 1.0), (3, 2): ("server_error", 2.0), (4, 1): ("rate_limited", 7.0),
    (5, 1): ("rate_limited", 60.0), (6, 1): ("bad_body", 1.0),
    (8, 1): ("timeout", 1.0), (8, 2): ("timeout", 2.0), (8, 3): ("timeout", 4.0), (8, 4): ("timeout", 8.0),
    (9, 1): ("server_error", 1.0), (9, 2): ("server_error", 2.0), (9, 3): ("server_error", 4.0),
    (9, 4): ("server_error", 8.0), (10, 1): ("rate_limited", 60.0), (10, 2): ("timeout", 2.0),
}


# Ship this module's transport to Python workers by value: they cannot import tests.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ScriptedTransport:
    """Answers calls to ``/calls/<n>`` from SCRIPT, attempt by attempt."""

    def __init__(self):
        self.calls: dict[str, int] = {}

    def __call__(self, url: str, timeout_s: float) -> Response:
        n = int(url.rsplit("/", 1)[1])
        attempt = self.calls.get(url, 0)
        self.calls[url] = attempt + 1
        answer = SCRIPT[n][attempt]
        if answer == TIMEOUT:
            raise TransportError("read timed out")
        status, body, retry_after = answer
        return Response(status, body, {"Retry-After": retry_after} if retry_after else {})


def test_fetch_one_follows_the_policy():
    for n, (status, attempts, ok) in EXPECTED.items():
        waits: list[float] = []
        got = fetch_one(ScriptedTransport(), f"http://api.test/calls/{n}", sleep=waits.append, jitter=lambda: 0.0)
        assert got[0] == status and got[1] == attempts, n
        assert (got[2] is not None) == ok and (got[3] is None) == ok, n
        expected_waits = [w for (r, _), (_, w) in sorted(EXPECTED_WAITS.items()) if r == n]
        assert waits == expected_waits, n


def test_live_client_on_executors(spark):
    requests = spark.createDataFrame([(n, f"http://api.test/calls/{n}") for n in SCRIPT], "request_no long, url string")
    got = http_json_source(requests, ScriptedTransport(), max_concurrency=3, pause_s=0, sleep=lambda s: None)
    rows = {r["request_no"]: r for r in got.collect()}
    assert {n: (r["status"], r["attempts"], r["body"] is not None) for n, r in rows.items()} == EXPECTED


def _log_rows():
    rows = []
    for n, answers in SCRIPT.items():
        for attempt, answer in enumerate(answers, start=1):
            if answer == TIMEOUT:
                rows.append((n, attempt, None, None, None, "read timed out"))
            else:
                status, body, retry_after = answer
                rows.append((n, attempt, status, retry_after, body, None))
    rows.append(rows[0])  # a log row recorded twice counts once
    return rows
