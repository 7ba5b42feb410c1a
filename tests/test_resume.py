"""A bronze run that stops part way and is started again: no record lost or doubled, no stored answer fetched twice."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from tierlake.plans.bronze import dated_records
from tierlake.plans.resume import resumable_bronze_run, stored_answers
from tierlake.schemas import DAY_LABELS
from tierlake.sources.http import Response, http_json_source
from tierlake.sources.jsonl import jsonl_partitioned_append, read_lines

LINE = "value", *DAY_LABELS
BODY = '[{"id":"a"},{"id":"a"},{"id":"b"}]'  # made up, with a repeated record


def lines(spark, lake):
    return Counter(tuple(r) for r in read_lines(spark, f"{lake}/bronze").select(*LINE).collect())


def failing_server(folder, fails_at):
    """Answers every call, notes it in ``folder``, and breaks the task that asks for one of them the first time."""

    def answer(url, timeout_s):
        n = url.rpartition("/")[2]
        asked = len([f for f in os.listdir(folder) if f.startswith(f"{n}-")])
        open(f"{folder}/{n}-{asked}", "w").close()
        if int(n) == fails_at and not asked:
            raise RuntimeError("the executor is gone")
        return Response(404, "") if n == "3" else Response(200, BODY)

    return answer


def test_a_failed_task_makes_no_stored_call_again(spark, scratch_dir):
    lake, asked = f"{scratch_dir}/lake", f"{scratch_dir}/asked"
    os.makedirs(asked)
    # An earlier run left the very same records.
    earlier = spark.createDataFrame([('{"id":"a"}', "2024", "01", "05")], "value string, year string, month string, day string")
    jsonl_partitioned_append(earlier, f"{lake}/bronze", DAY_LABELS)
    calls = spark.createDataFrame([(n, f"http://api.test/{n}") for n in range(12)], "request_no long, url string")

    def fetch(some):
        return http_json_source(some, failing_server(asked, fails_at=7), pause_s=0, sleep=lambda s: None)

    with pytest.raises(Exception, match="the executor is gone"):
        resumable_bronze_run(spark, calls, fetch, lake, "r", batches=6)
    stored = {r.request_no for r in stored_answers(spark, lake, "r").collect()}
    answers = resumable_bronze_run(spark, calls, fetch, lake, "r", batches=6)
    times = Counter(int(f.partition("-")[0]) for f in os.listdir(asked))
    assert 0 < len(stored) < 12 and times.keys() == set(range(12))
    assert all(times[n] == 1 for n in stored) and times[7] == 2
    assert {r.request_no: r.status for r in answers.collect()} == {n: 404 if n == 3 else 200 for n in range(12)}
    want = Counter(tuple(r) for r in dated_records(answers, 2023, 2025, 42).select(*LINE).collect())
    assert sum(want.values()) == 33 and lines(spark, lake) == want + Counter([tuple(earlier.first())])
