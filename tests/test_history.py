"""History of versions, directory coverage, and strict JSON at the bronze border."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import defaultdict

import pytest

from tierlake.functions.json import json_array_size, well_formed_object
from tierlake.jobs.history import distinct_breweries_by_period
from tierlake.jobs.tables import fetches
from tierlake.operators.history import coverage_by_day, version_periods
from tierlake.operators.sketches import add_to_daily_summaries, distinct_by_period
from tierlake.plans.cli import _day_seed, parser
from tierlake.schemas import RAW_SCHEMA
from tierlake.sources.http import is_json_array
from tierlake.sources.jsonl import parse_lines

T0 = dt.datetime(2025, 1, 1, 12)


def test_a_value_that_changes_back_gives_three_periods(spark):
    days = [0, 0, 1, 2, 3, 3]
    phones = ["1", "1", "1", "2", None, None]
    rows = [("a", p, -0.0 if n % 2 else 0.0, T0 + dt.timedelta(days=d), n) for n, (d, p) in enumerate(zip(days, phones))]
    rows += [("a", "2", float("nan"), T0 + dt.timedelta(days=4), 6), ("a", "2", float("nan"), T0 + dt.timedelta(days=5), 7)]
    df = spark.createDataFrame(rows[::-1], "id string, phone string, x double, at timestamp_ntz, seq long")
    out = version_periods(df, "id", ["id", "phone", "x"], "at", "seq").orderBy("period").collect()
    assert [(r.phone, r.period, r.fetches, r.current) for r in out] == [
        ("1", 1, 3, False), ("2", 2, 1, False), (None, 3, 2, False), ("2", 4, 2, True),
    ]
    assert (out[0].first_seen, out[0].last_seen) == (T0, T0 + dt.timedelta(days=1))


def test_coverage_matches_a_running_count(spark):
    seen = [("a", 0), ("a", 0), ("b", 0), ("c", 1), ("b", 1), ("a", 2), ("", 2), (None, 3), ("b", 4), ("d", 4)]
    df = spark.createDataFrame([(k, T0 + dt.timedelta(days=d)) for k, d in seen], "id string, at timestamp_ntz")
    counts, expected = defaultdict(int), {}
    for day in sorted({d for k, d in seen if k}):
        new = len({k for k, d in seen if d == day and k} - set(counts))
        today = [k for k, d in seen if d == day and k]
        for k in today:
            counts[k] += 1
        once, twice = (sum(n == m for n in counts.values()) for m in (1, 2))
        expected[(T0 + dt.timedelta(days=day)).date()] = (len(today), new, len(counts), once, twice, len(counts) + once * (once - 1) / (2 * (twice + 1)))
    out = {r.fetch_day: tuple(r)[1:7] for r in coverage_by_day(df, "id", "at").collect()}
    assert out == expected


# Made up: lines that look like records but are not one JSON object.
BAD_LINES = ["{'id':'a'}", '{"id":"n","longitude":NaN}', '{"id":"a"} {"id":"b"}', '{"id":"x"}}', '{"id":"x"', "[1]", "5", "", "null"]
BAD_LINES += ['{"id":"v"},"x":{"id":"w"}', '{"id":"v"}},{"value":{"id":"w"}', '{"id":"v"}],[{"id":"w"}', '{"id":"v"},{"id":"w"}']


def test_a_bad_line_reads_as_nulls_and_is_listed(spark):
    good = ['{"id":"a","id2":1}', ' {"id":null} ', "{}"]
    lines = spark.createDataFrame([(x,) for x in BAD_LINES + good], "value string")
    read = parse_lines(lines.selectExpr("value", "value AS line"), RAW_SCHEMA).collect()
    assert all(r[c] is None for r in read if r.line in BAD_LINES for c in RAW_SCHEMA.fieldNames())
    assert {r.line: r.id for r in read if r.line in good} == {good[0]: "a", good[1]: None, good[2]: None}
    listed = {r.value for r in lines.where(~well_formed_object("value")).collect()}
    assert listed == set(BAD_LINES)
    for bad in BAD_LINES:
        with pytest.raises(Exception, match="malformed bronze line"):
            parse_lines(spark.createDataFrame([(bad,)], "value string"), RAW_SCHEMA, "FAILFAST").collect()


def test_replay_and_live_client_agree_on_what_an_array_is(spark):
    # Made-up answers.
    bodies = ['[{"id":"1"}]', "[]", " [1, 2] ", '[{"id":"1"}] trailing', "[{'id':'1'}]", "[1][2]", '["a\tb"]', "[NaN]", '[{"id"', "", "{}", "null"]
    bodies += ['[1],"x":[2]', "[1]],[[2]", "[1],[2]", '[1],["x"]],[[2]']
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").withColumn("n", json_array_size("body")).collect()
    assert {r.body: r.n is not None for r in rows} == {b: is_json_array(b) for b in bodies}


def test_live_runs_draw_days_by_date():
    def seed(*more):
        return _day_seed(parser().parse_args(["bronze", "--lake-root", "x", *more]))

    live = ("--url", "http://api.example/", "--run-date")
    assert seed(*live, "2025-01-01") == seed(*live, "2025-01-01") != seed(*live, "2025-01-02")
    assert seed("--requests", "a", "--responses", "b") == 42


def distinct_plainly(rows):
    """Rows and distinct keys of every period."""
    found = {}
    for key, at in rows:
        day = at.date()
        quarter = day.replace(month=(day.month - 1) // 3 * 3 + 1, day=1)
        starts = {"day": day, "month": day.replace(day=1), "quarter": quarter, "year": day.replace(month=1, day=1), "all": None}
        for period in starts.items():
            n, keys = found.get(period, (0, set()))
            found[period] = n + 1, keys | ({key} if key else set())
    first = min((at.date() for _, at in rows), default=None)
    return {(p, start or first): (n, len(keys)) for (p, start), (n, keys) in found.items()}


def check_estimates(out, rows):
    expected = distinct_plainly(rows)
    assert {(r.period, r.first_day) for r in out} == set(expected)
    for r in out:
        fetches, keys = expected[r.period, r.first_day]
        assert r.fetches == fetches and abs(r[3] - keys) <= 0.05 * keys


def test_daily_summaries_add_up_to_periods(spark, scratch_dir):
    path, rows = f"{scratch_dir}/summaries", []
    assert distinct_by_period(spark, path).count() == 0
    # Days in several runs, some late and some twice; a day without keys; repeated keys.
    for run in range(3):
        new = [(f"k{n % 700}", T0 + dt.timedelta(days=40 * run + n % 50)) for n in range(2000)] + [(None, T0 - dt.timedelta(days=1)), ("", T0 - dt.timedelta(days=1))]
        before = {p: os.path.getmtime(p) for p in glob.glob(f"{path}/*/*.parquet")}
        add_to_daily_summaries(spark.createDataFrame(new, "key string, at timestamp_ntz"), path, "key", "at")
        days = {f"day={at.date()}" for _, at in new}
        now = {p: os.path.getmtime(p) for p in glob.glob(f"{path}/*/*.parquet")}
        assert all(now.get(p) == t for p, t in before.items() if p.split("/")[-2] not in days)
        rows += new
        check_estimates(distinct_by_period(spark, path).collect(), rows)


def test_distinct_breweries_by_period_on_tables(spark, sf001):
    rows = [tuple(r) for r in fetches(spark, sf001).select("id", "fetched_at").collect()]
    check_estimates(distinct_breweries_by_period(spark, sf001).collect(), rows)
