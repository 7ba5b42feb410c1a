"""Laws the jobs without a SQL statement of their rows must obey."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows_of_spark
from tierlake.jobs import bronze, records
from tierlake.jobs.tables import bronze_lines, fetches
from tierlake.schemas import RAW_COLUMNS


def _rows(df) -> Counter:
    return rows_of_spark(df, df.columns)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, tables_root):
    return f"{tables_root}/{request.param}"


@pytest.fixture(scope="module")
def small(tables_root):
    """The smallest table set, for laws whose jobs write whole lakes."""
    return f"{tables_root}/sf0.001"


def test_dedup_by_key_keeps_one_input_row_per_id(spark, tables):
    out = records.dedup_by_key(spark, tables)
    raw = fetches(spark, tables)
    assert out.count() == raw.select("id").distinct().count()
    assert out.select("id").distinct().count() == out.count()
    assert not _rows(out) - _rows(raw)


def test_approx_distinct_is_within_five_percent(spark, tables):
    exact = {r["country"]: r for r in records.distinct_breweries_by_country(spark, tables).collect()}
    for r in records.approx_distinct_breweries_by_country(spark, tables).collect():
        e = exact[r["country"]]
        assert r["fetches"] == e["fetches"]
        assert abs(r["breweries_estimate"] - e["breweries"]) <= 0.05 * e["breweries"]


def test_ingest_days_are_in_range_and_independent_of_partitioning(spark, tables):
    a = records.assign_ingest_date(spark, tables)
    stats = a.agg(F.min("ingest_date").alias("lo"), F.max("ingest_date").alias("hi")).first()
    assert str(stats["lo"]) >= "2023-01-01" and str(stats["hi"]) <= "2025-12-31"
    b = records.assign_ingest_date(spark, tables).repartition(7, "ingest_date")
    assert _rows(a) == _rows(b)
    with pytest.raises(ValueError):
        from tierlake.functions.dates import ingest_day

        ingest_day(2025, 2023, 42, "fetch_seq")


def test_json_lines_round_trip(spark, tables):
    lines = records.to_json_lines(spark, tables)
    raw = {r["fetch_seq"]: r for r in fetches(spark, tables).collect()}
    for r in lines.collect():
        assert "\n" not in r["value"]
        obj = json.loads(r["value"])
        assert list(obj) == list(RAW_COLUMNS)
        for c in RAW_COLUMNS:
            want = raw[r["fetch_seq"]][c]
            if isinstance(want, float) and want != want:
                continue
            assert obj[c] == want, (c, obj[c], want)


def test_append_twice_doubles_every_line(spark, small):
    got = Counter(tuple(r) for r in bronze.jsonl_partitioned_append(spark, small).collect())
    src = Counter(tuple(r) for r in bronze_lines(spark, small).select("year", "month", "day", "line").collect())
    assert got == Counter({k: 2 * v for k, v in src.items()})


def test_date_range_scan_is_the_filtered_scan(spark, small):
    ranged = bronze.bronze_date_range_scan(spark, small)
    full = bronze.jsonl_schema_scan(spark, small)
    in_range = full.where(F.make_date("year", "month", "day").between("2024-01-01", "2024-03-31"))
    assert _rows(ranged) == _rows(in_range)
