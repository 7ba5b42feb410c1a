"""Physical plans: pruning, partial aggregation, no Python on the hot path."""

from __future__ import annotations

from tierlake.jobs import records
from tierlake.plans.gold import gold_rows
from tierlake.plans.silver import silver_from_records
from tierlake.jobs.tables import fetches
from tierlake.sources.parquet import parquet_partitioned_overwrite, parquet_scan
from tierlake.schemas import SILVER_SCHEMA


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_reads_only_its_four_columns(spark, scratch_dir):
    row = ("x", "X", "micro", None, None, None, "Bend", None, None, None, None, None,
           False, False, False, None, None, "Veloria", "Ashorha")
    silver = spark.createDataFrame([row], SILVER_SCHEMA)
    parquet_partitioned_overwrite(silver, scratch_dir, ["country", "state_province"])
    plan = _plan(gold_rows(parquet_scan(spark, scratch_dir, SILVER_SCHEMA)))
    assert "ReadSchema: struct<brewery_type:string,city:string>" in plan


def test_silver_cleaning_stays_in_the_jvm(spark, sf001):
    plan = _plan(silver_from_records(fetches(spark, sf001)))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_first_copy_dedup_combines_map_side(spark, sf001):
    plan = _plan(records.dedup_first_by_key(spark, sf001))
    assert "partial_min_by" in plan


def test_reports_use_no_distinct_expansion(spark, sf001):
    for job in (records.duplicate_fetch_report, records.id_variants, records.distinct_breweries_by_country):
        assert "Expand" not in _plan(job(spark, sf001)), job.__name__


def test_silver_reports_read_only_what_they_count(spark, sf001):
    plan = _plan(records.brewery_type_counts_by_city(spark, sf001))
    read = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "phone" not in read and "website_url" not in read and "latitude" not in read
    assert read.startswith("struct<fetch_seq:bigint,id:string")
