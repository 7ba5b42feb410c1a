"""The silver rebuild with a quarantine table beside it."""

from __future__ import annotations

from pyspark.sql import functions as F

from tierlake.jobs.bronze import store_bronze
from tierlake.plans.silver import silver_pipeline
from tierlake.schemas import RAW_SCHEMA
from tierlake.sources.jsonl import jsonl_schema_scan


def test_rejects_and_silver_partition_the_deduplicated_rows(spark, sf001):
    layout = store_bronze(spark, sf001, "rejects-test")
    silver = silver_pipeline(spark, layout.bronze, layout.silver, rejects_path=layout.silver_rejects)
    rejects = spark.read.parquet(layout.silver_rejects)
    kept = silver.count()
    dropped = rejects.count()
    parsed = jsonl_schema_scan(spark, layout.bronze, RAW_SCHEMA)
    assert kept + dropped == parsed.select("id").distinct().count()
    assert rejects.where(F.size("missing") == 0).count() == 0
    assert set(silver.select("id").rdd.flatMap(lambda r: r).collect()).isdisjoint(
        {r["id"] for r in rejects.where(F.col("id").isNotNull()).collect()}
    )
