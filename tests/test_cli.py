"""The command-line stages, run in-process against the recorded API log."""

from __future__ import annotations

from collections import Counter

from tierlake.plans import cli
from tierlake.schemas import GOLD_SCHEMA, SILVER_SCHEMA


def test_stages_chain_through_one_lake_root(spark, scratch_dir, sf001):
    args = ["--requests", f"{sf001}/fetch_requests.parquet", "--responses", f"{sf001}/api_responses.parquet"]
    root = f"{scratch_dir}/lake"
    assert cli.main(["bronze", "--lake-root", root, *args]) == 0
    assert cli.main(["silver", "--source", f"{root}/bronze", "--target", f"{root}/silver/breweries", "--no-register"]) == 0
    assert cli.main(["gold", "--source", f"{root}/silver/breweries", "--target", f"{root}/gold/breweries_distribution",
                     "--no-register"]) == 0
    silver = spark.read.schema(SILVER_SCHEMA).parquet(f"{root}/silver/breweries")
    gold = spark.read.schema(GOLD_SCHEMA).parquet(f"{root}/gold/breweries_distribution")
    assert sum(r["total_breweries"] for r in gold.collect()) == silver.count() > 0

    other = f"{scratch_dir}/daily"
    assert cli.main(["daily", "--lake-root", other, *args]) == 0
    daily_gold = spark.read.schema(GOLD_SCHEMA).parquet(f"{other}/gold/breweries_distribution")
    assert Counter(tuple(r) for r in daily_gold.collect()) == Counter(tuple(r) for r in gold.collect())


def test_streaming_stages_follow_bronze(spark, scratch_dir, sf001):
    from tierlake.jobs.bronze import store_bronze

    layout = store_bronze(spark, sf001, "cli-stream")
    silver, gold = f"{scratch_dir}/silver", f"{scratch_dir}/gold"
    assert cli.main(["stream-silver", "--bronze", layout.bronze, "--silver", silver,
                     "--checkpoint", f"{scratch_dir}/c1", "--once"]) == 0
    assert cli.main(["stream-gold", "--silver", silver, "--gold", gold, "--checkpoint", f"{scratch_dir}/c2", "--once"]) == 0
    rows = spark.read.schema(SILVER_SCHEMA).parquet(silver)
    ids = [r["id"] for r in rows.select("id").collect()]
    assert ids and len(ids) == len(set(ids))
    total = sum(r["total_breweries"] for r in spark.read.schema(GOLD_SCHEMA).parquet(gold).collect())
    assert total == len(ids)
