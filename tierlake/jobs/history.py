"""Jobs that follow the fetched records over time (``brewery_fetches``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.jobs.tables import fetches
from tierlake.operators.clean import clean_records, validity
from tierlake.operators.history import coverage_by_day, version_periods
from tierlake.operators.merge import merge_copies
from tierlake.operators.sketches import add_to_daily_summaries, distinct_by_period
from tierlake.plans.spec import BREWERIES
from tierlake.workspace import new_run_dir


def silver_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every valid brewery with the period it was seen in, written as a history table."""
    cleaned = clean_records(fetches(spark, tables_dir), BREWERIES).where(validity(BREWERIES))
    columns = BREWERIES.silver_schema.fieldNames()
    periods = version_periods(cleaned, "id", columns, "fetched_at", "fetch_seq")
    path = new_run_dir(spark, "silver-history")
    periods.write.parquet(path)
    return spark.read.schema(periods.schema).parquet(path)


def brewery_merged_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One complete record per brewery: each column's latest value, so that a gap in one copy costs nothing."""
    return merge_copies(fetches(spark, tables_dir), BREWERIES, ("fetched_at", "fetch_seq"))


def directory_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the breweries seen so far against the estimated size of the directory."""
    return coverage_by_day(fetches(spark, tables_dir), "id", "fetched_at")


def distinct_breweries_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct breweries fetched per day, month, quarter, year and in all, from stored daily summaries."""
    path = new_run_dir(spark, "daily-summaries")
    add_to_daily_summaries(fetches(spark, tables_dir), path, "id", "fetched_at")
    return distinct_by_period(spark, path).select("period", "first_day", "fetches", F.col("distinct_keys").alias("breweries_estimate"))
