"""Loading the input tables of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``brewery_fetches``: one row per record fetched from the API, typed as sent."""
    return read_table(spark, tables_dir, "brewery_fetches")


def bronze_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``bronze_lines``: one stored JSON line per record with its day-folder labels."""
    return read_table(spark, tables_dir, "bronze_lines")


def fetch_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``fetch_requests``: one row per planned API call."""
    return read_table(spark, tables_dir, "fetch_requests")


def api_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``api_responses``: the server's answer to each attempt of each call."""
    return read_table(spark, tables_dir, "api_responses")
