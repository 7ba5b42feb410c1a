"""Gold: silver counted per place and type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierlake.operators.aggregate import count_by
from tierlake.plans.spec import BREWERIES, LakeSpec
from tierlake.sources.catalog import refresh_table, register_external_table
from tierlake.sources.parquet import parquet_overwrite, parquet_scan


def gold_rows(silver: DataFrame, spec: LakeSpec = BREWERIES) -> DataFrame:
    """Rows per distinct gold dimensions; null is a group value."""
    return count_by(silver.select(*spec.gold_dims), spec.gold_dims, spec.gold_count)


def gold_pipeline(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    spec: LakeSpec = BREWERIES,
    *,
    table: tuple[str, str] | None = None,
) -> DataFrame:
    """Rebuild gold from silver (read with its declared schema); return it read back.

    An empty silver gives an empty gold.  ``table`` registers the location
    when absent.
    """
    silver = parquet_scan(spark, silver_path, spec.silver_schema)
    parquet_overwrite(gold_rows(silver, spec), gold_path)
    if table is not None:
        register_external_table(spark, spec.gold_schema, table[0], table[1], gold_path)
        refresh_table(spark, table[0], table[1])
    return parquet_scan(spark, gold_path, spec.gold_schema)
