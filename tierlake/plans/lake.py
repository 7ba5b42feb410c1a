"""One daily run of the whole lake: bronze, then silver, then gold.

Each stage reads what the stage before wrote, under one lake root::

    <root>/bronze/year=YYYY/month=MM/day=DD/
    <root>/silver/breweries/country=.../state_province=.../
    <root>/gold/breweries_distribution/

A stage starts only after the one before succeeded; an exception stops the
run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tierlake.plans.bronze import BronzeRun, bronze_pipeline
from tierlake.plans.gold import gold_pipeline
from tierlake.plans.silver import silver_pipeline
from tierlake.plans.spec import BREWERIES, LakeSpec

SILVER_TABLE = ("silver", "breweries")
GOLD_TABLE = ("gold", "breweries_distribution")


@dataclass(frozen=True)
class LakeLayout:
    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root.rstrip('/')}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root.rstrip('/')}/silver/breweries"

    @property
    def silver_rejects(self) -> str:
        return f"{self.root.rstrip('/')}/silver/breweries_rejects"

    @property
    def gold(self) -> str:
        return f"{self.root.rstrip('/')}/gold/breweries_distribution"


@dataclass
class DailyRun:
    bronze: BronzeRun
    silver: DataFrame
    gold: DataFrame


def medallion_pipeline(
    spark: SparkSession,
    fetched: DataFrame,
    lake_root: str,
    spec: LakeSpec = BREWERIES,
    *,
    start_year: int = 2023,
    end_year: int = 2025,
    seed: int = 42,
    register: bool = True,
) -> DailyRun:
    """Bronze ingest of ``fetched``, then a silver rebuild, then a gold rebuild."""
    layout = LakeLayout(lake_root)
    bronze = bronze_pipeline(
        spark, fetched, layout.root, start_year=start_year, end_year=end_year, seed=seed
    )
    silver = silver_pipeline(
        spark, layout.bronze, layout.silver, spec, table=SILVER_TABLE if register else None
    )
    gold = gold_pipeline(spark, layout.silver, layout.gold, spec, table=GOLD_TABLE if register else None)
    return DailyRun(bronze=bronze, silver=silver, gold=gold)
