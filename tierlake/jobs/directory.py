"""Jobs that compare the breweries of the directory with each other (``brewery_fetches``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierlake.jobs.records import silver_clean_records
from tierlake.operators.identity import identity_groups
from tierlake.operators.nearest import nearest_neighbours
from tierlake.operators.profile import coordinate_anomaly

#: What tells breweries apart; two marks that agree make two ids one brewery.
IDENTITY_MARKS = {
    "place": ("country", "state_province", "city", "address_1"),
    "phone": ("cleaned_phone",),
    "website": ("website_url",),
}


def brewery_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breweries that are listed under several ids, so that each can be counted once."""
    return identity_groups(silver_clean_records(spark, tables_dir), "id", IDENTITY_MARKS)


def nearest_brewery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest other brewery of each located one, and how far it is."""
    located = silver_clean_records(spark, tables_dir).where("has_geolocation").where(coordinate_anomaly().isNull())
    return nearest_neighbours(located)
