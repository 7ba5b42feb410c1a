"""Schemas of the brewery lake's three layers."""

from __future__ import annotations

from pyspark.sql import types as T

# The sixteen fields of a raw brewery record, in the order the API documents them.
RAW_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("id", T.StringType()),
    ("name", T.StringType()),
    ("brewery_type", T.StringType()),
    ("address_1", T.StringType()),
    ("address_2", T.StringType()),
    ("address_3", T.StringType()),
    ("city", T.StringType()),
    ("state_province", T.StringType()),
    ("postal_code", T.StringType()),
    ("country", T.StringType()),
    ("longitude", T.DoubleType()),
    ("latitude", T.DoubleType()),
    ("phone", T.StringType()),
    ("website_url", T.StringType()),
    ("state", T.StringType()),
    ("street", T.StringType()),
)
RAW_COLUMNS: tuple[str, ...] = tuple(name for name, _ in RAW_FIELDS)
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])

# Day labels of bronze folders: year=YYYY/month=MM/day=DD.
DAY_LABELS: tuple[str, ...] = ("year", "month", "day")

# Silver data columns in written order; the partition columns follow them.
SILVER_PARTITIONS: tuple[str, ...] = ("country", "state_province")
SILVER_DATA_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("id", T.StringType()),
    ("name", T.StringType()),
    ("brewery_type", T.StringType()),
    ("address_1", T.StringType()),
    ("address_2", T.StringType()),
    ("address_3", T.StringType()),
    ("city", T.StringType()),
    ("postal_code", T.StringType()),
    ("longitude", T.DoubleType()),
    ("latitude", T.DoubleType()),
    ("phone", T.StringType()),
    ("website_url", T.StringType()),
    ("has_website", T.BooleanType()),
    ("has_phone", T.BooleanType()),
    ("has_geolocation", T.BooleanType()),
    ("cleaned_phone", T.StringType()),
    ("cleaned_postal_code", T.StringType()),
)
SILVER_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in SILVER_DATA_FIELDS]
    + [T.StructField(p, T.StringType(), True) for p in SILVER_PARTITIONS]
)
SILVER_COLUMNS: tuple[str, ...] = tuple(SILVER_SCHEMA.fieldNames())

# Gold: breweries counted per place and type.
GOLD_DIMENSIONS: tuple[str, ...] = ("country", "state_province", "city", "brewery_type")
GOLD_COUNT = "total_breweries"
GOLD_SCHEMA = T.StructType(
    [T.StructField(d, T.StringType(), True) for d in GOLD_DIMENSIONS]
    + [T.StructField(GOLD_COUNT, T.LongType(), False)]
)


def partitioned_schema(schema: T.StructType, partition_cols: tuple[str, ...] | list[str]) -> T.StructType:
    """Return ``schema`` with ``partition_cols`` moved to the end as strings.

    This is the shape a partitioned Parquet table has when read back; giving it
    explicitly keeps partition values as text (``"07"`` stays ``"07"``) and
    lets an empty table read as zero rows instead of failing inference.
    """
    data = [f for f in schema.fields if f.name not in partition_cols]
    parts = [T.StructField(c, T.StringType(), True) for c in partition_cols]
    return T.StructType(data + parts)
