"""Tables that are looked up by key: rows lie in folders by a hash of their key.

A lookup of some keys reads only the folders those keys belong to.  Ranges of
the key or statistics of the files would not help where keys are random, as
ids are: every file holds small and great ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlake.sources.parquet import parquet_partitioned_overwrite, parquet_scan

# Folders of a table, and the column that names them.  Changing either makes stored tables unreadable.
_FOLDERS, _FOLDER = 256, "_key_folder"


def _folder(key: Column | str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(_FOLDERS)).cast("int").alias(_FOLDER)


def write_keyed(df: DataFrame, path: str, key: str) -> None:
    """Replace the table at ``path`` with ``df``, to be looked up by ``key``."""
    parquet_partitioned_overwrite(df.select("*", _folder(key)), path, [_FOLDER])


def look_up(spark: SparkSession, path: str, schema: T.StructType, key: str, wanted: DataFrame) -> DataFrame:
    """One row per distinct ``wanted`` key: the key, ``found``, and the other columns stored for it.

    Keys compare exactly; null ones are left out.  Columns of a key that isn't
    stored are null.  A key stored in several rows gives a row for each.
    """
    wanted = wanted.select(key).where(F.col(key).isNotNull()).distinct()
    folders = [r[_FOLDER] for r in wanted.select(_folder(key)).distinct().collect()]  # at most _FOLDERS
    stored = parquet_scan(spark, path, T.StructType([*schema, T.StructField(_FOLDER, T.IntegerType())]))
    stored = stored.where(F.col(_FOLDER).isin(folders)).drop(_FOLDER).withColumn("found", F.lit(True))
    rest = [c for c in schema.fieldNames() if c != key]
    return wanted.join(stored, key, "left").select(key, F.coalesce("found", F.lit(False)).alias("found"), *rest)
