"""Parquet layers: partitioned silver, unpartitioned gold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def parquet_partitioned_overwrite(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Replace everything at ``path`` with ``df`` partitioned by ``partition_cols``.

    The overwrite is static: partitions missing from ``df`` disappear.  Rows
    are rebalanced on the partition columns so each directory gets few files,
    and a directory holding a large share of the rows is split over several
    tasks instead of one.  Null and ``""`` partition values are stored as the
    null partition.
    """
    cols = list(partition_cols)
    (
        df.hint("rebalance", *cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*cols)
        .parquet(path)
    )


def parquet_overwrite(df: DataFrame, path: str) -> None:
    """Replace whatever is at ``path`` with ``df`` as unpartitioned Parquet."""
    df.write.mode("overwrite").parquet(path)


def parquet_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read Parquet at ``path``; with ``schema``, partition values keep their text.

    A declared schema also makes an empty table read as zero rows instead of
    failing schema inference.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def parquet_scan_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Like :func:`parquet_scan`, but a location nothing was written to yet reads as zero rows.

    A streaming sink creates its folder with its first micro-batch, so a
    stream that had no input leaves no folder behind.
    """
    try:
        return parquet_scan(spark, path, schema)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)
