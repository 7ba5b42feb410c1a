"""Counting operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, dims: Sequence[str], alias: str = "count") -> DataFrame:
    """Rows per distinct ``dims``; null is a group value.  Partial-aggregates map-side."""
    return df.groupBy(*dims).agg(F.count(F.lit(1)).alias(alias))


def with_share(df: DataFrame, count_col: str, share_col: str, within: Sequence[str] = ()) -> DataFrame:
    """Add ``share_col`` = ``count_col`` over its total within ``within`` groups.

    With no ``within`` columns the total is a scalar subquery over ``df``, so
    no single task has to see every row.
    """
    if within:
        # df is already aggregated: a group holds one row per finer key, so the
        # window partitions stay small even when one group dominates the data.
        total_in_group = F.sum(count_col).over(Window.partitionBy(*within))
        return df.withColumn(share_col, F.col(count_col) / total_in_group)
    total: Column = df.select(F.sum(count_col)).scalar()
    return df.withColumn(share_col, F.col(count_col) / total)


def ingest_record_count(df: DataFrame, observation: Observation, name: str = "records") -> DataFrame:
    """Attach a row counter to ``df``; it is filled by whatever action runs ``df``.

    The count comes from the same pass that writes the records, with no
    second scan.  Read it with ``observation.get[name]`` after the action.
    """
    return df.observe(observation, F.count(F.lit(1)).alias(name))
