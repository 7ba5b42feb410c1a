"""Dating records for bronze folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tierlake.functions.dates import day_labels, ingest_day


def assign_ingest_date(
    df: DataFrame,
    key_cols: Sequence[str],
    start_year: int = 2023,
    end_year: int = 2025,
    seed: int | Column = 42,
    out_col: str = "ingest_date",
) -> DataFrame:
    """Add a day drawn uniformly from 1 Jan ``start_year`` .. 31 Dec ``end_year``.

    The day is a hash of ``seed`` and ``key_cols``: the same row always gets
    the same day whatever the partitioning or task retries, while rows with
    different keys (copies of one record fetched twice) get independent
    days.  A reversed year range raises ``ValueError``.
    """
    return df.withColumn(out_col, ingest_day(start_year, end_year, seed, *key_cols))


def date_partition_columns(df: DataFrame, date_col: str, names: Sequence[str] = ("year", "month", "day")) -> DataFrame:
    """Add zero-padded year (4 digits), month and day (2 digits) text of ``date_col``."""
    labels = day_labels(date_col)
    return df.withColumns({name: labels[part] for name, part in zip(names, ("year", "month", "day"))})
