"""Date expressions for bronze folder labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _hash_fraction_bits(seed: int | Column, keys: list[Column]) -> Column:
    # First 32 bits of md5("<seed>:<key1>:<key2>...") as a non-negative integer.
    # md5 is the same in every engine, so the day can be recomputed anywhere.
    start = seed if isinstance(seed, Column) else F.lit(seed)
    text = F.concat_ws(":", *[k.cast("string") for k in (start, *keys)])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def uniform_day(start: dt.date, end: dt.date, seed: int | Column, *keys: Column | str) -> Column:
    """A day drawn uniformly from ``start`` .. ``end`` (both inclusive).

    The draw is a hash of the seed and the key columns, so it does not depend
    on partitioning, task retries or row order, and the same key and seed
    always give the same day.  The seed may be a column: rows of different
    seeds draw independently.
    """
    if start > end:
        raise ValueError(f"start {start} is after end {end}")
    n_days = (end - start).days + 1
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    offset = F.pmod(_hash_fraction_bits(seed, key_cols), F.lit(n_days)).cast("int")
    return F.date_add(F.lit(start), offset)


def ingest_day(start_year: int, end_year: int, seed: int | Column, *keys: Column | str) -> Column:
    """A day from 1 January of ``start_year`` to 31 December of ``end_year``."""
    if start_year > end_year:
        raise ValueError(f"start_year {start_year} is after end_year {end_year}")
    return uniform_day(dt.date(start_year, 1, 1), dt.date(end_year, 12, 31), seed, *keys)


def day_labels(c: Column | str) -> dict[str, Column]:
    """Zero-padded ``year``, ``month`` and ``day`` text of a date or timestamp."""
    col = F.col(c) if isinstance(c, str) else c
    return {
        "year": F.date_format(col, "yyyy"),
        "month": F.date_format(col, "MM"),
        "day": F.date_format(col, "dd"),
    }
