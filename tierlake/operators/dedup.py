"""Deduplication by key.

Both forms aggregate per key with map-side partial aggregation, so a key
holding a large share of all rows is collapsed to one row per input
partition before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key.  Keys compare exactly; null keys form one group.

    The kept row is the smallest by content (``min`` over the row as a
    struct), so it depends neither on how often a row was stored nor on
    file order or partitioning: rebuilding from a bronze layer that holds
    extra copies gives the same rows.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    picked = df.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_row"))
    return picked.select(*[F.col(c) for c in keys], "_row.*").select(*df.columns)


def dedup_first_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep, per key, the row with the smallest ``order_by`` value (a total order).

    Implemented as ``min_by(struct(row), order)`` per key: the survivor does
    not depend on partitioning and the aggregation combines map-side.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order = F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*rest), order).alias("_row"))
    return picked.select(*[F.col(c) for c in keys], "_row.*").select(*df.columns)
