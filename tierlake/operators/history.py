"""How records change over time, and how much of a source has been seen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _runs(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge neighbouring rows of ``keys`` (ordered by ``first``) that have the same ``version``."""
    order = Window.partitionBy(*keys).orderBy("first")
    changed = F.when(F.lag("version").over(order).eqNullSafe(F.col("version")), 0).otherwise(1)
    numbered = df.withColumn("_changed", changed).withColumn("period", F.sum("_changed").over(order))
    return numbered.groupBy(*keys, "period").agg(
        F.min_by("version", "first").alias("version"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("fetches").alias("fetches"),
    )


def version_periods(df: DataFrame, key: str, cols: Sequence[str], time_col: str, seq_col: str) -> DataFrame:
    """One row per unbroken period in which a key's rows agree in ``cols``.

    Adds ``period`` (from 1), ``first_seen``, ``last_seen``, ``fetches`` and
    ``current``.  A value that changes and changes back gives three periods.
    Periods are first found within each day, so a key with very many rows is
    spread over its days, and then joined across days.
    """
    types = dict(df.dtypes)
    # Adding zero turns -0.0 into 0.0.
    values = [(F.col(c) + F.lit(0.0) if types[c] == "double" else F.col(c)).alias(c) for c in cols]
    seen = F.struct(F.col(time_col).alias("time"), F.col(seq_col).alias("seq"))
    rows = df.select(
        F.col(key).alias("_key"), F.to_date(time_col).alias("_day"), F.struct(*values).alias("version"),
        seen.alias("first"), seen.alias("last"), F.lit(1).cast("bigint").alias("fetches"),
    )
    periods = _runs(_runs(rows, ["_key", "_day"]).drop("period"), ["_key"])
    last = Window.partitionBy("_key")
    return periods.select(
        "version.*",
        F.col("period").cast("bigint").alias("period"),
        F.col("first.time").alias("first_seen"),
        F.col("last.time").alias("last_seen"),
        "fetches",
        (F.col("period") == F.max("period").over(last)).alias("current"),
    )


def coverage_by_day(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Per day, how many keys have been seen so far, and an estimate of how many there are.

    The estimate is Chao's, from the keys seen exactly once and exactly
    twice.  Rows with a null or empty key are ignored.
    """
    rows = df.where(F.col(key).isNotNull() & (F.col(key) != "")).select(F.col(key).alias("_key"), F.to_date(time_col).alias("fetch_day"))
    daily = rows.groupBy("_key", "fetch_day").agg(F.count("*").alias("n"))
    # The days of a key's first three rows say when it counts as seen once, twice and more often.
    days = F.flatten(F.collect_list(F.expr("array_repeat(fetch_day, int(least(n, 3)))")))
    first = daily.groupBy("_key").agg(F.slice(F.array_sort(days), 1, 3).alias("days"))
    steps = first.select(F.posexplode("days").alias("nth", "fetch_day")).groupBy("fetch_day").agg(
        *(F.count_if(F.col("nth") == n).alias(name) for n, name in enumerate(("one", "two", "three")))
    )
    fetches = daily.groupBy("fetch_day").agg(F.sum("n").alias("fetches"))
    upto = Window.orderBy("fetch_day")  # one row per day
    known, two, three = (F.sum(c).over(upto) for c in ("one", "two", "three"))
    totals = fetches.join(steps, "fetch_day", "left").fillna(0).select(
        "fetch_day", "fetches", F.col("one").alias("new_ids"), known.alias("known_ids"),
        (known - two).alias("seen_once"), (two - three).alias("seen_twice"),
    )
    once, twice = F.col("seen_once").cast("double"), F.col("seen_twice").cast("double")
    estimated = F.col("known_ids") + once * (once - 1) / (2 * (twice + 1))
    return totals.withColumn("estimated_ids", estimated).withColumn("coverage", F.col("known_ids") / F.col("estimated_ids"))
