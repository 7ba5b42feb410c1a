"""Distinct keys over any period, from small stored daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlake.sources.parquet import parquet_scan_or_empty
from tierlake.workspace import staged

# 2**14 registers: a standard error under one per cent, in at most about 16 KB a day.
_PRECISION = 14
_SUMMARY = T.StructType([T.StructField("fetches", T.LongType()), T.StructField("sketch", T.BinaryType()), T.StructField("day", T.DateType())])


def _merged(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("day").agg(F.sum("fetches").alias("fetches"), F.hll_union_agg("sketch").alias("sketch"))


def add_to_daily_summaries(rows: DataFrame, path: str, key: str, time_col: str) -> None:
    """Add new rows to the summaries of their days under ``path``; other days' files stay as they are.

    A summary counts the day's rows and sketches its distinct keys, null and
    empty ones aside.  Late rows may be added at any time, in any order; each
    row is to be added once.  Rows without a time are left out.
    """
    key_set = F.hll_sketch_agg(F.nullif(F.col(key), F.lit("")), F.lit(_PRECISION))
    new = rows.where(F.col(time_col).isNotNull()).groupBy(F.to_date(time_col).alias("day"))
    new = staged(new.agg(F.count("*").alias("fetches"), key_set.alias("sketch")), "new-summaries")
    known = parquet_scan_or_empty(rows.sparkSession, path, _SUMMARY).join(new.select("day"), "day", "left_semi")
    merged = staged(_merged(known.unionByName(new)), "merged-summaries")
    if not merged.isEmpty():
        merged.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def distinct_by_period(spark: SparkSession, path: str) -> DataFrame:
    """``period, first_day, fetches, distinct_keys`` per day, month, quarter, year and for all days.

    Reads the stored summaries alone.  ``fetches`` is exact; ``distinct_keys``
    is an estimate in which a key counts once however many days have it.
    """
    days = parquet_scan_or_empty(spark, path, _SUMMARY)
    starts = [F.struct(F.lit(p).alias("period"), F.to_date(F.date_trunc(p, "day")).alias("start")) for p in ("day", "month", "quarter", "year")]
    every = F.struct(F.lit("all").alias("period"), F.lit(None).cast("date").alias("start"))
    by_period = days.select("day", "fetches", "sketch", F.inline(F.array(*starts, every))).groupBy("period", "start")
    totals = by_period.agg(F.min("day").alias("first"), F.sum("fetches").alias("fetches"), F.hll_union_agg("sketch").alias("sketch"))
    return totals.select(
        "period", F.coalesce("start", "first").alias("first_day"), "fetches", F.hll_sketch_estimate("sketch").cast("double").alias("distinct_keys")
    )
