"""Data-quality reports over raw records.

Every report is a chain of partial-aggregating ``groupBy`` steps: distinct
values are collapsed map-side first, so an id fetched millions of times costs
one row per input partition in the shuffle, and no ``count(DISTINCT ...)``
expansion is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlake.functions.text import empty_as_null, is_blank, strip_spaces, title_case
from tierlake.operators.clean import clean_records, validity


def _usable_key(key: str) -> Column:
    return F.col(key).isNotNull() & (F.col(key) != "")


def duplicate_fetch_report(
    df: DataFrame, key: str, record_cols: Sequence[str], seq_col: str
) -> DataFrame:
    """Keys seen two or more times: copies, distinct versions, first and last sequence.

    A version is a distinct tuple of ``record_cols``; nulls equal each other
    and NaN equals NaN (Spark normalises floating keys when grouping).
    """
    per_version = (
        df.where(_usable_key(key))
        .groupBy(*dict.fromkeys([key, *record_cols]))
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min(seq_col).alias("_first"),
            F.max(seq_col).alias("_last"),
        )
    )
    return (
        per_version.groupBy(key)
        .agg(
            F.sum("_n").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            F.min("_first").alias("first_seq"),
            F.max("_last").alias("last_seq"),
        )
        .where(F.col("copies") >= 2)
    )


def conflicting_copies(df: DataFrame, key: str, record_cols: Sequence[str]) -> DataFrame:
    """Per key, the columns whose values differ between its copies, with the count of values.

    Null is a value of its own; NaN equals NaN; text compares exactly.
    """
    value_cols = [c for c in record_cols if c != key]
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    versions = df.where(_usable_key(key)).select(key, *value_cols).distinct()

    def cell(c: str) -> Column:
        is_text = isinstance(types[c], T.StringType)
        text = F.col(c) if is_text else F.lit(None).cast("string")
        num = F.lit(None).cast("double") if is_text else F.col(c).cast("double")
        return F.struct(F.lit(c).alias("column"), text.alias("text"), num.alias("num"))

    cells = versions.select(key, F.explode(F.array(*[cell(c) for c in value_cols])).alias("_c"))
    return (
        cells.select(key, "_c.column", "_c.text", "_c.num")
        .distinct()
        .groupBy(key, "column")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
        .where(F.col("distinct_values") >= 2)
    )


def id_variants(df: DataFrame, key: str, seq_count_alias: str = "fetches") -> DataFrame:
    """Keys that differ only by letter case or surrounding U+0020 spaces."""
    norm = F.lower(strip_spaces(key))
    per_text = (
        df.where(F.col(key).isNotNull())
        .select(norm.alias("norm_id"), key)
        .where(F.col("norm_id") != "")
        .groupBy("norm_id", key)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_text.groupBy("norm_id")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("_n").alias(seq_count_alias))
        .where(F.col("variants") >= 2)
    )


def null_empty_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: rows, nulls, empty strings, blank strings and NaN values.

    A single pass computes every count (one global aggregate, combined
    map-side), then the one result row is turned into a row per column.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        col = F.col(c)
        is_text = isinstance(types[c], T.StringType)
        is_float = isinstance(types[c], (T.DoubleType, T.FloatType))
        aggs.append(F.count_if(col.isNull()).alias(f"_n{i}"))
        aggs.append((F.count_if(col == "") if is_text else F.lit(0).cast("bigint")).alias(f"_e{i}"))
        aggs.append((F.count_if(is_blank(col)) if is_text else F.lit(0).cast("bigint")).alias(f"_b{i}"))
        aggs.append((F.count_if(F.isnan(col)) if is_float else F.lit(0).cast("bigint")).alias(f"_x{i}"))
    one_row = df.agg(*aggs)
    per_col = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col("_rows").alias("rows"),
                F.col(f"_n{i}").alias("nulls"),
                F.col(f"_e{i}").cast("bigint").alias("empties"),
                F.col(f"_b{i}").cast("bigint").alias("blanks"),
                F.col(f"_x{i}").cast("bigint").alias("nans"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return one_row.select(F.inline(per_col))


def distinct_keys_by_group(
    df: DataFrame, group_col: str, key: str, *, approximate: bool = False, log_buckets: int = 14
) -> DataFrame:
    """Per normalised ``group_col``: distinct usable keys and row count.

    The group value is title-cased with ``""`` as null.  With ``approximate``
    the distinct count comes from a HyperLogLog sketch per group, merged
    map-side: small for small groups, and at most ``2 ** log_buckets``
    buckets (14 gives a standard deviation of about 0.8 %).
    """
    group = empty_as_null(title_case(group_col)).alias(group_col)
    counted = F.when(_usable_key(key), F.col(key))
    if approximate:
        estimate = F.hll_sketch_estimate(F.hll_sketch_agg(counted, F.lit(log_buckets))).cast("double").alias("breweries_estimate")
        return df.groupBy(group).agg(estimate, F.count(F.lit(1)).alias("fetches"))
    per_key = df.groupBy(group, counted.alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.groupBy(group_col).agg(
        F.count("_k").alias("breweries"), F.sum("_n").cast("bigint").alias("fetches")
    )


def lost_valid_ids(df: DataFrame, spec, seq_col: str) -> DataFrame:
    """Keys whose first copy fails validation while another copy would pass.

    Every copy is cleaned and validated on its own; the per-key summary uses
    only fixed-width aggregates, so it runs as a hash aggregate.
    """
    key = spec.key[0]
    checked = clean_records(df.where(_usable_key(key)), spec).select(
        key, seq_col, validity(spec).alias("_valid")
    )
    return (
        checked.groupBy(key)
        .agg(
            F.min(seq_col).alias("kept_seq"),
            F.min_by("_valid", seq_col).alias("_kept_valid"),
            F.min(F.when(F.col("_valid"), F.col(seq_col))).alias("valid_seq"),
            F.count_if("_valid").alias("valid_copies"),
        )
        .where(~F.col("_kept_valid") & (F.col("valid_copies") > 0))
        .drop("_kept_valid")
    )


def coordinate_anomaly() -> Column:
    """Why a row's coordinates can't be right: NaN, out of range, or both exactly zero; else null."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return (
        F.when(F.isnan(lat) | F.isnan(lon), F.lit("nan"))
        .when((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180), F.lit("out_of_range"))
        .when((lat == 0.0) & (lon == 0.0), F.lit("zero"))
    )


def geolocation_anomalies(df: DataFrame, flag: str = "has_geolocation") -> DataFrame:
    """Flagged rows whose coordinates are NaN, out of range, or both exactly zero.

    The first matching reason is reported, in that order.
    """
    return df.where(F.col(flag)).withColumn("anomaly", coordinate_anomaly()).where(F.col("anomaly").isNotNull())
