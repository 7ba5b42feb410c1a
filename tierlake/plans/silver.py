"""Silver: all of bronze to one clean, validated row per key.

Steps, in this order: parse every bronze line with the declared schema,
keep one record per key, clean it (lower-case, presence flags, fallbacks,
title case, digit-only copies, helper columns dropped, empty strings
nulled), drop rows missing a required column, and replace the silver table,
partitioned by the spec's partition columns.  Rows dropped by validation can
be written to a quarantine table beside silver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.operators.clean import clean_records, missing_required, validity
from tierlake.operators.dedup import dedup_by_key, dedup_first_by_key
from tierlake.plans.spec import BREWERIES, LakeSpec
from tierlake.sources.catalog import recover_partitions, refresh_table, register_external_table
from tierlake.sources.jsonl import jsonl_schema_scan
from tierlake.sources.parquet import parquet_partitioned_overwrite, parquet_scan
from tierlake.workspace import new_run_dir


def silver_rows(raw: DataFrame, spec: LakeSpec = BREWERIES, order_by: Sequence[str] | None = None) -> DataFrame:
    """Deduplicated and cleaned records, before validation, in silver column order.

    With ``order_by`` the copy with the smallest order value survives;
    otherwise any one copy does.
    """
    kept = dedup_first_by_key(raw, spec.key, order_by) if order_by else dedup_by_key(raw, spec.key)
    return clean_records(kept, spec)


def _silver_select(df: DataFrame, spec: LakeSpec) -> DataFrame:
    return df.select(*spec.silver_schema.fieldNames())


def silver_pipeline(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    spec: LakeSpec = BREWERIES,
    *,
    table: tuple[str, str] | None = None,
    rejects_path: str | None = None,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Rebuild silver from all of bronze; return it read back with its declared schema.

    ``table`` (database, name) registers the location when absent and syncs
    its partitions after the write.  ``rejects_path`` also writes the rows
    validation drops, with the list of required columns each one lacks.
    """
    raw = jsonl_schema_scan(spark, bronze_path, spec.raw_schema, mode)
    cleaned = silver_rows(raw, spec)
    if rejects_path is None:
        parquet_partitioned_overwrite(
            _silver_select(cleaned.where(validity(spec)), spec), silver_path, spec.partition_cols
        )
    else:
        # Both outputs come from one deduplication.  It is written once as a
        # staged table in the shared checkpoint folder, so neither write (nor
        # a lost executor) repeats the shuffle over all of bronze.
        stage = new_run_dir(spark, "silver-stage")
        cleaned.write.mode("errorifexists").parquet(stage)
        staged = spark.read.schema(cleaned.schema).parquet(stage)
        parquet_partitioned_overwrite(
            _silver_select(staged.where(validity(spec)), spec), silver_path, spec.partition_cols
        )
        rejects = staged.where(~validity(spec)).withColumn("missing", missing_required(spec))
        rejects.write.mode("overwrite").parquet(rejects_path)
    if table is not None:
        register_external_table(
            spark, spec.silver_schema, table[0], table[1], silver_path, spec.partition_cols
        )
        recover_partitions(spark, table[0], table[1])
        refresh_table(spark, table[0], table[1])
    return parquet_scan(spark, silver_path, spec.silver_schema)


def silver_from_records(
    records: DataFrame,
    spec: LakeSpec = BREWERIES,
    order_by: Sequence[str] = ("fetch_seq",),
    outputs: Sequence[str] | None = None,
) -> DataFrame:
    """Silver rows from already-typed records, keeping the first copy per key by ``order_by``.

    With ``outputs``, only the raw columns those cleaned columns (and
    validation) depend on are read and carried through the deduplication
    shuffle; the others are typed nulls, so use only ``outputs`` of the
    result.  The survivor depends on ``order_by`` alone, so the rows kept
    are the same either way.
    """
    records = _only_inputs_of(records, spec, order_by, outputs)
    return silver_rows(records, spec, order_by).where(validity(spec))


def _only_inputs_of(
    records: DataFrame, spec: LakeSpec, order_by: Sequence[str], outputs: Sequence[str] | None
) -> DataFrame:
    if outputs is None:
        return records
    keep = spec.raw_inputs(outputs) | set(order_by)
    return records.select(
        *[F.col(f.name) if f.name in keep else F.lit(None).cast(f.dataType).alias(f.name)
          for f in records.schema.fields]
    )


def rejected_rows(
    records: DataFrame,
    spec: LakeSpec = BREWERIES,
    order_by: Sequence[str] = ("fetch_seq",),
    outputs: Sequence[str] | None = None,
) -> DataFrame:
    """Rows of :func:`silver_rows` that validation drops, with ``missing`` required columns.

    ``outputs`` limits the columns read and shuffled, as in :func:`silver_from_records`.
    """
    cleaned = silver_rows(_only_inputs_of(records, spec, order_by, outputs), spec, order_by)
    return cleaned.where(~validity(spec)).withColumn("missing", missing_required(spec))
