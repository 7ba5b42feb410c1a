"""Keeping the gold distribution current from streaming silver rows.

Silver rows are read as a stream from the silver file sink and counted per
gold dimensions; the state is one count per group.  After each micro-batch
the complete counts replace the gold table, so a rerun of a batch after a
failure rewrites the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tierlake.plans.gold import gold_rows
from tierlake.plans.spec import BREWERIES, LakeSpec
from tierlake.sources.parquet import parquet_overwrite


def start_gold_stream(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    checkpoint: str,
    spec: LakeSpec = BREWERIES,
    *,
    available_now: bool = False,
) -> StreamingQuery:
    """Replace ``gold_path`` with the current counts after every micro-batch."""
    silver = spark.readStream.schema(spec.silver_schema).parquet(silver_path)

    def replace_gold(counts: DataFrame, batch_id: int) -> None:
        parquet_overwrite(counts, gold_path)

    writer = (
        gold_rows(silver, spec)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(replace_gold)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
