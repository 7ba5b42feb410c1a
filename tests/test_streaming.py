"""Streaming queries stopped and restarted from their checkpoints."""

from __future__ import annotations

from pyspark.sql import functions as F

from tierlake.jobs.tables import api_responses, bronze_lines
from tierlake.streaming.bronze_stream import run_bronze_ingest_stream, stream_records
from tierlake.streaming.gold_stream import start_gold_stream
from tierlake.streaming.silver_stream import read_stream_silver, start_silver_stream


def _land(df, folder: str, name: str) -> None:
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_silver_stream_resumes_without_repeating_ids(spark, scratch_dir, sf001):
    lines = bronze_lines(spark, sf001)
    landing = f"{scratch_dir}/landing"
    _land(lines.where("line_id % 2 = 0"), landing, "part-a")
    schema = lines.schema

    def run_once():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
        q = start_silver_stream(stream, f"{scratch_dir}/silver", f"{scratch_dir}/ckpt", available_now=True)
        q.awaitTermination()

    run_once()
    first = read_stream_silver(spark, f"{scratch_dir}/silver").count()
    _land(lines.where("line_id % 2 = 1"), landing, "part-b")
    run_once()
    silver = read_stream_silver(spark, f"{scratch_dir}/silver")
    ids = [r["id"] for r in silver.select("id").collect()]
    assert len(ids) == len(set(ids)) and len(ids) >= first
    start_gold_stream(spark, f"{scratch_dir}/silver", f"{scratch_dir}/gold", f"{scratch_dir}/gckpt",
                      available_now=True).awaitTermination()
    total = spark.read.parquet(f"{scratch_dir}/gold").agg(F.sum("total_breweries")).first()[0]
    assert total == len(ids)


def test_streams_with_no_input_read_as_empty(spark, scratch_dir, sf001):
    lines = bronze_lines(spark, sf001)
    landing = f"{scratch_dir}/empty-landing"
    _land(lines.limit(0), landing, "part-a")
    stream = spark.readStream.schema(lines.schema).parquet(f"{landing}/*")
    start_silver_stream(stream, f"{scratch_dir}/silver", f"{scratch_dir}/ckpt", available_now=True).awaitTermination()
    assert read_stream_silver(spark, f"{scratch_dir}/silver").count() == 0
    start_gold_stream(spark, f"{scratch_dir}/silver", f"{scratch_dir}/gold", f"{scratch_dir}/gckpt",
                      available_now=True).awaitTermination()
    log = api_responses(spark, sf001)
    _land(log.limit(0), f"{scratch_dir}/no-answers", "part-a")
    answers = spark.readStream.schema(log.schema).parquet(f"{scratch_dir}/no-answers/*")
    paths = run_bronze_ingest_stream(spark, answers, f"{scratch_dir}/lake")
    assert stream_records(spark, paths).count() == 0


def test_copies_of_a_hot_id_are_dealt_to_many_tasks(spark, scratch_dir):
    # Made up: one id holds nearly all lines.
    line = F.when(F.col("id") % 100 == 0, F.col("id").cast("string")).otherwise("hot")
    record = F.to_json(F.struct(line.alias("id"), *(F.lit("x").alias(c) for c in ("name", "country", "state_province"))))
    spark.range(20000).repartition(16).select(record.alias("line")).write.parquet(f"{scratch_dir}/lines")
    stream = spark.readStream.schema("line string").parquet(f"{scratch_dir}/lines")
    query = start_silver_stream(stream, f"{scratch_dir}/silver", f"{scratch_dir}/ckpt", available_now=True)
    query.awaitTermination()
    ids = [r.id for r in read_stream_silver(spark, f"{scratch_dir}/silver").collect()]
    assert sorted(ids) == sorted([*(str(n) for n in range(0, 20000, 100)), "hot"])
    by_id, by_reader = next(p["stateOperators"] for p in reversed(query.recentProgress) if p["stateOperators"])
    assert by_id["numRowsTotal"] == 201 and by_reader["numRowsTotal"] > 201
