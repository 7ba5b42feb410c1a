"""From raw documents to packed training sequences.

``run`` applies the stages of ``STAGES`` in order to the ``documents`` table.
Each stage gets all documents the one before it kept, written as Parquet and
read again.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.decontamination import find_benchmark_passages
from tierlake.llm.jobs import QUALITY_THRESHOLD
from tierlake.llm.line_dedup import remove_repeated_lines
from tierlake.llm.near_dedup import near_duplicates
from tierlake.llm.packing import pack_documents
from tierlake.llm.quality import keep_good, train_quality_model
from tierlake.workspace import staged


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the line-level quality model rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return keep_good(docs, train_quality_model(docs, labels), QUALITY_THRESHOLD)


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that earlier documents have, and documents that consist of such passages."""
    found = remove_repeated_lines(docs)
    emptied = (F.col("removed_lines") > 0) & ~F.col("text").rlike(r"[^\s]")
    found = found.where(~emptied)
    if "n_chars" in docs.columns:
        changed = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
        found = found.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return found.select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document, by id, of each group of near-duplicates."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    leaks = find_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and their places in sequences of 1024."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", good_documents),
    ("repeated lines", new_lines),
    ("near-duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
