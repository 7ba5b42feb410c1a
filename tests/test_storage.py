"""Bronze append, Parquet overwrite and catalog publishing semantics."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.helpers import assert_same_rows, rows_of_spark
from tierlake.schemas import RAW_SCHEMA, partitioned_schema
from tierlake.sources.catalog import describe_columns, recover_partitions, register_external_table
from tierlake.sources.jsonl import jsonl_date_range_scan, jsonl_partitioned_append, read_lines
from tierlake.sources.parquet import parquet_overwrite, parquet_partitioned_overwrite, parquet_scan
from tierlake.plans.gold import gold_pipeline

LABELS = ["year", "month", "day"]
SCHEMA = T.StructType(
    [T.StructField("k", T.LongType()), T.StructField("v", T.DoubleType()),
     T.StructField("country", T.StringType()), T.StructField("state_province", T.StringType())]
)


def test_append_keeps_earlier_lines(spark, scratch_dir):
    lines = spark.createDataFrame(
        [("{\"id\":\"é\"}", "2024", "08", "04"), ("{\"id\":\"x\"}", "2023", "01", "31"), ("{\"id\":\"x\"}", "2023", "01", "31")],
        "value string, year string, month string, day string",
    )
    jsonl_partitioned_append(lines, scratch_dir, LABELS)
    jsonl_partitioned_append(lines, scratch_dir, LABELS)
    back = read_lines(spark, scratch_dir, LABELS)
    got = sorted(tuple(r) for r in back.collect())
    assert got == sorted([tuple(r) for r in lines.collect()] * 2)


def test_date_range_scan_reads_only_its_folders(spark, scratch_dir):
    days = [dt.date(2023, 12, 31), dt.date(2024, 1, 1), dt.date(2024, 2, 29), dt.date(2024, 3, 31), dt.date(2024, 4, 1)]
    rows = [(f'{{"id":"{d}"}}', f"{d.year}", f"{d.month:02d}", f"{d.day:02d}") for d in days]
    jsonl_partitioned_append(spark.createDataFrame(rows, "value string, year string, month string, day string"), scratch_dir, LABELS)
    got = jsonl_date_range_scan(spark, scratch_dir, RAW_SCHEMA, dt.date(2024, 1, 1), dt.date(2024, 3, 31))
    assert sorted(r["id"] for r in got.collect()) == ["2024-01-01", "2024-02-29", "2024-03-31"]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2023" not in got.inputFiles().__str__()
    empty = jsonl_date_range_scan(spark, scratch_dir, RAW_SCHEMA, dt.date(2030, 1, 1), dt.date(2030, 2, 1))
    assert empty.count() == 0
    partial = jsonl_date_range_scan(spark, scratch_dir, RAW_SCHEMA, dt.date(2023, 12, 31), dt.date(2024, 2, 29))
    assert sorted(r["id"] for r in partial.collect()) == ["2023-12-31", "2024-01-01", "2024-02-29"]
    files = partial.inputFiles()
    assert files and not any("month=03" in f or "month=04" in f for f in files)


def test_partitioned_overwrite_replaces_partitions_and_keeps_text(spark, scratch_dir):
    first = spark.createDataFrame(
        [(1, 1.0, "A/b", "01"), (2, float("nan"), "Zed ", ""), (3, None, "Zed ", None), (4, 4.0, "Ñu", "x")], SCHEMA
    )
    parquet_partitioned_overwrite(first, scratch_dir, ["country", "state_province"])
    schema = partitioned_schema(SCHEMA, ["country", "state_province"])
    back = {r["k"]: r for r in parquet_scan(spark, scratch_dir, schema).collect()}
    assert back[1]["country"] == "A/b" and back[1]["state_province"] == "01"
    assert back[2]["country"] == "Zed " and back[2]["state_province"] is None and back[3]["state_province"] is None
    parquet_partitioned_overwrite(first.where(F.col("k") == 4), scratch_dir, ["country", "state_province"])
    assert [r["k"] for r in parquet_scan(spark, scratch_dir, schema).collect()] == [4]


def test_empty_table_reads_as_zero_rows_and_gives_empty_gold(spark, scratch_dir):
    from tierlake.schemas import SILVER_SCHEMA

    empty = spark.createDataFrame([], SILVER_SCHEMA)
    parquet_partitioned_overwrite(empty, f"{scratch_dir}/silver", ["country", "state_province"])
    assert parquet_scan(spark, f"{scratch_dir}/silver", SILVER_SCHEMA).count() == 0
    assert gold_pipeline(spark, f"{scratch_dir}/silver", f"{scratch_dir}/gold").count() == 0


def test_overwrite_replaces_everything(spark, scratch_dir):
    df = spark.createDataFrame([(i, float(i), "c", "s") for i in range(5)], SCHEMA)
    parquet_overwrite(df, scratch_dir)
    parquet_overwrite(df.where("k < 2"), scratch_dir)
    assert sorted(r["k"] for r in parquet_scan(spark, scratch_dir, SCHEMA).collect()) == [0, 1]


def test_register_is_create_if_absent_and_sync_follows_storage(spark, scratch_dir):
    df = spark.createDataFrame([(1, 1.0, "c1", "s1"), (2, 2.0, "c2", "s2")], SCHEMA)
    location = f"{scratch_dir}/o'k t"
    parquet_partitioned_overwrite(df, location, ["country", "state_province"])
    schema = partitioned_schema(SCHEMA, ["country", "state_province"])
    db, table = "test_db", "breweries_v1"
    assert register_external_table(spark, schema, db, table, location, ["country", "state_province"])
    assert not register_external_table(spark, SCHEMA, db, table, f"{scratch_dir}/elsewhere")
    cols = {r["col_name"]: (r["data_type"], r["is_partition"]) for r in describe_columns(spark, db, table).collect()}
    assert cols == {"k": ("bigint", False), "v": ("double", False), "country": ("string", True), "state_province": ("string", True)}
    name = "`test_db`.`breweries_v1`"
    recover_partitions(spark, db, table)
    assert spark.table(name).count() == 2
    parquet_partitioned_overwrite(df.where("k = 2"), location, ["country", "state_province"])
    recover_partitions(spark, db, table)
    assert [r["k"] for r in spark.table(name).collect()] == [2]
    props = {r[0]: r[1] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    assert props.get("classification") == "parquet"
    spark.sql(f"DROP TABLE {name}")


def test_typed_records_land_in_bronze_and_read_back(spark, scratch_dir, sf001):
    from tierlake.jobs.tables import fetches
    from tierlake.plans.bronze import append_records
    from tierlake.sources.jsonl import jsonl_schema_scan

    raw = fetches(spark, sf001)
    written = append_records(raw, scratch_dir, RAW_SCHEMA.fieldNames(), ["fetch_seq"])
    assert written == raw.count()
    back = jsonl_schema_scan(spark, f"{scratch_dir}/bronze", RAW_SCHEMA).drop("year", "month", "day")
    cols = RAW_SCHEMA.fieldNames()
    # JSON has no NaN: a line holds it as text, which no number field reads.
    stored = raw.replace(float("nan"), None, ["longitude", "latitude"])
    assert_same_rows(rows_of_spark(back, cols), rows_of_spark(stored, cols))


def test_a_failed_append_raises(spark, scratch_dir):
    blocked = f"{scratch_dir}/bronze"
    with open(blocked, "w") as f:
        f.write("a file where the bronze folder should be\n")
    lines = spark.createDataFrame([("{}", "2024", "01", "01")], "value string, year string, month string, day string")
    with pytest.raises(Exception):
        jsonl_partitioned_append(lines, blocked, LABELS)
