"""Hand-written bronze lines through the real silver and gold pipelines.

The lines are made up for the test: they cover a duplicate id, empty strings
beside flags, a fallback that must not fire on "", blank places, a numeric
id, a quoted coordinate, an unknown field and a cut-off line.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tierlake.plans.gold import gold_pipeline
from tierlake.plans.silver import silver_pipeline
from tierlake.sources.jsonl import jsonl_partitioned_append, jsonl_schema_scan
from tierlake.schemas import RAW_SCHEMA

GOLDEN_LINES = [
    '{"id":"a","name":"Alpha","brewery_type":"MICRO","address_1":"1 Main St","city":"  sAN dIEGO ",'
    '"state_province":"california","country":"UNITED STATES","postal_code":"92101-1234",'
    '"phone":"+1 (555) 010-2030","website_url":"http://a.example.com","longitude":-117.1,"latitude":32.7}',
    '{"id":"b","name":"Beta","brewery_type":"micro","street":"2 Side St","city":"San Diego","state":"CALIFORNIA",'
    '"country":"United States","phone":"","website_url":"","latitude":32.7}',
    '{"id":"c","name":"Gamma","state_province":"","state":"Oregon","country":"United States"}',
    '{"id":"d","name":" ","brewery_type":"","address_1":"","street":"4 Side St","city":"   ",'
    '"state_province":"ontario","country":"canada","postal_code":"K1A 0B1","phone":"n/a"}',
    '{"id":7,"name":"Eta","brewery_type":"Brewpub","city":"WINSTON-SALEM","state_province":"north carolina",'
    '"country":"united states","postal_code":"02101","longitude":"-80.2","latitude":36.1,"extra":1}',
    '{"name":"No id","state_province":"Oregon","country":"United States"}',
    '{"id":"e","name":"","state_province":"Oregon","country":"United States"}',
    '{"id":"broken",',
]

EXPECTED_SILVER = {
    "7": ("brewpub", None, "Winston-salem", "North Carolina", "United States", False, False, False, None, "02101"),
    "a": ("micro", "1 Main St", "San Diego", "California", "United States", True, True, True, "15550102030", "921011234"),
    "b": ("micro", "2 Side St", "San Diego", "California", "United States", True, True, False, None, None),
    "d": (None, None, None, "Ontario", "Canada", False, True, False, None, "101"),
}

EXPECTED_GOLD = {
    ("Canada", "Ontario", None, None, 1),
    ("United States", "California", "San Diego", "micro", 2),
    ("United States", "North Carolina", "Winston-salem", "brewpub", 1),
}

SILVER_CHECKED = (
    "brewery_type", "address_1", "city", "state_province", "country",
    "has_website", "has_phone", "has_geolocation", "cleaned_phone", "cleaned_postal_code",
)


def _write_golden_bronze(spark, root: str) -> str:
    rows = [(line, "2024", "08", "04") for line in GOLDEN_LINES] + [(GOLDEN_LINES[0], "2024", "08", "05")]
    df = spark.createDataFrame(rows, "value string, year string, month string, day string")
    bronze = f"{root}/bronze"
    jsonl_partitioned_append(df, bronze, ["year", "month", "day"])
    return bronze


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_golden_silver_and_gold(spark, scratch_dir, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        bronze = _write_golden_bronze(spark, scratch_dir)
        silver = silver_pipeline(spark, bronze, f"{scratch_dir}/silver")
        got = {r["id"]: tuple(r[c] for c in SILVER_CHECKED) for r in silver.collect()}
        assert got == EXPECTED_SILVER
        gold = gold_pipeline(spark, f"{scratch_dir}/silver", f"{scratch_dir}/gold")
        assert {tuple(r) for r in gold.collect()} == EXPECTED_GOLD
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_scan_keeps_one_row_per_line(spark, scratch_dir):
    lines = GOLDEN_LINES + ['[{"id":"x"},{"id":"y"}]', '"scalar"', "", '{"id":"t"} trailing']
    df = spark.createDataFrame([(v, "2024", "01", "02") for v in lines], "value string, year string, month string, day string")
    jsonl_partitioned_append(df, f"{scratch_dir}/b", ["year", "month", "day"])
    scanned = jsonl_schema_scan(spark, f"{scratch_dir}/b", RAW_SCHEMA)
    assert scanned.count() == len(lines)
    assert dict(scanned.dtypes)["year"] == "int"
    by_id = {r["id"]: r for r in scanned.where(F.col("id").isNotNull()).collect()}
    assert by_id["7"]["longitude"] is None
    assert scanned.where(F.col("id").isNull() & F.col("name").isNull()).count() == 5


def test_strict_scan_fails_on_a_bad_line(spark, scratch_dir):
    df = spark.createDataFrame([(v, "2024", "01", "02") for v in GOLDEN_LINES], "value string, year string, month string, day string")
    jsonl_partitioned_append(df, f"{scratch_dir}/b", ["year", "month", "day"])
    with pytest.raises(Exception, match="MALFORMED"):
        jsonl_schema_scan(spark, f"{scratch_dir}/b", RAW_SCHEMA, mode="FAILFAST").collect()


def test_golden_lines_are_valid_test_input():
    parsed = 0
    for line in GOLDEN_LINES:
        try:
            json.loads(line)
            parsed += 1
        except ValueError:
            pass
    assert parsed == len(GOLDEN_LINES) - 1
