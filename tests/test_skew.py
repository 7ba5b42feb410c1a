"""Reports over a table where one brewery holds a third of all rows.

The table is built here: the smallest fetch table plus many further copies
of one of its breweries, some of them changed (a new phone, a blank name),
with fresh fetch numbers.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, duckdb_connection, rows_of_duckdb, rows_of_spark
from tierlake.jobs import records
from tierlake.jobs.tables import fetches

SKEW_CASES = [
    (records.dedup_first_by_key, records.FIRST_COPY_PER_ID_SQL),
    (records.duplicate_fetch_report, records.DUPLICATE_FETCHES_SQL),
    (records.conflicting_copies, records.CONFLICTING_COLUMNS_SQL),
    (records.lost_valid_ids, records.LOST_VALID_IDS_SQL),
    (records.brewery_type_counts_by_city, records.SILVER_PLACE_TYPE_COUNTS_SQL),
    (records.distinct_breweries_by_country, records.DISTINCT_BREWERIES_BY_COUNTRY_SQL),
]


@pytest.fixture(scope="module")
def skewed_tables(spark, sf001, tmp_path_factory):
    base = fetches(spark, sf001)
    n = base.count()
    hot = base.where(F.col("id").isNotNull() & (F.col("id") != "")).orderBy("fetch_seq").first()
    top = base.agg(F.max("fetch_seq")).first()[0]
    hot_id = hot["id"]
    types = dict(base.dtypes)
    variant = F.col("id") % 7
    values = {c: F.lit(hot[c]).cast(types[c]) for c in base.columns if c != "fetch_seq"}
    values["phone"] = F.when(variant == 3, F.lit("555-0199")).otherwise(values["phone"])
    values["name"] = F.when(variant == 5, F.lit(" ")).otherwise(values["name"])
    copies = spark.range(n // 2).select(
        *[(F.col("id") + top + 1).alias(c) if c == "fetch_seq" else values[c].alias(c) for c in base.columns]
    )
    folder = str(tmp_path_factory.mktemp("skewed"))
    base.unionByName(copies).repartition(8).write.parquet(f"{folder}/brewery_fetches.parquet")
    return folder, hot_id


@pytest.mark.parametrize("job,sql", SKEW_CASES, ids=[j.__name__ for j, _ in SKEW_CASES])
def test_reports_hold_with_a_hot_brewery(spark, skewed_tables, job, sql):
    folder, hot_id = skewed_tables
    df = job(spark, folder)
    expected = rows_of_duckdb(duckdb_connection(folder), sql, df.columns)
    assert_same_rows(rows_of_spark(df, df.columns), expected)


def test_hot_brewery_is_a_third_of_the_rows(spark, skewed_tables):
    folder, hot_id = skewed_tables
    raw = spark.read.parquet(f"{folder}/brewery_fetches.parquet")
    assert raw.where(F.col("id") == hot_id).count() * 3 >= raw.count()
