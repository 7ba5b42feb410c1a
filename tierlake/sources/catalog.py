"""Publishing written tables through the Spark catalog."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def quote_identifier(name: str) -> str:
    """Back-quote an identifier, doubling any back-quote inside it."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(value: str) -> str:
    """A SQL string literal for ``value`` (backslashes and quotes escaped)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_name(database: str, table: str) -> str:
    return f"{quote_identifier(database)}.{quote_identifier(table)}"


def register_external_table(
    spark: SparkSession,
    schema: T.StructType,
    database: str,
    table: str,
    location: str,
    partition_cols: Sequence[str] = (),
    properties: Mapping[str, str] | None = None,
) -> bool:
    """Register Parquet files at ``location`` as ``database.table``.

    The database is created when absent.  An existing table is left exactly
    as it is (its location and schema included) and ``False`` is returned.
    Data columns come first in ``schema`` order, partition columns last.
    Properties default to ``classification=parquet``.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}")
    if spark.catalog.tableExists(table_name(database, table)):
        return False
    parts = list(partition_cols)
    by_name = {f.name: f for f in schema.fields}
    ordered = [f for f in schema.fields if f.name not in parts] + [by_name[p] for p in parts]
    columns = ", ".join(f"{quote_identifier(f.name)} {f.dataType.simpleString()}" for f in ordered)
    props = dict(properties) if properties else {"classification": "parquet"}
    ddl = [
        f"CREATE TABLE IF NOT EXISTS {table_name(database, table)} ({columns}) USING parquet",
    ]
    if parts:
        ddl.append("PARTITIONED BY (" + ", ".join(quote_identifier(p) for p in parts) + ")")
    ddl.append(f"LOCATION {quote_literal(location)}")
    ddl.append(
        "TBLPROPERTIES (" + ", ".join(f"{quote_literal(k)} = {quote_literal(v)}" for k, v in props.items()) + ")"
    )
    spark.sql(" ".join(ddl))
    return True


def recover_partitions(spark: SparkSession, database: str, table: str) -> None:
    """Make the table's partition list match storage: add new ones, drop removed ones."""
    spark.sql(f"MSCK REPAIR TABLE {table_name(database, table)} SYNC PARTITIONS")


def refresh_table(spark: SparkSession, database: str, table: str) -> None:
    """Drop cached file listings of a registered table after its files were rewritten."""
    if spark.catalog.tableExists(table_name(database, table)):
        spark.catalog.refreshTable(table_name(database, table))


def describe_columns(spark: SparkSession, database: str, table: str) -> DataFrame:
    """The table's columns as the catalog reports them: name, type, partition flag."""
    cols = spark.catalog.listColumns(table_name(database, table))
    rows = [(c.name, c.dataType, bool(c.isPartition)) for c in cols]
    return spark.createDataFrame(rows, "col_name string, data_type string, is_partition boolean")


def table_location(spark: SparkSession, database: str, table: str) -> str | None:
    """The storage location of a registered table, or None when it is absent."""
    if not spark.catalog.tableExists(table_name(database, table)):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table_name(database, table)}").collect()
    for r in rows:
        if r[0] == "Location":
            return r[1]
    return None
