"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierlake.workspace import ship_to_executors

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def map_batches(df: DataFrame, function: BatchFunction, schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with this package available on the executors."""
    ship_to_executors(df.sparkSession)
    return df.mapInArrow(function, schema)


def utf8(column: str):
    """The UTF-8 bytes of a text column; null reads as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """A record batch from one list or array for each field of ``schema``."""
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, field.type) for c, field in zip(columns, schema, strict=True)],
        schema=schema,
    )
