"""Column expressions (``pyspark.sql.Column`` builders) used by the operators.

All of them are built from Spark's JVM functions, so they stay inside
whole-stage code generation.
"""

from tierlake.functions.dates import day_labels, ingest_day, uniform_day
from tierlake.functions.json import (
    ends_like_object,
    json_array_size,
    json_field_types,
    json_type_name,
    parsed_object,
    top_level_keys,
    well_formed_object,
)
from tierlake.functions.text import (
    digits,
    empty_as_null,
    is_blank,
    strip_spaces,
    title_case,
)

__all__ = [
    "day_labels",
    "digits",
    "empty_as_null",
    "ends_like_object",
    "ingest_day",
    "is_blank",
    "json_array_size",
    "json_field_types",
    "json_type_name",
    "parsed_object",
    "strip_spaces",
    "title_case",
    "top_level_keys",
    "uniform_day",
    "well_formed_object",
]
