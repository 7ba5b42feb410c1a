"""JSON inspection expressions built on Spark's variant type."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# A JSON object line ends with its closing brace, optionally followed by JSON whitespace.
OBJECT_END = "\\}[ \\t\\r\\n]*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ends_like_object(c: Column | str) -> Column:
    """The text's last non-whitespace character is a closing brace.

    JSON parsers stop after the first complete value, so this is what
    rejects text that follows an object on the same line.
    """
    return _col(c).rlike(OBJECT_END)


# JSON as the standard has it: no single quotes, no NaN.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


# Field that marks the end of a record's line; no JSON API names a field so.
_END = "\x00end"


def _first_of_two(text: Column, element: T.DataType, before: str, after: str, mark: Callable[[Column], Column]) -> Column:
    """The value of a text that is exactly one JSON value of this type, else null.

    The text is parsed as the first of two elements of an array; the second
    holds the text's hash.  A text that ends the array itself, or adds
    elements to it, can't have its own hash in the second place.
    """
    hashed = F.xxhash64(text).cast("string")
    both = F.from_json(F.concat(F.lit("["), text, F.lit(before), hashed, F.lit(after)), T.ArrayType(element), STRICT)
    return F.when((F.size(both) == 2) & (mark(F.get(both, F.lit(1))) == hashed), F.get(both, F.lit(0)))


def json_record(c: Column | str, schema: T.StructType) -> Column:
    """A text that is one JSON object, parsed with ``schema``; null for any other text.

    All its fields share one parse.  The struct has one more field, always null.
    """
    marked = T.StructType([*schema.fields, T.StructField(_END, T.StringType())])
    return _first_of_two(_col(c), marked, ',{"\\u0000end":"', '"}]', lambda last: last[_END])


def json_elements(c: Column | str) -> Column:
    """The elements, as JSON text, of a text that is one JSON array; null for any other text."""
    return _first_of_two(_col(c), T.ArrayType(T.StringType()), ',["', '"]]', lambda last: F.get(last, F.lit(0)))


def json_type_name(variant: Column) -> Column:
    """JSON type of a variant value: string, number, boolean, object, array or null."""
    t = F.schema_of_variant(variant)
    return (
        F.when(variant.isNull(), F.lit(None))
        .when(t == "VOID", F.lit("null"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def parsed_object(c: Column | str) -> Column:
    """The text parsed strictly as JSON when it is exactly one object, else null.

    Strict means RFC 8259: no NaN, no single quotes, no duplicate keys, no
    cut-off text.  Text after the closing brace also disqualifies the line.
    """
    text = _col(c)
    v = F.try_parse_json(text)
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    return F.when(is_object & ends_like_object(text), v)


def well_formed_object(c: Column | str) -> Column:
    """True when the text is exactly one complete JSON object (never null)."""
    return json_record(c, T.StructType([T.StructField("id", T.StringType())])).isNotNull()


def json_field_types(obj: Column) -> Column:
    """``map<field, variant>`` of a parsed object's top-level fields."""
    return F.variant_get(obj, "$", "map<string,variant>")


def top_level_keys(obj: Column) -> Column:
    """Distinct top-level field names of a parsed object (nested keys excluded)."""
    return F.map_keys(json_field_types(obj))


def json_array_size(c: Column | str) -> Column:
    """Element count when the text is a JSON array (``[]`` gives 0), else null."""
    return F.array_size(json_elements(c))
