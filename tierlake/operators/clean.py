"""Cleaning operators of the silver layer.

Each operator adds or replaces columns with one ``withColumns`` call, so a
chain of them collapses into a single projection.  The silver order matters
(flags are judged before empty strings are nulled, fallbacks fire on null
only, only place columns are trimmed); :func:`clean_records` applies them in
that order.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlake.functions.text import digits, empty_as_null, title_case


def lowercase_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Lower-case ``cols`` without trimming them."""
    return df.withColumns({c: F.lower(F.col(c)) for c in cols})


def presence_flags(df: DataFrame, flags: Mapping[str, str]) -> DataFrame:
    """Add boolean ``flag`` columns: the source column is not null (``""`` counts as present)."""
    return df.withColumns({flag: F.col(src).isNotNull() for flag, src in flags.items()})


def all_present_flag(df: DataFrame, flag: str, cols: Iterable[str]) -> DataFrame:
    """Add ``flag``: every one of ``cols`` is not null.  Never null; no range check."""
    cond: Column = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.withColumns({flag: cond})


def fill_from_fallback(df: DataFrame, fallbacks: Mapping[str, str]) -> DataFrame:
    """Replace a null ``col`` with its fallback column's value (only null, not ``""``)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.col(fb)) for c, fb in fallbacks.items()})


def normalize_title_case(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Strip U+0020, lower-case and capitalise each space-separated word of ``cols``."""
    return df.withColumns({c: title_case(c) for c in cols})


def digits_only(df: DataFrame, outputs: Mapping[str, str]) -> DataFrame:
    """Add ``out`` columns holding only the ASCII digits of their source; sources stay."""
    return df.withColumns({out: digits(src) for out, src in outputs.items()})


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop ``cols``; names that are absent are ignored."""
    return df.drop(*cols)


def empty_to_null(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Turn ``""`` into null in the string columns among ``cols`` (default: all).

    Non-string columns are never compared with ``""``, so the result is the
    same with ANSI mode on or off.
    """
    wanted = set(df.columns if cols is None else cols)
    targets = [f.name for f in df.schema.fields if f.name in wanted and isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: empty_as_null(c) for c in targets})


def require_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep rows whose ``cols`` are all not null (``""`` and NaN pass)."""
    cond: Column = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def clean_records(df: DataFrame, spec) -> DataFrame:
    """Silver cleaning steps, in order, without the final validation filter.

    ``spec`` is a :class:`tierlake.plans.spec.LakeSpec`; the order is: lower-case,
    presence flags, the all-present flag, fallbacks, title case, digit-only
    copies, dropping helper columns, and nulling empty strings.
    """
    out = lowercase_columns(df, spec.lowercase)
    out = presence_flags(out, dict(spec.presence_flags))
    out = all_present_flag(out, spec.all_present[0], spec.all_present[1])
    out = fill_from_fallback(out, dict(spec.fallbacks))
    out = normalize_title_case(out, spec.title_case)
    out = digits_only(out, dict(spec.digits))
    out = drop_columns(out, spec.drop)
    return empty_to_null(out)


def validity(spec) -> Column:
    """True when a cleaned row passes silver validation (all required columns set)."""
    cond: Column = F.lit(True)
    for c in spec.required:
        cond = cond & F.col(c).isNotNull()
    return cond


def missing_required(spec) -> Column:
    """Names of the required columns that are null in a cleaned row, in spec order."""
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in spec.required])
    return F.filter(names, lambda x: x.isNotNull())
