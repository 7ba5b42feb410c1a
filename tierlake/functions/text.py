"""String cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: ColumnOrName) -> Column:
    """Remove leading and trailing U+0020 only; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def title_case(c: ColumnOrName) -> Column:
    """Strip spaces, lower-case, then capitalise each space-separated word.

    ``initcap`` splits words on U+0020 only, so ``winston-salem`` gives
    ``Winston-salem`` and a letter after a tab stays lower-case.  Null stays
    null and a blank value gives ``""``.
    """
    return F.initcap(F.lower(strip_spaces(c)))


def digits(c: ColumnOrName) -> Column:
    """Keep only the ASCII digits 0-9 (``K1A 0B1`` gives ``101``, ``n/a`` gives ``""``)."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def empty_as_null(c: ColumnOrName) -> Column:
    """``""`` becomes null; every other value, blanks included, is kept."""
    return F.nullif(_col(c), F.lit(""))


def is_blank(c: ColumnOrName) -> Column:
    """A non-empty value made only of spaces, tabs and no-break spaces."""
    return _col(c).rlike("^[ \\t\\u00A0]+$")
