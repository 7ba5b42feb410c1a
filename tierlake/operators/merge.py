"""One complete record per key from all its copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.functions.text import digits, empty_as_null
from tierlake.operators.clean import clean_records, validity
from tierlake.plans.spec import LakeSpec


def merge_copies(records: DataFrame, spec: LakeSpec, order_by: Sequence[str]) -> DataFrame:
    """Valid silver rows whose text columns each have the latest value that any copy holds.

    A copy is later than another if its ``order_by`` columns are greater; they
    must not be null.  The columns of ``spec.all_present``, such as the two
    coordinates, come from one copy: the latest in which none is null or NaN.
    Flags and digit-only columns follow from the merged values.  Records with
    a null or empty key are left out.

    All values of a key are picked in one aggregation that combines map-side.
    """
    key, (group_flag, group), copied = spec.key[0], spec.all_present, dict(spec.digits)
    flags, cleaned = dict(spec.presence_flags), clean_records(records.where(F.col(key) != ""), spec)
    columns = [c for c in cleaned.columns if c in spec.silver_schema.fieldNames()]
    single = [c for c in columns if c not in {key, group_flag, *group, *flags, *copied}]
    order, complete = F.struct(*order_by), F.lit(True)
    for c in group:
        complete &= F.col(c).isNotNull() & ~F.isnan(c)
    merged = cleaned.groupBy(key).agg(
        *(F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in single),
        F.max_by(F.struct(*group), F.when(complete, order)).alias("_group"),
    )
    derived = {c: F.col(f"_group.{c}") for c in group} | {group_flag: F.col("_group").isNotNull()}
    derived |= {c: F.col(source).isNotNull() for c, source in flags.items()}
    derived |= {c: empty_as_null(digits(source)) for c, source in copied.items()}
    return merged.withColumns(derived).where(validity(spec)).select(*columns)
