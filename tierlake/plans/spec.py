"""Configuration of a lake: schema, keys, cleaning rules and layouts.

:data:`BREWERIES` is the brewery-directory preset; another record type only
needs its own :class:`LakeSpec`.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import types as T

from tierlake import schemas


@dataclass(frozen=True)
class LakeSpec:
    raw_schema: T.StructType
    key: tuple[str, ...]
    lowercase: tuple[str, ...]
    presence_flags: tuple[tuple[str, str], ...]
    all_present: tuple[str, tuple[str, ...]]
    fallbacks: tuple[tuple[str, str], ...]
    title_case: tuple[str, ...]
    digits: tuple[tuple[str, str], ...]
    drop: tuple[str, ...]
    required: tuple[str, ...]
    partition_cols: tuple[str, ...]
    gold_dims: tuple[str, ...]
    gold_count: str
    silver_schema: T.StructType
    gold_schema: T.StructType
    day_labels: tuple[str, ...] = field(default=schemas.DAY_LABELS)

    @property
    def raw_columns(self) -> tuple[str, ...]:
        return tuple(self.raw_schema.fieldNames())

    def raw_inputs(self, outputs: Iterable[str]) -> set[str]:
        """Raw columns that the cleaned columns ``outputs`` and validation depend on."""
        flags, digits, fallbacks = dict(self.presence_flags), dict(self.digits), dict(self.fallbacks)
        need = set(self.key) | set(self.required) | set(outputs)
        for c in list(need):
            if c in flags:
                need.add(flags[c])
            if c in digits:
                need.add(digits[c])
            if c == self.all_present[0]:
                need.update(self.all_present[1])
        need |= {fallbacks[c] for c in need if c in fallbacks}
        return need


BREWERIES = LakeSpec(
    raw_schema=schemas.RAW_SCHEMA,
    key=("id",),
    lowercase=("brewery_type",),
    presence_flags=(("has_website", "website_url"), ("has_phone", "phone")),
    all_present=("has_geolocation", ("latitude", "longitude")),
    fallbacks=(("address_1", "street"), ("state_province", "state")),
    title_case=("city", "country", "state_province"),
    digits=(("cleaned_phone", "phone"), ("cleaned_postal_code", "postal_code")),
    drop=("street", "state", "year", "month", "day"),
    required=("id", "name", "country", "state_province"),
    partition_cols=schemas.SILVER_PARTITIONS,
    gold_dims=schemas.GOLD_DIMENSIONS,
    gold_count=schemas.GOLD_COUNT,
    silver_schema=schemas.SILVER_SCHEMA,
    gold_schema=schemas.GOLD_SCHEMA,
)
