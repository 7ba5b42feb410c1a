"""Generated records through the silver steps, against a plain-Python version of the rules."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tierlake.plans.gold import gold_rows
from tierlake.plans.silver import silver_from_records
from tierlake.schemas import RAW_FIELDS

TEXT = st.sampled_from([None, "", " ", "\t", "x", "X", " Ab  cd ", "o'gar", "winston-salem", "ŁÓDŹ", "são tirel", " v"])
IDS = st.sampled_from([None, "", "a", "A", " a", "b", "c"])
COORD = st.sampled_from([None, math.nan, 0.0, 95.5, -12.25])
RECORD = st.fixed_dictionaries(
    {name: (IDS if name == "id" else COORD if name in ("longitude", "latitude") else TEXT) for name, _ in RAW_FIELDS}
)


def _title(v):
    if v is None:
        return None
    words = v.strip(" ").lower().split(" ")
    return " ".join(w[:1].upper() + w[1:] for w in words)


def _digits(v):
    return None if v is None else re.sub("[^0-9]", "", v)


def brute_force_silver(rows):
    """The silver rules written out row by row."""
    first = {}
    for seq, r in enumerate(rows):
        first.setdefault(r["id"], (seq, r))
    out = {}
    for seq, r in first.values():
        c = dict(r)
        c["brewery_type"] = None if r["brewery_type"] is None else r["brewery_type"].lower()
        c["has_website"] = r["website_url"] is not None
        c["has_phone"] = r["phone"] is not None
        c["has_geolocation"] = r["latitude"] is not None and r["longitude"] is not None
        c["address_1"] = r["address_1"] if r["address_1"] is not None else r["street"]
        c["state_province"] = r["state_province"] if r["state_province"] is not None else r["state"]
        for k in ("city", "country", "state_province"):
            c[k] = _title(c[k])
        c["cleaned_phone"] = _digits(r["phone"])
        c["cleaned_postal_code"] = _digits(r["postal_code"])
        c = {k: (None if v == "" else v) for k, v in c.items() if k not in ("street", "state")}
        if all(c[k] is not None for k in ("id", "name", "country", "state_province")):
            out[c["id"]] = (seq, c)
    return out


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(RECORD, min_size=1, max_size=12))
def test_silver_matches_the_rules(spark, rows):
    schema = "fetch_seq long, " + ", ".join(f"{n} {t.simpleString()}" for n, t in RAW_FIELDS)
    df = spark.createDataFrame([(i, *[r[n] for n, _ in RAW_FIELDS]) for i, r in enumerate(rows)], schema)
    silver = silver_from_records(df)
    got = {r["id"]: r.asDict() for r in silver.collect()}
    want = brute_force_silver(rows)
    assert set(got) == set(want)
    for key, (seq, expected) in want.items():
        assert got[key]["fetch_seq"] == seq
        for col, value in expected.items():
            assert _same(got[key][col], value), (col, got[key][col], value)
    total = sum(r["total_breweries"] for r in gold_rows(silver).collect())
    assert total == len(got)
