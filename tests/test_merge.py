"""Merged records and undeclared fields against plain versions in Python."""

from __future__ import annotations

import json
import math
import random
from collections import defaultdict

from tierlake.jobs import bronze, history, records
from tierlake.jobs.tables import bronze_lines
from tierlake.operators.clean import clean_records
from tierlake.operators.merge import merge_copies
from tierlake.plans.spec import BREWERIES

TEXTS = "name", "brewery_type", "address_1", "address_2", "address_3", "city", "state_province", "postal_code", "country", "phone", "website_url"


def made_up_copies(spark):
    """Few breweries with many gaps; times tie, and rows lie in any order."""
    pick, rows = random.Random(5), []
    for seq in range(300):
        row = {c: pick.choice([None, None, "", f"v{seq}", f"{seq}-{seq}"]) for c in BREWERIES.raw_columns}
        row |= {"id": pick.choice([*"abcdefgh", "A", "a ", "", None]), "latitude": pick.choice([None, math.nan, 1.0 * seq]), "longitude": pick.choice([None, math.nan, 2.0 * seq])}
        if row["id"] in ("g", "h"):  # never has a name
            row["name"] = None
        rows.append((*row.values(), seq // 7 % 11, seq))
    pick.shuffle(rows)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BREWERIES.raw_schema)
    return spark.createDataFrame(rows, f"{schema}, seen int, seq int")


def test_merged_copies_equal_a_plain_merge(spark):
    copies = made_up_copies(spark)
    want = defaultdict(lambda: dict.fromkeys((*TEXTS, "longitude", "latitude")))
    for r in sorted(clean_records(copies, BREWERIES).collect(), key=lambda r: (r.seen, r.seq)):
        if r.id:
            want[r.id] |= {c: r[c] for c in TEXTS if r[c] is not None}
            if not any(x is None or math.isnan(x) for x in (r.longitude, r.latitude)):
                want[r.id] |= {"longitude": r.longitude, "latitude": r.latitude}
    want = {n: r for n, r in want.items() if r["name"] and r["country"] and r["state_province"]}
    out = {r.id: r for r in merge_copies(copies, BREWERIES, ("seen", "seq")).collect()}
    assert out.keys() == want.keys() and "a" in out and "g" not in out
    for n, r in out.items():
        assert {c: r[c] for c in want[n]} == want[n]
        assert (r.has_phone, r.has_website, r.has_geolocation) == (r.phone is not None, r.website_url is not None, r.latitude is not None)
        for source, copied in ((r.phone, r.cleaned_phone), (r.postal_code, r.cleaned_postal_code)):
            assert copied == ("".join(c for c in source or "" if c in "0123456789") or None)


def test_no_valid_brewery_is_lost_by_merging(spark, sf001):
    merged = {r.id for r in history.brewery_merged_records(spark, sf001).select("id").collect()}
    assert {r.id for r in records.silver_clean_records(spark, sf001).where("id != ''").collect()} <= merged
    assert {r.id for r in records.lost_valid_ids(spark, sf001).collect()} <= merged


def test_extra_fields_equal_a_plain_reading(spark, sf001):
    kinds = {str: "string", bool: "boolean", dict: "object", list: "array", type(None): "null", int: "number", float: "number"}

    def reject(token):
        raise ValueError(token)

    want = {}
    for r in sorted(bronze_lines(spark, sf001).collect(), key=lambda r: r.line_id):
        try:
            record = json.loads(r.line, parse_constant=reject)
        except (ValueError, TypeError):
            continue
        if isinstance(record, dict) and record.get("id"):
            for field in record.keys() - set(BREWERIES.raw_columns):
                before = want.get((record["id"], field), (0,))
                want[record["id"], field] = before[0] + 1, r.line_id, record[field], kinds[type(record[field])]
    out = bronze.brewery_extra_fields(spark, sf001).collect()
    assert len(out) == len(want) > 0
    assert {(r.id, r.field): (r.lines, r.last_line_id, json.loads(r.value), r.json_type) for r in out} == want
