"""Nearest breweries and breweries with several ids, against plain comparisons of all pairs."""

from __future__ import annotations

import math
import random
from itertools import combinations

import pytest

from tierlake.jobs import directory
from tierlake.jobs.records import silver_clean_records
from tierlake.operators.identity import identity_groups
from tierlake.operators.nearest import EARTH_RADIUS_KM, nearest_neighbours

PLACES = "id string, latitude double, longitude double"


def distance(a, b):
    """Great-circle distance by the haversine formula, none below a millimetre."""
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    km = 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1, h)))
    return 0.0 if km < 1e-6 else km


def check_nearest(out, places):
    assert len(out) == len(places) and {r.id for r in out} == set(places)
    for r in out:
        others = {n: distance(places[r.id], at) for n, at in places.items() if n != r.id}
        if not others:
            assert r.nearest_id is None and r.distance_km is None
            continue
        least = min(others.values())
        near = min(n for n, km in others.items() if km <= least + 1e-8)
        # The plain formula loses digits on the far side of the sphere.
        assert r.distance_km == pytest.approx(least, rel=1e-7, abs=2e-8) and r.nearest_id == near, (r, near, least)


def test_nearest_at_poles_meridian_and_crowds(spark):
    pick = random.Random(4)
    places = {f"r{n}": (math.degrees(math.asin(pick.uniform(-1, 1))), pick.uniform(-180, 180)) for n in range(60)}
    # A crowded town, and one spot with many ids.
    places |= {f"t{n}": (50 + pick.random() / 1000, 8 + pick.random() / 1000) for n in range(120)}
    places |= {f"s{n:02d}": (50.0, 8.0) for n in range(40)}
    places |= {"n1": (90.0, 10.0), "n2": (90.0, -170.0), "s-pole": (-90.0, 0.0)}
    places |= {"e": (12.0, 180.0), "w": (12.0, -180.0), "f": (-20.0, 179.999), "g": (-20.0, -179.999)}
    places |= {"close": (51.0, 8.0), "by": (51.000000001, 8.0)}  # a tenth of a millimetre
    rows = [(n, *at) for n, at in places.items()]
    odd = [(None, 1.0, 1.0), ("no", None, 1.0), ("no2", 1.0, None), rows[0]]
    check_nearest(nearest_neighbours(spark.createDataFrame(rows + odd, PLACES)).collect(), places)


@pytest.mark.parametrize("places", [{}, {"a": (1.0, 2.0)}, {"a": (10.0, 20.0), "b": (-10.0, -160.0)}, {"b": (0.0, 1.0), "c": (0.0, -1.0), "a": (0.0, 0.0)}])
def test_nearest_of_few(spark, places):
    check_nearest(nearest_neighbours(spark.createDataFrame([(n, *at) for n, at in places.items()], PLACES)).collect(), places)


def grouped_plainly(rows, marks):
    """Smallest key of each row's group, from comparing all pairs."""

    def mark(row, cols):
        values = [(row[c] or "").strip(" ").lower() for c in cols]
        return values if all(values) else None

    of = {r["id"]: {m: mark(r, cols) for m, cols in marks.items()} for r in rows}
    group = {n: n for n in of}
    for a, b in combinations(of, 2):
        if sum(of[a][m] is not None and of[a][m] == of[b][m] for m in marks) >= 2 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {n: low if g == high else g for n, g in group.items()}
    return {n: (g, list(group.values()).count(g)) for n, g in group.items()}


MARKS = {"place": ("city", "street"), "phone": ("phone",), "web": ("web",)}


def test_identity_groups_match_all_pairs(spark):
    # Made-up listings; a third of them share a website, and two marks join many in chains.
    pick = random.Random(2)
    values = ["A", " a ", "b", "", None, "c", "d", "E", "e"]
    rows = [
        {"id": f"k{n:03d}", "city": "x", "street": pick.choice(values) if n % 4 else f"s{n}", "phone": f"{pick.randint(0, 90)}",
         "web": "Shared" if n % 3 == 0 else pick.choice(["shared ", "w1", "w2", None, ""])}
        for n in range(200)
    ]
    df = spark.createDataFrame([tuple(r.values()) for r in rows], "id string, city string, street string, phone string, web string")
    out = identity_groups(df, "id", MARKS)
    expected = grouped_plainly(rows, MARKS)
    assert {r.id: (r.group_id, r.group_size) for r in out.collect()} == expected
    assert 1 < len({g for g, _ in expected.values()}) < 200
    assert identity_groups(df.limit(0), "id", MARKS).count() == 0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_directory_jobs_on_tables(spark, tables_root, tables):
    silver = [r.asDict() for r in silver_clean_records(spark, f"{tables_root}/{tables}").collect()]
    out = directory.brewery_identity_groups(spark, f"{tables_root}/{tables}").collect()
    assert {r.id: (r.group_id, r.group_size) for r in out} == grouped_plainly(silver, directory.IDENTITY_MARKS)
    located = {
        r["id"]: (r["latitude"], r["longitude"]) for r in silver
        if r["has_geolocation"] and abs(r["latitude"]) <= 90 and abs(r["longitude"]) <= 180 and (r["latitude"], r["longitude"]) != (0, 0)
    }
    check_nearest(directory.nearest_brewery(spark, f"{tables_root}/{tables}").collect(), located)
