"""Exact nearest neighbours on a sphere, by a search over grid cells that widens."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlake.workspace import staged

EARTH_RADIUS_KM = 6371.0088
# Edges of the grid cells in sphere radii: about a millimetre, then three times as long each, up to the whole sphere.
_EDGES = tuple(2e-10 * 3**n for n in range(22))
# The search starts with the largest cells of which none holds more sites.
_CROWDED = 50


def _cell(edge: Column) -> list[Column]:
    return [F.floor(F.col(c) / edge).alias(f"c{c}") for c in "xyz"]


def _distance_km(radius_km: float) -> Column:
    """Distance along the sphere between ``x, y, z`` and ``ox, oy, oz``; under a millimetre it counts as none.

    The angle comes from the cross and the dot product, so it is exact for
    near and for opposite points.  It is rounded to a micrometre: distances
    that differ by rounding alone are equal.
    """
    cross = F.sqrt(
        F.pow(F.expr("y * oz - z * oy"), 2) + F.pow(F.expr("z * ox - x * oz"), 2) + F.pow(F.expr("x * oy - y * ox"), 2)
    )
    km = F.round(F.atan2(cross, F.expr("x * ox + y * oy + z * oz")) * radius_km, 9)
    return F.when(km < 1e-6, 0.0).otherwise(km)


def _spots(df: DataFrame, key: str, latitude: str, longitude: str) -> DataFrame:
    """Every key with its place in space."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    spot = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    # Rounding makes one spot of a pole's many longitudes, and of both sides of the 180th meridian.
    rows = df.select(F.col(key).alias("key"), *((F.round(v, 15) + 0.0).alias(c) for c, v in spot.items()))
    return rows.where("key is not null and x is not null and y is not null").distinct()


def _sites(spots: DataFrame) -> DataFrame:
    """One row per spot, with the smallest key there and the next one."""
    place = F.row_number().over(Window.partitionBy("x", "y", "z").orderBy("key"))
    firsts = spots.withColumn("place", place).where("place <= 2")
    return firsts.groupBy("x", "y", "z").agg(F.min("key").alias("first"), F.max(F.when(F.col("place") == 2, F.col("key"))).alias("second"))


def nearest_neighbours(
    df: DataFrame, key: str = "id", latitude: str = "latitude", longitude: str = "longitude", radius_km: float = EARTH_RADIUS_KM
) -> DataFrame:
    """``key, nearest_<key>, distance_km``: the nearest other row, whatever its distance.

    Coordinates are degrees.  Of equally near rows the smallest key is named.
    Keys at one spot are neighbours at distance 0.  A single row has none
    (nulls).  Rows with a null key or coordinate are left out; rows that
    repeat a key and its coordinates count once.  A key has one place.

    Rows at one spot are first joined to a site.  A site then looks at its own
    and the 26 cells around it.  If the nearest site there is no farther than a
    cell's edge, no other can be nearer; else it searches on in cells three
    times as large.  Sites still searching are at least an edge apart, so only
    so many of them can look at one cell, however many sites that cell holds.
    """
    spots = staged(_spots(df, key, latitude, longitude), "nearest-spots")
    sites = staged(_sites(spots), "nearest-sites")
    cells = sites.select("x", "y", "z", F.explode(F.array(*map(F.lit, _EDGES))).alias("edge"))
    crowds = cells.groupBy("edge", *_cell(F.col("edge"))).agg(F.count("*").alias("n")).groupBy("edge").agg(F.max("n").alias("n"))
    start = crowds.where(F.col("n") <= _CROWDED).agg(F.max("edge")).first()[0] or _EDGES[0]

    steps = F.array(*map(F.lit, (-1, 0, 1)))
    searching, done = sites, []
    for edge in (e for e in _EDGES if e >= start):
        around = searching.select("x", "y", "z", "second", *_cell(F.lit(edge)))
        for c in "xyz":
            around = around.withColumn("step", F.explode(steps)).withColumn(f"c{c}", F.col(f"c{c}") + F.col("step"))
        others = sites.select(*(F.col(c).alias(f"o{c}") for c in "xyz"), F.col("first").alias("other"), *_cell(F.lit(edge)))
        met = around.join(others, ["cx", "cy", "cz"]).where("x != ox or y != oy or z != oz")
        near = met.groupBy("x", "y", "z").agg(F.min(F.struct(_distance_km(radius_km).alias("km"), F.col("other").alias("key"))).alias("near"))
        found = staged(searching.join(near, ["x", "y", "z"], "left"), "nearest-found")
        # An arc is longer than its chord, so what lies within an arc of one edge has been seen.
        settled = F.col("second").isNotNull() | F.coalesce(F.col("near.km") <= edge * radius_km, F.lit(False))
        if edge == _EDGES[-1]:
            settled = F.lit(True)
        done.append(found.where(settled))
        searching = found.where(~settled).drop("near")
        if searching.isEmpty():
            break
    found = reduce(DataFrame.unionByName, done)

    # The first key of a site has the second one beside it; all others have the first.
    beside = F.when(F.col("key") == F.col("first"), F.col("second")).otherwise(F.col("first"))
    here = F.when(beside.isNotNull(), F.struct(F.lit(0.0).alias("km"), beside.alias("key")))
    return spots.join(found, ["x", "y", "z"]).select("key", F.array_min(F.array(here, "near")).alias("nearest")).select(
        F.col("key").alias(key), F.col("nearest.key").alias(f"nearest_{key}"), F.col("nearest.km").alias("distance_km")
    )
