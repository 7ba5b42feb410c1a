"""Record linkage: which keys stand for the same thing, by marks that agree."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.workspace import staged


def _star_step(edges: DataFrame, to_larger: bool) -> DataFrame:
    """One step in which each node hands the smallest node it sees to its neighbours.

    With ``to_larger`` only larger neighbours get it; otherwise the smaller
    ones and the node itself do.  No component falls apart or meets another.
    """
    seen = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))) if to_larger else edges
    least = seen.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    handed = seen.where("v > u") if to_larger else seen
    out = handed.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    if not to_larger:
        out = out.unionByName(least.select("u", F.col("m").alias("v")))
    return out.where("u > v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(u, v)`` that has a link to another node.

    The component is its smallest node.  Alternating star steps run until the
    links no longer change; each is written to the shared folder.  A node's
    neighbours are never gathered, so a component may hold any share of them.
    """
    edges = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct()
    state = None
    while True:
        edges = staged(_star_step(_star_step(edges, True), False), "component-links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    centres = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(centres)


def _agreeing_text(cols: Sequence[str]) -> Column:
    """The columns' values in compared form, or null if one of them is null or empty."""
    values = [F.lower(F.trim(c)) for c in cols]
    present = reduce(Column.__and__, (F.coalesce(v != "", F.lit(False)) for v in values))
    return F.when(present, F.struct(*(v.alias(c) for v, c in zip(values, cols, strict=True))))


def identity_groups(df: DataFrame, key: str, marks: Mapping[str, Sequence[str]], agreeing: int = 2) -> DataFrame:
    """``key, group_id, group_size`` for every row: rows of a group stand for the same thing.

    Two rows are the same if at least ``agreeing`` of the ``marks`` agree, or
    if a chain of such pairs joins them.  A mark is one or more columns, read
    without surrounding spaces and letter case; one with a null or empty part
    agrees with nothing.  ``group_id`` is the group's smallest key.

    Rows with the same marks are each linked to the smallest key among them,
    never to each other, so links grow with the rows however many share a mark.
    Rows that repeat a key count once; a null key stands alone.
    """
    marked = staged(df.select(F.col(key).alias("_key"), *(_agreeing_text(cols).alias(m) for m, cols in marks.items())), "identity-marks")
    links = []
    for some in combinations(marks, agreeing):
        rows = marked.where(" and ".join(f"`{m}` is not null" for m in ("_key", *some)))
        shared = rows.select("_key", F.sha2(F.to_json(F.struct(*some)), 256).alias("_shared"))
        first = shared.groupBy("_shared").agg(F.min("_key").alias("v"))
        links.append(shared.join(first, "_shared").where("_key > v").select(F.col("_key").alias("u"), "v"))
    found = connected_components(reduce(DataFrame.unionByName, links))
    sizes = found.groupBy("component").agg(F.count("*").alias("_size"))
    return (
        marked.select("_key").distinct()
        .join(found, F.col("_key") == F.col("node"), "left")
        .join(sizes, "component", "left")
        .select(F.col("_key").alias(key), F.coalesce("component", "_key").alias("group_id"), F.coalesce("_size", F.lit(1).cast("bigint")).alias("group_size"))
    )
