"""Near-duplicate documents: banded one-permutation MinHash, star-shaped candidates, exact confirmation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.llm.common import batch, map_batches, utf8
from tierlake.llm.minhash import hashed, mix, shingles, signature, words
from tierlake.operators.identity import connected_components
from tierlake.workspace import staged

# A pair at similarity 0.8 shares a bucket with probability 1 - (1 - 0.8**6)**40 > 0.99999.
BANDS, BAND_ROWS = 40, 6


def _sketcher(size: int, bands: int, rows: int):
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()), ("buckets", pa.list_(pa.int64()))]
    )
    weights = mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
    numbers = mix(np.arange(bands, dtype=np.uint64) + np.uint64(1000))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            counts, keys, buckets = [], [], []
            for text in b.column(1):
                found = shingles(hashed(words(text.as_py())), size)
                counts.append(len(found))
                keys.append(xxhash.xxh3_128_digest(found.tobytes()))
                if len(found):
                    own = signature(found, bands * rows).reshape(bands, rows)
                    buckets.append(mix((own * weights).sum(axis=1, dtype=np.uint64) + numbers).view(np.int64))
                else:
                    buckets.append([])
            yield batch(schema, b.column(0), counts, keys, buckets)

    return sketch


def _set_builder(size: int):
    schema = pa.schema([("doc_id", pa.int64()), ("shingles", pa.list_(pa.int64()))])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 500):
                part = b.slice(at, 500)
                sets = [shingles(hashed(words(t.as_py())), size).view(np.int64) for t in part.column(1)]
                yield batch(schema, part.column(0), sets)

    return build


def _sizes_allow(a: str, b: str, percent: int) -> Column:
    """Whether sets of these sizes can be similar enough: the smaller one may lie in the larger one."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs(u, v)`` whose full shingle sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("u"), F.col("shingles").alias("a"))
    right = sets.select(F.col("doc_id").alias("v"), F.col("shingles").alias("b"))
    shared = F.size(F.array_intersect("a", "b"))
    return (
        pairs.join(left, "u")
        .join(right, "v")
        .select("u", "v", shared.alias("shared"), (F.size("a") + F.size("b") - shared).alias("all"))
        .where(F.col("shared") * 100 >= F.col("all") * percent)
        .select("u", "v")
    )


def _sharing_rare_shingles(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(u, v)`` of different components that can still be similar enough, from ``placed(u, c, star_c)``.

    With all sets in one order, rarest shingle first, the first shingle that two
    similar sets share must come early in both: enough has to follow it.  Texts
    of one template differ in their rare shingles, so they hardly ever meet here.
    """
    nodes = placed.groupBy("u").agg(F.min("c").alias("c"), F.max(F.col("c") != F.col("star_c")).alias("outside"))
    grams = sets.join(nodes, F.col("doc_id") == F.col("u")).select("u", "c", "outside", F.explode("shingles").alias("gram"))
    frequency = grams.groupBy("gram").agg(F.count("*").alias("n"))
    ordered = grams.join(frequency, "gram").groupBy("u", "c", "outside").agg(F.sort_array(F.collect_list(F.struct("n", "gram"))).alias("set"))
    early = ordered.select("u", "c", "outside", F.size("set").cast("long").alias("size"), F.posexplode("set").alias("at", "entry"))
    early = early.where((F.col("size") - F.col("at")) * 100 >= F.col("size") * percent)
    early = staged(early.select("entry.gram", "u", "c", "outside", "size", "at"), "near-rare-shingles")

    mixed = early.groupBy("gram").agg(F.min("c").alias("least"), F.max("c").alias("most")).where("least < most")
    early = early.join(mixed.select("gram"), "gram", "left_semi")
    left = early.where("outside").drop("outside")
    right = early.select("gram", *(F.col(c).alias(f"other_{c}") for c in ("u", "c", "outside", "size", "at")))
    needed = (F.col("size") + F.col("other_size")) * percent
    enough = [(F.col(f"{side}size") - F.col(f"{side}at")) * (100 + percent) >= needed for side in ("", "other_")]
    once = ~F.col("other_outside") | (F.col("u") > F.col("other_u"))
    met = left.join(right, "gram").where((F.col("c") != F.col("other_c")) & once & enough[0] & enough[1])
    return met.select(F.greatest("u", "other_u").alias("u"), F.least("u", "other_u").alias("v")).distinct()


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every document.

    Two documents are linked when their sets of ``shingle_words``-word
    shingles have a Jaccard similarity of at least ``percent`` per cent.
    Equal sets collapse to one class first.  Classes that share a bucket are
    compared with the bucket's smallest id only (a star, not all pairs).
    Where that leaves several components in a bucket, its members are compared
    across components too, so no link between components is missed.  Pairs
    that set sizes or rare shingles rule out are not compared.  All links are confirmed on full sets.

    Null or word-less texts have no shingles and link with nothing.  A null
    id is its own component.  Rows that repeat an id should have equal texts.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), utf8(text_col).alias("text"))
    sketches = staged(
        map_batches(
            texts,
            _sketcher(shingle_words, bands, band_rows),
            "doc_id long, n_shingles long, set_key binary, buckets array<long>",
        ),
        "near-sketches",
    )
    members = sketches.select("doc_id", "n_shingles", "set_key")
    classes = members.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("class_id"))
    firsts = classes.where("class_id is not null").select(F.col("class_id").alias("doc_id"))
    in_bucket = (
        sketches.select("doc_id", "n_shingles", "buckets")
        .join(firsts, "doc_id", "left_semi")
        .select(F.col("doc_id").alias("u"), F.col("n_shingles").alias("u_size"), F.explode("buckets").alias("bucket"))
    )
    star = F.min("u").alias("v"), F.min_by("u_size", "u").alias("v_size")
    stars = in_bucket.groupBy("bucket").agg(*star, F.count("*").alias("n")).where("n > 1")
    shared = staged(in_bucket.join(stars, "bucket"), "near-buckets")

    # Only documents that share a bucket need their full sets. Their ids are many, so both sides are shuffled.
    wanted = shared.select(F.col("u").alias("doc_id")).distinct().hint("merge")
    sharing = texts.join(wanted, "doc_id", "left_semi")
    sets = staged(map_batches(sharing, _set_builder(shingle_words), "doc_id long, shingles array<long>"), "near-sets")

    tried = shared.where((F.col("u") != F.col("v")) & _sizes_allow("u_size", "v_size", percent)).select("u", "v").distinct()
    links = staged(_confirmed(tried, sets, percent), "near-links")
    found = connected_components(links)

    # What the stars can't tell: pairs of a bucket that lie in different components, neither being its star.
    known = F.coalesce("component", "u")
    placed = shared.where("n > 2").join(found, F.col("u") == F.col("node"), "left").select("bucket", "u", "u_size", "v", known.alias("c"))
    split = placed.groupBy("bucket").agg(F.min("c").alias("least"), F.max("c").alias("most"), F.max(F.when(F.col("u") == F.col("v"), F.col("c"))).alias("star_c"))
    placed = staged(placed.join(split.where("least < most").select("bucket", "star_c"), "bucket"), "near-split")
    rest = _sharing_rare_shingles(placed, sets, percent)
    more = staged(_confirmed(rest, sets, percent), "near-more-links")
    if not more.isEmpty():
        found = connected_components(links.unionByName(more))

    class_of = classes.join(found, F.col("class_id") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "class_id").alias("component")
    )
    component = F.coalesce(F.when(F.col("doc_id").isNotNull(), F.col("component")), F.col("doc_id"))
    return members.join(class_of, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )
