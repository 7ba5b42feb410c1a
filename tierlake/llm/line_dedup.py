"""Repeated runs of lines, found with a suffix array over line ids and removed after their first copy."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlake.llm.common import map_batches
from tierlake.workspace import staged

# A word ends at ASCII white space.
_WORD = r"[^\x20\x09-\x0D]+"


def _suffix_ranks(lines: DataFrame, longest: int) -> tuple[DataFrame, int]:
    """Rank suffixes of line sequences by their first 1, 2, 4, ... lines (prefix doubling).

    ``lines`` has runs ``(doc, run)`` of lines numbered ``i`` with an id ``r0``.
    Adds ``r1, r2, ...``: the place of the suffix at ``i`` among all suffixes
    sorted by their first ``2**k`` lines, equal for equal lines.  Null where
    the run ends before, or where no other suffix starts with these lines.
    """
    level = 0
    while 2 ** (level + 1) <= longest:
        here = Window.partitionBy("doc", "run").orderBy("i")
        pairs = lines.withColumn("then", F.lead(f"r{level}", 2**level).over(here))
        counted = pairs.groupBy(f"r{level}", "then").count().where(F.col("count") > 1).dropna()
        ranked = staged(
            counted.orderBy(f"r{level}", "then").select(
                F.col(f"r{level}").alias("a"), F.col("then").alias("b"), F.monotonically_increasing_id().alias(f"r{level + 1}")
            ),
            "suffix-ranks",
        )
        if ranked.isEmpty():
            break
        lines = staged(
            pairs.join(ranked, (F.col(f"r{level}") == F.col("a")) & (F.col("then") == F.col("b")), "left").drop("a", "b", "then"),
            "suffix-array",
        )
        level += 1
    return lines, level


def repeated_lines(docs: DataFrame, id_col: str, text_col: str, min_words: int) -> DataFrame:
    """``(doc, lines)``: for each document the numbers of its lines that repeat an earlier passage.

    ``doc`` is ``xxhash64(id, text)``.  See :func:`remove_repeated_lines`.
    """
    numbered = F.filter(
        F.transform(F.split(F.col(text_col), "\n"), lambda x, n: F.struct(n.alias("n"), x.alias("line"))),
        lambda x: x["line"].rlike(_WORD),
    )
    lines = staged(
        docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(id_col, text_col).alias("doc"), F.posexplode(numbered).alias("i", "x"))
        .select(
            "doc_id", "doc", "i", "x.n", F.xxhash64("x.line").alias("r0"),
            F.regexp_count("x.line", F.lit(_WORD)).alias("words"),
        ),
        "lines",
    )
    common = lines.groupBy("r0").count().where("count > 1").select("r0")
    # Runs of neighbouring lines that all occur elsewhere too, and hold enough words.
    in_doc = Window.partitionBy("doc").orderBy("i")
    runs = (
        lines.join(common, "r0", "left_semi")
        .dropDuplicates(["doc", "i"])
        .withColumn("run", F.col("i") - F.row_number().over(in_doc))
        .withColumn("total", F.sum("words").over(Window.partitionBy("doc", "run")))
        .where(F.col("total") >= min_words)
        .drop("total")
    )
    ranks, levels = _suffix_ranks(staged(runs, "repeated-line-runs"), min_words)

    # The shortest passages with enough words that start, or end, at each line.
    # Together they cover every longer repeated passage.
    in_run = Window.partitionBy("doc", "run").orderBy("i")
    sums = ranks.withColumn("upto", F.sum("words").over(in_run)).withColumn("before", F.col("upto") - F.col("words"))
    ahead = Window.partitionBy("doc", "run").orderBy("before").rangeBetween(0, min_words - 1)
    back = Window.partitionBy("doc", "run").orderBy("upto").rangeBetween(1 - min_words, 0)

    def passages(frame, start):
        found = sums.select("doc_id", "doc", "i", F.count("*").over(frame).alias("size"), F.sum("words").over(frame).alias("held"))
        return found.where(F.col("held") >= min_words).select("doc_id", "doc", start.alias("start"), "size")

    every = passages(ahead, F.col("i")).unionByName(passages(back, F.col("i") - F.col("size") + 1)).distinct()
    # Two overlapping blocks of 2**k lines name a passage: suffixes equal in both
    # form one interval of the suffix array with that common prefix.
    level = F.floor(F.log2("size")).cast("int")
    every = every.where(level <= levels).withColumn("level", level).withColumn("second", F.expr("start + size - shiftleft(1, level)"))
    rank = ranks.select("doc", "i", F.array(*(f"r{k}" for k in range(levels + 1))).alias("ranks"))
    named = (
        every.join(rank.select("doc", F.col("i").alias("start"), F.col("ranks").alias("a")), ["doc", "start"])
        .join(rank.select("doc", F.col("i").alias("second"), F.col("ranks").alias("b")), ["doc", "second"])
        .select("doc_id", "doc", "start", "size", F.get("a", F.col("level")).alias("a"), F.get("b", F.col("level")).alias("b"))
        .dropna(subset=["a", "b"])
    )
    named = staged(named, "passages")
    place = F.struct("doc_id", "doc", "start")
    intervals = named.groupBy("size", "a", "b").agg(F.min(place).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    later = named.join(intervals, ["size", "a", "b"]).where(
        (F.col("doc") != F.col("first.doc")) | (F.col("start") >= F.col("first.start") + F.col("size"))
    )
    gone = later.select("doc", F.explode(F.expr("sequence(start, start + size - 1)")).alias("i")).distinct()
    return gone.join(ranks.select("doc", "i", "n"), ["doc", "i"]).groupBy("doc").agg(F.collect_list("n").alias("lines"))


def _remover(text_col: str):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts, counts = [], []
            for text, lines in zip(b.column(text_col).to_pylist(), b.column("removed_lines").to_pylist(), strict=True):
                if lines:
                    gone = set(lines)
                    text = "\n".join(x for n, x in enumerate(text.split("\n")) if n not in gone)
                texts.append(text)
                counts.append(len(lines or ()))
            at = b.schema.get_field_index(text_col)
            columns = [*b.columns[:-1], pa.array(counts, pa.int32())]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=b.schema.names)

    return remove


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 40) -> DataFrame:
    """The documents without passages that an earlier document or line already has.

    A passage is a run of whole lines with at least ``min_words`` words in all
    (blank lines aside).  Its first copy, by id and line, stays; the lines of
    all later copies go.  Shorter repeated runs stay.  ``removed_lines`` says
    how many lines a document lost; one that only repeats others ends up
    empty, and its row stays.  All other columns pass through.

    Null and empty texts stay as they are.  Rows equal in id and text count
    as one document: they keep or lose the same lines.
    """
    key = "__document"
    gone = repeated_lines(docs, id_col, text_col, min_words).select(F.col("doc").alias(key), F.col("lines").alias("removed_lines"))
    kept = [c for c in docs.columns if c != "removed_lines"]
    joined = docs.select(*kept, F.xxhash64(id_col, text_col).alias(key)).join(gone, key, "left").select(*kept, "removed_lines")
    schema = joined.withColumn("removed_lines", F.lit(None).cast("int")).schema
    return map_batches(joined, _remover(text_col), schema)
