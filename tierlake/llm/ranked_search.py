"""Ranked lexical search that scores equal bags of words once."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlake.llm.common import batch, map_batches, utf8
from tierlake.workspace import staged

# Items searched at once, and the distinct terms they may have; more are searched in several blocks.
_BLOCK_ITEMS, _BLOCK_TERMS = 1000, 200_000
# Documents whose terms, and classes whose scores, a task holds at once.
_ROWS = 500
#: Letters and digits, with A-Z lower-cased, and all bytes of non-ASCII characters; the rest separates terms.
_TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
# Stand for the number of documents and of terms among the counts by term.
_DOCUMENTS, _TERMS = -1, -2


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return text.translate(_TERM_BYTES).split()


def _bag_builder(vocabulary: dict[bytes, int]):
    """Each document's length, and how often it has each term of the vocabulary."""
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("digest", pa.int64()), ("bag", pa.binary())])
    other = len(vocabulary)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _ROWS):
                b = whole.slice(at, _ROWS)
                found = []
                for row, text in enumerate(b.column(1)):
                    own = terms(text.as_py())
                    numbers = np.fromiter(map(vocabulary.get, own, repeat(other)), np.int64, len(own))
                    found.append((len(own), numbers[numbers < other] + (row << 32)))
                cells, times = np.unique(np.concatenate([f[1] for f in found]), return_counts=True)
                pairs = np.column_stack([cells & 0xFFFFFFFF, times]).astype("<u4")
                cuts = np.searchsorted(cells >> 32, np.arange(b.num_rows + 1))
                bags = [pairs[a:z].tobytes() for a, z in zip(cuts, cuts[1:], strict=False)]
                digests = np.array([xxhash.xxh3_64_intdigest(x) for x in bags], np.uint64).view(np.int64)
                result = batch(schema, b.column(0), [f[0] for f in found], digests, bags)
                yield result.filter(pa.array([f[0] > 0 for f in found]))

    return build


def _entries(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and count of every entry of some bags."""
    found = [x.as_py() for x in bags]
    pairs = np.frombuffer(b"".join(found), "<u4").reshape(-1, 2).astype(np.int64)
    return np.repeat(np.arange(len(found)), [len(x) // 8 for x in found]), pairs[:, 0], pairs[:, 1]


def _counter(size: int):
    """In how many of a task's documents each term is, their number and their length."""
    schema = pa.schema([("term", pa.int64()), ("docs", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, length = np.zeros(size, np.int64), 0, 0
        for b in batches:
            held += np.bincount(_entries(b.column(1))[1], minlength=size)
            rows, length = rows + b.num_rows, length + int(b.column(0).to_numpy().sum())
        present = np.flatnonzero(held)
        yield batch(schema, [_DOCUMENTS, _TERMS, *present], [rows, length, *held[present]])

    return count


def _best(item: np.ndarray, score: np.ndarray, doc_id: np.ndarray, top: int) -> np.ndarray:
    """The places of the ``top`` best rows of each item; the smaller id wins a tie."""
    order = np.lexsort((doc_id, -score, item))
    starts = np.flatnonzero(np.diff(item[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return order[place < top]


def _scorer(queries: list[dict[int, int]], weights: np.ndarray, top: int):
    """The best documents of each item among a task's classes."""
    schema = pa.schema([("item", pa.int32()), ("score", pa.int64()), ("doc_id", pa.int64())])
    asked = sorted((term, item, times) for item, query in enumerate(queries) for term, times in query.items())
    term_of, item_of, times_of = (np.array(x, np.int64) for x in zip(*asked, strict=True))
    starts = np.searchsorted(term_of, np.arange(len(weights) + 1))

    def scores(m: np.ndarray, bags: pa.Array) -> np.ndarray:
        """A row for each bag, a column for each item."""
        row, term, tf = _entries(bags)
        gain = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * m[row]))
        uses = starts[term + 1] - starts[term]
        entry = np.repeat(np.arange(len(term)), uses)
        use = np.arange(len(entry)) + np.repeat(starts[term] - np.cumsum(uses) + uses, uses)
        total = np.zeros((len(m), len(queries)), np.int64)
        np.add.at(total.ravel(), row[entry] * len(queries) + item_of[use], gain[entry] * times_of[use])
        return total

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, least = np.zeros((3, 0), np.int64), np.ones(len(queries), np.int64)
        for whole in batches:
            for at in range(0, whole.num_rows, _ROWS):
                m, bags, members = whole.slice(at, _ROWS).columns
                total = scores(m.to_numpy(), bags)
                of, item = np.nonzero(total >= least)
                firsts = np.array([x[0].as_py() for x in members])
                # A class behind as many others as are wanted has no member among the best.
                chosen = _best(item, total[of, item], firsts[of], top)
                of, item = of[chosen], item[chosen]
                sizes = np.array([len(x) for x in members])[of]
                docs = [members[int(x)].values.to_numpy() for x in of]
                more = np.stack([np.repeat(item, sizes), np.repeat(total[of, item], sizes), np.concatenate([*docs, np.zeros(0, np.int64)])])
                held = np.concatenate([held, more.astype(np.int64)], axis=1)
                held = held[:, _best(*held, top)]
                full = np.flatnonzero(np.bincount(held[0], minlength=len(queries)) == top)
                last = np.searchsorted(held[0], full, side="right") - 1
                least[full] = held[1, last]
        yield batch(schema, *held)

    return score


def _blocks(items: DataFrame) -> Iterator[tuple[list, list[dict[int, int]], dict[bytes, int]]]:
    """Ids of some items, how often each has its terms, and the number of each term."""
    ids, queries, vocabulary = [], [], {}
    for r in items.toLocalIterator():
        query: dict[int, int] = {}
        for term in terms(bytes(r.text)):
            number = vocabulary.setdefault(term, len(vocabulary))
            query[number] = query.get(number, 0) + 1
        if query:
            ids.append(r.item_id)
            queries.append(query)
        if len(ids) == _BLOCK_ITEMS or len(vocabulary) > _BLOCK_TERMS:
            yield ids, queries, vocabulary
            ids, queries, vocabulary = [], [], {}
    if ids:
        yield ids, queries, vocabulary


def search(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    top: int = 20,
) -> DataFrame:
    """The ``top`` documents for each item: ``item_id, rank, doc_id, score``.

    Terms are runs of letters, digits and non-ASCII characters; only A-Z are
    lower-cased.  A term counts by its rarity, and more the more often a
    document has it, less so in long documents; all in whole numbers, so
    results don't depend on the order of work.  Ranks start at 1; of equal
    scores the smaller id comes first; documents without a term of the item
    are not listed.

    Only the items' terms are kept of a document.  Documents with the same
    counts of them and the same length class are scored as one, and no more
    than ``top`` members of such a class are looked at.  Items are searched in
    blocks of bounded size, each against all documents.

    Null or term-less texts, of documents and items, match nothing.  Documents
    without an id count in the statistics but are not listed.  Repeated
    documents are ranked one by one.  Items equal in id and text are answered
    once; those equal in their id alone are answered each.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), utf8(text_col).alias("text"))
    items = items.select(F.col(item_id_col).cast("long").alias("item_id"), utf8(item_text_col).alias("text")).distinct()
    result = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for ids, queries, vocabulary in _blocks(items):
        bags = staged(map_batches(texts, _bag_builder(vocabulary), "doc_id long, n long, digest long, bag binary"), "search-bags")
        counts = map_batches(bags.select("n", "bag"), _counter(len(vocabulary)), "term long, docs long")
        counts = {r.term: r.docs for r in counts.groupBy("term").agg(F.sum("docs").alias("docs")).collect()}
        documents, length = counts.get(_DOCUMENTS, 0), counts.get(_TERMS, 0)
        if not length:
            break
        weights = np.array(
            [math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(n, 0) + 1))) for n in range(len(vocabulary))], np.int64
        )

        # The hash groups equal bags quickly; the bag itself in the key tells unequal ones apart.
        alike = "digest", "m", "bag"
        listed = bags.where("doc_id is not null and length(bag) > 0").withColumn("m", F.expr(f"75 + (25 * n * {documents}L) div {length}L"))
        place = F.row_number().over(Window.partitionBy(*alike).orderBy("doc_id"))
        classes = listed.select(*alike, "doc_id", place.alias("place")).where(F.col("place") <= top)
        classes = classes.groupBy(*alike).agg(F.sort_array(F.collect_list("doc_id")).alias("members"))
        best = map_batches(classes.select("m", "bag", "members"), _scorer(queries, weights, top), "item int, score long, doc_id long")

        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
        best = best.select("item", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= top)
        item_ids = spark.createDataFrame(list(enumerate(ids)), "item int, item_id long")
        result = result.unionByName(staged(best.join(item_ids, "item").select("item_id", "rank", "doc_id", "score"), "search-results"))
    return result
