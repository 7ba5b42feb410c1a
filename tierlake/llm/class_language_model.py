"""A class-based bigram language model with classes from exchange clustering.

The probability of a word is that of its class after the previous word's
class, times that of the word in its class.  Word counts and classes cover
the whole training text; every task only ever holds the words of its own
block of documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.common import batch, map_batches, utf8
from tierlake.llm.minhash import hashed, words
from tierlake.sources.catalog import quote_literal
from tierlake.workspace import new_run_dir, shuffle_files_freed, staged

CLASSES = 32
# Words that exchange clustering starts with: the most frequent ones.
CORE_WORDS = 1000
# Exchange over all words ends when a smaller share of them moves, or after so many rounds.
FEW_MOVES, ROUNDS = 0.01, 10
# Words with no more occurrences tell their neighbours only that they are rare.
RARE = 1
# Text of one block, whose vocabulary a task holds.
_BLOCK_TOKENS = 4_000_000
# Words are dealt by ranges of their hashes: one for so much text, but at least so many.
_RANGE_TOKENS, _LEAST_RANGES = 1_000_000, 24
#: Stands for the end of a text among word hashes; also before its first word.
_END = np.uint64(0)


def _tokens(text: bytes) -> np.ndarray:
    found = np.empty(0, np.uint64) if not text else hashed(words(text))
    return np.append(found, _END)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of this task's words, in parts of bounded size."""
    schema, counts = pa.schema([("word", pa.int64()), ("n", pa.int64())]), Counter()

    def flushed() -> pa.RecordBatch:
        found = batch(schema, hashed(list(counts)).view(np.int64), list(counts.values()))
        counts.clear()
        return found

    for b in batches:
        for text in b.column(0):
            counts.update(words(text.as_py()))
            if len(counts) > 500_000:
                yield flushed()
    yield flushed()


def _numbered(tokens: np.ndarray, core: np.ndarray) -> np.ndarray:
    """The place of each token in the sorted ``core``, or its length for others."""
    at = np.minimum(np.searchsorted(core, tokens), len(core) - 1)
    return np.where(core[at] == tokens, at, len(core))


def _core_pairs(core: np.ndarray):
    """Counts of neighbouring core words; all others count as one word."""
    schema, size = pa.schema([("pair", pa.int64()), ("n", pa.int64())]), len(core) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for b in batches:
            for at in range(0, b.num_rows, 500):
                ids = _numbered(np.concatenate([[_END], *(_tokens(t.as_py()) for t in b.column(0)[at : at + 500])]), core)
                total += np.bincount(ids[:-1] * size + ids[1:], minlength=size * size)
        pairs = np.flatnonzero(total)
        yield batch(schema, pairs, total[pairs])

    return count


def exchange_classes(pairs: np.ndarray, classes: int, rounds: int = 10) -> np.ndarray:
    """Cluster words so that the classes of neighbours tell most about each other.

    ``pairs[v, w]`` counts ``w`` after ``v``.  Every word in turn moves to the
    class that raises the likelihood of a class bigram model most, until no
    word moves.  The most frequent words start in classes of their own.
    """
    size = len(pairs)
    order = np.argsort(-pairs.sum(axis=0), kind="stable")
    own = np.full(size, classes - 1)
    own[order[: classes - 1]] = np.arange(min(size, classes - 1))
    member = np.eye(classes)[own]
    between = member.T @ pairs @ member

    def plogp(x):
        return x * np.log(np.maximum(x, 1))

    for _ in range(rounds):
        moved = 0
        for w in order:
            after, before, same = pairs[w] @ member, pairs[:, w] @ member, pairs[w, w]
            old = own[w]
            after[old] -= same
            before[old] -= same
            between[old] -= after
            between[:, old] -= before
            between[old, old] -= same
            rows, columns = between.sum(axis=1), between.sum(axis=0)
            # The gain of each class, from the counts that change if the word joins it.
            gain = plogp(between + after).sum(axis=1) - plogp(between).sum(axis=1)
            gain += plogp(between + before[:, None]).sum(axis=0) - plogp(between).sum(axis=0)
            corner = np.diagonal(between)
            gain += plogp(corner + after + before + same) + plogp(corner) - plogp(corner + after) - plogp(corner + before)
            gain -= plogp(rows + after.sum() + same) - plogp(rows) + plogp(columns + before.sum() + same) - plogp(columns)
            new = int(gain.argmax())
            if gain[new] <= gain[old] + 1e-9:
                new = old
            between[new] += after
            between[:, new] += before
            between[new, new] += same
            if new != old:
                member[w] = np.eye(classes)[new]
                own[w] = new
                moved += 1
        if not moved:
            break
    return own


_BLOCKS = pa.schema([("block", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("tokens", pa.binary())])
# Words of one block and range of hashes, with what the block's text says of them.  ``words`` are
# their hashes, later their places among all words of the range.  Numbers are compressed.
_SEEN = pa.schema(
    [("range", pa.int64()), ("block", pa.int64()), ("words", pa.binary()), ("own", pa.binary())]
    + [("lengths", pa.binary()), ("slots", pa.binary()), ("times", pa.binary())]
)
_SEEN_SQL = "range long, block long, words binary, own binary, lengths binary, slots binary, times binary"
# Place, class and count in the whole text of the same words in the same order.
_CLASSED = pa.schema(
    [("block", pa.int64()), ("range", pa.int64()), ("words", pa.binary())]
    + [("own", pa.binary()), ("counts", pa.binary()), ("sums", pa.list_(pa.int64()))]
)
_CLASSED_SQL = "block long, range long, words binary, own binary, counts binary, sums array<long>"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the text into blocks: documents as numbers of the block's words, and a row with those words."""

    def close(block: int, docs: list[tuple]) -> Iterator[pa.RecordBatch]:
        vocabulary, ids = np.unique(np.concatenate([d[2] for d in docs]), return_inverse=True)
        yield batch(_BLOCKS, [block], [None], [None], [vocabulary.tobytes()])
        ids, at = ids.astype("<u4"), 0
        for n in range(0, len(docs), 1000):
            part, rows = docs[n : n + 1000], []
            for _, _, found in part:
                rows.append(ids[at : at + len(found)].tobytes())
                at += len(found)
            yield batch(_BLOCKS, [block] * len(part), [d[0] for d in part], [d[1] for d in part], rows)

    block, docs, held = TaskContext.get().partitionId() << 32, [], 0
    for b in batches:
        for doc_id, held_out, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2), strict=True):
            docs.append((doc_id, bool(held_out), _tokens(text.as_py())))
            held += len(docs[-1][2])
            if held >= _BLOCK_TOKENS:
                yield from close(block, docs)
                block, docs, held = block + 1, [], 0
    if docs:
        yield from close(block, docs)


def _joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _squeezed(values: np.ndarray, kind: str) -> bytes:
    raw = values.astype(kind).tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def _unsqueezed(column: pa.ChunkedArray, kind: str) -> list[np.ndarray]:
    """The numbers of each row of a column of squeezed ones."""
    return [
        np.frombuffer(pa.decompress(x[8:], int.from_bytes(x[:8], "little"), "zstd", asbytes=True), kind) for x in column.to_pylist()
    ]


def _steps(ascending: np.ndarray) -> bytes:
    """Ascending numbers by the steps between them, which are small."""
    return _squeezed(np.diff(ascending, prepend=ascending.dtype.type(0)), "<u8")


@contextmanager
def _own_database(spark: SparkSession) -> Iterator[str]:
    """A new database in the session's shared folder.  Its tables and their files last as long as the context."""
    path = new_run_dir(spark, "text-model")
    name = path.rpartition("/")[2].replace("-", "_")
    spark.sql(f"CREATE DATABASE {name} LOCATION {quote_literal(path)}")
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")


def _stored_by_block(blocks: DataFrame, table: str) -> DataFrame:
    """Write blocks so that their rows lie together: no round has to shuffle the text again."""
    spark = blocks.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks.write.bucketBy(buckets, "block").option("compression", "zstd").saveAsTable(table)
    return spark.table(table)


def _stored_classes(classed: DataFrame, table: str) -> DataFrame:
    spark = classed.sparkSession
    spark.sql(f"CREATE TABLE {table} ({_CLASSED_SQL}) USING parquet")
    with shuffle_files_freed(spark):
        classed.write.insertInto(table)
    return spark.table(table)


def _neighbours(block: int, words: np.ndarray, names: np.ndarray, own: np.ndarray, shown: np.ndarray, ids: np.ndarray, classes: int, ranges: int) -> pa.Table:
    """How often each class stands before and after each word of a block, by range of word hashes.

    ``names`` tell words apart within their range.  ``own`` has the class of each word, ``shown`` the one its neighbours see.
    ``ids`` are the training texts one after another.  What follows the last
    one is the first, so all counts add up to the same however text is dealt.
    """
    width, context = 2 * (classes + 1), shown[ids].astype(np.int64)
    row = ids.astype(np.int64) * width
    cells = np.concatenate([row + np.roll(context, 1), row + classes + 1 + np.roll(context, -1)])
    found, times = np.unique(cells, return_counts=True)
    row, slots = np.divmod(found, width)
    lengths = np.bincount(row, minlength=len(words))
    starts = np.arange(ranges, dtype=np.uint64) * np.uint64(2**64 // ranges)
    cuts = np.append(np.searchsorted(words, starts), len(words))
    ends = np.append(0, np.cumsum(lengths))[cuts]
    rows = [
        (n, block, _steps(names[a:b]), _squeezed(own[a:b], "<u2"), _squeezed(lengths[a:b], "<u2"),
         _squeezed(slots[ends[n] : ends[n + 1]], "<u2"), _squeezed(times[ends[n] : ends[n + 1]], "<u4"))
        for n, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b
    ]
    return pa.Table.from_batches([batch(_SEEN, *zip(*rows, strict=True))])


def _block_text(docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The words of a block, and its training texts one after another."""
    return (
        _joined(docs.filter(docs["held_out"].is_null())["tokens"], "<u8"),
        _joined(docs.filter(pc.equal(docs["held_out"], False))["tokens"], "<u4"),
    )


def _first_neighbours(core: np.ndarray, core_class: np.ndarray, classes: int, ranges: int):
    """Neighbours by the classes of core words; other words have no class yet."""

    def count(docs: pa.Table) -> pa.Table:
        words, ids = _block_text(docs)
        own = np.append(core_class, classes)[_numbered(words, core)].astype("<u2")
        return _neighbours(docs["block"][0].as_py(), words, words, own, own, ids, classes, ranges)

    return count


def _next_neighbours(classes: int, ranges: int):
    """Neighbours by the classes that words have now.

    The class of a rare word comes from the very neighbours that would see it,
    so they see a word without class: else chance sequences confirm themselves.
    """

    def count(docs: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("range")
        words, ids = _block_text(docs)
        names = np.concatenate([np.cumsum(x) for x in _unsqueezed(known["words"], "<u8")])
        own = np.concatenate(_unsqueezed(known["own"], "<u2"))
        shown = np.where(np.concatenate(_unsqueezed(known["counts"], "<i8")) > RARE, own, classes)
        return _neighbours(known["block"][0].as_py(), words, names, own, shown, ids, classes, ranges)

    return count


def _chooser(affinity: np.ndarray, prior: np.ndarray):
    """Move each word to the class whose neighbours are most like its own in the whole text.

    ``prior`` decides where there is little evidence, as for words seen once.
    The first row of a range also has ``sums``: words moved, then words and
    tokens of each class, then how often each class stands around each class.
    """
    width, classes = affinity.shape

    def choose(seen: pa.Table) -> pa.Table:
        named = [np.cumsum(x) for x in _unsqueezed(seen["words"], "<u8")]
        words, at = np.unique(np.concatenate(named), return_inverse=True)
        old = np.empty(len(words), np.int64)
        old[at] = np.concatenate(_unsqueezed(seen["own"], "<u2"))
        row = np.repeat(at, np.concatenate(_unsqueezed(seen["lengths"], "<u2")))
        slots, times = np.concatenate(_unsqueezed(seen["slots"], "<u2")), np.concatenate(_unsqueezed(seen["times"], "<u4"))
        new, counts, around = np.empty(len(words), np.int64), np.empty(len(words), np.int64), np.zeros((width, classes))
        for low in range(0, len(words), 50_000):
            high = min(low + 50_000, len(words))
            part = slice(None) if len(words) <= 50_000 else (row >= low) & (row < high)
            cells = np.bincount((row[part] - low) * width + slots[part], times[part], (high - low) * width).reshape(-1, width)
            counts[low:high] = cells[:, : width // 2].sum(axis=1)
            new[low:high] = (cells @ affinity + prior).argmax(axis=1)
            order = np.argsort(new[low:high], kind="stable")
            present, first = np.unique(new[low:high][order], return_index=True)
            around[:, present] += np.add.reduceat(cells[order], first, axis=0).T
        learnt = counts > 0
        moved = int((new != old)[learnt].sum())
        types, tokens = np.bincount(new[learnt], minlength=classes), np.bincount(new, counts, classes)
        sums = np.concatenate([[moved], types, tokens, around.ravel()]).astype(np.int64)
        rows, low = [], 0
        for block, n, own_words in zip(seen["block"].to_pylist(), seen["range"].to_pylist(), named, strict=True):
            here = at[low : low + len(own_words)]
            low += len(here)
            rows.append((block, n, _steps(here), _squeezed(new[here], "<u2"), _squeezed(counts[here], "<i8"), None if rows else sums))
        return pa.Table.from_batches([batch(_CLASSED, *zip(*rows, strict=True))])

    return choose


def _affinity(around: np.ndarray) -> np.ndarray:
    """How well each class goes with each class before, and after, a word."""
    return np.vstack([np.log((x + 0.1) / (x + 0.1).sum(axis=0)) for x in np.split(around, 2)])


def _exchange_all(blocks: DataFrame, database: str, core: np.ndarray, core_class: np.ndarray, around: np.ndarray, ranges: int):
    """Exchange rounds over all words of the text, until few of them move.

    Each round adds up the classes around every word over all blocks before
    the word chooses; the classes of the round before are deleted then.
    Returns the classed words of each block, how many words
    and tokens each class has, and how often each class follows each other.
    """
    classes = around.shape[1]
    types = np.bincount(core_class, minlength=classes)
    learnt = blocks.where("held_out is null or not held_out").groupBy("block")
    seen = learnt.applyInArrow(_first_neighbours(core, core_class, classes, ranges), _SEEN_SQL)
    for n in range(ROUNDS):
        choose = _chooser(_affinity(around), np.log(types + 0.5))
        known = _stored_classes(seen.groupBy("range").applyInArrow(choose, _CLASSED_SQL), f"{database}.classes_{n}")
        if n:
            blocks.sparkSession.sql(f"DROP TABLE {database}.classes_{n - 1}")
        sums = np.zeros(1 + 2 * classes + around.size)
        for r in known.select(F.posexplode("sums").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n")).collect():
            sums[r["at"]] = r.n
        types, tokens, around = sums[1 : classes + 1], sums[classes + 1 : 2 * classes + 1], sums[2 * classes + 1 :].reshape(around.shape)
        if sums[0] <= FEW_MOVES * types.sum():
            break
        seen = learnt.cogroup(known.drop("sums").groupBy("block")).applyInArrow(_next_neighbours(classes, ranges), _SEEN_SQL)
    return known.select("block", "range", "own", "counts"), types, tokens, around[:classes]


def _measure(classes: int, unseen_after: list[int], total: float):
    """Each document's sums over its words, and how often each class follows each other.

    A word without a count takes the class ``unseen_after`` has for the class before it.
    """
    schema = pa.schema(
        [("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64())]
        + [("base_score", pa.float64()), ("words_score", pa.float64()), ("steps", pa.list_(pa.int32())), ("times", pa.list_(pa.int32()))]
    )

    def measure(docs: pa.Table, vocabulary: pa.Table) -> pa.Table:
        vocabulary = vocabulary.sort_by("range")
        nothing = np.empty(0, np.int64)
        counts = np.concatenate([nothing, *_unsqueezed(vocabulary["counts"], "<i8")])
        own = np.where(counts > 0, np.concatenate([nothing, *_unsqueezed(vocabulary["own"], "<u2")]), -1)
        # The end token is the smallest hash; without training text it has no class either.
        end = max(int(own[0]), 0) if len(own) else 0
        logs, rows = np.log10(counts + 0.5), []
        for doc_id, held_out, tokens in zip(docs["doc_id"].to_pylist(), docs["held_out"].to_pylist(), docs["tokens"], strict=True):
            ids = np.frombuffer(tokens.as_py(), "<u4")
            found = own[ids]
            for at in np.flatnonzero(found < 0).tolist():
                found[at] = unseen_after[found[at - 1] if at else end]
            steps, times = np.unique(np.append(end, found[:-1]) * classes + found, return_counts=True)
            score = float(logs[ids].sum())
            rows.append((doc_id, held_out, len(ids), int((counts[ids] > 0).sum()), score - len(ids) * total, score, steps, times))
        return pa.Table.from_batches([batch(schema, *zip(*rows, strict=True))] if rows else [], schema)

    return measure


def score_text(docs: DataFrame, held_out_col: str, id_col: str = "doc_id", text_col: str = "text", classes: int = CLASSES) -> DataFrame:
    """Score every document under a class-based bigram model of those not held out.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``.  Words are lower-cased (A-Z) and split at ASCII white space; each
    text ends with an end token.  ``base_score`` is the log10 probability by
    smoothed word counts, ``score`` that of the class model.  Exchange
    clustering starts with the most frequent words and goes on over all words,
    each with its neighbours in the whole training text.

    A null or empty text is the end token alone.  A null ``held_out`` counts
    as false.  Without training text all words are unseen.  Repeated rows are
    learnt from, and scored, one by one.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(held_out_col, F.lit(False)).alias("held_out"), utf8(text_col).alias("text")
    )
    learnt = texts.where(~F.col("held_out")).select("text")
    frequent = map_batches(learnt, _word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    core = [r.word for r in staged(frequent.orderBy(F.desc("n"), "word").limit(CORE_WORDS), "first-words").collect()]
    core = np.unique(np.append(np.array(core, np.int64).view(np.uint64), _END))
    size = len(core) + 1
    pairs = np.zeros((size, size))
    counted = map_batches(learnt, _core_pairs(core), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    for r in staged(counted, "first-pairs").toLocalIterator():
        pairs[divmod(r.pair, size)] = r.n
    core_class = exchange_classes(pairs, classes)
    # How often each class, or a word without one, stands before and after the core words of each class.
    member = np.eye(classes)[core_class[:-1]]
    context = np.eye(classes + 1)[np.append(core_class[:-1], classes)]
    around = np.vstack([context.T @ pairs[:, :-1] @ member, context.T @ pairs[:-1].T @ member])

    ranges = max(_LEAST_RANGES, int(pairs.sum()) // _RANGE_TOKENS)
    with _own_database(docs.sparkSession) as database:
        blocks = map_batches(texts, _blocks, "block long, doc_id long, held_out boolean, tokens binary")
        blocks = _stored_by_block(blocks, f"{database}.blocks")
        known, types, seen, then = _exchange_all(blocks, database, core, core_class[:-1], around, ranges)
        total = int(seen.sum())
        base = float(np.log10(total + 0.5 * (types.sum() + 1)))
        # New words are likeliest in classes that often follow and have many words for their tokens.
        unseen_after = ((then + 0.5) * types / np.maximum(seen, 1)).argmax(axis=1).tolist()
        measured = staged(
            blocks.where("held_out is not null").groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
                _measure(classes, unseen_after, base),
                "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, words_score double, steps array<int>, times array<int>",
            ),
            "text-measures",
        )
    follows = np.full(classes * classes, 0.5)
    steps = measured.where("not held_out").select(F.explode(F.arrays_zip("steps", "times")).alias("x"))
    for r in steps.groupBy("x.steps").agg(F.sum("x.times").alias("n")).collect():
        follows[r.steps] += r.n
    follows = follows.reshape(classes, classes)
    emits = seen + 0.5 * (types + 1)  # each class has one unseen word
    logs = np.log10(follows / follows.sum(axis=1, keepdims=True)) - np.log10(np.maximum(emits, 0.5))
    table = F.array(*(F.lit(float(x)) for x in logs.ravel()))
    by_class = F.aggregate(
        F.arrays_zip("steps", "times"), F.lit(0.0), lambda sum_, x: sum_ + x["times"] * F.get(table, x["steps"])
    )
    return measured.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        "base_score", (F.col("words_score") + by_class).alias("score"),
    )
