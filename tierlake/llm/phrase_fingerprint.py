"""Document fingerprints from the phrases of a Lempel-Ziv parse."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlake.llm.common import batch, map_batches
from tierlake.llm.minhash import hashed, signature
from tierlake.workspace import staged

SLOTS = 128
# Symbols of the parse: words; longer strings count as several.
_SYMBOLS = re.compile(r"[^\x20\x09-\x0D]{1,24}").findall
_LAST_SPACE = re.compile(r"[\x20\x09-\x0D][^\x20\x09-\x0D]*\Z")


class PhraseParse:
    """A Lempel-Ziv (1978) parse: each new phrase is a known phrase and one more word."""

    def __init__(self, phrases: set[str] | None = None, current: str = ""):
        self.phrases = phrases if phrases is not None else set()
        self._current = current

    def copy(self) -> PhraseParse:
        return PhraseParse(self.phrases.copy(), self._current)

    def read(self, text: str) -> PhraseParse:
        """Go on with more text, which must start at the start of a word."""
        known, add, current = self.phrases, self.phrases.add, self._current
        for symbol in _SYMBOLS(text.lower()):
            current = f"{current} {symbol}"
            if current not in known:
                add(current)
                current = ""
        self._current = current
        return self

    def fingerprint(self) -> bytes:
        """Minimum hashes of the phrase set, 16 bits each; no phrases give all ones."""
        return (signature(hashed([*self.phrases]), SLOTS) & np.uint64(0xFFFF)).astype("<u2").tobytes()


def likeness(one: bytes, other: bytes) -> float:
    """Estimated share of phrases two documents have in common, from 0 to 1."""
    return float((np.frombuffer(one, "<u2") == np.frombuffer(other, "<u2")).mean())


def with_end_replaced(text: str, following: str) -> tuple[str, int]:
    """``text`` with its last third replaced by as much of the start of ``following``, and where that begins."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third], len(text) - third


def _both(text: str, following: str) -> tuple[str, bytes, bytes]:
    """The edited text's digest, and the fingerprints of the text and of the edited text."""
    edited, cut = with_end_replaced(text, following)
    space = _LAST_SPACE.search(text, max(0, cut - 10_000), cut)
    shared = space.start() if space else 0
    own = PhraseParse().read(text[:shared])
    other = own.copy()
    return (
        sha256(edited.encode()).hexdigest(),
        own.read(text[shared:]).fingerprint(),
        other.read(edited[shared:]).fingerprint(),
    )


_RESULT = [("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string())]
_RESULT += [("fingerprint", pa.binary()), ("edited_fingerprint", pa.binary()), ("near_edited", pa.float64()), ("near_next", pa.float64())]
_RESULT_SQL = "doc_id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"
_BORDER = [("part", pa.int64()), ("side", pa.string()), ("text", pa.string())]


def _compare_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document with the next of its partition; the border documents come out with their texts."""
    schema, part = pa.schema(_RESULT + _BORDER), TaskContext.get().partitionId()
    previous = None
    for whole in batches:
        for at in range(0, whole.num_rows, 1000):
            b, rows = whole.slice(at, 1000), []
            for doc_id, text in zip(b.column(0).to_pylist(), b.column(1), strict=True):
                text = text.as_py()
                if previous is None:
                    rows.append((doc_id, *[None] * 6, part, "first", text))
                    previous = (doc_id, text, None)
                    continue
                before, before_text, _ = previous
                digest, own, edited = _both(before_text, text)
                if previous[2] is not None:
                    rows.append((*previous[2][:6], likeness(previous[2][3], own), None, None, None))
                previous = (doc_id, text, (before, len(before_text), digest, own, edited, likeness(own, edited)))
            if rows:
                yield batch(schema, *zip(*rows, strict=True))
    if previous is not None:
        doc_id, text, waiting = previous
        rows = [(doc_id, *[None] * 6, part, "last", text)]
        if waiting is not None:
            rows.append((*waiting, likeness(waiting[3], PhraseParse().read(text).fingerprint()), None, None, None))
        yield batch(schema, *zip(*rows, strict=True))


def _compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(_RESULT)
    for b in batches:
        for doc_id, text, following in zip(*(c.to_pylist() for c in b.columns), strict=True):
            digest, own, edited = _both(text, following)
            near_next = likeness(own, PhraseParse().read(following).fingerprint())
            yield batch(schema, [doc_id], [len(text)], [digest], [own], [edited], [likeness(own, edited)], [near_next])


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document, and show how far an edit and another document move it.

    Each document is compared with itself after an edit (the last third
    replaced by the start of the next document, by descending id; after the
    last comes the first) and with that next document.  Returns ``doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``.

    Texts are sorted once, by ranges of ids; each task compares the run it
    holds, and the documents at the borders are compared afterwards.  A null
    text is empty; two empty texts are alike.  Rows that repeat an id follow
    each other by text; null ids come last.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    order = [F.col("doc_id").desc_nulls_last(), F.xxhash64("text"), F.col("text")]
    runs = texts.repartitionByRange(*order[:2]).sortWithinPartitions(*order)
    found = staged(
        map_batches(runs, _compare_run, _RESULT_SQL + ", part long, side string, text string"), "phrase-fingerprints"
    )
    first = found.where("side = 'first'").select(F.col("part").alias("next_part"), F.col("text").alias("following"))
    # One number for each partition; the last is followed by the first.
    parts = found.where("side = 'first'").select("part")
    after = Window.orderBy("part")
    parts = parts.select("part", F.coalesce(F.lead("part").over(after), F.first("part").over(after)).alias("next_part"))
    borders = (
        found.where("side = 'last'")
        .select("part", "doc_id", "text")
        .join(parts, "part")
        .join(first, "next_part")
        .select("doc_id", "text", "following")
    )
    results = [name for name, _ in _RESULT]
    return found.where("side is null").select(results).unionByName(map_batches(borders, _compare_pairs, _RESULT_SQL))
