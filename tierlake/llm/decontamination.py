"""Benchmark passages in documents: q-gram counts in diagonal bands, then banded alignment."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.common import batch, map_batches, utf8

# Length of a q-gram in bytes: one 64-bit value.
_Q = 8
_FILTER_BITS = 20
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
# Letter case and the kind of white space make no difference.
_PLAIN = bytes(ord(" ") if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))
_SCHEMA = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64())] + [(c, pa.int64()) for c in ("start", "end", "edits")])


def _grams(data: bytes, q: int = _Q) -> np.ndarray:
    """The value of the q-gram (4 or 8 bytes) that starts at each byte."""
    return np.ndarray((max(0, len(data) - q + 1),), f"<u{q}", data, strides=(1,))


def align(item: bytes, text: bytes, diagonals: int) -> tuple[int, int, int]:
    """The fewest edits that turn ``item`` into a part of ``text``, and that part's start and end.

    Only alignments whose diagonal (text position less item position) stays
    in ``0 .. diagonals - 1`` count.  A cell holds edits and start together.
    """
    edit = np.int64(1) << 32
    width = np.arange(diagonals, dtype=np.int64)
    letters = np.frombuffer(text + b"\0" * (len(item) + diagonals), np.uint8)
    cells = width.copy()
    for i, letter in enumerate(item):
        changed = cells + edit * (letters[i : i + diagonals] != letter)
        changed[:-1] = np.minimum(changed[:-1], cells[1:] + edit)
        cells = np.minimum.accumulate(changed - edit * width) + edit * width
    best = int(cells.argmin())
    edits, start = divmod(int(cells[best]), int(edit))
    return edits, start, min(len(text), best + len(item))


def _in_spaced_word(character: str) -> bool:
    """Whether a character is part of a word in a script that puts spaces between words."""
    return character.isalnum() and not ("\u0e00" <= character <= "\u0eff" or "\u2e80" <= character <= "\ua4cf" or "\uf900" <= character <= "\ufaff")


class ShortItems:
    """Finds items too short for edits: word for word, between word borders."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self._items: dict[int, dict[int, list[tuple[int, bytes]]]] = {}
        for number, text in items:
            text = text.translate(_PLAIN)
            if text.strip():
                size = min(len(text), _Q)
                first = int.from_bytes(text[:size], "little")
                self._items.setdefault(size, {}).setdefault(first, []).append((number, text))

    def find(self, text: bytes) -> list[tuple[int, int, int, int]]:
        """``(item, start, end, 0)`` of the first copy of each item, in bytes."""
        plain, found = text.translate(_PLAIN), {}
        for size, wanted in self._items.items():
            # The first bytes at every place, as one number.
            starts = _grams(plain + b"\0" * (_Q - 1)) & np.uint64((1 << 8 * size) - 1)
            for at in np.flatnonzero(np.isin(starts, np.fromiter(wanted, np.uint64))).tolist():
                for number, item in wanted[int(starts[at])]:
                    end = at + len(item)
                    if number not in found and plain.startswith(item, at) and self._borders(plain, at, end):
                        found[number] = (number, at, end, 0)
        return list(found.values())

    @staticmethod
    def _borders(text: bytes, start: int, end: int) -> bool:
        item = text[start:end].decode("utf-8", "ignore")
        before = text[max(0, start - 4) : start].decode("utf-8", "ignore")[-1:]
        after = text[end : end + 4].decode("utf-8", "ignore")[:1]
        return not (_in_spaced_word(before) and _in_spaced_word(item[:1]) or _in_spaced_word(after) and _in_spaced_word(item[-1:]))


class PassageIndex:
    """Finds near-verbatim copies of a bounded set of passages."""

    def __init__(self, items: list[tuple[int, bytes]], edit_share: float):
        self._items = [(n, text.translate(_PLAIN)) for n, text in items]
        lengths = np.array([len(t) for _, t in self._items], np.int64)
        # An edit spoils at most one of the item's separate q-grams, so this many survive.
        self._edits = np.minimum((lengths * edit_share).astype(np.int64), lengths // _Q - 1)
        self._needed = lengths // _Q - self._edits
        self._short = [_grams(t, 4) for _, t in self._items]
        values = [_grams(t)[::_Q] for _, t in self._items]
        owner = np.repeat(np.arange(len(values)), [len(v) for v in values])
        at = np.concatenate([np.arange(len(v)) * _Q for v in values])
        values = np.concatenate(values)
        order = np.argsort(values, kind="stable")
        self._values, self._owner, self._at = values[order], owner[order], at[order]
        self._maybe = np.zeros(1 << _FILTER_BITS, bool)
        self._maybe[self._slot(self._values)] = True

    @staticmethod
    def _slot(values: np.ndarray) -> np.ndarray:
        return (values * _SPREAD) >> np.uint64(64 - _FILTER_BITS)

    def _regions(self, text: bytes) -> Iterator[tuple[int, int]]:
        """Items, and the first diagonal of each pair of bands that holds enough of their q-grams."""
        grams = _grams(text)
        hits = np.flatnonzero(self._maybe[self._slot(grams)])
        if not len(hits):
            return
        values = grams[hits]
        low, high = np.searchsorted(self._values, values), np.searchsorted(self._values, values, "right")
        times = high - low
        posting = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        item = self._owner[posting]
        diagonal = np.repeat(hits, times) - self._at[posting]
        inside = diagonal >= -self._edits[item]
        item, diagonal = item[inside], diagonal[inside]
        keys, counts = np.unique((item << 40) + diagonal // (self._edits[item] + 1) + 1, return_counts=True)
        # Hits of one copy spread over two neighbouring bands at most.
        together = counts + np.append((keys[1:] == keys[:-1] + 1) * counts[1:], 0)[: len(counts)]
        for key in keys[together >= self._needed[keys >> 40]].tolist():
            yield key >> 40, ((key & ((1 << 40) - 1)) - 1) * int(self._edits[key >> 40] + 1)

    def find(self, text: bytes) -> list[tuple[int, int, int, int]]:
        """``(item, start, end, edits)`` of the closest copy of each item, in bytes."""
        # Room for the diagonals of copies whose first bytes are missing.
        room = int(self._edits.max())
        plain, best = b"\0" * room + text.translate(_PLAIN), {}
        for n, diagonal in self._regions(plain):
            number, item = self._items[n]
            allowed = int(self._edits[n])
            if n in best and best[n][3] == 0:
                continue
            first = max(0, diagonal - allowed)
            diagonals = diagonal + 3 * allowed + 2 - first
            window = plain[first : first + diagonals + len(item)]
            exact = window.find(item)
            if exact >= 0:
                edits, start, end = 0, exact, exact + len(item)
            elif np.isin(self._short[n], _grams(window, 4)).sum() < len(item) - 3 - 4 * allowed:
                continue  # an edit spoils at most four q-grams of length 4
            else:
                edits, start, end = align(item, window, diagonals)
            if edits <= allowed and (n not in best or edits < best[n][3]):
                best[n] = (number, max(0, first + start - room), first + end - room, edits)
        return list(best.values())


def _searcher(items: list[tuple[int, bytes]], edit_share: float, min_bytes: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        long, short = ([x for x in items if (len(x[1]) >= min_bytes) == wanted] for wanted in (True, False))
        indexes = [PassageIndex(long, edit_share)] * bool(long) + [ShortItems(short)] * bool(short)
        for b in batches:
            rows = []
            for doc_id, text in zip(b.column(0).to_pylist(), b.column(1), strict=True):
                text = text.as_py()
                for item, start, end, edits in (x for index in indexes for x in index.find(text)):
                    characters = [len(text[:at].decode("utf-8", "ignore")) for at in (start, end)]
                    rows.append((doc_id, item, *characters, edits))
            yield batch(_SCHEMA, *(zip(*rows, strict=True) if rows else [[]] * 5))

    return search


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    edit_share: float = 0.1,
    min_bytes: int = 24,
    block_bytes: int = 4_000_000,
) -> DataFrame:
    """``(doc_id, item_id, start, end, edits)`` for every benchmark item a document holds.

    An item counts as held if at most ``edit_share`` of its bytes need an
    edit to match a part of the document, letter case and the kind of white
    space aside.  The closest copy is given, in code points.  By the q-gram
    lemma such a copy keeps a number of the item's q-grams on nearly the same
    diagonal; only bands of diagonals with as many are aligned.

    The benchmark goes to the executors in blocks of about ``block_bytes``,
    one pass over the documents for each.  Items under ``min_bytes`` have too
    few q-grams for edits: they count as held word for word only, between word
    borders.  Null and blank items are held by no document.  Documents with null or
    empty texts hold nothing.  Repeated rows are searched one by one.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), utf8(text_col).alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), utf8("text").alias("text"))
    items = items.where(F.length("text") > 0).distinct()
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_bytes)
    found = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if own:
            passages = [(r.item_id, bytes(r.text)) for r in own]
            found.append(
                map_batches(texts, _searcher(passages, edit_share, max(min_bytes, 2 * _Q)), "doc_id long, item_id long, start long, end long, edits long")
            )
    if not found:
        return texts.sparkSession.createDataFrame([], "doc_id long, item_id long, start long, end long, edits long")
    return reduce(DataFrame.unionByName, found)
