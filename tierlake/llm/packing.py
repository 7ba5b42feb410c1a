"""Packing tokenised documents into fixed-length training sequences by hierarchical best fit."""

from __future__ import annotations

import json
import re
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.common import batch, map_batches
from tierlake.workspace import staged

# Bins handed to one task of a merge round; more of them are merged in several groups first.
MERGE_GROUP = 50_000
# Distinct words a Python worker remembers the token ids of.
_REMEMBERED = 500_000
# How byte-level vocabularies cut a text into words.
_WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The vocabulary file writes each byte as a visible character: itself, or one from 256 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_OF = {chr(b): b for b in _VISIBLE} | {
    chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in _VISIBLE)
}


def _packed(ids: list[int]) -> bytes:
    found = array("I", ids)
    if sys.byteorder == "big":
        found.byteswap()
    return found.tobytes()


def _as_bytes(entry: str) -> bytes:
    return bytes(_BYTE_OF[c] for c in entry)


class _TouchesSpace(Exception):
    """A word that can't be encoded on its own."""


class WordTokenizer(dict):
    """Token ids of texts, as little-endian unsigned 32-bit integers.

    Byte-level vocabularies cut a text before every single space between two
    visible characters, so a word there always has the same ids.  They are
    kept by word.  Texts with other white space next to a space are encoded
    whole.  The vocabulary file is one of the ``tokenizers`` library; its byte
    pairs are merged by ``tiktoken``, which gives the same ids several times
    faster.
    """

    def __init__(self, path: str):
        super().__init__()
        model = json.loads(Path(path).read_text(encoding="utf-8"))
        cut = model["pre_tokenizer"]
        if model["normalizer"] or cut["type"] != "ByteLevel" or cut["add_prefix_space"] or not cut["use_regex"]:
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        special = {x["content"]: x["id"] for x in model["added_tokens"]}
        self._special = re.compile("|".join(map(re.escape, special)) or r"(?!)").search
        self._encoding = tiktoken.Encoding(
            "byte-level",
            pat_str=_WORD_PATTERN,
            mergeable_ranks={_as_bytes(k): n for k, n in model["model"]["vocab"].items() if k not in special},
            special_tokens=special,
        )

    def _ids(self, text: str) -> bytes:
        if self._special(text):
            ids = self._encoding.encode(text, allowed_special="all")
        else:
            ids = self._encoding.encode_ordinary(text)
        return _packed(ids)

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _TouchesSpace
        ids = self._ids(" " + word)
        if len(self) < _REMEMBERED and len(word) < 50:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        try:
            if rest and (not first or first[-1].isspace()):
                raise _TouchesSpace
            return b"".join([self._ids(first), *map(self.__getitem__, rest)])
        except _TouchesSpace:
            return self._ids(text)


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker, which keeps its words from task to task."""
    return WordTokenizer(path)


class BestFit:
    """Bins of one capacity; each item goes to the fullest bin that still holds it."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._open: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by free space
        self._free = 0  # bit f is set if a bin with f free exists
        self.bins = 0

    def place(self, length: int) -> tuple[int, int]:
        """The bin and the offset in it for an item."""
        fitting = self._free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = self._open[free].pop()
            if not self._open[free]:
                self._free ^= 1 << free
        else:
            free, number = self._capacity, self.bins
            self.bins += 1
        left = free - length
        if left:
            self._open[left].append(number)
            self._free |= 1 << left
        return number, self._capacity - free


def _packer(tokenizer_path: str, capacity: int, end_id: int, keep_tokens: bool):
    schema = pa.schema(
        [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64())]
        + [("ids_crc32", pa.int64()), ("tokens", pa.binary()), ("bin", pa.int64()), ("offset", pa.int64())]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer_path).encode
        end = _packed([end_id])
        fit = BestFit(capacity)
        base = TaskContext.get().partitionId() << 33
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                b = whole.slice(at, 2000)
                rows = []
                for doc_id, text in zip(b.column(0).to_pylist(), b.column(1), strict=True):
                    ids = encode(text.as_py()) + end
                    n = len(ids) // 4
                    cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                    for piece, (start, stop) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        rows.append((doc_id, piece, start, stop - start, ids[4 * start : 4 * stop]))
                rows.sort(key=lambda r: -r[3])  # longest first packs tightest
                places = [fit.place(r[3]) for r in rows]
                if rows:
                    doc_ids, pieces, starts, lengths, tokens = zip(*rows, strict=True)
                    sums = [crc32(t) for t in tokens]
                    bins, offsets = zip(*((base + n, o) for n, o in places), strict=True)
                    yield batch(
                        schema, doc_ids, pieces, starts, lengths, sums,
                        tokens if keep_tokens else pa.nulls(len(rows), pa.binary()), bins, offsets,
                    )

    return pack


def _merger(capacity: int):
    schema = pa.schema([("bin", pa.int64()), ("filled", pa.int64()), ("sequence_id", pa.int64()), ("shift", pa.int64())])

    def merge(table: pa.Table) -> pa.Table:
        order = np.lexsort((table["bin"].to_numpy(), -table["filled"].to_numpy()))
        bins, filled = table["bin"].to_numpy()[order], table["filled"].to_numpy()[order]
        fit, first = BestFit(capacity), {}
        targets, shifts = [], []
        for number, length in zip(bins.tolist(), filled.tolist(), strict=True):
            to, shift = fit.place(length)
            targets.append(first.setdefault(to, number))  # a merged bin keeps its first part's number
            shifts.append(shift)
        return pa.table([bins, filled, targets, shifts], schema=schema)

    return merge


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 1024,
    end_id: int = 2,
    keep_tokens: bool = True,
) -> DataFrame:
    """Cut tokenised documents into pieces and place each in a sequence of ``capacity`` tokens.

    A document is its token ids and ``end_id``; one longer than ``capacity``
    is cut so that only its first piece is shorter.  Every input partition
    packs its own pieces by best fit.  Underfull sequences are then merged as
    items of repeated best-fit rounds, in groups of bounded size, until a
    round saves less than a hundredth.

    Returns ``doc_id, piece, start, length, ids_crc32, tokens, sequence_id,
    offset``; ``tokens`` are little-endian unsigned 32-bit ids, null without
    ``keep_tokens``.  A null or empty text is the end token alone; repeated
    rows are packed as often as they occur.  ``tokenizer_path`` names a
    byte-level vocabulary file that every executor can open.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    pieces = staged(
        map_batches(
            texts,
            _packer(tokenizer_path, capacity, end_id, keep_tokens),
            "doc_id long, piece int, start long, length long, ids_crc32 long, tokens binary, bin long, offset long",
        ),
        "packed-pieces",
    )
    filled = pieces.groupBy("bin").agg(F.sum("length").alias("filled"))
    open_bins = staged(filled.where(F.col("filled") < capacity), "open-sequences")
    moves = open_bins.select("bin", F.col("bin").alias("sequence_id"), F.lit(0).cast("long").alias("shift"))
    left, turn = open_bins.count(), 0
    while left > 1:
        groups = -(-left // MERGE_GROUP)
        keyed = open_bins.withColumn("group", F.pmod(F.xxhash64("bin", F.lit(turn)), F.lit(groups)))
        merged = staged(
            keyed.groupBy("group").applyInArrow(
                _merger(capacity), "bin long, filled long, sequence_id long, shift long"
            ),
            "merged-sequences",
        )
        to = merged.select(F.col("bin").alias("sequence_id"), F.col("sequence_id").alias("next"), F.col("shift").alias("more"))
        moves = staged(
            moves.join(to, "sequence_id", "left").select(
                "bin",
                F.coalesce("next", "sequence_id").alias("sequence_id"),
                (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift"),
            ),
            "sequence-moves",
        )
        open_bins = staged(
            merged.groupBy(F.col("sequence_id").alias("bin"))
            .agg(F.sum("filled").alias("filled"))
            .where(F.col("filled") < capacity),
            "open-sequences",
        )
        before, left, turn = left, open_bins.count(), turn + 1
        if groups == 1 or left > 0.99 * before:
            break
    return pieces.join(moves, "bin", "left").select(
        "doc_id", "piece", "start", "length", "ids_crc32", "tokens",
        F.coalesce("sequence_id", "bin").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )
