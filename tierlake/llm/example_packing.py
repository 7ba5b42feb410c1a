"""Packing training examples under several limits at once: vector bin packing by dot products."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.common import batch, map_batches
from tierlake.llm.packing import word_tokenizer

# Pieces a task holds to choose from.
_POOL = 2048
_OUT = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("loss_tokens", pa.int64())]
    + [("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("tokens", pa.binary())]
    + [("sequence_id", pa.int64()), ("offset", pa.int64())]
)
_OUT_SQL = (
    "doc_id long, start long, length long, loss_tokens long, ids_crc32 long, doc_tokens long, tokens binary, "
    "sequence_id long, offset long"
)


class ExamplePool:
    """Pieces of examples that wait for a place in a sequence.

    A piece is ``(example, start, stop)``; the tokens of an example from
    ``learnt_from`` on bear loss.
    """

    def __init__(self, tokens: int, segments: int, loss_tokens: int):
        self._limits = tokens, segments, loss_tokens
        self._pieces: list[tuple] = []
        self._needs = np.zeros((2, _POOL), np.int64)  # tokens, and those that bear loss
        self.tokens = 0

    def __len__(self) -> int:
        return len(self._pieces)

    def add(self, example, start: int, stop: int, learnt_from: int) -> None:
        """Add an example from ``start`` on, cut where it is longer than a sequence."""
        while start < stop:
            end, at = min(start + self._limits[0], stop), len(self._pieces)
            if at == self._needs.shape[1]:
                self._needs = np.concatenate([self._needs, np.zeros_like(self._needs)], axis=1)
            self._needs[:, at] = end - start, end - max(start, min(learnt_from, end))
            self._pieces.append((example, start, end, learnt_from))
            self.tokens += end - start
            start = end

    def _take(self, at: int) -> tuple:
        """Remove a piece; the last one takes its place."""
        piece, last = self._pieces[at], self._pieces.pop()
        if at < len(self._pieces):
            self._pieces[at] = last
            self._needs[:, at] = self._needs[:, len(self._pieces)]
        self.tokens -= piece[2] - piece[1]
        return piece

    def next_sequence(self) -> list[tuple]:
        """The pieces ``(example, start, stop, loss_tokens)`` of one sequence, in order.

        The next piece is the one whose needs, as a vector, have the largest
        dot product with the room left: what is plentiful is used first.  Each
        need counts by how much of it the waiting pieces have.  Where nothing
        fits, or only one segment is left, a piece is cut to fill the rest.
        """
        tokens, segments, loss = self._limits
        if self.tokens < tokens:  # the last ones: powers of two need no padding
            tokens = 1 << (self.tokens.bit_length() - 1)
        scale = np.array([[self._limits[0]], [max(self._limits[2], 1)]], float)
        weights = self._needs[:, : len(self)].mean(axis=1, keepdims=True) / scale**3
        room, placed = np.array([[tokens], [loss]]), []
        while room[0, 0] and len(placed) < segments and self._pieces:
            needs = self._needs[:, : len(self)]
            value = ((weights * room).T @ needs)[0]
            fits = (needs <= room).all(axis=0)
            if len(placed) == segments - 1 and (needs[0] >= room[0, 0]).any():
                fits &= needs[0] == room[0, 0]
            if fits.any():
                example, start, stop, learnt_from = self._take(int(np.where(fits, value, -1).argmax()))
            else:
                # The longest piece without loss at its start can use most of the room.
                free = needs[0] - needs[1]
                usable = np.minimum(np.minimum(needs[0], free + room[1, 0]), room[0, 0])
                at = int(usable.argmax())
                if not usable[at]:
                    break
                example, start, end, learnt_from = self._take(at)
                stop = start + int(usable[at])
                self.add(example, stop, end, learnt_from)
            bears = stop - max(start, min(learnt_from, stop))
            placed.append((example, start, stop, bears))
            room -= [[stop - start], [bears]]
        return placed


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
    max_tokens: int = 2048,
    max_segments: int = 256,
    max_loss_tokens: int | None = None,
    end_id: int = 1,
    keep_tokens: bool = True,
) -> DataFrame:
    """Place tokenised examples in sequences that keep three limits at once.

    An example is the ids of its prompt, if there is one, those of its text
    and ``end_id``; the prompt bears no loss.  A sequence holds at most
    ``max_tokens`` tokens, pieces of ``max_segments`` examples and
    ``max_loss_tokens`` tokens that bear loss (no limit if None).  Examples
    are cut where that fills a sequence.  What is left at the end of a
    partition goes to sequences that hold a power of two, so only the limits
    on segments and loss can leave a sequence to be padded.

    Returns ``doc_id, start, length, loss_tokens, ids_crc32, doc_tokens,
    tokens, sequence_id, offset`` for each piece; ``tokens`` are little-endian
    unsigned 32-bit ids, null without ``keep_tokens``.  A null or empty text is
    the end token alone; repeated rows are packed as often as they occur.
    ``tokenizer_path`` names a byte-level vocabulary file that every executor
    can open.  Partitions are packed on their own, with no shuffle.
    """
    if min(max_tokens, max_segments, 1 if max_loss_tokens is None else max_loss_tokens) < 1:
        raise ValueError("every limit must be at least 1")
    limits = max_tokens, max_segments, max_tokens if max_loss_tokens is None else max_loss_tokens

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_tokenizer(tokenizer_path).encode, np.array([end_id], "<u4").tobytes()
        pool, number = ExamplePool(*limits), TaskContext.get().partitionId() << 33

        def sequences(least: int) -> Iterator[pa.RecordBatch]:
            nonlocal number
            rows = []
            while len(pool) > least:
                offset = 0
                for (doc_id, ids), start, stop, loss in pool.next_sequence():
                    part = ids[4 * start : 4 * stop]
                    rows.append((doc_id, start, stop - start, loss, crc32(part), len(ids) // 4, part if keep_tokens else None, number, offset))
                    offset += stop - start
                number += 1
                if len(rows) > 4000 or len(pool) <= least:
                    yield batch(_OUT, *zip(*rows, strict=True))
                    rows = []

        for b in batches:
            for doc_id, prompt, text in zip(*b.columns, strict=True):
                asked = encode(prompt.as_py()) if prompt.is_valid else b""
                ids = asked + encode(text.as_py()) + end
                pool.add((doc_id.as_py(), ids), 0, len(ids) // 4, len(asked) // 4)
                if len(pool) > _POOL:
                    yield from sequences(_POOL // 2)
        yield from sequences(0)

    prompt = F.lit(None).cast("string") if prompt_col is None else F.col(prompt_col)
    texts = examples.select(F.col(id_col).cast("long").alias("doc_id"), prompt.alias("prompt"), F.coalesce(text_col, F.lit("")).alias("text"))
    return map_batches(texts, pack, _OUT_SQL)
