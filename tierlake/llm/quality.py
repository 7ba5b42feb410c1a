"""Document quality from a linear-chain conditional random field over lines."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.common import batch, map_batches, utf8

_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_DIGITS = bytes(range(48, 58))
_SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,'-")
_OWN = 9


def line_features(line: bytes) -> list[float]:
    """What a line looks like; no word lists, so any language will do."""
    words, size = line.split(), max(1, len(line))
    count = max(1, len(words))
    upper = len(line) - len(line.translate(None, _UPPER))
    lower = len(line) - len(line.translate(None, _LOWER))
    symbols = len(line) - len(line.translate(None, _SYMBOLS))
    return [
        1.0,
        upper / max(1, upper + lower),
        min(1.0, symbols / count),
        (len(line) - len(line.translate(None, _DIGITS))) / size,
        1 - len(set(words)) / count,
        sum(a == b for a, b in zip(words, words[1:], strict=False)) / count,
        min(2.0, size / count / 10),
        min(1.0, count / 50),
        float(line.rstrip()[-1:] in (b".", b"!", b"?")),
    ]


def document_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Line features (own, previous and next line), line lengths, and lines of each text.

    Blank lines are skipped; a text without others is one empty line.
    """
    rows, lengths, counts = [], [], []
    for text in texts:
        lines = [x for x in text.split(b"\n") if x.strip()] or [b""]
        rows += map(line_features, lines)
        lengths += [max(1, len(x)) for x in lines]
        counts.append(len(lines))
    own, counts = np.array(rows).reshape(-1, _OWN), np.array(counts, np.int64)
    ends = np.cumsum(counts)
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[ends - counts] = 0
    after[ends - 1] = 0
    return np.hstack([own, before, after]), np.array(lengths, float), counts


@dataclass(frozen=True)
class LineField:
    """Weights of the field: of the features of a good line, and of each pair of neighbouring labels."""

    weights: np.ndarray
    pairs: np.ndarray

    def marginals(self, features: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over all documents at once.

        The probability that each line is good, and the expected number of
        each pair of labels in neighbouring lines, for each document.
        """
        good = np.clip(features @ self.weights, -30, 30)
        own = np.stack([1 / (1 + np.exp(good)), 1 / (1 + np.exp(-good))], axis=1)
        step = np.exp(self.pairs)
        order = np.argsort(-counts, kind="stable")  # those that still have lines come first
        starts = (np.cumsum(counts) - counts)[order]
        active = [int(n) for n in np.searchsorted(-counts[order], -np.arange(counts.max()), "left")]
        forward, backward = own.copy(), np.ones_like(own)
        forward[starts] /= forward[starts].sum(axis=1, keepdims=True)
        for t in range(1, len(active)):
            at = starts[: active[t]] + t
            forward[at] = (forward[at - 1] @ step) * own[at]
            forward[at] /= forward[at].sum(axis=1, keepdims=True)
        expected = np.zeros((len(counts), 2, 2))
        for t in range(len(active) - 1, 0, -1):
            at = starts[: active[t]] + t
            ahead = own[at] * backward[at]
            both = forward[at - 1][:, :, None] * step * ahead[:, None, :]
            expected[order[: active[t]]] += both / both.sum(axis=(1, 2), keepdims=True)
            backward[at - 1] = ahead @ step.T
            backward[at - 1] /= backward[at - 1].sum(axis=1, keepdims=True)
        both = forward * backward
        return both[:, 1] / both.sum(axis=1), expected

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Of each text, the share of its length in good lines."""
        features, lengths, counts = document_features(texts)
        good, _ = self.marginals(features, counts)
        starts = np.cumsum(counts) - counts
        return np.clip(np.add.reduceat(good * lengths, starts) / np.add.reduceat(lengths, starts), 0, 1)


def fit_line_field(texts: list[bytes], labels: np.ndarray, rounds: int = 200, rate: float = 0.1) -> LineField:
    """Maximum likelihood by gradient steps (Adam); all lines of a document carry its label.

    Every document weighs the same, however many lines it has.
    """
    features, _, counts = document_features(texts)
    share = np.repeat(1 / counts, counts) / len(counts)
    labels = labels.astype(int)
    line_labels = np.repeat(labels, counts)
    seen = np.zeros((len(counts), 2, 2))
    seen[np.arange(len(counts)), labels, labels] = counts - 1
    theta = np.zeros(features.shape[1] + 4)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for n in range(1, rounds + 1):
        field = LineField(theta[:-4], theta[-4:].reshape(2, 2))
        good, expected = field.marginals(features, counts)
        slope = features.T @ ((line_labels - good) * share)
        pair_slope = ((seen - expected) / counts[:, None, None]).mean(axis=0)
        slope = np.concatenate([slope, pair_slope.ravel()]) - 1e-4 * theta
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta = theta + rate * (first / (1 - 0.9**n)) / (np.sqrt(second / (1 - 0.99**n)) + 1e-8)
    return LineField(theta[:-4], theta[-4:].reshape(2, 2))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 3000
) -> LineField:
    """Fit the field on at most ``sample`` labelled documents, chosen by a hash of their id.

    ``labels`` has the id and ``quality``, 1 for good and 0 for bad.  Null
    labels and ids are left out.  Without any label every line is a toss-up.
    """
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col(id_col).isNotNull())
        .select(id_col, "quality")
        .orderBy(F.xxhash64(id_col), id_col)
        .limit(sample)
    )
    rows = docs.select(id_col, utf8(text_col).alias("text")).join(chosen, id_col).select("text", "quality").collect()
    if not rows:
        return LineField(np.zeros(3 * _OWN), np.zeros((2, 2)))
    return fit_line_field([bytes(r.text) for r in rows], np.array([r.quality for r in rows]))


def _scorer(field: LineField):
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                b = whole.slice(at, 1000)
                yield batch(schema, b.column(0), field.scores(b.column(1).to_pylist()))

    return score


def score_quality(docs: DataFrame, field: LineField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score)`` for every row: how much of the text lies in good lines, from 0 to 1.

    Every line is judged with its neighbours.  A null or empty text is judged
    as one empty line.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), utf8(text_col).alias("text"))
    return map_batches(texts, _scorer(field), "doc_id long, score double")


def _keeper(field: LineField, threshold: float, text_col: str):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                b = whole.slice(at, 1000)
                texts = [(t or "").encode() for t in b.column(text_col).to_pylist()]
                yield b.filter(pa.array(field.scores(texts) >= threshold))

    return keep


def keep_good(docs: DataFrame, field: LineField, threshold: float, text_col: str = "text") -> DataFrame:
    """The rows whose text scores at least ``threshold``, with all their columns; see :func:`score_quality`."""
    return map_batches(docs, _keeper(field, threshold, text_col), docs.schema)
