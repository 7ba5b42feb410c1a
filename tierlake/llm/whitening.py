"""Whitening embeddings: principal components of a table of vectors, each scaled to unit variance."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.common import batch, map_batches
from tierlake.llm.contour_eigen import largest_eigenpairs

_OUT = pa.schema(
    [("vec_id", pa.int64()), ("component", pa.int32()), ("n", pa.int64()), ("deviation", pa.int64())]
    + [("whitened", pa.float64()), ("explained", pa.float64()), ("identity_error", pa.float64())]
)
_OUT_SQL = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _rows(column: pa.Array, centre: np.ndarray) -> np.ndarray:
    """The vectors of a batch less the whole-numbered ``centre``."""
    return column.flatten().to_numpy().reshape(len(column), -1) - centre


def _covariance(grid: DataFrame, n: int, centre: np.ndarray, project: Callable[[np.ndarray], np.ndarray] = lambda x: x) -> np.ndarray:
    """Covariance of the projected vectors, from sums that tasks add up first.

    Vectors are centred before they are multiplied, up to a mean below one
    step of the grid; products of whole numbers add up without rounding.
    """
    schema = pa.schema([("at", pa.int64()), ("total", pa.float64())])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for b in batches:
            found = project(_rows(b.column(1), centre).astype(float))
            found = np.column_stack([np.ones(len(found)), found])
            total = total + found.T @ found
        if np.ndim(total):
            cells = np.flatnonzero(np.triu(np.ones_like(total)))
            yield batch(schema, cells, total.ravel()[cells])

    sums = map_batches(grid, add_up, "at long, total double").groupBy("at").agg(F.sum("total").alias("total")).toPandas()
    size = int(np.sqrt(sums["at"].max() + 1))
    upper = np.zeros(size * size)
    upper[sums["at"]] = sums["total"]
    upper = upper.reshape(size, size) / n
    full = np.triu(upper) + np.triu(upper, 1).T
    return full[1:, 1:] - np.outer(full[0, 1:], full[0, 1:])


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 8, steps: int = 1024, shift: int = 100_000) -> DataFrame:
    """Project every vector on the principal components of all, with unit variance each.

    Entries are first put on a grid of whole numbers, ``floor(steps * entry) +
    shift``.  One row per vector and component: ``vec_id, component`` (from 1,
    largest variance first), ``n`` (vectors in all), ``deviation`` (the squared
    distance of n times the vector from the sum of all; null if a long can't
    hold it), ``whitened, explained`` (the component's share of the variance)
    and ``identity_error`` (how far the covariance of the result is from the
    identity at most).

    Vectors that are null, empty or hold a null, infinite or not-a-number
    entry are left out, as are those not of the commonest length and those
    with an entry beyond the grid (2**52 steps).  Components without variance
    don't exist, so equal vectors alone give no rows.  Repeated rows count,
    and are returned, one by one.  The driver holds a few square matrices of
    the vectors' length.
    """
    entries = F.col(vector_col).cast("array<double>")
    usable = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c) * steps < 2.0**52)) & (F.size(entries) > 0)
    # The condition guards the rounding: Spark may filter by a vector's length before other filters.
    x = F.when(usable, F.transform(entries, lambda c: F.floor(c * steps) + shift))
    grid = vectors.select(F.col(id_col).cast("long").alias("vec_id"), x.alias("x")).where("x is not null")
    places = grid.select(F.size("x").alias("size"), F.posexplode("x").alias("at", "x")).groupBy("size", "at")
    places = places.agg(F.count("*").alias("n"), F.sum("x").alias("total"))
    fit = places.groupBy("size").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("at", "total"))).alias("sums"))
    fit = fit.orderBy(F.desc("n"), F.desc("size")).first()
    if fit is None:
        return vectors.sparkSession.createDataFrame([], _OUT_SQL)
    n, grid = fit.n, grid.where(F.size("x") == fit["size"])
    totals = np.array([s.total for s in fit.sums])
    centre = totals // n
    rest = totals - n * centre  # what the whole-numbered centre misses, as a sum over all vectors

    covariance = _covariance(grid, n, centre)
    variances, directions = largest_eigenpairs(covariance, components)
    explained = variances / max(np.trace(covariance), np.finfo(float).tiny)
    if not len(variances):
        return vectors.sparkSession.createDataFrame([], _OUT_SQL)
    scaled = directions / np.sqrt(variances)

    def project(x: np.ndarray) -> np.ndarray:
        return (x - rest / n) @ scaled

    error = float(np.abs(_covariance(grid, n, centre, project) - np.eye(len(variances))).max())

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(variances)
        for b in batches:
            x = _rows(b.column(1), centre)
            rough = ((n * x.astype(float) - rest) ** 2).sum(axis=1)
            deviation = ((n * x - rest) ** 2).sum(axis=1)
            rows = b.num_rows
            yield batch(
                _OUT,
                b.column(0).take(pa.array(np.repeat(np.arange(rows), k))),
                np.tile(np.arange(1, k + 1), rows), np.full(rows * k, n),
                pa.array(np.repeat(deviation, k), mask=np.repeat(rough >= 2.0**63, k)),
                project(x.astype(float)).ravel(), np.tile(explained, rows), np.full(rows * k, error),
            )

    return map_batches(grid, results, _OUT_SQL)
