"""Whitening of vectors by shifted Cholesky QR.

The centred rows A are factored into A = QR with orthonormal columns in Q,
without ever holding A or Q in one place. Each pass over the table sums up the
Gram matrix of the rows as they are so far; its Cholesky factor, a small
triangle, then makes the rows more orthogonal in the next pass. The factors
multiply to R, and the singular values and vectors of R are those of A. Working
on R instead of the covariance keeps full precision for weak components, since
nothing is squared.

A small shift keeps the first factors defined where components depend on each
other; the last factor is taken without a shift and puts that right.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.vectors import as_lists, as_rows
from shelfwise.workspace import ship_package

PASSES = 2
SHIFT = 1e-11
# Directions that vary less than this share of the strongest have no variance
# but that of rounding.
RANK = 1e-10
_FAN = 64


def _summed(rows: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all tasks of the matrix that ``part`` makes of a batch of
    values. Only one small matrix leaves each task; they are added up row by row,
    in two steps, so that no task gets more than a few."""

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                new = part(as_rows(batch.column(0), width))
                total = new if total is None else total + new
        if total is not None:
            number = np.arange(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(np.full(len(total), TaskContext.get().partitionId() % _FAN)), as_lists(total)], names=["row", "part", "sums"])

    def add(table: pa.Table) -> pa.Table:
        sums = as_rows(table.column("sums"), len(table.column("sums")[0]))
        return pa.table({"row": table.column("row")[:1], "part": table.column("part")[:1], "sums": as_lists(sums.sum(axis=0, keepdims=True))})

    schema = f"row long, part long, sums array<{kind}>"
    parts = rows.select("values").mapInArrow(local, schema)
    total = parts.groupBy("row", "part").applyInArrow(add, schema).groupBy("row").applyInArrow(add, schema)
    return np.array([r.sums for r in sorted(total.collect(), key=lambda r: r.row)])


def _solved(rows: np.ndarray, triangle: np.ndarray) -> np.ndarray:
    """Q, where Q times the upper triangle gives ``rows``."""
    out = np.array(rows.T)
    for j in range(len(triangle)):
        out[j] = (out[j] - triangle[:j, j] @ out[:j]) / triangle[j, j]
    return out.T


@dataclass
class Whitening:
    """What was fitted: ``axes`` has one unit eigenvector of the covariance per
    column, by falling eigenvalue (``variances``); ``total`` is its trace."""

    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, values: np.ndarray) -> np.ndarray:
        return (self.count * values - self.sums) / self.count

    def white(self, values: np.ndarray, components: int) -> np.ndarray:
        return self.centred(values) @ self.axes[:, :components] / np.sqrt(self.variances[:components])


def fit(rows: DataFrame, width: int) -> Whitening | None:
    """Fit on all ``rows`` (values: ``width`` integers each); None without rows.

    Only components with a variance are returned: none where all rows are equal.
    """
    ship_package(rows.sparkSession)
    counted = _summed(rows, width, lambda v: np.column_stack([v, np.ones(len(v), np.int64)]).sum(axis=0, keepdims=True), "long") if width else np.zeros((0, 1))
    if not len(counted):
        return None
    model = Whitening(int(counted[0, -1]), counted[0, :-1], np.zeros((width, 0)), np.zeros(0), 0.0)
    triangles: list[np.ndarray] = []

    def gram(values: np.ndarray) -> np.ndarray:
        q = model.centred(values)
        for triangle in triangles:
            q = _solved(q, triangle)
        return q.T @ q

    for _ in range(PASSES):
        product = _summed(rows, width, gram)
        if not triangles:
            model.total = float(np.trace(product)) / model.count
            if not model.total:
                return model
        triangles.append(np.linalg.cholesky(product + np.eye(width) * SHIFT * np.trace(product)).T)
    left, turn = np.linalg.eigh(_summed(rows, width, gram))
    factor = np.sqrt(np.maximum(left, 0))[:, None] * turn.T
    for triangle in reversed(triangles):
        factor = factor @ triangle
    _, strengths, axes = np.linalg.svd(factor)
    kept = strengths > RANK * strengths[0]
    model.axes, model.variances = axes[kept].T, strengths[kept] ** 2 / model.count
    return model


def identity_error(rows: DataFrame, width: int, model: Whitening, components: int) -> float:
    """How far the covariance of the whitened rows is from the identity: the
    largest absolute difference."""

    def gram(values: np.ndarray) -> np.ndarray:
        white = model.white(values, components)
        return white.T @ white

    return float(np.abs(_summed(rows, width, gram) / model.count - np.eye(min(components, len(model.variances)))).max())


def _squares(differences: np.ndarray) -> list[int | None]:
    """Exact sums of squares; None for those beyond 64 bits."""
    if len(differences) and int(np.abs(differences).max()) ** 2 * differences.shape[1] >= 1 << 63:
        totals = (differences.astype(object) ** 2).sum(axis=1)
        return [t if t < 1 << 63 else None for t in totals]
    return (differences**2).sum(axis=1)


def whiten(rows: DataFrame, width: int, components: int) -> DataFrame:
    """Fit on ``rows`` (vec_id, values) and project each onto the strongest
    ``components``, every one scaled to variance 1.

    Returns one row per vector and component: vec_id, component (from 1), n (the
    number of vectors), deviation (the squared distance from the mean times n
    squared, exact; null beyond 64 bits), whitened, explained (the component's
    share of all variance) and identity_error. Components without variance are
    left out, so equal vectors, one vector or none give no rows.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = fit(rows, width)
    if model is None or not len(model.variances):
        return rows.sparkSession.createDataFrame([], schema)
    found = min(components, len(model.variances))
    error = identity_error(rows, width, model, components)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = as_rows(batch.column(1), width)
            deviation = pa.array(_squares(model.count * values - model.sums), pa.int64())
            owner = np.repeat(np.arange(len(values)), found)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(owner)), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(values))), deviation.take(pa.array(owner)),
                pa.array(model.white(values, components).ravel())], names=["vec_id", "component", "deviation", "whitened"])

    shares = F.lit((model.variances[:found] / model.total).tolist())
    return rows.select("vec_id", "values").mapInArrow(project, "vec_id long, component int, deviation long, whitened double").select(
        "vec_id", "component", F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(shares, F.col("component")).alias("explained"), F.lit(error).alias("identity_error"))
