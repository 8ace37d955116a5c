"""Factors of customers that a fitted factor model has not seen.

With the product factors fixed, a customer's factors are the solution of a small
non-negative least-squares problem over their own purchases, the same that
implicit-feedback ALS solves for each customer in its last step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.models import ALS_ALPHA, ALS_REG
from shelfwise.workspace import ship_package

_SWEEPS = 500


def solve_non_negative(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises x'Ax/2 - b'x, for a stack of positive definite A and
    their b, by coordinate descent."""
    x = np.zeros_like(target)
    for _ in range(_SWEEPS):
        before = x.copy()
        for i in range(x.shape[1]):
            rest = target[:, i] - np.einsum("nj,nj->n", matrix[:, i], x) + matrix[:, i, i] * x[:, i]
            x[:, i] = np.maximum(rest / matrix[:, i, i], 0)
        if np.abs(x - before).max(initial=0) < 1e-9:
            break
    return x


def fold_in(ratings: DataFrame, items: DataFrame, reg: float = ALS_REG, alpha: float = ALS_ALPHA) -> DataFrame:
    """(id, features) of every user in ``ratings`` (user_id, item_id; each row a
    rating of 1.0) with an item in ``items`` (id, features).

    Repeats are counted before they are grouped, so a user's group holds each
    item once.
    """
    ship_package(items.sparkSession)
    first = items.select(F.size("features").alias("rank")).first()
    rank = first["rank"] if first else 0
    products = [F.sum(F.col("features")[i].cast("double") * F.col("features")[j]) for i in range(rank) for j in range(rank)]
    gram = np.array(items.agg(*products).first(), float).reshape(rank, rank) if rank else np.zeros((0, 0))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrices, targets = [], []
            for bought in batch.column(1):
                values = bought.values
                n = values.field("n").to_numpy().astype(float)
                factors = values.field("features").flatten().to_numpy().astype(float).reshape(-1, rank)
                matrices.append(gram + (factors.T * (alpha * n)) @ factors + reg * n.sum() * np.eye(rank))
                targets.append((1 + alpha) * n @ factors)
            if targets:
                found = solve_non_negative(np.stack(matrices), np.stack(targets)).astype(np.float32)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(found), pa.list_(pa.float32()))], names=["id", "features"])

    counted = ratings.groupBy("user_id", "item_id").agg(F.count("*").alias("n"))
    bought = counted.join(items.withColumnRenamed("id", "item_id"), "item_id").groupBy("user_id").agg(F.collect_list(F.struct("n", "features")).alias("bought"))
    return bought.select(F.col("user_id").cast("int"), "bought").mapInArrow(solve, "id int, features array<float>")
