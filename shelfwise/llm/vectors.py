"""Vector tables as integers, for the jobs that need exact arithmetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Larger components count as this, so that sums of products fit 64 bits.
LARGEST = float(1 << 26)


def whole_numbers(vectors: DataFrame, scale: int, offset: int = 0) -> tuple[DataFrame, int]:
    """(vec_id, values) with every component c as floor(scale * c) + offset, and
    the number of components.

    ``vectors`` has vec_id and embedding. Rows are left out whose vec_id or
    vector is null, whose vector is empty or holds null or non-finite
    components, or has another length than most (ties: the longer).
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", "embedding").where("vec_id is not null and embedding is not null and size(embedding) > 0").where(sound)
    common = usable.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = common.width if common else 0

    def whole(c: Column) -> Column:
        scaled = F.greatest(F.least(c.cast("double") * float(scale), F.lit(LARGEST)), F.lit(-LARGEST))
        return F.floor(scaled) + F.lit(offset).cast("long")

    return usable.where(F.size("embedding") == width).select("vec_id", F.transform("embedding", whole).alias("values")), width


def as_rows(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A list column of integers as a matrix with ``width`` columns."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def as_lists(rows: np.ndarray) -> pa.ListArray:
    """Each row of a matrix as one list."""
    rows = np.ascontiguousarray(rows)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))
