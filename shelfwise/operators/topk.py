"""Exact top-k by dot product or cosine between two vector tables.

Used for "best products for a customer" (factor dot products) and "most
similar products" (vector cosine). Scoring every query against every
candidate would grow with the product of both tables, so the engine sorts the
candidates by length and multiplies blocks of them with NumPy inside Spark
tasks. Length and range of values of a block bound its scores: a query leaves
out every block that cannot change its list, and the lists stay exact. Only the
k best candidates per query are emitted.

Candidates are held in memory, so a size check decides how they travel:

* Where ``candidates x dim x 8 bytes`` is at most ``broadcast_limit_bytes``
  (128 MB by default; every Python worker of an executor holds its own copy),
  the candidate matrix is shipped once to every executor and the query table is
  scored where it lies with ``mapInArrow``.
* Beyond that, the candidates are sorted by length, longest first, and shipped in
  chunks below the limit, one after the other. No product of two vectors exceeds
  the product of their lengths, so a query whose list is already better than a
  chunk can offer skips it, and the search ends once all do. Queries stay where
  they are; each round writes them with their lists.

Ranking: score (optionally rounded) descending, then candidate id ascending.
Ties at the k-th place are resolved exactly, never by sampling.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.workspace import written

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("cand_id", T.LongType()),
        T.StructField("score", T.DoubleType()),
    ]
)

# Candidates whose scores are bounded together.
_BLOCK = 256
# Between these lengths, products of vectors neither overflow nor vanish in single precision.
_SHORTEST, _LONGEST = 1e-12, 1e15


def _as_matrix(arr: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """A list<float|double> column as an (n, dim) float64 matrix."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks() if arr.num_chunks else pa.array([], type=arr.type)
    n = len(arr)
    if n == 0:
        return np.zeros((0, dim), dtype=np.float64)
    values = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    if values.size != n * dim:
        raise ValueError(f"vectors must all have {dim} values")
    return values.reshape(n, dim)


def _unit_rows(m: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", m, m))
    norms[norms == 0] = 1.0
    return m / norms[:, None]


def round_half_up(values: np.ndarray, digits: int) -> np.ndarray:
    """Round as Spark's ``round`` does: halves away from zero, judged by the
    shortest decimal text of the number."""
    scale = 10.0**digits
    size = np.abs(values) * scale
    whole = np.floor(size)
    rounded = np.copysign((whole + (size - whole >= 0.5)) / scale, values)
    step = Decimal(1).scaleb(-digits)
    for at in np.flatnonzero(np.abs(size - whole - 0.5) < 1e-6):
        rounded.flat[at] = float(Decimal(repr(float(values.flat[at]))).quantize(step, ROUND_HALF_UP))
    return rounded


class _Candidates:
    """Candidate vectors in blocks, longest first, with the bounds of each block."""

    def __init__(self, ids: np.ndarray, mat: np.ndarray, normalize: bool):
        if normalize:
            mat = _unit_rows(mat)
        lengths = np.sqrt(np.einsum("ij,ij->i", mat, mat))
        order = np.lexsort((ids, -lengths))
        self.ids = ids[order].astype(np.int64)
        self.mat = mat[order]
        self.by_id = np.argsort(self.ids, kind="stable")
        self.sorted_ids = self.ids[self.by_id]
        self.starts = np.arange(0, ids.size, _BLOCK)
        self.longest = lengths[order][self.starts]
        if ids.size:
            self.high = np.maximum.reduceat(self.mat, self.starts, axis=0)
            self.low = np.minimum.reduceat(self.mat, self.starts, axis=0)


def _positions(sorted_ids: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each wanted id among sorted ids, and whether it is there."""
    if sorted_ids.size == 0:
        return np.zeros(wanted.shape, dtype=np.int64), np.zeros(wanted.shape, dtype=bool)
    pos = np.searchsorted(sorted_ids, wanted)
    pos_c = np.minimum(pos, sorted_ids.size - 1)
    found = (pos < sorted_ids.size) & (sorted_ids[pos_c] == wanted)
    return pos_c, found


def _taken(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The given ascending rows, without a copy where that is all of them."""
    return values if rows.size == len(values) else values[rows]


def _first_k(row: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, rank from 1, id, score) of the k best entries of every row."""
    order = np.lexsort((ids, -scores, row))
    row, ids, scores = row[order], ids[order], scores[order]
    starts = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))[: row.size]
    rank = np.arange(1, row.size + 1) - np.repeat(starts, np.diff([*starts, row.size]))
    kept = rank <= k
    return row[kept], rank[kept].astype(np.int32), ids[kept], scores[kept]


def _score_rows(
    q_ids: np.ndarray,
    q_mat: np.ndarray,
    excl_offsets: np.ndarray | None,
    excl_values: np.ndarray | None,
    cands: _Candidates,
    k: int,
    digits: int | None,
    normalize: bool,
    exclude_self: bool,
    known: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Top k of every query against all candidates, as (query's row, rank, id, score).

    ``known`` gives entries (row, id, score) found earlier among other candidates.
    A query scores only the blocks that can still change its list. Single precision
    finds what may enter a list, with room for its errors; doubles give the scores.
    """
    if normalize:
        q_mat = _unit_rows(q_mat)
    rows = np.arange(q_ids.size)
    best = np.full((rows.size, k), -np.inf)
    best_ids = np.zeros((rows.size, k), np.int64)

    def enter(row: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        changed = np.unique(row)
        at, place = np.nonzero(best[changed] > -np.inf)
        row, rank, ids, scores = _first_k(
            np.concatenate([changed[at], row]), np.concatenate([best_ids[changed[at], place], ids]), np.concatenate([best[changed[at], place], scores]), k)
        best[row, rank - 1], best_ids[row, rank - 1] = scores, ids

    if known is not None:
        enter(*known)
    barred = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for owner, ids in ((rows, q_ids if exclude_self else None), (None if excl_offsets is None else np.repeat(rows, np.diff(excl_offsets)), excl_values)):
        if ids is not None and cands.ids.size:
            pos, found = _positions(cands.sorted_ids, ids)
            barred.append((owner[found], cands.by_id[pos[found]]))
    barred_row, barred_place = (np.concatenate(part) for part in zip(*barred))
    order = np.argsort(barred_place, kind="stable")
    barred_row, barred_place = barred_row[order], barred_place[order]

    lengths = np.sqrt(np.einsum("ij,ij->i", q_mat, q_mat))
    for row in np.flatnonzero(lengths == 0):  # all scores are 0: the smallest ids win
        barred_ids = cands.ids[barred_place[barred_row == row]]
        first_ids = cands.sorted_ids[: k + barred_ids.size]
        first_ids = first_ids[~np.isin(first_ids, barred_ids)]
        enter(np.full(first_ids.size, row), first_ids, np.zeros(first_ids.size))
    above, below = np.maximum(q_mat, 0.0), np.minimum(q_mat, 0.0)
    # Room for rounding to digits and for the last bits of a sum.
    slack = (0.0 if digits is None else 10.0**-digits) + 1e-12 * lengths * cands.longest.max(initial=0.0)
    blur = (q_mat.shape[1] + 4) * 2.0**-23 * lengths
    short = q_mat.astype(np.float32) if ((lengths == 0) | (lengths >= _SHORTEST) & (lengths <= _LONGEST)).all() else None
    for block, start in enumerate(cands.starts):
        least = best[:, k - 1] - slack
        waiting = np.flatnonzero((lengths != 0) & ~(lengths * cands.longest[block] < least))
        if not waiting.size:
            break
        asked = waiting
        if not normalize:  # directions alone spread over all values, which then bound nothing
            asked = waiting[~(_taken(above, waiting) @ cands.high[block] + _taken(below, waiting) @ cands.low[block] < least[waiting])]
        if not asked.size:
            continue
        mat = cands.mat[start : start + _BLOCK]
        if short is not None and _SHORTEST <= cands.longest[block] <= _LONGEST:
            scores, error = _taken(short, asked) @ mat.T.astype(np.float32), blur * cands.longest[block]
        else:
            scores, error = _taken(q_mat, asked) @ mat.T, np.zeros(rows.size)
        first, last = np.searchsorted(barred_place, [start, start + len(mat)])
        at = np.minimum(np.searchsorted(asked, barred_row[first:last]), asked.size - 1)
        here = asked[at] == barred_row[first:last]
        scores[at[here], barred_place[first:last][here] - start] = -np.inf
        least -= error
        hopeful = np.flatnonzero(scores.max(axis=1) >= least[asked])
        asked, scores = asked[hopeful], scores[hopeful]
        if k < len(mat):
            least[asked] = np.maximum(least[asked], np.partition(scores, len(mat) - k, axis=1)[:, len(mat) - k] - slack[asked] - 2 * error[asked])
        row, place = np.nonzero((scores >= least[asked][:, None]) & (scores > -np.inf))
        if row.size:
            # Summed in one order, so that equal vectors get equal scores.
            score = np.einsum("ij,ij->i", q_mat[asked[row]], mat[place])
            enter(asked[row], cands.ids[start + place], score if digits is None else round_half_up(score, digits))
    row, place = np.nonzero(best > -np.inf)
    return row, (place + 1).astype(np.int32), best_ids[row, place], best[row, place]


def _score_block(q_ids: np.ndarray, *args) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``_score_rows`` with the queries' ids in place of their rows."""
    row, *rest = _score_rows(q_ids, *args)
    return (q_ids[row], *rest)


def _result_batch(q, r, c, s) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [
            pa.array(q, type=pa.int64()),
            pa.array(r, type=pa.int32()),
            pa.array(c, type=pa.int64()),
            pa.array(s, type=pa.float64()),
        ],
        names=["query_id", "rank", "cand_id", "score"],
    )


def _exclusions(batch: pa.RecordBatch | pa.Table, has_excl: bool):
    if not has_excl:
        return None, None
    col = batch.column("excl")
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    col = col.fill_null(pa.scalar([], type=col.type)) if col.null_count else col
    offsets = col.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    values = col.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return offsets, values


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    query_id: str = "id",
    query_vec: str = "features",
    cand_id: str = "id",
    cand_vec: str = "features",
    exclude: str | None = None,
    exclude_self: bool = False,
    normalize: bool = False,
    digits: int | None = 6,
    broadcast_limit_bytes: int = 128 << 20,
) -> DataFrame:
    """The k best candidates of every query.

    ``queries`` needs an integer id and a vector; ``exclude`` optionally
    names an array column of candidate ids to leave out for that query
    (already-bought items). ``normalize`` turns dot products into cosines.
    Returns ``(query_id, rank, cand_id, score)`` with ranks 1..k.
    """
    q_cols = [F.col(query_id).cast("long").alias("qid"), F.col(query_vec).alias("vec")]
    if exclude:
        q_cols.append(F.col(exclude).cast("array<long>").alias("excl"))
    q = queries.select(*q_cols)
    c = candidates.select(F.col(cand_id).cast("long").alias("cid"), F.col(cand_vec).alias("vec"))

    has_excl = exclude is not None
    spark = queries.sparkSession
    # One row tells the vector length; then at most the broadcast bound (plus
    # one row) is collected: if that much fits, it is the broadcast itself.
    first = c.select(F.size("vec").alias("d")).first()
    dim = int(first["d"]) if first is not None else 0
    max_rows = broadcast_limit_bytes // (max(dim, 1) * 8)
    sample = c.limit(max_rows + 1).toArrow() if first is not None else None
    fits = first is None or sample.num_rows <= max_rows

    if fits:
        if first is None:
            ids, mat = np.zeros(0, np.int64), np.zeros((0, 0))
        else:
            ids = sample.column("cid").to_numpy().astype(np.int64)
            mat = _as_matrix(sample.column("vec"), dim)
        shared = spark.sparkContext.broadcast(_Candidates(ids, mat, normalize))

        def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cands = shared.value
            if cands.ids.size == 0:
                return
            for batch in batches:
                if batch.num_rows == 0:
                    continue
                q_ids = batch.column("qid").to_numpy(zero_copy_only=False).astype(np.int64)
                q_mat = _as_matrix(batch.column("vec"), dim)
                offs, vals = _exclusions(batch, has_excl)
                yield _result_batch(
                    *_score_block(q_ids, q_mat, offs, vals, cands, k, digits, normalize, exclude_self)
                )

        return q.mapInArrow(score_partition, RESULT_SCHEMA)

    return _by_chunks(q, c, k, dim, max(1, max_rows), has_excl, exclude_self, normalize, digits)


# Candidates are sorted in so many finer pieces than chunks, which then fill up.
_PIECES = 8


def _chunks_by_length(candidates: DataFrame, rows_per_chunk: int) -> Iterator[tuple[float, DataFrame]]:
    """The candidates in chunks of about ``rows_per_chunk`` rows, longest vectors
    first, each with the largest length in it."""
    length = F.sqrt(F.aggregate("vec", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    pieces = _PIECES * math.ceil(candidates.count() / rows_per_chunk)
    ordered = candidates.withColumn("length", length).repartitionByRange(pieces, F.desc("length"), "cid")
    stored = written(ordered.withColumn("piece", F.spark_partition_id()), "candidates")
    chunk, rows, longest = [], 0, 0.0
    for piece in stored.groupBy("piece").agg(F.count("*").alias("rows"), F.max("length").alias("longest")).orderBy("piece").collect():
        if chunk and rows + piece.rows > rows_per_chunk:
            yield longest, stored.where(F.col("piece").isin(chunk)).select("cid", "vec")
            chunk, rows = [], 0
        longest = longest if chunk else piece.longest
        chunk, rows = [*chunk, piece.piece], rows + piece.rows
    yield longest, stored.where(F.col("piece").isin(chunk)).select("cid", "vec")


def _by_chunks(
    queries: DataFrame, candidates: DataFrame, k: int, dim: int, rows_per_chunk: int, has_excl: bool, exclude_self: bool, normalize: bool, digits: int | None,
) -> DataFrame:
    """``top_k`` for candidates that are too large for one broadcast."""
    spark = queries.sparkSession
    slack = 0.0 if digits is None else 10.0**-digits
    length = F.lit(1.0) if normalize else F.sqrt(F.aggregate("vec", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    state = queries.withColumns({"length": length, "ids": F.array().cast("array<long>"), "scores": F.array().cast("array<double>")})
    for longest, chunk in _chunks_by_length(candidates, rows_per_chunk):
        # What the chunk can offer at most, with room for rounding errors.
        offer = F.col("length") * (1.0 if normalize else longest) * (1 + 1e-9) + slack
        waiting = F.coalesce(offer >= F.try_element_at("scores", F.lit(k)), F.lit(True))
        state = state.withColumn("waiting", waiting)
        if state.where("waiting").isEmpty():
            break
        table = chunk.toArrow()
        shared = spark.sparkContext.broadcast(_Candidates(table.column("cid").to_numpy().astype(np.int64), _as_matrix(table.column("vec"), dim), normalize))

        def improve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                offs, vals = _exclusions(batch, has_excl)
                known = batch.column("ids")
                owner = np.repeat(np.arange(batch.num_rows), known.value_lengths().to_numpy())
                row, _, ids, scores = _score_rows(
                    batch.column("qid").to_numpy().astype(np.int64), _as_matrix(batch.column("vec"), dim), offs, vals, shared.value, k, digits, normalize, exclude_self,
                    (owner, known.flatten().to_numpy(), batch.column("scores").flatten().to_numpy()))
                ends = pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)), pa.int32())
                lists = {"ids": pa.ListArray.from_arrays(ends, pa.array(ids, pa.int64())), "scores": pa.ListArray.from_arrays(ends, pa.array(scores, pa.float64()))}
                yield pa.RecordBatch.from_arrays([lists.get(name, batch.column(name)) for name in batch.schema.names], names=batch.schema.names)

        state = written(state.mapInArrow(improve, state.schema), "lists").drop("waiting")
        shared.destroy()
    return state.select(F.col("qid").alias("query_id"), F.posexplode(F.arrays_zip("ids", "scores")).alias("rank", "found")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("found.ids").alias("cand_id"), F.col("found.scores").alias("score"))
