"""K-means for many numbers of clusters at once.

Every pass over the points serves all models: a task finds the nearest centre of
each model with NumPy and hands on one sum per cluster, so the number of Spark
jobs and what the driver receives depend on the models, not on the points.

Centres start from candidates drawn as in k-means||: points far from those drawn
so far are likelier. Numbers of clusters up to the same power of two share their
candidates, which therefore do not depend on what else is fitted.

Vectors that lie together are compared together. Their distances from a few
landmarks bound those from every centre, so that only centres that can be nearest
to one of them are looked at. On vectors without any groups that is all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.topk import _as_matrix

TOLERANCE = 1e-4
# Rounds that draw candidates; more follow only while there are too few.
_ROUNDS = 2
_MOST_ROUNDS = 8
LANDMARKS = 64
_LANDMARK_ROUNDS = 4
# Centres that are compared in one matrix product.
_TOGETHER = 256
# Up to so many clusters are added up by a matrix product, more by sorting.
_FEW = 32

_SUMS = "model int, cluster int, task int, n long, q double, s array<double>"


class Models:
    """The centres of several models, ready to find the nearest of many points."""

    def __init__(self, centre_sets: list[np.ndarray]):
        self.exact = np.concatenate(centre_sets)
        self.squares = np.einsum("ij,ij->i", self.exact, self.exact)
        self.ends = np.cumsum([len(c) for c in centre_sets])
        self.starts = self.ends - np.diff(self.ends, prepend=0)
        self.longest = np.sqrt(np.maximum.reduceat(self.squares, self.starts))
        with np.errstate(over="ignore"):
            self.short = (-2.0 * self.exact).astype(np.float32)
            self.short_squares = self.squares.astype(np.float32)[:, None]

    def nearest(self, x: np.ndarray, short: np.ndarray, lengths: np.ndarray, near: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For every model the centres looked at, all or those marked in ``near``,
        and for every row of ``x`` the position of the nearest among them. ``short``
        is ``x`` in single precision. Where that cannot tell two centres apart,
        doubles decide."""
        picked = np.arange(len(self.exact)) if near is None else np.flatnonzero(near)
        ends = np.searchsorted(picked, self.ends)
        starts = np.searchsorted(picked, self.starts)
        done = 0
        for m, (start, end) in enumerate(zip(starts.tolist(), ends.tolist())):
            if end > done:
                # One product serves as many models as fit a processor's cache.
                first, done = start, int(ends[max(m, np.searchsorted(ends, start + _TOGETHER, side="right") - 1)])
                with np.errstate(over="ignore", invalid="ignore"):
                    away = self.short[picked[first:done]] @ short.T
                    away += self.short_squares[picked[first:done]]
            among = picked[start:end]
            if len(among) == 1:
                yield among - self.starts[m], np.zeros(len(x), np.int64)
                continue
            part = away[start - first : end - first]
            span = float(lengths.max() + self.longest[m])
            own = np.zeros(len(x), np.int64)
            if span < 1e15:
                margin = np.float32((x.shape[1] + 8) * 2.0**-23 * span**2)
                found = np.flatnonzero(part <= part.min(axis=0) + margin)
                centre = found // len(x)
                row = found - centre * len(x)
                own[row] = centre
                close = np.flatnonzero(np.bincount(row, minlength=len(x)) != 1)
            else:
                close = np.arange(len(x))
            if close.size:
                own[close] = np.argmin(self.squares[among] - 2.0 * (x[close] @ self.exact[among].T), axis=1)
            yield among - self.starts[m], own


def _distances(x: np.ndarray, marks: np.ndarray) -> np.ndarray:
    middle = marks.mean(axis=0)  # close to the points, so that little is lost to rounding
    x, marks = x - middle, marks - middle
    squares = np.einsum("ij,ij->i", x, x)[:, None] - 2.0 * (x @ marks.T) + np.einsum("ij,ij->i", marks, marks)
    return np.sqrt(np.maximum(squares, 0.0))


class Reach:
    """Tells which centres of each model can be among the ``rank`` nearest to any
    of some vectors, from the distances of both to the landmarks. ``extra`` is
    added to the squared distance from each centre."""

    def __init__(self, marks: np.ndarray, centre_sets: list[np.ndarray], rank: int = 1, extra: list[np.ndarray] | None = None):
        away = _distances(np.concatenate(centre_sets), marks)
        self.home = away.argmin(axis=1)
        self.radius = away[np.arange(len(away)), self.home]
        self.width = np.linalg.norm(marks - marks.mean(axis=0), axis=1).max()
        self.extra = np.concatenate(extra) if extra else 0.0
        self.ends = np.cumsum([len(c) for c in centre_sets])
        self.rank = rank

    def within(self, away: np.ndarray) -> np.ndarray:
        """A mask of the centres of all models; ``away`` holds the vectors'
        distances from the landmarks."""
        farthest = away.max(axis=0)[self.home] + self.radius
        rounding = 1e-5 * (farthest + self.width) ** 2
        most = farthest**2 + rounding + self.extra
        least = np.maximum(away.min(axis=0)[self.home] - self.radius, 0.0) ** 2 - rounding + self.extra
        starts = self.ends - np.diff(self.ends, prepend=0)
        bounds = [np.partition(most[a:b], self.rank - 1)[self.rank - 1] for a, b in zip(starts, self.ends)]
        return ~(least > np.repeat(bounds, self.ends - starts))


def blocks(batches: Iterator[pa.RecordBatch], dim: int, rows: int = 2048) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, pa.RecordBatch]]:
    """The vectors ``v`` of the batches in pieces that fit a processor's cache:
    as doubles, in single precision, and their lengths."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            x = _as_matrix(part.column("v"), dim)
            with np.errstate(over="ignore"):
                yield x, x.astype(np.float32), np.sqrt(np.einsum("ij,ij->i", x, x)), part


def groups(batches: Iterator[pa.RecordBatch], marks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The vectors ``v`` of the batches in pieces that share their nearest landmark:
    as doubles, in single precision, their lengths and distances from the landmarks."""
    for batch in batches:
        if not batch.num_rows:
            continue
        x = _as_matrix(batch.column("v"), marks.shape[1])
        away = _distances(x, marks)
        home = away.argmin(axis=1)
        order = np.argsort(home, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(home[order])) + 1):
            for start in range(0, len(rows), 1024):
                part = rows[start : start + 1024]
                with np.errstate(over="ignore"):
                    yield x[part], x[part].astype(np.float32), np.sqrt(np.einsum("ij,ij->i", x[part], x[part])), away[part]


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def cluster_sums(points: DataFrame, centre_sets: list[np.ndarray], marks: np.ndarray | None = None) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For every set of centres: per centre the number of points ``v`` nearest to
    it, the sum of their squared lengths and the sum of their vectors. ``marks``
    are the landmarks by which the points were arranged, if they were."""
    dim = centre_sets[0].shape[1]
    marks = np.zeros((1, dim)) if marks is None else marks
    shared = points.sparkSession.sparkContext.broadcast(centre_sets)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models, reach = Models(shared.value), Reach(marks, shared.value)
        totals = [(np.zeros(len(c), np.int64), np.zeros(len(c)), np.zeros((len(c), dim))) for c in shared.value]
        for x, short, lengths, away in groups(batches, marks):
            for (n, q, s), (among, own) in zip(totals, models.nearest(x, short, lengths, reach.within(away))):
                counts = np.bincount(own, minlength=len(among))
                n[among] += counts
                q[among] += np.bincount(own, weights=lengths**2, minlength=len(among))
                if len(among) <= _FEW:
                    s[among] += (own == np.arange(len(among))[:, None]).astype(np.float64) @ x
                else:
                    order = np.argsort(own.astype(np.uint16) if len(n) < 1 << 16 else own, kind="stable")
                    used = np.flatnonzero(counts)
                    s[among[used]] += np.add.reduceat(x[order], (np.cumsum(counts) - counts)[used], axis=0)
        task = TaskContext.get().partitionId()
        for m, (n, q, s) in enumerate(totals):
            used = np.flatnonzero(n)
            if used.size:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(used.size, m, np.int32)), pa.array(used.astype(np.int32)), pa.array(np.full(used.size, task, np.int32)), pa.array(n[used]), pa.array(q[used]), _lists(s[used])],
                    names=["model", "cluster", "task", "n", "q", "s"])

    def combine(parts: pa.Table) -> pa.Table:
        # Always added in the same order, so that a fit can be repeated exactly.
        parts = parts.sort_by([("cluster", "ascending"), ("task", "ascending")])
        cluster = parts.column("cluster").to_numpy()
        starts = np.flatnonzero(np.diff(cluster, prepend=-1))
        n, q, s = (np.add.reduceat(v, starts, axis=0) for v in (parts.column("n").to_numpy(), parts.column("q").to_numpy(), _as_matrix(parts.column("s"), dim)))
        first = parts.select(["model", "cluster", "task"]).take(pa.array(starts))
        return pa.table([*first.columns, pa.array(n), pa.array(q), _lists(s)], names=["model", "cluster", "task", "n", "q", "s"])

    found = points.select("v").mapInArrow(add_up, _SUMS).groupBy("model").applyInArrow(combine, _SUMS).toArrow()
    shared.destroy()
    model, cluster = found.column("model").to_numpy(), found.column("cluster").to_numpy()
    n, q, s = found.column("n").to_numpy().astype(np.float64), found.column("q").to_numpy(), _as_matrix(found.column("s"), dim)
    sums = []
    for m, centres in enumerate(centre_sets):
        rows = np.flatnonzero(model == m)
        sums.append((np.zeros(len(centres)), np.zeros(len(centres)), np.zeros(centres.shape)))
        for total, part in zip(sums[-1], (n, q, s)):
            total[cluster[rows]] = part[rows]
    return sums


def _draw(points: DataFrame, drawn: list[np.ndarray], wanted: list[int], seed: int) -> list[np.ndarray]:
    """``drawn`` and about ``wanted`` new points each, by their squared distance."""
    dim = drawn[0].shape[1]
    shared = points.sparkSession.sparkContext.broadcast(drawn)

    def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, pa.RecordBatch]]:
        models = Models(shared.value)
        for x, short, lengths, part in blocks(batches, dim):
            for m, (_, own) in enumerate(models.nearest(x, short, lengths)):
                away = x - shared.value[m][own]
                yield m, np.einsum("ij,ij->i", away, away), x, part

    def costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value))
        for m, away, _, _ in distances(batches):
            total[m] += away.sum()
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int32()), _lists(total[None, :])], names=["task", "cost"])

    total = np.sum([r.cost for r in sorted(points.select("v").mapInArrow(costs, "task int, cost array<double>").collect())], axis=0)
    share = np.array(wanted) / np.where(total > 0, total, np.inf)

    def picks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for m, away, x, part in distances(batches):
            taken = np.flatnonzero(part.column("chance").to_numpy() < away * share[m])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(taken.size, m, np.int32)), _lists(x[taken])], names=["model", "v"])

    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "v"), 11) / F.lit(2.0**53)
    found = points.select("v", chance.alias("chance")).mapInArrow(picks, "model int, v array<double>").distinct().toArrow()
    shared.destroy()
    model, v = found.column("model").to_numpy(), _as_matrix(found.column("v"), dim)
    return [np.unique(np.concatenate([old, v[model == m]]), axis=0) for m, old in enumerate(drawn)]


def _spread(candidates: np.ndarray, weights: np.ndarray, k: int, seed: int) -> np.ndarray:
    """k of the weighted candidates by greedy k-means++ (fewer if there are fewer)."""
    if len(candidates) <= k:
        return candidates
    rng = np.random.default_rng((seed, k))
    squares = np.einsum("ij,ij->i", candidates, candidates)
    away = np.maximum(squares[:, None] - 2.0 * (candidates @ candidates.T) + squares[None, :], 0.0)
    np.fill_diagonal(away, 0.0)
    chosen = [rng.choice(len(weights), p=weights / weights.sum())]
    left = away[chosen[0]]
    while len(chosen) < k and (left * weights).sum() > 0:
        chances = np.cumsum(left * weights)
        tried = np.minimum(np.searchsorted(chances, rng.random(2 + int(np.log(k))) * chances[-1], side="right"), len(weights) - 1)
        after = np.minimum(left, away[tried])
        best = np.argmin(after @ weights)
        chosen.append(tried[best])
        left = after[best]
    return candidates[chosen]


def starting_centres(points: DataFrame, ks: list[int], seed: int) -> list[np.ndarray]:
    """Where the models for ``ks`` clusters start."""
    sizes = sorted({1 << (k - 1).bit_length() for k in ks})
    first = points.orderBy(F.xxhash64(F.lit(seed), "v")).select("v").first().v
    drawn = {size: np.array([first]) for size in sizes}
    for step in range(_MOST_ROUNDS):
        open_sizes = [size for size in sizes if step < _ROUNDS or len(drawn[size]) < size]
        if not open_sizes:
            break
        more = _draw(points, [drawn[size] for size in open_sizes], [2 * size for size in open_sizes], seed + step + 1)
        drawn |= dict(zip(open_sizes, more))
    weights = {size: n for size, (n, _, _) in zip(sizes, cluster_sums(points, [drawn[size] for size in sizes]))}
    return [_spread(drawn[size], weights[size], k, seed) for k in ks for size in [1 << (k - 1).bit_length()]]


def landmarks(points: DataFrame, seed: int) -> np.ndarray:
    """Up to ``LANDMARKS`` places around which the vectors ``v`` lie."""
    marks = starting_centres(points, [LANDMARKS], seed)[0]
    for _ in range(_LANDMARK_ROUNDS):
        n, _, s = cluster_sums(points, [marks])[0]
        marks = np.where(n[:, None] > 0, s / np.maximum(n, 1)[:, None], marks)
    return marks


def arrange(points: DataFrame, marks: np.ndarray) -> DataFrame:
    """The vectors ``v`` in even partitions, those with the same nearest landmark
    side by side; a landmark with many vectors spans several partitions."""
    context = points.sparkSession.sparkContext
    shared, parts = context.broadcast(marks), context.defaultParallelism

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            home = _distances(_as_matrix(batch.column("v"), shared.value.shape[1]), shared.value).argmin(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(home.astype(np.int32)), batch.column("v")], names=["home", "v"])

    placed = points.select("v").mapInArrow(place, "home int, v array<double>")
    sizes = np.zeros(len(marks))
    for row in placed.groupBy("home").count().collect():
        sizes[row["home"]] = row["count"]
    starts, sizes = (F.array(*map(F.lit, (v * parts / sizes.sum()).tolist()))[F.col("home")] for v in (np.cumsum(sizes) - sizes, sizes))
    within = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << 20)) / F.lit(1 << 20)
    part = F.least(F.floor(starts + within * sizes), F.lit(parts - 1)).cast("int")
    dealt = placed.withColumn("part", part).repartitionById(parts, F.col("part"))
    return dealt.sortWithinPartitions("home", F.xxhash64("v")).select("v")


def fit_all(points: DataFrame, ks: list[int], max_iter: int, seed: int, marks: np.ndarray | None = None) -> list[np.ndarray]:
    """Euclidean K-means of the vectors ``v`` for every number of clusters: the
    centres after ``max_iter`` rounds, or once none moves any more."""
    fitted = starting_centres(points, ks, seed)
    moving = list(range(len(ks)))
    for _ in range(max_iter):
        sums = cluster_sums(points, [fitted[m] for m in moving], marks)
        still = []
        for m, (n, _, s) in zip(moving, sums):
            centres = np.where(n[:, None] > 0, s / np.maximum(n, 1)[:, None], fitted[m])
            if (np.linalg.norm(centres - fitted[m], axis=1) > TOLERANCE).any():
                still.append(m)
            fitted[m] = centres
        moving = still
        if not moving:
            break
    return fitted
