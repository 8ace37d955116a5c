"""Log-probability of spelling a word, by mixed predictors of its next bit.

A word is coded byte by byte, most significant bit first, with a closing space.
Several predictors guess the next bit, each from its own context: the last one,
two or three bytes. Their counts sit in hashed tables summed over all distinct
words of the corpus. Such short contexts are limited by the alphabet, so the
tables need not grow; longer contexts are counted as words (see ``contexts``).
The guesses are combined in the logistic domain with weights chosen by how many
contexts are known (the gate); the weights follow the coding error online, and
a last table refines the mixed probability by what really followed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.workspace import ship_package

ORDERS = 3
TABLE_BITS = 20
_PAGE_BITS = 14
_PRIOR = 0.4
_RATE = 0.2
_STEPS = 33
_LIMIT = 12.0
_CHUNK_BYTES = 50_000
_STEP_BYTES = 20_000
_COUNT_BYTES = 250_000


def _bits(words: list[bytes], chunk_bytes: int = _CHUNK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """For chunks of words: which words, each byte's word, and for its eight bits
    the table places (orders, bytes, 8) and the bits (bytes, 8)."""
    coded = [w + b" " if w else b"\0" for w in words]
    sizes = np.fromiter(map(len, coded), np.int64, len(coded))
    ends = np.cumsum(sizes)
    low = 0
    while low < len(words):
        high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + chunk_bytes, side="right")))
        data = np.frombuffer(b"".join(coded[low:high]), np.uint8)
        owner = np.repeat(np.arange(high - low), sizes[low:high])
        place = np.arange(len(data)) - np.repeat(ends[low:high] - sizes[low:high], sizes[low:high]) + (ends[low - 1] if low else 0)
        contexts, recent = [], np.zeros(len(data), np.uint64)
        for back in range(1, ORDERS + 1):
            before = np.concatenate([np.zeros(back, np.uint8), data])[: len(data)]
            recent = recent << np.uint64(8) | np.where(place >= back, before, 0).astype(np.uint64)
            contexts.append(recent)
        nodes = (data[:, None].astype(np.uint64) | np.uint64(256)) >> np.arange(8, 0, -1, dtype=np.uint64)
        places = np.empty((ORDERS, len(data), 8), np.int32)
        for order, context in enumerate(contexts):
            mixed = (context + np.uint64(order + 1)) * np.uint64(0xD6E8FEB86659FD93)
            mixed ^= mixed >> np.uint64(32)
            places[order] = ((mixed[:, None] + nodes) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)
        yield slice(low, high), owner, places, np.unpackbits(data[:, None], axis=1)
        low = high


def _count(words: list[bytes]) -> np.ndarray:
    """Counts of zeros and ones in every table place: (orders, 2, places)."""
    tables = np.zeros((ORDERS, 2 << TABLE_BITS))
    for _, _, places, bits in _bits(words, _COUNT_BYTES):
        side = bits.astype(np.int32) << TABLE_BITS
        for order in range(ORDERS):
            tables[order] += np.bincount((places[order] + side).ravel(), minlength=2 << TABLE_BITS)
    return tables.reshape(ORDERS, 2, -1)


def squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -_LIMIT, _LIMIT)))


def bucket(x: np.ndarray) -> np.ndarray:
    return np.rint((np.clip(x, -_LIMIT, _LIMIT) + _LIMIT) * (_STEPS - 1) / (2 * _LIMIT)).astype(np.int64)


class Mixer:
    """Gated weights and the refining table, adapted while coding words."""

    def __init__(self) -> None:
        self.weights = np.full((ORDERS + 1, ORDERS), 1.5 / ORDERS)
        self.seen = np.zeros((2, ORDERS + 1, _STEPS))

    def adapt(self, words: list[bytes], tables: np.ndarray) -> None:
        """Code each word as if it had been learned one time less, then correct."""
        for _, _, places, bits in _bits(words, _STEP_BYTES):
            counts = np.stack([np.stack([tables[o, b][places[o]] for b in (0, 1)]) for o in range(ORDERS)])
            counts[:, 0] -= 1 - bits
            counts[:, 1] -= bits
            counts = np.maximum(counts, 0)
            known = (counts.sum(axis=1) > 0).sum(axis=0).ravel()
            hints = (np.log(counts[:, 1] + _PRIOR) - np.log(counts[:, 0] + _PRIOR)).reshape(ORDERS, -1)
            answer = bits.ravel()
            mixed = (self.weights[known].T * hints).sum(axis=0)
            error = answer - squash(mixed)
            total = np.bincount(known, minlength=ORDERS + 1) + 1e-9
            for order in range(ORDERS):
                self.weights[:, order] += _RATE * np.bincount(known, error * hints[order], ORDERS + 1) / total
            at = known * _STEPS + bucket(mixed)
            self.seen[0] += np.bincount(at, minlength=self.seen[0].size).reshape(self.seen[0].shape)
            self.seen[1] += np.bincount(at, answer, self.seen[1].size).reshape(self.seen[1].shape)


@dataclass
class BitModel:
    """Hints of every table place, mixing weights and the refining table."""

    hints: np.ndarray
    weights: np.ndarray
    refined: np.ndarray

    @classmethod
    def build(cls, tables: np.ndarray, weights: np.ndarray, seen: np.ndarray) -> BitModel:
        hints = np.log(tables[:, 1] + _PRIOR) - np.log(tables[:, 0] + _PRIOR)
        hints[(hints == 0) & (tables[:, 0] > 0)] = 1e-6  # known, but undecided
        centre = np.linspace(-_LIMIT, _LIMIT, _STEPS)
        share = (seen[1] + 20 * squash(centre)) / (seen[0] + 20)
        refined = np.log(share / (1 - share)) - centre
        return cls(hints.astype(np.float32), weights.astype(np.float32), refined.astype(np.float32))

    def log10_probability(self, words: list[bytes]) -> np.ndarray:
        """Of each word with its closing space; of the end for an empty word."""
        found = np.zeros(len(words))
        for part, owner, places, bits in _bits(words):
            hints = [self.hints[o].take(places[o]).ravel() for o in range(ORDERS)]
            known = sum((h != 0).view(np.int8) for h in hints)
            mixed = sum(self.weights[:, o].take(known) * hints[o] for o in range(ORDERS))
            mixed += np.float32(0.5) * self.refined.ravel().take(known.astype(np.int32) * _STEPS + bucket(mixed))
            wrong = np.where(bits.ravel() == 1, -mixed, mixed)
            cost = np.log1p(np.exp(np.clip(wrong, -_LIMIT, _LIMIT))).reshape(-1, 8).sum(axis=1)
            found[part] = np.bincount(owner, cost, part.stop - part.start) / -np.log(10)
        return found


def fit(vocabulary: DataFrame) -> BitModel:
    """Learn from the column ``word``, one row per distinct word of the corpus.

    Every task counts its words into tables of a fixed size; the tables are
    summed in pages by a shuffle. Every task then adapts the mixing weights, a
    few dozen numbers, while coding its words, and the weights are averaged.
    """
    spark = vocabulary.sparkSession
    ship_package(spark)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = None
        for batch in batches:
            found = _count([w.encode() for w in batch.column(0).to_pylist()])
            tables = found if tables is None else tables + found
        if tables is not None:
            for page, counts in enumerate(tables.reshape(-1, 1 << _PAGE_BITS)):
                packed = zstandard.ZstdCompressor(level=1).compress(counts.astype("<f4").tobytes())
                yield pa.RecordBatch.from_arrays([pa.array([page], pa.int32()), pa.array([packed], pa.binary())], names=["page", "counts"])

    def add(pages: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in pages:
            for page, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), "<f4").astype(float)
                total[page] = total[page] + counts if page in total else counts
        for page, counts in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([page], pa.int32()), pa.array([counts.astype("<f4").tobytes()], pa.binary())], names=["page", "counts"])

    pages = vocabulary.select("word").mapInArrow(count, "page int, counts binary").repartition("page").mapInArrow(add, "page int, counts binary")
    tables = np.zeros((ORDERS * 2 << (TABLE_BITS - _PAGE_BITS), 1 << _PAGE_BITS), np.float32)
    for row in pages.collect():  # as large as the tables, whatever the corpus
        tables[row.page] = np.frombuffer(row.counts, "<f4")
    tables = tables.reshape(ORDERS, 2, -1)
    shared = spark.sparkContext.broadcast(tables)

    def adapt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, rows = Mixer(), 0
        for batch in batches:
            mixer.adapt([w.encode() for w in batch.column(0).to_pylist()], shared.value)
            rows += batch.num_rows
        values = np.concatenate([[rows], mixer.weights.ravel() * rows, mixer.seen.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values)], names=["place", "value"])

    adapted = vocabulary.select("word").mapInArrow(adapt, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    values = np.array([row.value for row in sorted(adapted.collect(), key=lambda r: r.place)])
    start = Mixer()
    if not len(values) or not values[0]:
        return BitModel.build(tables, start.weights, start.seen)
    size = start.weights.size
    return BitModel.build(tables, (values[1 : size + 1] / values[0]).reshape(start.weights.shape), values[size + 1 :].reshape(start.seen.shape))
