"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

The binary Golay code of 23 bits has a codeword within three bits of every
word. Two words that differ in at most two bits therefore share a codeword
within four bits of both, and a word has at most six codewords that near. A
fingerprint is cut into two such segments (A, B) and a rest of 18 bits (C);
``MAX_DISTANCE`` errors can fall on them in few ways, and each way leaves some
segments exact and others within two errors. Every way has a family of keys
built from exact bits and codeword numbers, so any two linked fingerprints meet
under at least one key, where their distance is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.graph import connected_components
from shelfwise.workspace import ship_package, written

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
GROUP_SIZE = 5_000

# Generator polynomial of the binary Golay code (23, 12).
_GOLAY = 0b101011100011
_SLICE = 50_000


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of one text, as an unsigned integer."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    width = min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    starts, ends = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for low in range(0, len(starts), _SLICE):
        shingles = map(joined.__getitem__, map(slice, starts[low : low + _SLICE], ends[low : low + _SLICE]))
        hashes = np.array(list(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit integer) for every row."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint_of(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], names=["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def _syndrome(words: np.ndarray) -> np.ndarray:
    rest = words.astype(np.uint32)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ np.uint32(_GOLAY << (bit - 11)), rest)
    return rest


@cache
def _errors() -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome the error patterns of up to four bits, at most six,
    and which of the six places are filled."""
    patterns = np.array([sum(1 << b for b in c) for w in range(5) for c in combinations(range(23), w)], np.uint32)
    syndromes = _syndrome(patterns)
    order = np.argsort(syndromes, kind="stable")
    first = np.searchsorted(syndromes[order], np.arange(2048))
    place = np.arange(len(order)) - first[syndromes[order]]
    table, filled = np.zeros((2048, 6), np.uint32), np.zeros((2048, 6), bool)
    table[syndromes[order], place] = patterns[order]
    filled[syndromes[order], place] = True
    return table, filled


def near_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the codewords within four bits of each 23-bit word: (n, 6)
    and a mask of the places that hold one."""
    table, filled = _errors()
    found = _syndrome(words)
    return (words[:, None].astype(np.uint32) ^ table[found]) >> 11, filled[found]


def search_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of fingerprints (unsigned): flat keys and the index of each one's
    fingerprint. Fingerprints at most four bits apart have a key in common."""
    a, b, c = values & 0x7FFFFF, values >> 23 & 0x7FFFFF, values >> 46
    always = np.ones((len(values), 1), bool)
    exact = lambda *parts: (np.stack(parts, axis=1).astype(np.uint64), np.repeat(always, len(parts), axis=1))
    near_a, near_b = near_codewords(a), near_codewords(b)
    all_a, all_b, all_c = exact(a), exact(b), exact(c)
    half_a, half_b = exact(a & 0xFFF, a >> 12 | 1 << 12), exact(b & 0xFFF, b >> 12 | 1 << 12)
    half_c = exact(c & 0x1FF, c >> 9 | 1 << 9)
    third_c = exact(c & 0x3F, c >> 6 & 0x3F | 1 << 6, c >> 12 | 2 << 6)
    families = [
        (all_c, near_a),  # C without errors: one of A and B has at most two
        (all_c, near_b),
        (all_a, near_b),  # A without errors, B with at most two
        (all_b, near_a),
        (all_a, half_c),  # A without errors, three in B, one in C
        (all_b, half_c),
        (half_a, near_b, half_c),  # one error in A, one or two in B, one in C
        (half_b, near_a, half_c),
        (half_a, half_b, third_c),  # one error in A, one in B, two in C
    ]
    keys, owners = [], []
    for number, parts in enumerate(families):
        key, kept = np.full((len(values), 1), number, np.uint64), always
        for part, there in parts:
            key = (key[:, :, None] * np.uint64(1 << 23) + part[:, None, :].astype(np.uint64)).reshape(len(values), -1)
            kept = (kept[:, :, None] & there[:, None, :]).reshape(len(values), -1)
        keys.append(key[kept])
        owners.append(np.nonzero(kept)[0])
    return np.concatenate(keys), np.concatenate(owners)


def spanning_links(values: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the given fingerprints just as all links within
    ``max_distance`` would, one per fingerprint at most."""
    left, queue, sources, targets = values[1:], [values[0]], [], []
    while len(left):
        at = queue.pop() if queue else None
        if at is None:
            at, left = left[0], left[1:]
        close = np.bitwise_count(left ^ at) <= max_distance
        if close.any():
            found, left = left[close], left[~close]
            sources.append(np.full(len(found), at))
            targets.append(found)
            queue.extend(found)
    empty = np.zeros(0, values.dtype)
    return np.concatenate([empty, *sources]), np.concatenate([empty, *targets])


def _links(groups: DataFrame, max_distance: int) -> DataFrame:
    """Verified links within groups of (key, low, high), whose rows stand together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((0, 4), np.int64)
        for batch in batches:
            rows = np.concatenate([rest, np.stack([c.to_numpy() for c in batch.columns], axis=1)])
            new = np.concatenate([[0], np.nonzero((rows[1:, :3] != rows[:-1, :3]).any(axis=1))[0] + 1])
            rest = rows[new[-1] :]
            yield from links(rows[: new[-1]], new)
        if len(rest):
            yield from links(rest, np.array([0, len(rest)]))

    def links(rows: np.ndarray, edges: np.ndarray) -> Iterator[pa.RecordBatch]:
        values, sizes = rows[:, 3].view(np.uint64), np.diff(edges)
        pairs = edges[:-1][sizes == 2]
        one, two = values[pairs], values[pairs + 1]
        close = np.bitwise_count(one ^ two) <= max_distance
        found = [(one[close], two[close])]
        for at in np.nonzero(sizes > 2)[0]:
            found.append(spanning_links(values[edges[at] : edges[at + 1]], max_distance))
        both = np.stack([np.concatenate(side) for side in zip(*found)], axis=1)
        both.sort(axis=1)
        both = np.unique(both, axis=0).view(np.int64)
        if len(both):
            yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], names=["a", "b"])

    return groups.select("key", "low", "high", "fingerprint").mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    group_size: int = GROUP_SIZE,
) -> DataFrame:
    """Groups of near-duplicate documents.

    ``docs`` has doc_id and text; other columns are ignored. Texts are compared
    in lower case (A to Z), by shingles of ``shingle_words`` words, repeats
    included; a shorter text is one shingle, and a text without words (or null)
    has fingerprint 0 and links like any other. Fingerprints that differ in at
    most ``max_distance`` bits (4 at most) are linked. Returns one row per row
    of ``docs``: doc_id, fingerprint (signed 64-bit) and component_id, the
    smallest doc_id reachable over links, the document's own included.

    Equal fingerprints are handled once, however many documents share them. A
    key with more than ``group_size`` fingerprints is cut into parts, and every
    two parts meet in a task of their own.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    marked = written(fingerprints(docs, shingle_words), "fingerprints")
    classes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            for low in range(0, len(values), _SLICE):
                part = values[low : low + _SLICE]
                keys, owners = search_keys(part.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(part[owners])], names=["key", "fingerprint"])

    keys = classes.select("fingerprint").mapInArrow(run, "key long, fingerprint long")
    large = keys.groupBy("key").count().where(F.col("count") > group_size)
    parts = F.coalesce(F.ceil(F.col("count") / group_size), F.lit(1))
    groups = (
        keys.join(large, "key", "left")
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .select("key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "fingerprint")
        .repartition("key", "low", "high")
        .sortWithinPartitions("key", "low", "high")
    )
    joined = connected_components(_links(groups, max_distance))
    labels = classes.join(joined, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_doc", F.coalesce("component", "fingerprint").alias("component"))
    smallest = labels.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    return marked.join(labels.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stand for their group in ``groups`` (the result
    of ``near_duplicates``): the one with the smallest doc_id. Rows without a
    doc_id stay; of rows that repeat a doc_id one stays."""
    others = groups.where("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(others, "doc_id", "left_anti").select(docs.columns)
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).union(once)
