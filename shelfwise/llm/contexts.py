"""Count words, word pairs and word triples over a whole corpus.

All are known by their hashes: 63 bits for a word, so that even a billion
different words hardly ever share one; for pairs and triples 12 bits more than
it takes to number all tokens, so that fewer than one in 4,096 new ones is
taken for a known one. Every block of texts (see ``word_blocks``)
counts its own first and sends each distinct key once, with its count, to the
task that owns that range of keys; the totals return to the block in the same
order. The ranges grow in number with the corpus, so that none outgrows a task,
and hashing spreads the keys evenly: a phrase that fills a third of all texts
is still one key per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame

from shelfwise.llm.word_blocks import restore

WORD_BITS = 63
SPARE_BITS = 12
TOKENS_PER_RANGE = 3_000_000


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers as compressed byte planes; planes of zeros vanish."""
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes())


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def _after(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    mixed = (context * np.uint64(0x9E3779B97F4A7C15) + word) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(32)


def context_bits(tokens: int) -> int:
    return min(WORD_BITS, tokens.bit_length() + SPARE_BITS)


def keys(words: list[str], codes: np.ndarray, starts: np.ndarray, tokens: int) -> Iterator[np.ndarray]:
    """The keys of all words; then for every token the key of its pair (with the
    word before), then of its triple. A text's first token follows a start mark;
    ``starts`` has the places of these tokens, ``tokens`` is their number in the
    whole corpus."""
    words = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words), np.uint64, len(words))
    yield words >> np.uint64(64 - WORD_BITS)
    own = words[codes]
    context = own
    for _ in range(2):
        before = np.roll(context, 1)
        before[starts] = 1
        context = _after(before, own)
        yield context >> np.uint64(64 - context_bits(tokens))


def count(packed: DataFrame, tokens: int) -> DataFrame:
    """Occurrences of every block's words, pairs and triples in the learning texts
    of all blocks, as rows (part, block, data, different) that ``totals`` puts
    in place. The sum of ``different`` is the number of different learned words.

    The ids of ``packed`` are structs (doc_id, learn); ``tokens`` is the number
    of tokens in all texts.
    """
    ranges = max(1, -(-tokens // TOKENS_PER_RANGE))
    widths = [np.uint64(-(-(1 << bits) // ranges)) for bits in (WORD_BITS, context_bits(tokens), context_bits(tokens))]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block, words, ids, lengths, codes, word_uses = (batch.column(i)[row] for i in range(6))
                lengths = lengths.values.to_numpy()
                learn = np.repeat(ids.values.flatten()[1].to_numpy(zero_copy_only=False).astype(bool), lengths)
                for order, found in enumerate(keys(words.values.to_pylist(), restore(codes.as_py()), np.cumsum(lengths) - lengths, tokens)):
                    distinct, at = np.unique(found, return_inverse=True)
                    uses = np.bincount(at[learn], minlength=len(distinct)) if order else np.bincount(at, word_uses.values.to_numpy()).astype(np.int64)
                    part = distinct // widths[order]
                    cuts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(part)]])
                    spans = list(zip(cuts[:-1], cuts[1:]))
                    yield pa.RecordBatch.from_arrays([
                        pa.array([order * ranges + int(part[low]) for low, _ in spans], pa.int64()),
                        pa.array([block.as_py()] * len(spans), pa.int64()),
                        pa.array([_pack(np.diff(distinct[low:high], prepend=np.uint64(0))) for low, high in spans], pa.binary()),
                        pa.array([_pack(uses[low:high]) for low, high in spans], pa.binary()),
                    ], names=["part", "block", "keys", "uses"])

    def add(sent: pa.Table) -> pa.Table:
        found = [np.cumsum(_unpack(k.as_py()), dtype=np.uint64) for k in sent.column("keys")]
        distinct, at = np.unique(np.concatenate(found), return_inverse=True)
        uses = np.concatenate([_unpack(u.as_py()) for u in sent.column("uses")])
        total = np.bincount(at, uses, len(distinct)).astype(np.uint64)
        back = np.split(total[at], np.cumsum([len(f) for f in found])[:-1])
        different = np.zeros(len(back), np.int64)
        different[0] = np.count_nonzero(total) if sent.column("part")[0].as_py() < ranges else 0
        return pa.table({"part": sent.column("part"), "block": sent.column("block"), "data": pa.array(map(_pack, back), pa.binary()), "different": different})

    sent = packed.select("block", "words", "ids", "lengths", "codes", "uses").mapInArrow(send, "part long, block long, keys binary, uses binary")
    return sent.groupBy("part").applyInArrow(add, "part long, block long, data binary, different long")


def totals(found: Iterator[np.ndarray], counted: pa.Table) -> Iterator[np.ndarray]:
    """The counts of one block's keys, in the order of ``keys``."""
    counts = np.concatenate([_unpack(d.as_py()) for d in counted.sort_by("part").column("data")]).astype(np.int64)
    for keys_of_order in found:
        distinct, at = np.unique(keys_of_order, return_inverse=True)
        yield counts[: len(distinct)][at]
        counts = counts[len(distinct) :]
