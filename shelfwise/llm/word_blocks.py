"""Give every word of a corpus a value that depends on the whole corpus.

Joining each word occurrence with a global word table would shuffle the corpus
several times over. Here documents are packed into blocks first: a block holds
its distinct words once, and its texts as positions in that list. Only the
distinct words of each block are shuffled to meet the global table; their
values then return in compressed bundles to the block, which puts them back in
text order.

A block is bounded by ``tokens_per_block`` and one document, so no task ever
holds more than that. ``pack`` is evaluated twice (once for the words, once for
the texts), so its input must be read from files, whose rows come in the same
order each time; ``reassemble`` raises an error if the two readings differ.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKENS_PER_BLOCK = 3_000_000
BUNDLE_ROWS = 500_000
BUNDLED = "block long, rows int, data binary"


def _shrink(codes: np.ndarray) -> bytes:
    planes = np.ascontiguousarray(codes.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def restore(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def pack(docs: DataFrame, tokens_per_block: int = TOKENS_PER_BLOCK) -> DataFrame:
    """Blocks of a table (doc_id, tokens, learn).

    ``tokens`` is an array of strings without nulls; ``learn`` says whether the
    document's words count for ``uses``. Returns one row per block: block,
    words (distinct, most frequent first), uses (occurrences of each word in
    learning documents), ids and lengths (of the documents, in order) and codes
    (the texts as compressed positions in ``words``).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            if not batch.num_rows:
                continue
            ends = np.cumsum(pc.list_value_length(batch.column(1)).to_numpy(zero_copy_only=False).astype(np.int64))
            parts = max(1, -(-int(ends[-1]) // tokens_per_block))
            cuts = np.searchsorted(ends, np.arange(1, parts) * (ends[-1] / parts), side="left") + 1
            edges = np.unique(np.concatenate([[0], cuts, [batch.num_rows]]))
            for low, high in zip(edges[:-1], edges[1:]):
                part = batch.slice(low, high - low)
                lengths = pc.list_value_length(part.column(1)).to_numpy(zero_copy_only=False).astype(np.int32)
                coded = part.column(1).flatten().dictionary_encode()
                codes = coded.indices.to_numpy(zero_copy_only=False)
                size = len(coded.dictionary)
                order = np.argsort(-np.bincount(codes, minlength=size), kind="stable")
                rank = np.empty(size, np.int64)
                rank[order] = np.arange(size)
                codes = rank[codes] if size else codes
                learn = np.repeat(part.column(2).to_numpy(zero_copy_only=False).astype(bool), lengths)
                uses = np.bincount(codes[learn], minlength=size).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([block], pa.int64()),
                        pa.ListArray.from_arrays(pa.array([0, size], pa.int32()), coded.dictionary.take(pa.array(order))),
                        pa.ListArray.from_arrays(pa.array([0, size], pa.int32()), pa.array(uses[:size])),
                        pa.ListArray.from_arrays(pa.array([0, len(lengths)], pa.int32()), part.column(0)),
                        pa.array([lengths.tolist()], pa.list_(pa.int32())),
                        pa.array([_shrink(codes)], pa.binary()),
                    ],
                    names=["block", "words", "uses", "ids", "lengths", "codes"],
                )
                block += 1

    schema = (
        "block long, words array<string>, uses array<long>, "
        f"ids array<{docs.schema['doc_id'].dataType.simpleString()}>, lengths array<int>, codes binary"
    )
    return docs.select("doc_id", "tokens", "learn").mapInArrow(run, schema)


def words_of(packed: DataFrame) -> DataFrame:
    """One row per distinct word of each block: block, pos, word, uses."""
    words = packed.select("block", F.posexplode(F.arrays_zip("words", "uses")).alias("pos", "w"))
    return words.select("block", "pos", F.col("w.words").alias("word"), F.col("w.uses").alias("uses"))


def bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows of (block, pos, values) for their way back: up to
    ``BUNDLE_ROWS`` rows at a time, one compressed row per block."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= BUNDLE_ROWS:
            yield _bundle(held)
            held, rows = [], 0
    if rows:
        yield _bundle(held)


def _bundle(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches).sort_by([("block", "ascending"), ("pos", "ascending")]).combine_chunks()
    blocks = table.column("block").to_numpy()
    starts = np.concatenate([[0], np.nonzero(np.diff(blocks))[0] + 1])
    sizes = np.diff([*starts, len(blocks)])
    compressor = zstandard.ZstdCompressor(level=3)
    data = []
    for start, size in zip(starts, sizes):
        part = table.slice(start, size)
        buffers = [np.diff(part.column("pos").to_numpy(), prepend=0).astype("<i4").tobytes()]
        for values in part.columns[2:]:
            if pa.types.is_binary(values.type):
                buffers.append(pc.binary_length(values).to_numpy().astype("<i4").tobytes())
                buffers.append(b"".join(values.to_pylist()))
            else:
                buffers.append(values.to_numpy().tobytes())
        data.append(compressor.compress(b"".join(buffers)))
    return pa.RecordBatch.from_arrays(
        [pa.array(blocks[starts]), pa.array(sizes.astype(np.int32)), pa.array(data, pa.binary())], names=["block", "rows", "data"])


def _unbundle(data: bytes, rows: int, kinds: dict[str, str]) -> pa.Table:
    """Undo ``_bundle`` for one row; ``kinds`` has the NumPy type of each value
    column, or ``binary``."""
    data = zstandard.ZstdDecompressor().decompress(data)
    columns = {"pos": pa.array(np.cumsum(np.frombuffer(data, "<i4", rows)))}
    at = 4 * rows
    for name, kind in kinds.items():
        if kind == "binary":
            ends = np.concatenate([[0], np.cumsum(np.frombuffer(data, "<i4", rows, at))]).astype(np.int32)
            at += 4 * rows
            columns[name] = pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(ends), pa.py_buffer(data[at : at + ends[-1]])])
            at += int(ends[-1])
        else:
            columns[name] = pa.array(np.frombuffer(data, kind, rows, at))
            at += np.dtype(kind).itemsize * rows
    return pa.table(columns)


def reassemble(
    packed: DataFrame,
    bundles: DataFrame,
    kinds: dict[str, str],
    build: Callable[[pa.Array, np.ndarray, np.ndarray, dict[str, pa.Array]], pa.Table],
    schema: str,
) -> DataFrame:
    """Bring word values back to the texts.

    ``bundles`` holds the values as ``bundled`` packs them, with columns of
    ``kinds``. ``build(ids, lengths, codes, columns)`` gets one block: its
    document ids, their numbers of tokens, all tokens as positions, and the
    value columns in order of position; it returns one row per document.
    """

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows != 1:
            raise ValueError("the packed table changed between two readings; write it to files first")
        codes = restore(left.column("codes")[0].as_py())
        parts = [_unbundle(d, n, kinds) for d, n in zip(right.column("data").to_pylist(), right.column("rows").to_pylist())]
        if len(codes) and int(codes.max()) + 1 != sum(p.num_rows for p in parts):
            raise ValueError("the packed table changed between two readings; write it to files first")
        values = pa.concat_tables(parts).sort_by("pos").combine_chunks() if parts else _unbundle(zstandard.ZstdCompressor().compress(b""), 0, kinds)
        columns = {n: values.column(n).combine_chunks() for n in kinds}
        return build(left.column("ids")[0].values, left.column("lengths")[0].values.to_numpy(), codes, columns)

    texts = packed.select("block", "ids", "lengths", "codes")
    return texts.groupBy("block").cogroup(bundles.groupBy("block")).applyInArrow(run, schema)
