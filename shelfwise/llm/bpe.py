"""Byte-level BPE encoding and decoding of whole corpora.

Texts are split into pre-tokens by the tokenizer's pattern, every distinct
pre-token of the corpus is encoded once, and its ids return to each place where
it occurs. Decoding looks ids up in the table of token bytes, whose size is the
vocabulary's.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.word_blocks import BUNDLED, bundled, pack, reassemble, words_of
from shelfwise.workspace import ship_package

# Unicode's White_Space property; Java's own \s knows ASCII only.
_SPACE = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

# The split pattern of byte-level BPE vocabularies, in Java's syntax.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d"
    r"| ?\p{L}+"
    r"| ?\p{N}+"
    rf"| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
    rf"|[{_SPACE}]+(?![^{_SPACE}])"
    rf"|[{_SPACE}]+"
)


def read_ranks(spark, path: str) -> bytes:
    """The content of a rank file (base64 token, space, id on each line)."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


@cache
def _ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@cache
def _encoder(content: bytes):
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=r"[\s\S]+", mergeable_ranks=_ranks(content), special_tokens={})


@cache
def _token_bytes(content: bytes) -> pa.Array:
    ranks = _ranks(content)
    table: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return pa.array(table, pa.binary())


def encode(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Token ids of every row of ``docs`` (with a column doc_id): doc_id, ids.

    A null text counts as empty and has no ids. Rows are kept one to one, with
    repeated and null doc_ids as they are. Special tokens are ordinary text.
    ``docs`` must be read from files (see ``word_blocks``).
    """
    spark = docs.sparkSession
    ship_package(spark)
    content = spark.sparkContext.broadcast(read_ranks(spark, ranks_path))
    tokens = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(SPLIT_PATTERN), F.lit(0))
    packed = pack(docs.select("doc_id", tokens.alias("tokens"), F.lit(False).alias("learn")))

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(content.value)
        for batch in batches:
            coded = batch.column(2).dictionary_encode()
            ids = [np.array(encoder._encode_single_piece(w), "<i4").tobytes() for w in coded.dictionary.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(ids, pa.binary()).take(coded.indices)],
                names=["block", "pos", "ids"],
            )

    words = words_of(packed).select("block", "pos", "word").repartition("word").sortWithinPartitions("word")
    encoded = words.mapInArrow(lambda batches: bundled(encode_words(batches)), BUNDLED)

    def build(doc_ids, lengths, codes, columns) -> pa.Table:
        found = columns["ids"].take(pa.array(codes))
        offsets = np.frombuffer(found.buffers()[1], np.int32, len(found) + 1, found.offset * 4) if len(found) else np.zeros(1, np.int32)
        ids = np.frombuffer(found.buffers()[2], "<i4") if len(found) and offsets[-1] else np.zeros(0, np.int32)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        lists = pa.ListArray.from_arrays(pa.array(offsets[ends] // 4, pa.int32()), pa.array(ids[: offsets[-1] // 4], pa.int32()))
        return pa.table({"doc_id": doc_ids, "ids": lists})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return reassemble(packed, encoded, {"ids": "binary"}, build, f"doc_id {kind}, ids array<int>")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes of the column ``ids``. An id outside the
    vocabulary is an error; null ids give null."""
    spark = encoded.sparkSession
    ship_package(spark)
    content = spark.sparkContext.broadcast(read_ranks(spark, ranks_path))
    at = encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _token_bytes(content.value)
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                lists = part.column(at)
                pieces = table.take(lists.flatten())
                if pieces.null_count:
                    raise ValueError("a token id has no bytes in this vocabulary")
                ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())])
                grouped = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces)
                texts = pc.binary_join(grouped, pa.scalar(b"", pa.binary()))
                texts = pc.if_else(lists.is_null(), pa.scalar(None, pa.binary()), texts)
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=[*part.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{fields}, decoded binary")
