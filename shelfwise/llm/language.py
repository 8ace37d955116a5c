"""Language identification by cross-parsing entropy.

For every language, a suffix automaton of labelled text recognises each
substring of it. A new text is read as a sequence of longest matches against
that automaton: the better the language fits, the longer the matches and the
fewer the phrases. A phrase costs the bits of a position in the labelled text,
which makes languages with more or less of it comparable; the cheapest wins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.workspace import ship_package

UNDETERMINED = "und"
SAMPLE_DOCS = 60
SAMPLE_CHARS = 30_000
ALPHABET = 60
_SHARES = 64

# Parsed side by side; each stretch starts a phrase of its own.
_STRETCH = 256
_SLICE_CHARS = 4_000_000


class LanguageModel:
    """One automaton per language over a common alphabet.

    Code 0 stands for everything between words, the last but one for letters
    outside the alphabet, and the last one for padding.
    """

    def __init__(self, texts: dict[str, str]):
        counts = Counter(c for text in texts.values() for c in text.lower() if c.isalpha())
        self.letters = "".join(sorted(c for c, _ in counts.most_common(ALPHABET)))
        self.width = len(self.letters) + 3
        self.languages = sorted(texts)
        self.tables, self.costs = [], []
        for language in self.languages:
            codes, _ = self.codes([texts[language]])
            self.tables.append(self._automaton(codes.tolist()))
            self.costs.append(float(np.log2(len(codes) + 2)))

    def codes(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all texts in one array, and where each text ends in it."""
        points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "replace"), "<u4")
        codes = _letter_codes(self.letters)[points]
        keep = (codes != 0) | (np.concatenate([[1], codes[:-1]]) != 0)
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
        return codes[keep], np.cumsum(keep)[ends - 1]

    def _automaton(self, codes: list[int]) -> np.ndarray:
        """Transitions as a flat table: the next state's row, doubled, plus one
        where a phrase ends and the next one starts with this code."""
        following: list[dict[int, int]] = [{}]
        link, length, last = [-1], [0], 0
        for code in codes:
            state = len(following)
            following.append({})
            length.append(length[last] + 1)
            link.append(0)
            at = last
            while at != -1 and code not in following[at]:
                following[at][code] = state
                at = link[at]
            if at != -1:
                target = following[at][code]
                if length[at] + 1 == length[target]:
                    link[state] = target
                else:
                    clone = len(following)
                    following.append(dict(following[target]))
                    length.append(length[at] + 1)
                    link.append(link[target])
                    while at != -1 and following[at].get(code) == target:
                        following[at][code] = clone
                        at = link[at]
                    link[target] = link[state] = clone
            last = state
        restart = np.ones(self.width, np.int32)
        for code, target in following[0].items():
            restart[code] = target * self.width * 2 + 1
        table = np.tile(restart, (len(following), 1))
        for state, targets in enumerate(following):
            for code, target in targets.items():
                table[state, code] = target * self.width * 2
            table[state, -1] = state * self.width * 2
        return table.ravel()

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Longest-match phrases of each text for each language: (texts, languages)."""
        codes, ends = self.codes(texts)
        sizes = np.diff(np.concatenate([[0], ends]))
        pieces = np.maximum(1, -(-sizes // _STRETCH))
        owner = np.repeat(np.arange(len(texts)), pieces)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = (ends - sizes)[owner] + number * _STRETCH
        at = starts + np.arange(_STRETCH)[:, None]
        grid = np.where(at < ends[owner], codes[np.minimum(at, max(len(codes) - 1, 0))], self.width - 1).astype(np.int32)
        found = np.empty((len(texts), len(self.tables)))
        for n, table in enumerate(self.tables):
            state, breaks = np.zeros(len(owner), np.int32), np.ones(len(owner), np.int32)
            for row in grid:
                step = table[state + row]
                breaks += step & 1
                state = step >> 1
            found[:, n] = np.bincount(owner, breaks, len(texts))
        return found

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """A language for each text, and the runner-up's share of the cost."""
        texts = [t or "" for t in texts]
        if not self.languages:
            return [None if any(map(str.isalpha, t)) else UNDETERMINED for t in texts], np.zeros(len(texts))
        costs = self.phrases(texts) * np.array(self.costs)
        best = costs.argmin(axis=1)
        first = costs[np.arange(len(texts)), best]
        costs[np.arange(len(texts)), best] = np.inf
        second = costs.min(axis=1)
        scores = np.where(np.isinf(second), 1.0, 1.0 - first / (first + np.where(np.isinf(second), 1.0, second)))
        known = [any(map(str.isalpha, t)) for t in texts]
        return [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)], np.where(known, scores, 0.0)


@cache
def _letter_codes(letters: str) -> np.ndarray:
    codes = np.fromiter((c for c in map(str.isalpha, map(chr, range(0x110000)))), np.uint8, 0x110000) * np.uint8(len(letters) + 1)
    for number, letter in enumerate(letters, start=1):
        codes[ord(letter)] = number
        if len(letter.upper()) == 1:
            codes[ord(letter.upper())] = number
    return codes


def fit(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS) -> LanguageModel:
    """Learn from (text, lang) rows; rows with a null or empty text or lang are left out.

    A model is fitted on a bounded sample: for each language the
    ``sample_docs`` texts with the smallest hashes (equal texts once), with an
    equal share of ``sample_chars`` characters from each, from a place that
    depends on the hash. The number of languages is taken to be small. Without
    usable rows the model knows no language.
    """
    share = max(1, sample_chars // sample_docs)
    usable = labelled.where("lang is not null and text is not null and text != ''").withColumn("h", F.xxhash64("text"))
    chosen = usable.select("lang", "h").distinct()
    # First within shares of a language, so that its last ranking has few rows.
    for keys in (["lang", F.pmod("h", F.lit(_SHARES))], ["lang"]):
        order = Window.partitionBy(*keys).orderBy("h")
        chosen = chosen.withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample_docs)
    # Only the few chosen texts leave their place, cut to what is used.
    hashes = sorted({row.h for row in chosen.select("h").collect()})
    start = F.pmod("h", F.greatest(F.length("text") - share, F.lit(0)) + 1).cast("int") + 1
    stretch = F.substring(F.col("text"), start, F.lit(share)).alias("text")
    rows = usable.where(F.col("h").isin(hashes)).select("lang", "h", stretch).groupBy("lang", "h").agg(F.min("text").alias("text")).collect() if hashes else []
    texts: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.h)):
        texts.setdefault(row.lang, []).append(row.text)
    return LanguageModel({lang: "\n".join(parts) for lang, parts in texts.items()})


def identify(docs: DataFrame, model: LanguageModel, language: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add two columns, ``lang_pred`` and ``score`` or as named, to every row of ``docs``.

    Only the column ``text`` is used, in full. The language is ``und`` with
    score 0 where the text is null or has no letter. The score is from 0.5 (two
    languages fit equally well; the first by name is taken) towards 1. A model
    without languages gives null and 0 for texts with letters. Columns of these
    names in ``docs`` are replaced.
    """
    docs = docs.drop(language, score)
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ends = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(at)), 0).to_numpy().astype(np.int64))
            edges = np.unique(np.concatenate([[0], np.searchsorted(ends, np.arange(_SLICE_CHARS, ends[-1], _SLICE_CHARS)) + 1, [batch.num_rows]]))
            for low, high in zip(edges[:-1], edges[1:]):
                part = batch.slice(low, high - low)
                languages, scores = shared.value.predict(part.column(at).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                    names=[*part.schema.names, language, score],
                )

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}`{language}` string, `{score}` double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning, by a hash of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
