"""Exact search, manifests and whitening against brute-force versions."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import block_search, jobs, manifest, vectors, whitening

ODD_VECTORS = [(9000, None), (9020, []), (9040, [float("nan")] * 8), (9060, [1.0]), (9080, [None] * 8), (None, [1.0] * 8)]


def table_of(spark, rows):
    return spark.createDataFrame([(n, v if v is None else [None if x is None else float(x) for x in v], "x") for n, v in rows], "vec_id long, embedding array<float>, score string")


@pytest.mark.parametrize("shard_rows, query_rows", [(300, 20), (16_384, 4_096)])
def test_exact_search_equals_all_pairs(spark, shard_rows, query_rows):
    rng = np.random.default_rng(1)
    points = (rng.normal(size=(12, 8))[rng.integers(0, 12, 1200)] + 0.2 * rng.normal(size=(1200, 8))).astype(np.float32)
    points[100:400], points[500:520], points[7] = points[100], 0, points[7] * 1000
    rows, width = vectors.whole_numbers(table_of(spark, [*enumerate(points), *ODD_VECTORS]), 64)
    found = defaultdict(list)
    for r in sorted(block_search.top_k(rows, width, lambda i: i % 20 == 0, 10, shard_rows, query_rows).collect(), key=lambda r: r["rank"]):
        found[r.query_id].append((r["rank"], r.vec_id, r.score))
    whole = np.floor(64 * points.astype(float)).astype(int)
    want = {}
    for q in range(0, 1200, 20):
        scores = whole @ whole[q]
        order = [n for n in np.lexsort((np.arange(1200), -scores)) if n != q][:10]
        want[q] = [(rank, n, scores[n]) for rank, n in enumerate(order, 1)]
    assert found == want


def test_exact_search_of_few_large_and_no_vectors(spark):
    few, width = vectors.whole_numbers(table_of(spark, [(0, [1e30, 2]), (1, [1e30, -3]), (1, [1, 1]), (2, [0, 0])]), 64)
    assert [(r.vec_id, r.score) for r in block_search.top_k(few, width, lambda i: i == 0, 5).orderBy("rank").collect()] == [(1, 2**52 - 128 * 192), (1, 2**32 + 128 * 64), (2, 0)]
    none, width = vectors.whole_numbers(table_of(spark, ODD_VECTORS[:3]), 64)
    assert width == 0 and block_search.top_k(none, width, lambda i: i == 0, 5).count() == 0 and whitening.whiten(none, width, 8).count() == 0


def test_blocks_below_the_kth_score_are_skipped():
    blocks = [(np.array([n]), np.array([[n, n]])) for n in range(10)]
    matrix = np.concatenate([m for _, m in blocks])
    untouched = [(ids, None if ids[0] < 7 else rows) for ids, rows in blocks]  # reading a skipped block would fail
    _, ids, scores = block_search.search_blocks(np.array([-1]), np.array([[1, 1]]), np.array([-100]), untouched, matrix, matrix, 3)
    assert ids.tolist() == [9, 8, 7] and scores.tolist() == [18, 16, 14]


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _climb(nodes: list[str], proofs: list[list[str]]) -> str:
    """The root over ``nodes``; adds the digests beside each path to its proof."""
    members = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for run in range(0, len(nodes), 8):
            for i in range(run, min(run + 8, len(nodes))):
                for m in members[i]:
                    proofs[m] += nodes[run:i] + nodes[i + 1 : run + 8]
        members = [sum(members[i : i + 8], []) for i in range(0, len(nodes), 8)]
        nodes = [_sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0]


def test_manifest_equals_a_plain_tree(spark, tmp_path):
    langs = ["en"] * 1100 + ["de"] * 513 + [None] * 9 + ["é", "", "z"] + [f"l{n:02}" for n in range(9)]
    texts = ["Some Text", "plain", None, "", "É" * 9, "word " * 50_000]
    rows = [(n * 7919 % 5003, texts[n % 5] if n % 400 else texts[5], lang, None if n % 3 else "a:b", n if n % 2 else None, "x") for n, lang in enumerate(langs)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, root string").repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in jobs.prove_documents(spark, str(tmp_path)).collect()}
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, text: _sha("".join(map(field, (r[0], r[3], r[2], r[4], text))))
    groups = defaultdict(list)
    for row in sorted(rows):
        groups[row[2]].append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    proofs = {g: [[] for _ in groups[g]] for g in names}
    subroots = [_climb([leaf(r, r[1]) for r in groups[g]], proofs[g]) for g in names]
    upper = [[] for _ in names]
    root = _climb(subroots, upper)
    assert len(found) == len(rows)
    import zlib
    for g, subroot, above in zip(names, subroots, upper):
        for row, proof in zip(groups[g], proofs[g]):
            got = found[row[0]]
            assert (got.leaf, got.subroot, got.root, got.proof_sha256) == (leaf(row, row[1]), subroot, root, _sha("".join(proof + above)))
            changed = zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[1] == "Some Text"
            assert got.verified == (got.folded_root == root) == (not changed)


def test_manifest_of_repeated_rows_one_row_and_none(spark):
    schema = "lang string, id long, leaf string, manifest_root string"
    twice = manifest.prove(manifest.build(spark.createDataFrame([("a", 1, _sha("x"), "y")] * 2 + [("a", None, _sha("z"), "y")], schema), "lang", "id", "leaf"))
    assert [r.manifest_root for r in twice.collect()] == [_sha(_sha("z") + _sha("x") * 2)] * 3
    assert twice.where(manifest.fold("leaf", "manifest_proof") == F.col("manifest_root")).count() == 3
    one = manifest.prove(manifest.build(spark.createDataFrame([(None, 1, _sha("x"), "y")], schema), "lang", "id", "leaf")).first()
    assert one.manifest_root == one.manifest_subroot == _sha("x") and one.manifest_proof == []
    empty = manifest.build(spark.createDataFrame([], schema), "lang", "id", "leaf")
    assert empty.root is None and manifest.prove(empty).count() == 0


def test_whitening_equals_the_eigenvectors(spark):
    rng = np.random.default_rng(2)
    points = (rng.normal(size=(700, 8)) * 2.0 ** -np.arange(8)).astype(np.float32)
    points[:, 7] = points[:, 2]  # a component that depends on another
    points[50:300] = points[50]
    rows, width = vectors.whole_numbers(table_of(spark, [*enumerate(points), *ODD_VECTORS]), 1024, 100_000)
    found = whitening.whiten(rows.repartition(5), width, 8).collect()
    x = np.floor(1024 * points.astype(float)).astype(int) + 100_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(found) == 700 * 7
    white = np.zeros((700, 7))
    for r in found:
        white[r.vec_id, r.component - 1] = r.whitened
        assert r.n == 700 and r.identity_error < 1e-9 and abs(r.explained / (values[r.component - 1] / values.sum()) - 1) < 1e-9
        assert r.deviation == int(((700 * x[r.vec_id] - x.sum(axis=0)) ** 2).sum())
    want = centred @ axes[:, :7] / np.sqrt(values[:7])
    assert np.allclose(white * np.sign((white * want).sum(axis=0)), want, atol=1e-8)


def test_whitening_without_variance_and_beyond_64_bits(spark):
    same, width = vectors.whole_numbers(table_of(spark, [(n, [1, 2]) for n in range(5)]), 1024)
    assert whitening.whiten(same, width, 8).count() == 0
    large, width = vectors.whole_numbers(table_of(spark, [(n, [n % 2 * 1e9, n]) for n in range(100)]), 1024)
    rows = whitening.whiten(large, width, 8).collect()
    assert len(rows) == 200 and {r.deviation for r in rows} == {None} and rows[0].identity_error < 1e-9
