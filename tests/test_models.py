"""Fitted models: the facts that do not depend on the solver's numbers."""

from __future__ import annotations

import math
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shelfwise import workspace
from shelfwise.operators import clustering as K
from shelfwise.operators import joint_kmeans as J
from shelfwise.plans import cluster_jobs, model_jobs
from shelfwise.sources import tables


def test_fit_als_ids_and_factors(spark, sf0001):
    rows = model_jobs.fit_als(spark, sf0001).collect()
    facts = tables.receipt_facts(spark, sf0001).where(F.col("quantity").isNotNull())
    users = {r[0] for r in facts.select("contact_id").distinct().collect()}
    items = {r[0] for r in facts.select("product_id").distinct().collect()}
    assert {r.id for r in rows if r.side == "user"} == users
    assert {r.id for r in rows if r.side == "item"} == items
    for r in rows:
        assert len(r.features) == 10 and all(math.isfinite(v) and v >= 0 for v in r.features)


def test_train_evaluate_als_report(spark, sf0001):
    report = {r.metric: r for r in model_jobs.train_evaluate_als(spark, sf0001).collect()}
    assert set(report) == {"rmse", "precision_at_5", "ndcg_at_5", "map"}
    assert report["rmse"].value >= 0
    for m in ("precision_at_5", "ndcg_at_5", "map"):
        assert 0 <= report[m].value <= 1
    assert (report["rmse"].rank, report["rmse"].max_iter, report["rmse"].reg_param) == (10, 10, 0.1)


def test_recommend_top3_named_laws(spark, sf0001):
    rows = model_jobs.recommend_top3_named(spark, sf0001).collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user_id, []).append(r)
    for recs in by_user.values():
        recs.sort(key=lambda r: r.rank)
        assert [r.rank for r in recs] == list(range(1, len(recs) + 1))
        assert all(a.score >= b.score for a, b in zip(recs, recs[1:]))
    assert all(r.name is None or "(" not in r.name.split(" ")[0] for r in rows)


def test_embedding_vocabulary(spark, sf0001):
    from shelfwise.operators.splits import customers_on_side

    train = customers_on_side(tables.receipt_facts(spark, sf0001), "train")
    counts = Counter(r[0] for r in train.select("product_id").collect())
    got = model_jobs.train_basket_embeddings(spark, sf0001).collect()
    assert {r.product_id for r in got} == {p for p, n in counts.items() if n >= 5}
    assert all(len(r.vector) == 100 and all(math.isfinite(v) for v in r.vector) for r in got)


def test_product_clusters_are_nearest_centres(spark, sf001):
    assigned = {r.product_id: r.cluster for r in cluster_jobs.train_product_clusters(spark, sf001).collect()}
    vectors = {r.product_id: np.array(r.vector) for r in tables.product_vectors(spark, sf001).collect()}
    assert set(assigned) == set(vectors)
    assert set(assigned.values()) <= set(range(21))
    centres = {}
    for c in set(assigned.values()):
        members = [vectors[p] for p, k in assigned.items() if k == c]
        centres[c] = np.mean(members, axis=0)
    # Each centre is the mean of its members after convergence; members sit
    # at least as close to their own centre as to the others, up to ties.
    close = sum(
        1
        for p, c in assigned.items()
        if np.linalg.norm(vectors[p] - centres[c]) <= min(np.linalg.norm(vectors[p] - m) for m in centres.values()) + 1e-6
    )
    assert close / len(assigned) > 0.95


def test_sub_clusters_nest_in_largest_parent(spark, sf001):
    rows = cluster_jobs.train_sub_clusters(spark, sf001).collect()
    sizes = Counter(r.cluster for r in rows)
    parent = min(sizes, key=lambda c: (-sizes[c], c))
    for r in rows:
        if r.cluster == parent:
            assert r.sub_cluster is not None and 0 <= r.sub_cluster < 8
        else:
            assert r.sub_cluster is None


def test_sweep_marks_best(spark, sf0001):
    rows = cluster_jobs.sweep_cluster_counts(spark, sf0001).collect()
    distinct = tables.product_vectors(spark, sf0001).select("vector").distinct().count()
    assert sorted(r.n_clusters for r in rows) == [k for k in range(5, 200) if k < distinct]
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1
    best = max(rows, key=lambda r: (r.score, -r.n_clusters))
    assert chosen[0].n_clusters == best.n_clusters
    assert all(-1 <= r.score <= 1 for r in rows)


def test_best_cluster_counts_follow_the_sweep(spark, sf0001):
    sweep = cluster_jobs.sweep_cluster_counts(spark, sf0001).collect()
    best = cluster_jobs.best_cluster_counts(spark, sf0001).collect()
    want = sorted(sweep, key=lambda r: (-r.score, r.n_clusters))[:5]
    assert [r.n_clusters for r in best] == [r.n_clusters for r in want]
    assert [r.position for r in best] == list(range(1, len(want) + 1))
    assert best[0].n_clusters == [r for r in sweep if r.chosen][0].n_clusters


def test_changed_vectors_are_swept_again(spark, tmp_path):
    rng = np.random.default_rng(4)
    for groups in (6, 9):
        centres = 20 * rng.normal(size=(groups, 4))
        rows = [(str(n), (centres[n % groups] + rng.normal(size=4)).tolist()) for n in range(40)]
        spark.createDataFrame(rows, "word string, vector array<float>").write.mode("overwrite").parquet(str(tmp_path / "word_vectors.parquet"))
        assert cluster_jobs.best_cluster_counts(spark, str(tmp_path)).first().n_clusters == groups


def test_sweep_recovers_planted_clusters(spark):
    # Made-up points: three well separated groups of twenty.
    rng = np.random.default_rng(1)
    rows = []
    for g, centre in enumerate(([10.0, 0.0], [0.0, 10.0], [-10.0, -10.0])):
        for i in range(20):
            rows.append((g * 100 + i, (np.array(centre) + rng.normal(0, 0.5, 2)).tolist()))
    points = spark.createDataFrame(rows, "product_id INT, vector ARRAY<DOUBLE>")
    scores = dict(K.sweep(points, [2, 3, 4, 5]))
    assert max(scores, key=scores.get) == 3


def test_points_are_compared_with_centres_near_them_only():
    # Made-up points: twelve groups far apart, with centres of three models among them.
    rng = np.random.default_rng(7)
    groups = 1000 + 30 * rng.normal(size=(12, 8))
    x = np.repeat(groups, 50, axis=0) + rng.normal(size=(600, 8))
    models = [x[rng.choice(600, k, replace=False)] + 0.1 for k in (3, 40, 90)]
    batch = pa.record_batch([pa.array(x.tolist())], names=["v"])
    reach, ready, looked_at, seen = J.Reach(groups, models), J.Models(models), 0, 0
    for part, short, lengths, away in J.groups([batch], groups):
        for centres, (among, own) in zip(models, ready.nearest(part, short, lengths, reach.within(away))):
            exact = ((part[:, None] - centres) ** 2).sum(axis=2)
            assert (among[own] == exact.argmin(axis=1)).all()
            looked_at += len(part) * len(among)
        seen += len(part)
    assert seen == 600 and looked_at < 600 * 133 / 4


def test_scores_of_a_sweep_are_exact_silhouettes(spark):
    # Made-up points in eight groups, one of them a single point, and some repeated.
    rng = np.random.default_rng(8)
    x = np.repeat(20 * rng.normal(size=(8, 5)), [1, 20, 20, 20, 20, 20, 20, 20], axis=0) + rng.normal(size=(141, 5))
    x = np.concatenate([x, x[:30]])
    points = spark.createDataFrame([(v.tolist(),) for v in x], "v array<double>").repartition(3)
    marks = J.landmarks(points, 3)
    models = J.fit_all(J.arrange(points, marks), [2, 8, 30], 5, 3, marks)
    square = ((x[:, None] - x) ** 2).sum(axis=2)
    for centres, score in zip(models, K.silhouettes_of_models(points, models, vec="v", marks=marks)):
        own = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        want = []
        for i, c in enumerate(own):
            others = min(square[i, own == o].mean() for o in set(own) - {c})
            a = square[i, own == c].sum() / max((own == c).sum() - 1, 1)
            want.append((others - a) / max(others, a) if (own == c).sum() > 1 else 0.0)
        assert abs(score - np.mean(want)) < 1e-9


def test_jobs_of_a_sweep_do_not_follow_the_number_of_counts(spark):
    rng = np.random.default_rng(2)
    points = spark.createDataFrame([(rng.normal(size=3).tolist(),) for _ in range(400)], "vector array<double>")
    sc, jobs = spark.sparkContext, []
    for ks in ([20], list(range(17, 33))):
        sc.setJobGroup(f"sweep-{len(ks)}", "")
        assert [k for k, _ in K.sweep(points, ks, max_iter=3)] == ks
        jobs.append(len(sc.statusTracker().getJobIdsForGroup(f"sweep-{len(ks)}")))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[1] <= jobs[0] + 3


def test_sub_clusters_can_cover_every_product(spark, sf001):
    import tempfile

    out = tempfile.mkdtemp(prefix="clusters-")
    rows = cluster_jobs.two_level_clusters(tables.product_vectors(spark, sf001), out, assign_all=True).collect()
    assert all(r.sub_cluster is not None and 0 <= r.sub_cluster < 8 for r in rows)


def test_threads_ship_the_package_once(spark, monkeypatch):
    archive, added = workspace._package_archive(), []
    monkeypatch.setattr(workspace, "_SHIPPED", set())
    monkeypatch.setattr(workspace, "_package_archive", lambda: (time.sleep(0.5), archive)[1])
    monkeypatch.setattr(type(spark.sparkContext), "addPyFile", lambda _, path: added.append(path))
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(workspace.ship_package, [spark] * 4))
    assert len(added) == 1
