"""Archives, url rules, chats and vectors against brute-force versions."""

from __future__ import annotations

import hashlib
import struct

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm import chat, neighbours, url_rules, warc

PAGE = "<p>" + "made up for this test " * 10 + "</p>"


def test_archive_round_trip(spark, tmp_path):
    rows = [(1, "http://a.org/x y\r\nz", PAGE), (2, None, PAGE), (3, "http://b.org", "short"), (4, "http://b.org", "short"), (5, "u", None), (6, "u", "é" * 200_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = str(tmp_path / "archive")
    warc.write_archive(pages, folder, frame_bytes=1000)
    found = {r.page_id: r for r in warc.read_archive(spark, folder).collect()}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert found[page_id].payload_bytes == len(payload)
        assert found[page_id].payload_digest == hashlib.sha256(payload).hexdigest()
        assert found[page_id].refers_to == (1 if page_id == 2 else None)
        assert found[page_id].payload == (None if page_id == 2 else payload)
    index = spark.read.parquet(f"{folder}/index")
    assert PAGE.encode() in warc.read_record(index, folder, 1)
    for file in (tmp_path / "archive" / "data").glob("*.zst"):
        data = file.read_bytes()
        frames, _, magic = struct.unpack("<IBI", data[-9:])
        assert magic == 0x8F92EAB1 and frames == index.where(f"file = '{file.name}'").select("frame").distinct().count()


def test_longest_rule_decides(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("a.example.org", "/es/x", "allow"), ("com", "/de", "block"), ("com", "/de", "allow")]
    urls = ["http://org/", "https://Example.ORG/es/1?q", "http://a.example.org/es/xy#t", "http://b.a.example.org/es/x", "http://nexample.org/es/", "http://x.com/de/",
            "http://x.com", None, "", "no scheme", "http://x.org", "http://x.org?/", "a://b://c.com/de", "http://x.com/de/"]
    table = spark.createDataFrame([(n, u, "x", 1) for n, u in enumerate(urls)], "page_id long, url string, top string, share int")
    found = url_rules.judge(table, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert {r.page_id: r.rule for r in found} == {
        0: "org/", 1: "example.org/es/", 2: "a.example.org/es/x", 3: "a.example.org/es/x", 4: "org/", 5: "com/de", 6: None, 7: None, 8: None, 9: None, 10: None, 11: None,
        12: None, 13: "com/de"}
    assert {r.verdict for r in found if r.rule == "com/de"} == {"block"}


def test_chats_read_back(spark):
    @settings(max_examples=15, deadline=None)
    @given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "<|turn|>"]), st.text(alphabet="<[|\\/>]sINST\nSY end", max_size=30)), min_size=1, max_size=30))
    def check(turns):
        table = spark.createDataFrame([(1, n, *t) for n, t in enumerate(turns)], "conv_id long, turn long, role string, text string")
        row = chat.format_conversations(table).withColumn("full", chat.full_text("segments")) \
            .select(chat.read_turns("full").alias("turns"), chat.learned_text("segments").alias("learned")).first()
        assert [tuple(t) for t in row.turns] == turns
        assert row.learned == "".join(text for role, text in turns if role == "assistant")

    check()


def test_neighbours_reach_the_exact_ones(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[200:260] = vectors[7]
    rows = [(n, [float(x) for x in v]) for n, v in enumerate(vectors)] + [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [1.0]), (9080, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found: dict[int, list[int]] = {}
    for r in sorted(neighbours.nearest(table, lambda i: i % 20 == 0, k=10).collect(), key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert set(found) == set(range(0, 1500, 20))
    exact = vectors.astype(float)
    hits = 0
    for query, got in found.items():
        scores = exact @ exact[query]
        order = [n for n in np.lexsort((np.arange(len(exact)), -scores)) if n != query][:10]
        hits += len(set(order) & set(got))
    assert hits / (10 * len(found)) >= 0.9
    assert neighbours.nearest(table.where("vec_id >= 9000 and vec_id != 9060"), lambda i: i % 20 == 0).count() == 0


def test_long_vectors_are_found_and_find_others(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(4000, 16)) * np.exp(rng.normal(size=(4000, 1)))
    vectors[[100, 1001, 2002]] *= 1000
    vectors = vectors.astype(np.float32)
    table = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found: dict[int, set[int]] = {}
    for r in neighbours.nearest(table, lambda i: i % 100 == 0, k=10).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    assert set(found) == set(range(0, 4000, 100)) and {len(got) for got in found.values()} == {10}
    scores = vectors.astype(float) @ vectors[::100].astype(float).T
    scores[np.arange(0, 4000, 100), np.arange(40)] = -np.inf
    best = np.argsort(-scores, axis=0)[:10].T
    assert sum(len(found[100 * n] & set(row.tolist())) for n, row in enumerate(best)) / 400 >= 0.9


def test_equal_vectors_find_each_other(spark):
    table = spark.createDataFrame([(n, [1.0, 2.0]) for n in range(30)], "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, lambda i: i == 3, k=20).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [n for n in range(21) if n != 3]
