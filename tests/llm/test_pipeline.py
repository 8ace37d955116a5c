"""The corpus pipeline from documents to token ids, on small made-up tables."""

from __future__ import annotations

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, text_hash string, lang_pred string"
STORY = "the quick brown fox jumps over the lazy dog while seven small birds sing in the old tree behind our house"
QUESTION = "Anna has 3 apples and gives 2 apples to Ben, how many apples does Anna keep today"
# Made up for this test, the token included.
TEXTS = [STORY, STORY, f"so {QUESTION} or not", 'they wrote token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" on the wall of the old house', None, "", "12 34", "der hund und die katze gehen in das haus"]


@pytest.mark.parametrize("labels", ["all", "none", "no rows"])
def test_all_stages(spark, tmp_path, monkeypatch, labels):
    langs = ["en"] * 7 + ["de"] if labels == "all" else [None] * 8
    rows = [(n, text, lang, "a/b", None if text is None else len(text), "s", "t", "l") for n, (text, lang) in enumerate(zip(TEXTS, langs))]
    spark.createDataFrame(rows if labels != "no rows" else [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = {}
    write = corpus_pipeline.written

    def keep(df, name):
        kept[name] = write(df, name)
        return kept[name]

    monkeypatch.setattr(corpus_pipeline, "written", keep)
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    if labels == "no rows":
        assert tokens == []
        return
    assert {r.doc_id for r in kept["language"].collect()} == {0, 1, 2, 3, 7}
    assert {r.doc_id for r in kept["near_duplicates"].collect()} == {0, 2, 3, 7}
    assert {r.doc_id for r in kept["benchmark_leaks"].collect()} == {0, 3, 7}
    clean = {r.doc_id: r for r in kept["secrets"].collect()}
    assert clean[3].text == 'they wrote token = "<secret>" on the wall of the old house' and clean[3].n_chars == len(clean[3].text)
    assert clean[0].text == STORY and all((r.score, r.text_hash, r.lang_pred) == ("s", "t", "l") for r in clean.values())
    assert {r.doc_id for r in tokens} == {0, 3, 7} and all(r.n_tokens == len(r.ids) > 0 for r in tokens)
