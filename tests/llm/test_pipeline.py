"""What each stage of the corpus pipeline leaves of a small invented corpus."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from runledger.llm import language, repeats

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, found long, score double"


def invented_corpus() -> dict[int, tuple[str | None, str | None]]:
    """Random texts of two made-up languages, and rows that single stages should change or drop."""
    rng = random.Random(11)

    def text(lang, n=60):
        syllables = {"aa": ["ba", "lo", "mi", "tu", "ren"], "bb": ["zsk", "gru", "och", "wyn", "eth"]}[lang]
        return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))

    rows = {i: (text(x), x) for i in range(60) for x in [("aa", "bb")[i % 2]]}
    near = rows[4][0].split(" ")
    near[-1] = "changed"
    passage = text("aa", 40)
    rows |= {100: ("12 34 !! 56", "aa"), 101: (None, "aa"), 102: ("漢字仮名交文書" * 30, None),  # not of these languages
             110: (rows[3][0].upper(), "bb"), 111: (rows[3][0], "bb"),  # exact copies: the last one stays
             120: (" ".join(near), "aa"),  # nearly the same as 4
             130: (f"{text('aa')} é� {passage} é {text('aa', 9)}", "aa"), 131: (f"{text('aa')} è {passage} è", "aa")}
    return rows


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(i, t, lang, f"s{i % 3}", len(t or ""), "clash", 7, -1.0) for i, (t, lang) in invented_corpus().items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_every_stage_does_its_part(spark, corpus, tmp_path):
    texts = {i: t for i, (t, _) in invented_corpus().items()}
    docs, left = corpus, {}
    for n, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{n}")
        docs = spark.read.parquet(f"{tmp_path}/{n}")
        if name != "packing":
            assert docs.columns == corpus.columns
            left[name] = {r["doc_id"]: r for r in docs.collect()}
            assert {(r["kept"], r["found"], r["score"]) for r in left[name].values()} == {("clash", 7, -1.0)}
    expected = set(texts) - {100, 101, 102}
    assert set(left["language identification"]) == expected
    expected -= {3, 110}
    assert set(left["exact deduplication"]) == expected
    expected -= {120}
    assert set(left["similar texts"]) == expected
    found = left["repeated passages"]
    assert set(found) == expected
    assert {i for i in found if found[i]["text"] != texts[i]} == {131}
    assert found[131]["text"] == texts[131].split(" è ")[0] + " è è" or len(found[131]["text"]) < len(texts[131]) - 100
    assert found[130]["text"].count("�") == 1 and found[131]["n_chars"] == len(found[131]["text"])
    pieces = docs.groupBy("doc_id", "doc_tokens").sum("length").collect()
    assert {r["doc_id"] for r in pieces} == expected and all(r[1] == r[2] for r in pieces)


def test_cut_characters_go_and_replacement_characters_stay(spark, corpus):
    import pandas as pd
    texts = repeats.whole_characters.func(pd.Series([b"a\xc3 \xef\xbf\xbd\xa9b", None]))
    assert texts.tolist() == ["a �b", None]


def test_without_labels_no_language_is_known(spark, corpus):
    model = language.fit(corpus.where("false"))
    found = language.identify(corpus.select("doc_id", "text"), model)
    assert {(r["lang_pred"], r["score"]) for r in found.collect()} == {("und", 0.0)}
    assert {r["doc_id"] for r in found.where("rejected").collect()} == {100, 101}
    assert language.identify(corpus.where("false"), model).count() == 0


def test_empty_table(spark, corpus):
    docs = corpus.where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.count() == 0
