"""Phrases counted in shared chunks against counting every text word by word."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from runledger.llm import collocations as C

SCHEMA = "text string, lang string, phrase string, n long"


def counted(texts, least, top):
    counts = defaultdict(Counter)
    for text, lang in texts:
        lower = "".join(x.lower() if x.isascii() else x for x in text or "")
        for part in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", part)
            for k in range(4):
                counts[lang or "und"].update(" ".join(words[i:i + k]) for i in range(len(words) - max(k, 1) + 1))
    result = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if a >= least and " " in p}
        rows = []
        for p, a in phrases.items():
            around = [b for q, b in phrases.items() if q != p and f" {p} " in f" {q} "]
            if any(100 * b >= 50 * a for b in around):
                continue
            words = p.split(" ")
            parts = [(f[" ".join(words[:k])], f[" ".join(words[k:])]) for k in range(1, len(words))]
            score, k = min((1_000_000 * a * a // (l * r), k) for k, (l, r) in enumerate(parts))
            rows.append((-score, -a, p.encode(), *parts[k]))
        for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:top], 1):
            result.append((lang, rank, p.decode(), -a, l, r, f[""], -score))
    return sorted(result)


@pytest.mark.parametrize("chunk_words, top", [(16, 2000), (2, 5), (1, 2000)])
def test_phrases_match_brute_force(spark, monkeypatch, chunk_words, top):
    monkeypatch.setattr(C, "CHUNK_WORDS", chunk_words)
    rng = random.Random(chunk_words)
    words = ["a", "b", "C", "d", "é", "É", "x y", "new", "York", "city", "of"]
    texts = [("".join(rng.choice(words) + rng.choice([" "] * 8 + ["\t ", ", ", ".\n", " \r"]) for _ in range(rng.randint(0, 80))),
              rng.choice(["en", "fr", None])) for _ in range(60)]
    texts += [texts[0]] * 12 + [(None, "en"), ("", "xx"), (" ?! ", "xx"), ("new york city " * 3000, "en"), ("z " * 500, "fr")]
    found = C.collocations(spark.createDataFrame([(*x, "clash", 1) for x in texts], SCHEMA).repartition(3), 5, top)
    assert sorted(map(tuple, found.collect())) == counted(texts, 5, top)


def test_products_may_pass_64_bits(spark, monkeypatch):
    many = 5_000_000_000
    chunks = spark.createDataFrame([("en", "big deal", many), ("en", "big", 1), ("en", "deal", 3)],
                                   "lang string, chunk string, n long")
    monkeypatch.setattr(C, "parse", lambda docs: chunks)
    row, = C.collocations(chunks).collect()
    assert row.asDict() == {"lang": "en", "rank": 1, "phrase": "big deal", "a": many, "l": many + 1, "r": many + 3,
                            "n": 2 * many + 4, "score": 1_000_000 * many ** 2 // ((many + 1) * (many + 3))}


def test_filter_reaches_the_driver_in_few_rows(spark, monkeypatch):
    rows = []
    collect = DataFrame.collect
    monkeypatch.setattr(DataFrame, "collect", lambda df: rows.extend(collect(df)) or rows)
    monkeypatch.setattr(DataFrame, "toPandas", lambda df: pytest.fail("the filter came row by row"))
    phrases = spark.range(50_000).selectExpr("concat('word ', id) AS phrase")
    bits = C.filter_of(phrases)
    assert 0 < len(rows) <= C.FILTER_BITS // 8 // C.PAGE_BYTES
    at = C.places(pa.array([f"word {i}" for i in range(50_000)]))
    assert (bits[at >> 3] >> (at & 7) & 1).all() and np.unpackbits(bits).sum() == len(set(at.tolist()))


def test_empty_table(spark):
    assert C.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
