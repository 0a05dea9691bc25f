"""Corpus operators against brute force on small invented texts, odd rows included."""

from __future__ import annotations

import hashlib
import json
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from runledger.llm import (byte_bpe, exact_dedup, hilbert_shards, language, packing, prefix_forest, repeats,
                           similar_texts, storage, suffix_tree_lm, tool_calls)
from runledger.llm.components import connected

SYLLABLES = "ka lo mi tu re sa né po".split()


def invented_texts() -> dict[int, str | None]:
    """Random words, with copies, near copies, shared passages, repeats and texts that hold next to nothing."""
    rng = random.Random(7)

    def words(n):
        return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))

    passage = words(60)
    texts: list[str | None] = [words(rng.randint(1, 150)) for _ in range(40)]
    texts += [texts[3], texts[3], texts[4].upper() if texts[4] else "", f"{words(20)} {passage} {words(5)}",
              f"{passage}\n{words(30)}", f"{words(90)} ", None, None, "", "   ", "x", "é" * 400, "ab " * 300]
    for source in (45, 10, 12):
        changed = (texts[source] or "").split(" ")
        changed[len(changed) // 2] = "changed"
        texts.append(" ".join(changed))
    return dict(enumerate(texts))


TEXTS = invented_texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "kept", -1, f"s{i % 3}" if i % 7 else None) for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, shard int, source string").repartition(3)


def by_id(df) -> dict[int, dict]:
    return {r["doc_id"]: r.asDict() for r in df.collect()}


def ascii_lower(text: str | None) -> bytes:
    return (text or "").encode().lower()


def test_exact_dedup_keeps_the_largest_id(spark, docs, tmp_path):
    index = exact_dedup.DigestIndex(spark, f"file://{tmp_path}/index", 3)
    found = by_id(index.add(docs))
    groups: dict[bytes, list[int]] = {}
    for i, text in TEXTS.items():
        groups.setdefault(ascii_lower(text), []).append(i)
    for text, ids in groups.items():
        for i in ids:
            assert found[i] == {"doc_id": i, "keep_id": max(ids), "group_size": len(ids), "kept": i == max(ids),
                                "text_sha256": hashlib.sha256(text).hexdigest()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exact_copies_match_their_sql(spark, folder):
    import duckdb
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{root}/documents.parquet')")
    expected = con.execute(exact_dedup.EXACT_COPIES_SQL).fetchall()
    assert sorted(map(tuple, exact_dedup.exact_copies(spark, root).collect())) == sorted(expected)


def test_exact_dedup_index_outlives_its_session_object(spark, docs, tmp_path):
    location = f"file://{tmp_path}/index"
    exact_dedup.DigestIndex(spark, location, 3).add(docs.where("doc_id < 20"))
    later = by_id(exact_dedup.DigestIndex(spark, location, 3).add(
        spark.createDataFrame([(900, TEXTS[5]), (901, "all new"), (902, "ALL new")], "doc_id long, text string")))
    assert (later[900]["kept"], later[900]["keep_id"]) == (False, 5)
    assert (later[901]["kept"], later[902]["kept"], later[901]["keep_id"]) == (False, True, 902)
    assert exact_dedup.DigestIndex(spark, location, 3).add(docs.where("false")).count() == 0


@pytest.mark.parametrize("most_spans", [repeats.MOST_SPANS, 2, 0])
def test_repeated_strings_match_brute_force(docs, monkeypatch, most_spans):
    monkeypatch.setattr(repeats, "MOST_SPANS", most_spans)
    found = by_id(repeats.remove_repeats(docs, 40))
    seen = set()
    for i, text in TEXTS.items():
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 39):
            if data[p:p + 40] in seen:
                gone[p:p + 40] = True
            seen.add(data[p:p + 40])
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        runs = int((gone & ~np.append(False, gone)[:-1]).sum())
        assert found[i] == {"doc_id": i, "kept": bytearray(kept), "n_bytes": len(data), "n_removed": int(gone.sum()),
                            "n_spans": runs}


def test_common_prefix_groups_on_random_strings():
    rng = random.Random(1)
    for _ in range(40):
        data = b"".join(bytes(rng.choices(b"ab", k=rng.randint(1, 60))) + b"\xff" for _ in range(6))
        order, first = repeats.common_prefix_groups(np.frombuffer(data, np.uint8), 12)
        group = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(data))))
        rows = {(data[s:s + 12], int(g)) for g, s in zip(group, order)
                if len(data) - s >= 12 and b"\xff" not in data[s:s + 12]}
        assert len(rows) == len({x for x, _ in rows}) == len({g for _, g in rows})


def test_similar_texts_match_brute_force(docs):
    found = by_id(similar_texts.similar_classes(docs))
    sets = {}
    for i, text in TEXTS.items():
        words = ascii_lower(text).split()
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    for i, own in sets.items():
        near = [j for j, other in sets.items() if j != i and own and len(own & other) >= 0.8 * len(own | other)]
        assert found[i]["links"] == len(near)
        assert found[i]["class_id"] <= min([i, *near])
    assert found[0]["class_id"] == 0


def test_large_groups_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "SMALL", 4)
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(words[:i] + ["odd"] + words[i:])) for i in range(30)]
    found = by_id(similar_texts.similar_classes(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {(x["class_id"], x["links"]) for x in found.values()} == {(0, 29)}


def test_groups_of_long_texts_are_compared_in_parts(docs, monkeypatch):
    whole = by_id(similar_texts.similar_classes(docs))
    monkeypatch.setattr(similar_texts, "SMALL_BYTES", 500)
    monkeypatch.setattr(similar_texts, "TASK_BYTES", 500)
    assert by_id(similar_texts.similar_classes(docs)) == whole


def test_every_run_starts_from_another_sample(spark):
    # Set i agrees with set 0 in sample i alone, so they meet in one run if that run starts from it.
    n = similar_texts.SAMPLES
    rows = [(0, list(range(n)), 9)]
    rows += [(i + 1, [j if j == i else -1000 * (i + 1) - j for j in range(n)], 9) for i in range(n)]
    found = similar_texts.paths(spark.createDataFrame(rows, "doc_id long, samples array<long>, bytes long"), 0.8, 0.999).toPandas()
    groups = found.groupby("path")["doc_id"].agg(set)
    met = set().union(*groups) - {0}
    assert len(met) >= similar_texts.runs_needed(0.8, 0.999)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 30)] + [(5, 3), (9, 3), (9, 7)]
    found = by_id(connected(spark.createDataFrame(links, "a long, b long")))
    assert {x["class_id"] for i, x in found.items() if i > 10} == {10}
    assert {found[i]["class_id"] for i in (5, 7, 9)} == {3}


def test_packing_fills_windows_to_the_mixture(spark):
    rng = random.Random(2)
    rows = [(i, "abc"[min(i % 5, 2)], np.arange(n, dtype="<u4").tobytes())
            for i, n in enumerate(rng.randint(0, 90) for _ in range(120))]
    tokens = spark.createDataFrame(rows, "doc_id long, source string, ids binary").repartition(4)
    for targets in (None, {"a": 0.5, "b": 0.3, "c": 0.2}):
        pieces = packing.pack(tokens, 64, targets).toPandas().sort_values(["sequence_id", "offset"])
        whole = {i: b"".join(g.sort_values("start")["ids"]) for i, g in pieces.groupby("doc_id")}
        assert whole == {i: ids for i, _, ids in rows if ids}
        sizes = pieces.groupby("sequence_id")["length"].sum()
        assert (sizes[:-1] == 64).all() and list(sizes.index) == list(range(len(sizes)))
        for _, window in pieces.groupby("sequence_id"):
            assert (window["offset"] == window["length"].cumsum() - window["length"]).all()
        share = pieces[pieces["sequence_id"] < 5].groupby("source")["length"].sum() / 320
        total = pieces.groupby("source")["length"].sum() / pieces["length"].sum()
        for source in "abc":
            assert abs(share[source] - (targets or total)[source]) < 0.01
    assert packing.pack(tokens.where("false")).count() == 0


def test_tokens_equal_the_tokenizers_own(docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own = Tokenizer.from_file(path)
    for i, row in by_id(packing.tokenize(docs, path)).items():
        ids = own.encode(TEXTS[i] or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids


def test_languages_of_held_out_texts(spark):
    rng = random.Random(3)
    parts = {"xx": "ka lo mi tu".split(), "yy": "str ond eng wir".split()}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(rng.randint(5, 40))), lang)
            for i in range(200) for lang in [("xx", "yy")[i % 2]]]
    model = language.fit(spark.createDataFrame([*rows[:150], (900, None, "xx"), (901, "ka", None)],
                                               "doc_id long, text string, lang string"))
    asked = [(i, text) for i, text, _ in rows[150:]] + [(500, None), (501, ""), (502, "12 34!"), (503, "ka" * 50_000)]
    found = by_id(language.identify(spark.createDataFrame(asked, "doc_id long, text string"), model))
    assert all(found[i]["lang_pred"] == lang and not found[i]["rejected"] for i, _, lang in rows[150:])
    assert all((found[i]["lang_pred"], found[i]["score"], found[i]["rejected"]) == ("und", 0, True)
               for i in (500, 501, 502))
    assert all(0 <= x["score"] <= 1 for x in found.values())


def test_model_scores_against_plain_counts(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(f"{a} {a}{a}" for a in rng.choices("pqrs", k=rng.randint(0, 60))), i % 7 != 2)
            for i in range(200)] + [(300, None, True), (301, "Unseen", False), (302, "P pp", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    found = by_id(suffix_tree_lm.score_texts(docs))
    counts = Counter()
    for _, text, learn in rows:
        counts.update([*ascii_lower(text).split(), None] if learn else [])
    n, v = sum(counts.values()), len(counts)
    for i, text, _ in rows:
        words = [*ascii_lower(text).split(), None]
        assert found[i]["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words))
        assert (found[i]["n_tokens"], found[i]["train_tokens"]) == (len(words), n)
        assert found[i]["n_known"] == sum(counts[w] > 0 for w in words)
    held = [x for i, x in found.items() if i < 300 and i % 7 == 2]
    assert sum(x["score"] for x in held) > 0.8 * sum(x["base_score"] for x in held)  # every second word is certain


def test_model_learns_rare_contexts_of_any_length(spark):
    # Two invented openings of five words that differ in the first and end differently, among many other words.
    rng = random.Random(8)
    rows = [(i, " ".join(f"w{rng.randrange(20_000)}" for _ in range(400)), True) for i in range(300)]
    rows += [(1000 + i, f"{'xy'[i % 2]} b c d e {'mn'[i % 2]}", i >= 2) for i in range(62)]
    rows += [(2000, "x b c d e n", False)]
    found = by_id(suffix_tree_lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean")))
    assert found[1000]["score"] > found[2000]["score"] + 0.5
    assert found[1000]["score"] > 0.5 * found[1000]["base_score"]


def test_model_counts_words_over_all_texts(spark):
    # "often" is always followed by "then", more densely in the first two texts than in the others.
    rng = random.Random(11)
    rows = []
    for i, (n, times) in enumerate([(27_000, 12), (27_000, 12), (21_000, 6), (21_000, 6)]):
        words = [f"w{rng.randrange(50_000)}" for _ in range(n)]
        for at in range(times):
            words[at * 1000] = "often then"
        rows.append((i, " ".join(words), True))
    rows += [(10, "often then", False), (11, "then often", False)]
    found = by_id(suffix_tree_lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean")))
    assert found[10]["score"] > found[11]["score"] + 1


def test_model_keeps_only_its_last_round_on_disk(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(storage, "fresh_location", lambda spark, job: f"file://{tmp_path}/{job}")
    rows = [(i, "one two three four", True) for i in range(40)]
    found = suffix_tree_lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"))
    assert found.count() == 40
    assert len(list(tmp_path.glob("*/*"))) == 1


def test_model_replaces_its_blocks_in_turns(spark, monkeypatch, tmp_path):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices("abcdefgh", k=80)), i % 5 > 0) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean").repartition(6)
    at_once = by_id(suffix_tree_lm.score_texts(docs))
    monkeypatch.setattr(storage, "fresh_location", lambda spark, job: f"file://{tmp_path}/{job}")
    monkeypatch.setattr(suffix_tree_lm, "TURN", 1, raising=False)
    drop, held = storage.Rounds.drop, []

    def counting_drop(self, *names):
        files = [pq.ParquetFile(x) for x in tmp_path.rglob("*.parquet")]
        held.append(sum(x.metadata.num_rows for x in files if "vocabulary" in x.schema_arrow.names))
        drop(self, *names)

    monkeypatch.setattr(storage.Rounds, "drop", counting_drop)
    assert by_id(suffix_tree_lm.score_texts(docs)) == at_once
    assert 6 <= max(held) < 12  # never all six blocks twice


def test_sorted_places_of_values_that_share_their_high_bits():
    values = np.array([5, 1 << 63, 3, 5, 4, 1 << 63 | 1, 0, 3], np.uint64)
    assert suffix_tree_lm.ascending(values).tolist() == np.argsort(values, kind="stable").tolist()
    one, same = suffix_tree_lm.distinct(values)
    assert values[one].tolist() == sorted(set(values.tolist())) and (values[one][same] == values).all()
    assert [len(x) for x in suffix_tree_lm.distinct(values[:0])] == [0, 0]


def test_model_lets_go_of_words_with_a_final_chance(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(storage, "fresh_location", lambda spark, job: f"file://{tmp_path}/{job}")
    rows = [(i, f"one two three w{i}", i % 5 > 0) for i in range(60)]
    suffix_tree_lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"))
    last, = tmp_path.glob("*/*")
    assert spark.read.parquet(f"file://{last}").where("length(codes) > 0").count() == 0


def test_neighbours_against_exact_search(spark):
    rng = np.random.default_rng(5)
    vectors = [x.tolist() for x in rng.standard_normal((400, 12))]
    vectors += [vectors[7]] * 40 + [None, [0.0] * 12, [float("nan")] * 12, [None] * 12]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    found = prefix_forest.nearest_neighbours(table, table.where("vec_id % 20 = 0"), 5).toPandas()
    sound = np.array(vectors[:440], np.float32).astype(float)
    hits = total = 0
    for query in range(0, 440, 20):
        score = (sound * sound[query]).sum(axis=1)
        score[query] = -np.inf
        own = found[found["query_id"] == query].sort_values("rank")
        assert list(own["rank"]) == [1, 2, 3, 4, 5]
        assert np.allclose(own["score"], score[own["vec_id"]], rtol=1e-12)
        hits += len(set(np.lexsort((np.arange(440), -score))[:5]) & set(own["vec_id"]))
        total += 5
    assert hits / total >= 0.9 and found["query_id"].nunique() == 22


def test_vectors_without_structure_are_compared_once(spark, monkeypatch):
    from pyspark.sql import GroupedData
    walks, cogroup = [], GroupedData.cogroup

    def watched(asked, trees):
        walks.extend(r["count"] for r in asked.count().collect())
        return cogroup(asked, trees)

    monkeypatch.setattr(GroupedData, "cogroup", watched)
    vectors = np.random.default_rng(3).standard_normal((1000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = prefix_forest.nearest_neighbours(table, table.where("vec_id % 20 = 0"), 20).toPandas()
    assert sum(walks) < 2 * 50  # a walk through each of the ten trees would compare most rows several times
    score = vectors[::20] @ vectors.T
    score[np.arange(50), np.arange(0, 1000, 20)] = -np.inf
    best = {(i * 20, j) for i, row in enumerate(score) for j in np.argsort(-row)[:20]}
    assert len(best & set(zip(found["query_id"], found["vec_id"]))) >= 0.95 * len(best)
    repeated = prefix_forest.nearest_neighbours(table.union(table), table.where("vec_id % 20 = 0"), 20).toPandas()
    assert set(repeated.groupby("query_id")["vec_id"].nunique()) == {20}


def test_queries_beside_tight_clusters_find_neighbours(spark):
    rng = np.random.default_rng(9)
    centres = rng.standard_normal((6, 12))
    vectors = np.concatenate([np.repeat(centres, 100, axis=0) + rng.standard_normal((600, 12)) * 1e-6,
                              rng.standard_normal((2, 12))])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = prefix_forest.nearest_neighbours(table, table.where("vec_id % 5 = 0 OR vec_id >= 600"), 20).toPandas()
    assert set(found.groupby("query_id").size()) == {20} and {600, 601} <= set(found["query_id"])


def test_vectors_with_one_prefix_are_dealt_to_several_tasks(spark, monkeypatch):
    from pyspark.sql import GroupedData
    monkeypatch.setattr(prefix_forest, "SEGMENT_ROWS", 50)
    sizes, cogroup = [], GroupedData.cogroup

    def watched(walks, trees):
        sizes.extend(r["count"] for r in trees.count().collect())
        return cogroup(walks, trees)

    monkeypatch.setattr(GroupedData, "cogroup", watched)
    vectors = np.random.default_rng(10).standard_normal((600, 12))
    vectors[599] *= 1e6  # beside this norm all other vectors look alike
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = prefix_forest.nearest_neighbours(table, table.where("vec_id % 20 = 0"), 5).toPandas()
    assert max(sizes) < 100 and sum(sizes) == 600 * prefix_forest.TREES
    hits = [len(set(own["vec_id"]) & set(np.argsort(-(vectors @ vectors[query]))[:6])) for query, own in
            found.groupby("query_id")]
    assert len(hits) == 30 and sum(hits) >= 0.9 * 5 * 30


def test_bpe_equals_tiktoken_and_round_trips(docs):
    import tiktoken
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    split = byte_bpe.SPLIT.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S")
    own = tiktoken.Encoding("own", pat_str=split, mergeable_ranks=ranks, special_tokens={})
    for i, row in by_id(byte_bpe.encode_texts(docs, path)).items():
        assert np.frombuffer(row["ids"], "<u4").tolist() == own.encode_ordinary(TEXTS[i] or "")
        assert row["decoded"] == (TEXTS[i] or "").encode()
    bpe, rng = byte_bpe.ByteBpe(ranks), random.Random(6)
    encoder = byte_bpe.TextEncoder(bpe)
    for _ in range(500):
        text = "".join(rng.choices(["a", " ", "  ", "\n", "the", "é", "'s", "12", "\x1c", "==", "日本", "ing"], k=20))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == own.encode_ordinary(text)
    table = byte_bpe.PrefixTable(bpe, b"interesting")
    table.append(b"ly enough")
    table.replace(5, 8, b"XY")
    assert table.tokens() == byte_bpe.PrefixTable(bpe, b"interXYingly enough").tokens()


def test_shards_follow_the_curve(docs, tmp_path):
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    index = hilbert_shards.hilbert_index(cells, 3)
    steps = np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1)
    assert sorted(index) == list(range(512)) and (steps == 1).all()
    from pyspark.sql import functions as F
    rows = hilbert_shards.write_shards(docs, [hilbert_shards.text_order("source"), F.length("text")],
                                       f"file://{tmp_path}/shards", 10).toPandas()
    sizes = rows.groupby("shard")["slot"].agg(["size", "max", "nunique"])
    assert sizes["size"].max() - sizes["size"].min() <= 1 and len(sizes) == 10
    assert (sizes["max"] + 1 == sizes["size"]).all() and (sizes["nunique"] == sizes["size"]).all()
    assert {r.doc_id: zlib.crc32((r.text or "").encode()) for r in rows.itertuples()} == {
        i: zlib.crc32((t or "").encode()) for i, t in TEXTS.items()}


def test_text_measures_are_cut_by_all_rows(spark):
    from pyspark.sql import functions as F
    docs = spark.range(25_600).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("source"))
    at = hilbert_shards.curve_position(docs, [hilbert_shards.text_order("source"), F.lit(0)])
    assert {row["count"] for row in docs.groupBy(at.alias("at")).count().collect()} == {100}
    values = ["b"] * 5 + ["a", "c", "", "", "é", "z"]
    for parts in (2, 3, 4, 7, 16):
        expected = {sorted(values)[i * len(values) // parts] for i in range(1, parts)}
        found = hilbert_shards.text_cuts(spark.createDataFrame([(x,) for x in values], "value string"), parts)
        assert found == sorted(expected)
    assert hilbert_shards.text_cuts(spark.createDataFrame([], "value string"), 4) == []


def test_sources_with_a_common_start_get_shards_of_their_own(spark, tmp_path):
    from pyspark.sql import functions as F
    rows = [(i, f"https://example.org/{i * 7 % 4}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    found = hilbert_shards.write_shards(docs, [hilbert_shards.text_order("source"), F.lit(0)],
                                        f"file://{tmp_path}/s", 4).toPandas()
    assert set(found.groupby("shard")["source"].nunique()) == {1}


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Invented calls: a chain told backwards, a loop, and every fault that is reported.
    calls = [(1, "b", 1, "sum", '{"y": 2.50, "x": 1}', "a"), (1, "a", 2, "sum", '{"x":1}', None),
             (1, "a", 3, "sum", '{"x":9}', None), (1, "c", 0, "sum", '{"x":"1","z":0}', "b"), (2, "d", 0, "sum", "{", "e"),
             (2, "e", 1, "none", '{}', "d"), (None, "f", 0, "sum", "{}", None)]
    results = [(1, "a", 4, "one"), (1, "b", 5, None), (2, "g", 6, "lost")]
    found = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, seq long, name string, arguments string, after string"),
        spark.createDataFrame(results, "conv_id long, call_id string, seq long, content string"),
        spark.createDataFrame([("sum", [("x", "integer", True), ("y", "number", False)])],
                              "name string, parameters array<struct<name:string,type:string,required:boolean>>"),
        spark.createDataFrame([(1, -1, "user", "How much?", None), (1, 9, "user", "Thanks", "c"), (3, 0, "system", "Hi", "z")],
                              "conv_id long, seq long, role string, content string, after string"))
    rows: dict[int, list] = {}
    for r in sorted(found.collect(), key=lambda r: (r["depth"], r["seq"], r["call_id"] or "")):
        rows.setdefault(r["conv_id"], []).append(r)
    assert {(r["n_messages"], r["n_calls"], r["n_linked"], r["n_invalid"]) for r in rows[1]} == {(5, 3, 2, 1)}
    assert [r["message"] for r in rows[1]] == [
        '{"content":"How much?","role":"user"}',
        '{"arguments":{"x":1},"id":"a","name":"sum","result":"one"}', '{"arguments":{"x":1,"y":2.5},"id":"b","name":"sum"}',
        '{"arguments":{"x":"1","z":0},"id":"c","name":"sum","problems":["unknown z","wrong type x"]}',
        '{"content":"Thanks","role":"user"}']
    assert [(r["message"], r["n_calls"]) for r in rows[3]] == [('{"content":"Hi","role":"system"}', 0)]
    problems = {m["id"]: m["problems"] for m in (json.loads(r["message"]) for r in rows[2])}
    assert problems == {"d": ["arguments are no JSON object", "circular"], "e": ["unknown tool", "circular"],
                        "g": ["no call"]}
