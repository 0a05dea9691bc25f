"""Token files read back, and the batched tokenizer against the ordinary one."""

from __future__ import annotations

import os
import random
import uuid

import numpy as np
import pyarrow as pa
import pytest

from runledger.llm import token_files
from runledger.llm.word_tokens import WordTokens, with_ids


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokens():
    return WordTokens(vocabulary())


def test_any_characters_give_the_tokenizers_own_ids(tokens):
    rng = random.Random(3)
    letters = [chr(c) for c in [*range(1, 0x250), *range(0x400, 0x460)]] + list("ΣΟΦΟΣ中文字́̈​😀")
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 30))) for _ in range(3000)]
    texts += [a + b for a in letters for b in "a1'. "]
    # Made-up strings that look like special tokens, contractions or letters with separate accents.
    texts += [None, "", "  ", "<|endoftext|> don't I'LL we'Ve", "H̱ Å å", "long " * 5000]
    ids, first = tokens.encode(pa.array(texts, pa.string()))
    expected = tokens.whole.encode_batch([x or "" for x in texts], add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])] == [x.ids for x in expected]


def test_no_texts_give_no_ids(tokens):
    assert [len(x) for x in tokens.encode(pa.array([], pa.string()))] == [0, 1]


def test_ranks_of_every_length_survive_a_block():
    counts = np.array([0, 1, 5, 0, 3, 2, 0])
    ranks = np.array([0, 255, 256, 65535, 65536, 2 ** 24 - 1, 2 ** 24, 2 ** 32 - 1, 7, 300, 1], np.uint32)
    control, data, sizes = token_files.encode(counts, ranks)
    assert sizes.tolist() == [0, 1, 1 + 2 + 2 + 3 + 3, 0, 4 + 4 + 1, 2 + 1, 0]
    row = token_files.block_of(range(-3, 4), counts.tolist(), [control.tobytes()], [data.tobytes()])
    (doc_ids, found, control, data), = token_files.blocks(row + b"\n")
    assert (doc_ids.tolist(), found.tolist()) == ([-3, -2, -1, 0, 1, 2, 3], counts.tolist())
    assert token_files.decode_block(counts, control, data).tolist() == ranks.tolist()


def test_files_hold_all_documents_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_BYTES", 400)
    monkeypatch.setattr(token_files, "FILE_BLOCKS", 2)
    rng = random.Random(5)
    ids = {i: [rng.choice([3, 3, 3, 9, 70_000, rng.randrange(400)]) for _ in range(rng.choice([0, 1, 30, 900]))]
           for i in rng.sample(range(-50, 10_000), 80)}
    rows = [(i, np.array(x, "<u4").tobytes(), "clash") for i, x in ids.items()]
    path = f"file://{tmp_path}/{uuid.uuid4().hex}"
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, ids binary, block string").repartition(5), path)
    files = {r["file"]: r["start"] for r in spark.read.parquet(f"{path}/files").collect()}
    found = token_files.read_token_files(spark, path).collect()
    assert len(found) == len(ids) and len(files) > 5
    before = 0
    for row in sorted(found, key=lambda r: r["doc_id"]):
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids[row["doc_id"]]
        assert files[row["file"]] + row["at"] == before
        before += len(ids[row["doc_id"]])
    assert spark.read.parquet(f"{path}/ranks").where("rank = 0").first()["id"] == 3


def test_empty_tables_and_repeated_rows(spark, tmp_path):
    docs = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (0, "Two words", None)], "doc_id long, text string, ids string")
    for name, some in (("all", docs), ("none", docs.where("false"))):
        path = f"file://{tmp_path}/{name}"
        token_files.write_token_files(with_ids(some.select("doc_id", "text"), vocabulary(), 1), path)
        found = sorted((r["doc_id"], len(r["ids"]) // 4) for r in token_files.read_token_files(spark, path).collect())
        assert found == ([(0, 3), (1, 1), (1, 1)] if name == "all" else [])
