"""Whitened vectors against numpy on the whole matrix."""

from __future__ import annotations

import numpy as np
import pytest

from runledger.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


def numpy_result(vectors: np.ndarray, components: int):
    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    off = len(x) * x - x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    order = np.argsort(-values)[:components]
    return (off ** 2).sum(axis=1), off / len(x) @ axes[:, order] / np.sqrt(values[order]), values[order] / values.sum()


@pytest.mark.parametrize("block_rows", [7, whitening.BLOCK_ROWS])
def test_matches_numpy_with_unusable_vectors_left_out(spark, monkeypatch, block_rows):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(60, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    vectors[11] = vectors[10]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(900, None, "x"), (901, [], "x"), (902, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x"), (903, [float("nan")] * 6, "x"),
             (904, [float("-inf")] * 6, "x")]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(4), 4).toPandas().sort_values(
        ["vec_id", "component"])
    assert found["vec_id"].tolist() == [i for i in range(60) for _ in range(4)]
    deviation, expected, explained = numpy_result(vectors, 4)
    whitened = found["whitened"].to_numpy().reshape(60, 4)
    signs = np.sign((whitened * expected).sum(axis=0))
    assert np.allclose(whitened * signs, expected, atol=1e-9)
    assert [int(x) for x in found["deviation"][::4]] == deviation.tolist()
    assert np.allclose(found["explained"][:4], explained) and found["identity_error"].max() < 1e-9
    assert set(found["n"]) == {60}


def test_deviations_beyond_64_bits_are_exact(spark):
    rows = [(i, [float(i % 2) * 2.0 ** 31, float(i)], "x") for i in range(40)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).where("component = 1").collect()
    x = [[int(64 * v) + 1_000_000 for v in r[1]] for r in rows]
    sums = [sum(c) for c in zip(*x)]
    for row in found:
        assert int(row["deviation"]) == sum((40 * v - s) ** 2 for v, s in zip(x[row["vec_id"]], sums)) > 2 ** 63


def test_nothing_to_whiten(spark):
    rows = [(i, [1.0, 2.0], "x") for i in range(5)]
    same = spark.createDataFrame(rows, SCHEMA)
    assert whitening.whiten(same).count() == 0
    assert whitening.whiten(same.where("false")).count() == 0
    with pytest.raises(Exception, match="different lengths"):
        whitening.whiten(spark.createDataFrame([*rows, (9, [1.0], "x")], SCHEMA))
