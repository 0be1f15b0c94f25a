"""Whitening against a dense eigendecomposition of made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from costscope.llm import queries, whitening


def _frame(spark, vectors, parts: int = 7):
    rows = [(i, vector if vector is None else [int(x) for x in vector], 0.5) for i, vector in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, vector array<bigint>, n double").repartition(parts)


def _check(vectors: np.ndarray, rows: list, components: int) -> None:
    n, exact = len(vectors), vectors.astype(object)
    centred = (vectors - vectors.mean(axis=0)).astype(float)
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    variances, directions = variances[::-1], directions[:, ::-1]
    wanted = centred @ directions[:, :components] / np.sqrt(variances[:components])
    rows = sorted(rows, key=lambda row: row.vec_id)
    got = np.array([row.whitened for row in rows])
    assert got.shape == wanted.shape
    assert np.allclose(got * np.sign((got * wanted).sum(axis=0)), wanted, atol=1e-8)
    assert np.allclose(rows[0].explained, variances[:components] / variances.sum(), rtol=1e-9)
    assert {row.n for row in rows} == {n} and max(row.identity_error for row in rows) < 1e-9
    assert [row.deviation for row in rows] == ((n * exact - exact.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_rank_one_updates_keep_the_exact_spectrum():
    rng = np.random.default_rng(3)
    for size in (1, 2, 6, 40):
        matrix, scales, directions = np.zeros((size, size)), np.zeros(size), np.eye(size)
        for i in range(80):
            vector = rng.normal(size=size) * 10.0 ** rng.integers(-6, 6)
            vector = np.round(vector) if i % 3 == 0 else vector
            vector[: size // 2] *= i % 5 > 0
            matrix += np.outer(vector, vector)
            scales, directions = whitening.add_rank_one(scales, directions, vector)
        assert np.abs(scales - np.linalg.eigvalsh(matrix)).max() <= 1e-12 * scales[-1]
        assert np.abs(directions.T @ directions - np.eye(size)).max() < 1e-12
        assert np.abs(directions * scales @ directions.T - matrix).max() <= 1e-12 * scales[-1]


def test_coordinates_match_a_dense_decomposition(spark):
    rng = np.random.default_rng(11)
    vectors = np.round(rng.normal(size=(700, 12)) * np.arange(3, 27, 2)).astype(np.int64) @ rng.integers(-2, 3, (12, 12)) + 1_000_000
    _check(vectors, whitening.whiten(_frame(spark, vectors), components=8).collect(), 8)
    _check(vectors, whitening.whiten(_frame(spark, vectors, parts=40), components=8).collect(), 8)


def test_odd_vectors(spark):
    rng = np.random.default_rng(4)
    flat = np.c_[rng.integers(0, 50, (60, 2)), np.full(60, 9)]
    mixed = [*flat.tolist(), None, [1, 2]]
    rows = whitening.whiten(_frame(spark, mixed)).collect()
    assert len(rows) == 60 and {len(row.whitened) for row in rows} == {2}
    _check(flat, rows, 2)
    for vectors in ([[5, 6]], [[5, 6]] * 4):
        assert [(row.deviation, row.whitened) for row in whitening.whiten(_frame(spark, vectors)).collect()] == [(0, [])] * len(vectors)
    assert whitening.whiten(_frame(spark, [])).count() == 0
    assert whitening.whiten(_frame(spark, [[], None])).count() == 0


@pytest.mark.parametrize("rows", [0, 90])
def test_named_query_leaves_out_unsound_embeddings(spark, tmp_path, rows):
    rng = np.random.default_rng(6)
    embeddings = [(i, rng.normal(size=40).astype(np.float32).tolist()) for i in range(rows)]
    unsound = [(900, None), (901, [float("nan")] * 40), (902, [float("inf")] * 40), (903, [None] * 40)]
    spark.createDataFrame(embeddings + unsound, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.whitened_vectors(spark, str(tmp_path)).collect()
    assert sorted((row.vec_id, row.component) for row in found) == [(i, k) for i in range(rows) for k in range(1, 33)]
    if rows:
        grid = np.floor(64 * np.array([vector for _, vector in embeddings])) + 1_000_000
        centred = grid - grid.mean(axis=0)
        variances = np.linalg.eigvalsh(centred.T @ centred / rows)[::-1]
        explained = {row.component: row.explained for row in found}
        assert np.allclose([explained[k] for k in range(1, 33)], variances[:32] / variances.sum())
