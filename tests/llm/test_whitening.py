"""Whitening against a dense eigenvalue solver, on full and deficient rank."""

from __future__ import annotations

import numpy as np
import pytest

from creditlens.llm import whitening


def test_factor_and_rotation_give_the_eigenvectors():
    rng = np.random.default_rng(1)
    for size, rank in ((1, 1), (7, 7), (12, 5), (33, 33)):
        half = rng.normal(size=(size, rank)) * rng.uniform(0.01, 100, rank)
        factor, order = whitening.pivoted_cholesky(half @ half.T)
        assert factor.shape == (size, rank)
        assert np.allclose(factor @ factor.T, (half @ half.T)[order][:, order])
        turned = whitening.jacobi(factor)
        products = turned.T @ turned
        assert np.sort(np.diag(products)) == pytest.approx(np.linalg.eigvalsh(half @ half.T)[size - rank:], rel=1e-6)
        assert np.abs(products - np.diag(np.diag(products))).max() <= 1e-12 * products.max()
    assert whitening.pivoted_cholesky(np.zeros((3, 3)))[0].shape == (3, 0)


def rows_of(spark, vectors):
    return spark.createDataFrame(vectors, "vec_id long, embedding array<float>, n string")


def job(spark, tmp_path, vectors):
    rows_of(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    return whitening.whitened_embeddings(spark, str(tmp_path)).toPandas()


def test_job_matches_a_dense_solver_and_leaves_out_unusable_vectors(spark, tmp_path):
    rng = np.random.default_rng(2)
    whole = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    vectors = [(i, v.tolist(), "x") for i, v in enumerate(whole)] + [(5, whole[5].tolist(), None)] * 3 + [
        (400, None, ""), (401, [None] + [1.0] * 5, ""), (402, [float("nan")] * 6, ""), (403, [float("inf")] * 6, ""), (404, [1.0], ""), (405, [], "")]
    got = job(spark, tmp_path, vectors)
    x = np.floor(np.vstack([whole, whole[[5] * 3]]).astype(float) * 64) + 1_000_000
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = (centred @ axes / np.sqrt(values))[:, ::-1]
    assert set(got.vec_id) == set(range(300)) and len(got) == 6 * n and set(got.n) == {n}
    table = got.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    signs = np.sign((table * expected[:300]).sum(0))
    assert np.abs(table * signs - expected[:300]).max() < 1e-9
    assert got.groupby("component").explained.first().to_numpy() == pytest.approx(values[::-1] / values.sum())
    assert got.groupby("vec_id").deviation.first().tolist() == ((n * x - sums) ** 2).sum(1).astype(int)[:300].tolist()
    assert got.identity_error.max() < 1e-10


@pytest.mark.parametrize("vectors,components", [([], 0), ([(1, [1.0, 2.0], "")], 0), ([(1, [1.0, 2.0], ""), (2, [2.0, 4.0], "")], 1),
                                                ([(i, [0.5, 1.0], "") for i in range(9)], 0)], ids=["none", "one", "line", "equal"])
def test_degenerate_tables(spark, tmp_path, vectors, components):
    assert len(job(spark, tmp_path, vectors)) == components * len(vectors)
