"""Whitening against a dense eigenvalue solver."""

import numpy as np
import pytest

from casewise.llm import queries, whitening


def solved(rows, count):
    """Values and vectors of the covariance, by falling value."""
    centred = rows - rows.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(rows))
    return values[::-1][:count], vectors.T[::-1][:count]


@pytest.mark.parametrize("scale", [np.ones(24), np.geomspace(1, 1e-5, 24)])
def test_directions_match_a_dense_solver(scale):
    rng = np.random.default_rng(3)
    rows = rng.standard_normal((500, 24)) * scale @ np.linalg.qr(rng.standard_normal((24, 24)))[0]
    diagonal, above, right = whitening.bidiagonalised(np.linalg.qr(rows - rows.mean(axis=0), mode="r"))
    values = whitening.squared_singular_values(diagonal, above)
    directions = whitening.twisted_vectors(diagonal, above, values) @ right.T
    wanted, vectors = solved(rows, 24)
    assert np.allclose(values / 500, wanted, rtol=1e-9, atol=1e-14 * wanted[0])
    assert np.allclose(np.abs((directions[:8] * vectors[:8]).sum(axis=1)), 1)
    assert np.allclose(directions @ directions.T, np.eye(24), atol=1e-9)


def test_equal_values_still_have_directions_apart():
    rows = np.repeat(np.eye(12), 3, axis=0)
    r = np.linalg.qr(rows - rows.mean(axis=0), mode="r")
    diagonal, above, right = whitening.bidiagonalised(r)
    values = whitening.squared_singular_values(diagonal, above)[:11]
    directions = whitening.twisted_vectors(diagonal, above, values) @ right.T
    assert np.allclose(directions @ directions.T, np.eye(11), atol=1e-9)
    assert np.allclose(r.T @ (r @ directions.T), directions.T * values, atol=1e-9)


def embeddings(spark, folder, rows):
    (spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<float>, x int")
     .repartition(3).write.parquet(f"{folder}/embeddings.parquet"))
    return queries.whitened_embeddings(spark, str(folder))


def test_whitened_table_has_unit_covariance(spark, tmp_path):
    rng = np.random.default_rng(5)
    vectors = rng.uniform(-0.5, 0.5, (200, 10)).astype(np.float32)
    vectors[:, 4] = 0.25
    odd = [(1000, None), (1001, [float("nan")] * 10), (1002, [None] * 10), (1003, [float("inf")] * 10), (1004, [])]
    found = embeddings(spark, tmp_path, [(i, v.tolist()) for i, v in enumerate(vectors)] + odd).toPandas()
    steps = np.floor(1024 * vectors.astype(float)).astype(np.int64) + 100_000
    assert len(found) == 200 * 8 and set(found["n"]) == {200}
    deviation = dict(zip(np.arange(200), ((200 * steps - steps.sum(axis=0)) ** 2).sum(axis=1)))
    assert all(deviation[i] == d for i, d in zip(found["vec_id"], found["deviation"]))
    table = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    values, vectors = solved(steps, 8)
    expected = (steps - steps.mean(axis=0)) @ vectors.T / np.sqrt(values)
    assert np.allclose(table * np.sign((table * expected).sum(axis=0)), expected, atol=1e-9)
    assert found["identity_error"].max() < 1e-9
    assert np.allclose(found["explained"][:8], values / solved(steps, 10)[0].sum())


def test_tables_without_variance(spark, tmp_path):
    assert embeddings(spark, tmp_path / "none", [(1, None)]).count() == 0
    same = embeddings(spark, tmp_path / "same", [(1, [0.5, 0.5]), (2, [0.5, 0.5])]).collect()
    assert [(r.vec_id, r.component, r.deviation, r.whitened, r.explained) for r in sorted(same)] == [
        (i, c, 0, None, 0.0) for i in (1, 2) for c in (1, 2)]
