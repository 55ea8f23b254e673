import numpy as np
import pytest
from pyspark.sql import functions as F

from cellcensus.llm import whitening
from tests.conftest import data_dir


def by_hand(vectors):
    """Whitened components from the full covariance matrix."""
    steps = np.floor(64 * vectors.astype(float)) + 1_000_000
    centred = steps - steps.mean(0)
    values, found = np.linalg.eigh(centred.T @ centred / len(steps))
    values, found = values[::-1][:32], found[:, ::-1][:, :32]
    return steps, centred @ found / np.sqrt(values), values / (centred**2).sum() * len(steps)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_components_equal_those_of_the_full_covariance(spark, scale):
    table = spark.read.parquet(f"{data_dir(scale)}/embeddings.parquet").toPandas().sort_values("vec_id")
    steps, white, explained = by_hand(np.stack(table["embedding"]))
    got = whitening.whitened_embeddings(spark, data_dir(scale)).toPandas().sort_values(["vec_id", "component"])
    assert len(got) == 32 * len(table) and set(got["n"]) == {len(table)}
    found = got["whitened"].to_numpy().reshape(-1, 32)
    signs = np.sign((found * white).sum(0))
    assert np.abs(found * signs - white).max() < 1e-7
    assert np.allclose(got["explained"].to_numpy().reshape(-1, 32), explained, rtol=1e-9)
    assert got["identity_error"].iloc[0] < 1e-9
    exact = [sum((len(steps) * int(x) - int(s)) ** 2 for x, s in zip(row, steps.sum(0))) for row in steps[:50]]
    assert got["deviation"].to_numpy().reshape(-1, 32)[:50, 0].tolist() == exact


@pytest.mark.parametrize("decay", [0.5, 0.97, 0.9999, 1.0])
def test_subspace_iteration_on_slow_and_fast_spectra(decay):
    basis = np.linalg.qr(np.random.default_rng(1).standard_normal((150, 150)))[0]
    values = decay ** np.arange(150)
    matrix = basis * values @ basis.T
    found, vectors = whitening.leading_components(lambda block: matrix @ block, 150, 32)
    count = (values[:32] > whitening.FLAT).sum()
    assert np.allclose(found, values[:count], atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12
    assert np.abs(vectors.T @ vectors - np.eye(count)).max() < 1e-12


def test_odd_vectors_take_no_part(spark):
    rows = [(1, [1.0, 2.0]), (2, [3.0, -1.0]), (3, [0.5, 0.5]), (3, [0.5, 0.5]), (None, [2.0, 2.0]), (5, None), (6, []),
            (7, [1.0, None]), (8, [float("nan"), 0.0]), (9, [float("-inf"), 0.0]), (10, [1.0]), (11, [1e30, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("whitened", F.lit("clash"))
    vectors = whitening.usable_vectors(table)
    model = whitening.fit_whitening(vectors)
    got = whitening.whiten(vectors, model).toPandas()
    assert sorted(got["vec_id"].fillna(-1)) == [-1, 1, 2, 3, 3]
    white = np.stack(got["whitened"])
    assert np.allclose(np.cov(white.T, bias=True), np.eye(2)) and np.allclose(white.mean(0), 0)


def test_vectors_that_do_not_vary(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    model = whitening.fit_whitening(whitening.usable_vectors(table))
    assert model.n == 2 and model.directions.shape == (2, 0)
    assert [r.whitened for r in whitening.whiten(table, model).collect()] == [[], []]
    assert whitening.fit_whitening(whitening.usable_vectors(table.limit(0))) is None


def test_deviations_beyond_64_bits():
    steps = np.array([[2**39, 0], [0, 0]])
    assert whitening.deviations(steps, 2, steps.sum(0).astype(object)) == [None, None]
    assert whitening.deviations(np.array([[3, 1], [1, 1]]), 2, np.array([4, 2], dtype=object)) == [4, 4]
