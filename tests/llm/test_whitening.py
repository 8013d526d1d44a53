"""Whitened components against an eigendecomposition of the whole covariance matrix.

All vectors are made up for the tests.
"""

import math

import numpy as np
import pytest

from tunestats.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string, n string, steps string"


def _frame(spark, vectors):
    return spark.createDataFrame([(i, v, "a", "b", "c") for i, v in vectors], SCHEMA).repartition(3)


def _expected(rows, components):
    steps = np.floor(np.array(rows, dtype=np.float32).astype(float) * 64).astype(np.int64) + 1_000_000
    distinct = np.unique(steps, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = (n * distinct - sums) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    white = (n * steps - sums) / n @ directions / np.sqrt(values)
    return n, np.square(n * steps - sums).sum(axis=1), white, values / np.trace(centred.T @ centred / n)


def test_components_match_the_covariance_matrix(spark):
    rng = np.random.default_rng(5)
    scales = np.array([40, 20, 9, 4, 2, 1, 0.5])
    vectors = (rng.normal(size=(300, 7)) * scales).astype(np.float32)
    vectors[200:] = vectors[7]  # a third of all rows are one vector
    n, deviation, white, explained = _expected(vectors, 5)
    odd = [(None, vectors[0].tolist()), (900, None), (901, []), (902, [1.0] * 6), (903, [None] + [1.0] * 6),
           (904, [math.nan] + [1.0] * 6), (905, [math.inf] + [1.0] * 6)]
    table = _frame(spark, [*enumerate(vectors.tolist()), *odd])
    found = whitening.whiten(table, components=5).toPandas()
    assert len(found) == 5 * 301 and found["vec_id"].isna().sum() == 5
    assert set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    found = found.dropna(subset=["vec_id"]).sort_values(["vec_id", "component"])
    assert found["deviation"].to_numpy()[::5].tolist() == deviation.tolist()
    values = found["whitened"].to_numpy().reshape(-1, 5)
    signs = np.sign((values * white).sum(axis=0))
    np.testing.assert_allclose(values * signs, white, atol=1e-9)
    np.testing.assert_allclose(found["explained"].to_numpy()[:5], explained, rtol=1e-9)


def test_small_variances_keep_their_digits(spark):
    """Columns whose variances differ by a factor of 10^13, and one that repeats another."""
    rng = np.random.default_rng(6)
    steps = (rng.normal(size=(400, 3)) * [1e8, 1e4, 30]).astype(np.int64)
    steps = np.column_stack([steps, steps[:, 1]])
    table = spark.createDataFrame([(row.tolist(),) for row in steps], "steps array<long>")
    model = whitening.fit_whitening(table, 4)
    assert len(model.variances) == 3  # the repeated column adds no direction
    centred = steps - steps.mean(axis=0)
    singular = np.linalg.svd(centred, compute_uv=False)[:3]
    np.testing.assert_allclose(model.variances, singular**2 / len(steps), rtol=1e-7)
    assert model.identity_error < 1e-6


def test_deviation_beyond_a_long_is_null(spark):
    table = _frame(spark, [(0, [3e9]), (1, [-3e9]), (2, [0.0])])
    found = {r["vec_id"]: r["deviation"] for r in whitening.whiten(table).collect()}
    assert found[0] is None and found[1] is None and found[2] is not None


@pytest.mark.parametrize("vectors", [[], [(1, None)], [(1, [2.0, 3.0]), (2, [2.0, 3.0])]])
def test_without_variance_there_are_no_rows(spark, vectors):
    assert whitening.whiten(_frame(spark, vectors)).collect() == []
