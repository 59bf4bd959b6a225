"""Whitened vectors against an eigendecomposition of the full covariance."""

import numpy as np

from payrisk.llm.whitening import whiten

VECTORS = "vec_id long, embedding array<float>, n string"


def whitened(spark, vectors, **options):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "clash") for i, v in enumerate(vectors)]
    return whiten(spark.createDataFrame(rows, VECTORS).repartition(4), **options).orderBy("vec_id").collect()


def check(rows, vectors, components):
    x = np.floor(np.array(vectors, np.float32).astype(float) * 64)
    x -= x.mean(axis=0)
    variances, directions = np.linalg.eigh(x.T @ x / len(x))
    variances, directions = variances[::-1][:components], directions[:, ::-1][:, :components]
    got, want = np.array([r["whitened"] for r in rows]), x @ directions / np.sqrt(variances)
    signs = np.sign((got * want).sum(axis=0))
    assert np.allclose(got * signs, want, atol=1e-8)
    assert np.allclose(rows[0]["explained"], variances / (x ** 2).sum() * len(x), rtol=1e-10)
    assert rows[0]["identity_error"] < 1e-10 and rows[0]["n"] == len(x)


def test_equals_the_eigenvectors_of_the_covariance(spark):
    vectors = np.random.default_rng(1).standard_normal((300, 9)) * np.arange(1, 10)
    check(whitened(spark, vectors, components=5), vectors, 5)


def test_stops_once_the_wanted_components_stand_still(spark):
    random = np.random.default_rng(2)
    vectors = random.standard_normal((200, 2)) * [9, 4] @ random.standard_normal((2, 30))
    check(whitened(spark, vectors, components=2), vectors, 2)


def test_equal_variances_each_get_a_component(spark):
    vectors = np.r_[np.eye(6), -np.eye(6)]
    rows = whitened(spark, vectors)
    z = np.array([r["whitened"] for r in rows])
    assert z.shape == (12, 6) and np.allclose(z.T @ z / 12, np.eye(6), atol=1e-10)


def test_odd_vectors_take_no_part(spark):
    good = [[1, 2], [3, 4], [3, 4], [0, 9]]
    rows = whitened(spark, [*good, None, [], [1, None], [float("nan"), 1], [float("inf"), 1], [1, 2, 3]])
    assert [r["vec_id"] for r in rows] == [0, 1, 2, 3] and rows[1]["whitened"] == rows[2]["whitened"]
    assert rows[0]["x"] == [1_000_064, 1_000_128]
    check(rows, good, 2)


def test_no_variance_and_no_rows(spark):
    assert [(r["whitened"], r["explained"], r["n"]) for r in whitened(spark, [[1, 2], [1, 2]])] == [([], [], 2)] * 2
    assert whitened(spark, []) == [] and whitened(spark, [None]) == []
