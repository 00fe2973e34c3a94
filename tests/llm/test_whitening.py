"""Whitened embeddings against numpy, odd vectors included."""

import numpy as np
import pytest

from graphtables.llm.queries import whitened_components
from graphtables.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<double>, label int"
RNG = np.random.default_rng(4)
# Far from zero and of uneven spread; the last dimension never varies.
BODY = np.round(np.c_[RNG.normal(size=(400, 5)) @ np.diag([30, 20, 12, 5, 2]), np.zeros(400)] + 1_000_000)
ODD = [(900, None, 1), (901, [], 1), (902, [1.0] * 5 + [None], 1), (903, [float("nan")] + [1.0] * 5, 1),
       (904, [float("-inf")] + [1.0] * 5, None), (905, [1.0, 2.0], 1)]


@pytest.fixture(scope="module")
def vectors(spark):
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(BODY)]
    repeated = [(None, rows[0][1], 0), rows[1]]
    return spark.createDataFrame([*rows, *repeated, *ODD], SCHEMA).repartition(5)


def test_equals_numpy(vectors):
    every = np.r_[BODY, BODY[:2]]
    centred = every - every.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(every))
    values, directions = values[::-1], directions[:, ::-1]
    rows, fitted = whiten(vectors, components=4)
    assert fitted.rows == 402 and list(fitted.sums) == list(every.sum(0))
    assert np.allclose(fitted.eigenvalues, values[:4], rtol=1e-9)
    assert np.allclose(fitted.explained, values[:4] / values.sum(), rtol=1e-9)
    assert fitted.identity_error < 1e-9
    got = rows.collect()
    assert sorted(r["vec_id"] for r in got if r["vec_id"] is not None) == sorted([*range(400), 1])
    expected = centred @ directions[:, :4] / np.sqrt(values[:4])
    for r in got:
        assert np.allclose(np.abs(r["whitened"]), np.abs(expected[r["vec_id"] or 0]), atol=1e-8)


def test_direction_without_spread_is_null(vectors):
    rows, fitted = whiten(vectors)
    assert len(fitted.eigenvalues) == 6
    assert all(r["whitened"][5] is None and None not in r["whitened"][:5] for r in rows.collect())


def test_components_table(vectors):
    every = np.r_[BODY, BODY[:2]].astype(np.int64)
    deviations = ((len(every) * every - every.sum(0)) ** 2).sum(1)
    got = whitened_components(vectors).where("vec_id = 7").orderBy("component").collect()
    assert [r["component"] for r in got] == [1, 2, 3, 4, 5, 6]
    assert {r["deviation"] for r in got} == {int(deviations[7])}
    assert {r["n"] for r in got} == {402}


def test_empty_and_single(spark):
    empty = spark.createDataFrame(ODD[:5], SCHEMA)
    assert whitened_components(empty).collect() == []
    one = spark.createDataFrame([(1, [3.0, 4.0], 0)], SCHEMA)
    assert [r["whitened"] for r in whitened_components(one).collect()] == [None, None]
