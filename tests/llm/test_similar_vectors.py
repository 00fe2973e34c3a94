"""Near-duplicate embeddings against brute force, odd vectors included."""

import numpy as np
import pytest

from graphtables.llm import similar_vectors as module
from graphtables.llm.similar_vectors import link_similar_vectors

SCHEMA = "vec_id long, embedding array<double>, n_links string"
RNG = np.random.default_rng(6)
WIDTH = 32
COSINE = 0.95


def unit(x):
    return x / np.linalg.norm(x, axis=-1, keepdims=True)


def turned(x, degrees):
    """Vectors at the given angles from those of ``x``."""
    away = RNG.normal(size=x.shape)
    away = unit(away - (away * x).sum(-1, keepdims=True) * x)
    angle = np.radians(np.asarray(degrees))[..., None]
    return np.cos(angle) * x + np.sin(angle) * away


def planted():
    """Scattered vectors, partners of some right at the threshold, and a dense group
    with vectors all around its edge."""
    alone = unit(RNG.normal(size=(700, WIDTH)))
    partners = turned(alone[:300], RNG.uniform(10, 18.1, 300))
    centre = np.repeat(unit(RNG.normal(size=(1, WIDTH))), 500, 0)
    return np.r_[alone, partners, turned(centre, RNG.uniform(0, 6, 500)), turned(centre[:60], RNG.uniform(5, 30, 60))]


def brute_force(vectors):
    linked = unit(vectors) @ unit(vectors).T >= COSINE
    label = np.arange(len(vectors))
    while True:
        least = np.array([label[row].min() for row in linked])
        if (least == label).all():
            return linked.sum(1) - 1, label
        label = least


@pytest.mark.parametrize("block", [module.BLOCK_ROWS, 7])
def test_finds_what_brute_force_finds(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK_ROWS", block)
    vectors = planted()
    vectors = np.r_[vectors, vectors[:40], vectors[:40] * 3]  # copies and multiples
    df = spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(vectors)], SCHEMA).repartition(6)
    got = {r["vec_id"]: r for r in link_similar_vectors(df, COSINE).collect()}
    links, component = brute_force(vectors)
    found = np.array([got[i]["n_links"] for i in range(len(vectors))])
    assert (found <= links).all()
    assert found.sum() >= 0.99 * links.sum()
    assert found[:300].sum() >= 0.95 * links[:300].sum()  # pairs near the threshold
    assert (found[1000:1500] == links[1000:1500]).all()  # the dense group is exact
    same = np.array([got[i]["component_id"] for i in range(len(vectors))]) == component
    assert same.mean() > 0.97
    assert all(r["kept"] == (r["component_id"] == i) for i, r in got.items())


def test_odd_vectors(spark):
    a = [1.0, 2.0, 0.0]
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]),
            (8, a), (7, a), (7, a[:2]), (9, [0.0, -1.0]), (9, a), (None, a), (None, [0.0, 0.0, 5.0])]
    df = spark.createDataFrame([(i, v, "") for i, v in rows], SCHEMA)
    got = sorted(map(tuple, link_similar_vectors(df).collect()), key=str)
    lonely = [(i, 0, i, True) for i in (1, 2, 3, 4, 5, 6, 9, None)]
    alike = [(i, 4, 7, i == 7) for i in (7, 7, 8, 9, None)]
    assert got == sorted(lonely + alike, key=str)


def test_no_vectors(spark):
    assert link_similar_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    assert [tuple(r) for r in link_similar_vectors(spark.createDataFrame([(1, None, "")], SCHEMA)).collect()] == [(1, 0, 1, True)]
