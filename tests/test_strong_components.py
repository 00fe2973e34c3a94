"""Strong components and the bow tie against a plain model."""

import random
from collections import Counter, defaultdict

import pytest

from graphtables.operators.strong_components import bow_tie, strong_components
from graphtables.plans import member_graph as mg
from graphtables.sources import tables as T


def reachable(start, out):
    seen, stack = set(start), list(start)
    while stack:
        for y in out[stack.pop()]:
            if y not in seen:
                seen.add(y)
                stack.append(y)
    return seen


def model(ids, edges):
    """Each vertex's label and part; a component is what lies both ahead and behind."""
    out, back = defaultdict(set), defaultdict(set)
    for s, d in edges:
        out[s].add(d)
        back[d].add(s)
    label = {}
    for i in sorted(ids):
        if i not in label:
            label |= dict.fromkeys(reachable([i], out) & reachable([i], back), i)
    sizes = Counter(label.values())
    core = min(sizes, key=lambda c: (-sizes[c], c))
    members = [i for i in ids if label[i] == core]
    ahead, behind = reachable(members, out), reachable(members, back)
    return {i: (label[i], "core" if label[i] == core else "in" if i in behind else "out" if i in ahead else "other") for i in ids}


def check(df, ids, edges):
    assert {r["id"]: (r["component"], r["part"]) for r in df.collect()} == model(ids, edges)


@pytest.mark.parametrize("seed", [1, 2])
def test_random_graph_with_a_long_cycle(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(80), rng.randrange(80)) for _ in range(100)] * 2
    edges += [(100 + i, 100 + (i + 1) % 15) for i in range(15)] + [(3, 104), (108, 200), (200, 201), (300, 300)]
    ids = {x for e in edges for x in e} | {999}
    graph = spark.createDataFrame([(i,) for i in ids], "id long"), spark.createDataFrame(edges, "src long, dst long")
    check(bow_tie(*graph), ids, edges)


def test_no_edges(spark):
    vertices = spark.createDataFrame([(1,), (2,)], "id long")
    none = spark.createDataFrame([], "src long, dst long")
    assert {tuple(r) for r in strong_components(vertices, none).collect()} == {(1, 1), (2, 2)}
    assert bow_tie(vertices.where("id > 9"), none).collect() == []


def test_member_network(spark, small_dir):
    g = T.member_graph(spark, small_dir, attrs=[])
    ids, edges = [r["id"] for r in g.vertices.collect()], [(r["src"], r["dst"]) for r in g.edges.collect()]
    check(mg.network_bow_tie(spark, small_dir), ids, edges)
