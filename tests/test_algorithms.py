"""Iterative algorithms against the plain-Python models, on small hand-made
graphs (including odd shapes) and on the member graph."""

import math

import pytest

from graphtables.operators import paths
from graphtables.operators.components import connected_components
from graphtables.operators.iteration import NotConvergedError, save_table
from graphtables.operators.pagerank import pagerank
from graphtables.operators.paths import hop_counts, shortest_distances
from graphtables.operators.triangles import approx_triangle_total, clustering_coefficient, triangle_count
from graphtables.plans import member_graph as mg
from graphtables.sources import tables as T
from tests import models

SOCIAL = [(2, 1, 7), (2, 4, 2), (3, 2, 4), (3, 6, 3), (4, 1, 1), (5, 2, 2), (5, 3, 8), (5, 6, 3)]


def graph(spark, edges, vertices=None):
    e = spark.createDataFrame(edges, "src long, dst long, weight int")
    ids = vertices or sorted({x for s, d, _ in edges for x in (s, d)})
    v = spark.createDataFrame([(i,) for i in ids], "id long")
    return v, e


def as_dict(df, key, val):
    return {r[key]: r[val] for r in df.collect()}


def test_pagerank_small_social_graph(spark):
    v, e = graph(spark, SOCIAL)
    got = as_dict(pagerank(v, e, tol=0.001), "id", "rank")
    want = {1: 0.493178203125, 2: 0.2743125, 3: 0.1925, 4: 0.2665828125, 5: 0.15, 6: 0.2743125}
    for k, x in want.items():
        assert math.isclose(got[k], x, rel_tol=1e-12)


def test_pagerank_without_edges_keeps_reset(spark):
    v = spark.createDataFrame([(1,), (2,)], "id long")
    e = spark.createDataFrame([], "src long, dst long")
    assert as_dict(pagerank(v, e), "id", "rank") == {1: 0.15, 2: 0.15}


def test_pagerank_hot_source_path_matches(spark):
    # A star whose centre is forced onto the broadcast path for hot sources.
    edges = [(0, i, 1) for i in range(1, 40)] + [(i, 0, 1) for i in range(1, 5)] + [(3, 7, 1), (7, 7, 1)]
    v, e = graph(spark, edges)
    plain = as_dict(pagerank(v, e, tol=1e-4), "id", "rank")
    split = as_dict(pagerank(v, e, tol=1e-4, hot_share=0.1, hot_min_rows=5), "id", "rank")
    want = models.pagerank_model(sorted(plain), [(s, d) for s, d, _ in edges], tol=1e-4)
    for k in want:
        assert math.isclose(plain[k], want[k], rel_tol=1e-9)
        assert math.isclose(split[k], want[k], rel_tol=1e-9)


def test_pagerank_round_limit_raises(spark):
    v, e = graph(spark, SOCIAL)
    with pytest.raises(NotConvergedError):
        pagerank(v, e, tol=1e-9, max_iter=2)


def test_pagerank_resumes_from_saved_rounds(spark, tmp_path):
    v, e = graph(spark, SOCIAL)
    state = str(tmp_path / "pr")
    with pytest.raises(NotConvergedError):
        pagerank(v, e, tol=1e-6, max_iter=2, state_dir=state)
    resumed = as_dict(pagerank(v, e, tol=1e-6, state_dir=state), "id", "rank")
    fresh = as_dict(pagerank(v, e, tol=1e-6), "id", "rank")
    for k in fresh:
        assert math.isclose(resumed[k], fresh[k], rel_tol=1e-12)


def test_pagerank_bucketed_state_resumes(spark, tmp_path):
    v, e = graph(spark, SOCIAL)
    state = str(tmp_path / "prb")
    with pytest.raises(NotConvergedError):
        pagerank(v, e, tol=1e-6, max_iter=3, state_dir=state, bucket_state=True)
    resumed = as_dict(pagerank(v, e, tol=1e-6, state_dir=state, bucket_state=True), "id", "rank")
    fresh = as_dict(pagerank(v, e, tol=1e-6), "id", "rank")
    for k in fresh:
        assert math.isclose(resumed[k], fresh[k], rel_tol=1e-12)


def test_member_graph_pagerank(spark, data_dir):
    g = T.member_graph(spark, data_dir, attrs=[], edge_cols=[])
    got = as_dict(pagerank(g.vertices, g.edges, tol=0.001), "id", "rank")
    want = models.pagerank_model(list(got), [(r.src, r.dst) for r in g.edges.collect()], tol=0.001)
    assert got.keys() == want.keys()
    for k in want:
        assert math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-12)
        assert got[k] >= 0.15 - 1e-15


def test_components_shapes(spark):
    # Hidden bridge, a long chain, a star, a self-loop and an isolated vertex.
    edges = [(1, 0, 1), (0, 2, 1)] + [(i, i + 1, 1) for i in range(10, 400)] \
        + [(1000, 1000 + i, 1) for i in range(1, 300)] + [(5000, 5000, 1)]
    ids = sorted({x for s, d, _ in edges for x in (s, d)} | {7777})
    v, e = graph(spark, edges, ids)
    got = as_dict(connected_components(v, e), "id", "component")
    assert got == models.components_model(ids, [(s, d) for s, d, _ in edges])


def test_member_graph_components(spark, data_dir):
    got = as_dict(mg.connected_components_job(spark, data_dir), "id", "component")
    g = T.member_graph(spark, data_dir, attrs=[], edge_cols=[])
    want = models.components_model(list(got), [(r.src, r.dst) for r in g.edges.collect()])
    assert got == want


def test_masked_components_hidden_bridge(spark, tmp_path):
    members = spark.createDataFrame([(1, "a"), (2, "b")], "member_id long, role string")
    follows = spark.createDataFrame([(1, 0), (0, 2)], "src long, dst long")
    members.write.parquet(str(tmp_path / "members.parquet"))
    follows.write.parquet(str(tmp_path / "follows.parquet"))
    got = as_dict(mg.masked_components(spark, str(tmp_path)), "id", "component")
    assert got == {1: 0, 2: 0}


def test_hop_counts_reach_the_end_of_long_paths(spark, monkeypatch):
    monkeypatch.setattr(paths, "pregel", lambda *_, max_iter, **__: max_iter)
    v = spark.range(1500)
    assert hop_counts(v, v.selectExpr("id AS src", "id + 1 AS dst"), 0) >= 1500  # rounds allowed


def test_hop_counts_and_distances(spark):
    v, e = graph(spark, SOCIAL)
    hops = as_dict(hop_counts(v, e, 5), "id", "hops")
    assert hops == models.hops_model([1, 2, 3, 4, 5, 6], [(s, d) for s, d, _ in SOCIAL], 5)
    dist = as_dict(shortest_distances(v, e, 5), "id", "distance")
    assert dist == {1: 5.0, 2: 2.0, 3: 8.0, 4: 4.0, 5: 0.0, 6: 3.0}
    from_4 = as_dict(shortest_distances(v, e, 4), "id", "distance")
    assert from_4[4] == 0 and from_4[1] == 1 and all(math.isinf(from_4[k]) for k in (2, 3, 5, 6))
    missing = as_dict(hop_counts(v, e, 99), "id", "hops")
    assert all(math.isinf(x) for x in missing.values())


def test_negative_cycle_raises(spark):
    v, e = graph(spark, [(1, 2, 1), (2, 1, -2)])
    with pytest.raises(NotConvergedError):
        shortest_distances(v, e, 1, max_iter=20)


def test_member_graph_paths(spark, data_dir):
    hops = as_dict(mg.pregel_hop_counts(spark, data_dir), "id", "hops")
    dist = as_dict(mg.shortest_distances(spark, data_dir), "id", "distance")
    g = T.member_graph(spark, data_dir, attrs=[], edge_cols=["weight"])
    e = [(r.src, r.dst, r.weight) for r in g.edges.collect()]
    source = min(r[0] for r in spark.read.parquet(f"{data_dir}/members.parquet").select("member_id").collect())
    assert hops == models.hops_model(list(hops), [(s, d) for s, d, _ in e], source)
    want = models.dijkstra_model(list(dist), e, source)
    for k in want:
        assert dist[k] == pytest.approx(want[k])


def test_triangles_multigraph(spark):
    edges = [(1, 2, 1), (1, 2, 1), (2, 1, 1), (2, 3, 1), (3, 1, 1), (3, 3, 1)]
    v, e = graph(spark, edges, [1, 2, 3, 4])
    assert as_dict(triangle_count(v, e), "id", "triangles") == {1: 1, 2: 1, 3: 1, 4: 0}
    cc = as_dict(clustering_coefficient(v, e), "id", "coefficient")
    assert cc[1] == 1.0 and cc[4] is None


def test_triangles_hub_builds_no_leaf_pairs(spark):
    # A star of 2,000 leaves plus one closing edge: one triangle.
    edges = [(0, i, 1) for i in range(1, 2001)] + [(1, 2, 1)]
    v, e = graph(spark, edges)
    got = as_dict(triangle_count(v, e), "id", "triangles")
    assert got[0] == 1 and got[1] == 1 and got[2] == 1 and sum(got.values()) == 3


def test_member_graph_triangles_and_estimate(spark, data_dir):
    got = as_dict(mg.triangle_count(spark, data_dir), "id", "triangles")
    g = T.member_graph(spark, data_dir, attrs=[], edge_cols=[])
    assert got == models.triangles_model(list(got), [(r.src, r.dst) for r in g.edges.collect()])
    total = sum(got.values()) // 3
    est = mg.approx_triangle_total(spark, data_dir).collect()[0][0]
    assert abs(est - total) <= 0.1 * total
    for seed in range(3):
        assert abs(approx_triangle_total(g.edges, seed=seed).first()[0] - total) <= 0.1 * total


def test_triangles_of_busy_vertices_with_parallel_edges(spark):
    pairs = [(a, b) for a in range(1, 7) for b in range(1, 7) if a != b] * 3 + [(1, 1), (1, 7), (7, 8)]
    v, e = spark.createDataFrame([(i,) for i in range(1, 9)], "id long"), spark.createDataFrame(pairs, "src long, dst long")
    settings = {"graphtables.skew.minBytes": "0", "graphtables.skew.hotMinRows": "5"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        got = {r.id: (r.neighbours, r.triangles) for r in clustering_coefficient(v, e).collect()}
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert got == {1: (6, 10), 7: (2, 0), 8: (1, 0)} | {i: (5, 10) for i in range(2, 7)}


def test_pagerank_keeps_only_deltas_to_send(spark, tmp_path):
    v, e = graph(spark, SOCIAL)
    pagerank(v, e, tol=0.02, state_dir=str(tmp_path), stop_after=2)
    rows = spark.read.parquet(str(tmp_path / "round-000002")).collect()
    assert len(rows) == 6 and any(r.delta for r in rows)
    assert all(r.delta == 0 or (r.delta > 0.02 and r.out_degree) for r in rows)


def test_saved_tables_are_packed_tightly(spark):
    _, place = save_table(spark.range(10), "numbers")
    assert all(".zstd." in f for f in spark.read.parquet(place).inputFiles())
