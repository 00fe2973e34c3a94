"""Laws of the graph operators on random small graphs."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from graphtables.operators import degrees as deg
from graphtables.operators import rdf
from graphtables.operators.components import connected_components
from graphtables.operators.pagerank import pagerank
from graphtables.operators.paths import shortest_distances
from graphtables.operators.triangles import triangle_count
from graphtables.sources.ntriples import ntriples
from tests import models

FEW = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
edge_lists = st.lists(st.tuples(st.integers(0, 25), st.integers(0, 25)), min_size=0, max_size=60)


def frames(spark, edges, extra=(), weights=None):
    rows = [(s, d, (weights[i] if weights else 1)) for i, (s, d) in enumerate(edges)]
    e = spark.createDataFrame(rows, "src long, dst long, weight int")
    ids = sorted({x for p in edges for x in p} | set(extra))
    v = spark.createDataFrame([(i,) for i in ids], "id long")
    return v, e, ids


@FEW
@given(edge_lists)
def test_degree_laws(spark, edges):
    v, e, ids = frames(spark, edges, extra=[99])
    total = sum(r.degree for r in deg.degrees(e).collect())
    assert total == 2 * len(edges)
    prof = {r.id: (r.in_degree, r.out_degree) for r in deg.degree_profile(v, e).collect()}
    assert sum(i for i, _ in prof.values()) == sum(o for _, o in prof.values()) == len(edges)
    assert prof[99] == (0, 0)


@FEW
@given(edge_lists, st.integers(1, 7))
def test_components_ignore_order_copies_and_partitions(spark, edges, parts):
    v, e, ids = frames(spark, edges, extra=[40])
    want = models.components_model(ids, edges)
    shuffled = e.unionByName(e.selectExpr("dst AS src", "src AS dst", "weight")).repartition(parts)
    got = {r.id: r.component for r in connected_components(v, shuffled).collect()}
    assert got == want
    assert all(c <= i for i, c in got.items())


@FEW
@given(edge_lists)
def test_triangle_sum_is_three_times_the_triangles(spark, edges):
    v, e, ids = frames(spark, edges)
    got = {r.id: r.triangles for r in triangle_count(v, e).collect()}
    assert got == models.triangles_model(ids, edges)
    assert sum(got.values()) % 3 == 0


@FEW
@given(edge_lists.filter(lambda x: len(x) > 0), st.data())
def test_no_edge_shortens_a_final_distance(spark, edges, data):
    weights = data.draw(st.lists(st.integers(0, 9), min_size=len(edges), max_size=len(edges)))
    v, e, ids = frames(spark, edges, weights=weights)
    source = edges[0][0]
    dist = {r.id: r.distance for r in shortest_distances(v, e, source).collect()}
    assert dist[source] == 0
    for (s, d), w in zip(edges, weights):
        assert not dist[s] + w < dist[d]
    want = models.dijkstra_model(ids, [(s, d, w) for (s, d), w in zip(edges, weights)], source)
    assert dist == want


@FEW
@given(edge_lists)
def test_pagerank_laws(spark, edges):
    v, e, ids = frames(spark, edges)
    got = {r.id: r.rank for r in pagerank(v, e, tol=0.01).collect()}
    has_in = {d for _, d in edges}
    for i in ids:
        assert got[i] >= 0.15 - 1e-15
        if i not in has_in:
            assert got[i] == 0.15
    want = models.pagerank_model(ids, edges, tol=0.01)
    assert all(math.isclose(got[i], want[i], rel_tol=1e-9) for i in ids)


@FEW
@given(st.lists(st.tuples(st.integers(0, 6), st.integers(0, 2), st.integers(0, 6)), min_size=1, max_size=30),
       st.integers(1, 6))
def test_first_seen_ids_do_not_depend_on_partitioning(spark, triples, parts):
    lines = [(f"f{i % 3}", i, f"<http://x/t{s}> <http://x/p{p}> <http://x/t{o}> .")
             for i, (s, p, o) in enumerate(triples)]
    df = spark.createDataFrame(lines, "file_name string, line_no long, value string")
    base = {r.iri: r.id for r in rdf.term_dictionary(ntriples(df)).collect()}
    again = {r.iri: r.id for r in rdf.term_dictionary(ntriples(df.repartition(parts))).collect()}
    assert base == again
    order = []
    for _, _, text in sorted(lines, key=lambda r: (r[0], r[1])):
        for term in text.replace("<", "").replace(">", "").split()[:3]:
            if term not in order:
                order.append(term)
    assert base == {t: i for i, t in enumerate(order)}
