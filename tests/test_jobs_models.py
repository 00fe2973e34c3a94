"""Jobs without a SQL statement, checked against plain-Python models built
from the same tables."""

import math
from collections import defaultdict

from graphtables.plans import generated
from graphtables.plans import member_graph as mg
from graphtables.plans import raw_files as rf
from graphtables.plans import rdf_jobs as rj
from graphtables.operators import rdf
from graphtables.sources import tables as T
from tests import models
from tests.conftest import duck


def _edges(spark, d, *cols):
    return [tuple(r) for r in T.follows(spark, d).select("src", "dst", *cols).collect()]


def test_top_users_by_rank_model(spark, data_dir):
    _, edge_rows = duck(data_dir, rf.READ_EDGE_LIST_SQL)
    _, attr_rows = duck(data_dir, rf.READ_VERTEX_ATTR_LIST_SQL)
    edges = [(r[2], r[3]) for r in edge_rows]
    attrs = {}
    for r in attr_rows:
        a = list(r[3])
        attrs[r[2]] = min(attrs[r[2]], a) if r[2] in attrs else a
    ends = {x for e in edges for x in e}
    keep = {v for v in ends if len(attrs.get(v, [])) == 2}
    sub = [(s, t) for s, t in edges if s in keep and t in keep]
    ranks = models.pagerank_model(sorted(keep), sub, tol=0.001)
    want = sorted(keep, key=lambda v: (-round(ranks[v], 10), v))[:100]
    got = rf.top_users_by_rank(spark, data_dir, write_rejects=False).collect()
    assert [r.id for r in got] == want
    for r in got:
        assert math.isclose(r.rank, ranks[r.id], rel_tol=1e-9) and list(r.attrs) == attrs[r.id]


def test_rank_by_username_model(spark, data_dir):
    _, edge_rows = duck(data_dir, rf.READ_EDGE_LIST_SQL)
    _, name_rows = duck(data_dir, rf.READ_VERTEX_NAMES_SQL)
    edges = [(r[2], r[3]) for r in edge_rows]
    ends = sorted({x for e in edges for x in e})
    ranks = models.pagerank_model(ends, edges, tol=0.0001)
    names = {}
    for r in name_rows:
        if r[3]:
            names[r[2]] = min(names.get(r[2], r[3]), r[3])
    want = {v: (names[v], ranks[v]) for v in ends if v in names}
    got = {r.id: (r.name, r.rank) for r in rf.rank_by_username(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    for k, (n, x) in want.items():
        assert got[k][0] == n and math.isclose(got[k][1], x, rel_tol=1e-9)


def test_component_leaders_model(spark, data_dir):
    g = T.member_graph(spark, data_dir, attrs=[], edge_cols=[])
    ids = [r.id for r in g.vertices.collect()]
    edges = [(r.src, r.dst) for r in g.edges.collect()]
    comp = models.components_model(ids, edges)
    ranks = models.pagerank_model(ids, edges, tol=0.001)
    groups = defaultdict(list)
    for v in ids:
        groups[comp[v]].append(v)
    want = {c: (len(vs), min(vs, key=lambda v: (-round(ranks[v], 10), v))) for c, vs in groups.items()}
    got = {r.component: (r.size, r.leader) for r in mg.component_leaders(spark, data_dir).collect()}
    assert got == want


def test_advisor_groups_and_subgraph_components(spark, data_dir):
    e = _edges(spark, data_dir, "rel")
    adv = [(s, d) for s, d, rel in e if rel == "advisor"]
    ends = {x for p in adv for x in p}
    comp = models.components_model(sorted(ends), adv)
    size = defaultdict(int)
    for v in ends:
        size[comp[v]] += 1
    want = {v: (comp[v], size[comp[v]]) for v in ends if size[comp[v]] >= 2}
    got = {r.id: (r.component, r.size) for r in mg.advisor_groups(spark, data_dir).collect()}
    assert got == want

    m = {r.member_id: r.age for r in spark.read.parquet(f"{data_dir}/members.parquet").collect()}
    kept = sorted(v for v, a in m.items() if a is not None and a >= 30)
    ks = set(kept)
    sub = [(s, d) for s, d, _ in e if s in ks and d in ks]
    comp2 = models.components_model(kept, sub)
    got2 = {r.id: r.component for r in mg.components_of_subgraph(spark, data_dir).collect()}
    assert got2 == comp2


def test_related_concept_groups_model(spark, data_dir):
    _, trip = duck(data_dir, rj.READ_NTRIPLES_SQL)
    _, dic = duck(data_dir, rj.RDF_TERM_DICTIONARY_SQL)
    ids = {iri: i for i, iri in dic}
    rel = [(ids[r[2]], ids[r[4]]) for r in trip if r[3] == rdf.SKOS_RELATED and r[5] in ("iri", "blank")]
    ends = sorted({x for p in rel for x in p})
    comp = models.components_model(ends, rel)
    size = defaultdict(int)
    for v in ends:
        size[comp[v]] += 1
    labels = {}
    for r in sorted(trip, key=lambda r: (r[0].encode(), r[1])):
        if r[3] == rdf.SKOS_PREF_LABEL and r[5] == "literal":
            labels[r[2]] = r[4]
    inv = {i: iri for iri, i in ids.items()}
    want = {v: (comp[v], inv[v], labels.get(inv[v])) for v in ends if size[comp[v]] >= 2}
    got = {r.id: (r.component, r.iri, r.label)
           for r in rj.related_concept_groups(spark, data_dir, write_rejects=False).collect()}
    assert got == want


def test_estimates_within_bounds(spark, data_dir):
    e = T.follow_events(spark, data_dir).select("src", "dst").collect()
    exact = defaultdict(set)
    for r in e:
        exact[r.dst].add(r.src)
    got = {r.id: r.followers_est for r in mg.approx_distinct_followers(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - len(v)) <= 0.15 * len(v) for k, v in exact.items())

    g = T.member_graph(spark, data_dir, attrs=[], edge_cols=[])
    deg = defaultdict(int)
    for r in g.edges.collect():
        deg[r.src] += 1
        deg[r.dst] += 1
    values = sorted(deg.get(r.id, 0) for r in g.vertices.collect())
    n = len(values)
    for r in mg.approx_degree_quantiles(spark, data_dir).collect():
        lo = sum(1 for x in values if x < r.degree)
        hi = sum(1 for x in values if x <= r.degree)
        assert lo - 0.01 * n <= r.p * n <= hi + 0.01 * n


def test_lognormal_job(spark, small_dir):
    df = generated.lognormal_shortest_distances(spark, small_dir)
    rows = df.collect()
    n = spark.read.parquet(f"{small_dir}/members.parquet").select("member_id").distinct().count()
    assert len(rows) == n
    assert {r.id for r in rows if r.hops == 0} == {0}
