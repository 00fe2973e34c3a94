"""Vertex programs that send both ways, and runs that stop and go on."""

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from graphtables.operators.components import connected_components
from graphtables.operators.iteration import ForeignStateError, NotConvergedError
from graphtables.operators.pagerank import pagerank
from graphtables.operators.paths import mutual_reach, pregel, shortest_distances
from graphtables.plans import member_graph as mg
from tests import models
from tests.conftest import assert_same

RNG = random.Random(12)
EDGES = [(RNG.randrange(60), RNG.randrange(60)) for _ in range(90)] + [(i, i + 1) for i in range(100, 112)]
IDS = sorted({x for e in EDGES for x in e} | {999})


@pytest.fixture(scope="module")
def graph(spark):
    return (spark.createDataFrame([(i,) for i in IDS], "id long"),
            spark.createDataFrame(EDGES, "src long, dst long").repartition(4))


def by_id(df, *columns):
    return {r["id"]: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in df.collect()}


@pytest.mark.parametrize("source", [106, EDGES[0][0], -1])
def test_mutual_reach_equals_model(graph, source):
    there, back = (models.hops_model(IDS, edges, source) for edges in (EDGES, [(d, s) for s, d in EDGES]))
    assert by_id(mutual_reach(*graph, source), "hops_from", "hops_to") == {i: (there[i], back[i]) for i in IDS}


def test_members_reach(spark, small_dir):
    assert_same(mg.pregel_mutual_reach(spark, small_dir), small_dir, mg.PREGEL_MUTUAL_REACH_SQL)


def test_edges_are_considered_when_either_end_changed(spark):
    """A vertex passes on the largest value it heard, to the destination only.  The source of
    2 -> 3 has a larger value than 3 from the start but may send only once 3 is 'open'."""
    vertices = spark.createDataFrame([(1, 1), (2, 9), (3, 0)], "id long, value int")
    edges = spark.createDataFrame([(1, 3), (2, 3)], "src long, dst long")

    def run(active):
        return by_id(pregel(vertices, edges, F.lit(0), lambda v, m: F.greatest(v, m),
                            lambda s, e, d: F.when((s["value"] > d["value"]) & ((s["value"] < 5) | (d["value"] > 0)), s["value"]),
                            F.max, active=active), "value")

    assert run("either") == run("in") == {1: 1, 2: 9, 3: 9}
    assert run("out") == {1: 1, 2: 9, 3: 1}


def test_messages_without_news_are_dropped_on_arrival(spark):
    """Values go round a circle for ever unless vertices refuse what they know."""
    vertices = spark.createDataFrame([(1, 5), (2, 3), (3, 9), (4, 0)], "id long, value int")
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1)], "src long, dst long")

    def run(**kw):
        return by_id(pregel(vertices, edges, F.lit(None).cast("int"), lambda v, m: F.least(v, m),
                            lambda s, e, d: s["value"], F.min, max_iter=6, active="out", **kw), "value")

    assert run(accept=lambda v, m: m < v) == {1: 3, 2: 3, 3: 3, 4: 0}
    with pytest.raises(NotConvergedError):
        run()


def test_reach_fails_at_its_round_limit(graph):
    with pytest.raises(NotConvergedError):
        mutual_reach(*graph, 100, max_iter=5)


def test_negative_cycle_ends_after_as_many_rounds_as_vertices(spark):
    edges = spark.createDataFrame([(1, 2, 1), (2, 3, -3), (3, 1, 1)], "src long, dst long, weight int")
    with pytest.raises(NotConvergedError, match="after 3 rounds"):
        shortest_distances(spark.createDataFrame([(1,), (2,), (3,)], "id long"), edges, 1)


def rounds_model(rounds, reset=0.15):
    out = {i: [d for s, d in EDGES if s == i] for i in IDS}
    rank, delta = dict.fromkeys(IDS, reset), dict.fromkeys(IDS, reset)
    for _ in range(rounds):
        received = dict.fromkeys(IDS, 0.0)
        for i in IDS:
            for d in out[i] if delta[i] > 1e-6 else ():
                received[d] += delta[i] / len(out[i])
        delta = {i: (1 - reset) * received[i] for i in IDS}
        rank = {i: rank[i] + delta[i] for i in IDS}
    return rank


def test_pagerank_stops_and_goes_on(graph, tmp_path):
    state = str(tmp_path / "ranks")
    stopped = pagerank(*graph, tol=1e-6, state_dir=state, stop_after=4)
    expected = rounds_model(4)
    assert all(math.isclose(r, expected[i], rel_tol=1e-12) for i, r in by_id(stopped, "rank").items())
    times = {n: os.stat(f"{state}/{n}").st_mtime_ns for n in os.listdir(state) if n.startswith("round")}
    resumed = by_id(pagerank(*graph, tol=1e-6, state_dir=state), "rank")
    assert all(os.stat(f"{state}/{n}").st_mtime_ns == t for n, t in times.items())  # no finished round was repeated
    whole = models.pagerank_model(IDS, EDGES, tol=1e-6)
    assert all(math.isclose(r, whole[i], rel_tol=1e-9) for i, r in resumed.items())


def test_foreign_state_is_refused(graph, spark, tmp_path):
    vertices, edges = graph
    state = str(tmp_path / "ranks")
    pagerank(vertices, edges, tol=1e-3, state_dir=state, stop_after=2)
    other = edges.unionByName(spark.createDataFrame([(1, 2)], "src long, dst long"))
    for v, e, tol in ((vertices, edges, 1e-4), (vertices, other, 1e-3), (vertices.where("id <> 999"), edges, 1e-3)):
        with pytest.raises(ForeignStateError):
            pagerank(v, e, tol=tol, state_dir=state)
    with pytest.raises(ForeignStateError):
        connected_components(vertices, edges, state_dir=state)


def test_components_and_reach_resume(graph, tmp_path):
    vertices, edges = graph
    with pytest.raises(NotConvergedError):
        connected_components(vertices, edges, max_iter=1, state_dir=str(tmp_path / "cc"))
    assert by_id(connected_components(vertices, edges, state_dir=str(tmp_path / "cc")), "component") == \
        models.components_model(IDS, EDGES)
    with pytest.raises(NotConvergedError):
        mutual_reach(vertices, edges, 100, max_iter=3, state_dir=str(tmp_path / "reach"))
    assert by_id(mutual_reach(vertices, edges, 100, state_dir=str(tmp_path / "reach")), "hops_from")[112] == 12


def test_resumed_member_ranks(spark, small_dir):
    assert_same(mg.pagerank_resume(spark, small_dir), small_dir, mg.PAGERANK_RESUME_SQL)
