"""Communities on a planted partition, overlapping audiences, depths in a concept hierarchy."""

import random
from collections import defaultdict

import pytest
from graphtables.plans import member_graph as mg
from graphtables.plans import rdf_jobs as rj
from tests.conftest import assert_same
from tests.test_strong_components import reachable


def test_hub_follower_overlap(spark, data_dir):
    assert_same(mg.hub_follower_overlap(spark, data_dir), data_dir, mg.HUB_FOLLOWER_OVERLAP_SQL)


def hierarchy_model(links, concepts):
    out, back = defaultdict(set), defaultdict(set)
    for s, d in links:
        out[s].add(d)
        back[d].add(s)
    depth, front = {}, [c for c in concepts if not out[c]]
    while front:
        depth |= dict.fromkeys(front, len(set(depth.values())))
        front = {s for c in front for s in back[c]} - depth.keys()
    rows = set()
    for c in concepts:
        cycle = reachable([c], out) & reachable([c], back)
        rows.add((c, depth.get(c), min(cycle) if len(cycle) > 1 or c in out[c] else None))
    return rows


def test_depths_with_cycles_and_several_tops(spark, monkeypatch):
    links = [("b", "a"), ("c", "b"), ("d", "c"), ("b", "d"), ("e", "top2"), ("d", "e"), ("x", "y"), ("y", "x"), ("z", "x"), ("s", "s"), ("c", "b")]
    rows = [(s, rj.SKOS_BROADER, d, "iri") for s, d in links] + [("alone", rj.RDF_TYPE, rj.SKOS_CONCEPT, "iri"),
                                                                 ("b", rj.SKOS_BROADER, "a text", "literal")]
    triples = spark.createDataFrame(rows, "subject string, predicate string, object string, object_kind string")
    monkeypatch.setattr(rj, "_parsed", lambda spark, data_dir: triples)
    got = {tuple(r) for r in rj.concept_broader_depth(spark, "").collect()}
    assert got == hierarchy_model(links, {x for link in links for x in link} | {"alone"})
