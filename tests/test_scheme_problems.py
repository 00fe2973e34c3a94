"""Integrity checks of a concept scheme, and the search for paths between given pairs."""

import random
from collections import defaultdict

from graphtables.operators import rdf
from graphtables.operators.paths import linked_pairs
from graphtables.plans import rdf_jobs as rj
from tests.conftest import assert_same
from tests.test_strong_components import reachable

PREF, ALT, HIDDEN = rj.SKOS_LABELS


def test_matches_sql(spark, data_dir):
    assert_same(rj.concept_scheme_problems(spark, data_dir), data_dir, rj.CONCEPT_SCHEME_PROBLEMS_SQL)


def test_linked_pairs_equal_a_model(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(40), rng.randrange(40)) for _ in range(55)] + [(100 + i, 100 + (i + 1) % 30) for i in range(30)] + [(7, 7)]
    pairs = [(rng.randrange(40), rng.randrange(40)) for _ in range(300)] + [(100, 100), (115, 114), (7, 7), (100, 1), (900, 901)]
    out = defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    expected = {(a, b) for a, b in pairs if out[a] and b in reachable(out[a], out)}
    schema = "src long, dst long"
    got = [tuple(r) for r in linked_pairs(spark.createDataFrame(pairs + pairs[:9], schema), spark.createDataFrame(edges, schema)).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and (115, 114) in expected
    assert linked_pairs(spark.createDataFrame(pairs, schema), spark.createDataFrame([], schema)).collect() == []


def test_each_condition(spark, monkeypatch):
    up, near = rj.SKOS_BROADER, rdf.SKOS_RELATED
    texts = [("a", PREF, "Tea", "en"), ("a", ALT, "Tea", "EN"), ("a", HIDDEN, "tea", "en"),  # same text and tag, other case of the tag
             ("b", PREF, "One", None), ("b", PREF, "Two", None), ("b", PREF, "Two", None), ("b", PREF, "Eins", "de"),
             ("c", PREF, "Same", "en"), ("c", ALT, "Same", None), ("c", up, "b", None)]  # the last is a text, not a link
    links = [("c", up, "d"), ("d", up, "e"), ("e", near, "c"), ("c", near, "d"), ("c", near, "c"), ("e", near, "f"), ("f", up, "g"),
             ("g", up, "f"), ("g", near, "f"), ("d", near, "f")]
    rows = [(s, p, o, "literal", lang) for s, p, o, lang in texts] + [(s, p, o, "iri", None) for s, p, o in links]
    triples = spark.createDataFrame(rows, "subject string, predicate string, object string, object_kind string, lang string")
    monkeypatch.setattr(rj, "_parsed", lambda spark, data_dir: triples)
    got = sorted((tuple(r) for r in rj.concept_scheme_problems(spark, "").collect()), key=str)
    assert got == [("S13", "a", "Tea", "en"), ("S14", "b", None, None), ("S27", "c", "d", None), ("S27", "c", "e", None), ("S27", "f", "g", None)]
