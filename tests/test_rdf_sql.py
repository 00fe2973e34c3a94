"""RDF import jobs compared with their SQL statements on DuckDB, plus exact
cases for awkward literals and term numbering."""

import pytest

from graphtables.operators import rdf
from graphtables.plans import rdf_jobs as rj
from graphtables.sources.ntriples import ntriples, triple_line_rejects
from tests.conftest import assert_same, data_root

CASES = [
    (rj.read_ntriples, rj.READ_NTRIPLES_SQL),
    (rj.triple_line_rejects_job, rj.TRIPLE_LINE_REJECTS_SQL),
    (rj.rdf_term_dictionary, rj.RDF_TERM_DICTIONARY_SQL),
    (rj.rdf_object_edges, rj.RDF_OBJECT_EDGES_SQL),
    (rj.rdf_literal_properties, rj.RDF_LITERAL_PROPERTIES_SQL),
    (rj.rdf_labels, rj.RDF_LABELS_SQL),
    (rj.rdf_to_graph, rj.RDF_TO_GRAPH_SQL),
    (rj.concept_related_degrees, rj.CONCEPT_RELATED_DEGREES_SQL),
    (lambda s, d: rj.related_concept_groups(s, d, write_rejects=False), rj.RELATED_CONCEPT_GROUPS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__.replace("<lambda>", "related_concept_groups") for c in CASES])
def test_rdf_job_matches_sql(spark, job, sql, folder):
    d = f"{data_root()}/{folder}"
    assert_same(job(spark, d), d, sql)


def lines(spark, values, name="f"):
    return spark.createDataFrame([(name, i + 1, v) for i, v in enumerate(values)],
                                 "file_name string, line_no long, value string")


def test_awkward_literals(spark):
    rows = [
        '<http://x/s> <http://x/p> "a@b.org"@en .',
        '<http://x/s> <http://x/p> "a> b" .',
        '<http://x/s> <http://x/p> "" .',
        '<http://x/s> <http://x/p> "say \\"hi\\" \\\\ \\u00e9"',
        '<http://x/s> <http://x/p> "2024-01-01"^^<http://www.w3.org/2001/XMLSchema#date>.',
        '_:b1 <http://x/p> _:b2 .',
        '<http://x/s> <http://x/p> "Zürich"@de-CH .',
        '<http://x/s><http://x/p> \\"broken\\" .',
        '<http://x/s> <http://x/p> <http://x/o> . junk',
        '# comment', '', '   ',
    ]
    df = lines(spark, rows)
    got = {r.line_no: r for r in ntriples(df).collect()}
    assert got[1].object == "a@b.org" and got[1].lang == "en" and got[1].object_kind == "literal"
    assert got[2].object == "a> b" and got[2].lang is None
    assert got[3].object == "" and got[3].object_kind == "literal"
    assert got[4].object == 'say "hi" \\ é'
    assert got[5].datatype == "http://www.w3.org/2001/XMLSchema#date" and got[5].object == "2024-01-01"
    assert (got[6].subject, got[6].object, got[6].object_kind) == ("_:b1", "_:b2", "blank")
    assert got[7].lang == "de-CH" and got[7].object == "Zürich"
    rejected = sorted(r.line_no for r in triple_line_rejects(df).collect())
    assert rejected == [8, 9]


def test_first_seen_ids_across_files(spark):
    a = lines(spark, ['<http://x/b> <http://x/p> <http://x/a> .'], "part-1")
    b = lines(spark, ['<http://x/c> <http://x/q> "v" .', '<http://x/a> <http://x/p> <http://x/c> .'], "part-0")
    t = ntriples(a.unionByName(b))
    d = {r.iri: r.id for r in rdf.term_dictionary(t, start=2).collect()}
    assert d == {"http://x/c": 2, "http://x/q": 3, "http://x/a": 4, "http://x/p": 5, "http://x/b": 6}


def test_last_label_wins_at_any_partitioning(spark):
    rows = [f'<http://x/s> <{rdf.SKOS_PREF_LABEL}> "v{i}"@en .' for i in range(50)]
    df = lines(spark, rows).repartition(7)
    t = ntriples(df)
    got = rdf.labels(t, rdf.term_dictionary(t)).collect()
    assert [(r.label, r.lang) for r in got] == [("v49", "en")]


def test_latin1_files_and_text_readers(spark, tmp_path):
    from graphtables.sources.ntriples import read_ntriples_files
    folder = tmp_path / "nt"
    folder.mkdir()
    (folder / "a.nt").write_bytes(b'<http://x/s> <http://x/p> "Z\xfcrich"@de .\n# note\nbroken line\n')
    triples, rejects = read_ntriples_files(spark, str(folder), encoding="ISO-8859-1")
    assert [(r.object, r.lang, r.line_no) for r in triples.collect()] == [("Zürich", "de", 1)]
    assert [(r.line_no, r.value) for r in rejects.collect()] == [(3, "broken line")]


def test_duplicate_ids_keep_smallest_row(spark):
    from graphtables import Graph
    v = spark.createDataFrame([(1, "b", 5), (1, "a", 9), (2, "c", 1)], "id long, name string, n int")
    e = spark.createDataFrame([(1, 2)], "src long, dst long")
    got = {r.id: (r.name, r.n) for r in Graph.from_tables(v.repartition(3), e).vertices.collect()}
    assert got == {1: ("a", 9), 2: ("c", 1)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_graph_tables_match_sql(spark, folder, tmp_path):
    d = f"{data_root()}/{folder}"
    out = str(tmp_path / "tables")
    assert_same(rj.ntriples_to_graph_tables(spark, d, out_dir=out), d, rj.NTRIPLES_TO_GRAPH_TABLES_SQL)
    assert_same(spark.read.parquet(f"{out}/dictionary"), d, rj.RDF_TERM_DICTIONARY_SQL)
    assert_same(spark.read.parquet(f"{out}/literals"), d, rj.RDF_LITERAL_PROPERTIES_SQL)
    assert_same(spark.read.parquet(f"{out}/rejects"), d, rj.TRIPLE_LINE_REJECTS_SQL)
