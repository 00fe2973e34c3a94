"""Export jobs compared with SQL, and the export-import round trip against a
plain-Python model of the import."""

import re

import pytest

from graphtables.plans import export_jobs as ex
from graphtables.sources.text_lines import ordered_text
from tests import models
from tests.conftest import assert_same, data_root, duck

CASES = [
    (ex.edges_to_ntriples, ex.EDGES_TO_NTRIPLES_SQL),
    (ex.attributes_to_ntriples, ex.ATTRIBUTES_TO_NTRIPLES_SQL),
    (ex.union_triples, ex.UNION_TRIPLES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_export_matches_sql(spark, job, sql, folder):
    d = f"{data_root()}/{folder}"
    assert_same(job(spark, d), d, sql)


def test_export_graph_rdf_writes_ordered_lines(spark, data_dir, tmp_path):
    out = str(tmp_path / "export")
    df = ex.export_graph_rdf(spark, data_dir, out_dir=out)
    assert_same(df, data_dir, ex.EXPORT_GRAPH_RDF_SQL)
    # The part files, read in name order, hold the same lines in the same order.
    import glob
    text = []
    for part in sorted(glob.glob(f"{out}/merged/part-*")):
        with open(part, encoding="utf-8") as fh:
            text.extend(fh.read().splitlines())
    assert text == [r.line for r in df.orderBy("seq").collect()]
    # A rerun replaces the earlier output instead of adding to it.
    again = ex.export_graph_rdf(spark, data_dir, out_dir=out)
    assert again.count() == len(text)


_TERM = re.compile(r"<([^>]*)>")


def test_round_trip_components(spark, data_dir, tmp_path):
    got = {r.id: (r.iri, r.component) for r in ex.rdf_round_trip(spark, data_dir, out_dir=str(tmp_path)).collect()}
    _, rows = duck(data_dir, ex.EXPORT_GRAPH_RDF_SQL + " ORDER BY seq")
    ids, edges = {}, []
    for _, line in rows:
        terms = _TERM.findall(line)
        for t in terms if len(terms) == 3 else terms[:2]:
            ids.setdefault(t, len(ids) + 2)
        if len(terms) == 3 and terms[1] == ex.DEFAULT_BASE + "advisor":
            edges.append((ids[terms[0]], ids[terms[2]]))
    want = models.components_model(list(ids.values()), edges)
    assert {i: iri for i, (iri, _) in got.items()} == {v: k for k, v in ids.items()}
    assert {i: c for i, (_, c) in got.items()} == want


def _write_tables(spark, folder, members, follows):
    import datetime
    t = datetime.datetime(2025, 1, 1)
    spark.createDataFrame([(i, u, None, None, r, t) for i, u, r in members],
                          "member_id long, username string, full_name string, age int, role string, "
                          "joined_at timestamp").write.parquet(f"{folder}/members.parquet")
    spark.createDataFrame([(f, s, d, 1, r, t) for f, s, d, r in follows],
                          "follow_id long, src long, dst long, weight int, rel string, "
                          "created_at timestamp").write.parquet(f"{folder}/follows.parquet")


def test_small_academic_graph_round_trip(spark, tmp_path):
    roles = {2: "prof", 3: "student", 5: "prof", 7: "postdoc", 8: "student", 9: "student",
             10: "student", 11: "student", 12: "student"}
    rels = [(2, 5, "colleague"), (2, 9, "advisor"), (2, 11, "advisor"), (3, 7, "collab"),
            (5, 3, "advisor"), (5, 7, "pi"), (5, 8, "advisor"), (5, 10, "advisor")]
    folder = str(tmp_path / "tables")
    _write_tables(spark, folder, [(i, f"v{i}", r) for i, r in roles.items()],
                  [(k + 1, s, d, r) for k, (s, d, r) in enumerate(rels)])
    lines = [r.line for r in ex.export_graph_rdf(spark, folder, out_dir=str(tmp_path / "out")).orderBy("seq").collect()]
    b = ex.DEFAULT_BASE
    assert lines[0] == f"<{b}v2> <{b}colleague> <{b}v5> ."
    assert lines[8] == f'<{b}v2> <{b}role> "prof" .'
    assert len(lines) == 17
    got = {r.iri: (r.id, r.component) for r in ex.rdf_round_trip(spark, folder, out_dir=str(tmp_path / "rt")).collect()}
    ids = {k[len(b):]: v[0] for k, v in got.items()}
    assert ids == {"v2": 2, "colleague": 3, "v5": 4, "advisor": 5, "v9": 6, "v11": 7, "v3": 8, "collab": 9,
                   "v7": 10, "pi": 11, "v8": 12, "v10": 13, "role": 14, "v12": 15}
    comp = {ids[k[len(b):]]: v[1] for k, v in got.items()}
    groups = {}
    for i, c in comp.items():
        groups.setdefault(c, set()).add(i)
    assert sorted(map(sorted, groups.values())) == sorted([[2, 6, 7], [4, 8, 12, 13], [3], [5], [9], [10], [11], [14], [15]])


def test_names_are_percent_encoded_and_literals_escaped(spark, tmp_path):
    # Made-up members with awkward names and roles.
    folder = str(tmp_path / "tables")
    _write_tables(spark, folder, [(1, " Åsa*~", 'say "hi"\\'), (2, "b+c", None), (3, None, "x")],
                  [(1, 1, 2, "co author"), (2, 2, 3, "follows"), (3, 1, 2, None)])
    rel = {r.follow_id: r.line for r in ex.edges_to_ntriples(spark, folder).collect()}
    b = ex.DEFAULT_BASE
    assert rel == {1: f"<{b}%20%C3%85sa%2A~> <{b}co%20author> <{b}b%2Bc> ."}
    role = {r.member_id: r.line for r in ex.attributes_to_ntriples(spark, folder).collect()}
    assert role == {1: f'<{b}%20%C3%85sa%2A~> <{b}role> "say \\"hi\\"\\\\" .'}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_round_trip_matches_sql(spark, folder, tmp_path):
    d = f"{data_root()}/{folder}"
    assert_same(ex.rdf_round_trip(spark, d, out_dir=str(tmp_path / "rt")), d, ex.RDF_ROUND_TRIP_SQL)


def test_text_keeps_its_order_over_files_and_splits(spark, tmp_path):
    lines = [f"line {i:05d}" for i in range(6000)]
    for name, part in (("part-0", lines[:5000]), ("part-1", lines[5000:])):
        (tmp_path / name).write_text("\n".join(part) + "\n")
    split = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(split)
    spark.conf.set(split, "7000")
    try:
        found = ordered_text(spark, str(tmp_path)).orderBy("place").select("value").collect()
    finally:
        spark.conf.set(split, before)
    assert [r["value"] for r in found] == lines
