"""Raw-file readers: SQL comparisons on the tables and exact small cases."""

import pytest

from graphtables.plans import raw_files as rf
from graphtables.sources.edge_list import classify_edge_lines
from graphtables.sources.profiles import vertex_attr_list
from tests.conftest import assert_same, data_root

CASES = [
    (rf.read_edge_list, rf.READ_EDGE_LIST_SQL),
    (rf.edge_line_rejects_job, rf.EDGE_LINE_REJECTS_SQL),
    (rf.read_vertex_attr_list, rf.READ_VERTEX_ATTR_LIST_SQL),
    (rf.read_vertex_names, rf.READ_VERTEX_NAMES_SQL),
    (rf.profile_line_rejects_job, rf.PROFILE_LINE_REJECTS_SQL),
    (rf.outer_join_vertices, rf.OUTER_JOIN_VERTICES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=["edges", "edge_rejects", "attrs", "names", "profile_rejects",
                                                "outer_join"])
def test_reader_matches_sql(spark, job, sql, folder):
    d = f"{data_root()}/{folder}"
    assert_same(job(spark, d), d, sql)


def lines(spark, values):
    return spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(values)],
                                 "file_name string, line_no long, value string")


def test_edge_line_rules(spark):
    rows = ["1 2", "  3\t4  ", "5 6 extra", "# note", "", "   ", "7", "n/a 8", "9x 10", "11,12",
            "-1 2", "99999999999999999999 1", "9223372036854775807 0"]
    got = {r.line_no: (r.status, r.src, r.dst) for r in classify_edge_lines(lines(spark, rows)).collect()}
    assert got[1] == ("good", 1, 2) and got[2] == ("good", 3, 4) and got[3] == ("good", 5, 6)
    assert [got[i][0] for i in (4, 5, 6)] == ["skip"] * 3
    assert [got[i][0] for i in (7, 8, 9, 10, 11, 12)] == ["reject"] * 6
    assert got[13] == ("good", 9223372036854775807, 0)


def test_ragged_profile_lines(spark):
    rows = ["1,a,b", "2,a,", "3,,b", "4", "5,a,b,c", " 6 ,x", "id7,x", "   ", "8,a,,,"]
    got = {r.id: r.attrs for r in vertex_attr_list(lines(spark, rows)).collect()}
    assert got == {1: ["a", "b"], 2: ["a"], 3: ["", "b"], 4: [], 5: ["a", "b", "c"], 6: ["x"], 8: ["a"]}


def test_top_users_by_rank(spark, data_dir):
    df = rf.top_users_by_rank(spark, data_dir)
    rows = df.collect()
    assert 0 < len(rows) <= 100
    assert all(len(r.attrs) == 2 and r.rank >= 0.15 - 1e-12 for r in rows)
    ranks = [round(r.rank, 10) for r in rows]
    assert ranks == sorted(ranks, reverse=True)


def test_rank_by_username_names_are_non_empty(spark, data_dir):
    rows = rf.rank_by_username(spark, data_dir).collect()
    assert rows and all(r.name for r in rows)


def test_text_line_numbers_across_file_splits(spark, tmp_path):
    from graphtables.sources.text_lines import read_text_lines
    folder = tmp_path / "text"
    folder.mkdir()
    expected = []
    for f in range(3):
        lines = [f"file {f} line {i} " + "x" * (i % 50) for i in range(1, 2001)]
        (folder / f"part-{f}.txt").write_text("\n".join(lines) + "\n", encoding="utf-8")
        expected += [(f"part-{f}.txt", i + 1, v) for i, v in enumerate(lines)]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        got = read_text_lines(spark, str(folder))
        assert got.rdd.getNumPartitions() > 3
        assert sorted(tuple(r) for r in got.collect()) == sorted(expected)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ranking_jobs_match_sql(spark, folder):
    d = f"{data_root()}/{folder}"
    assert_same(rf.rank_by_username(spark, d), d, rf.RANK_BY_USERNAME_SQL)
    assert_same(rf.top_users_by_rank(spark, d, write_rejects=False), d, rf.TOP_USERS_BY_RANK_SQL)
