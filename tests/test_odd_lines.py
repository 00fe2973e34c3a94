"""Raw lines with unusual line ends and escapes.  All lines are made up for these tests."""

from graphtables.plans import member_graph, rdf_jobs
from graphtables.sources import tables
from graphtables.sources.edge_list import classify_edge_lines
from graphtables.sources.ntriples import classify_triple_lines
from graphtables.sources.profiles import classify_profile_lines


def lines(spark, values):
    return spark.createDataFrame([("f", i, v) for i, v in enumerate(values)], "file_name string, line_no long, value string")


def statuses(frame):
    return [r["status"] for r in frame.orderBy("line_no").collect()]


def test_line_ends_are_no_part_of_a_number(spark):
    assert statuses(classify_edge_lines(lines(spark, ["1 2", "1 2\r", "1 2\u2028", "1 2\u0085", "1 2 \u2028"]))) == [
        "good", "reject", "reject", "reject", "good"]
    assert statuses(classify_profile_lines(lines(spark, ["1,a", "1\u2028", "1\u0085,a"]))) == ["good", "reject", "reject"]
    attrs = classify_profile_lines(lines(spark, ["1,a,\r"])).first()["attrs"]
    assert attrs == ["a", "\r"]


def test_escapes_never_stop_the_import(spark):
    bodies = ["\\uD83D\\uDE00", r"\uD83D", r"\U00110000", r"\U0001F600", r"\U0000D83D", r"é\\u", "plain"]
    values = [f'<http://a.example/s> <http://a.example/p> "{b}" .' for b in bodies]
    found = classify_triple_lines(lines(spark, [*values, values[-1] + "\u2028"])).orderBy("line_no").collect()
    assert [r["status"] for r in found] == ["good"] * 7 + ["reject"]
    assert [r["object"] for r in found[:7]] == ["\U0001F600", "\uFFFD", "\uFFFD", "\U0001F600", "\uFFFD", "é\\u", "plain"]


def test_results_of_two_folders_stay_readable(spark, data_dir, small_dir):
    first = rdf_jobs.ntriples_to_graph_tables(spark, small_dir)
    n = first.count()
    rdf_jobs.ntriples_to_graph_tables(spark, data_dir)
    assert len(first.collect()) == n


def test_follower_estimates_are_close(spark, data_dir):
    true = {r["dst"]: r["count"] for r in tables.follow_events(spark, data_dir).select("src", "dst").distinct()
            .groupBy("dst").count().collect()}
    found = {r["id"]: r["followers_est"] for r in member_graph.approx_distinct_followers(spark, data_dir).collect()}
    assert found.keys() == true.keys()
    assert all(abs(found[k] - n) <= 0.15 * n for k, n in true.items())
