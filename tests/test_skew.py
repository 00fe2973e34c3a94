"""Hot-key splitting gives the same rows as a plain join, and the operators
give the same results when every large key is forced onto the split path."""

import pytest
from pyspark.sql import functions as F

from graphtables.operators.components import star_round, undirected_pairs
from graphtables.operators.iteration import save_table
from graphtables.operators.skew import EdgeIndex, join_popular, join_split_hot
from graphtables.plans import member_graph as mg
from graphtables.plans import rdf_jobs as rj
from tests.conftest import assert_same


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_split_join_equals_plain_join(spark, how):
    # One key owns most rows; NULL keys and keys missing on the right are included.
    big = spark.createDataFrame([(1, i) for i in range(300)] + [(2, 1), (3, 2), (None, 3), (9, 4)],
                                "k long, v long")
    small = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")], "key long, name string")
    got = join_split_hot(big, small, "k", "key", how, hot_share=0.5, hot_min_rows=10, min_bytes=0)
    plain = big.join(small, big["k"] == small["key"], how)
    want = plain.drop("key") if how in ("inner", "left") else plain
    rows = lambda df: sorted((tuple(r) for r in df.collect()), key=str)
    assert rows(got) == rows(want)


@pytest.fixture
def forced(spark):
    for k, v in (("hotShare", "0.01"), ("hotMinRows", "20"), ("minBytes", "0")):
        spark.conf.set(f"graphtables.skew.{k}", v)
    yield spark
    for k in ("hotShare", "hotMinRows", "minBytes"):
        spark.conf.unset(f"graphtables.skew.{k}")


@pytest.mark.parametrize("job,sql", [
    (mg.triplets_job, mg.TRIPLETS_SQL),
    (mg.oldest_follower, mg.OLDEST_FOLLOWER_SQL),
    (mg.member_follower_report, mg.MEMBER_FOLLOWER_REPORT_SQL),
    (mg.subgraph_by_vertex, mg.SUBGRAPH_BY_VERTEX_SQL),
    (mg.triangle_count, mg.TRIANGLE_COUNT_SQL),
    (rj.rdf_object_edges, rj.RDF_OBJECT_EDGES_SQL),
], ids=["triplets", "oldest", "report", "subgraph", "triangles", "rdf_edges"])
def test_jobs_with_forced_split(forced, data_dir, job, sql):
    assert_same(job(forced, data_dir), data_dir, sql)


def scans(df):
    return df._jdf.queryExecution().executedPlan().toString().count("FileScan")


@pytest.mark.parametrize("job", [
    mg.triplets_job, mg.subgraph_by_vertex, rj.rdf_object_edges,
    lambda spark, data_dir: star_round(undirected_pairs(mg.T.follow_events(spark, data_dir))),
], ids=["triplets", "subgraph", "rdf_edges", "components_round"])
def test_hot_keys_add_no_scans(spark, data_dir, request, job):
    plain = scans(job(spark, data_dir))
    dealt = job(request.getfixturevalue("forced"), data_dir)
    assert "__salt" in dealt._jdf.queryExecution().analyzed().toString()
    assert scans(dealt) == plain > 0


def test_components_with_forced_split(forced, data_dir):
    got = {r.id: r.component for r in mg.connected_components_job(forced, data_dir).collect()}
    for k in ("hotShare", "hotMinRows", "minBytes"):
        forced.conf.unset(f"graphtables.skew.{k}")
    want = {r.id: r.component for r in mg.connected_components_job(forced, data_dir).collect()}
    assert got == want


def test_join_popular_equals_plain_join(spark):
    rows = spark.range(5000).selectExpr("id AS row", "IF(id % 3 = 0, 7, id % 900) AS k", "IF(id % 2 = 0, 'x', NULL) AS v")
    uses = rows.groupBy("k").count().where("k % 5 <> 0")
    lookup = uses.selectExpr("k", "count AS uses", "k * 2 AS double", "IF(k = 7, NULL, 'a') AS maybe")
    got = join_popular(rows, lookup, "k", "uses", share=0.01)
    expected = rows.join(lookup.drop("uses"), "k", "left").select("row", "k", "v", "double", "maybe")
    assert got.columns == expected.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


def test_rounds_over_a_large_edge_table_move_only_the_frontier(spark):
    edges, _ = save_table(spark.range(5000).select((F.col("id") % 700).alias("src"), (F.col("id") % 900).alias("dst")), "index-test")
    index = EdgeIndex(edges, "src", bucket_from=1000)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = index.join(spark.range(100), "id")
        assert joined.count() == edges.where("src < 100").count()
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1 and "hashpartitioning(src" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        index.cleanup()


@pytest.mark.parametrize("hot", [None, [1]])
def test_copies_are_dropped_where_the_join_deals_its_rows(spark, hot):
    big = spark.createDataFrame([(i % 3, i % 40) for i in range(120)] * 2, "k long, n long").selectExpr("k", "k * 100 + n AS event")
    small = spark.createDataFrame([(0, "a"), (1, "b")], "key long, name string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = join_split_hot(big, small, "k", "key", "left", hot=hot, min_bytes=1 << 62, once="event")
        assert joined.count() == big.distinct().count()
        assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("job,sql", [(mg.pregel_mutual_reach, mg.PREGEL_MUTUAL_REACH_SQL),
                                     (mg.shortest_distances, mg.SHORTEST_DISTANCES_SQL)])
def test_rounds_with_tables_kept_partitioned(spark, small_dir, job, sql):
    spark.conf.set("graphtables.skew.bucketFrom", "0")
    try:
        assert_same(job(spark, small_dir), small_dir, sql)
    finally:
        spark.conf.unset("graphtables.skew.bucketFrom")
