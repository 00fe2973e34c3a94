"""Physical plans: filters reach the scans and only needed columns are read."""

from graphtables.plans import member_graph as mg


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_age_filter_reaches_the_member_scan(spark, data_dir):
    p = plan(mg.filter_vertices(spark, data_dir))
    assert "GreaterThan(age,30)" in p
    assert "ReadSchema: struct<member_id:bigint,username:string,age:int>" in p


def test_subgraph_filter_reaches_the_member_scan(spark, data_dir):
    assert "GreaterThanOrEqual(age,30)" in plan(mg.subgraph_by_vertex(spark, data_dir))


def test_degree_jobs_read_only_endpoint_columns(spark, data_dir):
    p = plan(mg.in_degrees(spark, data_dir))
    assert "ReadSchema: struct<follow_id:bigint,dst:bigint>" in p or "ReadSchema: struct<follow_id:bigint,src:bigint,dst:bigint>" in p
    assert "weight" not in p and "created_at" not in p


def test_follower_age_filter_reaches_the_scan(spark, data_dir):
    assert "IsNotNull(age)" in plan(mg.oldest_follower(spark, data_dir))


def test_weight_filter_reaches_the_follows_scan(spark, data_dir):
    assert "GreaterThan(weight,5)" in plan(mg.filter_triplets(spark, data_dir))


def test_triangles_are_enumerated_once(spark, data_dir):
    assert plan(mg.triangle_count(spark, data_dir)).split("== Initial Plan ==")[0].count("array_intersect") <= 2  # a filter and a projection


def test_pairs_carry_only_the_neighbours_ranked_above_them(spark, data_dir):
    p = plan(mg.triangle_count(spark, data_dir))
    assert "slice(nu" in p
