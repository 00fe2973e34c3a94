"""The Graph type on small hand-made graphs with known answers."""

from pyspark.sql import functions as F

from graphtables import Graph
from graphtables.operators import degrees as deg
from graphtables.operators.components import connected_components
from graphtables.operators.messages import aggregate_messages, oldest_in_neighbour
from graphtables.operators.triangles import triangle_count


def academic(spark):
    v = spark.createDataFrame([(2, "prof"), (3, "student"), (5, "prof"), (7, "postdoc")], "id long, role string")
    e = spark.createDataFrame([(3, 7, "collab"), (5, 3, "advisor"), (2, 5, "colleague"), (5, 7, "pi")],
                              "src long, dst long, rel string")
    return Graph.from_tables(v, e, defaults={"role": "Missing"})


def as_dict(df, k, v):
    return {r[k]: r[v] for r in df.collect()}


def test_counts_and_degrees(spark):
    g = academic(spark)
    assert g.vertices.count() == 4 and g.edges.count() == 4
    assert g.filter_edges(F.col("src") < F.col("dst")).count() == 3
    assert as_dict(deg.out_degrees(g.edges), "id", "out_degree") == {2: 1, 3: 1, 5: 2}
    assert as_dict(deg.in_degrees(g.edges), "id", "in_degree") == {3: 1, 5: 1, 7: 2}
    assert as_dict(deg.degrees(g.edges), "id", "degree") == {2: 1, 3: 2, 5: 3, 7: 2}
    assert [tuple(r) for r in deg.max_in_degree(g.edges).collect()] == [(7, 2)]
    assert as_dict(triangle_count(g.vertices, g.edges), "id", "triangles") == {2: 0, 3: 1, 5: 1, 7: 1}
    assert set(as_dict(connected_components(g.vertices, g.edges), "id", "component").values()) == {2}


def test_default_vertices_and_mask(spark):
    v = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "id long, role string")
    e = spark.createDataFrame([(1, 0), (0, 2)], "src long, dst long")
    g = Graph.from_tables(v, e, defaults={"role": "Missing"}, added_flag="added")
    rows = {r.id: (r.role, r.added) for r in g.vertices.collect()}
    assert rows == {1: ("a", False), 2: ("b", False), 0: ("Missing", True)}
    kept = g.subgraph(vertex_cond=F.col("role") != "Missing")
    assert kept.edges.count() == 0
    masked = g.mask(kept)
    assert sorted(r.id for r in masked.vertices.collect()) == [1, 2] and masked.edges.count() == 0


def test_triplets_keep_edges_to_unknown_vertices(spark):
    v = spark.createDataFrame([(1, "ann", 30), (2, "bo", 40)], "id long, name string, age int")
    e = spark.createDataFrame([(1, 2, 7), (2, 9, 3)], "src long, dst long, weight int")
    g = Graph(v, e)
    t = {(r.src, r.dst): (r.src_name, r.dst_name) for r in g.triplets().collect()}
    assert t == {(1, 2): ("ann", "bo"), (2, 9): ("bo", None)}
    heavy = g.filter_triplets(F.col("weight") > 5).collect()
    assert [(r.src, r.dst) for r in heavy] == [(1, 2)]
    younger = g.subgraph(triplet_cond=F.col("src_age") < F.col("dst_age"))
    assert [(r.src, r.dst) for r in younger.edges.collect()] == [(1, 2)] and younger.vertices.count() == 2


def test_messages_and_tie_breaks(spark):
    people = spark.createDataFrame([(1, 50), (2, 50), (3, 20), (4, None)], "id long, age int")
    e = spark.createDataFrame([(2, 9), (1, 9), (3, 9), (4, 8)], "src long, dst long")
    best = {r.id: (r.follower_id, r.follower_age) for r in oldest_in_neighbour(e, people).collect()}
    assert best == {9: (1, 50)}
    w = spark.createDataFrame([(1, 2, 3), (3, 2, None), (2, 1, 4)], "src long, dst long, weight int")
    got = {r.id: (r.s, r.n) for r in aggregate_messages(
        w, [lambda m: F.sum(m).alias("s"), lambda m: F.count(m).alias("n")],
        to_dst=F.col("weight"), to_src=F.col("weight")).collect()}
    assert got == {2: (7, 2), 1: (7, 2)}


def test_map_vertices_and_edges(spark):
    g = academic(spark)
    g2 = g.map_vertices(upper=F.upper("role"))
    assert as_dict(g2.vertices, "id", "upper")[7] == "POSTDOC"
    g3 = g.map_edges(label=F.concat(F.col("rel"), F.lit("!")))
    assert sorted(r.label for r in g3.edges.collect())[0] == "advisor!"


def test_follower_aggregates_on_social_graph(spark):
    from graphtables.operators.messages import mean_in_neighbour
    people = spark.createDataFrame([(1, 28), (2, 27), (3, 65), (4, 42), (5, 55), (6, 50)], "id long, age int")
    e = spark.createDataFrame([(2, 1), (2, 4), (3, 2), (3, 6), (4, 1), (5, 2), (5, 3), (5, 6)], "src long, dst long")
    oldest = {r.id: r.follower_id for r in oldest_in_neighbour(e, people).collect()}
    assert oldest == {1: 4, 2: 3, 3: 5, 4: 2, 6: 3}
    mean = {r.id: r.mean_value for r in mean_in_neighbour(e, people).collect()}
    assert mean == {1: 34.5, 2: 60.0, 3: 55.0, 4: 27.0, 6: 60.0}


def test_graph_methods_delegate(spark):
    g = academic(spark)
    assert as_dict(g.in_degrees(), "id", "in_degree") == {3: 1, 5: 1, 7: 2}
    assert as_dict(g.degree_profile(), "id", "out_degree") == {2: 1, 3: 1, 5: 2, 7: 0}
    profs = g.aggregate_messages([lambda m: F.count(m).alias("n")],
                                 to_dst=F.when(F.col("src_role") == "prof", F.lit(1)))
    assert as_dict(profs, "id", "n") == {3: 1, 5: 1, 7: 1}
    assert set(as_dict(g.connected_components(), "id", "component").values()) == {2}
    assert as_dict(g.triangle_count(), "id", "triangles")[2] == 0
    ranks = as_dict(g.pagerank(tol=0.01), "id", "rank")
    assert ranks[2] == 0.15 and ranks[7] > ranks[3]
    hops = g.map_vertices(d=F.when(F.col("id") == 2, F.lit(0.0)).otherwise(F.lit(float("inf")))).pregel(
        "d", F.lit(float("inf")), lambda v, m: F.least(v, m),
        lambda s, e, d: F.when(s["d"] + 1 < d["d"], s["d"] + 1), F.min)
    assert as_dict(hops, "id", "d") == {2: 0.0, 5: 1.0, 3: 2.0, 7: 2.0}
    from graphtables.graph import inner_join_vertices, left_join_vertices
    names = spark.createDataFrame([(2, "x"), (7, "y"), (99, "z")], "id long, name string")
    assert as_dict(left_join_vertices(g.vertices, names, {"name": "none"}), "id", "name") == \
        {2: "x", 3: "none", 5: "none", 7: "y"}
    assert sorted(r.id for r in inner_join_vertices(g.vertices, names).collect()) == [2, 7]
