"""Jobs over the research-network member graph (tables ``members`` and ``follows``).

Each job takes the Spark session and the folder holding the tables and
returns a lazy DataFrame; iterative ones (ranks, components, distances) run
their rounds when called and return the final state.  The constants ending in
``_SQL`` state the same results in plain SQL over views named ``members`` and
``follows``; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphtables.config import fresh_state_dir, output_dir
from graphtables.graph import Graph, triplets
from graphtables.operators import degrees as deg
from graphtables.operators.communities import communities
from graphtables.operators.components import component_members, connected_components
from graphtables.operators.iteration import save_table
from graphtables.operators.messages import aggregate_messages, mean_in_neighbour, oldest_in_neighbour
from graphtables.operators.pagerank import pagerank, top_k
from graphtables.operators.paths import hop_counts, mutual_reach, shortest_distances as _shortest
from graphtables.operators.strong_components import bow_tie
from graphtables.operators.triangles import (approx_triangle_total as _approx_tri,
                                             clustering_coefficient as _cc, triangle_count as _tc)
from graphtables.sources import tables as T
from graphtables.sources.sinks import write_lines

_E = "WITH e AS (SELECT DISTINCT * FROM follows)"
_ME = ("WITH m AS (SELECT DISTINCT * FROM members), e AS (SELECT DISTINCT * FROM follows), "
       "v AS (SELECT member_id AS id FROM m UNION SELECT src FROM e UNION SELECT dst FROM e)")


def _ids_and_edges(spark: SparkSession, data_dir: str, edge_cols=None, copies: bool = False) -> Graph:
    return T.member_graph(spark, data_dir, attrs=[], edge_cols=edge_cols or [], copies=copies)


# ----------------------------------------------------------------- graph size
def graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices of V+, edges of E, and edges with ``src < dst``, in one row."""
    e = T.follows(spark, data_dir).select("src", "dst")
    ids = (T.read_table(spark, data_dir, "members").select(F.col("member_id").alias("id"))
           .unionByName(e.select(F.explode(F.array("src", "dst")).alias("id"))).distinct())
    rows = (ids.select(F.lit(1).alias("v"), F.lit(0).alias("n"), F.lit(0).alias("lt"))
            .unionByName(e.select(F.lit(0).alias("v"), F.lit(1).alias("n"),
                                  (F.col("src") < F.col("dst")).cast("int").alias("lt"))))
    return rows.agg(F.sum("v").cast("bigint").alias("num_vertices"),
                    F.sum("n").cast("bigint").alias("num_edges"),
                    F.sum("lt").cast("bigint").alias("num_edges_src_lt_dst"))


GRAPH_SIZE_SQL = _ME + """
SELECT (SELECT count(*) FROM v) AS num_vertices, (SELECT count(*) FROM e) AS num_edges,
       (SELECT count(*) FROM e WHERE src < dst) AS num_edges_src_lt_dst"""


# -------------------------------------------------------------------- degrees
def _edges(spark, data_dir, cols=("src", "dst"), where=None):
    return T.follows(spark, data_dir, where).select("follow_id", *cols)


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outgoing edges per vertex; no row for vertices without any."""
    return deg.out_degrees(_edges(spark, data_dir))


OUT_DEGREES_SQL = _E + " SELECT src AS id, count(*) AS out_degree FROM e GROUP BY src"


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming edges per vertex; no row for vertices without any."""
    return deg.in_degrees(_edges(spark, data_dir))


IN_DEGREES_SQL = _E + " SELECT dst AS id, count(*) AS in_degree FROM e GROUP BY dst"


def degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In plus out per vertex; a self-loop adds two."""
    return deg.degrees(_edges(spark, data_dir))


DEGREES_SQL = _E + """
SELECT id, count(*) AS degree FROM (SELECT src AS id FROM e UNION ALL SELECT dst FROM e) GROUP BY id"""


def max_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most-followed vertex, ties by smaller id."""
    return deg.max_in_degree(_edges(spark, data_dir))


MAX_IN_DEGREE_SQL = _E + """
SELECT dst AS id, count(*) AS in_degree FROM e GROUP BY dst ORDER BY in_degree DESC, id LIMIT 1"""


def degree_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex of V+ with username, in-degree and out-degree (zeros filled)."""
    g = T.member_graph(spark, data_dir, attrs=["username"], edge_cols=[])
    return deg.degree_profile(g.vertices, g.edges, keep=["username"])


DEGREE_PROFILE_SQL = _ME + """
SELECT v.id, m.username,
       (SELECT count(*) FROM e WHERE e.dst = v.id) AS in_degree,
       (SELECT count(*) FROM e WHERE e.src = v.id) AS out_degree
FROM v LEFT JOIN m ON m.member_id = v.id"""


def balanced_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices whose in-degree equals their out-degree, isolated ones included."""
    g = _ids_and_edges(spark, data_dir)
    return deg.balanced_degree(g.vertices, g.edges)


BALANCED_DEGREE_SQL = _ME + """
SELECT id, in_degree AS degree FROM (
  SELECT v.id, (SELECT count(*) FROM e WHERE e.dst = v.id) AS in_degree,
               (SELECT count(*) FROM e WHERE e.src = v.id) AS out_degree FROM v)
WHERE in_degree = out_degree"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many vertices of V+ have each total degree, zero included."""
    g = _ids_and_edges(spark, data_dir)
    return deg.degree_distribution(g.vertices, g.edges)


_TOTAL_DEG = """, d AS (SELECT id, count(*) AS degree FROM (SELECT src AS id FROM e UNION ALL SELECT dst FROM e) GROUP BY id),
td AS (SELECT v.id, coalesce(d.degree, 0) AS degree FROM v LEFT JOIN d ON d.id = v.id)"""

DEGREE_DISTRIBUTION_SQL = _ME + _TOTAL_DEG + """
SELECT degree, count(*) AS vertices FROM td GROUP BY degree"""


def take_vertices(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """A preview: the ``n`` in-degree rows with the smallest ids."""
    return deg.in_degrees(_edges(spark, data_dir)).orderBy("id").limit(n)


TAKE_VERTICES_SQL = _E + """
SELECT dst AS id, count(*) AS in_degree FROM e GROUP BY dst ORDER BY id LIMIT 10"""


def dangling_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Endpoint ids without a member row, with their edge counts each way."""
    e = _edges(spark, data_dir)
    members = T.read_table(spark, data_dir, "members").select(F.col("member_id").alias("id"))
    counts = deg.in_out_degrees(e)
    return (counts.join(members, "id", "left_anti")
            .select("id", F.col("out_degree").alias("as_src"), F.col("in_degree").alias("as_dst")))


DANGLING_ENDPOINTS_SQL = _E + """
, ends AS (SELECT src AS id, 1 AS s, 0 AS d FROM e UNION ALL SELECT dst, 0, 1 FROM e)
SELECT id, sum(s)::BIGINT AS as_src, sum(d)::BIGINT AS as_dst FROM ends
WHERE id NOT IN (SELECT member_id FROM members) GROUP BY id"""


def repeated_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow events delivered more than once, with their number of copies."""
    return (T.follow_events(spark, data_dir).groupBy("follow_id")
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2))


REPEATED_FOLLOWS_SQL = """
SELECT follow_id, count(*) AS copies FROM follows GROUP BY follow_id HAVING count(*) >= 2"""


# ------------------------------------------------------- neighbour aggregates
def aggregate_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each edge sends its weight to its destination; sums and message counts."""
    e = _edges(spark, data_dir, ("src", "dst", "weight"))
    return aggregate_messages(
        e, [lambda m: F.sum(m).cast("bigint").alias("weight_sum"),
            lambda m: F.count(m).alias("messages")],
        to_dst=F.col("weight"))


AGGREGATE_MESSAGES_SQL = _E + """
SELECT dst AS id, sum(weight)::BIGINT AS weight_sum, count(*) AS messages
FROM e WHERE weight IS NOT NULL GROUP BY dst"""


def oldest_follower(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each member, the oldest member following them (ties by smaller id)."""
    m = T.members(spark, data_dir).select("id")
    aged = T.members(spark, data_dir, where=F.col("age").isNotNull()).select("id", "username", "age")
    best = oldest_in_neighbour(_edges(spark, data_dir), aged, carry=["username"])
    return (m.join(best, "id", "left")
            .select("id", "follower_id", "follower_username", "follower_age"))


OLDEST_FOLLOWER_SQL = """
WITH m AS (SELECT DISTINCT member_id, username, age FROM members), e AS (SELECT DISTINCT * FROM follows),
f AS (SELECT e.dst, m.member_id AS fid, m.username AS fname, m.age AS fage,
             row_number() OVER (PARTITION BY e.dst ORDER BY m.age DESC, m.member_id) AS r
      FROM e JOIN m ON m.member_id = e.src WHERE m.age IS NOT NULL)
SELECT m.member_id AS id, f.fid AS follower_id, f.fname AS follower_username, f.fage AS follower_age
FROM m LEFT JOIN f ON f.dst = m.member_id AND f.r = 1"""


def avg_follower_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each member, the mean age of followers, one term per edge."""
    m = T.members(spark, data_dir).select("id")
    aged = T.members(spark, data_dir, where=F.col("age").isNotNull()).select("id", "age")
    mean = mean_in_neighbour(_edges(spark, data_dir), aged, "age")
    return (m.join(mean, "id", "left")
            .select("id", F.coalesce("followers", F.lit(0)).cast("bigint").alias("followers"),
                    F.col("mean_value").alias("mean_age")))


AVG_FOLLOWER_AGE_SQL = """
WITH m AS (SELECT DISTINCT member_id, age FROM members), e AS (SELECT DISTINCT * FROM follows),
f AS (SELECT e.dst, count(*) AS n, avg(m.age) AS a FROM e JOIN m ON m.member_id = e.src
      WHERE m.age IS NOT NULL GROUP BY e.dst)
SELECT m.member_id AS id, coalesce(f.n, 0) AS followers, f.a AS mean_age
FROM m LEFT JOIN f ON f.dst = m.member_id"""


def member_follower_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member: degrees, oldest follower and mean follower age."""
    m = T.members(spark, data_dir).select("id", "username")
    aged = T.members(spark, data_dir, where=F.col("age").isNotNull()).select("id", "age")
    e = _edges(spark, data_dir)
    prof = deg.degree_profile(m, e, keep=["username"])
    best = oldest_in_neighbour(e, aged).select("id", F.col("follower_id").alias("oldest_follower"))
    mean = mean_in_neighbour(e, aged, "age").select("id", F.col("mean_value").alias("follower_mean_age"))
    return (prof.join(best, "id", "left").join(mean, "id", "left")
            .select("id", "username", "in_degree", "out_degree", "oldest_follower",
                    "follower_mean_age"))


MEMBER_FOLLOWER_REPORT_SQL = """
WITH m AS (SELECT DISTINCT member_id, username, age FROM members), e AS (SELECT DISTINCT * FROM follows),
f AS (SELECT e.dst, m.member_id AS fid, m.age AS fage,
             row_number() OVER (PARTITION BY e.dst ORDER BY m.age DESC, m.member_id) AS r
      FROM e JOIN m ON m.member_id = e.src WHERE m.age IS NOT NULL),
a AS (SELECT dst, avg(fage) AS mean_age FROM f GROUP BY dst)
SELECT m.member_id AS id, m.username,
       (SELECT count(*) FROM e WHERE e.dst = m.member_id) AS in_degree,
       (SELECT count(*) FROM e WHERE e.src = m.member_id) AS out_degree,
       f.fid AS oldest_follower, a.mean_age AS follower_mean_age
FROM m LEFT JOIN f ON f.dst = m.member_id AND f.r = 1 LEFT JOIN a ON a.dst = m.member_id"""


# ------------------------------------------------------------- views, filters
def _events(spark, data_dir, cols=("src", "dst"), where=None):
    """Like ``_edges``, with the copies of events that were delivered twice."""
    e = T.follow_events(spark, data_dir)
    return (e if where is None else e.where(where)).select("follow_id", *cols)


def _member_triplets(spark, data_dir, attrs=("username", "age", "role"), edge_cols=("weight", "rel"), where=None):
    m = T.members(spark, data_dir).select("id", *attrs)
    return triplets(m, _events(spark, data_dir, ("src", "dst", *edge_cols), where), once="follow_id")


def triplets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edge of E with both endpoints' username, age and role."""
    t = _member_triplets(spark, data_dir)
    return t.select("follow_id", "src", "src_username", "src_age", "src_role",
                    "dst", "dst_username", "dst_age", "dst_role", "weight", "rel")


_TRIPLETS = """
WITH m AS (SELECT DISTINCT member_id, username, age, role FROM members), e AS (SELECT DISTINCT * FROM follows),
t AS (SELECT e.follow_id, e.src, s.username AS src_username, s.age AS src_age, s.role AS src_role,
             e.dst, d.username AS dst_username, d.age AS dst_age, d.role AS dst_role, e.weight, e.rel
      FROM e LEFT JOIN m s ON s.member_id = e.src LEFT JOIN m d ON d.member_id = e.dst)"""

TRIPLETS_SQL = _TRIPLETS + " SELECT * FROM t"


def filter_vertices(spark: SparkSession, data_dir: str, min_age_exclusive: int = 30) -> DataFrame:
    """Members older than 30 (strictly), as a table."""
    return T.members(spark, data_dir, where=F.col("age") > min_age_exclusive).select("id", "username", "age")


FILTER_VERTICES_SQL = """
SELECT DISTINCT member_id AS id, username, age FROM members WHERE age > 30"""


def filter_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges whose source id is below their destination id."""
    return _edges(spark, data_dir, ("src", "dst", "weight", "rel"), where=F.col("src") < F.col("dst"))


FILTER_EDGES_SQL = _E + " SELECT follow_id, src, dst, weight, rel FROM e WHERE src < dst"


def filter_triplets(spark: SparkSession, data_dir: str, min_weight_exclusive: int = 5) -> DataFrame:
    """Triplets of edges heavier than 5."""
    t = _member_triplets(spark, data_dir, attrs=("username",), where=F.col("weight") > min_weight_exclusive)
    return t.select("follow_id", "src", "src_username", "dst", "dst_username", "weight", "rel")


FILTER_TRIPLETS_SQL = _TRIPLETS + """
SELECT follow_id, src, src_username, dst, dst_username, weight, rel FROM t WHERE weight > 5"""


def _sentence():
    return F.concat(F.col("src_username"), F.lit(" "), F.col("rel"), F.lit(" "), F.col("dst_username"))


def project_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each edge as 'src_username rel dst_username' (NULL when a part is)."""
    t = _member_triplets(spark, data_dir, attrs=("username",), edge_cols=("rel",))
    return t.select("follow_id", _sentence().alias("sentence"))


PROJECT_TRIPLETS_SQL = _TRIPLETS + """
SELECT follow_id, src_username || ' ' || rel || ' ' || dst_username AS sentence FROM t"""


def heavy_edge_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences for edges heavier than 5 only."""
    t = _member_triplets(spark, data_dir, attrs=("username",), where=F.col("weight") > 5)
    return t.select("follow_id", _sentence().alias("sentence"), "weight")


HEAVY_EDGE_SENTENCES_SQL = _TRIPLETS + """
SELECT follow_id, src_username || ' ' || rel || ' ' || dst_username AS sentence, weight
FROM t WHERE weight > 5"""


def map_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised role and age band for every member."""
    m = T.members(spark, data_dir)
    role = F.regexp_replace(F.lower(F.trim(F.col("role"))), "-", "")
    band = F.when((F.col("age") >= 0) & (F.col("age") <= 120),
                  (F.floor(F.col("age") / 10) * 10).cast("int"))
    return m.select("id", role.alias("role_norm"), band.alias("age_band"))


MAP_VERTICES_SQL = """
SELECT DISTINCT member_id AS id, replace(lower(trim(role)), '-', '') AS role_norm,
       CASE WHEN age BETWEEN 0 AND 120 THEN (floor(age / 10) * 10)::INTEGER END AS age_band
FROM members"""


def map_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each edge with its weight as a double."""
    return _edges(spark, data_dir, ("src", "dst", "weight")).select(
        "follow_id", "src", "dst", F.col("weight").cast("double").alias("weight"))


MAP_EDGES_SQL = _E + " SELECT follow_id, src, dst, weight::DOUBLE AS weight FROM e"


def subgraph_by_vertex(spark: SparkSession, data_dir: str, min_age: int = 30) -> DataFrame:
    """Edges whose two ends are members aged ``min_age`` or more."""
    m = T.members(spark, data_dir, where=F.col("age") >= min_age).select("id", "age")
    g = Graph(m, _events(spark, data_dir)).subgraph(vertex_cond=F.col("age") >= min_age, once="follow_id")
    return g.edges.select("follow_id", "src", "dst")


SUBGRAPH_BY_VERTEX_SQL = _E + """
, k AS (SELECT DISTINCT member_id FROM members WHERE age >= 30)
SELECT follow_id, src, dst FROM e WHERE src IN (SELECT member_id FROM k) AND dst IN (SELECT member_id FROM k)"""


def subgraph_by_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges whose source member is older than the destination member."""
    m = T.members(spark, data_dir).select("id", "age")
    g = Graph(m, _events(spark, data_dir)).subgraph(triplet_cond=F.col("src_age") > F.col("dst_age"), once="follow_id")
    return g.edges.select("follow_id", "src", "dst")


SUBGRAPH_BY_EDGE_SQL = _TRIPLETS + " SELECT follow_id, src, dst FROM t WHERE src_age > dst_age"


def graph_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vertex table V+: members as stored plus unknown endpoints (added)."""
    g = T.member_graph(spark, data_dir, edge_cols=[])
    return g.vertices.select("id", "username", "full_name", "age", "role", "added")


GRAPH_FROM_TABLES_SQL = _ME + """
SELECT v.id, m.username, m.full_name, m.age, m.role, m.member_id IS NULL AS added
FROM v LEFT JOIN m ON m.member_id = v.id"""


def graph_default_vertex(spark: SparkSession, data_dir: str, default_role: str = "Missing") -> DataFrame:
    """Members with their role, plus unknown endpoints with a default role."""
    m = T.read_table(spark, data_dir, "members").select(F.col("member_id").alias("id"), "role")
    g = Graph.from_tables(m, _edges(spark, data_dir), defaults={"role": default_role})
    return g.vertices.select("id", "role")


GRAPH_DEFAULT_VERTEX_SQL = _ME + """
SELECT v.id, CASE WHEN m.member_id IS NULL THEN 'Missing' ELSE m.role END AS role
FROM v LEFT JOIN m ON m.member_id = v.id"""


# --------------------------------------------------------------- components
def connected_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex of V+ with the smallest id of its weak component."""
    g = _ids_and_edges(spark, data_dir, copies=True)
    return connected_components(g.vertices, g.edges)


def network_bow_tie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mutually reachable core of the follower network, who leads into it, who is
    led to from it, and the rest."""
    g = _ids_and_edges(spark, data_dir, copies=True)
    vertices, _ = save_table(g.vertices.select("id"), "network-vertices")
    return bow_tie(vertices, T.follow_events(spark, data_dir).select("src", "dst"))


def member_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities of members who are linked more closely with one another than with the rest."""
    g = _ids_and_edges(spark, data_dir, copies=True)
    return communities(g.vertices, T.follow_events(spark, data_dir).select("src", "dst"))


def hub_follower_overlap(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """For each pair of the ``k`` most followed ids, how many followers they share.

    Each follower's hubs make one set; equal sets are counted before they are
    taken apart into pairs, so no follower list meets another.
    """
    links, _ = save_table(T.follow_events(spark, data_dir).select("dst", "src").distinct(), "distinct-follows")
    hubs = (links.groupBy(F.col("dst").alias("hub")).agg(F.count(F.lit(1)).alias("followers"))
            .orderBy(F.desc("followers"), "hub").limit(k))
    hubs, _ = save_table(hubs, "hubs")

    # Each element of an ascending array, then every later one.
    first = F.posexplode("hubs").alias("place", "a")
    second = F.explode(F.slice("hubs", F.col("place") + 2, F.size("hubs"))).alias("b")
    audiences = (links.join(F.broadcast(hubs), links["dst"] == hubs["hub"]).groupBy("src")
                 .agg(F.sort_array(F.collect_list("hub")).alias("hubs")).groupBy("hubs").agg(F.count(F.lit(1)).alias("n")))
    shared = (audiences.select("n", "hubs", first).select("n", F.col("a").alias("hub_a"), second)
              .groupBy("hub_a", F.col("b").alias("hub_b")).agg(F.sum("n").alias("shared")))
    every = hubs.agg(F.sort_array(F.collect_list(F.struct("hub", "followers"))).alias("hubs"))
    every = every.select("hubs", first).select("a", second).select(
        F.col("a.hub").alias("hub_a"), F.col("b.hub").alias("hub_b"),
        F.col("a.followers").alias("followers_a"), F.col("b.followers").alias("followers_b"))
    return every.join(shared, ["hub_a", "hub_b"], "left").select(
        *every.columns, F.coalesce("shared", F.lit(0)).cast("long").alias("shared"))


HUB_FOLLOWER_OVERLAP_SQL = """
WITH f AS (SELECT DISTINCT dst, src FROM follows),
h AS (SELECT dst AS hub, count(*) AS followers FROM f GROUP BY dst ORDER BY followers DESC, hub LIMIT 100),
s AS (SELECT a.dst AS hub_a, b.dst AS hub_b, count(*) AS n FROM f a JOIN f b ON a.src = b.src AND a.dst < b.dst
      WHERE a.dst IN (SELECT hub FROM h) AND b.dst IN (SELECT hub FROM h) GROUP BY a.dst, b.dst)
SELECT a.hub AS hub_a, b.hub AS hub_b, a.followers AS followers_a, b.followers AS followers_b, coalesce(s.n, 0) AS shared
FROM h a JOIN h b ON a.hub < b.hub LEFT JOIN s ON s.hub_a = a.hub AND s.hub_b = b.hub"""


def component_members_job(spark: SparkSession, data_dir: str, min_size: int = 2) -> DataFrame:
    """Members of every weak component with at least ``min_size`` vertices."""
    return component_members(connected_components_job(spark, data_dir), min_size)


def components_of_subgraph(spark: SparkSession, data_dir: str, min_age: int = 30) -> DataFrame:
    """Restrict to members aged ``min_age`` or more first, then find components."""
    m = T.members(spark, data_dir, where=F.col("age") >= min_age).select("id", "username", "age")
    g = Graph(m, _edges(spark, data_dir)).subgraph(vertex_cond=F.col("age") >= min_age)
    cc = connected_components(g.vertices, g.edges)
    return g.vertices.select("id", "username").join(cc, "id").select("id", "username", "component")


def masked_components(spark: SparkSession, data_dir: str, placeholder: str = "Missing") -> DataFrame:
    """Components over members plus placeholder endpoints, placeholders hidden after."""
    m = T.read_table(spark, data_dir, "members").select(F.col("member_id").alias("id"), "role")
    e = T.follow_events(spark, data_dir).select("src", "dst")
    g = Graph.from_tables(m, e, defaults={"role": placeholder})
    cc = connected_components(g.vertices, g.edges)
    # Hide after labelling: a hidden vertex may still link and label a component.
    shown = g.subgraph(vertex_cond=~F.coalesce(F.col("role") == F.lit(placeholder), F.lit(False)))
    return Graph(cc, g.edges).mask(shown).vertices


def advisor_groups(spark: SparkSession, data_dir: str, relation: str = "advisor") -> DataFrame:
    """Components of two or more vertices of the advisor-only edge subgraph."""
    e = T.follow_events(spark, data_dir).where(F.col("rel") == F.lit(relation)).select("src", "dst")
    ends = e.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return component_members(connected_components(ends, e), 2)


def component_leaders(spark: SparkSession, data_dir: str, tol: float = 0.001) -> DataFrame:
    """Per weak component: its size and its highest-ranked vertex."""
    g = _ids_and_edges(spark, data_dir)
    # Both algorithms read the same vertices: find them once.
    vertices, _ = save_table(g.vertices.select("id"), "leader-vertices")
    cc = connected_components(vertices, T.follow_events(spark, data_dir).select("src", "dst"))  # copies link nothing new
    ranks = pagerank(vertices, g.edges, tol=tol)
    j = cc.join(ranks, "id")
    best = F.max(F.struct(F.round("rank", 10).alias("r"), (-F.col("id")).alias("neg"),
                          F.col("rank").alias("rank")))
    return (j.groupBy("component").agg(F.count(F.lit(1)).alias("size"), best.alias("b"))
            .select("component", "size", (-F.col("b.neg")).alias("leader"),
                    F.col("b.rank").alias("leader_rank")))


# ------------------------------------------------------------ ranks, paths
def pagerank_job(spark: SparkSession, data_dir: str, tol: float = 0.001,
                 state_dir: str | None = None) -> DataFrame:
    """Unnormalised PageRank of every vertex of V+ (reset 0.15)."""
    g = _ids_and_edges(spark, data_dir)
    return pagerank(g.vertices, g.edges, tol=tol, state_dir=state_dir)


def pagerank_resume(spark: SparkSession, data_dir: str, tol: float = 0.001, stop_after: int = 10) -> DataFrame:
    """Ranks of a run that was stopped after ``stop_after`` rounds, and of a second run
    that went on from its state folder.

    The final ranks are compared with those of an uninterrupted run; a
    difference beyond rounding raises ``RuntimeError``.
    """
    g = _ids_and_edges(spark, data_dir)
    vertices, _ = save_table(g.vertices.select("id"), "rank-vertices")
    edges, _ = save_table(g.edges.select("src", "dst"), "rank-edges")
    state = fresh_state_dir(spark, "stopped-pagerank")
    stopped = pagerank(vertices, edges, tol=tol, state_dir=state, stop_after=stop_after)
    resumed = pagerank(vertices, edges, tol=tol, state_dir=state)
    whole = pagerank(vertices, edges, tol=tol)
    gap = F.abs(F.col("rank") - F.col("whole")) > 1e-9 * F.col("whole")
    differ = resumed.join(whole.withColumnRenamed("rank", "whole"), "id", "full").where(F.coalesce(gap, F.lit(True)))
    if not differ.isEmpty():
        raise RuntimeError(f"a resumed PageRank run differs from an uninterrupted one, for example {differ.first()}")
    return stopped.withColumnRenamed("rank", "rank_at_stop").join(resumed, "id").select("id", "rank_at_stop", "rank")


def top_members_by_rank(spark: SparkSession, data_dir: str, k: int = 100, tol: float = 0.001) -> DataFrame:
    """The ``k`` highest-ranked vertices of V+ with their usernames."""
    g = T.member_graph(spark, data_dir, attrs=["username"], edge_cols=[])
    ranks = pagerank(g.vertices, g.edges, tol=tol)
    return top_k(ranks.join(g.vertices.select("id", "username"), "id"), "rank", k).select("id", "username", "rank")


def _smallest_member(spark, data_dir):
    return T.read_table(spark, data_dir, "members").agg(F.min("member_id")).collect()[0][0]


def pregel_hop_counts(spark: SparkSession, data_dir: str, source: int | None = None) -> DataFrame:
    """Directed hop distance from ``source`` (default the smallest member id)."""
    g = _ids_and_edges(spark, data_dir, copies=True)
    src = _smallest_member(spark, data_dir) if source is None else source
    return hop_counts(g.vertices, g.edges, src)


def pregel_mutual_reach(spark: SparkSession, data_dir: str, source: int | None = None) -> DataFrame:
    """How many follows lead from ``source`` (default the smallest member id) to each
    vertex of V+, and how many lead back."""
    g = _ids_and_edges(spark, data_dir, copies=True)
    src = _smallest_member(spark, data_dir) if source is None else source
    return mutual_reach(g.vertices, g.edges, src)


def shortest_distances(spark: SparkSession, data_dir: str, source: int | None = None) -> DataFrame:
    """Weighted directed distance from ``source`` (default the smallest member id)."""
    g = _ids_and_edges(spark, data_dir, edge_cols=["weight"], copies=True)
    src = _smallest_member(spark, data_dir) if source is None else source
    return _shortest(g.vertices, g.edges, src, weight="weight")


# ---------------------------------------------------------------- triangles
def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles through each vertex of V+, direction, loops and repeats ignored."""
    g = _ids_and_edges(spark, data_dir, copies=True)
    return _tc(g.vertices, g.edges)


TRIANGLE_COUNT_SQL = _ME + """
, p AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM e WHERE src <> dst),
t AS (SELECT p1.a, p1.b, p2.b AS c FROM p p1 JOIN p p2 ON p1.a = p2.a AND p1.b < p2.b
      JOIN p p3 ON p3.a = p1.b AND p3.b = p2.b),
n AS (SELECT id, count(*) AS k FROM (SELECT a AS id FROM t UNION ALL SELECT b FROM t UNION ALL SELECT c FROM t) GROUP BY id)
SELECT v.id, coalesce(n.k, 0) AS triangles FROM v LEFT JOIN n ON n.id = v.id"""


def clustering_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each vertex's neighbour pairs that are linked."""
    g = _ids_and_edges(spark, data_dir, copies=True)
    return _cc(g.vertices, g.edges)


CLUSTERING_COEFFICIENT_SQL = _ME + """
, p AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM e WHERE src <> dst),
t AS (SELECT p1.a, p1.b, p2.b AS c FROM p p1 JOIN p p2 ON p1.a = p2.a AND p1.b < p2.b
      JOIN p p3 ON p3.a = p1.b AND p3.b = p2.b),
n AS (SELECT id, count(*) AS k FROM (SELECT a AS id FROM t UNION ALL SELECT b FROM t UNION ALL SELECT c FROM t) GROUP BY id),
k AS (SELECT id, count(*) AS k FROM (SELECT a AS id FROM p UNION ALL SELECT b FROM p) GROUP BY id)
SELECT v.id, coalesce(k.k, 0) AS neighbours, coalesce(n.k, 0) AS triangles,
       CASE WHEN coalesce(k.k, 0) >= 2 THEN 2.0 * coalesce(n.k, 0) / (k.k * (k.k - 1)) END AS coefficient
FROM v LEFT JOIN n ON n.id = v.id LEFT JOIN k ON k.id = v.id"""


def approx_triangle_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of triangles in the member graph."""
    return _approx_tri(T.follow_events(spark, data_dir).select("src", "dst"))


# -------------------------------------------------------------- estimates
def approx_distinct_followers(spark: SparkSession, data_dir: str, precision: int = 12) -> DataFrame:
    """Per followed member, an estimate of distinct followers.

    A HyperLogLog sketch of ``2 ** precision`` registers stays a short exact
    list while a member has few followers, so small counts cost little."""
    return (T.follow_events(spark, data_dir).groupBy(F.col("dst").alias("id"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("src", precision)).cast("bigint").alias("followers_est")))


def approx_degree_quantiles(spark: SparkSession, data_dir: str,
                            probabilities=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of total degree over V+ (zeros included)."""
    g = _ids_and_edges(spark, data_dir)
    td = deg.total_degrees(g.vertices, g.edges)
    ps = list(probabilities)
    q = td.agg(F.percentile_approx("degree", ps, accuracy).alias("q"))
    return q.select(F.explode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in ps]).alias("p"),
                                           F.col("q").alias("degree"))).alias("z")
                    ).select(F.col("z.p").alias("p"), F.col("z.degree").cast("bigint").alias("degree"))


# --------------------------------------------------------------------- dump
def graph_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``follow_id, line`` with line ``((src,(name,role)),(dst,(name,role)),rel)``."""
    t = _member_triplets(spark, data_dir, attrs=("username", "role"), edge_cols=("rel",))

    def txt(c):
        return F.coalesce(F.col(c).cast("string"), F.lit("null"))

    line = F.concat(F.lit("(("), txt("src"), F.lit(",("), txt("src_username"), F.lit(","), txt("src_role"),
                    F.lit(")),("), txt("dst"), F.lit(",("), txt("dst_username"), F.lit(","), txt("dst_role"),
                    F.lit(")),"), txt("rel"), F.lit(")"))
    return t.select("follow_id", line.alias("line"))


WRITE_GRAPH_DUMP_SQL = _TRIPLETS + """
SELECT follow_id, '((' || src || ',(' || coalesce(src_username, 'null') || ',' || coalesce(src_role, 'null')
  || ')),(' || dst || ',(' || coalesce(dst_username, 'null') || ',' || coalesce(dst_role, 'null') || ')),'
  || coalesce(rel, 'null') || ')' AS line FROM t"""


def write_graph_dump(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the triplet dump as a text folder (replacing earlier output) and
    return the written lines with their follow ids."""
    out = out_dir or output_dir(spark, "graph_dump", data_dir)
    lines = graph_dump_lines(spark, data_dir)
    lines, _ = save_table(lines, "dump-lines")  # read twice: for the folder and for the result
    write_lines(lines.orderBy("follow_id").select("line"), out)
    return lines


# ------------------------------------------------------------- reciprocity
def reciprocal_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member who follows someone: how many distinct members they follow,
    how many of those follow them back, and the share that do.

    Edges are reduced to distinct directed pairs without self-loops, so the
    join of the pairs with their reverses is keyed by whole pairs; no key can
    be hot, whatever the degrees.
    """
    e = _edges(spark, data_dir).where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    back = e.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(1).alias("__b"))
    j = e.join(back, ["src", "dst"], "left")
    return (j.groupBy(F.col("src").alias("id"))
            .agg(F.count(F.lit(1)).alias("following"),
                 F.count("__b").alias("mutual"))
            .withColumn("reciprocity", F.col("mutual") / F.col("following")))


RECIPROCAL_FOLLOWS_SQL = _E + """
, p AS (SELECT DISTINCT src, dst FROM e WHERE src <> dst)
SELECT p.src AS id, count(*) AS following, count(q.src) AS mutual, count(q.src) / count(*) AS reciprocity
FROM p LEFT JOIN p q ON q.src = p.dst AND q.dst = p.src GROUP BY p.src"""


# Plain-SQL statements of the iterative jobs, as recursive queries.
_PAGERANK_ROUNDS = """
WITH RECURSIVE m AS (SELECT DISTINCT * FROM members), e AS (SELECT DISTINCT * FROM follows),
v AS (SELECT member_id AS id FROM m UNION SELECT src FROM e UNION SELECT dst FROM e),
od AS (SELECT src, count(*) AS d FROM e GROUP BY src),
r(it, id, delta) AS (
  SELECT 0, id, 0.15::DOUBLE FROM v
  UNION ALL
  SELECT r.it + 1, e.dst, 0.85 * sum(r.delta / od.d)
  FROM r JOIN od ON od.src = r.id JOIN e ON e.src = r.id
  WHERE r.delta > 0.001 GROUP BY r.it, e.dst),
pr AS (SELECT id, sum(delta) AS rank FROM r GROUP BY id)"""

PAGERANK_SQL = _PAGERANK_ROUNDS + " SELECT id, rank FROM pr"

PAGERANK_RESUME_SQL = _PAGERANK_ROUNDS + """
SELECT id, sum(delta) FILTER (WHERE it <= 10) AS rank_at_stop, sum(delta) AS rank FROM r GROUP BY id"""

TOP_MEMBERS_BY_RANK_SQL = _PAGERANK_ROUNDS + """
SELECT pr.id, m.username, pr.rank FROM pr LEFT JOIN m ON m.member_id = pr.id
ORDER BY round(pr.rank, 10) DESC, pr.id LIMIT 100"""

# Breadth-first levels from the smallest member; the level cap (200) lies far
# above the depth of these graphs and only bounds the recursion.
PREGEL_HOP_COUNTS_SQL = """
WITH RECURSIVE m AS (SELECT DISTINCT * FROM members), e AS (SELECT DISTINCT * FROM follows),
v AS (SELECT member_id AS id FROM m UNION SELECT src FROM e UNION SELECT dst FROM e),
h(id, hops) AS (
  SELECT min(member_id), 0 FROM members
  UNION
  SELECT e.dst, h.hops + 1 FROM h JOIN e ON e.src = h.id WHERE h.hops < 200)
SELECT v.id, coalesce(min(h.hops)::DOUBLE, 'inf'::DOUBLE) AS hops
FROM v LEFT JOIN h ON h.id = v.id GROUP BY v.id"""


PREGEL_MUTUAL_REACH_SQL = """
WITH RECURSIVE m AS (SELECT DISTINCT * FROM members), e AS (SELECT DISTINCT * FROM follows),
v AS (SELECT member_id AS id FROM m UNION SELECT src FROM e UNION SELECT dst FROM e),
f(id, hops) AS (
  SELECT min(member_id), 0 FROM members
  UNION
  SELECT e.dst, f.hops + 1 FROM f JOIN e ON e.src = f.id WHERE f.hops < 200),
t(id, hops) AS (
  SELECT min(member_id), 0 FROM members
  UNION
  SELECT e.src, t.hops + 1 FROM t JOIN e ON e.dst = t.id WHERE t.hops < 200),
fm AS (SELECT id, min(hops) AS hops FROM f GROUP BY id), tm AS (SELECT id, min(hops) AS hops FROM t GROUP BY id)
SELECT v.id, coalesce(fm.hops::DOUBLE, 'inf'::DOUBLE) AS hops_from, coalesce(tm.hops::DOUBLE, 'inf'::DOUBLE) AS hops_to
FROM v LEFT JOIN fm ON fm.id = v.id LEFT JOIN tm ON tm.id = v.id"""


def _components_cte(name: str, vertices: str, edges: str) -> str:
    """CTEs ``name(id, component)``: smallest reachable id by label propagation
    along edges in both directions (a recursive query, for small inputs)."""
    return f""",
{name}_u AS (SELECT src AS a, dst AS b FROM {edges} WHERE src <> dst
             UNION SELECT dst, src FROM {edges} WHERE src <> dst),
{name}_l(id, label) AS (
  SELECT id, id FROM {vertices}
  UNION
  SELECT u.b, l.label FROM {name}_l l JOIN {name}_u u ON u.a = l.id WHERE l.label < u.b),
{name} AS (SELECT id, min(label) AS component FROM {name}_l GROUP BY id)"""


_RME = ("WITH RECURSIVE m AS (SELECT DISTINCT * FROM members), e AS (SELECT DISTINCT * FROM follows), "
        "v AS (SELECT member_id AS id FROM m UNION SELECT src FROM e UNION SELECT dst FROM e)")

CONNECTED_COMPONENTS_SQL = _RME + _components_cte("cc", "v", "e") + " SELECT id, component FROM cc"

COMPONENT_MEMBERS_SQL = _RME + _components_cte("cc", "v", "e") + """,
sz AS (SELECT component, count(*) AS size FROM cc GROUP BY component)
SELECT cc.component, cc.id, sz.size FROM cc JOIN sz ON sz.component = cc.component WHERE sz.size >= 2"""

COMPONENTS_OF_SUBGRAPH_SQL = _RME + """,
k AS (SELECT DISTINCT member_id AS id, username FROM members WHERE age >= 30),
ke AS (SELECT * FROM e WHERE src IN (SELECT id FROM k) AND dst IN (SELECT id FROM k))""" + \
    _components_cte("cc", "k", "ke") + """
SELECT k.id, k.username, cc.component FROM k JOIN cc ON cc.id = k.id"""

MASKED_COMPONENTS_SQL = _RME + """,
ev AS (SELECT src, dst FROM follows),
vr AS (SELECT v.id, CASE WHEN m.member_id IS NULL THEN 'Missing' ELSE m.role END AS role
       FROM v LEFT JOIN m ON m.member_id = v.id)""" + _components_cte("cc", "v", "ev") + """
SELECT vr.id, cc.component FROM vr JOIN cc ON cc.id = vr.id WHERE coalesce(vr.role <> 'Missing', true)"""

ADVISOR_GROUPS_SQL = _RME + """,
ae AS (SELECT * FROM e WHERE rel = 'advisor'),
av AS (SELECT src AS id FROM ae UNION SELECT dst FROM ae)""" + _components_cte("cc", "av", "ae") + """,
sz AS (SELECT component, count(*) AS size FROM cc GROUP BY component)
SELECT cc.component, cc.id, sz.size FROM cc JOIN sz ON sz.component = cc.component WHERE sz.size >= 2"""

COMPONENT_LEADERS_SQL = _PAGERANK_ROUNDS + _components_cte("cc", "v", "e") + """,
j AS (SELECT cc.component, cc.id, pr.rank,
             row_number() OVER (PARTITION BY cc.component ORDER BY round(pr.rank, 10) DESC, cc.id) AS r,
             count(*) OVER (PARTITION BY cc.component) AS size
      FROM cc JOIN pr ON pr.id = cc.id)
SELECT component, size, id AS leader, rank AS leader_rank FROM j WHERE r = 1"""

# Weights are integers from 1 to 10, so distances are integers and the
# recursion over (vertex, distance) pairs is finite below its cap (1000, far
# above the longest shortest path of these graphs).
SHORTEST_DISTANCES_SQL = _RME + """,
we AS (SELECT src, dst, weight FROM e WHERE weight IS NOT NULL),
sd(id, dist) AS (
  SELECT min(member_id), 0 FROM members
  UNION
  SELECT we.dst, sd.dist + we.weight FROM sd JOIN we ON we.src = sd.id WHERE sd.dist + we.weight <= 1000)
SELECT v.id, coalesce(min(sd.dist)::DOUBLE, 'inf'::DOUBLE) AS distance
FROM v LEFT JOIN sd ON sd.id = v.id GROUP BY v.id"""
