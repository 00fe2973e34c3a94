"""Jobs over the raw text exports: follower edge lists and user attribute files.

The exports arrive as line tables (``file_name, line_no, value``), read with an
explicit schema.  Readers split lines into accepted rows and quarantined
rejects; the flagship job ranks the users holding exactly two attributes.
The ``_SQL`` constants state the same results in SQL over views named
``edge_lines`` and ``profile_lines`` for the DuckDB comparisons in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphtables.config import output_dir
from graphtables.graph import Graph
from graphtables.operators.iteration import save_table
from graphtables.operators.pagerank import pagerank, top_k
from graphtables.sources import tables as T
from graphtables.sources.edge_list import classify_edge_lines, edge_list, edge_line_rejects
from graphtables.sources.profiles import (classify_profile_lines, profile_line_rejects, smallest_attrs,
                                          vertex_attr_list, vertex_names)
from graphtables.sources.text_lines import LINE_SCHEMA


def line_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw line table read with its explicit three-column schema."""
    return spark.read.schema(LINE_SCHEMA).parquet(T.table_path(data_dir, name))


# ------------------------------------------------------------------ edge lists
def read_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``src, dst`` row (weight 1) per good follower edge line, repeats kept."""
    return edge_list(line_table(spark, data_dir, "edge_lines"))


_EDGE_SPLIT = """
WITH t AS (SELECT file_name, line_no, value, trim(value, ' ' || chr(9)) AS v FROM edge_lines),
f AS (SELECT *, regexp_split_to_array(v, '[ \\t]+') AS parts FROM t WHERE v <> '' AND NOT starts_with(v, '#')),
g AS (SELECT *, len(parts) >= 2 AND regexp_full_match(parts[1], '[0-9]+') AND regexp_full_match(parts[2], '[0-9]+')
             AND TRY_CAST(parts[1] AS BIGINT) IS NOT NULL AND TRY_CAST(parts[2] AS BIGINT) IS NOT NULL AS good FROM f)"""

READ_EDGE_LIST_SQL = _EDGE_SPLIT + """
SELECT file_name, line_no, parts[1]::BIGINT AS src, parts[2]::BIGINT AS dst, 1 AS weight FROM g WHERE good"""

EDGE_LINE_REJECTS_SQL = _EDGE_SPLIT + """
SELECT file_name, line_no, value,
       CASE WHEN len(parts) < 2 THEN 'fewer than two fields'
            WHEN NOT (regexp_full_match(parts[1], '[0-9]+') AND TRY_CAST(parts[1] AS BIGINT) IS NOT NULL)
            THEN 'source id is not a 64-bit decimal number'
            ELSE 'destination id is not a 64-bit decimal number' END AS reason
FROM g WHERE NOT good"""


def edge_line_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge lines that are neither blank, comments nor valid pairs, with a reason."""
    return edge_line_rejects(line_table(spark, data_dir, "edge_lines"))


# --------------------------------------------------------------- profile lines
def read_vertex_attr_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``id, attrs`` row per accepted profile line."""
    return vertex_attr_list(line_table(spark, data_dir, "profile_lines"))


_PROFILE_SPLIT = """
WITH t AS (SELECT file_name, line_no, value FROM profile_lines WHERE trim(value, ' ') <> ''),
p AS (SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS parts FROM t),
q AS (SELECT *, trim(parts[1], ' ') AS idf FROM p),
g AS (SELECT *, regexp_full_match(idf, '[0-9]+') AND TRY_CAST(idf AS BIGINT) IS NOT NULL AS good FROM q)"""

READ_VERTEX_ATTR_LIST_SQL = _PROFILE_SPLIT + """
SELECT file_name, line_no, idf::BIGINT AS id, parts[2:] AS attrs FROM g WHERE good"""

READ_VERTEX_NAMES_SQL = _PROFILE_SPLIT + """
SELECT file_name, line_no, idf::BIGINT AS id, parts[2] AS name FROM g WHERE good"""

PROFILE_LINE_REJECTS_SQL = _PROFILE_SPLIT + """
SELECT file_name, line_no, value FROM g WHERE NOT good"""


def read_vertex_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``id, name`` row per accepted profile line (name NULL without fields)."""
    return vertex_names(line_table(spark, data_dir, "profile_lines"))


def profile_line_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank profile lines whose id field is not a number."""
    return profile_line_rejects(line_table(spark, data_dir, "profile_lines"))


def outer_join_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member with the attribute list of its profile lines (empty without one)."""
    m = T.members(spark, data_dir).select("id", "username")
    attrs = smallest_attrs(vertex_attr_list(line_table(spark, data_dir, "profile_lines")))
    g = Graph(m, spark.createDataFrame([], "src BIGINT, dst BIGINT")).outer_join_vertices(
        attrs, defaults={"attrs": F.array().cast("array<string>")})
    return g.vertices.select("id", "username", "attrs", F.size("attrs").cast("int").alias("n_attrs"))


OUTER_JOIN_VERTICES_SQL = _PROFILE_SPLIT + """
, a AS (SELECT idf::BIGINT AS id, min(parts[2:]) AS attrs FROM g WHERE good GROUP BY 1),
m AS (SELECT DISTINCT member_id, username FROM members)
SELECT m.member_id AS id, m.username, coalesce(a.attrs, []::VARCHAR[]) AS attrs,
       len(coalesce(a.attrs, []::VARCHAR[]))::INTEGER AS n_attrs
FROM m LEFT JOIN a ON a.id = m.member_id"""


# ------------------------------------------------------------------- ranking
def _write_rejects(spark, data_dir, job: str, edge_lines: DataFrame, profile_lines: DataFrame) -> None:
    out = output_dir(spark, job, data_dir)
    edge_line_rejects(edge_lines).write.mode("overwrite").parquet(f"{out}/edge_line_rejects")
    profile_line_rejects(profile_lines).write.mode("overwrite").parquet(f"{out}/profile_line_rejects")


def top_users_by_rank(spark: SparkSession, data_dir: str, k: int = 100, tol: float = 0.001,
                      n_attrs: int = 2, write_rejects: bool = True) -> DataFrame:
    """Rank the users holding exactly ``n_attrs`` profile attributes.

    Edges are every good edge line (repeats kept); vertices are their
    endpoints.  Each vertex takes the smallest attribute list among its
    profile lines (none: an empty list).  Vertices with exactly ``n_attrs``
    attributes and the edges between them form the subgraph that is ranked
    (tolerance ``tol``, out-degrees from the subgraph); the ``k`` best are
    returned with their attributes.  Malformed lines are written aside.
    """
    edge_lines = line_table(spark, data_dir, "edge_lines")
    profile_lines = line_table(spark, data_dir, "profile_lines")
    if write_rejects:
        _write_rejects(spark, data_dir, "top_users_by_rank", edge_lines, profile_lines)
    e = edge_list(edge_lines).select("src", "dst")
    ends = e.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    attrs = smallest_attrs(vertex_attr_list(profile_lines))
    g = Graph(ends, e).outer_join_vertices(attrs, defaults={"attrs": F.array().cast("array<string>")})
    sub = g.subgraph(vertex_cond=F.size("attrs") == n_attrs)
    kept, _ = save_table(sub.vertices.select("id", "attrs"), "ranked-users")
    ranks = pagerank(kept.select("id"), sub.edges, tol=tol)
    return top_k(ranks.join(kept, "id"), "rank", k).select("id", "rank", "attrs")


def rank_by_username(spark: SparkSession, data_dir: str, tol: float = 0.0001) -> DataFrame:
    """Rank the whole raw follower graph and report ranks under user names.

    A vertex's name is the smallest non-empty first attribute among its
    profile lines; vertices without one drop out.
    """
    e = read_edge_list(spark, data_dir).select("src", "dst")
    ends = e.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    ranks = pagerank(ends, e, tol=tol)
    names = (read_vertex_names(spark, data_dir).where(F.col("name").isNotNull() & (F.col("name") != ""))
             .groupBy("id").agg(F.min("name").alias("name")))
    return ranks.join(names, "id", "inner").select("id", "name", "rank")


def classified_edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edge line with its status, for audits of the readers."""
    return classify_edge_lines(line_table(spark, data_dir, "edge_lines"))


def classified_profile_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile line with its status, for audits of the readers."""
    return classify_profile_lines(line_table(spark, data_dir, "profile_lines"))


# Plain-SQL statements of the two ranking jobs, as recursive queries.
_RANK_EDGES = "WITH RECURSIVE" + _EDGE_SPLIT.split("WITH", 1)[1] + """,
el AS (SELECT parts[1]::BIGINT AS src, parts[2]::BIGINT AS dst FROM g WHERE good),
pt AS (SELECT value FROM profile_lines WHERE trim(value, ' ') <> ''),
pp AS (SELECT string_split(regexp_replace(value, ',+$', ''), ',') AS parts FROM pt),
pq AS (SELECT parts, trim(parts[1], ' ') AS idf FROM pp),
acc AS (SELECT idf::BIGINT AS id, parts FROM pq
        WHERE regexp_full_match(idf, '[0-9]+') AND TRY_CAST(idf AS BIGINT) IS NOT NULL)"""


def _rank_rounds(edges: str, tol: str) -> str:
    return f""",
v AS (SELECT src AS id FROM {edges} UNION SELECT dst FROM {edges}),
od AS (SELECT src, count(*) AS d FROM {edges} GROUP BY src),
r(it, id, delta) AS (
  SELECT 0, id, 0.15::DOUBLE FROM v
  UNION ALL
  SELECT r.it + 1, x.dst, 0.85 * sum(r.delta / od.d)
  FROM r JOIN od ON od.src = r.id JOIN {edges} x ON x.src = r.id
  WHERE r.delta > {tol} GROUP BY r.it, x.dst),
pr AS (SELECT id, sum(delta) AS rank FROM r GROUP BY id)"""


RANK_BY_USERNAME_SQL = _RANK_EDGES + _rank_rounds("el", "0.0001") + """,
nm AS (SELECT id, min(parts[2]) AS name FROM acc WHERE parts[2] <> '' GROUP BY id)
SELECT pr.id, nm.name, pr.rank FROM pr JOIN nm ON nm.id = pr.id"""

TOP_USERS_BY_RANK_SQL = _RANK_EDGES + """,
ends AS (SELECT src AS id FROM el UNION SELECT dst FROM el),
ua AS (SELECT id, min(parts[2:]) AS attrs FROM acc GROUP BY id),
kept AS (SELECT ends.id, ua.attrs FROM ends JOIN ua ON ua.id = ends.id WHERE len(ua.attrs) = 2),
se AS (SELECT el.* FROM el WHERE src IN (SELECT id FROM kept) AND dst IN (SELECT id FROM kept))""" + \
    _rank_rounds("se", "0.001").replace(
        "v AS (SELECT src AS id FROM se UNION SELECT dst FROM se)", "v AS (SELECT id FROM kept)") + """
SELECT pr.id, pr.rank, kept.attrs FROM pr JOIN kept ON kept.id = pr.id
ORDER BY round(pr.rank, 10) DESC, pr.id LIMIT 100"""
