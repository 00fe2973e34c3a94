"""Export the member graph as N-Triples, merge the outputs, and import them again.

Relation lines: ``<b src> <b rel> <b dst> .`` per edge, with usernames as the
names of the endpoints.  Role lines: ``<b name> <b role> "role" .`` per member.
Names are percent-encoded and literals escaped.  The merged output is one
ordered folder of part files, relation lines first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphtables.config import output_dir
from graphtables.operators import rdf
from graphtables.operators.components import connected_components
from graphtables.operators.iteration import save_table
from graphtables.operators.skew import join_split_hot
from graphtables.sources import tables as T
from graphtables.sources.ntriples import ntriples
from graphtables.sources.sinks import write_lines
from graphtables.sources.text_lines import number_by_order, ordered_text, read_text_lines

DEFAULT_BASE = rdf.DEFAULT_BASE


def relation_lines(spark: SparkSession, data_dir: str, base: str = DEFAULT_BASE, ordered: bool = False) -> DataFrame:
    """``follow_id, line`` for edges between named members with a relation, by follow id if ``ordered``."""
    names = T.members(spark, data_dir).select("id", "username")
    e = T.follow_events(spark, data_dir).select("follow_id", "src", "dst", "rel")
    s = names.select(F.col("id").alias("__s"), F.col("username").alias("src_name"))
    d = names.select(F.col("id").alias("__d"), F.col("username").alias("dst_name"))
    t = join_split_hot(join_split_hot(e, s, "src", "__s", once="follow_id"), d, "dst", "__d", counted=e)
    if ordered:  # before the lines are built: names are shorter
        t = t.orderBy("follow_id")
    return rdf.edge_lines(t, base).select("follow_id", "line")


EDGES_TO_NTRIPLES_SQL = """
WITH m AS (SELECT DISTINCT member_id, username FROM members), e AS (SELECT DISTINCT * FROM follows)
SELECT e.follow_id, '<http://example.org/g#' || url_encode(s.username) || '> <http://example.org/g#'
       || url_encode(e.rel) || '> <http://example.org/g#' || url_encode(d.username) || '> .' AS line
FROM e JOIN m s ON s.member_id = e.src JOIN m d ON d.member_id = e.dst
WHERE s.username IS NOT NULL AND d.username IS NOT NULL AND e.rel IS NOT NULL"""


def role_lines(spark: SparkSession, data_dir: str, base: str = DEFAULT_BASE) -> DataFrame:
    """``member_id, line`` for members with a username and a role, edges or not."""
    m = T.members(spark, data_dir).select(F.col("id").alias("member_id"), F.col("username").alias("name"), "role")
    return rdf.attribute_lines(m, "role", base).select("member_id", "line")


ATTRIBUTES_TO_NTRIPLES_SQL = """
SELECT DISTINCT member_id, '<http://example.org/g#' || url_encode(username) || '> <http://example.org/g#role> "'
       || replace(replace(replace(replace(role, '\\', '\\\\'), '"', '\\"'), chr(10), '\\n'), chr(13), '\\r')
       || '" .' AS line
FROM members WHERE username IS NOT NULL AND role IS NOT NULL"""


def edges_to_ntriples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One N-Triples line per relation edge of the member graph."""
    return relation_lines(spark, data_dir)


def attributes_to_ntriples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One N-Triples role line per member."""
    return role_lines(spark, data_dir)


def union_triples(spark: SparkSession, data_dir: str, base: str = DEFAULT_BASE) -> DataFrame:
    """Relation lines by follow id, then role lines by member id, numbered 1, 2, ..."""
    rel = relation_lines(spark, data_dir, base).select(
        F.struct(F.lit(1).alias("source"), F.col("follow_id").alias("key")).alias("place"), "line")
    role = role_lines(spark, data_dir, base).select(
        F.struct(F.lit(2).alias("source"), F.col("member_id").alias("key")).alias("place"), "line")
    numbered = number_by_order(rel.unionByName(role), "place", "seq", start=1)
    return numbered.select(F.col("place.source").alias("source"), "seq", "line")


UNION_TRIPLES_SQL = f"""
WITH r AS ({EDGES_TO_NTRIPLES_SQL}), a AS ({ATTRIBUTES_TO_NTRIPLES_SQL}),
u AS (SELECT 1 AS source, follow_id AS k, line FROM r UNION ALL SELECT 2, member_id, line FROM a)
SELECT source::INTEGER AS source, row_number() OVER (ORDER BY source, k) AS seq, line FROM u"""


def write_merged_ntriples(spark: SparkSession, data_dir: str, out_dir: str,
                          base: str = DEFAULT_BASE) -> str:
    """Write ``relation``, ``role`` and ``merged`` text folders under ``out_dir``.

    The first two are compressed.  The merged folder is made by reading both written folders back and writing
    their lines in order, relation lines first; its part files, read in name
    order, are one N-Triples file.  Returns the merged folder.
    """
    out = out_dir.rstrip("/")
    write_lines(relation_lines(spark, data_dir, base, ordered=True).select("line"), f"{out}/relation", "gzip")
    write_lines(role_lines(spark, data_dir, base).orderBy("member_id").select("line"), f"{out}/role", "gzip")
    rel, role = (ordered_text(spark, f"{out}/{part}").withColumn("part", F.lit(n)) for n, part in enumerate(("relation", "role")))
    write_lines(rel.unionByName(role).orderBy("part", "place").select("value"), f"{out}/merged")
    return f"{out}/merged"


def export_graph_rdf(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     base: str = DEFAULT_BASE) -> DataFrame:
    """Write the member graph as one N-Triples output and return its lines
    (``seq, line``) as read back from the merged folder."""
    out = out_dir or output_dir(spark, "export_graph_rdf", data_dir)
    merged = write_merged_ntriples(spark, data_dir, out, base)
    lines = read_text_lines(spark, merged)
    # Lines are numbered within their files already: what is missing is the lines of earlier files.
    earlier = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    files = lines.groupBy("file_name").agg(F.max("line_no").alias("lines"))
    before = files.select("file_name", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    return lines.join(F.broadcast(before), "file_name").select(
        (F.col("before") + F.col("line_no")).alias("seq"), F.col("value").alias("line"))


EXPORT_GRAPH_RDF_SQL = f"""
WITH u AS ({UNION_TRIPLES_SQL}) SELECT seq, line FROM u"""


def rdf_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   base: str = DEFAULT_BASE, relation: str = "advisor", start: int = 2) -> DataFrame:
    """Export, read the merged file back, renumber terms from ``start`` and label
    the components of the ``relation`` edges over all imported terms."""
    out = out_dir or output_dir(spark, "rdf_round_trip", data_dir)
    merged = write_merged_ntriples(spark, data_dir, out, base)
    t, _ = save_table(ntriples(read_text_lines(spark, merged)), "imported-triples")  # parsed once
    d = rdf.term_dictionary(t, start=start)
    e = rdf.object_edges(t.where(F.col("predicate") == F.lit(base + relation)), d)
    cc = connected_components(d.select("id"), e)
    return d.join(cc, "id").select("id", "iri", "component")


def _round_trip_sql() -> str:
    from graphtables.plans.rdf_jobs import _RE, _components_cte
    return f"""
WITH RECURSIVE x AS (SELECT seq, line AS value FROM ({UNION_TRIPLES_SQL})),
g AS (SELECT seq, regexp_extract(value, '{_RE}', 1) AS s, regexp_extract(value, '{_RE}', 2) AS p,
             regexp_extract(value, '{_RE}', 3) AS o FROM x),
t AS (SELECT seq, s[2:-2] AS subject, p[2:-2] AS predicate,
             CASE WHEN o LIKE '<%' THEN o[2:-2] END AS object FROM g),
occ AS (SELECT subject AS term, seq, 0 AS slot FROM t UNION ALL SELECT predicate, seq, 1 FROM t
        UNION ALL SELECT object, seq, 2 FROM t WHERE object IS NOT NULL),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY term ORDER BY seq, slot) AS r FROM occ)
      WHERE r = 1),
d AS (SELECT row_number() OVER (ORDER BY seq, slot) + 1 AS id, term AS iri FROM f),
ae AS (SELECT s.id AS src, o.id AS dst FROM t JOIN d s ON s.iri = t.subject JOIN d o ON o.iri = t.object
       WHERE t.predicate = '{DEFAULT_BASE}advisor'),
dv AS (SELECT id FROM d)""" + _components_cte("cc", "dv", "ae") + """
SELECT d.id, d.iri, cc.component FROM d JOIN cc ON cc.id = d.id"""


RDF_ROUND_TRIP_SQL = _round_trip_sql()
