"""Jobs over the raw N-Triples export of a subject-heading scheme (``triple_lines``).

The ``_SQL`` constants state the same results in SQL over a view named
``triple_lines`` for the DuckDB comparisons in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphtables.config import output_dir
from graphtables.operators import rdf
from graphtables.operators.components import component_members, connected_components
from graphtables.operators.iteration import save_table
from graphtables.operators.paths import linked_pairs, pregel
from graphtables.operators.strong_components import strong_components
from graphtables.plans.raw_files import line_table
from graphtables.sources.ntriples import ntriples, triple_line_rejects
from graphtables.sources.text_lines import number_by_order

RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
SKOS_BROADER = "http://www.w3.org/2004/02/skos/core#broader"
SKOS_CONCEPT = "http://www.w3.org/2004/02/skos/core#Concept"
SKOS_LABELS = [f"http://www.w3.org/2004/02/skos/core#{kind}Label" for kind in ("pref", "alt", "hidden")]


def triple_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_table(spark, data_dir, "triple_lines")


def read_ntriples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The triple table: clean terms, object kind, language tag and datatype."""
    return ntriples(triple_lines(spark, data_dir))


def triple_line_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are neither blank, comments nor valid triples."""
    return triple_line_rejects(triple_lines(spark, data_dir))


_I = r"<[^<>\s]*>"
_B = r"_:[A-Za-z0-9_-]+"
_RE = (r"^\s*(" + _I + "|" + _B + r")\s*(" + _I + r")\s*(?:(" + _I + "|" + _B + r")"
       r'|"((?:[^"\\]|\\.)*)"(?:@([A-Za-z]+(?:-[A-Za-z0-9]+)*)|\^\^(' + _I + r"))?)\s*\.?\s*$")

_PARSE = f"""
WITH l AS (SELECT file_name, line_no, value, trim(value, ' ' || chr(9)) AS v FROM triple_lines),
c AS (SELECT *, v = '' OR starts_with(v, '#') AS skip, regexp_full_match(value, '{_RE}') AS ok FROM l),
g AS (SELECT file_name, line_no,
        regexp_extract(value, '{_RE}', 1) AS s, regexp_extract(value, '{_RE}', 2) AS p,
        regexp_extract(value, '{_RE}', 3) AS o, regexp_extract(value, '{_RE}', 4) AS lit,
        regexp_extract(value, '{_RE}', 5) AS lang, regexp_extract(value, '{_RE}', 6) AS dt
      FROM c WHERE NOT skip AND ok),
t AS (SELECT file_name, line_no,
        CASE WHEN s LIKE '<%' THEN s[2:-2] ELSE s END AS subject, p[2:-2] AS predicate,
        CASE WHEN o LIKE '<%' THEN o[2:-2] WHEN o <> '' THEN o
             ELSE replace(replace(replace(replace(replace(replace(lit, '\\\\', chr(1)), '\\"', '"'),
                  '\\n', chr(10)), '\\r', chr(13)), '\\t', chr(9)), chr(1), '\\') END AS object,
        CASE WHEN o LIKE '<%' THEN 'iri' WHEN o <> '' THEN 'blank' ELSE 'literal' END AS object_kind,
        CASE WHEN o = '' AND lang <> '' THEN lang END AS lang,
        CASE WHEN o = '' AND dt <> '' THEN dt[2:-2] END AS datatype
      FROM g)"""

READ_NTRIPLES_SQL = _PARSE + " SELECT * FROM t"

TRIPLE_LINE_REJECTS_SQL = _PARSE + " SELECT file_name, line_no, value FROM c WHERE NOT skip AND NOT ok"

_DICT = _PARSE + """,
occ AS (SELECT subject AS term, file_name, line_no, 0 AS slot FROM t
        UNION ALL SELECT predicate, file_name, line_no, 1 FROM t
        UNION ALL SELECT object, file_name, line_no, 2 FROM t WHERE object_kind IN ('iri', 'blank')),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY term ORDER BY file_name, line_no, slot) AS r
                     FROM occ) WHERE r = 1),
d AS (SELECT row_number() OVER (ORDER BY file_name, line_no, slot) - 1 AS id, term AS iri FROM f)"""

RDF_TERM_DICTIONARY_SQL = _DICT + " SELECT id, iri FROM d"

RDF_OBJECT_EDGES_SQL = _DICT + """
SELECT t.file_name, t.line_no, s.id AS src, o.id AS dst, p.id AS predicate_id, t.predicate
FROM t JOIN d s ON s.iri = t.subject JOIN d o ON o.iri = t.object JOIN d p ON p.iri = t.predicate
WHERE t.object_kind IN ('iri', 'blank')"""

RDF_LITERAL_PROPERTIES_SQL = _DICT + """
SELECT t.file_name, t.line_no, s.id AS subject_id, p.id AS predicate_id, t.object AS value, t.lang, t.datatype
FROM t JOIN d s ON s.iri = t.subject JOIN d p ON p.iri = t.predicate WHERE t.object_kind = 'literal'"""

_LABELS = """,
lab AS (SELECT * FROM (SELECT subject, object AS label, lang,
          row_number() OVER (PARTITION BY subject ORDER BY file_name DESC, line_no DESC) AS r
        FROM t WHERE object_kind = 'literal' AND predicate = 'http://www.w3.org/2004/02/skos/core#prefLabel')
        WHERE r = 1)"""

RDF_LABELS_SQL = _DICT + _LABELS + """
SELECT d.id AS subject_id, lab.subject AS iri, lab.label, lab.lang FROM lab JOIN d ON d.iri = lab.subject"""

RDF_TO_GRAPH_SQL = _DICT + """,
e AS (SELECT s.id AS src, o.id AS dst FROM t JOIN d s ON s.iri = t.subject JOIN d o ON o.iri = t.object
      WHERE t.object_kind IN ('iri', 'blank')),
nodes AS (SELECT DISTINCT term FROM occ WHERE slot <> 1)
SELECT d.id, d.iri, (SELECT count(*) FROM e WHERE e.src = d.id) AS out_edges,
       (SELECT count(*) FROM e WHERE e.dst = d.id) AS in_edges,
       d.iri NOT IN (SELECT term FROM nodes) AS predicate_only
FROM d"""

CONCEPT_RELATED_DEGREES_SQL = _PARSE + _LABELS + """,
p AS (SELECT DISTINCT least(subject, object) AS a, greatest(subject, object) AS b FROM t
      WHERE predicate = 'http://www.w3.org/2004/02/skos/core#related' AND object_kind IN ('iri', 'blank')
        AND subject <> object),
n AS (SELECT iri, count(*) AS related FROM (SELECT a AS iri FROM p UNION ALL SELECT b FROM p) GROUP BY iri)
SELECT n.iri, n.related, lab.label FROM n LEFT JOIN lab ON lab.subject = n.iri"""


def _parsed(spark, data_dir):
    return read_ntriples(spark, data_dir)


def rdf_term_dictionary(spark: SparkSession, data_dir: str, start: int = 0) -> DataFrame:
    """Dense ids for all terms in first-seen order."""
    return rdf.term_dictionary(_parsed(spark, data_dir), start)


def rdf_object_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One edge per triple with an IRI or blank-node object, repeats kept."""
    t = _parsed(spark, data_dir)
    return rdf.object_edges(t, rdf.term_dictionary(t))


def rdf_literal_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """One property row per triple with a literal object, repeats kept."""
    t = _parsed(spark, data_dir)
    return rdf.literal_properties(t, rdf.term_dictionary(t))


def rdf_labels(spark: SparkSession, data_dir: str, predicate: str = rdf.SKOS_PREF_LABEL) -> DataFrame:
    """One label per subject: its last ``predicate`` literal in file order."""
    t = _parsed(spark, data_dir)
    return rdf.labels(t, rdf.term_dictionary(t), predicate)


def rdf_to_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vertex table of the imported graph: every term with its edge counts."""
    t = _parsed(spark, data_dir)
    d = rdf.term_dictionary(t)
    return rdf.rdf_vertices(t, d, rdf.object_edges(t, d))


def concept_related_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per concept: distinct skos:related partners (either direction) and label."""
    t = _parsed(spark, data_dir)
    p = rdf.related_pairs(t)
    n = (p.select(F.explode(F.array("a", "b")).alias("iri")).groupBy("iri")
         .agg(F.count(F.lit(1)).alias("related")))
    lab = rdf.last_literal(t).select(F.col("subject").alias("iri"), "label")
    return n.join(lab, "iri", "left").select("iri", "related", "label")


def concept_broader_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """``iri, depth, cycle`` of every concept: the fewest skos:broader links from it to
    a top concept (null if it reaches none), and the smallest concept of the cycle
    it lies on (null if on none).

    Depths come from one search that starts at all top concepts and follows the
    links backwards.
    """
    t = _parsed(spark, data_dir)
    links = t.where((F.col("predicate") == SKOS_BROADER) & rdf.is_term_object()).select("subject", "object").distinct()
    links, _ = save_table(links, "broader-links")
    typed = t.where((F.col("predicate") == RDF_TYPE) & (F.col("object") == SKOS_CONCEPT) & rdf.is_term_object())
    concepts = (links.select(F.explode(F.array("subject", "object")).alias("iri"))
                .unionByName(typed.select(F.col("subject").alias("iri"))).distinct())
    # Ids in the order of the names: the smallest id of a cycle is its smallest name.
    concepts = number_by_order(concepts, "iri", "id")
    edges, _ = save_table(rdf.lookup_ids(rdf.lookup_ids(links, "subject", concepts, "src"), "object", concepts, "dst", links)
                          .select("src", "dst"), "broader-edges")
    narrower = edges.select(F.col("src").alias("id")).distinct().withColumn("linked", F.lit(True))
    start = concepts.join(narrower, "id", "left").select("id", F.when(F.col("linked").isNull(), 0).cast("long").alias("depth"))
    depths = pregel(start, edges, F.lit(None).cast("long"), lambda v, m: F.least(v, m), None, F.min, start.count(), "depth",
                    send_back=lambda s, e, d: d["depth"] + 1, active="in",
                    accept=lambda v, m: v.isNull() | (m < v))
    strong, _ = save_table(strong_components(concepts, edges), "broader-cycles")
    looped = edges.where("src = dst").select(F.col("src").alias("component"))
    cyclic = strong.groupBy("component").count().where("count > 1").select("component").unionByName(looped).distinct()
    names = concepts.select(F.col("id").alias("component"), F.col("iri").alias("cycle")).join(cyclic, "component")
    return concepts.join(depths, "id").join(strong, "id").join(names, "component", "left").select("iri", "depth", "cycle")


def concept_scheme_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """``condition, term, other, lang``: breaches of three SKOS integrity conditions.

    ``S13``: a term has one text (``other``) as two kinds of label in a language.
    ``S14``: a term has several preferred labels in a language.  ``S27``: two terms
    (the smaller in ``term``) are related although one is above the other in the
    broader hierarchy.  Language tags are compared without case; texts without a
    tag count as one more language.
    """
    t, _ = save_table(_parsed(spark, data_dir).where(F.col("predicate").isin(*SKOS_LABELS, SKOS_BROADER, rdf.SKOS_RELATED))
                      .select("subject", "predicate", "object", "object_kind", F.lower("lang").alias("lang")), "scheme-triples")
    labels = t.where(F.col("predicate").isin(SKOS_LABELS) & (F.col("object_kind") == "literal"))
    none = F.lit(None).cast("string")
    kinds = (labels.groupBy("subject", "object", "lang").agg(F.min("predicate").alias("a"), F.max("predicate").alias("b"))
             .where("a < b").select(F.lit("S13").alias("condition"), F.col("subject").alias("term"), F.col("object").alias("other"), "lang"))
    preferred = (labels.where(F.col("predicate") == rdf.SKOS_PREF_LABEL).groupBy("subject", "lang")
                 .agg(F.min("object").alias("a"), F.max("object").alias("b")).where("a < b")
                 .select(F.lit("S14").alias("condition"), F.col("subject").alias("term"), none.alias("other"), "lang"))
    pairs = rdf.related_pairs(t)
    both = (pairs.select(F.explode(F.array(F.struct(F.col("a").alias("src"), F.col("b").alias("dst")),
                                           F.struct(F.col("b").alias("src"), F.col("a").alias("dst")))).alias("p")).select("p.*"))
    broader = t.where((F.col("predicate") == SKOS_BROADER) & rdf.is_term_object())
    above = linked_pairs(both, broader.select(F.col("subject").alias("src"), F.col("object").alias("dst")))
    clashes = (above.select(F.lit("S27").alias("condition"), F.least("src", "dst").alias("term"),
                            F.greatest("src", "dst").alias("other"), none.alias("lang")).distinct())
    return kinds.unionByName(preferred).unionByName(clashes)


CONCEPT_SCHEME_PROBLEMS_SQL = _PARSE.replace("WITH", "WITH RECURSIVE", 1) + """,
s AS (SELECT DISTINCT subject AS term, replace(predicate, 'http://www.w3.org/2004/02/skos/core#', '') AS p,
             object, object_kind = 'literal' AS text, lower(lang) AS lang FROM t
      WHERE starts_with(predicate, 'http://www.w3.org/2004/02/skos/core#')),
lab AS (SELECT * FROM s WHERE text AND p IN ('prefLabel', 'altLabel', 'hiddenLabel')),
rel AS (SELECT DISTINCT least(term, object) AS a, greatest(term, object) AS b FROM s
        WHERE p = 'related' AND NOT text AND term <> object),
up AS (SELECT term, object FROM s WHERE p = 'broader' AND NOT text),
above(start, reached) AS (SELECT term, object FROM up WHERE term IN (SELECT a FROM rel UNION SELECT b FROM rel)
                          UNION SELECT above.start, up.object FROM above JOIN up ON up.term = above.reached)
SELECT 'S13' AS condition, term, object AS other, lang FROM lab GROUP BY term, object, lang HAVING count(DISTINCT p) > 1
UNION ALL SELECT 'S14', term, NULL, lang FROM lab WHERE p = 'prefLabel' GROUP BY term, lang HAVING count(DISTINCT object) > 1
UNION ALL SELECT 'S27', a, b, NULL FROM rel
WHERE EXISTS (FROM above WHERE start = a AND reached = b) OR EXISTS (FROM above WHERE start = b AND reached = a)"""


def related_concept_groups(spark: SparkSession, data_dir: str, write_rejects: bool = True) -> DataFrame:
    """Groups of two or more concepts linked by skos:related, with labels."""
    lines = triple_lines(spark, data_dir)
    if write_rejects:
        triple_line_rejects(lines).write.mode("overwrite").parquet(
            f"{output_dir(spark, 'related_concept_groups', data_dir)}/triple_line_rejects")
    t = ntriples(lines)
    d = rdf.term_dictionary(t)
    e = rdf.object_edges(t.where(F.col("predicate") == F.lit(rdf.SKOS_RELATED)), d)
    ends = e.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    groups = component_members(connected_components(ends, e), 2)
    lab = rdf.labels(t, d).select(F.col("subject_id").alias("id"), "label")
    return (groups.join(d, "id").join(lab, "id", "left")
            .select("component", "id", "iri", "label"))


def ntriples_to_graph_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Import the triples into graph tables written under ``out_dir``.

    Writes ``dictionary``, ``edges``, ``literals`` and ``rejects`` (replacing
    earlier output) and returns the edge table as written.
    """
    out = (out_dir or output_dir(spark, "ntriples_to_graph_tables", data_dir)).rstrip("/")
    lines = triple_lines(spark, data_dir)
    t = ntriples(lines)
    rdf.term_dictionary(t).write.mode("overwrite").parquet(f"{out}/dictionary")
    d = spark.read.parquet(f"{out}/dictionary")
    (rdf.object_edges(t, d).select("file_name", "line_no", "src", "dst", "predicate")
     .write.mode("overwrite").parquet(f"{out}/edges"))
    rdf.literal_properties(t, d).write.mode("overwrite").parquet(f"{out}/literals")
    triple_line_rejects(lines).write.mode("overwrite").parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/edges")


def _components_cte(name: str, vertices: str, edges: str) -> str:
    return f""",
{name}_u AS (SELECT src AS a, dst AS b FROM {edges} WHERE src <> dst
             UNION SELECT dst, src FROM {edges} WHERE src <> dst),
{name}_l(id, label) AS (
  SELECT id, id FROM {vertices}
  UNION
  SELECT u.b, l.label FROM {name}_l l JOIN {name}_u u ON u.a = l.id WHERE l.label < u.b),
{name} AS (SELECT id, min(label) AS component FROM {name}_l GROUP BY id)"""


RELATED_CONCEPT_GROUPS_SQL = _DICT.replace("WITH", "WITH RECURSIVE", 1) + _LABELS + """,
re AS (SELECT s.id AS src, o.id AS dst FROM t JOIN d s ON s.iri = t.subject JOIN d o ON o.iri = t.object
       WHERE t.predicate = 'http://www.w3.org/2004/02/skos/core#related' AND t.object_kind IN ('iri', 'blank')),
rv AS (SELECT src AS id FROM re UNION SELECT dst FROM re)""" + _components_cte("cc", "rv", "re") + """,
sz AS (SELECT component, count(*) AS size FROM cc GROUP BY component)
SELECT cc.component, cc.id, d.iri, lab.label
FROM cc JOIN sz ON sz.component = cc.component JOIN d ON d.id = cc.id
LEFT JOIN lab ON lab.subject = d.iri WHERE sz.size >= 2"""

NTRIPLES_TO_GRAPH_TABLES_SQL = _DICT + """
SELECT t.file_name, t.line_no, s.id AS src, o.id AS dst, t.predicate
FROM t JOIN d s ON s.iri = t.subject JOIN d o ON o.iri = t.object
WHERE t.object_kind IN ('iri', 'blank')"""
