"""RDF triples to property-graph tables and back.

Import: every subject, predicate and IRI or blank-node object is a term; terms
get dense ids in first-seen order (files by name, then line number, then
subject, predicate, object within a line).  Triples with a term object become
edges labelled by their predicate; triples with a literal object become
property rows beside the graph.

Export: edges and vertex attributes become N-Triples lines under a base IRI,
with names percent-encoded and literals escaped.

Predicates are few and each occurs on a large share of lines, so joins on the
predicate column look up the hot predicates in a broadcast table (bounded,
see ``join_split_hot``) and shuffle only the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphtables.functions.text import escape_literal, percent_encode
from graphtables.operators.skew import join_split_hot
from graphtables.sources.text_lines import number_by_order

SKOS = "http://www.w3.org/2004/02/skos/core#"
SKOS_PREF_LABEL = SKOS + "prefLabel"
SKOS_RELATED = SKOS + "related"
DEFAULT_BASE = "http://example.org/g#"

_TERM_KINDS = ("iri", "blank")


def is_term_object() -> Column:
    return F.col("object_kind").isin(*_TERM_KINDS)


def term_occurrences(triples: DataFrame) -> DataFrame:
    """``term, pos, slot``: every use of a term, with its position in file order."""
    slots = F.array(
        F.struct(F.col("subject").alias("term"), F.lit(0).alias("slot")),
        F.struct(F.col("predicate").alias("term"), F.lit(1).alias("slot")),
        F.when(is_term_object(), F.struct(F.col("object").alias("term"), F.lit(2).alias("slot"))))
    return (triples.select("file_name", "line_no", F.explode(slots).alias("o"))
            .where(F.col("o").isNotNull())
            .select(F.col("o.term").alias("term"),
                    F.struct("file_name", "line_no", F.col("o.slot").alias("slot")).alias("pos"),
                    F.col("o.slot").alias("slot")))


def term_dictionary(triples: DataFrame, start: int = 0) -> DataFrame:
    """``id, iri``: the n-th distinct term in file order gets ``start + n - 1``."""
    first = term_occurrences(triples).groupBy("term").agg(F.min("pos").alias("pos"))
    return number_by_order(first, "pos", "id", start).select("id", F.col("term").alias("iri"))


def lookup_ids(df: DataFrame, column: str, dictionary: DataFrame, out: str,
               counted: DataFrame | None = None) -> DataFrame:
    """``df`` with ``out``, the dictionary id of ``column`` (inner join).

    The rows of terms that own a large share of them (predicates above all) are
    dealt over several tasks; see ``join_split_hot``, also for ``counted``.
    """
    d = dictionary.select(F.col("iri").alias("__k"), F.col("id").alias(out))
    return join_split_hot(df, d, column, "__k", counted=counted)


def object_edges(triples: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``file_name, line_no, src, dst, predicate_id, predicate`` per term-object triple."""
    rows = triples.where(is_term_object()).select("file_name", "line_no", "subject", "predicate", "object")
    t = lookup_ids(rows, "subject", dictionary, "src")
    t = lookup_ids(t, "object", dictionary, "dst", rows)
    t = lookup_ids(t, "predicate", dictionary, "predicate_id", rows)
    return t.select("file_name", "line_no", "src", "dst", "predicate_id", "predicate")


def literal_properties(triples: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``file_name, line_no, subject_id, predicate_id, value, lang, datatype`` per literal triple."""
    rows = triples.where(F.col("object_kind") == "literal").select(
        "file_name", "line_no", "subject", "predicate", F.col("object").alias("value"), "lang", "datatype")
    t = lookup_ids(rows, "subject", dictionary, "subject_id")
    t = lookup_ids(t, "predicate", dictionary, "predicate_id", rows)
    return t.select("file_name", "line_no", "subject_id", "predicate_id", "value", "lang", "datatype")


def last_literal(triples: DataFrame, predicate: str = SKOS_PREF_LABEL) -> DataFrame:
    """``subject, label, lang``: per subject, the last literal of ``predicate`` in file order."""
    lit = triples.where((F.col("object_kind") == "literal") & (F.col("predicate") == F.lit(predicate)))
    best = F.max_by(F.struct(F.col("object").alias("label"), F.col("lang")),
                    F.struct("file_name", "line_no"))
    return (lit.groupBy("subject").agg(best.alias("b"))
            .select("subject", F.col("b.label").alias("label"), F.col("b.lang").alias("lang")))


def labels(triples: DataFrame, dictionary: DataFrame, predicate: str = SKOS_PREF_LABEL) -> DataFrame:
    """``subject_id, iri, label, lang`` for every subject with a literal of ``predicate``."""
    last = last_literal(triples, predicate)
    return (lookup_ids(last, "subject", dictionary, "subject_id")
            .select("subject_id", F.col("subject").alias("iri"), "label", "lang"))


def rdf_vertices(triples: DataFrame, dictionary: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, iri, out_edges, in_edges, predicate_only`` for every dictionary term."""
    nodes = (term_occurrences(triples).where(F.col("slot") != 1).select(F.col("term").alias("iri"))
             .distinct().withColumn("__node", F.lit(True)))
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")))).alias("x")).select("x.*")
    counts = ends.groupBy("id").agg(F.sum("o").cast("bigint").alias("out_edges"),
                                    F.sum("i").cast("bigint").alias("in_edges"))
    return (dictionary.join(counts, "id", "left").join(nodes, "iri", "left")
            .select("id", "iri", F.coalesce("out_edges", F.lit(0)).cast("bigint").alias("out_edges"),
                    F.coalesce("in_edges", F.lit(0)).cast("bigint").alias("in_edges"),
                    F.col("__node").isNull().alias("predicate_only")))


def related_pairs(triples: DataFrame, predicate: str = SKOS_RELATED) -> DataFrame:
    """``a, b`` with ``a < b``: distinct undirected pairs of terms linked by ``predicate``."""
    t = triples.where((F.col("predicate") == F.lit(predicate)) & is_term_object()
                      & (F.col("subject") != F.col("object")))
    return t.select(F.least("subject", "object").alias("a"), F.greatest("subject", "object").alias("b")).distinct()


# ----------------------------------------------------------------- export
def iri(base: str, name: Column) -> Column:
    return F.concat(F.lit("<" + base), percent_encode(name), F.lit(">"))


def edge_lines(edges: DataFrame, base: str = DEFAULT_BASE, src_name: str = "src_name",
               dst_name: str = "dst_name", relation: str = "rel") -> DataFrame:
    """``edges`` with ``line``: ``<b src> <b rel> <b dst> .``; rows with a NULL part are skipped."""
    ok = F.col(src_name).isNotNull() & F.col(dst_name).isNotNull() & F.col(relation).isNotNull()
    line = F.concat_ws(" ", iri(base, F.col(src_name)), iri(base, F.col(relation)),
                       iri(base, F.col(dst_name)), F.lit("."))
    return edges.where(ok).withColumn("line", line)


def attribute_lines(vertices: DataFrame, attribute: str, base: str = DEFAULT_BASE,
                    name: str = "name") -> DataFrame:
    """``vertices`` with ``line``: ``<b name> <b attribute> "value" .``; NULLs are skipped."""
    ok = F.col(name).isNotNull() & F.col(attribute).isNotNull()
    line = F.concat(iri(base, F.col(name)), F.lit(" <" + base + percent_encode_text(attribute) + "> \""),
                    escape_literal(F.col(attribute)), F.lit("\" ."))
    return vertices.where(ok).withColumn("line", line)


def percent_encode_text(text: str) -> str:
    """Python twin of ``percent_encode`` for constant names."""
    keep = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-._~")
    return "".join(chr(b) if chr(b) in keep else f"%{b:02X}" for b in text.encode("utf-8"))
