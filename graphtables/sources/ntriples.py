"""N-Triples lines to a triple table with clean terms.

A good line is a subject (an IRI ``<...>`` with no white space or angle
bracket inside, or a blank node ``_:`` plus ASCII letters, digits, ``_`` or
``-``), a predicate IRI, an object (IRI, blank node, or a double-quoted
literal with backslash escapes, optionally followed by ``@`` and a language
tag or ``^^`` and a datatype IRI), then an optional ``.``, with optional white
space between the parts.  Lines empty after trimming or starting with ``#``
are skipped; everything else is rejected.

Per line the pattern is tested once and applied once: the match is rewritten
into the groups joined by a separator and split, with the literal text
placed last so that whatever it holds cannot shift the other groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphtables.functions.text import trim_chars, unescape_literal

_IRI = r"<[^<>\s]*>"
_BLANK = r"_:[A-Za-z0-9_-]+"
# The triple pattern.  Groups: 1 subject, 2 predicate, 3 IRI or blank object,
# 4 literal text, 5 language tag, 6 datatype IRI (terms keep their brackets).
TRIPLE_PATTERN = (
    r"^\s*(" + _IRI + "|" + _BLANK + r")\s*(" + _IRI + r")\s*"
    r"(?:(" + _IRI + "|" + _BLANK + r")"
    r"|\"((?:[^\"\\]++|\\.)*+)\"(?:@([A-Za-z]+(?:-[A-Za-z0-9]+)*)|\^\^(" + _IRI + r"))?)"
    r"\s*\.?\s*\z"
)
_SEP = "\u0000"

TRIPLE_COLUMNS = ["file_name", "line_no", "subject", "predicate", "object", "object_kind", "lang",
                  "datatype"]


def _unbracket(c):
    return F.when(c.startswith("<") & c.endswith(">"),
                  F.substring(c, F.lit(2), F.length(c) - 2)).otherwise(c)


def classify_triple_lines(lines: DataFrame) -> DataFrame:
    """``lines`` plus ``status`` (skip, good, reject) and the parsed columns."""
    t = trim_chars(F.col("value"), " \t")
    skip = (t == F.lit("")) | t.startswith("#")
    good = F.col("value").rlike(TRIPLE_PATTERN)
    groups = F.split(F.regexp_replace(F.col("value"), TRIPLE_PATTERN,
                                      _SEP.join(["$1", "$2", "$3", "$5", "$6", "$4"])), _SEP, 6)
    status = F.when(skip, "skip").when(good, "good").otherwise("reject")
    base = lines.select("file_name", "line_no", "value", status.alias("status"),
                        F.when(status == "good", groups).alias("__g"))
    s, p, o = F.col("__g")[0], F.col("__g")[1], F.col("__g")[2]
    lang, dt, lit = F.col("__g")[3], F.col("__g")[4], F.col("__g")[5]
    kind = (F.when(o.startswith("<"), "iri").when(o.startswith("_:"), "blank")
            .when(F.col("__g").isNotNull(), "literal"))
    obj = F.when(kind == "literal", unescape_literal(lit)).otherwise(_unbracket(o))
    return base.select(
        "file_name", "line_no", "value", "status",
        _unbracket(s).alias("subject"), _unbracket(p).alias("predicate"), obj.alias("object"),
        kind.alias("object_kind"),
        F.when((kind == "literal") & (lang != ""), lang).alias("lang"),
        F.when((kind == "literal") & (dt != ""), _unbracket(dt)).alias("datatype"))


def ntriples(lines: DataFrame) -> DataFrame:
    """The triple table: one row per good line, repeats kept."""
    c = classify_triple_lines(lines)
    return c.where(F.col("status") == "good").select(*TRIPLE_COLUMNS)


def triple_line_rejects(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, value`` of lines neither skipped nor good triples."""
    c = classify_triple_lines(lines)
    return c.where(F.col("status") == "reject").select("file_name", "line_no", "value")


def read_ntriples_files(spark, path: str, encoding: str = "UTF-8") -> tuple[DataFrame, DataFrame]:
    """``(triples, rejects)`` from N-Triples text files at ``path``.

    Files in another ``encoding`` (such as ISO-8859-1) are decoded from the
    raw bytes of each line, which the text reader keeps as read.
    """
    from graphtables.sources.text_lines import read_text_lines
    lines = read_text_lines(spark, path)
    if encoding.upper().replace("_", "-") not in ("UTF-8", "UTF8"):
        lines = lines.withColumn("value", F.decode(F.col("value").cast("binary"), encoding))
    return ntriples(lines), triple_line_rejects(lines)
