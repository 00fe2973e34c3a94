"""Follower edge lists: lines of ``SRC DST`` member ids.

Each value is trimmed of spaces and tabs; lines then empty or starting with
``#`` are skipped.  A good line has at least two fields separated by runs of
spaces or tabs whose first two are plain decimal strings that fit a signed
64-bit integer; later fields are ignored.  Every other line is rejected with
a reason.  Good, rejected and skipped lines account for every input line once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphtables.functions.text import is_int64_digits, trim_chars


def classify_edge_lines(lines: DataFrame) -> DataFrame:
    """``lines`` plus ``status`` (skip, good, reject), ``src``, ``dst`` and ``reason``."""
    t = trim_chars(F.col("value"), " \t")
    fields = F.split(t, "[ \t]+")
    f0, f1 = F.get(fields, 0), F.get(fields, 1)
    skip = (t == F.lit("")) | t.startswith("#")
    n = F.size(fields)
    ok0, ok1 = is_int64_digits(f0), is_int64_digits(f1)
    good = (n >= 2) & ok0 & ok1
    status = F.when(skip, "skip").when(good, "good").otherwise("reject")
    reason = (F.when(n < 2, "fewer than two fields")
              .when(~ok0, "source id is not a 64-bit decimal number")
              .otherwise("destination id is not a 64-bit decimal number"))
    return lines.select(
        "file_name", "line_no", "value", status.alias("status"),
        F.when(good, f0.cast("bigint")).alias("src"), F.when(good, f1.cast("bigint")).alias("dst"),
        F.when(status == "reject", reason).alias("reason"))


def edge_list(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, src, dst, weight`` (weight always 1), one per good line."""
    c = classify_edge_lines(lines)
    return c.where(F.col("status") == "good").select(
        "file_name", "line_no", "src", "dst", F.lit(1).alias("weight"))


def edge_line_rejects(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, value, reason`` for lines neither skipped nor good."""
    c = classify_edge_lines(lines)
    return c.where(F.col("status") == "reject").select("file_name", "line_no", "value", "reason")


def read_edge_list_files(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """``(edges, rejects)`` from edge-list text files at ``path``."""
    from graphtables.sources.text_lines import read_text_lines
    lines = read_text_lines(spark, path)
    return edge_list(lines), edge_line_rejects(lines)
