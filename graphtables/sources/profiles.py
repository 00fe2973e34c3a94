"""User attribute files: lines of ``id,username,full name,...``.

There is no header and no quoting, so the number of fields varies.  Lines
empty after trimming spaces are skipped.  Trailing commas are removed and the
rest is split on every comma (as a JVM ``split`` does, which drops trailing
empty fields).  The first field, trimmed of spaces, must be a plain decimal
string fitting a signed 64-bit integer, or the line is rejected; the other
fields, untrimmed and in order, are the attributes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphtables.functions.text import is_int64_digits, trim_chars


def classify_profile_lines(lines: DataFrame) -> DataFrame:
    """``lines`` plus ``status`` (skip, good, reject), ``id`` and ``attrs``."""
    skip = trim_chars(F.col("value"), " ") == F.lit("")
    parts = F.split(F.regexp_replace(F.col("value"), r",+\z", ""), ",", -1)
    id_field = trim_chars(F.get(parts, 0), " ")
    ok = is_int64_digits(id_field)
    status = F.when(skip, "skip").when(ok, "good").otherwise("reject")
    attrs = F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))
    return lines.select("file_name", "line_no", "value", status.alias("status"),
                        F.when(status == "good", id_field.cast("bigint")).alias("id"),
                        F.when(status == "good", attrs).alias("attrs"))


def vertex_attr_list(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, id, attrs`` for every accepted line."""
    c = classify_profile_lines(lines)
    return c.where(F.col("status") == "good").select("file_name", "line_no", "id", "attrs")


def vertex_names(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, id, name``: the first attribute, NULL without one."""
    return vertex_attr_list(lines).select("file_name", "line_no", "id", F.get("attrs", 0).alias("name"))


def profile_line_rejects(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, value`` for non-blank lines whose id field is not a number."""
    c = classify_profile_lines(lines)
    return c.where(F.col("status") == "reject").select("file_name", "line_no", "value")


def smallest_attrs(accepted: DataFrame) -> DataFrame:
    """``id, attrs``: per id, the lexicographically smallest attribute list
    (element by element, a shorter prefix first)."""
    return accepted.groupBy("id").agg(F.min("attrs").alias("attrs"))


def read_profile_files(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejects)`` from user attribute text files at ``path``."""
    from graphtables.sources.text_lines import read_text_lines
    lines = read_text_lines(spark, path)
    return vertex_attr_list(lines), profile_line_rejects(lines)
