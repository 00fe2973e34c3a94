"""Text sinks: one line per row into a folder of part files.

Writing replaces earlier output in the folder.  When the DataFrame is sorted
(``orderBy``), Spark writes range-partitioned parts, so reading the part files
in name order gives the lines in that order without funnelling them through
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_lines(lines: DataFrame, path: str, compression: str | None = None) -> str:
    """Write the single string column of ``lines`` as text under ``path``."""
    if len(lines.columns) != 1:
        raise ValueError("write_lines takes a DataFrame with exactly one string column")
    writer = lines.write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)
    return path
