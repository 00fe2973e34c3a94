"""Readers for the research-network tables and the member graph built from them.

``members`` holds one row per member (repeated rows are exact copies) and
``follows`` one row per follow event (an event delivered twice repeats its
``follow_id`` with identical values).  The member graph has

* vertices V+: every distinct member, plus every follow endpoint that is not a
  member (marked ``added``), and
* edges E: one per distinct ``follow_id``; parallel edges and self-loops stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphtables.graph import Graph

MEMBER_ATTRS = ["username", "full_name", "age", "role"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def members(spark: SparkSession, data_dir: str, where=None) -> DataFrame:
    """Distinct members as ``id, username, full_name, age, role, joined_at``.

    ``where`` (a condition on the stored columns) is applied before repeated
    rows are collapsed; as they are copies, the result is the same, and the
    filter reaches the Parquet scan.
    """
    m = read_table(spark, data_dir, "members")
    if where is not None:
        m = m.where(where)
    return (m.dropDuplicates(["member_id"])
             .select(F.col("member_id").alias("id"), *MEMBER_ATTRS, "joined_at"))


def follow_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw event table, copies included."""
    return read_table(spark, data_dir, "follows")


def follows(spark: SparkSession, data_dir: str, where=None) -> DataFrame:
    """E: one row per distinct follow_id (copies are identical).

    ``where`` is applied before copies are dropped, as in ``members``.
    """
    e = follow_events(spark, data_dir)
    return (e if where is None else e.where(where)).dropDuplicates(["follow_id"])


def member_vertices(spark: SparkSession, data_dir: str, attrs: list[str] | None = None) -> DataFrame:
    """V+ with the chosen member attributes and an ``added`` flag."""
    attrs = MEMBER_ATTRS if attrs is None else attrs
    return member_graph(spark, data_dir, attrs).vertices


def member_graph(spark: SparkSession, data_dir: str, attrs: list[str] | None = None,
                 edge_cols: list[str] | None = None, copies: bool = False) -> Graph:
    """The member graph over V+ and E.

    ``attrs`` picks the member columns carried on vertices and ``edge_cols`` the
    follow columns carried on edges, so scans read only what a job needs.
    With ``copies`` events delivered twice stay in, for jobs whose result
    repeated edges do not change; that saves a shuffle of all edges.
    """
    attrs = MEMBER_ATTRS if attrs is None else attrs
    m = read_table(spark, data_dir, "members").select(
        F.col("member_id").alias("id"), *attrs).dropDuplicates(["id"])
    events = follow_events(spark, data_dir)
    e = events if copies else follows(spark, data_dir)
    if edge_cols is not None:
        e = e.select("follow_id", "src", "dst", *[c for c in edge_cols if c not in ("follow_id", "src", "dst")])
    # Copies of an event have the same ends, so they need not be dropped to find the vertices.
    return Graph(Graph.from_tables(m, events, dedupe_vertices=False, added_flag="added").vertices, e)
