"""Degree counts and the summaries built on them.

All are one partial-plus-final aggregate over the edge table; a hub that
ends a tenth of all edges is combined map-side before the shuffle, so no task
sees its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ID, SRC, DST = "id", "src", "dst"


def out_degrees(edges: DataFrame) -> DataFrame:
    """``id, out_degree``; vertices without outgoing edges get no row."""
    return edges.groupBy(F.col(SRC).alias(ID)).agg(F.count(F.lit(1)).alias("out_degree"))


def in_degrees(edges: DataFrame) -> DataFrame:
    """``id, in_degree``; vertices without incoming edges get no row."""
    return edges.groupBy(F.col(DST).alias(ID)).agg(F.count(F.lit(1)).alias("in_degree"))


def _endpoint_rows(edges: DataFrame) -> DataFrame:
    """Two rows per edge: (src, is_in = 0) and (dst, is_in = 1)."""
    return edges.select(F.explode(F.array(
        F.struct(F.col(SRC).alias(ID), F.lit(0).alias("is_in")),
        F.struct(F.col(DST).alias(ID), F.lit(1).alias("is_in")),
    )).alias("e")).select("e.*")


def degrees(edges: DataFrame) -> DataFrame:
    """``id, degree`` = in plus out; a self-loop counts twice; no row for zero."""
    return _endpoint_rows(edges).groupBy(ID).agg(F.count(F.lit(1)).alias("degree"))


def in_out_degrees(edges: DataFrame) -> DataFrame:
    """``id, in_degree, out_degree`` for every endpoint, in one aggregate."""
    return (_endpoint_rows(edges).groupBy(ID).agg(
        F.sum("is_in").cast("bigint").alias("in_degree"),
        F.sum(1 - F.col("is_in")).cast("bigint").alias("out_degree")))


def degree_profile(vertices: DataFrame, edges: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every vertex with ``in_degree`` and ``out_degree``, zeros filled in."""
    keep = keep or []
    d = in_out_degrees(edges)
    return (vertices.select(ID, *keep).join(d, ID, "left")
            .select(ID, *keep,
                    F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
                    F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree")))


def total_degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, degree`` for every vertex, 0 for vertices without edges."""
    return (vertices.select(ID).join(degrees(edges), ID, "left")
            .select(ID, F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree")))


def degree_distribution(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``degree, vertices``: how many vertices have each total degree."""
    return (total_degrees(vertices, edges).groupBy("degree")
            .agg(F.count(F.lit(1)).alias("vertices")))


def balanced_degree(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertices whose in-degree equals their out-degree (isolated ones included)."""
    return (degree_profile(vertices, edges).where(F.col("in_degree") == F.col("out_degree"))
            .select(ID, F.col("in_degree").alias("degree")))


def max_in_degree(edges: DataFrame) -> DataFrame:
    """The vertex with the highest in-degree, the smaller id among ties.

    A global top-1 over the per-vertex counts: each task keeps its own best
    row and only those reach the final merge.
    """
    return in_degrees(edges).orderBy(F.desc("in_degree"), F.asc(ID)).limit(1)
