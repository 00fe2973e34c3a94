"""Neighbour aggregates: messages along edges merged per receiving vertex.

``aggregate_messages`` is the general form: every edge (or triplet) row may
send one message to its source and one to its destination, given as Column
expressions (NULL sends nothing), and each vertex merges what it receives
with built-in aggregates.  Spark combines the messages map-side before the
shuffle, so a vertex receiving from a third of all edges costs no more than
any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphtables.operators.skew import join_split_hot

ID, SRC, DST = "id", "src", "dst"


def aggregate_messages(rows: DataFrame, merge: Callable[[Column], list[Column]] | list,
                       to_dst: Column | None = None, to_src: Column | None = None) -> DataFrame:
    """``id`` plus the merged columns, one row per vertex that received a message.

    ``merge`` is a list of aggregate builders, each a function of the message
    column returning an aliased aggregate, or one such function returning a
    list.  Vertices without messages get no row.
    """
    parts = []
    if to_dst is not None:
        parts.append(rows.select(F.col(DST).alias(ID), to_dst.alias("msg")))
    if to_src is not None:
        parts.append(rows.select(F.col(SRC).alias(ID), to_src.alias("msg")))
    if not parts:
        raise ValueError("give to_dst, to_src or both")
    msgs = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    msgs = msgs.where(F.col("msg").isNotNull())
    builders = merge if isinstance(merge, list) else [merge]
    aggs: list[Column] = []
    for b in builders:
        out = b(F.col("msg"))
        aggs.extend(out if isinstance(out, list) else [out])
    return msgs.groupBy(ID).agg(*aggs)


def oldest_in_neighbour(edges: DataFrame, people: DataFrame, age: str = "age",
                        carry: list[str] | None = None) -> DataFrame:
    """Per destination, the source with the greatest non-NULL ``age``.

    Ties go to the smaller source id.  ``people`` is keyed by ``id``; sources
    without a row or with NULL age send nothing.  Returns ``id`` (the
    destination), ``follower_id``, ``follower_age`` and the ``carry`` columns
    of that follower prefixed with ``follower_``.
    """
    carry = carry or []
    p = people.where(F.col(age).isNotNull()).select(
        F.col(ID).alias("__s"), F.col(age).alias("__age"), *[F.col(c).alias(f"__c_{c}") for c in carry])
    j = join_split_hot(edges.select(SRC, DST), p, SRC, "__s")
    best = F.max(F.struct(F.col("__age"), (-F.col(SRC)).alias("__neg"),
                          *[F.col(f"__c_{c}") for c in carry])).alias("__best")
    agg = j.groupBy(F.col(DST).alias(ID)).agg(best)
    return agg.select(ID, (-F.col("__best.__neg")).alias("follower_id"),
                      F.col("__best.__age").alias("follower_age"),
                      *[F.col(f"__best.__c_{c}").alias(f"follower_{c}") for c in carry])


def mean_in_neighbour(edges: DataFrame, people: DataFrame, value: str = "age") -> DataFrame:
    """Per destination: ``followers``, the in-edges from sources with a non-NULL
    ``value``, and ``mean_value``, the mean over those edges (one term each)."""
    p = people.where(F.col(value).isNotNull()).select(F.col(ID).alias("__s"), F.col(value).alias("__v"))
    j = join_split_hot(edges.select(SRC, DST), p, SRC, "__s")
    return j.groupBy(F.col(DST).alias(ID)).agg(
        F.count(F.lit(1)).alias("followers"), F.avg("__v").alias("mean_value"))
