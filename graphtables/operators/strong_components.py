"""Strongly connected components, and the bow tie they form.

Components are found by colouring: every open vertex takes the smallest id that
reaches it along edges between open vertices.  A vertex that keeps its own id is
the smallest of its component, which is whatever of its colour it can be
reached from.  Those components are closed and the rest goes on.  Before each
pass, vertices without an open edge in or out are trimmed: they are on no
cycle, so each is a component of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphtables.operators.iteration import NotConvergedError, RoundState, delete_path, save_table
from graphtables.operators.paths import DST, ID, SRC, pregel


def _reached(vertices: DataFrame, edges: DataFrame, start: Column, max_iter: int) -> DataFrame:
    """``id`` of the vertices that a path leads to from one where ``start`` holds."""
    found = pregel(vertices.select(ID, start.alias("hit")), edges, F.lit(False), lambda v, m: v | m,
                   lambda s, e, d: F.when(s["hit"], True), F.max, max_iter, "hit", active="out", accept=lambda v, m: ~v)
    return found.where("hit").select(ID)


def _trim(edges: DataFrame, max_iter: int) -> DataFrame:
    """The edges left after vertices without an edge in or without one out are taken
    away, again and again.  Long tails may need a round for each vertex; what is
    left after ``max_iter`` rounds is only not as small as it could be."""
    rounds = RoundState(edges.sparkSession, "trimmed-edges")
    count = {"edges": F.count(F.lit(1))}
    edges = rounds.save(0, edges, count)
    for n in range(1, max_iter + 1):
        before = rounds.metrics["edges"]
        ends = edges.select(F.col(DST).alias(SRC)).distinct(), edges.select(F.col(SRC).alias(DST)).distinct()
        edges = rounds.save(n, edges.join(ends[0], SRC, "left_semi").join(ends[1], DST, "left_semi").select(SRC, DST), count)
        if rounds.metrics["edges"] == before:
            break
    rounds.cleanup()
    return edges


def strong_components(vertices: DataFrame, edges: DataFrame, max_passes: int = 1000, trim_rounds: int = 5) -> DataFrame:
    """``id, component``: the smallest id among the vertices that ``id`` reaches along
    directed edges and that reach it; its own id where there is no other.

    Repeated edges, parallel ones and self-loops change nothing.  Each pass closes
    at least the component of the smallest open vertex of every part; ``max_passes``
    bounds them and raises ``NotConvergedError``.
    """
    spark = edges.sparkSession
    limit = vertices.count()
    rest = edges.where(F.col(SRC) != F.col(DST)).select(SRC, DST).distinct()
    closed: list[DataFrame] = []
    for _ in range(max_passes):
        rest = _trim(rest, trim_rounds)
        if rest.isEmpty():
            break
        ends = rest.select(F.explode(F.array(SRC, DST)).alias(ID)).distinct()
        colours = pregel(ends.withColumn("colour", F.col(ID)), rest, F.lit(None).cast("long"), lambda v, m: F.least(v, m),
                         lambda s, e, d: s["colour"], F.min, limit, "colour", active="out", accept=lambda v, m: m < v)
        colours, coloured = save_table(colours, "colours")
        by_src, by_dst = (colours.select(F.col(ID).alias(end), F.col("colour").alias(f"{end}_colour")) for end in (SRC, DST))
        inside = (rest.join(by_src, SRC).join(by_dst, DST).where("src_colour = dst_colour")
                  .select(F.col(DST).alias(SRC), F.col(SRC).alias(DST)))  # turned round
        done = _reached(colours, inside, F.col(ID) == F.col("colour"), limit).join(colours, ID)
        done, _ = save_table(done.select(ID, F.col("colour").alias("component")), "strong-components")
        closed.append(done)
        kept = rest.join(done.select(F.col(ID).alias(SRC)), SRC, "left_anti").join(done.select(F.col(ID).alias(DST)), DST, "left_anti")
        rest, _ = save_table(kept.select(SRC, DST), "open-edges")
        delete_path(spark, coloured)
    else:
        raise NotConvergedError(f"strong components still open after {max_passes} passes")
    found = vertices.select(ID)
    if not closed:
        return found.withColumn("component", F.col(ID))
    every = closed[0]
    for part in closed[1:]:
        every = every.unionByName(part)
    return found.join(every, ID, "left").select(ID, F.coalesce("component", ID).alias("component"))


def bow_tie(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, component, part``: where each vertex stands towards the largest strong component.

    That is the ``core`` (the smaller label of equally large ones); ``in`` marks
    vertices with a path to it, ``out`` those with a path from it, ``other`` the rest.
    """
    found, _ = save_table(strong_components(vertices, edges), "bow-tie-components")
    largest = found.groupBy("component").count().orderBy(F.desc("count"), "component").first()
    if largest is None:
        return found.withColumn("part", F.lit(None).cast("string"))
    core = F.col("component") == largest["component"]
    links, _ = save_table(edges.where(F.col(SRC) != F.col(DST)).select(SRC, DST).distinct(), "bow-tie-edges")
    limit = vertices.count()
    after = _reached(found, links, core, limit).withColumn("after", F.lit(True))
    before = _reached(found, links.select(F.col(DST).alias(SRC), F.col(SRC).alias(DST)), core, limit).withColumn("before", F.lit(True))
    part = F.when(core, "core").when(F.col("before"), "in").when(F.col("after"), "out").otherwise("other")
    return found.join(after, ID, "left").join(before, ID, "left").select(ID, "component", part.alias("part"))
