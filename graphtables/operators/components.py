"""Weakly connected components by alternating large-star and small-star steps.

The method is that of Kiveris et al., *Connected Components in MapReduce and
Beyond* (SoCC 2014).  Edges are kept as undirected pairs ``(x, y)`` with
``x > y``.  With ``m(u)`` the smallest of ``u`` and its smaller neighbours:

* large-star replaces every pair ``(x, y)`` by ``(x, m(y))``;
* small-star replaces the pairs ``(u, y)`` of each ``u`` by ``(u, m(u))`` and
  ``(y, m(u))`` for its other smaller neighbours ``y``.

Both steps are an aggregate (combined map-side, so a hub's rows never meet in
one task before the shuffle) and a join of pairs with one row per vertex, which
``join_split_hot`` deals over several tasks when a star centre becomes a hot key.  The number of
rounds grows with the logarithm of the component size rather than with its
diameter.  At the fixed point every component is a star around its smallest
vertex, which labels it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphtables.operators.iteration import NotConvergedError, RoundState
from graphtables.operators.skew import join_split_hot

ID, SRC, DST = "id", "src", "dst"


def undirected_pairs(edges: DataFrame) -> DataFrame:
    """Distinct ``(x, y)`` with ``x > y`` for every non-loop edge, direction ignored."""
    return (edges.where(F.col(SRC) != F.col(DST))
            .select(F.greatest(SRC, DST).alias("x"), F.least(SRC, DST).alias("y"))
            .distinct())


def _large_star(pairs: DataFrame) -> DataFrame:
    """``x, y, ls``: each pair moved to ``m(y)``; ``ls`` tells whether it moved."""
    mins = pairs.groupBy(F.col("x").alias("u")).agg(F.min("y").alias("m"))
    return (join_split_hot(pairs, mins, "y", "u", "left")
            .select("x", F.coalesce("m", "y").alias("y"), F.col("m").isNotNull().alias("ls"))
            .groupBy("x", "y").agg(F.max("ls").alias("ls")))


def _small_star(pairs: DataFrame, before: DataFrame) -> DataFrame:
    """``x, y, ss, ls``: the small-star step; ``ss`` marks new pairs, and ``ls``
    carries the large-star flags of the pairs each output row came from (every
    input pair yields at least one output row, so none is lost).  ``before`` has
    the saved pairs from before the large-star step, which adds none to any ``x``."""
    mins = pairs.groupBy(F.col("x").alias("u")).agg(F.min("y").alias("m"))
    joined = join_split_hot(pairs, mins, "x", "u", "inner", counted=before)
    moved = joined.where(F.col("y") != F.col("m")).select(
        F.col("y").alias("x"), F.col("m").alias("y"), F.lit(True).alias("ss"), "ls")
    kept = joined.select("x", F.col("m").alias("y"), F.lit(False).alias("ss"), "ls")
    return (moved.unionByName(kept).groupBy("x", "y")
            .agg(F.max("ss").alias("ss"), F.max("ls").alias("ls")))


def star_round(pairs: DataFrame) -> DataFrame:
    """One round: the large-star step, then the small-star step."""
    return _small_star(_large_star(pairs), pairs)


def component_pairs(edges: DataFrame, max_iter: int = 200, state_dir: str | None = None) -> DataFrame:
    """``x, y``: every vertex ``x`` that is not the smallest of its component,
    with ``y``, that smallest id.  Vertices absent from the result label
    themselves.

    One table is written per round (large-star then small-star in one plan);
    the counts of pairs either step changed are observed during that write,
    and the loop ends when both are zero.  With the ``state_dir`` of a stopped
    run over the same edges it goes on after that run's last round.
    """
    spark = edges.sparkSession
    rounds = RoundState(spark, "components", state_dir)
    done, pairs = rounds.begin(undirected_pairs(edges), inputs={"edges": edges.select(SRC, DST)})
    watch = {"ss": F.count_if(F.col("ss")), "ls": F.count_if(F.col("ls"))}
    for n in range(done + 1, done + max_iter + 1):
        pairs = rounds.save(n, star_round(pairs.select("x", "y")), watch)
        if rounds.metrics["ss"] == 0 and rounds.metrics["ls"] == 0:
            rounds.cleanup()
            return pairs.select("x", "y")
    raise NotConvergedError(f"connected components still changing after {max_iter} rounds")


def connected_components(vertices: DataFrame, edges: DataFrame, max_iter: int = 200,
                         state_dir: str | None = None) -> DataFrame:
    """``id, component`` for every vertex: the smallest id reachable with
    edge direction ignored; an isolated vertex labels itself."""
    pairs = component_pairs(edges, max_iter, state_dir)
    return (vertices.select(ID).join(pairs, vertices[ID] == pairs["x"], "left")
            .select(ID, F.coalesce("y", ID).alias("component")))


def component_members(components: DataFrame, min_size: int = 2) -> DataFrame:
    """``component, id, size`` for the vertices of components with at least
    ``min_size`` vertices.  Sizes come from an aggregate joined back, so no
    member list is ever gathered in one place."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    big = sizes.where(F.col("size") >= min_size)
    return components.join(big, "component", "inner").select("component", ID, "size")
