"""Triangle counts, local clustering coefficients and a sampled triangle total.

The graph is first simplified to undirected pairs without loops or repeats.
Each pair is then oriented from the endpoint of lower (degree, id) to the
higher one, where parallel edges count in the degree.  A vertex keeps only its
higher-ranked neighbours, and a vertex
with d of them has d neighbours of degree at least d, so d*d <= 2|E|: no
neighbour list exceeds sqrt(2|E|) entries, hubs included (their edges point
at them, not away).  Every triangle a < b < c is then found exactly once, on
its edge (a, b), as the element c common to b's list and to the part of a's list
that ranks above b; only that part travels with the edge.
"""

from __future__ import annotations

from statistics import mean, stdev

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphtables.operators.iteration import delete_path, save_table
from graphtables.operators.skew import join_split_hot

ID, SRC, DST = "id", "src", "dst"


def simple_pairs(edges: DataFrame) -> DataFrame:
    """``a, b`` with ``a < b``: each undirected non-loop pair once."""
    return (edges.where(F.col(SRC) != F.col(DST))
            .select(F.least(SRC, DST).alias("a"), F.greatest(SRC, DST).alias("b"))
            .distinct())


def _oriented(edges: DataFrame) -> DataFrame:
    """``u, v, d``: each undirected non-loop pair once, from its lower-ranked end to the
    higher one, which has degree ``d``."""
    edges = edges.where(F.col(SRC) != F.col(DST))
    deg = edges.select(F.explode(F.array(SRC, DST)).alias(ID)).groupBy(ID).agg(F.count(F.lit(1)).alias("d"))
    da = deg.select(F.col(ID).alias("__a"), F.col("d").alias("da"))
    db = deg.select(F.col(ID).alias("__b"), F.col("d").alias("db"))
    pairs = edges.select(F.least(SRC, DST).alias("a"), F.greatest(SRC, DST).alias("b"))
    j = join_split_hot(join_split_hot(pairs, da, "a", "__a", once="b"), db, "b", "__b", counted=pairs)
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    return j.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
                    F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v"),
                    F.greatest("da", "db").alias("d"))


def triangles_per_edge(edges: DataFrame) -> DataFrame:
    """``u, v, common``: each oriented pair with the third vertices of its triangles.

    Exploding each vertex's list, lowest rank first, gives every oriented pair together
    with what follows in its source's list without a join; one join then brings the
    target's list.
    """
    # Stated here, the condition that the join needs is the same for both uses of the lists, which are then made once.
    o = _oriented(edges).where(F.col("u").isNotNull())
    adj = o.groupBy("u").agg(F.array_sort(F.collect_list(F.struct("d", "v"))).alias("ranked")).select("u", F.col("ranked.v").alias("nu"))
    pairs = (adj.select("u", "nu", F.posexplode("nu").alias("place", "v"))
             .select("u", "v", F.slice("nu", F.col("place") + 2, F.size("nu")).alias("above"))
             .where(F.size("above") > 0))
    av = adj.select(F.col("u").alias("__v"), F.col("nu").alias("nv"))
    # A hot v has degree >= hot_share * |E|, so at most 2 / hot_share vertices
    # rank above it and its list is that short: repeating hot rows is bounded.
    return (join_split_hot(pairs, av, "v", "__v")
            .select("u", "v", F.array_intersect("above", "nv").alias("common"))
            .where(F.size("common") > 0))


def triangle_count(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, triangles`` for every vertex, 0 when it is in none."""
    def found(vertex: Column, n: Column) -> Column:
        return F.struct(vertex.alias(ID), n.cast("bigint").alias("n"))

    ends = F.array(*[found(F.col(c), F.size("common")) for c in ("u", "v")])
    thirds = F.transform("common", lambda w: found(w, F.lit(1)))
    per = (triangles_per_edge(edges).select(F.explode(F.concat(ends, thirds)).alias("r")).select("r.*")
           .groupBy(ID).agg(F.sum("n").alias("triangles")))
    return (vertices.select(ID).join(per, ID, "left")
            .select(ID, F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")))


def clustering_coefficient(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, neighbours, triangles, coefficient`` with coefficient
    ``2 T / (k (k - 1))``, NULL when ``k < 2``."""
    pairs = simple_pairs(edges)
    k = (pairs.select(F.explode(F.array("a", "b")).alias(ID))
         .groupBy(ID).agg(F.count(F.lit(1)).alias("neighbours")))
    tri = triangle_count(vertices, edges)
    out = (tri.join(k, ID, "left")
           .select(ID, F.coalesce("neighbours", F.lit(0)).cast("bigint").alias("neighbours"), "triangles"))
    return out.withColumn(
        "coefficient",
        F.when(F.col("neighbours") >= 2,
               (F.lit(2.0) * F.col("triangles")) / (F.col("neighbours") * (F.col("neighbours") - 1))))


def triangle_total(edges: DataFrame) -> DataFrame:
    """One row, ``triangles``: the exact number of triangles."""
    t = triangles_per_edge(edges)
    return t.agg(F.coalesce(F.sum(F.size("common")), F.lit(0)).cast("bigint").alias("triangles"))


def approx_triangle_total(edges: DataFrame, tolerance: float = 0.1, colors: int = 8, repeats: int = 4,
                          seed: int = 17) -> DataFrame:
    """One row, ``triangles_est``, by colourful sampling (Pagh and Tsourakakis, 2012).

    Each vertex gets one of ``colors`` hash colours; only pairs whose two ends
    share a colour are kept, triangles are counted exactly on those, and the
    count is scaled by ``colors ** 2``.  The error is measured, not assumed:
    ``repeats`` independent colourings are averaged, and while three standard
    errors of their mean exceed ``tolerance`` the number of colours is halved.
    One colour is an exact count.
    """
    spark = edges.sparkSession
    pairs, place = save_table(simple_pairs(edges), "triangle-pairs")
    pairs = pairs.select(F.col("a").alias(SRC), F.col("b").alias(DST))

    def count(part: DataFrame) -> int:
        return triangle_total(part).first()[0]

    while colors > 1:
        found = []
        for k in range(repeats):
            a, b = (F.pmod(F.xxhash64(F.lit(seed * repeats + k), F.col(c)), F.lit(colors)) for c in (SRC, DST))
            found.append(count(pairs.where(a == b)) * colors * colors)
        if mean(found) and 3 * stdev(found) / repeats ** 0.5 <= tolerance * mean(found):
            break
        colors //= 2
    total = round(mean(found)) if colors > 1 else count(pairs)
    delete_path(spark, place)
    return spark.range(1).select(F.lit(total).cast("bigint").alias("triangles_est"))
