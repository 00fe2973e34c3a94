"""The property graph: two DataFrames and the operators that keep them a graph.

``vertices`` has a unique ``id BIGINT`` plus attribute columns; ``edges`` is a
bag of ``src BIGINT, dst BIGINT`` plus attribute columns (parallel edges and
self-loops allowed).  Every method returns DataFrames or a new ``Graph``; none
collects data.  Predicates and mappers are Column expressions, so Catalyst
sees and optimises them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphtables.operators.skew import join_split_hot

ID, SRC, DST = "id", "src", "dst"


def _attr_columns(df: DataFrame, key: str) -> list[str]:
    return [c for c in df.columns if c != key]


@dataclass(frozen=True)
class Graph:
    vertices: DataFrame
    edges: DataFrame

    # ------------------------------------------------------------------ build
    @classmethod
    def from_tables(
        cls,
        vertices: DataFrame,
        edges: DataFrame,
        *,
        add_missing: bool = True,
        defaults: dict | None = None,
        dedupe_vertices: bool = True,
        added_flag: str | None = None,
    ) -> "Graph":
        """A graph from a vertex table keyed by ``id`` and an edge table.

        Rows repeating an id are collapsed to one: the row with the smallest
        attributes, compared column by column, so the choice does not depend
        on row order (tables with map columns keep an arbitrary one).  Edge
        endpoints absent from the vertex table become vertices whose
        attributes are ``defaults`` (NULL when not given); real NULL
        attributes are never replaced.  With
        ``added_flag`` a boolean column of that name tells the two apart.
        """
        for name, df, cols in (("vertices", vertices, [ID]), ("edges", edges, [SRC, DST])):
            missing = [c for c in cols if c not in df.columns]
            if missing:
                raise ValueError(f"{name} table lacks column(s) {missing}")
        v = one_row_per_id(vertices) if dedupe_vertices else vertices
        if added_flag:
            v = v.withColumn(added_flag, F.lit(False))
        if add_missing:
            v = v.unionByName(missing_endpoints(v, edges, defaults or {}, added_flag))
        return cls(v, edges)

    # ---------------------------------------------------------- projections
    def filter_vertices(self, cond: Column | str) -> DataFrame:
        return self.vertices.where(cond)

    def filter_edges(self, cond: Column | str) -> DataFrame:
        return self.edges.where(cond)

    def map_vertices(self, **exprs: Column) -> "Graph":
        return Graph(self.vertices.select(ID, *[e.alias(k) for k, e in exprs.items()]), self.edges)

    def map_edges(self, **exprs: Column) -> "Graph":
        return Graph(self.vertices, self.edges.select(SRC, DST, *[e.alias(k) for k, e in exprs.items()]))

    def triplets(self, src_attrs: list[str] | None = None, dst_attrs: list[str] | None = None) -> DataFrame:
        """One row per edge with endpoint attributes as ``src_<attr>`` and ``dst_<attr>``.

        Both joins are left joins, so an edge whose endpoint has no vertex row
        keeps NULL attributes instead of disappearing.
        """
        return triplets(self.vertices, self.edges, src_attrs, dst_attrs)

    def filter_triplets(self, cond: Column | str, **kw) -> DataFrame:
        return self.triplets(**kw).where(cond)

    def subgraph(self, vertex_cond: Column | str | None = None,
                 triplet_cond: Column | str | None = None, once: str | None = None) -> "Graph":
        """Vertices matching ``vertex_cond`` with the edges whose both ends match,
        then edges whose triplet matches ``triplet_cond``; vertices stay.  Edges equal
        in the column ``once`` are copies, of which one is kept."""
        v, e = self.vertices, self.edges
        if vertex_cond is not None:
            v = v.where(vertex_cond)
            keep = v.select(ID)
            from_kept = join_split_hot(e, keep, SRC, ID, "left_semi", once=once)
            e = join_split_hot(from_kept, keep, DST, ID, "left_semi", counted=e)
        if triplet_cond is not None:
            t = triplets(v, e, once=once if vertex_cond is None else None)
            e = t.where(triplet_cond).select(*e.columns)
        return Graph(v, e)

    def mask(self, other: "Graph") -> "Graph":
        """Vertices and edges also present in ``other``, with this graph's attributes."""
        v = self.vertices.join(other.vertices.select(ID), ID, "left_semi")
        e = self.edges.join(other.edges.select(SRC, DST).distinct(), [SRC, DST], "left_semi")
        return Graph(v, e)

    # ----------------------------------------------------------------- joins
    def outer_join_vertices(self, other: DataFrame, defaults: dict | None = None) -> "Graph":
        """Attach ``other`` (keyed by ``id``) to every vertex; misses take ``defaults``."""
        joined = self.vertices.join(other, ID, "left")
        for col, value in (defaults or {}).items():
            joined = joined.withColumn(col, F.coalesce(F.col(col), value if isinstance(value, Column) else F.lit(value)))
        return Graph(joined, self.edges)

    # ------------------------------------------------------------ analytics
    def in_degrees(self) -> DataFrame:
        from graphtables.operators.degrees import in_degrees
        return in_degrees(self.edges)

    def out_degrees(self) -> DataFrame:
        from graphtables.operators.degrees import out_degrees
        return out_degrees(self.edges)

    def degrees(self) -> DataFrame:
        from graphtables.operators.degrees import degrees
        return degrees(self.edges)

    def degree_profile(self, keep: list[str] | None = None) -> DataFrame:
        from graphtables.operators.degrees import degree_profile
        return degree_profile(self.vertices, self.edges, keep)

    def aggregate_messages(self, merge, to_dst: Column | None = None, to_src: Column | None = None,
                           with_triplets: bool = True) -> DataFrame:
        """Messages built from triplet columns (``src_*``, ``dst_*`` and edge
        columns) merged per receiving vertex."""
        from graphtables.operators.messages import aggregate_messages
        rows = self.triplets() if with_triplets else self.edges
        return aggregate_messages(rows, merge, to_dst=to_dst, to_src=to_src)

    def pagerank(self, tol: float = 0.001, reset: float = 0.15, **kw) -> DataFrame:
        from graphtables.operators.pagerank import pagerank
        return pagerank(self.vertices, self.edges, tol=tol, reset=reset, **kw)

    def connected_components(self, **kw) -> DataFrame:
        from graphtables.operators.components import connected_components
        return connected_components(self.vertices, self.edges, **kw)

    def triangle_count(self) -> DataFrame:
        from graphtables.operators.triangles import triangle_count
        return triangle_count(self.vertices, self.edges)

    def shortest_distances(self, source, weight: str = "weight", **kw) -> DataFrame:
        from graphtables.operators.paths import shortest_distances
        return shortest_distances(self.vertices, self.edges, source, weight=weight, **kw)

    def pregel(self, value: str, initial_msg: Column, vprog, send_msg, merge_msg, **kw) -> DataFrame:
        """Run a vertex program over ``id`` and the vertex column ``value``."""
        from graphtables.operators.paths import pregel
        return pregel(self.vertices.select(ID, value), self.edges, initial_msg, vprog, send_msg,
                      merge_msg, value=value, **kw)


def left_join_vertices(left: DataFrame, right: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Every row of ``left`` with the columns of ``right`` (both keyed by ``id``);
    misses take ``defaults``."""
    out = left.join(right, ID, "left")
    for col, value in (defaults or {}).items():
        out = out.withColumn(col, F.coalesce(F.col(col), value if isinstance(value, Column) else F.lit(value)))
    return out


def inner_join_vertices(left: DataFrame, right: DataFrame) -> DataFrame:
    """Only ids present in both per-vertex tables."""
    return left.join(right, ID, "inner")


def one_row_per_id(vertices: DataFrame) -> DataFrame:
    """One row per ``id``: the smallest attribute row, found by a map-side
    combined aggregate."""
    attrs = _attr_columns(vertices, ID)
    if not attrs or any("map<" in f.dataType.simpleString() for f in vertices.schema.fields):
        return vertices.dropDuplicates([ID])
    best = F.min(F.struct(*[F.col(a) for a in attrs])).alias("__v")
    return vertices.groupBy(ID).agg(best).select(ID, *[F.col(f"__v.{a}").alias(a) for a in attrs])


def missing_endpoints(vertices: DataFrame, edges: DataFrame, defaults: dict,
                      added_flag: str | None = None) -> DataFrame:
    """Edge endpoints that have no vertex row, shaped like ``vertices``."""
    ends = (edges.select(F.explode(F.array(F.col(SRC), F.col(DST))).alias(ID))
                 .where(F.col(ID).isNotNull())
                 .distinct()
                 .join(vertices.select(ID), ID, "left_anti"))
    cols = []
    for field in vertices.schema.fields:
        if field.name == ID:
            cols.append(F.col(ID))
        elif added_flag and field.name == added_flag:
            cols.append(F.lit(True).alias(added_flag))
        else:
            value = defaults.get(field.name)
            lit = value if isinstance(value, Column) else F.lit(value)
            cols.append(lit.cast(field.dataType).alias(field.name))
    return ends.select(*cols)


def triplets(vertices: DataFrame, edges: DataFrame, src_attrs: list[str] | None = None,
             dst_attrs: list[str] | None = None, once: str | None = None) -> DataFrame:
    """See ``Graph.triplets``.  Edges equal in the column ``once`` are copies, of which one is kept."""
    attrs = _attr_columns(vertices, ID)
    src_attrs = attrs if src_attrs is None else src_attrs
    dst_attrs = attrs if dst_attrs is None else dst_attrs
    out = edges
    if src_attrs:
        s = vertices.select(F.col(ID).alias("__s"), *[F.col(a).alias(f"src_{a}") for a in src_attrs])
        out = join_split_hot(out, s, SRC, "__s", "left", once=once)
        once = None
    if dst_attrs:
        d = vertices.select(F.col(ID).alias("__d"), *[F.col(a).alias(f"dst_{a}") for a in dst_attrs])
        out = join_split_hot(out, d, DST, "__d", "left", counted=edges, once=once)
        once = None
    return out if once is None else out.dropDuplicates([once])
