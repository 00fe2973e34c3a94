"""Vertex-centric propagation: a general Pregel loop and shortest distances.

Both move only the frontier each round: the vertices whose value changed (or
that received a message) are joined to the edge table partitioned by source,
the messages are merged per destination with a built-in aggregate, and the
state is rewritten.  Each run fails with ``NotConvergedError`` instead of
returning values that are still changing when it reaches ``max_iter``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphtables.operators.iteration import NotConvergedError, RoundState, delete_path, save_table
from graphtables.operators.skew import EdgeIndex, busy_keys, is_large, join_split_hot

ID, SRC, DST = "id", "src", "dst"
INF = float("inf")


def pregel(vertices: DataFrame, edges: DataFrame, initial_msg: Column,
           vprog: Callable[[Column, Column], Column],
           send_msg: Callable[[Column, Column, Column], Column] | None,
           merge_msg: Callable[[Column], Column],
           max_iter: int = 1000, value: str = "value",
           state_dir: str | None = None,
           send_back: Callable[[Column, Column, Column], Column] | None = None,
           active: str = "either",
           accept: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """Run a user's vertex program to a fixed point.

    ``vertices`` has ``id`` and a ``value`` column; ``edges`` has ``src``, ``dst``
    and any attributes.  ``vprog(value, msg)`` gives a vertex's new value; it
    runs once on every vertex with ``initial_msg`` and afterwards on vertices
    that received messages.

    ``send_msg(src, edge, dst)`` gets three struct columns (each endpoint's ``id``
    and ``value``, and the edge's columns) and returns the message for ``dst``, or
    NULL to send nothing; ``send_back``, called alike, returns the one for ``src``.
    Both run on the edges of vertices that received a message in the previous
    round (of all vertices before the first): edges with such a vertex at
    ``either`` end, or only at their source (``out``) or destination (``in``) when
    ``active`` says that no other edge can have anything new to send.

    Often a message depends on its sender alone, and only its receiver can tell
    whether it is news.  Such a program gives ``accept(value, msg)``: a merged message
    for which it does not hold is dropped on arrival.  An endpoint that just received
    one then sends along its edges without seeing the other end, whose struct has
    only the ``id``; nothing moves but merged messages.

    ``merge_msg`` is an aggregate over the message column, such as ``F.min``; it
    must be commutative and associative.  A program that still sends after
    ``max_iter`` rounds raises ``NotConvergedError``.  With the ``state_dir`` of a
    stopped run of the same program on the same graph, the run resumes after its
    last round.  Returns ``id, value``.
    """
    if active not in ("either", "out", "in"):
        raise ValueError(f"active must be 'either', 'out' or 'in', not {active!r}")
    spark = edges.sparkSession
    watch = {"active": F.count_if(F.col("__active"))}
    edge_cols = [c for c in edges.columns if c not in (SRC, DST)]
    saved_edges, saved = save_table(edges, "pregel-edges")
    rounds = RoundState(spark, "pregel", state_dir, bucket_by=ID if is_large(saved_edges) else None)
    first = vertices.select(ID, vprog(F.col(value), initial_msg).alias(value), F.lit(True).alias("__active"))
    n, state = rounds.begin(first, watch, {"vertices": vertices.select(ID, value), "edges": saved_edges}, active=active)
    # Rows are dealt by an end when edges are looked up by it, or when its value must be fetched.
    hot_src = busy_keys(saved_edges, SRC) if accept is None or active != "in" else []
    hot_dst = busy_keys(saved_edges, DST) if accept is None or active != "out" else []
    by_src = EdgeIndex(saved_edges, SRC, hot_src) if active != "in" else None
    by_dst = EdgeIndex(saved_edges, DST, hot_dst) if active != "out" else None

    def reached(received: DataFrame) -> DataFrame:
        """Edges to look at, with both endpoints' values ``__sv`` and ``__dv``."""
        ends = state.select(F.col(ID).alias("__end"), F.col(value).alias("__v"), F.col("__active").alias("__got"))
        parts = []
        if active != "in":
            out = join_split_hot(by_src.join(received.withColumnRenamed("__v", "__sv"), ID),
                                 ends.withColumnRenamed("__v", "__dv"), DST, "__end", hot=hot_dst)
            parts.append(out)
        if active == "in" or (active == "either" and n > 0):  # at first all sources are active
            back = join_split_hot(by_dst.join(received.withColumnRenamed("__v", "__dv"), ID),
                                  ends.withColumnRenamed("__v", "__sv"), SRC, "__end", hot=hot_src)
            parts.append(back.where(~F.col("__got")) if parts else back)
        columns = [*saved_edges.columns, "__sv", "__dv"]
        return reduce(DataFrame.unionByName, [p.select(*columns) for p in parts])

    def offered(received: DataFrame) -> DataFrame:
        """``__to, __m``: what the senders' own values say, before it is merged."""
        parts = []
        for index, end, other, send in ((by_src, SRC, DST, send_msg), (by_dst, DST, SRC, send_back)):
            if index is not None and send is not None:
                near, far = F.struct(F.col(end).alias(ID), F.col("__v").alias(value)), F.struct(F.col(other).alias(ID))
                e = F.struct(F.col(SRC), F.col(DST), *[F.col(c) for c in edge_cols])
                message = send(near, e, far) if end == SRC else send(far, e, near)
                parts.append(index.join(received, ID).select(F.col(other).alias("__to"), message.alias("__m")))
        return reduce(DataFrame.unionByName, parts)

    while rounds.metrics["active"]:
        if n >= max_iter:
            raise NotConvergedError(f"Pregel still sending messages after {max_iter} rounds")
        received = state.where("__active").select(ID, F.col(value).alias("__v"))
        if accept is None:
            edge = reached(received)
            s = F.struct(F.col(SRC).alias(ID), F.col("__sv").alias(value))
            d = F.struct(F.col(DST).alias(ID), F.col("__dv").alias(value))
            e = F.struct(F.col(SRC), F.col(DST), *[F.col(c) for c in edge_cols])
            sent = [F.struct(F.col(to).alias("__to"), send(s, e, d).alias("__m"))
                    for to, send in ((DST, send_msg), (SRC, send_back)) if send is not None]
            msgs = edge.select(F.explode(F.array(*sent)).alias("__sent")).select("__sent.*")
        else:
            msgs = offered(received)
        msgs = msgs.where(F.col("__m").isNotNull()).groupBy("__to").agg(merge_msg(F.col("__m")).alias("__m"))
        news = F.col("__m").isNotNull()
        if accept is not None:
            news = F.coalesce(news & accept(F.col(value), F.col("__m")), F.lit(False))
        nxt = (state.join(msgs, state[ID] == msgs["__to"], "left")
               .select(ID, F.when(news, vprog(F.col(value), F.col("__m"))).otherwise(F.col(value)).alias(value),
                       news.alias("__active")))
        n += 1
        state = rounds.save(n, nxt, watch)
    rounds.cleanup()
    for index in (by_src, by_dst):
        if index is not None:
            index.cleanup()
    delete_path(spark, saved)
    return state.select(ID, value)


def hop_counts(vertices: DataFrame, edges: DataFrame, source, max_iter: int | None = None,
               state_dir: str | None = None) -> DataFrame:
    """``id, hops``: fewest directed edges from ``source``; +Infinity when unreachable.

    Written as a vertex program for ``pregel``: the source holds 0, each edge
    offers its source's value plus one, and a vertex accepts the least offer
    when that improves its own value.  Without ``max_iter`` there may be as many
    rounds as vertices, which is enough for any path.
    """
    if max_iter is None:
        max_iter = vertices.count()
    start = vertices.select(ID, F.when(F.col(ID) == F.lit(source), F.lit(0.0))
                            .otherwise(F.lit(INF)).alias("hops"))
    result = pregel(
        start, edges.select(SRC, DST),
        initial_msg=F.lit(INF),
        vprog=lambda v, m: F.least(v, m),
        send_msg=lambda s, e, d: F.when(s["hops"] < INF, s["hops"] + 1.0),
        merge_msg=F.min, max_iter=max_iter, value="hops", state_dir=state_dir, active="out",
        accept=lambda v, m: m < v)
    return result


def mutual_reach(vertices: DataFrame, edges: DataFrame, source, max_iter: int | None = None,
                 state_dir: str | None = None) -> DataFrame:
    """``id, hops_from, hops_to``: fewest directed edges from ``source`` to each vertex,
    and from it back to ``source``; +Infinity where no path exists.

    One vertex program sends both ways: an edge offers its destination the
    source's ``hops_from`` plus one, and its source the destination's ``hops_to``
    plus one.  Without ``max_iter`` there may be as many rounds as vertices.
    """
    if max_iter is None:
        max_iter = vertices.count()

    def pair(hops_from, hops_to):
        return F.struct(hops_from.alias("hops_from"), hops_to.alias("hops_to"))

    far = F.lit(INF)
    start = F.when(F.col(ID) == F.lit(source), 0.0).otherwise(far)
    result = pregel(
        vertices.select(ID, pair(start, start).alias("hops")), edges.select(SRC, DST),
        initial_msg=pair(far, far),
        vprog=lambda v, m: pair(F.least(v["hops_from"], m["hops_from"]), F.least(v["hops_to"], m["hops_to"])),
        send_msg=lambda s, e, d: F.when(s["hops"]["hops_from"] < INF, pair(s["hops"]["hops_from"] + 1, far)),
        send_back=lambda s, e, d: F.when(d["hops"]["hops_to"] < INF, pair(far, d["hops"]["hops_to"] + 1)),
        merge_msg=lambda m: pair(F.min(m["hops_from"]), F.min(m["hops_to"])),
        accept=lambda v, m: (m["hops_from"] < v["hops_from"]) | (m["hops_to"] < v["hops_to"]),
        max_iter=max_iter, value="hops", state_dir=state_dir)
    return result.select(ID, "hops.hops_from", "hops.hops_to")


def shortest_distances(vertices: DataFrame, edges: DataFrame, source, weight: str = "weight",
                       max_iter: int | None = None, state_dir: str | None = None) -> DataFrame:
    """``id, distance``: least total ``weight`` of a directed path from ``source``.

    Edges with NULL weight cannot be travelled.  Unreachable vertices (all of
    them when ``source`` is not a vertex) get +Infinity.  Only vertices whose
    distance dropped in a round send in the next one, so a round costs the
    frontier's out-edges.  Negative weights are allowed.  Without ``max_iter`` there
    may be as many rounds as vertices: more are needed only when a reachable
    negative cycle keeps improving distances, which ends in ``NotConvergedError``.
    """
    if max_iter is None:
        max_iter = vertices.count()
    spark = edges.sparkSession
    e = (edges.where(F.col(weight).isNotNull())
         .select(SRC, DST, F.col(weight).cast("double").alias("__w")))
    saved_edges, saved = save_table(e, "distance-edges")
    index = EdgeIndex.build(saved_edges, SRC)
    rounds = RoundState(spark, "distances", state_dir, bucket_by=ID if is_large(saved_edges) else None)
    is_src = F.col(ID) == F.lit(source)
    watch = {"changed": F.count_if(F.col("__changed"))}
    first = vertices.select(ID, F.when(is_src, F.lit(0.0)).otherwise(F.lit(INF)).alias("distance"),
                            is_src.alias("__changed"))
    n, state = rounds.begin(first, watch, {"vertices": vertices.select(ID), "edges": saved_edges}, source=str(source))
    while rounds.metrics["changed"]:
        frontier = state.where("__changed").select(ID, F.col("distance").alias("__sd"))
        if n >= max_iter:
            raise NotConvergedError(
                f"distances still improving after {max_iter} rounds (negative cycle?)")
        offers = (index.join(frontier, ID)
                  .groupBy(F.col(DST).alias("__to"))
                  .agg(F.min(F.col("__sd") + F.col("__w")).alias("__o")))
        better = F.col("__o").isNotNull() & (F.col("__o") < F.col("distance"))
        nxt = (state.join(offers, state[ID] == offers["__to"], "left")
               .select(ID, F.when(better, F.col("__o")).otherwise(F.col("distance")).alias("distance"),
                       better.alias("__changed")))
        n += 1
        state = rounds.save(n, nxt, watch)
    rounds.cleanup()
    index.cleanup()
    delete_path(spark, saved)
    return state.select(ID, "distance")


def linked_pairs(pairs: DataFrame, edges: DataFrame, max_iter: int | None = None) -> DataFrame:
    """The distinct ``src, dst`` of ``pairs`` that a path of one or more edges leads along.

    One search runs from all sources at once and holds ``start, at`` for what each
    has reached, so its state is as large as what lies behind the asked sources,
    not the closure of the graph.  Pairs whose source has no edge out or whose
    destination has none in are settled before it.  Ids may be of any type;
    cycles are allowed; ``max_iter`` defaults to the number of edges.
    """
    spark = edges.sparkSession
    edges, saved = save_table(edges.select(SRC, DST).distinct(), "path-edges")
    asked = (pairs.select(SRC, DST).distinct().join(edges.select(SRC), SRC, "left_semi")
             .join(edges.select(DST), DST, "left_semi").select(SRC, DST))
    asked, asked_at = save_table(asked, "asked-pairs")
    limit = edges.count() if max_iter is None else max_iter
    rounds = RoundState(spark, "reached-from")
    steps = edges.select(F.col(SRC).alias("at"), F.col(DST).alias("next"))

    def watch(n: int) -> dict[str, Column]:
        return {"new": F.count_if(F.col("round") == n)}

    first = edges.join(asked.select(SRC).distinct(), SRC, "left_semi")
    state = rounds.save(0, first.select(F.col(SRC).alias("start"), F.col(DST).alias("at"), F.lit(0).alias("round")), watch(0))
    n = 0
    while rounds.metrics["new"]:
        if n >= limit:
            raise NotConvergedError(f"still reaching further vertices after {limit} rounds")
        further = state.where(F.col("round") == n).join(steps, "at").select("start", F.col("next").alias("at"), F.lit(n + 1).alias("round"))
        n += 1
        state = rounds.save(n, state.unionByName(further).groupBy("start", "at").agg(F.min("round").alias("round")), watch(n))
    found, _ = save_table(asked.join(state.select(F.col("start").alias(SRC), F.col("at").alias(DST)), [SRC, DST], "left_semi"), "linked-pairs")
    for place in (saved, asked_at, rounds.state_dir):
        delete_path(spark, place)
    return found
