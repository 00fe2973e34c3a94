"""PageRank by delta propagation, to a tolerance, with resumable rounds.

Every vertex starts with ``rank = delta = reset``.  In each round a vertex
whose delta exceeds ``tol`` and that has out-edges sends ``delta / out_degree``
along each out-edge (parallel edges each count; a self-loop sends to itself).
A vertex that receives messages takes ``delta = (1 - reset) * sum`` and adds it
to its rank; every other vertex gets delta 0.  The run stops when a round
would send nothing.  Ranks are not rescaled unless asked, so a vertex without
in-edges keeps exactly ``reset``.

Per round only messages move: the edge table was partitioned by source once (hot
sources broadcast, see ``EdgeIndex``) and the state by id, and the per-destination
sums are combined map-side before the shuffle to the new state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphtables.operators.degrees import out_degrees
from graphtables.operators.iteration import NotConvergedError, RoundState, delete_path, save_table
from graphtables.operators.skew import DEFAULT_HOT_MIN_ROWS, DEFAULT_HOT_SHARE, EdgeIndex, hot_keys, is_large

ID, SRC, DST = "id", "src", "dst"


def pagerank(vertices: DataFrame, edges: DataFrame, tol: float = 0.001, reset: float = 0.15,
             max_iter: int = 500, state_dir: str | None = None, rescale: bool = False,
             hot_share: float = DEFAULT_HOT_SHARE,
             hot_min_rows: int = DEFAULT_HOT_MIN_ROWS, bucket_state: bool | None = None,
             stop_after: int | None = None) -> DataFrame:
    """``id, rank`` for every row of ``vertices`` (column ``id``).

    With ``bucket_state`` each round's state is kept as a table bucketed by id,
    so rounds shuffle nothing but messages.  By default that is done for large
    graphs; for small ones adaptive execution broadcasts the frontiers.

    Edges whose endpoints are not vertices should not be passed in.  With
    ``state_dir`` pointing at the folder of a stopped run, the run resumes after
    its last complete round; a folder saved for other inputs, another tolerance
    or reset raises ``ForeignStateError``.  ``stop_after`` ends the run after that
    round, counted from the first run's start, with the ranks reached by then; the
    rounds saved so far stay, so a later call can go on.  Raises ``NotConvergedError`` when
    messages still flow after ``max_iter`` rounds.
    """
    spark = edges.sparkSession
    # Read by the out-degrees and by the edge index: computed once.
    e, saved = save_table(edges.select(SRC, DST), "pagerank-edges")
    od = out_degrees(e)
    bucket_state = is_large(e) if bucket_state is None else bucket_state
    rounds = RoundState(spark, "pagerank", state_dir, bucket_by=ID if bucket_state else None)
    is_active = (F.col("delta") > tol) & (F.col("out_degree") > 0)
    watch = {"active": F.count_if(is_active)}
    initial = (vertices.select(ID).join(od, ID, "left")
               .select(ID, F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
                       F.lit(reset).cast("double").alias("rank"),
                       F.lit(reset).cast("double").alias("delta")))
    n, state = rounds.begin(initial, watch, {"vertices": vertices.select(ID), "edges": e}, tol=tol, reset=reset)

    total = state.agg(F.sum("out_degree")).collect()[0][0] or 0
    hot = hot_keys(state, ID, "out_degree", total, hot_share, hot_min_rows)
    index = EdgeIndex(e, SRC, hot)

    while rounds.metrics["active"] and (stop_after is None or n < stop_after):
        active = state.where(is_active).select(ID, (F.col("delta") / F.col("out_degree")).alias("msg"))
        if n >= max_iter:
            raise NotConvergedError(f"PageRank still sending after {max_iter} rounds (tol={tol})")
        sums = (index.join(active, ID).groupBy(F.col(DST).alias("__to"))
                .agg(F.sum("msg").alias("__in")))
        nxt = (state.join(sums, state[ID] == sums["__to"], "left")
               .select(ID, "out_degree",
                       F.when(F.col("__in").isNotNull(), (1.0 - reset) * F.col("__in"))
                        .otherwise(F.lit(0.0)).alias("__d"), "rank")
               .select(ID, "out_degree", (F.col("rank") + F.col("__d")).alias("rank"), F.col("__d").alias("delta"))
               # What will not be sent need not be kept.
               .withColumn("delta", F.when(is_active, F.col("delta")).otherwise(0.0)))
        n += 1
        state = rounds.save(n, nxt, watch)
    rounds.cleanup()
    index.cleanup()
    delete_path(spark, saved)
    ranks = state.select(ID, "rank")
    if rescale:
        stats = ranks.agg(F.count(F.lit(1)), F.sum("rank")).collect()[0]
        if stats[1]:
            ranks = ranks.select(ID, (F.col("rank") * F.lit(stats[0] / stats[1])).alias("rank"))
    return ranks


def top_k(df: DataFrame, score: str, k: int, key: str = ID, digits: int = 10) -> DataFrame:
    """The ``k`` rows with the highest ``score``, ties by smaller ``key``.

    Scores are compared after rounding to ``digits`` places so that values
    equal up to floating-point summation order tie and fall back to the key.
    The plan is a take-ordered top-k: each task keeps ``k`` rows.
    """
    return df.orderBy(F.desc(F.round(F.col(score), digits)), F.asc(key)).limit(k)
