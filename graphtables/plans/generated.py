"""Jobs on generated graphs sized from the member tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphtables.operators.paths import hop_counts
from graphtables.sources import tables as T
from graphtables.sources.generate import lognormal_graph


def lognormal_shortest_distances(spark: SparkSession, data_dir: str, source: int = 0, seed: int = 42,
                                 mu: float = 4.0, sigma: float = 1.3) -> DataFrame:
    """Hop distances from ``source`` over a log-normal random graph with as many
    vertices as there are members, so the job grows with the member table.

    Returns ``id, out_degree, hops`` (+Infinity when unreachable).
    """
    n = T.read_table(spark, data_dir, "members").agg(F.countDistinct("member_id")).collect()[0][0]
    vertices, edges = lognormal_graph(spark, int(n), mu=mu, sigma=sigma, seed=seed)
    hops = hop_counts(vertices.select("id"), edges.select("src", "dst"), source)
    return vertices.join(hops, "id").select("id", "out_degree", "hops")
