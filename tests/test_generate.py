"""The log-normal generator: repeatable, partition-independent, right law."""

import math

from pyspark.sql import functions as F

from graphtables.operators.paths import hop_counts
from graphtables.sources.generate import inverse_normal_cdf, lognormal_graph
from tests import models


def test_inverse_normal_cdf(spark):
    ps = [1e-6, 0.01, 0.02425, 0.3, 0.5, 0.8, 0.99, 1 - 1e-7]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r[0] for r in df.select(inverse_normal_cdf(F.col("p"))).collect()]
    for p, z in zip(ps, got):
        assert abs(0.5 * (1 + math.erf(z / math.sqrt(2))) - p) < 1e-8 * max(1.0, 1 / min(p, 1 - p)) + 1e-12


def test_generator_is_repeatable_and_bounded(spark):
    v1, e1 = lognormal_graph(spark, 300, seed=7)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        v2, e2 = lognormal_graph(spark, 300, seed=7)
        assert sorted(e1.collect()) == sorted(e2.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    degs = {r.id: r.out_degree for r in v1.collect()}
    assert all(0 <= d < 300 for d in degs.values())
    out = e1.groupBy("src").count().collect()
    assert {r.src: r["count"] for r in out} == {k: d for k, d in degs.items() if d > 0}
    assert e1.where((F.col("dst") < 0) | (F.col("dst") >= 300)).count() == 0


def test_degree_law(spark):
    v, _ = lognormal_graph(spark, 200_000, seed=3)
    logs = v.where("out_degree > 0").select(F.log(F.col("out_degree") + 0.5).alias("l")).agg(F.avg("l")).collect()[0][0]
    assert abs(logs - 4.0) < 0.1


def test_hops_on_generated_graph(spark):
    v, e = lognormal_graph(spark, 150, seed=11)
    got = {r.id: r.hops for r in hop_counts(v.select("id"), e, 0).collect()}
    want = models.hops_model(list(got), [(r.src, r.dst) for r in e.collect()], 0)
    assert got == want
