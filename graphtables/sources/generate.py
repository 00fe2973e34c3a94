"""Random graphs with log-normal out-degrees, generated as Spark jobs.

Vertex ``v`` (ids ``0 .. n-1``) draws its out-degree ``floor(exp(mu + sigma Z))``
with Z standard normal, conditioned on the degree being below ``n`` (the
same law as redrawing until it is); each of its edges goes to a uniform
target, so self-loops and repeats occur.  Every draw comes from a hash of
``(seed, vertex, draw)``, so the graph depends only on the parameters and
not on partitioning or task order.  Vertices of very high degree emit their
edges in chunks spread over tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rational approximation of the inverse standard normal distribution
# function (P. J. Acklam), relative error below 1.2e-9: numerator and
# denominator coefficients of the central and tail regions.
_A = [-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
      1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00]
_B = [-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
      6.680131188771972e+01, -1.328068155288572e+01]
_C = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
      -2.549732539343734e+00, 4.374664141464968e+00, 2.938163982698783e+00]
_D = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00, 3.754408661907416e+00]
_P_LOW = 0.02425

_TWO_53 = float(2 ** 53)


def _poly(coeffs, x: Column) -> Column:
    out = F.lit(coeffs[0])
    for c in coeffs[1:]:
        out = out * x + F.lit(c)
    return out


def inverse_normal_cdf(p: Column) -> Column:
    """Standard normal quantile of ``p`` in (0, 1), as a Column expression."""
    q_lo = F.sqrt(F.lit(-2.0) * F.log(p))
    q_hi = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - p))
    q = p - F.lit(0.5)
    r = q * q
    lo = _poly(_C, q_lo) / (_poly(_D, q_lo) * q_lo + F.lit(1.0))
    mid = _poly(_A, r) * q / (_poly(_B, r) * r + F.lit(1.0))
    hi = -_poly(_C, q_hi) / (_poly(_D, q_hi) * q_hi + F.lit(1.0))
    return F.when(p < _P_LOW, lo).when(p <= 1 - _P_LOW, mid).otherwise(hi)


def hash_uniform(seed: int, *parts: Column) -> Column:
    """A uniform draw in (0, 1) from a 64-bit hash of ``seed`` and ``parts``."""
    h = F.pmod(F.xxhash64(F.lit(seed), *parts), F.lit(2 ** 53).cast("bigint")).cast("double")
    return (h + F.lit(0.5)) / F.lit(_TWO_53)


def _normal_cdf(x: float) -> float:
    return 0.5 * (1.0 + math.erf(x / math.sqrt(2.0)))


def lognormal_graph(spark: SparkSession, n: int, mu: float = 4.0, sigma: float = 1.3, seed: int = 42,
                    chunk: int = 100_000) -> tuple[DataFrame, DataFrame]:
    """``(vertices, edges)``: vertices ``id, out_degree``; edges ``src, dst, weight`` (1.0)."""
    if n < 1:
        raise ValueError("n must be at least 1")
    # Largest Z whose degree stays below n; draw Z from the normal cut there.
    cut = _normal_cdf((math.log(n) - mu) / sigma)
    u = hash_uniform(seed, F.col("id"), F.lit(0)) * F.lit(cut)
    degree = F.floor(F.exp(F.lit(mu) + F.lit(sigma) * inverse_normal_cdf(u))).cast("bigint")
    vertices = spark.range(n).select(F.col("id"), F.least(degree, F.lit(n - 1)).alias("out_degree"))
    parts = (vertices.where(F.col("out_degree") > 0)
             .select("id", "out_degree",
                     F.explode(F.sequence(F.lit(0).cast("bigint"),
                                          F.floor((F.col("out_degree") - 1) / chunk).cast("bigint"))).alias("c"))
             .repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    k = F.explode(F.sequence(F.col("c") * chunk + 1,
                             F.least(F.col("out_degree"), (F.col("c") + 1) * chunk))).alias("k")
    edges = (parts.select("id", k)
             .select(F.col("id").alias("src"),
                     F.floor(hash_uniform(seed, F.col("id"), F.col("k")) * F.lit(n)).cast("bigint").alias("dst"),
                     F.lit(1.0).alias("weight")))
    return vertices, edges
