"""Mix sources to target weights by Poisson replication.

Each source has a target share of the mixture and so a mean number of
repetitions per document.  A uniform number hashed from the document's id
and the seed is put through the inverse of the Poisson distribution with that
mean, which gives the document's number of copies: whole epochs and the random
remainder come from one draw, with no coordination between tasks and the same
result on every rerun.  The copies are then shuffled globally.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphtables.operators.iteration import save_table


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) from a hash of ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0 ** -53)


def poisson_distributions(means: DataFrame) -> DataFrame:
    """``source, first, sums``: ``P(count <= k)`` for k = ``first``, ``first + 1``, ... of
    each source's ``mean``, as far as either tail is above 1e-12.

    That is about 20 times the mean's root, one row for each k until the sums
    are gathered.  Logarithms of factorials are Stirling's, beyond the first few.
    """
    mean, k = F.col("mean"), F.col("k").cast("double")
    width = 10 * F.sqrt(mean) + 20
    first = F.greatest(F.lit(0), F.floor(mean - width)).cast("long")
    rows = means.select("source", "mean", first.alias("first"),
                        F.explode(F.sequence(first, F.ceil(mean + width).cast("long"))).alias("k"))
    small = F.array(*[F.lit(math.lgamma(n + 1)) for n in range(16)])
    series = 1 / (12 * k) - 1 / (360 * k ** 3) + 1 / (1260 * k ** 5)
    log_p = F.when(F.col("k") < 16, k * F.log(mean) - mean - F.get(small, F.col("k").cast("int"))).otherwise(
        k - mean + k * F.log(mean / k) - F.log(2 * math.pi * k) / 2 - series)
    p = F.when(mean > 0, F.exp(log_p)).otherwise((F.col("k") == 0).cast("double"))
    total = F.sum(p).over(Window.partitionBy("source").orderBy("k").rowsBetween(Window.unboundedPreceding, 0))
    return (rows.withColumn("total", total).groupBy("source", "first")
            .agg(F.sort_array(F.collect_list("total")).alias("sums")))


def repetition_means(docs: DataFrame, source: str = "source", text: str = "text",
                     weights: dict[str, float] | None = None, temperature: float = 0.5,
                     scale: float = 1.0) -> DataFrame:
    """``source, bytes, mean``: each source's size and mean repetitions.

    ``weights`` gives the target shares; a source it does not name gets none.
    Without it a source's share is its size to the power ``temperature``.
    The mixture is expected to have ``scale`` times the bytes of ``docs``.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("bytes"))
    if weights is None:
        weight = F.pow(F.col("bytes").cast("double"), F.lit(float(temperature)))
    else:
        named = [x for name, w in weights.items() for x in (F.lit(name), F.lit(float(w)))]
        weight = F.coalesce(F.create_map(*named)[F.coalesce("source", F.lit(""))], F.lit(0.0))
    whole = Window.partitionBy()  # one row per source
    mean = F.try_divide(F.col("weight") * F.sum("bytes").over(whole) * scale, F.sum("weight").over(whole) * F.col("bytes"))
    return sizes.withColumn("weight", weight).select("source", "bytes", F.coalesce(mean, F.lit(0.0)).alias("mean"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.5,
                scale: float = 1.0, seed: int = 0, doc_id: str = "doc_id", source: str = "source",
                text: str = "text") -> DataFrame:
    """The mixture: the columns of ``docs`` plus ``copy_no`` (1, 2, ...), in
    random order over all partitions.

    A null source is a source of its own; null and empty texts count one byte;
    repeated rows with one id get the same number of copies; an empty table
    gives an empty mixture.  A column named ``copy_no`` is replaced.
    """
    means = repetition_means(docs, source, text, weights, temperature, scale)
    means = poisson_distributions(means).select(
        F.col("source").alias("__source"), F.col("first").alias("__first"), F.col("sums").alias("__sums"))
    means, _ = save_table(means, "source-means")  # its true size lets Spark broadcast it where it is small
    drawn = _uniform(F.col(doc_id), F.lit(f"copies {seed}"))
    copies = F.col("__first") + F.size(F.filter("__sums", lambda p: p <= F.col("__drawn")))
    names = [c for c in docs.columns if c.lower() != "copy_no"]
    mixed = (docs.select(*[F.col(f"`{c}`") for c in names]).withColumn("__drawn", drawn)
             .join(means, F.col(source).eqNullSafe(F.col("__source")))
             .withColumn("__copies", copies).where("__copies > 0")
             .withColumn("copy_no", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int"))))
             .withColumn("__order", F.xxhash64(doc_id, "copy_no", F.lit(f"order {seed}"))))
    return (mixed.repartition("__order").sortWithinPartitions("__order")
            .select(*[F.col(f"`{c}`") for c in names], "copy_no"))
