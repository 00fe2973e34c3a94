"""Whitening of embeddings with distributed block matrices.

The rows, numbered and centred, become an MLlib ``BlockMatrix``.  Its transpose
times itself is the scatter matrix, which is as small as the vectors are wide
and is decomposed on the driver; the blocks times the whitening matrix are the
projected rows.  Rows are centred before anything is multiplied, so a large
common offset costs no precision.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphtables.operators.iteration import save_table

BLOCK_ENTRIES = 1 << 18  # 2 MB of doubles
BLOCKS_PER_SPLIT = 16


@dataclass(frozen=True)
class Whitening:
    """What was fitted: ``rows`` vectors with the given ``sums`` per dimension,
    the covariance's eigenvalues (falling, one per kept component), each one's
    share of the total variance, and how far the covariance of the whitened
    rows is from the identity at most (None without a component that varies)."""

    rows: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float | None


def usable_vectors(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``vec_id, vector`` (doubles) without null vectors, empty ones and those
    that hold null or non-finite entries."""
    finite = F.forall("vector", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return (vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
            .where(F.col("vector").isNotNull() & (F.size("vector") > 0) & finite))


def _numbered(rows: DataFrame) -> DataFrame:
    """The saved ``rows`` with a gapless ``row`` from 0: places within each written
    part plus the sizes of the parts before it."""
    saved, _ = save_table(rows.withColumn("place", F.monotonically_increasing_id()), "vectors")
    saved = saved.withColumn("part", F.shiftright("place", 33))
    sizes = saved.groupBy("part").count().orderBy("part").collect()  # one row per writing task
    starts = np.concatenate([[0], np.cumsum([r["count"] for r in sizes], dtype=np.int64)])
    parts = saved.sparkSession.createDataFrame(
        [(r["part"], int(start)) for r, start in zip(sizes, starts)], "part long, start long")
    first = F.shiftleft(F.col("part"), 33)
    return (saved.join(F.broadcast(parts), "part")
            .select((F.col("start") + F.col("place") - first).alias("row"), "vec_id", "vector"))


def _scatter(rows: BlockMatrix, blocks: int) -> np.ndarray:
    """``rows`` transposed times ``rows``.  The long side is cut into splits, so
    that no task multiplies more than a few blocks."""
    splits = -(-blocks // BLOCKS_PER_SPLIT)
    turned = rows.transpose()
    product = turned._java_matrix_wrapper.call("multiply", rows._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, rows.colsPerBlock, rows.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
           components: int = 32) -> tuple[DataFrame, Whitening]:
    """Project vectors on the directions of largest variance, each scaled to variance 1.

    Returns ``vec_id, vector, whitened`` for every usable row and the fitted
    ``Whitening``.  ``whitened`` has one entry per component, at most
    ``components`` and at most one per dimension; a component along which the
    vectors do not vary is null.  Covariances divide by the number of rows.

    Null vectors, empty ones and those with null or non-finite entries are left
    out.  So are, where lengths differ, vectors not of the commonest length (the
    longer of equally common ones).  Repeated rows count and stay, null ids too;
    other columns are not returned.  An empty table gives no rows.
    """
    usable = usable_vectors(vectors, vec_id, vector)
    rows = _numbered(usable)
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).limit(2).collect()
    if not lengths:
        nothing = np.zeros(0)
        return rows.select("vec_id", "vector", F.col("vector").alias("whitened")), Whitening(0, nothing, nothing, nothing, None)
    if len(lengths) > 1:
        rows = _numbered(rows.where(F.size("vector") == lengths[0]["length"]).drop("row"))
    width, count = lengths[0]["length"], lengths[0]["count"]

    totals = rows.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()
    sums = np.array([r["total"] for r in totals])
    means = F.array(*[F.lit(float(m)) for m in sums / count])
    centred = rows.select(F.col("row").alias("index"),
                          array_to_vector(F.zip_with("vector", means, lambda x, m: x - m)).alias("vector"))
    block_rows = max(1, BLOCK_ENTRIES // width)
    blocks = -(-count // block_rows)
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), count, width)
    matrix = matrix.toBlockMatrix(block_rows, width)

    values, directions = np.linalg.eigh(_scatter(matrix, blocks) / count)
    values, directions = np.maximum(values[::-1], 0), directions[:, ::-1]
    total = values.sum()
    values, directions = values[:components], directions[:, :components]
    varies = values > 1e-12 * max(values[0], np.finfo(float).tiny)
    scaled = np.where(varies, directions / np.sqrt(np.where(varies, values, 1)), 0)
    kept = scaled.shape[1]
    weights = vectors.sparkSession.sparkContext.parallelize([((0, 0), DenseMatrix(width, kept, scaled.ravel("F")))], 1)
    projected = matrix.multiply(BlockMatrix(weights, width, kept))

    error = None
    if varies.any():
        covariance = _scatter(projected, blocks) / count
        error = float(np.abs(covariance - np.eye(kept))[np.ix_(varies, varies)].max())
    indexed = projected.toIndexedRowMatrix()
    found = callMLlibFunc("getIndexedRows", indexed._java_matrix_wrapper._java_model)
    known = F.array(*[F.lit(bool(v)) for v in varies])
    whitened = F.zip_with(vector_to_array("projected"), known, lambda x, v: F.when(v, x))
    result = (rows.join(found.select(F.col("index").alias("row"), F.col("vector").alias("projected")), "row")
              .select("vec_id", "vector", whitened.alias("whitened")))
    explained = values / total if total else np.full(kept, np.nan)
    return result, Whitening(count, sums, values, explained, error)
