"""Near-duplicate embeddings by iterative quantisation.

Vectors are centred, projected on their principal axes and rotated so that the
signs of the coordinates lose as little as possible: a balanced binary code.
Stretches of the codes index several tables; two vectors at the threshold share
an entry of at least one table with the chosen probability, and all vectors
that meet in an entry are compared in double precision.

Copies are compared once.  Groups so dense that they show in the sample are
covered by balls: any two vectors within half the threshold angle of one centre
are similar, so members of a ball are counted, not compared, and meet only the
vectors near that ball.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphtables.llm.whitening import usable_vectors
from graphtables.operators.components import component_pairs
from graphtables.operators.iteration import save_table
from graphtables.operators.skew import join_popular

BLOCK_ROWS = 2048  # at most twice as many vectors are compared at once
ITERATIONS = 30
SLACK = 1e-6  # radians: keeps rounding from moving a vector into a ball


@dataclass(frozen=True)
class Codes:
    """``projections`` give ``key_bits`` signs for each table; ``centres`` are the balls."""

    mean: np.ndarray
    projections: list[np.ndarray]
    centres: np.ndarray


def fit_rotation(projected: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """The rotation that brings the rows nearest to the corners of a cube: signs and
    the best rotation for them are found in turn."""
    rotation, _ = np.linalg.qr(rng.normal(size=(projected.shape[1],) * 2))
    for _ in range(ITERATIONS):
        corners = np.where(projected @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(projected.T @ corners)
        rotation = left @ right
    return rotation


def dense_centres(sample: np.ndarray, cosine: float, least: int, most: int = 500) -> np.ndarray:
    """Centres of groups with at least ``least`` similar vectors in the sample, densest first."""
    def neighbours(x):
        return x @ sample.T >= cosine

    counts = np.concatenate([neighbours(part).sum(1) for part in np.array_split(sample, -(-len(sample) // 512))])
    centres = []
    while len(centres) < most and counts.max() >= least:
        near = neighbours(sample[counts.argmax()])
        centre = sample[near].mean(0)
        centres.append(centre / np.linalg.norm(centre))
        counts[near] = 0
    return np.array(centres).reshape(-1, sample.shape[1])


def fit_codes(sample: np.ndarray, rows: int, cosine: float, missed: float, seed: int = 3) -> Codes:
    """Codes for ``rows`` unit vectors: keys long enough to tell them apart, and as
    many tables as leave a pair at the threshold without a common key with
    probability ``missed``."""
    rng = np.random.default_rng(seed)
    mean = sample.mean(0)
    _, _, axes = np.linalg.svd((sample - mean).T @ (sample - mean))
    bits = min(sample.shape[1], max(4, math.ceil(math.log2(rows + 1))))
    same = (1 - math.acos(cosine) / math.pi) ** bits
    tables = max(1, math.ceil(math.log(missed) / math.log1p(-same)))
    projections: list[np.ndarray] = []
    while len(projections) < tables:
        whole = axes.T @ fit_rotation((sample - mean) @ axes.T, rng)
        projections += [whole[:, i:i + bits] for i in range(0, whole.shape[1] - bits + 1, bits)]
    return Codes(mean, projections[:tables], dense_centres(sample, cosine, least=max(16, len(sample) // 500)))


def _matrix(column: pa.Array, dtype=np.float64) -> np.ndarray:
    return np.asarray(column.flatten()).astype(dtype, copy=False).reshape(len(column), -1)


def _encode(distinct: DataFrame, codes: Codes, cosine: float) -> DataFrame:
    """``u, copies, vector, keys, ball, near``: unit vectors with their key in each
    table, the ball they lie in, and other balls that may hold similar vectors."""
    shared = distinct.sparkSession.sparkContext.broadcast(codes)
    angle = math.acos(cosine)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = shared.value
        for whole in batches:
            for start in range(0, len(whole), BLOCK_ROWS):
                batch = whole.slice(start, BLOCK_ROWS)
                vectors = _matrix(batch.column("vector"))
                signs = [(vectors - found.mean) @ p >= 0 for p in found.projections]
                keys = np.stack([s @ (1 << np.arange(s.shape[1], dtype=np.int64)) for s in signs], 1)
                ball, near = [None] * len(vectors), [[] for _ in vectors]
                if len(found.centres):
                    to_centre = vectors @ found.centres.T
                    best = to_centre.argmax(1)
                    inside = to_centre[np.arange(len(best)), best] >= math.cos(angle / 2 - SLACK)
                    ball = [int(b) if i else None for b, i in zip(best, inside)]
                    # Two balls meet in the lower numbered one only.
                    for row, centre in zip(*np.nonzero(to_centre >= math.cos(min(math.pi, 1.5 * angle + SLACK)))):
                        if ball[row] is None or centre < ball[row]:
                            near[row].append(int(centre))
                yield pa.record_batch([batch.column("u"), batch.column("copies"), batch.column("vector"),
                                       pa.array(list(keys), pa.list_(pa.int64())), pa.array(ball, pa.int64()),
                                       pa.array(near, pa.list_(pa.int64()))],
                                      names=["u", "copies", "vector", "keys", "ball", "near"])

    return distinct.select("u", "copies", "vector").mapInArrow(
        encode, "u long, copies long, vector array<double>, keys array<long>, ball long, near array<long>")


def _meetings(encoded: DataFrame) -> DataFrame:
    """The vectors under each key they are to be compared in: ``tab`` and ``key``, where
    -1 stands for balls, whose members (``side`` 1) meet the vectors near them (2).
    A key with many vectors is cut into blocks, and each pair of blocks meets."""
    columns = ["u", "copies", "vector", "keys"]
    guests = encoded.select(*columns, F.lit(-1).alias("tab"), F.explode("near").alias("key"), F.lit(2).alias("side"))
    visited = [r["key"] for r in guests.select("key").distinct().collect()]  # balls: a few hundred at most
    members = encoded.where(F.col("ball").isin(visited)).select(
        *columns, F.lit(-1).alias("tab"), F.col("ball").alias("key"), F.lit(1).alias("side"))
    rest = encoded.where("ball IS NULL").select(*columns, F.posexplode("keys").alias("tab", "key"), F.lit(0).alias("side"))
    rows = rest.unionByName(guests).unionByName(members)
    large = (rows.groupBy("tab", "key").count().where(F.col("count") > BLOCK_ROWS)
             .select("tab", "key", F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks")))
    rows = (rows.join(large, ["tab", "key"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
            .withColumn("block", F.pmod(F.xxhash64("u"), "blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    rows = rows.select(*columns, "tab", "key", "side", "block", other)
    return rows.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")


def _spanning(linked: np.ndarray, u: np.ndarray) -> np.ndarray:
    """The smallest ``u`` that each row reaches through ``linked``."""
    label = u.copy()
    open_ = linked.any(1)
    while open_.any():
        group = np.zeros(len(u), bool)
        fresh = np.array([open_.argmax()])
        while len(fresh):
            group[fresh] = True
            fresh = np.flatnonzero(linked[fresh].any(0) & ~group)
        label[group] = u[group].min()
        open_ &= ~group
    return label


def _compare(meetings: DataFrame, cosine: float) -> DataFrame:
    """``u, links, least``: similar vectors found at one meeting, copies counted, and
    the smallest vector reached there."""
    place = ["tab", "key", "low", "high"]

    def links(tab, cross, side, block, copies, keys, vectors):
        linked = vectors @ vectors.T >= cosine
        np.fill_diagonal(linked, False)
        if cross:
            linked &= block[:, None] != block
        if tab < 0:
            linked &= side[:, None] != side
        for earlier in range(tab):  # pairs that already met
            linked &= keys[:, earlier, None] != keys[:, earlier]
        return linked

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in _then_none(batches):
            parts = [p for p in (held, batch and pa.Table.from_batches([batch])) if p is not None]
            if not parts:
                return
            rows = pa.concat_tables(parts).combine_chunks()
            at = np.stack([np.asarray(rows[c]).astype(np.int64) for c in place], 1)
            starts = np.r_[0, np.flatnonzero((at[1:] != at[:-1]).any(1)) + 1, len(at)]
            ready = len(starts) - (1 if batch is None else 2)
            held = rows.slice(starts[ready])
            found = [(np.zeros(0, np.int64),) * 3]
            several = [i for i in range(ready) if starts[i + 1] - starts[i] > 1]
            if several:
                plain = {c: np.asarray(rows[c]) for c in ("u", "side", "block", "copies")}
                keys, vectors = _matrix(rows["keys"].chunk(0), np.int64), _matrix(rows["vector"].chunk(0))
            for i in several:
                s = slice(starts[i], starts[i + 1])
                tab, _, low, high = at[starts[i]]
                linked = links(tab, low != high, plain["side"][s], plain["block"][s], plain["copies"][s], keys[s], vectors[s])
                some = np.flatnonzero(linked.any(1))
                if len(some):
                    linked, u = linked[np.ix_(some, some)], plain["u"][s][some]
                    found.append((u, linked @ plain["copies"][s][some], _spanning(linked, u)))
            yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found)], names=["u", "links", "least"])

    spread = meetings.repartition(*place).sortWithinPartitions(*place)
    return spread.mapInArrow(compare, "u long, links long, least long")


def _then_none(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from (b for b in batches if len(b))
    yield None


def link_similar_vectors(vectors: DataFrame, cosine: float = 0.95, vec_id: str = "vec_id", vector: str = "embedding",
                         missed: float = 0.02, sample: int = 8000) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Two vectors link when their cosine is ``cosine`` (above 0) or more; copies and
    multiples link too.  ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id reachable by links, itself included, and
    ``kept`` marks the rows that bear it.  No pair below the threshold is linked; of
    the pairs right at it a share of about ``missed`` may be overlooked, far fewer of
    closer ones, and none inside or next to a dense group.

    The codes are fitted on at most ``sample`` distinct vectors, those with the
    smallest hashes; all vectors are indexed.  Null, empty and zero vectors and those
    with null or non-finite entries link with nothing.  Shorter vectors count as
    ending in zeros.  Rows that share an id, or have none, are rows of their own;
    a group of rows without ids has a null ``component_id``.  Other columns are
    ignored; an empty table gives no rows.
    """
    usable = usable_vectors(vectors, vec_id, vector)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    usable = usable.where(length > 0)
    width = usable.agg(F.max(F.size("vector"))).first()[0]
    lonely = F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
    every = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    if width is None:
        return every.select("vec_id", *lonely)
    known = F.forall("vector", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    links_nothing = ~F.coalesce(F.col("vector").isNotNull() & known & (length > 0), F.lit(False))
    padded = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    rows = usable.withColumn("vector", padded)
    distinct = rows.groupBy("vector").agg(F.min("vec_id").alias("least_id"), F.count(F.lit(1)).alias("copies"))
    distinct, _ = save_table(distinct.withColumn("u", F.monotonically_increasing_id()), "distinct-vectors")
    units = distinct.withColumn("length", length).withColumn(
        "vector", F.zip_with("vector", F.array_repeat("length", width), lambda x, n: x / n))

    picked = units.orderBy(F.xxhash64("vector")).limit(sample).select("vector").toArrow()["vector"].combine_chunks()
    codes = fit_codes(_matrix(picked), distinct.count(), cosine, missed)
    encoded, _ = save_table(_encode(units, codes, cosine), "vector-codes")
    found, _ = save_table(_compare(_meetings(encoded), cosine), "vector-links")

    balls = encoded.where("ball IS NOT NULL").groupBy("ball").agg(F.sum("copies").alias("inside"), F.min("u").alias("least"))
    balls = encoded.select("u", "copies", "ball").join(F.broadcast(balls), "ball")
    edges = found.select("u", "least").unionByName(balls.select("u", "least"))
    joined = component_pairs(edges.select(F.col("u").alias("src"), F.col("least").alias("dst")))
    counts = found.select("u", "links").unionByName(balls.select("u", (F.col("inside") - F.col("copies")).alias("links")))
    counts = counts.groupBy("u").agg(F.sum("links").alias("links"))

    placed = (distinct.join(counts, "u", "left").join(joined.select(F.col("x").alias("u"), "y"), "u", "left")
              .select("vector", "copies", "least_id", F.coalesce("y", "u").alias("component"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    names = placed.groupBy("component").agg(F.min("least_id").alias("component_id"), F.count(F.lit(1)).alias("uses"))
    placed = join_popular(placed, names, "component", "uses")
    result = join_popular(rows, placed.select("vector", "n_links", "component_id", "copies"), "vector", "copies")
    kept = F.coalesce(F.col("vec_id") == F.col("component_id"), F.col("component_id").isNull())
    return result.select("vec_id", "n_links", "component_id", kept.alias("kept")).unionByName(
        every.where(links_nothing).select("vec_id", *lonely))
