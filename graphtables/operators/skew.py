"""Edge tables prepared for repeated frontier joins, with hot keys split off.

Iterative jobs join a small, changing frontier (vertex id plus payload) to a
large, fixed edge table once per round.  The edge table is hash-partitioned
on its join key once and kept in the checkpoint folder, so later rounds
shuffle only the frontier.  A key that owns a large share of all edges (one
member may be the source of a tenth of them) would make one partition, and so
one task, as big as that share; such keys are found once from their counts,
their edges are kept apart, and their frontier rows (at most ``1 / hot_share``
of them, a bound fixed by the threshold) are broadcast to those edges instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphtables.config import fresh_state_dir
from graphtables.operators.iteration import BucketedTables, delete_path, save_table

DEFAULT_HOT_SHARE = 0.002
DEFAULT_HOT_MIN_ROWS = 200_000
# Below this estimated size a whole table fits one task, so no key can be hot.
DEFAULT_SKEW_MIN_BYTES = 256 * 1024 * 1024
SALTS = 64  # tasks that share the rows of a hot key in a join
# Tables of so many edges are kept partitioned between the rounds of a job.
DEFAULT_BUCKET_FROM = 3_000_000


def hot_keys(counts: DataFrame, key: str, count_col: str, total: int,
             hot_share: float = DEFAULT_HOT_SHARE,
             hot_min_rows: int = DEFAULT_HOT_MIN_ROWS) -> list:
    """Keys whose count is at least ``max(hot_min_rows, hot_share * total)``.

    At most ``1 / hot_share`` keys can pass, whatever the data, so the list is
    safe to bring to the driver and to broadcast.
    """
    threshold = max(int(hot_min_rows), int(hot_share * total), 1)
    rows = counts.where(F.col(count_col) >= threshold).select(key).collect()
    return [r[0] for r in rows]


def busy_keys(rows: DataFrame, key: str, hot_share: float = DEFAULT_HOT_SHARE,
              hot_min_rows: int = DEFAULT_HOT_MIN_ROWS) -> list:
    """The ``hot_keys`` of a table, from one count of its rows by ``key``."""
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    total = rows.count()
    if total < hot_min_rows:
        return []
    return hot_keys(counts, key, "__n", total, hot_share, hot_min_rows)


def input_bytes(df: DataFrame) -> int:
    """Total size of the inputs ``df`` reads: the optimiser's figures for its
    leaf relations (file sizes for tables).  Joins with one row per key and
    projections cannot make a table larger than a small multiple of this,
    while the optimiser's estimate for the whole plan multiplies join sides."""
    try:
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        return sum(int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size()))
    except Exception:
        return 1 << 62


SKEW_CONF = "graphtables.skew."


def _setting(df: DataFrame, name: str, default, cast):
    value = df.sparkSession.conf.get(SKEW_CONF + name, None)
    return cast(value) if value is not None else default


def is_large(edges: DataFrame, bucket_from: int | None = None) -> bool:
    """Whether rounds over ``edges`` should keep their tables partitioned; the limit is
    ``graphtables.skew.bucketFrom`` in the session settings when not given."""
    least = _setting(edges, "bucketFrom", DEFAULT_BUCKET_FROM, int) if bucket_from is None else bucket_from
    return edges.count() >= least


def join_split_hot(big: DataFrame, small: DataFrame, big_key: str, small_key: str, how: str = "inner",
                   hot_share: float | None = None, hot_min_rows: int | None = None,
                   min_bytes: int | None = None, counted: DataFrame | None = None,
                   hot: list | None = None, once: str | None = None) -> DataFrame:
    """``big`` joined with ``small`` (one row per key) on ``big_key = small_key``.

    Keys owning at least ``max(hot_min_rows, hot_share * rows)`` rows are dealt
    over ``SALTS`` tasks: their rows get a salt, and their rows of ``small`` (at
    most ``1 / hot_share``, one per key) are repeated for each salt.  It is one
    join either way, which reads each input once.  ``how`` is ``inner``, ``left``,
    ``left_semi`` or ``left_anti``.  The ``small_key`` column is dropped.

    The keys are found with one map-side-combined count over ``counted``: a table
    with the same ``big_key``s in at least as many rows, so that a joined ``big``
    need not be computed twice (``big`` itself when not given).  It is left out when
    the inputs are so small that one task can take them whole, and when the caller
    knows the ``hot`` keys.

    With ``once`` rows of ``big`` that are equal in that column are copies, of which one
    is kept: they meet where the join deals its rows, so that takes no shuffle of its own.
    Unset thresholds come from the session settings ``graphtables.skew.hotShare``,
    ``graphtables.skew.hotMinRows`` and ``graphtables.skew.minBytes``.
    """
    hot_share = _setting(big, "hotShare", DEFAULT_HOT_SHARE, float) if hot_share is None else hot_share
    hot_min_rows = _setting(big, "hotMinRows", DEFAULT_HOT_MIN_ROWS, int) if hot_min_rows is None else hot_min_rows
    min_bytes = _setting(big, "minBytes", DEFAULT_SKEW_MIN_BYTES, int) if min_bytes is None else min_bytes
    counted = big if counted is None else counted
    s = small.withColumnRenamed(small_key, "__k")
    cond = F.col(big_key) == F.col("__k")
    if hot is None and input_bytes(counted) >= min_bytes:
        counts = counted.groupBy(big_key).agg(F.count(F.lit(1)).alias("__n"))
        total = counts.agg(F.sum("__n")).collect()[0][0] or 0
        hot = hot_keys(counts.where(F.col(big_key).isNotNull()), big_key, "__n", total, hot_share, hot_min_rows)
    if hot:
        others = [c for c, kind in big.dtypes if c != big_key and "map<" not in kind] or [big_key]
        dealt = F.pmod(F.xxhash64(*others), F.lit(SALTS)).cast("int")
        spread = F.col(big_key).isNull() | F.col(big_key).isin(hot)
        every = F.when(F.col("__k").isin(hot), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
        big = big.withColumn("__salt", F.when(spread, dealt).otherwise(0))
        s = s.withColumn("__small_salt", F.explode(every))
        cond = cond & (F.col("__salt") == F.col("__small_salt"))
    if once:
        dealt_by = [big_key, "__salt"] if hot else [big_key]
        big = big.repartition(*dealt_by).dropDuplicates([*dealt_by, once])
    return big.join(s, cond, how).drop("__k", "__salt", "__small_salt")


def join_popular(rows: DataFrame, lookup: DataFrame, key: str, uses: str, share: float = 0.001) -> DataFrame:
    """``rows`` left-joined with ``lookup``, which has one row per ``key``.

    ``lookup``'s column ``uses`` tells how many of ``rows`` each key will meet.
    Keys used by more than ``share`` of them, so fewer than ``1 / share`` keys, are
    broadcast; the rows that found theirs are then dealt evenly by a salt which
    no other key has, so no task receives all rows of a key.  ``uses`` and ``key``
    must not be null; ``uses`` is dropped.
    """
    total = lookup.agg(F.sum(uses)).first()[0] or 0
    values = [c for c in lookup.columns if c not in (key, uses)]
    packed = lookup.select(key, uses, F.struct(*values).alias("__found"))
    popular = packed.where(F.col(uses) > share * total).select(key, F.col("__found").alias("__popular"))
    spread = 1 + F.pmod(F.xxhash64(*[c for c in rows.columns if c != key]), F.lit(1 << 16))
    salted = (rows.join(F.broadcast(popular), key, "left")
              .withColumn("__salt", F.when(F.col("__popular").isNull(), 0).otherwise(spread)))
    joined = salted.join(packed.drop(uses).withColumn("__salt", F.lit(0)), [key, "__salt"], "left")
    found = F.coalesce("__popular", "__found")
    return joined.select(*rows.columns, *[found[c].alias(c) for c in values if c not in rows.columns])


class EdgeIndex:
    """An edge table hash-partitioned on ``key`` for joins with a per-vertex frontier.

    ``edges`` is a saved table.  A large one is written once more, bucketed on ``key``.
    Its scans report that partitioning, so each round moves only the frontier to it;
    with a frontier that is bucketed alike nothing moves.  One of fewer than
    ``bucket_from`` edges is used as it is: adaptive execution broadcasts the frontier.
    """

    def __init__(self, edges: DataFrame, key: str, hot: list | None = None,
                 partitions: int | None = None, bucket_from: int | None = None):
        spark = edges.sparkSession
        self.key = key
        self.hot = list(hot or [])
        self._tables = BucketedTables(spark)
        self._saved: list[tuple[str, str | None]] = []
        self.normal, self.hot_edges = edges, None
        if self.hot:
            is_hot = F.col(key).isin(self.hot)
            self.normal, self.hot_edges = edges.where(~is_hot), edges.where(is_hot)
        if is_large(edges, bucket_from):
            n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
            path = fresh_state_dir(spark, "edges-by-key")
            self.normal, name = self._tables.write(self.normal.repartition(n, key), path, key, n)
            self._saved.append((path, name))
            if self.hot:
                self.hot_edges, path = save_table(self.hot_edges, "edges-of-hot-keys")
                self._saved.append((path, None))

    @classmethod
    def build(cls, edges: DataFrame, key: str, hot_share: float = DEFAULT_HOT_SHARE,
              hot_min_rows: int = DEFAULT_HOT_MIN_ROWS) -> "EdgeIndex":
        return cls(edges, key, busy_keys(edges, key, hot_share, hot_min_rows))

    def join(self, frontier: DataFrame, frontier_key: str = "id") -> DataFrame:
        """Edges whose ``key`` is in the frontier, with the frontier's columns.

        The frontier key column is dropped; the edge's own key column stays.
        """
        if not self.hot:
            return self._join(self.normal, frontier, frontier_key)
        is_hot = F.col(frontier_key).isin(self.hot)
        normal = self._join(self.normal, frontier.where(~is_hot), frontier_key)
        hot = self._join(self.hot_edges, F.broadcast(frontier.where(is_hot)), frontier_key)
        return normal.unionByName(hot)

    def _join(self, edges: DataFrame, frontier: DataFrame, frontier_key: str) -> DataFrame:
        renamed = frontier.withColumnRenamed(frontier_key, "__fk")
        return edges.join(renamed, edges[self.key] == renamed["__fk"], "inner").drop("__fk")

    def cleanup(self) -> None:
        """Delete the tables that this index wrote."""
        self.normal = self.hot_edges = None
        for path, name in self._saved:
            if name:
                self._tables.drop(name)
            delete_path(self._tables.spark, path)
        self._saved = []
