"""Round bookkeeping for iterative graph jobs.

Every round's state is written as a Parquet table under one folder in the
shared checkpoint root and read back before the next round.  That keeps the
lineage of each round one step long, gives the optimiser true size figures
(file sizes instead of estimates compounded over rounds), and lets a run
that was stopped pick up at its last complete round when it is started
again with the same ``state_dir``.

With ``bucket_by`` the state is written as a table bucketed on that column
(the vertex id).  Its scans then report hash partitioning on the id, so the
next round joins it with an edge table bucketed the same way, and with
messages shuffled by destination, without moving the state again.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from graphtables.config import fresh_state_dir

#: Tables of rounds are written often and read once or twice, so they are packed tightly.
COMPRESSION = "zstd"


class NotConvergedError(RuntimeError):
    """An iterative job reached its round limit while still changing."""


class ForeignStateError(ValueError):
    """A state folder was saved for other inputs or settings."""


def fingerprint(df: DataFrame) -> str:
    """The number of rows and the sum of their hashes: the same for the same rows in any order."""
    total = F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))
    count, hashes = df.agg(F.count(F.lit(1)), total).first()
    return f"{count}:{hashes}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this library wrote."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


class BucketedTables:
    """Parquet folders registered as bucketed session tables."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.prefix = f"graphtables_{uuid.uuid4().hex[:12]}"
        self._count = 0

    def _name(self) -> str:
        self._count += 1
        return f"{self.prefix}_{self._count}"

    def write(self, df: DataFrame, path: str, column: str, buckets: int) -> tuple[DataFrame, str]:
        name = self._name()
        (df.write.mode("overwrite").bucketBy(buckets, column).option("path", path).option("compression", COMPRESSION)
         .format("parquet").saveAsTable(name))
        return self.spark.table(name), name

    def register(self, path: str, column: str, buckets: int) -> tuple[DataFrame, str]:
        name = self._name()
        fields = self.spark.read.parquet(path).schema.fields
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        self.spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet CLUSTERED BY ({column}) "
                       f"INTO {buckets} BUCKETS LOCATION '{path}'")
        return self.spark.table(name), name

    def drop(self, name: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")


class RoundState:
    """Durable per-round state of one iterative run.

    ``save(n, df)`` writes round ``n`` and returns it read back from storage;
    ``latest()`` finds the newest complete round of an earlier run in the
    same folder.  Rounds this object wrote are removed once two newer ones
    exist; rounds found from an earlier run are left in place.
    """

    def __init__(self, spark: SparkSession, name: str, state_dir: str | None = None,
                 bucket_by: str | None = None, buckets: int | None = None):
        self.spark = spark
        self._named = state_dir is not None
        self.state_dir = (state_dir or fresh_state_dir(spark, name)).rstrip("/")
        self.bucket_by = bucket_by
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._tables = BucketedTables(spark) if bucket_by else None
        self._written: list[tuple[str, str | None]] = []
        self.metrics: dict = {}

    def begin(self, first: DataFrame, observe: dict[str, Column] | None = None,
              inputs: dict[str, DataFrame] | None = None, **settings) -> tuple[int, DataFrame]:
        """The newest complete round of an earlier run in this folder, or else round 0, ``first``.

        A manifest beside the rounds holds a fingerprint of each input and the
        settings that the result depends on.  State saved for others, or without
        a manifest, raises ``ForeignStateError``.
        """
        if not self._named:
            return 0, self.save(0, first, observe)
        wanted = {"settings": settings, "inputs": {k: fingerprint(df) for k, df in (inputs or {}).items()}}
        manifest = f"{self.state_dir}/manifest"
        fs, path = _fs(self.spark, f"{manifest}/_SUCCESS")
        found = self.latest()
        if fs.exists(path):
            saved = json.loads(self.spark.read.text(manifest, wholetext=True).first()[0])
            if saved != json.loads(json.dumps(wanted)):
                raise ForeignStateError(f"{self.state_dir} was saved for {saved}, not for {wanted}")
        elif found:
            raise ForeignStateError(f"{self.state_dir} holds rounds without a manifest")
        else:
            self.spark.createDataFrame([(json.dumps(wanted),)], "value string").coalesce(1).write.mode("overwrite").text(manifest)
        if found is None:
            return 0, self.save(0, first, observe)
        if observe:
            self.metrics = found[1].agg(*[c.alias(k) for k, c in observe.items()]).first().asDict()
        return found

    def _round_path(self, n: int) -> str:
        suffix = f"-b{self.buckets}" if self.bucket_by else ""
        return f"{self.state_dir}/round-{n:06d}{suffix}"

    def latest(self) -> tuple[int, DataFrame] | None:
        fs, root = _fs(self.spark, self.state_dir)
        if not fs.exists(root):
            return None
        best = None
        for status in fs.listStatus(root):
            m = re.fullmatch(r"round-(\d+)(?:-b(\d+))?", status.getPath().getName())
            if not m or not fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                    status.getPath(), "_SUCCESS")):
                continue
            n, b = int(m.group(1)), (int(m.group(2)) if m.group(2) else None)
            if best is None or n > best[0]:
                best = (n, b, status.getPath().toString())
        if best is None:
            return None
        n, b, path = best
        if self.bucket_by and b:
            df, _ = self._tables.register(path, self.bucket_by, b)
            return n, df
        return n, self.spark.read.parquet(path)

    def save(self, n: int, df: DataFrame, observe: dict[str, Column] | None = None) -> DataFrame:
        """Write round ``n`` and read it back.

        ``observe`` names aggregates computed while the round is written (for
        example how many vertices are still active); their values are in
        ``self.metrics`` afterwards, so no second pass over the state is needed.
        """
        path = self._round_path(n)
        obs = None
        if observe:
            obs = Observation(f"round-{n}-{uuid.uuid4().hex[:8]}")
            df = df.observe(obs, *[c.alias(k) for k, c in observe.items()])
        if self.bucket_by:
            out, table = self._tables.write(df, path, self.bucket_by, self.buckets)
        else:
            df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
            out, table = self.spark.read.parquet(path), None
        self.metrics = obs.get if obs is not None else {}
        self._written.append((path, table))
        while len(self._written) > 2:
            self._delete(*self._written.pop(0))
        return out

    def _delete(self, path: str, table: str | None) -> None:
        if table:
            self._tables.drop(table)
        delete_path(self.spark, path)

    def cleanup(self) -> None:
        """Remove the rounds this object wrote, keeping the final one."""
        while len(self._written) > 1:
            self._delete(*self._written.pop(0))


def save_table(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` once as a table in a new folder of the checkpoint root and
    read it back, so several later passes read it instead of recomputing it.
    Returns the table and its folder (for ``delete_path`` when done)."""
    spark = df.sparkSession
    path = fresh_state_dir(spark, name)
    df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
    return spark.read.parquet(path), path


def is_empty(df: DataFrame) -> bool:
    """True when ``df`` has no row; stops reading at the first one found."""
    return len(df.limit(1).collect()) == 0
