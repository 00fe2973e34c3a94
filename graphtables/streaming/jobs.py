"""Structured Streaming jobs: ingest raw lines and maintain follow-graph tables.

Every job keeps its progress in a checkpoint folder and writes each
micro-batch into its own ``batch=N`` folder with overwrite.  A batch that was
running when the job stopped is replayed with the same number after a
restart and replaces its own partial output, so the result holds every row
exactly once however often the job is stopped and started.

Keyed results (counts per member or per day) are written as a log of updated
rows per batch; the current table is the newest row of each key, read with
one aggregate.  Nothing is dropped for lateness: the follow events carry no
usable watermark (copies and late events may arrive any number of rows
later), so de-duplication keeps every event id in the state store.  On a
cluster use the RocksDB state store provider for that state.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphtables.config import work_dir
from graphtables.sources import tables as T
from graphtables.sources.edge_list import classify_edge_lines
from graphtables.sources.ntriples import TRIPLE_COLUMNS, classify_triple_lines
from graphtables.sources.text_lines import LINE_SCHEMA


def _status(spark: SparkSession, path: str):
    """The file status of ``path``, or None if there is nothing."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p) if fs.exists(p) else None


def _is_dir(spark: SparkSession, path: str) -> bool:
    status = _status(spark, path)
    return status is not None and status.isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """A Parquet table as a stream: a folder of files, or a single file."""
    path = T.table_path(data_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def default_out(spark: SparkSession, job: str, data_dir: str, table: str) -> str:
    """A stable output folder per job and input, so a restart finds its progress.

    A table that is a folder grows by new files.  One that is a single file can only
    be replaced; its size and time are part of the name, so that a replaced file is
    read from the start.
    """
    status = _status(spark, T.table_path(data_dir, table))
    version = "" if status is None or status.isDirectory() else f"?{status.getLen()}-{status.getModificationTime()}"
    digest = hashlib.sha1((data_dir.rstrip("/") + version).encode("utf-8")).hexdigest()[:12]
    return f"{work_dir(spark)}/{job}/{digest}"


def _run(query, once: bool):
    q = query.trigger(availableNow=True).start() if once else query.start()
    if once:
        q.awaitTermination()
    return q


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def _read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    if not _is_dir(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(folder)


# ----------------------------------------------------------- line ingestion
def ingest_edge_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      max_files: int | None = None, once: bool = True):
    """Stream edge-list lines into ``edges`` and ``rejects`` tables under ``out_dir``."""
    out = out_dir or default_out(spark, "stream_edge_lines_ingest", data_dir, "edge_lines")
    lines = stream_table(spark, data_dir, "edge_lines", LINE_SCHEMA, max_files)

    def batch(df: DataFrame, batch_id: int) -> None:
        c = classify_edge_lines(df).persist()
        _write_batch(c.where(F.col("status") == "good").select(
            "file_name", "line_no", "src", "dst", F.lit(1).alias("weight")), f"{out}/edges", batch_id)
        _write_batch(c.where(F.col("status") == "reject").select("file_name", "line_no", "value", "reason"),
                     f"{out}/rejects", batch_id)
        c.unpersist()

    q = lines.writeStream.foreachBatch(batch).option("checkpointLocation", f"{out}/_checkpoint")
    return _run(q, once), out


def stream_edge_lines_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the edge-line ingestion to the end of its input and return the edge table."""
    _, out = ingest_edge_lines(spark, data_dir, out_dir)
    return _read_batches(spark, f"{out}/edges",
                         "file_name STRING, line_no BIGINT, src BIGINT, dst BIGINT, weight INT").select(
        "file_name", "line_no", "src", "dst", F.col("weight").cast("int").alias("weight"))


def ingest_triple_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        max_files: int | None = None, once: bool = True):
    """Stream N-Triples lines into ``triples`` and ``rejects`` tables under ``out_dir``."""
    out = out_dir or default_out(spark, "stream_triple_lines_ingest", data_dir, "triple_lines")
    lines = stream_table(spark, data_dir, "triple_lines", LINE_SCHEMA, max_files)

    def batch(df: DataFrame, batch_id: int) -> None:
        c = classify_triple_lines(df).persist()
        _write_batch(c.where(F.col("status") == "good").select(*TRIPLE_COLUMNS), f"{out}/triples", batch_id)
        _write_batch(c.where(F.col("status") == "reject").select("file_name", "line_no", "value"),
                     f"{out}/rejects", batch_id)
        c.unpersist()

    q = lines.writeStream.foreachBatch(batch).option("checkpointLocation", f"{out}/_checkpoint")
    return _run(q, once), out


def stream_triple_lines_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the triple ingestion to the end of its input and return the triple table."""
    _, out = ingest_triple_lines(spark, data_dir, out_dir)
    schema = ("file_name STRING, line_no BIGINT, subject STRING, predicate STRING, object STRING, "
              "object_kind STRING, lang STRING, datatype STRING")
    return _read_batches(spark, f"{out}/triples", schema).select(*TRIPLE_COLUMNS)


# --------------------------------------------------------- follow events
def _follow_stream(spark, data_dir, max_files):
    schema = T.follow_events(spark, data_dir).schema
    return stream_table(spark, data_dir, "follows", schema, max_files)


def dedup_follows(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  max_files: int | None = None, once: bool = True):
    """Stream follow events into an edge table holding each follow_id once."""
    out = out_dir or default_out(spark, "stream_follow_dedup", data_dir, "follows")
    events = _follow_stream(spark, data_dir, max_files).dropDuplicates(["follow_id"])
    q = (events.writeStream.foreachBatch(lambda df, bid: _write_batch(df, f"{out}/edges", bid))
         .option("checkpointLocation", f"{out}/_checkpoint"))
    return _run(q, once), out


def stream_follow_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the de-duplication to the end of its input and return the edge table."""
    _, out = dedup_follows(spark, data_dir, out_dir)
    schema = "follow_id BIGINT, src BIGINT, dst BIGINT, weight INT, rel STRING, created_at TIMESTAMP"
    return _read_batches(spark, f"{out}/edges", schema).select(
        "follow_id", "src", "dst", "weight", "rel", "created_at")


def _keyed_updates(df: DataFrame, keys: list[str], folder: str, batch_id: int) -> None:
    _write_batch(df.withColumn("__batch", F.lit(batch_id).cast("bigint")), folder, batch_id)


def current_table(spark: SparkSession, folder: str, keys: list[str], values: list[str], schema: str) -> DataFrame:
    """The newest row of every key in a log of per-batch updates."""
    log = _read_batches(spark, folder, schema + ", __batch BIGINT")
    newest = F.max_by(F.struct(*values), F.col("__batch")).alias("__v")
    return log.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values])


def maintain_in_degrees(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        max_files: int | None = None, once: bool = True):
    """Keep follower counts per member up to date from the event stream."""
    out = out_dir or default_out(spark, "stream_in_degrees", data_dir, "follows")
    counts = (_follow_stream(spark, data_dir, max_files).dropDuplicates(["follow_id"])
              .groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree")))
    q = (counts.writeStream.outputMode("update")
         .foreachBatch(lambda df, bid: _keyed_updates(df, ["id"], f"{out}/updates", bid))
         .option("checkpointLocation", f"{out}/_checkpoint"))
    return _run(q, once), out


def stream_in_degrees(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the follower counts to the end of the stream and return the current table."""
    _, out = maintain_in_degrees(spark, data_dir, out_dir)
    return current_table(spark, f"{out}/updates", ["id"], ["in_degree"], "id BIGINT, in_degree BIGINT")


def utc_day(ts) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def maintain_daily_follows(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           max_files: int | None = None, once: bool = True):
    """Keep per-day, per-relation follow counts up to date, late events included."""
    out = out_dir or default_out(spark, "stream_daily_follows", data_dir, "follows")
    counts = (_follow_stream(spark, data_dir, max_files).dropDuplicates(["follow_id"])
              .groupBy(utc_day(F.col("created_at")).alias("day"), "rel")
              .agg(F.count(F.lit(1)).alias("follows")))
    q = (counts.writeStream.outputMode("update")
         .foreachBatch(lambda df, bid: _keyed_updates(df, ["day", "rel"], f"{out}/updates", bid))
         .option("checkpointLocation", f"{out}/_checkpoint"))
    return _run(q, once), out


def stream_daily_follows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the daily counts to the end of the stream and return the current table."""
    _, out = maintain_daily_follows(spark, data_dir, out_dir)
    return current_table(spark, f"{out}/updates", ["day", "rel"], ["follows"],
                         "day DATE, rel STRING, follows BIGINT")


# Plain-SQL statements of the final tables, over a view named ``follows``.
STREAM_FOLLOW_DEDUP_SQL = """
SELECT DISTINCT follow_id, src, dst, weight, rel, created_at FROM follows"""

STREAM_DAILY_FOLLOWS_SQL = """
SELECT (created_at AT TIME ZONE 'UTC')::DATE AS day, rel, count(*) AS follows
FROM (SELECT DISTINCT * FROM follows) GROUP BY 1, 2"""
