"""Streaming jobs end with exactly the batch results, across restarts and
batch sizes."""

import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from graphtables.plans import member_graph as mg
from graphtables.plans import raw_files as rf
from graphtables.plans import rdf_jobs as rj
from graphtables.streaming import jobs as sj
from graphtables.sources import tables as T


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def split_table(spark, data_dir, name, dest, parts):
    """Cut ``name`` into ``parts`` consecutive slices in table order."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet").withColumn("__i", F.monotonically_increasing_id())
    ids = sorted(r[0] for r in df.select("__i").collect())
    size = -(-len(ids) // parts)
    cuts = [ids[k * size] for k in range(parts)] + [ids[-1] + 1]
    frames = [df.where((F.col("__i") >= cuts[k]) & (F.col("__i") < cuts[k + 1])).drop("__i")
              for k in range(parts)]
    return None, frames


def write_part(spark, schema, frame, folder, i):
    import glob
    import shutil
    frame.coalesce(1).write.mode("overwrite").parquet(f"{folder}-staging/{i}")
    src = glob.glob(f"{folder}-staging/{i}/*.parquet")[0]
    import os
    os.makedirs(folder, exist_ok=True)
    shutil.copy(src, f"{folder}/part-{i:03d}.parquet")


def test_edge_ingest_survives_restart(spark, data_dir, tmp_path):
    src = tmp_path / "src"
    folder = str(src / "edge_lines.parquet")
    schema, frames = split_table(spark, data_dir, "edge_lines", folder, 4)
    out = str(tmp_path / "out")
    for i in range(2):
        write_part(spark, schema, frames[i], folder, i)
    sj.ingest_edge_lines(spark, str(src), out, max_files=1)
    for i in range(2, 4):
        write_part(spark, schema, frames[i], folder, i)
    got = sj.stream_edge_lines_ingest(spark, str(src), out)
    assert rows(got) == rows(rf.read_edge_list(spark, data_dir))
    rejects = spark.read.parquet(f"{out}/rejects").select("file_name", "line_no", "value", "reason")
    assert rows(rejects) == rows(rf.edge_line_rejects_job(spark, data_dir))


def test_triple_ingest_matches_batch(spark, data_dir, tmp_path):
    got = sj.stream_triple_lines_ingest(spark, data_dir, str(tmp_path / "out"))
    assert rows(got) == rows(rj.read_ntriples(spark, data_dir))


def test_follow_jobs_over_restarts(spark, data_dir, tmp_path):
    src = tmp_path / "src"
    folder = str(src / "follows.parquet")
    schema, frames = split_table(spark, data_dir, "follows", folder, 3)
    outs = {k: str(tmp_path / k) for k in ("dedup", "indeg", "daily")}
    write_part(spark, schema, frames[0], folder, 0)
    sj.dedup_follows(spark, str(src), outs["dedup"])
    sj.maintain_in_degrees(spark, str(src), outs["indeg"])
    sj.maintain_daily_follows(spark, str(src), outs["daily"])
    for i in (1, 2):
        write_part(spark, schema, frames[i], folder, i)
    dedup = sj.stream_follow_dedup(spark, str(src), outs["dedup"])
    assert rows(dedup) == rows(T.follows(spark, data_dir).select(
        "follow_id", "src", "dst", "weight", "rel", "created_at"))
    indeg = sj.stream_in_degrees(spark, str(src), outs["indeg"])
    assert rows(indeg) == rows(mg.in_degrees(spark, data_dir))
    daily = sj.stream_daily_follows(spark, str(src), outs["daily"])
    e = T.follows(spark, data_dir)
    want = e.groupBy(F.to_date(F.col("created_at")).alias("day"), "rel").agg(F.count(F.lit(1)).alias("follows"))
    assert rows(daily.fillna("<null>", ["rel"])) == rows(want.fillna("<null>", ["rel"]))


def test_utc_day_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(datetime.datetime(2024, 1, 1, 3, 0, tzinfo=datetime.timezone.utc),)], "t timestamp")
        assert df.select(sj.utc_day(F.col("t"))).collect()[0][0] == datetime.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_crash_inside_a_batch_is_replayed_once(spark, data_dir, tmp_path, monkeypatch):
    out = str(tmp_path / "out")
    real = sj._write_batch
    calls = {"n": 0}

    def failing(df, folder, batch_id):
        real(df, folder, batch_id)
        calls["n"] += 1
        if calls["n"] == 1:
            raise RuntimeError("stopped after the first table of the batch")

    monkeypatch.setattr(sj, "_write_batch", failing)
    try:
        sj.ingest_edge_lines(spark, data_dir, out)
    except Exception:
        pass
    monkeypatch.setattr(sj, "_write_batch", real)
    got = sj.stream_edge_lines_ingest(spark, data_dir, out)
    assert rows(got) == rows(rf.read_edge_list(spark, data_dir))
    rejects = spark.read.parquet(f"{out}/rejects").select("file_name", "line_no", "value", "reason")
    assert rows(rejects) == rows(rf.edge_line_rejects_job(spark, data_dir))


def test_a_replaced_file_is_read_from_the_start(spark, tmp_path):
    def deliver(values):
        table = pa.table({"file_name": ["a.txt"] * len(values), "line_no": range(1, len(values) + 1), "value": values})
        pq.write_table(table, tmp_path / "edge_lines.parquet")

    deliver(["1 2", "2 3"])
    assert sj.stream_edge_lines_ingest(spark, str(tmp_path)).count() == 2
    assert sj.stream_edge_lines_ingest(spark, str(tmp_path)).count() == 2  # a rerun resumes
    deliver(["5 6", "6 7", "7 8"])
    got = sj.stream_edge_lines_ingest(spark, str(tmp_path))
    assert rows(got.select("src", "dst")) == [(5, 6), (6, 7), (7, 8)]
