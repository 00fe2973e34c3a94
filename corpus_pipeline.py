"""Prepare the documents of a folder for training, in five stages.

Each stage takes what the stage before it kept, as a table written and read
again, and returns the columns of ``documents``; the last adds each document's
shard.  Rows without an id or a text, repeated rows, empty tables and further
columns are handled as each operator's docstring says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphtables.llm.decontamination import mark_leaks
from graphtables.llm.mixing import mix_sources
from graphtables.llm.quality import grade_documents, train_grader
from graphtables.llm.queries import quality_ratings
from graphtables.llm.sharding import balanced_shards
from graphtables.llm.similar_texts import drop_similar_texts
from graphtables.operators.iteration import save_table


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are likelier of good quality than not; texts without words go."""
    ratings = quality_ratings(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    graded = grade_documents(docs, train_grader(docs, ratings, grades=3))
    return graded.where("tail_probability >= 0.5").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_similar_texts(docs, percent=75)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    marked = mark_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return marked.where("size(leaks) = 0").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that a source's share is the root of its size."""
    return mix_sources(docs, temperature=0.5, seed=17).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents into eight shards of near equal bytes."""
    return balanced_shards(docs, shards=8)


STAGES = [
    ("quality", select_quality),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table: every kept row's shard and slot."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs, _ = save_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
