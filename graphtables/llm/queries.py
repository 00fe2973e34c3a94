"""The operators applied to a folder of tables: each function takes the session
and the folder and returns one result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphtables.llm.decontamination import mark_leaks
from graphtables.llm.exact_copies import exact_copies
from graphtables.llm.language_id import identify_languages, train_languages
from graphtables.llm.mixing import mix_sources
from graphtables.llm.personal_data import find_personal_data
from graphtables.llm.quality import grade_documents, train_grader
from graphtables.llm.repeated_text import remove_repeated_text
from graphtables.llm.sharding import balanced_shards
from graphtables.llm.similar_texts import link_similar_texts
from graphtables.llm.similar_vectors import link_similar_vectors
from graphtables.llm.toxicity import score_toxicity, train_toxicity
from graphtables.llm.whitening import whiten


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard (0 to 7, near equal bytes) and its slot there."""
    placed = balanced_shards(_documents(spark, data_dir), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def resolve_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stands for its text."""
    found = exact_copies(_documents(spark, data_dir))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts of e-mail addresses, IP addresses, card and phone
    numbers, a digest of their spans, and all spans with their scores.

    The digest covers these four kinds; ``spans`` also lists bank account numbers.
    """
    found = find_personal_data(_documents(spark, data_dir).select("doc_id", "text"))
    kinds = ("email", "ip", "card", "phone")

    def count(kind: str):
        return F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("personal_data", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *map(count, kinds), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("personal_data")).alias("spans"),
                        F.transform("personal_data", lambda s: s["score"]).alias("scores"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents mixed so that a source's share is the root of its size."""
    return mix_sources(_documents(spark, data_dir), temperature=0.5, seed=17)


def _remainder(parts: int):
    """A fixed fold of each document, from its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def quality_ratings(labels: DataFrame) -> DataFrame:
    """``doc_id, grade``: 0 for text of low quality, 1 for good but toxic text, 2 for good text."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, 2 - F.coalesce("toxic", F.lit(0)))
    return labels.select("doc_id", grade.alias("grade"))


def grade_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's expected grade (0 to 2) and whether it is likelier of
    good quality than not.  Learned from three quarters of the rated documents."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    ratings = quality_ratings(spark.read.parquet(f"{data_dir}/labels.parquet")).where(_remainder(4) != 0)
    graded = grade_documents(docs, train_grader(docs, ratings, grades=3))
    return graded.select("doc_id", (_remainder(4) == 0).alias("held_out"), "expected_grade", "tail_probability",
                         (F.col("tail_probability") >= 0.5).alias("selected"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score.  Labels of one fifth of the ids are held out."""
    docs = _documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(_remainder(5) != 0)
    scored = score_toxicity(docs, train_toxicity(docs, labels))
    return scored.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, judged by its text.  A quarter of the ids is
    held out from learning."""
    docs = _documents(spark, data_dir)
    model = train_languages(docs.where(_remainder(4) != 2))
    found = identify_languages(docs, model)
    return found.select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to: 75% or more
    of the 5-word shingles of two linked documents are common to both."""
    return link_similar_texts(_documents(spark, data_dir), percent=75)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that holds a benchmark passage, with the item and the share
    of the passage's words found in order."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    marked = mark_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return marked.select("doc_id", F.inline("leaks"))


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes or more
    that also occur elsewhere in the corpus."""
    found = remove_repeated_text(_documents(spark, data_dir), length=200)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["last"] - run["first"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def whitened_components(vectors: DataFrame) -> DataFrame:
    """One row per vector (of whole numbers) and component: its whitened value there,
    with the vector's squared distance from the mean, scaled to whole numbers (null
    where it exceeds a long), and how good the whitening is."""
    rows, fitted = whiten(vectors)
    sums = F.array(*[F.lit(int(s)) for s in fitted.sums]).cast("array<bigint>")
    n = F.lit(fitted.rows).cast("bigint")

    def square(x, s):
        gap = F.try_subtract(F.try_multiply(n, x.cast("bigint")), s)
        return F.try_multiply(gap, gap)

    squares = F.zip_with("vector", sums, square)
    deviation = F.aggregate(squares, F.lit(0).cast("bigint"), lambda total, x: F.try_add(total, x))
    explained = F.array(*[F.lit(None if e != e else float(e)) for e in fitted.explained]).cast("array<double>")
    return (rows.withColumn("deviation", deviation)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("place")).alias("explained"),
                    F.lit(fitted.identity_error).cast("double").alias("identity_error")))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with the group of near copies it belongs to: linked vectors
    have a cosine of 0.95 or more."""
    return link_similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), cosine=0.95)
