"""Bounded samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, columns: list[str], most: int, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """At most ``most`` rows ``text, *columns``: the documents of the labels
    whose ids have the smallest hashes.  Rows with a null id or label are left
    out; of repeated labels of one id the smallest counts."""
    picked = (labels.select(F.col(doc_id).alias("__id"), *columns).dropna()
              .groupBy("__id").agg(*[F.min(c).alias(c) for c in columns])
              .orderBy(F.xxhash64("__id"), "__id").limit(most))
    return (docs.select(F.col(doc_id).alias("__id"), F.col(text).alias("text"))
            .join(F.broadcast(picked), "__id").drop("__id").limit(most))
