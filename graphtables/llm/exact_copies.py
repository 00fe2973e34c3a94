"""Exact de-duplication that treats very frequent texts apart.

A few texts (boilerplate, error pages) can make up a large share of all rows
and would meet in one task if rows were shuffled by text.  Misra-Gries
summaries of each partition, added up, name every text with more than
``2 / counters`` of all rows.  Their exact counts and winners are then worked
out with map-side combining and broadcast: at most ``counters + 1`` rows,
whatever the size of the data.  All other texts are shuffled by digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphtables.operators.iteration import save_table

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def misra_gries(keys: pd.Series, counts: pd.Series | None, counters: int) -> pd.Series:
    """Add ``keys`` to a summary (key -> count) and cut it back to ``counters`` keys.

    Cutting takes the count of the next largest key off all of them, so a count
    falls short of the truth by at most ``rows / (counters + 1)``.
    """
    added = keys.value_counts()
    counts = added if counts is None else counts.add(added, fill_value=0).astype("int64")
    if len(counts) > counters:
        counts = counts - counts.nlargest(counters + 1).iloc[-1]
        counts = counts[counts > 0]
    return counts


def frequent_keys(df: DataFrame, key: str, counters: int = 1024) -> DataFrame:
    """``key`` values (longs) that hold more than ``2 / (counters + 1)`` of the
    rows, and perhaps others; at most ``counters + 1`` in all."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = None
        for batch in batches:
            counts = misra_gries(batch["key"], counts, counters)
        if counts is not None and len(counts):
            yield pd.DataFrame({"key": counts.index.astype("int64"), "n": counts.to_numpy("int64")})

    rows = df.count()
    summary = df.select(F.col(key).alias("key")).mapInPandas(summarise, "key long, n long")
    return (summary.groupBy("key").agg(F.sum("n").alias("n"))
            .where(F.col("n") > rows / (counters + 1)).select(F.col("key").alias(key)))


def _winners(df: DataFrame) -> DataFrame:
    return df.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size"))


def exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", counters: int = 1024) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, digest`` for every row of ``docs``.

    Texts are equal when identical after lower-casing A to Z; null counts as
    empty; ``digest`` is the SHA-256 of that text.  Of equal texts the row with
    the largest id stays, a null id being smallest; of repeated rows that tie
    for it, exactly one stays.  An empty table gives no rows.
    """
    digest = F.unhex(F.sha2(lower_ascii(F.coalesce(F.col(text), F.lit(""))), 256))
    rows = docs.select(F.col(doc_id).alias("doc_id"), digest.alias("digest"))
    rows = rows.withColumn("key", F.xxhash64("digest")).withColumn("row", F.monotonically_increasing_id())
    rows, _ = save_table(rows, "text-digests")

    frequent = F.broadcast(frequent_keys(rows, "key", counters))
    heavy = F.broadcast(_winners(rows.join(frequent, "key", "left_semi")))
    rest = rows.join(frequent, "key", "left_anti")
    resolved = rows.join(heavy, "digest").unionByName(rest.join(_winners(rest), "digest"))
    return resolved.select("doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
                           (F.col("row") == F.col("keep.row")).alias("kept"), "digest")
