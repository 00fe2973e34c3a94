"""Raw text lines as ``file_name, line_no, value`` rows, and order-based numbering.

Text files are read with an explicit one-string schema.  Line numbers are
computed without funnelling a file through one task: each scan split
counts its lines, the per-split counts (one row per split, a number fixed by
the file sizes) are summed into offsets, and every line adds its index within
its split to the offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphtables.config import fresh_state_dir

LINE_SCHEMA = "file_name STRING, line_no BIGINT, value STRING"


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line_no, value`` for every line of the text files at ``path``.

    ``file_name`` is the file's base name and ``line_no`` its 1-based line number.
    """
    # Split and row index are taken in the scan's own tasks and stored with
    # the lines, so later passes read fixed values.
    saved = fresh_state_dir(spark, "lines")
    (spark.read.schema("value STRING").text(path)
     .select("value", F.col("_metadata.file_path").alias("__path"),
             F.col("_metadata.file_name").alias("file_name"),
             F.col("_metadata.file_block_start").alias("__block"))
     .withColumn("__pid", F.spark_partition_id())
     .withColumn("__i", F.monotonically_increasing_id() - F.shiftleft(F.col("__pid").cast("bigint"), 33))
     .write.mode("overwrite").parquet(saved))
    raw = spark.read.parquet(saved)
    # Per (file, split): how many lines, and the first row index in the split.
    splits = raw.groupBy("__path", "__block", "__pid").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__i").alias("__first"))
    w = Window.partitionBy("__path").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("__off", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    # One row per scan split, so few whatever the size of the files: broadcast,
    # since a shuffle would bring all lines of a split into one task.
    return (raw.join(F.broadcast(offsets.select("__path", "__block", "__pid", "__off", "__first")),
                     ["__path", "__block", "__pid"])
            .select("file_name",
                    (F.col("__off") + F.col("__i") - F.col("__first") + 1).cast("bigint").alias("line_no"),
                    "value"))


def ordered_text(spark: SparkSession, path: str) -> DataFrame:
    """``value, place`` for every line of the text files at ``path``: places order the
    lines by file name and within their file, without numbering them."""
    # Row ids grow within a scan split, and each split is read by one task.
    place = F.struct(F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("row"))
    return spark.read.schema("value STRING").text(path).select("value", place.alias("place"))


def number_by_order(df: DataFrame, order_col: str, out: str = "n", start: int = 0) -> DataFrame:
    """Add ``out``: the 0-based rank of each row by the unique column ``order_col``, plus ``start``.

    Rows are range-partitioned on the key and sorted within partitions; each
    row's partition and index within it are stored with it as a table in the
    checkpoint folder.  The per-partition counts (one row per partition) give
    the offsets.  No global window is used.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    saved = fresh_state_dir(spark, "order")
    (df.repartitionByRange(n, order_col).sortWithinPartitions(order_col)
     .withColumn("__pid", F.spark_partition_id())
     .withColumn("__i", F.monotonically_increasing_id() - F.shiftleft(F.col("__pid").cast("bigint"), 33))
     .write.mode("overwrite").parquet(saved))
    indexed = spark.read.parquet(saved)
    counts = indexed.groupBy("__pid").agg(F.count(F.lit(1)).alias("__c"))
    w = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__c").over(w), F.lit(0))).select("__pid", "__off")
    return (indexed.join(F.broadcast(offsets), "__pid")
            .withColumn(out, (F.col("__off") + F.col("__i") + F.lit(start)).cast("bigint"))
            .drop("__pid", "__i", "__off"))
