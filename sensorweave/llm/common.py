"""Helpers shared by the corpus operators: table reading, Arrow text buffers,
numbering rows without one task per group, and connected components."""

from __future__ import annotations

import gc
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sensorweave.session import DELETE_SHUFFLES, materialize

#: Rows are numbered in this many pieces per group, each small enough for one task.
NUMBERING_PIECES = 1024


def bound_batches(spark: SparkSession) -> None:
    """Keep the text batches that go to Python small enough for many tasks per machine, and disks free of finished shuffles."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    spark.conf.set(*DELETE_SHUFFLES)


def read_corpus(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``{folder}/{table}.parquet`` with bounded Arrow batches."""
    bound_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def delete_finished_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps whose results are stored.

    Spark deletes them once Python and the JVM have collected the plans that made them, which
    may otherwise happen long after the next steps have filled the disks.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column as one array, and where each row starts.

    A null row is empty. The last entry of the starts is the total length.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    starts = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or starts[-1] == starts[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[starts[0] : starts[-1]]
    return data, starts - starts[0]


def sample_texts(df: DataFrame, text: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` distinct texts of each label, chosen by a hash of the text; equal texts count once."""
    rows = df.withColumn("_hash", F.xxhash64(text, F.lit("sample")))
    counts = rows.groupBy(label).agg(F.count_distinct("_hash").alias("n")).collect()
    share = F.lit(0.0)
    for value, n in counts:
        share = F.when(F.col(label) == value, min(1.0, per_label / n)).otherwise(share)
    chosen = rows.where(F.pmod("_hash", F.lit(1 << 30)) < share * float(1 << 30))
    # Sorted, so that every run sees the sample in the same order.
    return chosen.dropDuplicates(["_hash", label]).sortWithinPartitions("_hash", label).drop("_hash")


def row_slices(starts: np.ndarray, size: int):
    """Cut rows into runs ``(first, last)`` of about ``size`` bytes; a longer row is a run of its own."""
    first, rows = 0, len(starts) - 1
    while first < rows:
        last = int(np.searchsorted(starts, starts[first] + size, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def number_rows(df: DataFrame, group: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps.

    Rows are dealt into pieces by a hash of the ``order`` columns. The pieces are
    counted, a running sum over the small table of counts gives each piece its
    first number, and rows are numbered inside their piece, so no task holds a
    whole group. Equal rows get their numbers in any order.
    """
    piece = F.pmod(F.xxhash64(*order), F.lit(NUMBERING_PIECES)).cast("int")
    rows = df.withColumn("_piece", piece)
    counts = rows.groupBy(*group, "_piece").agg(F.count("*").alias("_n"))
    before = W.partitionBy(*group).orderBy("_piece").rowsBetween(W.unboundedPreceding, -1)
    firsts = counts.select(*group, "_piece", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    inside = W.partitionBy(*group, "_piece").orderBy(*order)
    return (
        rows.join(firsts, [*group, "_piece"])
        .withColumn(name, F.col("_first") + F.row_number().over(inside) - 1)
        .drop("_piece", "_first")
    )


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Smallest reachable node of every node that has an edge: ``(node, component)``.

    Alternates large-star and small-star steps: nodes link to the smallest node
    around them until every component is a star. Each step is a grouping by node;
    the lineage is cut after each round, and the rounds grow with the logarithm of
    the longest chain. Only a fingerprint of the edges reaches the driver.
    """
    both = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b")
    state, mark = materialize(both), None
    while True:
        # Large-star: neighbours above a node link to the smallest node around it.
        around = state.union(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        linked = around.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Small-star: neighbours below a node, and the node, link to the smallest of them.
        lowest = linked.groupBy("a").agg(F.min("b").alias("m"))
        small = linked.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        state = materialize(small.where("a <> b").distinct())
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                state.select("b", "b").distinct()
            )
        mark = now


def id_remainder(column: str, parts: int) -> Column:
    """crc32 of an id written as text, modulo ``parts``: a stable split of rows."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts
