"""Disk and memory that steps take."""

import time

from pyspark.sql import functions as F

from sensorweave.session import configure, materialize


def shuffle_files(spark) -> set[str]:
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = blocks.getAllFiles().iterator()
    found = set()
    while files.hasNext():
        found.add(files.next().getName())
    return {name for name in found if name.startswith("shuffle_")}


def test_shuffles_of_a_stored_step_are_deleted(spark):
    configure(spark)
    before = shuffle_files(spark)
    # The name keeps the plan in use, so that no garbage collection can delete its files.
    counts = spark.range(1000).groupBy(F.col("id") % 10).count()
    assert materialize(counts).count() == 10
    for _ in range(50):
        if not (left := shuffle_files(spark) - before):
            break
        time.sleep(0.1)
    assert not left
    assert counts.count() == 10


def test_tasks_do_not_grow_with_the_rows_shuffled(spark):
    configure(spark)
    # Hashes do not compress: 128 MB for a session with eight shuffle partitions.
    rows = spark.range(8_000_000).select(F.xxhash64("id").alias("a"), F.xxhash64("id", F.lit(1)).alias("b"))
    sizes = rows.repartition("a").groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.max("b")).collect()
    assert sum(r["n"] for r in sizes) == 8_000_000
    assert max(r["n"] for r in sizes) < 700_000
