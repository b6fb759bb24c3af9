"""Rendezvous hashing of stable record keys over weighted shards.

Every shard draws a score for a key, and the best score takes the record. The
scores of the old shards do not change when a shard is added, so a record either
stays or moves into the new shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.llm.common import number_rows, read_corpus


def rendezvous_shard(keys: Sequence[str], weights: Sequence[float]) -> Column:
    """Shard number (from 0) of a record, chosen with chance proportional to the weights.

    The hash of (shard, keys) gives a uniform number u; ``-ln(u) / weight`` is an
    exponential waiting time, and the shortest one wins. Null keys hash like any
    other value, so rows with equal keys always share a shard.
    """
    if not weights or any(not w > 0 for w in weights):
        raise ValueError("every shard needs a weight above zero")

    def waiting(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(shard), *keys), 12)
        u = (bits.cast("double") + 0.5) / float(2**52)
        return F.struct((-F.log(u) / F.lit(float(weight))).alias("t"), F.lit(shard).alias("shard"))

    options = [waiting(i, w) for i, w in enumerate(weights)]
    return (F.least(*options) if len(options) > 1 else options[0])["shard"]


def shard_documents(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Deal all documents into equally weighted shards by their ``doc_id``.

    ``slot`` numbers the rows of a shard from 0 without gaps. ``grown_shard`` is the
    shard after one more is added. A null text has size 1 and checksum 0.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = read_corpus(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        rendezvous_shard(["doc_id"], [1.0] * shards).alias("shard"),
        rendezvous_shard(["doc_id"], [1.0] * (shards + 1)).alias("grown_shard"),
    )
    placed = number_rows(rows, ["shard"], ["doc_id", "text_crc32", "size"], "slot")
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
