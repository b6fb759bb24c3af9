"""From raw documents to training batches, stage by stage.

Every stage reads what the one before kept, and its result is written as Parquet and
read again, so a lost executor repeats one stage at most. The tables lie in the
shared folder that ``spark.checkpoint.dir`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.llm import decontamination, language_id, packing, simhash_dedup, suffix_dedup
from sensorweave.llm.common import bound_batches, read_corpus
from sensorweave.session import checkpoint_root, version_name


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those that fit none of the learned languages."""
    bound_batches(spark)
    return language_id.keep_identified(docs, "text", "lang")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    bound_batches(spark)
    return simhash_dedup.drop_near_duplicates(docs, "doc_id", "text")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds already; what is left of a document stays."""
    bound_batches(spark)
    cut = suffix_dedup.cut_repeated(docs, "doc_id", "text")
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontamination.drop_contaminated(docs, "text", read_corpus(spark, sf_dir, "benchmark"))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every remaining document in a padded training batch."""
    return packing.pack_by_length(docs, "doc_id", packing.piece_count("text"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed batches."""
    folder = f"{checkpoint_root(spark)}/corpus_pipeline/{version_name()}"
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
