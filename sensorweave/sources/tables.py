"""Readers for the Parquet tables the jobs work on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorweave.session import configure

TABLES = (
    "readings",
    "devices",
    "sites",
    "source_files",
    "csv_lines",
    "calibrations",
    "run_settings",
    "plot_requests",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` (the session is configured first)."""
    configure(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
