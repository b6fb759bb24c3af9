"""CSV files to calibrated hourly CSV files in one run."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorweave.operators.calibrate import calibrated_name
from sensorweave.plans.exports import write_device_csv
from sensorweave.plans.processing import process
from sensorweave.session import materialize
from sensorweave.sources.calibration_docs import applicable, current_sets, parse_docs, rejected_docs
from sensorweave.sources.csv_files import registered_lines
from sensorweave.sources.csv_lines import CsvIngest

KEYS = ["device_id", "bucket_start"]


def with_calibrated_columns(hourly: DataFrame, sets: DataFrame) -> DataFrame:
    """Hourly frames with a further ``(CALd)`` column for each column the device's set calibrates.

    A column that already has such a name is replaced.
    """
    added = hourly.join(applicable(sets), ["device_id", "channel"]).select(
        *KEYS,
        calibrated_name().alias("channel"),
        (F.col("value") * F.col("slope") + F.col("offset")).alias("value"),
        "observation_count",
        F.lit(True).alias("calibrated"),
    )
    names = applicable(sets).join(hourly.select("device_id", "channel").distinct(), ["device_id", "channel"]).select(
        "device_id", calibrated_name().alias("channel")
    )
    kept = hourly.join(names, ["device_id", "channel"], "left_anti").withColumn("calibrated", F.lit(False))
    return kept.select(*added.columns).unionByName(added)


def calibrated_hourly(ingest: CsvIngest, sets: DataFrame) -> DataFrame:
    """Default hourly frames of ingested files with their calibrated columns."""
    cells = materialize(ingest.ingested()).withColumnRenamed("column_name", "channel")
    return with_calibrated_columns(materialize(process(cells)), sets).withColumnRenamed("channel", "column_name")


def export_calibrated_hourly(root: str, source_files: DataFrame, calibrations: DataFrame, out_dir: str) -> DataFrame:
    """Read the registered files below ``root``, write their calibrated hourly frames and return them.

    Below ``out_dir`` stand ``csv`` with one file per device, ``parse_report``, ``left_out``
    and ``rejected`` documents. A file holds the time first, then all columns and the
    observation count.
    """
    lines = registered_lines(source_files.sparkSession, root, source_files)
    ingest = CsvIngest.build(source_files, lines, stored=True)
    documents = parse_docs(calibrations)
    reports = {"parse_report": ingest.report, "left_out": ingest.left_out, "rejected": rejected_docs(documents)}
    for name, rows in reports.items():
        rows.write.mode("errorifexists").parquet(os.path.join(out_dir, name))
    frames = materialize(calibrated_hourly(ingest, current_sets(documents)))
    cells = frames.withColumnsRenamed({"column_name": "channel", "bucket_start": "ts"})
    write_device_csv(cells, os.path.join(out_dir, "csv"), last="observation_count")
    return frames
