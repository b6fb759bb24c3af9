"""Jobs on saved calibration documents: import, export, apply, match."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.functions.timecols import MICROS_PER_HOUR, floor_to
from sensorweave.operators.calibrate import apply_linear
from sensorweave.operators.compare import pairs
from sensorweave.plans.calibration import ready_fits
from sensorweave.plans.cells import cells_of
from sensorweave.sources.calibration_docs import (
    PARAM_ORDER,
    applicable,
    current_sets,
    is_applicable,
    parse_docs,
    rejected_docs,
    set_documents,
)
from sensorweave.session import latest_version, materialize, output_folder, version_name
from sensorweave.sources.tables import read_table


def calibration_sets(spark: SparkSession, folder: str) -> DataFrame:
    return current_sets(parse_docs(read_table(spark, folder, "calibrations")))


def import_calibration_docs(spark: SparkSession, folder: str) -> DataFrame:
    """One current calibration set per device from its saved documents, as stored beside the rejected ones."""
    return spark.read.parquet(run_import(spark, folder, output_folder(spark, "calibration-import"))["current"])


def run_import(spark: SparkSession, folder: str, out_dir: str) -> dict[str, str]:
    """Import and store: quarantine of rejected documents and the current sets.

    Each run writes a new version folder under ``out_dir/calibration_rejected``
    and ``out_dir/calibration_current``; the newest complete version is the
    current set (``read_current_sets``), so earlier sets are replaced without
    deleting anything.  Returns the paths written.
    """
    parsed = parse_docs(read_table(spark, folder, "calibrations"))
    version = version_name()
    paths = {
        "rejected": os.path.join(out_dir, "calibration_rejected", version),
        "current": os.path.join(out_dir, "calibration_current", version),
    }
    rejected_docs(parsed).write.mode("errorifexists").parquet(paths["rejected"])
    current_sets(parsed).write.mode("errorifexists").parquet(paths["current"])
    return paths


def read_current_sets(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The newest stored current calibration sets under ``out_dir`` (None if none)."""
    path = latest_version(spark, os.path.join(out_dir, "calibration_current"))
    return spark.read.parquet(path) if path else None


def export_calibration_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write each device's current set as one JSON document {column: {param: value}}; the documents."""
    docs = materialize(set_documents(calibration_sets(spark, folder)))
    write_calibration_json(docs, output_folder(spark, "calibration-json"))
    return docs


def write_calibration_json(docs: DataFrame, out_dir: str) -> None:
    """One JSON file per device: ``device_id=<id>/part-*.txt`` under ``out_dir``."""
    docs.select("device_id", "doc").repartition("device_id").write.mode("errorifexists").partitionBy(
        "device_id"
    ).text(out_dir)


def loaded_calibrated(cells: DataFrame, sets: DataFrame) -> DataFrame:
    """Cells of channels with an applicable loaded entry, calibrated as (CALd)."""
    return apply_linear(cells, applicable(sets))


def apply_loaded_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's current loaded calibration applied to its readings."""
    return loaded_calibrated(cells_of(spark, folder), calibration_sets(spark, folder))


def calibrated_channel_counts(cells: DataFrame, sets: DataFrame) -> DataFrame:
    """Per device: how many channels the loaded set calibrates."""
    names = cells.select("device_id", "channel").distinct()
    return (
        applicable(sets)
        .join(names, ["device_id", "channel"], "left_semi")
        .groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("channels_calibrated"))
    )


def match_report(cells: DataFrame, sets: DataFrame) -> DataFrame:
    """Per device with a set: entries, matched entries, applicable ones, unmatched names."""
    names = cells.select("device_id", F.col("channel").alias("column_name")).distinct().withColumn(
        "_has", F.lit(True)
    )
    joined = sets.join(names, ["device_id", "column_name"], "left").withColumn(
        "_matched", F.coalesce(F.col("_has"), F.lit(False))
    )
    return joined.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count(F.when(F.col("_matched"), 1)).alias("n_matched"),
        F.count(F.when(F.col("_matched") & is_applicable(), 1)).alias("n_applicable"),
        F.array_sort(F.collect_list(F.when(~F.col("_matched"), F.col("column_name")))).alias("unmatched"),
    )


def calibration_match_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many entries of each device's set match its channels and will apply."""
    return match_report(cells_of(spark, folder), calibration_sets(spark, folder))


def calibrated_hourly_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly means of the channels calibrated by each device's loaded set."""
    cal = apply_loaded_calibration(spark, folder).where(F.col("value").isNotNull())
    return (
        cal.withColumn("bucket_start", floor_to("ts", MICROS_PER_HOUR))
        .groupBy("device_id", "channel", "bucket_start")
        .agg(F.avg("value").alias("value"), F.count(F.lit(1)).alias("n"))
    )


def calibration_rejected_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Saved calibration documents the import rejects, with the reason."""
    return rejected_docs(parse_docs(read_table(spark, folder, "calibrations")))


def calibrated_channels_per_device(spark: SparkSession, folder: str) -> DataFrame:
    """Per device: how many channels its current loaded calibration set calibrates."""
    return calibrated_channel_counts(cells_of(spark, folder), calibration_sets(spark, folder))


#: Quality of a fit, saved with its entry; the import passes over it.
FIT_DETAILS = ("r_squared", "n_points", "formula")


def with_calculated(sets: DataFrame, fits: DataFrame) -> DataFrame:
    """Loaded sets with every fitted channel's entry replaced or added as a whole.

    ``calculated`` marks the entries that come from ``fits``.
    """
    calculated = fits.select(
        "device_id",
        F.col("channel").alias("column_name"),
        F.lit("Linear Regression").alias("method"),
        "slope",
        "offset",
        "status",
        *FIT_DETAILS,
        F.lit(True).alias("calculated"),
    )
    keys = ["device_id", "column_name"]
    kept = sets.join(calculated.select(*keys), keys, "left_anti").withColumn("calculated", F.lit(False))
    return kept.unionByName(calculated, allowMissingColumns=True).select(
        *keys, *PARAM_ORDER, *FIT_DETAILS, "calculated"
    )


def merged_calibrations(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's loaded calibration set with the fits onto its reference merged in."""
    fits = ready_fits(cells_of(spark, folder), read_table(spark, folder, "devices"))
    return with_calculated(calibration_sets(spark, folder), fits)


def store_calculated_calibrations(spark: SparkSession, folder: str) -> DataFrame:
    """Fit every channel onto its reference and save the merged calibration sets; their entries."""
    merged = materialize(merged_calibrations(spark, folder))
    write_sets(merged, calibration_rejected_docs(spark, folder), output_folder(spark, "stored-calibrations"))
    return merged.select(
        "device_id", "column_name", "method", "slope", "offset", "gain", "temp_column", "temp_coeff", "ref_temp",
        "correction_factor", "status", "calculated",
    )


def write_sets(sets: DataFrame, rejected: DataFrame, out_dir: str) -> dict[str, str]:
    """Write calibration sets, one JSON document per device, and the rejected documents."""
    paths = {name: os.path.join(out_dir, name) for name in ("documents", "rejected")}
    write_calibration_json(set_documents(sets, (*PARAM_ORDER, *FIT_DETAILS)), paths["documents"])
    rejected.write.mode("errorifexists").parquet(paths["rejected"])
    return paths


def run_store_calculated(spark: SparkSession, folder: str, out_dir: str) -> dict[str, str]:
    """Write the merged sets and the rejected documents below ``out_dir``."""
    return write_sets(merged_calibrations(spark, folder), calibration_rejected_docs(spark, folder), out_dir)


def effect_report(paired: DataFrame, sets: DataFrame) -> DataFrame:
    """Mean and root mean square error against the reference, before and after calibration."""
    before = F.col("value") - F.col("ref")
    after = F.col("value") * F.col("slope") + F.col("offset") - F.col("ref")
    return (
        paired.join(applicable(sets), ["device_id", "channel"])
        .groupBy("device_id", "channel")
        .agg(
            F.count(F.lit(1)).alias("n_pairs"),
            F.avg(before).alias("bias_before"),
            F.avg(after).alias("bias_after"),
            F.sqrt(F.avg(before * before)).alias("rmse_before"),
            F.sqrt(F.avg(after * after)).alias("rmse_after"),
        )
        .withColumn("improved", F.col("rmse_after") < F.col("rmse_before"))
    )


def calibration_effect_report(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each loaded calibration brings its channel closer to the reference."""
    paired = pairs(cells_of(spark, folder), read_table(spark, folder, "devices"))
    return effect_report(paired, calibration_sets(spark, folder))
