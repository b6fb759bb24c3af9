"""Jobs over registered CSV files: typing, time detection, parsing, ingest."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorweave.functions.csvtext import is_missing
from sensorweave.functions.timecols import MICROS_PER_SECOND, from_micros
from sensorweave.functions.timeparse import parse_auto
from sensorweave.session import output_folder, store, write_by_device
from sensorweave.sources.csv_lines import CLOCK, DATE, UNIX, CsvIngest, first_in_file
from sensorweave.sources.tables import read_table


def build_ingest(spark: SparkSession, folder: str, stored: bool = False) -> CsvIngest:
    return CsvIngest.build(read_table(spark, folder, "source_files"), read_table(spark, folder, "csv_lines"), stored=stored)


def infer_numeric_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and header column: numeric or not, per file and per device."""
    return build_ingest(spark, folder).typed.drop("device_id")


def detect_time_column(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's datetime column by the processing rule and the scan rule."""
    return build_ingest(spark, folder).detected


def parse_timestamps_auto(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's value of the file's own detected column, parsed automatically."""
    ing = build_ingest(spark, folder)
    cols = ing.detected.where(F.col("process_column").isNotNull()).select("file_id", "process_column")
    lines = ing.data.join(ing.head, "file_id").join(cols, "file_id")
    pos = F.array_position("names", F.col("process_column")).cast("int")
    return lines.select("file_id", "line_no", parse_auto(F.try_element_at("fields", pos)).alias("ts"))


def parse_timestamps_setting(spark: SparkSession, folder: str) -> DataFrame:
    """Lines parsed with the file's datetime setting, with per-file fallback."""
    t = build_ingest(spark, folder).times
    return t.where(F.col("mode").isin("column", "split")).select("file_id", "line_no", "ts", "fallback")


def parse_split_date_time(spark: SparkSession, folder: str) -> DataFrame:
    """Timestamps of files keeping date and clock time in two columns."""
    ing = build_ingest(spark, folder)
    lines = ing.data.join(ing.head, "file_id").where(
        F.array_contains("names", DATE) & F.array_contains("names", CLOCK)
    )
    d = F.try_element_at("fields", F.array_position("names", DATE).cast("int"))
    c = F.try_element_at("fields", F.array_position("names", CLOCK).cast("int"))
    return lines.select("file_id", "line_no", parse_auto(F.concat(d, F.lit(" "), c)).alias("ts"))


def parse_unix_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Timestamps of files carrying time as Unix seconds (every file with unix_s)."""
    ing = build_ingest(spark, folder)
    lines = ing.data.join(ing.head, "file_id").where(F.array_contains("names", UNIX))
    text = F.trim(F.try_element_at("fields", F.array_position("names", UNIX).cast("int")))
    ts = F.when(text.rlike(r"^[+-]?\d+$"), from_micros(F.try_multiply(text.try_cast("long"), F.lit(MICROS_PER_SECOND))))
    return lines.select("file_id", "line_no", ts.alias("ts"))


def dedup_first_in_file(spark: SparkSession, folder: str) -> DataFrame:
    """First line of every repeated timestamp within each file."""
    kept = first_in_file(build_ingest(spark, folder).times)
    return kept.select("file_id", "ts", "line_no", F.col("n_lines").cast("long").alias("n_lines"))


def union_layout(ing: CsvIngest) -> DataFrame:
    """Each device's column layout after uniting its files by name."""
    prim = ing.modes.where("primary").select("device_id", "file_id", "names", "time_column")
    cols = prim.select("device_id", "file_id", "time_column", F.posexplode("names").alias("_pos", "column_name"))
    cols = cols.where(~F.col("column_name").isin(DATE, CLOCK, UNIX)).where(
        F.col("time_column").isNull() | (F.col("column_name") != F.col("time_column"))
    )
    per = cols.groupBy("device_id", "column_name").agg(
        F.countDistinct("file_id").alias("n_files"), F.min("_pos").alias("_pos")
    )
    nfiles = prim.groupBy("device_id").agg(F.count(F.lit(1)).alias("_files"))
    per = per.join(nfiles, "device_id")
    # One row per column: the window holds a device's column list only.
    w = Window.partitionBy("device_id").orderBy(
        F.when(F.col("_files") == 1, F.col("_pos")), F.col("column_name")
    )
    return per.select(
        "device_id",
        (F.row_number().over(w) - 1).cast("int").alias("position"),
        "column_name",
        F.col("n_files").cast("long").alias("n_files"),
    )


def union_files_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's combined column layout after uniting its files by name."""
    return union_layout(build_ingest(spark, folder))


def average_cross_file_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Averages of numeric values at timestamps present in several files of a device."""
    ing = build_ingest(spark, folder, stored=True)
    kept = first_in_file(ing.primary_times().select("device_id", "file_id", "line_no", "ts"))
    shared = kept.groupBy("device_id", "ts").agg(F.countDistinct("file_id").alias("n_files")).where(
        F.col("n_files") >= 2
    )
    values = ing.file_values().join(shared.select("device_id", "ts"), ["device_id", "ts"], "left_semi")
    avg = values.groupBy("device_id", "ts", "column_name").agg(F.avg("value").alias("value"))
    grid = shared.join(ing.value_columns(), "device_id")
    return grid.join(avg, ["device_id", "ts", "column_name"], "left").select(
        "device_id", "ts", "column_name", "value", F.col("n_files").cast("long").alias("n_files")
    )


def ingest_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """The typed long table (device_id, ts, column_name, value) of all registered files, as stored."""
    return run_ingest(build_ingest(spark, folder, stored=True), output_folder(spark, "csv-ingest"))


def write_reports(ing: CsvIngest, out_dir: str) -> None:
    """Write ``parse_report``, one row per file, and ``left_out_devices`` with the reasons."""
    ing.report.write.mode("errorifexists").parquet(os.path.join(out_dir, "parse_report"))
    ing.left_out.write.mode("errorifexists").parquet(os.path.join(out_dir, "left_out_devices"))


def run_ingest(ing: CsvIngest, out_dir: str) -> DataFrame:
    """Write the reports and the table ``typed``, one folder per device; return the table."""
    write_reports(ing, out_dir)
    return write_by_device(ing.ingested(), os.path.join(out_dir, "typed"))


def file_parse_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per registered file: lines, valid timestamps, range, run-stopping flags."""
    return build_ingest(spark, folder).report


def scan_file_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's first and last timestamp over its files, to whole seconds."""
    ing = build_ingest(spark, folder, stored=True)
    scan_col = ing.detected.select("file_id", "scan_column")
    t = ing.times.join(F.broadcast(scan_col), "file_id", "left")
    field = F.try_element_at("fields", F.array_position("names", F.col("scan_column")).cast("int"))
    has_split = F.array_contains("names", DATE) & F.array_contains("names", CLOCK)
    split_text = F.concat(
        F.try_element_at("fields", F.array_position("names", DATE).cast("int")),
        F.lit(" "),
        F.try_element_at("fields", F.array_position("names", CLOCK).cast("int")),
    )
    ts = F.when(~has_split & (F.col("mode") == "unix"), F.col("ts")).otherwise(
        parse_auto(F.when(has_split, split_text).otherwise(field))
    )
    usable = has_split | (F.col("mode") == "unix") | F.col("scan_column").isNotNull()
    scanned = t.where(usable).select("device_id", "file_id", ts.alias("_ts"))
    # One row per file, stored so that times are parsed once.
    per_file = store(scanned.groupBy("device_id", "file_id").agg(F.min("_ts").alias("_lo"), F.max("_ts").alias("_hi")))
    files = ing.files.select("file_id", "device_id", "path")
    per_file = per_file.where("_lo is not null")
    used = per_file.select("file_id").join(files, "file_id")
    per_dev = per_file.groupBy("device_id").agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))
    used_paths = used.groupBy("device_id").agg(F.countDistinct("path").alias("files_used"))
    all_paths = files.groupBy("device_id").agg(F.countDistinct("path").alias("_all"))
    return per_dev.join(used_paths, "device_id").join(all_paths, "device_id").select(
        "device_id",
        F.date_trunc("second", F.col("_lo")).cast("timestamp_ntz").alias("start_ts"),
        F.date_trunc("second", F.col("_hi")).cast("timestamp_ntz").alias("end_ts"),
        F.col("files_used").cast("long").alias("files_used"),
        (F.col("_all") - F.col("files_used")).cast("long").alias("files_skipped"),
    )


def find_time_column_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's time column by name alone (contains date or time)."""
    ing = build_ingest(spark, folder)
    named = ing.head.select(
        "file_id",
        F.filter("names", lambda n: F.lower(n).contains("date") | F.lower(n).contains("time")).alias("_hits"),
        F.try_element_at("names", F.lit(1)).alias("_first"),
    )
    tc = F.try_element_at("_hits", F.lit(1))
    return named.select("file_id", tc.alias("time_column"), F.coalesce(tc, F.col("_first")).alias("plot_x_column"))


def text_column_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct texts of each non-numeric CSV column of a device (listed when few)."""
    ing = build_ingest(spark, folder)
    layout = union_layout(ing).select("device_id", "column_name")
    numeric = ing.typed.where("device_numeric").select("device_id", "column_name").distinct()
    text_cols = store(layout.join(numeric, ["device_id", "column_name"], "left_anti"))
    prim = ing.files.where("primary").select("file_id", "device_id")
    cells = ing.cells.join(F.broadcast(prim), "file_id").join(F.broadcast(text_cols), ["device_id", "column_name"], "left_semi")
    # Distinct fields, missing ones included, are stored: four steps read them.
    fields = store(cells.select("device_id", "column_name", "field").distinct())
    per_value = fields.where(~is_missing("field"))
    counts = per_value.groupBy("device_id", "column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    # Texts are gathered only for columns with fewer than 20 distinct values,
    # so no task ever holds more than 19 of them.
    few = counts.where(F.col("n_distinct") < 20).select("device_id", "column_name")
    listed = (
        per_value.join(few, ["device_id", "column_name"], "left_semi")
        .groupBy("device_id", "column_name")
        .agg(F.array_sort(F.collect_list("field")).alias("_vals"))
    )
    stats = counts.join(listed, ["device_id", "column_name"], "left")
    missing_cells = fields.where(is_missing("field")).select("device_id", "column_name").distinct().withColumn(
        "_m", F.lit(True)
    )
    # Files of the device that lack the column but have data lines give it missing values.
    lines_per_file = ing.data.groupBy("file_id").agg(F.count(F.lit(1)).alias("_lines"))
    with_lines = prim.join(lines_per_file, "file_id")
    has_col = ing.head.select("file_id", F.explode("names").alias("column_name")).distinct()
    lacking = (
        with_lines.join(text_cols, "device_id")
        .join(has_col, ["file_id", "column_name"], "left_anti")
        .select("device_id", "column_name")
        .distinct()
        .withColumn("_l", F.lit(True))
    )
    return (
        text_cols.join(stats, ["device_id", "column_name"], "left")
        .join(missing_cells, ["device_id", "column_name"], "left")
        .join(lacking, ["device_id", "column_name"], "left")
        .select(
            "device_id",
            "column_name",
            F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
            (F.coalesce("_m", F.lit(False)) | F.coalesce("_l", F.lit(False))).alias("has_missing"),
            F.when(F.coalesce("n_distinct", F.lit(0)) < 20, F.coalesce("_vals", F.array().cast("array<string>"))).alias(
                "top_values"
            ),
        )
    )


def ingest_left_out_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Devices the ingest leaves out because a file stops the run, with the reason."""
    return build_ingest(spark, folder).left_out
